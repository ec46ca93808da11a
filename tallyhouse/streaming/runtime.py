"""Shared streaming utilities: file source, query startup and deduplication.

No job uses a watermark, because watermarks drop late-arriving rows. State therefore grows with
the number of keys and is stored in RocksDB. Each job takes a ``root`` directory for its
checkpoint and tables, and resumes from that checkpoint when restarted with the same root.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import apply_default_settings
from tallyhouse.sources import files

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream.

    By default, batches are capped at about 1 GiB per core to limit reprocessing after a restart.
    """
    if files.is_file(spark, path):
        # The file source rejects a plain file path but accepts a glob that matches only that file.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * 2**30).parquet(path)


def start(
    spark: SparkSession, writer: DataStreamWriter, root: str, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    writer = writer.option("checkpointLocation", files.join(root, "checkpoint"))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup. The caller's settings override these defaults.
    with _STREAM_START_LOCK:
        applied_settings = apply_default_settings(spark, _STATE_SETTINGS)
        try:
            return writer.start()
        finally:
            for name in applied_settings:
                spark.conf.unset(name)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a key to the same task. Each Arrow
    batch is deduplicated locally first, so heavily duplicated keys do not cause shuffle skew.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = batch.select(keys).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            groups = pa.table(indexed_keys).group_by(keys, use_threads=False)
            yield batch.take(
                groups.aggregate([("_row", "min")])["_row_min"].combine_chunks()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
