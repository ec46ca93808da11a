"""Pipeline that turns raw documents into packed training sequences.

The stages filter out low-quality documents, remove near-duplicates, mask PII, resample the sources
to their target weights and pack the tokens. Each stage's output is written as Parquet to the
cluster's shared directory and deleted once the next stage has consumed it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from tallyhouse.llm.mixing import apply_mix, plan_mix
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    TOKENIZER,
)
from tallyhouse.llm.sanitising import sanitise
from tallyhouse.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tallyhouse.session import build_session
from tallyhouse.sources.files import ManagedFolder
from tallyhouse.sources.parquet import store_table
from tallyhouse.sources.scratch import get_shared_folder
from tallyhouse.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at 0.8 similarity, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in all documents and recompute ``n_chars`` where the text changes."""
    masked_df = sanitise(
        docs.select(struct("*").dropFields("text").alias("rest"), "text")
    )
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        masked_length = when(size("spans") > 0, length("text"))
        updated_cols["n_chars"] = masked_length.otherwise(col("rest.n_chars"))
    return masked_df.select(
        [updated_cols.get(c, col("rest")[c]).alias(c) for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights. Each document appears 0 to 3 times and keeps its id."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, sequence and offset."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder and return the packed pieces.

    They can be read until the application ends, so write them where they are to stay.

    Each stage treats nulls, long texts, repeated rows and extra columns as its operator states.
    Null and empty texts end at the first stage, and an empty table gives an empty result.
    """
    docs = load_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, apply_stage in STAGES:
        folder = ManagedFolder(spark, get_shared_folder(spark), name)
        folder.discard_at_exit()
        docs = store_table(apply_stage(spark, docs, sf_dir), folder.path)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
