"""Skew-aware joins between a large fact table and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyhouse.operators.sketches import MIN_HOT_KEY_SHARE, frequent_keys
from tallyhouse.session import get_broadcast_threshold, get_shuffle_partitions
from tallyhouse.sources.scratch import materialize


def can_broadcast(df: DataFrame) -> bool:
    """Check that ``df`` has a flat schema and its measured size fits the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0 or not all(
        isinstance(field.dataType, AtomicType) for field in df.schema
    ):
        return False
    row_bytes = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup with at most a few rows per key.

    The lookup is broadcast if its measured size allows. Otherwise each hot key is salted in
    proportion to its share of the facts, and only the lookup rows for hot keys are replicated.
    The size check scans the lookup an extra time, so it should be stored or materialized.
    Hot key detection scans the join keys of ``facts``, or of ``skewed_like``, a cheaper table with
    a similar key distribution. The join keys must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unmatched lookup rows cannot be kept: {how}")
    _check_key_types(facts, lookup, on)
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    (hot_keys,) = _find_hot_keys(facts if skewed_like is None else skewed_like, [on])
    return _salted_join(facts, lookup, on, how, hot_keys)


def join_lookups(facts: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Inner join each lookup on its key as in ``join_lookup``, finding all hot keys in one pass."""
    keys_to_salt = [key for key, lookup in lookups.items() if not can_broadcast(lookup)]
    hot_keys = dict(
        zip(
            keys_to_salt,
            _find_hot_keys(facts, [[key] for key in keys_to_salt]),
            strict=True,
        )
    )
    for key, lookup in lookups.items():
        _check_key_types(facts, lookup, [key])
        if key in keys_to_salt:
            facts = _salted_join(facts, lookup, [key], "inner", hot_keys[key])
        else:
            facts = facts.join(broadcast(lookup), key)
    return facts


def _check_key_types(facts: DataFrame, lookup: DataFrame, on: Sequence[str]) -> None:
    if any(facts.schema[name].dataType != lookup.schema[name].dataType for name in on):
        raise TypeError(
            f"the key columns {list(on)} differ in type between the two sides"
        )


def _find_hot_keys(
    facts: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Return a DataFrame per join key with the hash and salt count of each hot value."""
    if not join_keys:
        return []
    num_buckets = 4 * get_shuffle_partitions(facts.sparkSession)
    # Null keys are hashed too: they never match, but they can still cause skew.
    hashes = {f"key_{index}": xxhash64(*on) for index, on in enumerate(join_keys)}
    hot_keys = materialize(
        frequent_keys(facts, hashes, max(1 / num_buckets, MIN_HOT_KEY_SHARE))
    )
    return [
        hot_keys.filter(col("key_kind") == key_kind).select(
            col("key_id").alias("_hot_key"),
            ceil(col("estimated_count") / col("key_rows") * num_buckets).alias(
                "_salts"
            ),
        )
        for key_kind in hashes
    ]


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), xxhash64(*on) == col("_hot_key"), "left")

    num_salts = coalesce("_salts", lit(1))
    # The partition id spreads duplicate rows across salts and is stable across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *_get_integer_columns(facts)), num_salts)
    salted_facts = with_salt_count(facts).select(*facts.columns, salt.alias("_salt"))
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns,
        explode(sequence(lit(0).cast("long"), num_salts - 1)).alias("_salt"),
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _get_integer_columns(df: DataFrame) -> list[str]:
    """Return integer-backed columns, which are deterministic on retry, unlike float sums."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "date", "timestamp")
    ]
