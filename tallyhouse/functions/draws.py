"""Deterministic, hash-based random draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def uniform_draw(row_key: Column | str, seed: int, purpose: str) -> Column:
    """Return a uniform value in [0, 1) determined by the row key, ``seed`` and ``purpose``.

    ``rand(seed)`` depends on how the input is partitioned. A hash of the key does not, so the
    values are reproducible across task retries and cluster sizes.
    """
    key_hash = xxhash64(lit(f"{purpose}:{seed}"), row_key)
    return shiftrightunsigned(key_hash, 11) / float(1 << 53)


def content_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns together with their null flags.

    Spark's hash skips nulls, so rows such as (1, null) and (null, 1) would otherwise collide.
    """
    return xxhash64(*columns, *map(isnull, columns))
