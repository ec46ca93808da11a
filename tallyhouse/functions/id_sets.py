"""Exact sets of integer ids, stored as one 64-bit bitmap per row.

Grouping by ``bitmap_block_start(id)`` and aggregating with ``bitmap_agg(id)`` gives a bitmap of
the ids present. This produces up to 64 times fewer rows than ``distinct`` for sequential ids, and
never more for sparse ids. Spark's built-in bitmap functions use 4 KiB blocks, which sparse ids
would leave almost empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit


def bitmap_block_start(id_col: str) -> Column:
    """Return the first id of the 64-id block that contains this id."""
    return expr(f"CAST(`{id_col}` AS BIGINT) & -64")


def bitmap_agg(id_col: str) -> Column:
    """Aggregate a block's ids into a bitmap with bit k set for its k-th id, or null if no ids."""
    return bit_or(_bit_mask(id_col))


def bitmap_contains(id_col: str, bitmap_col: str) -> Column:
    """Return whether the id is set in its block's bitmap, or false if either is null."""
    return coalesce(col(bitmap_col).bitwiseAND(_bit_mask(id_col)) != 0, lit(False))


def _bit_mask(id_col: str) -> Column:
    return expr(f"shiftleft(1L, CAST(`{id_col}` & 63 AS INT))")
