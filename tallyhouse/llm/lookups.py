"""Per-key aggregates for joining back to tables with skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not


def aggregate_by_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate by an integer ``key``, keeping the result eligible for skew join optimisation.

    Adaptive query execution (AQE) only splits a skewed join partition if both sides read directly
    from a shuffle. Grouping by the key's bitwise complement stops Spark from reusing the
    aggregation's partitioning for the join, and is much cheaper than materialising the result.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated_df = df.groupBy(bitwise_not(key).alias("complement")).agg(*agg_exprs)
    return aggregated_df.select(bitwise_not("complement").alias(key), *aggregates)
