"""Customer segmentation with k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit, log1p

from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "checkout_count", "total_revenue")


def segment_customers(
    customers: DataFrame,
    columns: Sequence[str] = RFM_COLUMNS,
    num_segments: int = 5,
    num_runs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``segment`` using k-means on the log-transformed, standardised ``columns``.

    Negative values are clipped to 0 first. K-means can converge to a poor local optimum, so
    ``num_runs`` models are fitted concurrently and the one with the lowest training cost is used.
    """
    customers = materialize(
        customers.withColumns({c: greatest(c, lit(0)) for c in columns})
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))

    max_value = lit(1e300)
    log_features = array(
        *(log1p(least(col(c).cast("double"), max_value)) for c in columns)
    )
    unscaled = customers.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    scaled = scaler.fit(unscaled).transform(unscaled)

    def fit(run: int) -> KMeansModel:
        # One initialisation step per segment finds enough distinct points even with many
        # duplicates. The block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=num_segments, initSteps=num_segments, maxIter=100, tol=0.01, solver="row"
        )
        return kmeans.setSeed(seed + run).setPredictionCol("segment").fit(scaled)

    models = run_concurrently(
        scaled.sparkSession, [partial(fit, run) for run in range(num_runs)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*customers.columns, "segment")
