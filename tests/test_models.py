"""Test that models beat baselines on holdout data, avoid data leakage, and handle edge cases."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyhouse.models import margin_mix, recommendations
from tallyhouse.models.forecasts import forecast_daily_revenue, forecast_product_demand
from tallyhouse.models.margin_mix import compute_mix_adjusted_margins
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.repeat_purchase import predict_repeat_purchase
from tallyhouse.models.segments import RFM_COLUMNS, segment_customers
from tallyhouse.operators.enrich import enrich
from tallyhouse.queries import common, customers, etl, models
from tests.compare import assert_same_rows, run_sql, started
from tests.shop import make_sale, table, parse_utc, values, write_shop_tables

CUTOFF = parse_utc("2024-01-04")
HORIZON = dt.timedelta(days=28)
ALL_MODELS = (
    models.recommend_products,
    models.mix_adjusted_daily_margin,
    models.customer_segments,
    models.forecast_daily_revenue,
    models.forecast_product_demand,
    models.estimate_missing_cost,
    models.predict_repeat_purchase,
)


def to_pandas_df(arrow_table) -> pd.DataFrame:
    """Convert an Arrow table to pandas, preserving 64-bit ID precision in columns with nulls."""
    return arrow_table.to_pandas(integer_object_nulls=True)


def load_valid_sales(data_dir: str, *non_null_cols: str) -> pd.DataFrame:
    return to_pandas_df(run_sql(etl.ENRICHED_SALES_SQL, data_dir)).dropna(
        subset=list(non_null_cols)
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def shop(request, spark, spread, tables, odd_shop):
    """Yield a model result getter, the data directory, and whether the data has learnable signal."""
    has_signal = request.param == "sample"
    session, data_dir = (spark, tables("sf0.01")) if has_signal else (spread, odd_shop)
    with started(ALL_MODELS, session, data_dir) as get_result:
        yield get_result, data_dir, has_signal


def fit_least_squares_levels(sales: pd.DataFrame) -> pd.Series:
    cells = (
        sales.groupby(["date", "product_id"])
        .profit_margin.agg(["mean", "size"])
        .reset_index()
    )
    dates = pd.get_dummies(cells.date)
    products = pd.get_dummies(cells.product_id)
    design = np.hstack([dates, products]).astype(float)
    weighted = design.T * cells["size"].to_numpy()
    penalty = np.diag([0.0] * dates.shape[1] + [1.0] * products.shape[1])
    solution = np.linalg.solve(
        weighted @ design + penalty, weighted @ cells["mean"].to_numpy()
    )
    return pd.Series(solution[: dates.shape[1]], dates.columns)


def test_mix_adjusted_margins_match_least_squares(shop):
    get_result, data_dir, _ = shop
    sales = load_valid_sales(data_dir, "date", "product_id", "profit_margin")
    result = to_pandas_df(get_result(models.mix_adjusted_daily_margin))
    result = result.set_index("date").sort_index()
    margins = sales.groupby("date").profit_margin
    assert result.costed_count.to_dict() == margins.size().to_dict()
    np.testing.assert_allclose(result.avg_profit_margin, margins.mean(), atol=1e-12)
    np.testing.assert_allclose(
        result.adjusted_margin, fit_least_squares_levels(sales), atol=1e-9
    )


def test_mix_adjusted_margins_match_least_squares_with_many_dates(spark):
    rng = np.random.default_rng(0)
    sales = pd.DataFrame({"product_id": rng.integers(8, size=32_000)})
    sales["date"] = (sales.index % 1600).map("text {:04d}".format)
    sales["profit_margin"] = sales.product_id / 10 + rng.normal(size=len(sales))
    result = (
        compute_mix_adjusted_margins(spark.createDataFrame(sales))
        .toArrow()
        .sort_by("date")
    )
    np.testing.assert_allclose(
        result["adjusted_margin"], fit_least_squares_levels(sales), atol=1e-9
    )


def test_solver_raises_on_non_finite_input_or_non_convergence(spark, monkeypatch):
    rows = [make_sale(1, n % 2, cost=n, at=f"2024-01-0{1 + n % 3}") for n in range(5)]
    with pytest.raises(ArithmeticError, match="not all finite"):
        compute_mix_adjusted_margins(
            enrich(table(spark, [*rows, make_sale(cost=np.inf)]))
        )
    monkeypatch.setattr(margin_mix, "PATIENCE", 0)
    with pytest.raises(ArithmeticError, match="not settled"):
        compute_mix_adjusted_margins(enrich(table(spark, rows)))


def compute_within_cluster_cost(
    points: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the within-cluster sum of squares and the label of each point's nearest centroid."""
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in cluster_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(points)), np.searchsorted(cluster_ids, labels)
    ]
    return assigned_distances.sum(), cluster_ids[distances.argmin(axis=1)]


def test_segmentation_converges_to_compact_clusters(shop):
    get_result, data_dir, _ = shop
    segmented = get_result(models.customer_segments)
    sql = f"""
        SELECT customer_id, greatest(recency_days, 0) AS recency_days, checkout_count, total_revenue
        FROM ({customers.RFM_SCORES_SQL})
    """
    assert_same_rows(segmented.drop_columns("segment"), run_sql(sql, data_dir))

    points = np.log1p(segmented.select(RFM_COLUMNS).to_pandas().to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segmented["segment"].to_numpy()
    cost, nearest_labels = compute_within_cluster_cost(points, labels)
    assert set(labels) == set(range(5))
    assert (nearest_labels == labels).mean() >= 0.98

    rng, baseline_costs = np.random.default_rng(0), []
    for _ in range(10):
        initial_centroids = rng.choice(points, 5, replace=False)
        baseline_labels = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(60):
            baseline_cost, baseline_labels = compute_within_cluster_cost(
                points, baseline_labels
            )
        baseline_costs.append(baseline_cost)
    assert cost <= 1.25 * min(baseline_costs)


@pytest.mark.parametrize(("count", "kinds"), [(1, 1), (2, 2), (3000, 5)])
def test_each_rfm_profile_gets_a_segment_even_if_rare(spark, count, kinds):
    rfm_df = spark.range(count).selectExpr(
        "id AS customer_id",
        "3 AS recency_days",
        "1L AS checkout_count",
        f"IF(id < {kinds}, pow(10, id * id / 4), 1) AS total_revenue",
    )
    assert segment_customers(rfm_df).select("segment").distinct().count() == kinds


def test_revenue_forecast(shop):
    get_result, data_dir, has_signal = shop
    totals = run_sql(
        f"SELECT sale_day, sum(revenue) AS total FROM {common.DATED_SALES_SQL} GROUP BY 1",
        data_dir,
    )
    totals = to_pandas_df(totals).set_index("sale_day").total
    result = to_pandas_df(get_result(models.forecast_daily_revenue).sort_by("sale_day"))
    assert list(result.sale_day) == list(pd.date_range("2024-01-04", "2024-01-31").date)
    np.testing.assert_allclose(
        result.actual_revenue, totals.reindex(result.sale_day).fillna(0)
    )
    assert result.predicted_revenue.between(0, 1e12).all()
    if has_signal:
        baseline = totals[totals.index < CUTOFF.date()].mean()
        error = (result.predicted_revenue - result.actual_revenue).abs().mean()
        assert error < (baseline - result.actual_revenue).abs().mean()


def test_revenue_forecast_weights_full_history_by_recency(spark):
    days = {age: str(CUTOFF.date() - dt.timedelta(days=age)) for age in range(1, 211)}
    sales = table(
        spark,
        [
            make_sale(revenue=10 if age <= 70 else 50, at=day)
            for age, day in days.items()
        ],
    )
    for half_life, level in ((28, 10), (10_000, 50)):
        forecast = forecast_daily_revenue(
            sales, CUTOFF.date(), half_life_days=half_life
        )
        assert set(values(forecast, "predicted_revenue")) == {(level,)}


def test_demand_forecast(shop):
    get_result, data_dir, has_signal = shop
    sales = load_valid_sales(data_dir, "product_id", "timestamp")
    result = to_pandas_df(get_result(models.forecast_product_demand))
    assert sorted(result.product_id) == sorted(
        set(sales.product_id[sales.timestamp < CUTOFF])
    )
    for column, start in {
        "previous_count": CUTOFF - HORIZON,
        "actual_count": CUTOFF,
    }.items():
        sold_ids = sales.product_id[
            sales.timestamp.between(start, start + HORIZON, "left")
        ]
        assert list(result[column]) == list(
            sold_ids.value_counts().reindex(result.product_id).fillna(0)
        )
    assert result.predicted_count.between(0, 1e12).all()
    if has_signal:
        error = (result.predicted_count - result.actual_count).abs().sum()
        assert error < (result.previous_count - result.actual_count).abs().sum()


def test_demand_forecast_tracks_level_shifts_and_ignores_spikes(spark):
    def make_daily_sales(product: int, sales_per_day: int, ages: range) -> list[dict]:
        sales = [
            make_sale(1, product, timestamp=CUTOFF - dt.timedelta(days=age))
            for age in ages
        ]
        return sales * sales_per_day

    steady_with_spike = make_daily_sales(1, 10, range(1, 141)) + make_daily_sales(
        1, 5000, range(40, 41)
    )
    discontinued = make_daily_sales(2, 50, range(29, 141))
    launched = make_daily_sales(3, 10, range(1, 29))
    sales_df = table(spark, steady_with_spike + discontinued + launched)
    predicted = dict(
        values(
            forecast_product_demand(sales_df, CUTOFF.date()),
            "product_id",
            "predicted_count",
        )
    )
    assert predicted == {
        1: pytest.approx(280, rel=0.05),
        2: pytest.approx(0, abs=3),
        3: 280,
    }


def test_cost_estimates(shop):
    get_result, data_dir, has_signal = shop
    train_filter = f"(NOT isnan(cost) AND timestamp < '{CUTOFF}')"
    columns = common.TRANSACTION_COLUMNS_SQL
    sales = common.SALES_SQL
    estimated = get_result(models.estimate_missing_cost)
    expected = run_sql(
        f"SELECT {columns} FROM {sales} WHERE {train_filter} IS NOT TRUE", data_dir
    )
    assert_same_rows(estimated.drop_columns("estimated_cost"), expected)
    result = to_pandas_df(estimated)
    assert np.isfinite(result.estimated_cost).all()
    if has_signal:
        train_df = to_pandas_df(
            run_sql(f"SELECT * FROM {sales} WHERE {train_filter}", data_dir)
        )
        baseline = result.revenue * train_df.cost.sum() / train_df.revenue.sum()
        error = (result.estimated_cost - result.cost).abs().mean()
        assert error <= 0.8 * (baseline - result.cost).abs().mean()


def test_repeat_purchase_prediction(shop):
    get_result, data_dir, has_signal = shop
    sales = load_valid_sales(data_dir, "customer_id", "timestamp")
    known_customers = set(sales.customer_id[sales.timestamp < CUTOFF])
    holdout_customers = set(
        sales.customer_id[sales.timestamp.between(CUTOFF, CUTOFF + HORIZON, "left")]
    )
    result = to_pandas_df(get_result(models.predict_repeat_purchase))
    assert sorted(result.customer_id) == sorted(known_customers)
    assert (
        set(result.customer_id[result.bought_again])
        == known_customers & holdout_customers
    )
    assert result.probability.between(0, 1).all()
    if has_signal:
        ranks = result.probability.rank()[result.bought_again]
        roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(result) - len(ranks))
        assert roc_auc >= 0.75


@pytest.mark.parametrize("returning", [0, 1, 4])
def test_repeat_purchase_handles_constant_features(spark, returning):
    rows = [make_sale(customer_id=customer, at="2023-11-01") for customer in range(4)]
    rows += [
        make_sale(customer_id=customer, at="2023-12-20")
        for customer in range(returning)
    ]
    predicted = values(
        predict_repeat_purchase(table(spark, rows), CUTOFF.date()), "probability"
    )
    assert len(predicted) == 4
    assert all(0 < probability < 1 for (probability,) in predicted)


def test_recommendations(shop):
    get_result, data_dir, has_signal = shop
    sales = load_valid_sales(data_dir, "customer_id", "product_id", "timestamp")
    train_df = sales[sales.timestamp < CUTOFF]
    holdout_df = sales[sales.timestamp >= CUTOFF]
    train_purchases = train_df.groupby("customer_id").product_id.agg(set).to_dict()
    holdout_purchases = holdout_df.groupby("customer_id").product_id.agg(set).to_dict()
    buyer_counts = train_df.groupby("product_id").customer_id.nunique().to_dict()
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    result = to_pandas_df(get_result(models.recommend_products)).sort_values(
        "pick_rank"
    )
    assert set(result.customer_id) == set(train_purchases)
    hits = baseline_hits = 0
    for customer, recs in result.groupby("customer_id"):
        eligible = [
            product for product in popular if product not in train_purchases[customer]
        ]
        assert list(recs.pick_rank) == list(range(1, 11))
        assert len(set(recs.product_id) & set(eligible)) == 10
        hits += len(
            holdout_purchases.get(customer, set()).intersection(recs.product_id)
        )
        baseline_hits += len(
            holdout_purchases.get(customer, set()).intersection(eligible[:10])
        )
    assert hits > baseline_hits or not has_signal


def test_splitting_customers_across_tasks_preserves_recommendations(spark, odd_shop):
    sales = common.load_sales(spark, odd_shop)
    assert_same_rows(recommend_products(sales, lane_size=2), recommend_products(sales))


@pytest.mark.parametrize("customers", [80, 160])
def test_recommendation_partitions_scale_with_candidate_count(
    spark, customers, monkeypatch, capsys
):
    rows = [
        make_sale(1, 2 * (c % 4) + offset, c)
        for c in range(customers)
        for offset in (0, 1)
    ]
    expected = recommend_products(table(spark, rows), picks=4)
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 20, raising=False)
    recs = recommend_products(table(spark, rows), picks=4)
    recs.explain()
    plan = capsys.readouterr().out
    num_purchased, num_popular, num_votes = 2, 6, 2
    num_tasks = customers * (num_purchased + num_popular + num_votes) // 20
    assert re.findall(r"partitioning\(\S+, lane\S+, (\d+)\)", plan) == [str(num_tasks)]
    assert (
        re.findall(r"partitioning\(\S+, block\S+, (\d+)\)", plan)
        == [str(num_tasks // 4)] * 2
    )
    assert_same_rows(recs, expected)


def test_recommends_all_neighbours_with_sufficient_support(spark):
    accessories = {customer: 1 + customer % 10 for customer in range(50)}
    rows = [
        make_sale(1, product, c)
        for c, accessory in accessories.items()
        for product in (0, accessory)
    ]
    rows += [
        make_sale(1, product, c) for c in range(100, 130) for product in range(100, 112)
    ]
    recs = recommend_products(table(spark, [*rows, make_sale(1, 0, -1)])).where(
        "customer_id = -1"
    )
    assert sorted(values(recs, "product_id")) == [
        (product,) for product in range(1, 11)
    ]


def test_recommends_all_neighbours_when_co_purchases_are_uniform(spark):
    accessories = {customer: 1 + customer % 120 for customer in range(1200)}
    rows = [
        make_sale(1, product, c)
        for c, accessory in accessories.items()
        for product in (0, accessory)
    ]
    rows += [
        make_sale(1, product, c)
        for c in range(2000, 2060)
        for product in range(200, 320)
    ]
    recs = recommend_products(table(spark, [*rows, make_sale(1, 0, -1)]), picks=120)
    recommended_ids = values(recs.where("customer_id = -1"), "product_id")
    assert sorted(recommended_ids) == [(product,) for product in range(1, 121)]


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    purchases = {1: range(30), 2: range(28), 3: range(1, 30)}
    rows = [
        make_sale(1, product, customer)
        for customer in purchases
        for product in purchases[customer]
    ]
    recs = values(recommend_products(table(spark, rows)), "customer_id", "product_id")
    assert sorted(recs) == [(2, 28), (2, 29), (3, 0)]


@pytest.fixture(scope="module")
def two_futures(tables, tmp_path_factory):
    """Write the original dataset and two synthetic variants that differ only from the cutoff on."""
    rows = pq.read_table(f"{tables('sf0.001')}/raw_transactions.parquet").to_pylist()

    def is_holdout(row: dict) -> bool:
        timestamp, date = row["timestamp"], row["date"]
        return bool(timestamp and date) and timestamp >= CUTOFF and date >= "2024-01-04"

    def write_variant(name: str, **overrides):
        variant_rows = [row | overrides if is_holdout(row) else row for row in rows]
        return write_shop_tables(
            tmp_path_factory.mktemp(name), raw_transactions=variant_rows
        )

    return {
        "real": write_variant("real"),
        "sales": write_variant("sales", revenue=999.0, product_id=7, customer_id=1),
        "costs": write_variant("costs", cost=999.0),
    }


@pytest.mark.parametrize(
    ("query", "altered", "outcome"),
    [
        (models.forecast_daily_revenue, "sales", "actual_revenue"),
        (models.forecast_product_demand, "sales", "actual_count"),
        (models.predict_repeat_purchase, "sales", "bought_again"),
        (models.recommend_products, "sales", "none"),
        (models.estimate_missing_cost, "costs", "cost"),
    ],
)
def test_held_out_sales_do_not_affect_predictions(
    spark, two_futures, query, altered, outcome
):
    original_df, altered_df = (
        query(spark, two_futures[name]).drop(outcome) for name in ("real", altered)
    )
    assert_same_rows(original_df, altered_df)


def test_models_handle_empty_input(spark, empty_shop):
    with started(ALL_MODELS, spark, empty_shop) as get_result:
        for query in ALL_MODELS:
            expected_count = 28 if query is models.forecast_daily_revenue else 0
            assert (
                get_result(query).num_rows
                == get_result(query).drop_null().num_rows
                == expected_count
            )


def test_estimated_cost_is_zero_without_training_data(spark, tmp_path):
    data_dir = write_shop_tables(
        tmp_path, raw_transactions=[make_sale(at="2024-01-20"), make_sale(cost=None)]
    )
    assert values(models.estimate_missing_cost(spark, data_dir), "estimated_cost") == [
        (0,),
        (0,),
    ]
