"""Test that operators handle data skew, return exact results, and produce efficient query plans."""

from __future__ import annotations

import itertools
import random
import re
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    spark_partition_id,
    when,
)

from tallyhouse.operators import baskets, components, joins, reports, requests, rollups
from tallyhouse.operators.joins import can_broadcast, join_lookup, join_lookups
from tallyhouse.operators.ordering import (
    explode_sequence,
    add_window_columns,
    get_top_n_per_group,
)
from tallyhouse.operators.quality import profile_columns, find_id_gaps
from tallyhouse.queries import common, products
from tallyhouse.session import get_broadcast_threshold
from tallyhouse.sources import scratch
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.parquet import cluster_for_write
from tests.compare import assert_same_rows, run_sql
from tests.shop import make_sale, values, write_shop_tables


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def wide(spark):
    """Create a session with many shuffle partitions and no broadcast joins to expose data skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    return wide.range(30_000).selectExpr("id", "IF(id % 3 = 0, 500, id % 1000) AS key")


@pytest.mark.parametrize("group_by", ["key", None])
def test_add_window_columns_matches_native_window_and_splits_skewed_group(
    skewed, group_by
):
    value = col("id")
    result = add_window_columns(
        skewed,
        [-value],
        group_by,
        running={"r": value},
        totals={"t": value},
        previous={"p": value},
    )
    group_window = Window.partitionBy(*[group_by] if group_by else [])
    ordered_window = group_window.orderBy(-value)
    expected = skewed.withColumns(
        {
            "r": F.sum(value).over(ordered_window),
            "t": F.sum(value).over(group_window),
            "p": lag(value).over(ordered_window),
        }
    )
    assert_same_rows(result, expected)
    assert get_max_partition_share(result.filter("r + t >= 0")) < 0.25


def test_add_window_columns_shuffles_once_without_skew(skewed, capsys):
    result = add_window_columns(
        skewed.filter("key != 500"), ["id"], "key", running={"r": col("id")}
    )
    assert get_query_plan(result, capsys).count(") Exchange") == 1


def test_median_revenue_filter_scales_to_many_dates(spark):
    daily = spark.range(100_002).selectExpr(
        "string(id) AS date", "double(id) AS total_revenue"
    )
    assert (
        reports.filter_days_above_median(daily).agg(F.min("total_revenue")).first()[0]
        == 50_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(wide, skewed, how):
    facts = skewed.withColumn("key", when(col("id") % 3 != 1, col("key")))
    lookup = wide.range(400, 2000).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["500", "NULL"])
def test_salted_join_distributes_hot_key_with_duplicate_rows(wide, hot_key):
    facts = wide.range(0, 30_000, numPartitions=16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    lookup = wide.range(1000).selectExpr("id AS key", "-id AS value")
    assert get_max_partition_share(facts.join(lookup, "key", "left")) > 0.33
    assert get_max_partition_share(join_lookup(facts, lookup, ["key"], "left")) < 0.2


def test_join_lookups_detects_hot_keys_in_one_pass(wide, skewed):
    numbers = wide.range(900)
    lookups = {
        k: numbers.selectExpr(f"id AS {k}", f"-id AS by_{k}") for k in ("id", "key")
    }
    with mock.patch.object(
        joins, "frequent_keys", wraps=joins.frequent_keys
    ) as frequent_keys_spy:
        joined = join_lookups(skewed, lookups)
    assert frequent_keys_spy.call_count == 1
    assert_same_rows(
        joined, skewed.join(lookups["id"], "id").join(lookups["key"], "key")
    )


def test_can_broadcast_requires_measured_size_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2kb")
    assert get_broadcast_threshold(session) == 2048
    assert can_broadcast(session.range(100))
    assert not can_broadcast(session.range(1000))
    assert not can_broadcast(session.range(3).selectExpr("repeat('x', 1000) AS text"))
    assert not can_broadcast(session.range(3).selectExpr("array(id) AS unmeasured"))


def test_materialized_rollup_can_be_joined_to_its_source(skewed):
    key_counts = scratch.materialize(skewed.groupBy("key").count())
    assert skewed.join(key_counts, "key").count() == 30_000


def test_explode_sequence_distributes_long_sequence_across_partitions(wide):
    requests_df = create_literal_df(
        wide, [(1, 500_001), (2, 2), (3, 0), (4, None)], "id int, n int"
    )
    exploded_df = explode_sequence(requests_df, "n", "number")
    summary = exploded_df.groupBy("id").agg(
        count_distinct("number"), count("*"), F.max("number")
    )
    assert sorted(values(summary)) == [(1, 500_001, 500_001, 500_001), (2, 2, 2, 2)]
    assert get_max_partition_share(exploded_df) < 0.2


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group(spark, n):
    df = spark.range(10_000).withColumn("key", col("id") % 2)
    top_df = get_top_n_per_group(df, ["key"], ["id"], n, "place")
    assert sorted(values(top_df, "id", "place")) == [
        (id_, id_ // 2 + 1) for id_ in range(2 * n)
    ]


def test_id_gaps_at_int64_boundaries(spread):
    low, high = -(2**63), 2**63 - 1
    ids = [low, low + 2, high, high, None, *range(high - 200, high - 1)]
    gaps = find_id_gaps(
        create_literal_df(spread, [(id_,) for id_ in ids], "transaction_id bigint")
    )
    assert sorted(values(gaps)) == [
        (low + 1, low + 1, 1),
        (low + 3, high - 201, None),
        (high - 1, high - 1, 1),
    ]


@pytest.mark.parametrize("chunk_size", [1, 10**6])
def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, chunk_size
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    chain = random.Random(0).sample(range(2000), 2000)
    edges = [
        *itertools.pairwise(chain),
        *((9999, n) for n in range(6000, 9000)),
        (-1, -1),
    ]
    graph = create_literal_df(session, edges * 2, "a bigint, b bigint")
    iterations = itertools.count(1)

    def stage_within_limit(edges_df):
        assert next(iterations) <= 16
        return scratch.stage(edges_df)

    with mock.patch.object(components, "stage", stage_within_limit):
        roots = components.connected_components(graph, "a", "b", chunk_size)
    expected = dict.fromkeys(range(1, 2000), 0) | dict.fromkeys(
        [*range(6001, 9000), 9999], 6000
    )
    assert sorted(values(roots)) == sorted(expected.items())


@pytest.mark.parametrize("max_lines", [1, 3])
def test_pairs_are_exact_with_low_basket_size_threshold(spark, tables, max_lines):
    data_dir = tables("sf0.001")
    pairs = baskets.find_frequent_pairs(
        common.load_sales(spark, data_dir), 2, max_lines
    )
    assert_same_rows(pairs, run_sql(products.BOUGHT_TOGETHER_SQL, data_dir))


def create_baskets_df(spark, *product_ranges: tuple[int, int]):
    """Create one basket per half-open range of product IDs, each for a different customer."""
    ranges = create_literal_df(
        spark, enumerate(product_ranges), "customer_id long, ends array<long>"
    )
    product_id_expr = "explode(sequence(ends[0], ends[1] - 1)) AS product_id"
    return ranges.selectExpr(
        "customer_id", "timestamp_seconds(0) AS timestamp", product_id_expr
    )


def test_frequent_pairs_scale_to_baskets_with_billions_of_pairs(spark):
    sales = create_baskets_df(spark, (0, 200_000), (199_998, 350_000), (0, 2))
    pairs = baskets.find_frequent_pairs(sales)
    assert sorted(values(pairs)) == [
        (0, 1, 2, 2, 2, 1.5),
        (199_998, 199_999, 2, 2, 2, 1.5),
    ]


@pytest.fixture
def pair_counts(monkeypatch) -> list[int]:
    """Record the number of pairs generated by each expansion of large baskets."""
    counts = []
    original_pairs_within = baskets._pairs_within

    def record_pair_count(*args):
        counts.append(original_pairs_within(*args).count())
        return original_pairs_within(*args)

    monkeypatch.setattr(baskets, "_pairs_within", record_pair_count)
    return counts


def test_identical_large_baskets_are_grouped_with_linear_pair_count(spark, pair_counts):
    groups = baskets.find_product_groups(
        create_baskets_df(spark, (0, 100_000), (0, 100_000), (5, 7))
    )
    assert values(groups.groupBy("group_id", "group_size").count()) == [
        (0, 100_000, 100_000)
    ]
    assert sum(pair_counts) == 99_999


def test_large_baskets_that_share_only_one_product_yield_no_pairs(spark, pair_counts):
    basket_pairs = spark.range(200 * 200).selectExpr(
        "id DIV 200 AS one", "id % 200 AS other"
    )
    sales = basket_pairs.selectExpr(
        "one AS customer_id",
        "timestamp_seconds(0) AS timestamp",
        "200 * least(one, other) + greatest(one, other) AS product_id",
    )
    assert baskets.find_frequent_pairs(sales).isEmpty()
    assert sum(pair_counts) == 0


def test_pairs_and_groups_are_exact_with_overlapping_large_baskets(spark, tmp_path):
    rng = random.Random(0)
    large = [
        rng.sample(range(n, n + 130), rng.randint(33, 90)) for n in range(0, 900, 60)
    ]
    small = [rng.sample(range(n, n + 9), 2) for n in range(1000)]
    small += [[n] for n in range(1000) for _ in range(rng.randint(5, 35))]
    rows = [
        make_sale(1, product, n)
        for n, basket in enumerate(large + small)
        for product in basket
    ]
    data_dir = write_shop_tables(tmp_path, raw_transactions=rows)
    for query, sql in (
        (products.product_groups, products.PRODUCT_GROUPS_SQL),
        (products.products_bought_together, products.BOUGHT_TOGETHER_SQL),
    ):
        assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def test_groups_are_exact_with_low_basket_size_threshold(spark, tables):
    data_dir = tables("sf0.001")
    groups = baskets.find_product_groups(
        common.load_sales(spark, data_dir), max_ordinary_lines=3
    )
    assert_same_rows(groups, run_sql(products.PRODUCT_GROUPS_SQL, data_dir))


def test_daily_requests_materialize_bounded_intermediate_results(spark, monkeypatch):
    daily = spark.range(5000).selectExpr(
        "format_string('%04d', id) AS date", "double(id * 37 % 5000) AS total_revenue"
    )
    request_log = spark.range(5000).selectExpr(
        "id AS request_id",
        "'daily' AS report",
        "2 AS day_count",
        "double(id) AS min_revenue",
    )

    def materialize_within_limit(df):
        materialized_df = scratch.materialize(df)
        assert materialized_df.count() <= 10_000
        return materialized_df

    monkeypatch.setattr(requests, "materialize", materialize_within_limit)
    expected = []
    for threshold in range(5000):
        matching_days = (
            f"{day:04d}" for day in range(4999, -1, -1) if day * 37 % 5000 >= threshold
        )
        expected += zip([threshold] * 2, (1, 2), matching_days)
    responses = requests.answer_daily_requests(request_log, daily)
    assert sorted(values(responses, "request_id", "row_position", "date")) == expected


def test_cluster_for_write_shuffles_only_unclustered_input(spark):
    df = spark.range(0, 2_000_000, numPartitions=4)
    clustered_df = df.withColumn("folder", expr("id div 1000000"))
    assert cluster_for_write(clustered_df, ["folder"]) is clustered_df
    unclustered_df = df.withColumn("folder", expr("IF(id % 2 = 0, 0, id % 100)"))
    repartitioned_df = cluster_for_write(unclustered_df, ["folder"])
    assert (
        repartitioned_df.select("folder", spark_partition_id()).distinct().count()
        < 51 + 8
    )
    assert get_max_partition_share(repartitioned_df) < 0.3


def test_daily_rollup_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, tables, capsys
):
    sales = common.load_sales(spark, tables("sf0.001"))
    plan = get_query_plan(
        reports.build_daily_report(rollups.daily_metrics(sales)), capsys
    )
    assert plan.count("PushedFilters") == 1
    assert "GreaterThan(revenue,0.0)" in plan
    assert "timestamp:" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


def test_distinct_products_per_customer_shuffle_only_id_columns(spark, tables, capsys):
    plan = get_query_plan(
        rollups.compute_customer_metrics(common.load_sales(spark, tables("sf0.001"))),
        capsys,
    )
    shuffles = re.findall(r"Exchange\nInput \[(\d+)\].*\nArguments: (.*)", plan)
    assert [
        int(num_columns) for num_columns, keys in shuffles if "product_id" in keys
    ] == [2]
    assert "Join" not in plan


def test_count_valid_sales_reads_one_column(spark, tables, capsys):
    count_df = rollups.count_valid_sales(common.load_history(spark, tables("sf0.001")))
    assert "ReadSchema: struct<revenue:float>" in get_query_plan(count_df, capsys)


def test_profile_columns_scans_once(spark, tables, capsys):
    profile = profile_columns(common.load_history(spark, tables("sf0.001")))
    assert get_query_plan(profile, capsys).count("ReadSchema") == 1


def test_daily_rankings_apply_partial_limit_before_shuffle(spark, tables, capsys):
    plan = get_query_plan(
        products.top_products_per_day(spark, tables("sf0.001")), capsys
    )
    assert "row_number(), 10, Partial" in plan


def test_scratch_space_uses_cluster_checkpoint_dir():
    mock_session = mock.Mock(**{"sparkContext.master": "yarn"})
    mock_session.sparkContext.getCheckpointDir.return_value = None
    mock_session.conf.get.return_value = "hdfs:///checkpoints"
    assert scratch.get_shared_folder(mock_session) == "hdfs:///checkpoints"
    mock_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_session)
