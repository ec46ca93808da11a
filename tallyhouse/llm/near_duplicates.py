"""Near-duplicate document detection using MinHash LSH and connected components.

Buckets are never truncated or expanded into all pairs:

1. Deduplicate documents with identical shingle sets.
2. Compare each member of an LSH bucket with the bucket's leader (its most representative member)
   only. This connects a near-duplicate group of any size with a linear number of edges.
3. In buckets that still span multiple components, look for cross-component edges by comparing
   members outside the largest component with the other components.
4. Before step 3, split large buckets (e.g. documents quoting the same passage) losslessly using
   the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection" (2008): similar sets share one of their rarest shingles, and its rank bounds their
   overlap.

Candidate pairs are filtered by signature, then verified on the full shingle sets. Hot keys occur
only in aggregations with map-side partial aggregation and in joins that AQE splits for skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.lookups import aggregate_by_key
from tallyhouse.llm.minhash import (
    MinHashScheme,
    compute_shingles,
    signatures_agree,
    sketch_texts,
)
from tallyhouse.llm.stars import star_components
from tallyhouse.session import small_arrow_batches
from tallyhouse.sources.scratch import stage

# Buckets with more members than this are split before the cross-component search.
LARGE_BUCKET_THRESHOLD = 8
# Number of bucket members per task in the cross-component search.
BLOCK_SIZE = 1024
# Broadcast id lists up to this size to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000


def find_near_duplicate_groups(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are connected if the Jaccard similarity of their shingle sets is at or above the
    threshold. ``component_id`` is the minimum id in the connected component, and ``kept`` is true
    for the document with that id.

    Text that is null or has no words never matches. Neither does a row with a null id, which is kept
    with a null component. Rows sharing an id form one document that can match on any of its texts,
    and each gets an output row. Texts are never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    texts = _select_texts(docs)
    sketches = _stage_in_small_batches(sketch_texts(texts, scheme))
    return sketches.join(
        _find_component_roots(texts, sketches, scheme), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all columns unchanged.

    Rows with the same id and text are deduplicated, keeping an arbitrary one.
    """
    texts = _select_texts(docs)
    sketches = _stage_in_small_batches(sketch_texts(texts, scheme))
    retained_docs = _filter_by_id(
        docs,
        _find_component_roots(texts, sketches, scheme).select("doc_id"),
        "left_anti",
    )
    duplicate_ids = (
        sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    deduplicated = _filter_by_id(
        retained_docs, duplicate_ids, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return _filter_by_id(retained_docs, duplicate_ids, "left_anti").union(deduplicated)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def _stage_in_small_batches(df: DataFrame) -> DataFrame:
    with small_arrow_batches(df.sparkSession):
        return stage(df)


def _find_component_roots(
    texts: DataFrame, sketches: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return ``doc_id`` and ``root`` (the component's minimum id) for each non-root document."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    ]
    unique_sketches = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
    )
    canonical_ids = unique_sketches.select(
        "digest", col("doc_id").alias("other_doc_id")
    )
    exact_match_edges = valid_sketches.join(canonical_ids, "digest").select(
        "doc_id", "other_doc_id"
    )

    members = _find_shared_bucket_members(unique_sketches)
    candidate_texts = _filter_by_id(
        texts, members.select("doc_id").distinct(), "left_semi"
    )
    shingle_sets = _stage_in_small_batches(
        compute_shingles(candidate_texts, scheme).distinct()
    )

    def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(
            _filter_by_signature_agreement(pairs, unique_sketches, scheme),
            shingle_sets,
            scheme,
        )

    leader_edges = filter_similar_pairs(_pair_with_bucket_leaders(members))
    roots = star_components(exact_match_edges.union(leader_edges)).toDF(
        "doc_id", "root"
    )
    cross_pairs = _pair_across_components(
        _find_unresolved_buckets(members, roots, shingle_sets, scheme), scheme
    )
    merged_roots = star_components(
        filter_similar_pairs(cross_pairs).select("component", "other_component")
    )
    return (
        roots.join(merged_roots.toDF("root", "new_root"), "root", "left")
        .select("doc_id", coalesce("new_root", "root").alias("root"))
        .union(merged_roots)
    )


def _find_shared_bucket_members(sketches: DataFrame) -> DataFrame:
    postings = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = aggregate_by_key(postings, "bucket", bucket_size=count("*"))
    return stage(postings.join(buckets.filter("bucket_size > 1"), "bucket"))


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's leader, the member with the largest sum of bucket sizes.

    The leader is the most representative of its group, so it is the most likely to match the rest.
    """
    total_bucket_size = F.sum("bucket_size").over(Window.partitionBy("doc_id"))
    leader = min_by("doc_id", struct(-col("company"), "doc_id"))
    leaders = aggregate_by_key(
        members.withColumn("company", total_bucket_size), "bucket", other_doc_id=leader
    )
    pairs = members.join(leaders, "bucket").select("doc_id", "other_doc_id")
    return pairs.filter("doc_id != other_doc_id")


def _find_unresolved_buckets(
    members: DataFrame, roots: DataFrame, shingle_sets: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the members of multi-component buckets, re-bucketing large ones by rare shingles.

    ``shareable`` is an upper bound on the overlap with a candidate first seen in that bucket.
    """
    with_components = stage(
        members.filter("bucket_size > 2")
        .join(roots, "doc_id", "left")
        .withColumn("component", coalesce("root", "doc_id"))
    )
    bucket_flags = aggregate_by_key(
        with_components, "bucket", mixed=F.min("component") < F.max("component")
    )
    unresolved = with_components.join(
        bucket_flags.filter("mixed"), "bucket", "left_semi"
    )
    is_large = col("bucket_size") > LARGE_BUCKET_THRESHOLD
    large_bucket_docs = (
        unresolved.filter(is_large).select("doc_id", "component").distinct()
    )
    by_shingle = _bucket_by_rarest_shingles(
        shingle_sets.join(large_bucket_docs, "doc_id"), scheme
    )
    by_band = unresolved.filter(~is_large).withColumn("shareable", col("n_shingles"))
    return stage(by_shingle.union(by_band.select(by_shingle.columns)))


def _bucket_by_rarest_shingles(
    shingle_sets: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Bucket each document by every shingle that could be the rarest one it shares with a match."""
    set_columns = {
        "n_shingles": size("shingles").cast("long"),
        "set": xxhash64("shingles"),
    }
    shingles = shingle_sets.withColumns(set_columns).withColumn(
        "bucket", explode("shingles")
    )
    # Shingles found in only one component add no edges. They rank first and consume prefix positions.
    count_if_shared = when(F.min("component") < F.max("component"), count("*"))
    shared_shingles = aggregate_by_key(
        shingles, "bucket", frequency=count_if_shared
    ).filter("frequency IS NOT NULL")
    frequency_window = Window.partitionBy("doc_id", "set").orderBy(
        desc("frequency"), "bucket"
    )
    return (
        shingles.join(shared_shingles, "bucket")
        .withColumn("shareable", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * shareable >= {scheme.threshold_percent} * n_shingles")
        .select("bucket", "doc_id", "component", "n_shingles", "shareable")
    )


def _pair_across_components(members: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Pair members outside a bucket's largest component with candidates from other components."""
    percent = scheme.threshold_percent

    def reaches_threshold(overlap: str, other_size: str) -> str:
        return f"{100 + percent} * {overlap} >= {percent} * (n_shingles + {other_size})"

    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("members"), F.min("n_shingles").alias("smallest"))
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            max_by("component", "members").alias("largest"),
            F.min("smallest").alias("smallest"),
            ceil(F.sum("members") / BLOCK_SIZE).alias("blocks"),
        )
    )
    candidates = members.join(
        stage(bucket_stats.filter("components > 1")), "bucket"
    ).filter(reaches_threshold("shareable", "smallest"))
    replicated = candidates.filter("component != largest").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    salted = _with_other_prefix(
        candidates.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
    )
    return (
        replicated.join(salted, expr("bucket = other_bucket AND block = other_block"))
        .filter("other_component = largest OR other_component < component")
        .filter(
            reaches_threshold("least(shareable, other_shareable)", "other_n_shingles")
        )
        .select("doc_id", "other_doc_id", "component", "other_component")
    )


def _filter_by_signature_agreement(
    pairs: DataFrame, sketches: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    with_signatures = _join_both_sides(
        pairs.distinct(), sketches.select("doc_id", "signature")
    )
    is_match = signatures_agree("signature", "other_signature", scheme)
    return with_signatures.filter(is_match).select(pairs.columns)


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    is_similar = (
        100 + scheme.threshold_percent
    ) * overlap >= scheme.threshold_percent * total_size
    return (
        _join_both_sides(pairs, shingle_sets)
        .filter(is_similar & (total_size > 0))
        .select(pairs.columns)
    )


def _join_both_sides(pairs: DataFrame, doc_features: DataFrame) -> DataFrame:
    return pairs.join(doc_features, "doc_id").join(
        _with_other_prefix(doc_features), "other_doc_id"
    )


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    filter_ids = ids.toDF("listed_id")
    if filter_ids.count() <= MAX_BROADCAST_IDS:
        filter_ids = broadcast(filter_ids)
    return docs.join(filter_ids, docs["doc_id"] == filter_ids["listed_id"], how)


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
