"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. The mix is a sequence of slots, one per block. Each
slot's source is chosen by mapping a golden-ratio sequence through the cumulative weights, so any
contiguous range of slots closely matches the target proportions. A source's n-th slot is then
assigned its n-th shuffled block.

Planning uses only ids and sizes. Neither a source nor the list of sources has to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import text_or_empty, split_into_words
from tallyhouse.operators.ordering import add_window_columns
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import stage

Weights = Mapping[str | None, float] | Sequence[float]

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_MAX_STEP_CANDIDATES = 100
_POINTS_PER_CELL = 16
_SLICES_PER_TASK = 4


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    Each row of ``pieces`` maps ``length`` words of a document, beginning at word ``start``, to word
    ``offset`` of ``slot`` in the source's ``epoch``. All indices are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix, weighted by ``source``, of ``budget_share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (0 if missing) or a list that is cycled
    over the sources in code point order. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others by weight. Targets are met to the nearest word, so only
    a source's last block can be partial. The plan depends on the rows and seed, not on partitioning.

    A null source is treated as its own source and sorts last. Text that is null or has no words has
    size 0 and is never sampled. Rows with the same id and source (null-safe) form one document, with
    their sizes summed. Long texts span multiple blocks. Other columns are ignored, and empty input
    produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget_share) < 0
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "weights and budget may not be negative, nor epochs and blocks empty"
        )
    doc_sizes = stage(
        docs.groupBy("doc_id", col("source").cast("string").alias("source")).agg(
            F.sum(size(split_into_words(text_or_empty()))).alias("size")
        )
    )
    sources = stage(
        _compute_source_targets(
            doc_sizes, weights, budget_share, max_epochs, block_words
        )
    )
    # Both join sides are materialised so that AQE can split the partition of a skewed source.
    renamed_sources = sources.withColumnRenamed("source", "name")
    documents = stage(
        doc_sizes.join(renamed_sources, expr("source <=> name")).drop("name")
    )
    pieces = _split_into_blocks(documents, block_words, seed).join(
        _build_schedule(sources, seed), ["source_no", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        pieces.select("slot", "offset", "doc_id", "source", "epoch", "start", "length"),
    )


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Return the documents with ``taken`` (words sampled) and ``first_slot`` (null if unsampled)."""
    sampled_counts = mix.pieces.groupBy(_document_key().alias("identity")).agg(
        F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
    )
    joined = mix.documents.join(
        sampled_counts, _document_key() == col("identity"), "left"
    )
    return joined.drop("identity").fillna({"taken": 0})


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once per time sampled, in schedule order.

    Copies are ordered by their first slot and offset. A document truncated by its source's target
    is included in full if at least half of it was sampled.
    """
    doc_epochs = mix.pieces.groupBy(_document_key().alias("identity"), "epoch").agg(
        F.sum("length").alias("taken"), F.min(struct("slot", "offset")).alias("place")
    )
    doc_sizes = mix.documents.select(_document_key().alias("identity"), "size")
    copies = (
        doc_epochs.join(doc_sizes, "identity")
        .filter("2 * taken >= size")
        .select("identity", "place.*")
    )
    return (
        docs.select(struct("*").alias("row"), _document_key().alias("identity"))
        .join(copies, "identity")
        .orderBy("slot", "offset")
        .select("row.*")
    )


def _document_key() -> Column:
    """Build the document join key. Wrapping it in a struct makes equality null-safe."""
    return struct("doc_id", col("source").cast("string").alias("source"))


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's index, size, target, word ``quota`` and number of ``blocks``."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = add_window_columns(
        totals, [isnull("source"), "source"], running={"source_no": lit(1)}
    )
    weight = col("weight")
    limit = max_epochs * col("source_size")
    # Water-filling: sources are exhausted in order of limit / weight. Assuming all earlier sources
    # are exhausted gives a candidate level (words per unit weight); the true level is the maximum.
    cumulative = add_window_columns(
        numbered.withColumn("weight", _source_weight(weights)),
        [coalesce(try_divide(limit, weight), lit(math.inf)), "source_no"],
        running={"limit_so_far": limit, "weight_so_far": weight},
        totals={"all_words": col("source_size"), "all_weight": weight},
    )
    remaining_words = budget_share * col("all_words") - (col("limit_so_far") - limit)
    remaining_weight = col("all_weight") - col("weight_so_far") + weight
    level = (
        cumulative.filter(weight > 0)
        .agg(F.max(try_divide(remaining_words, remaining_weight)))
        .first()[0]
    )

    target = least(limit.cast("double"), weight * (level or 0.0))
    quota = F.round(target).cast("long")
    return cumulative.select(
        "source",
        "source_no",
        "source_size",
        target.alias("target"),
        quota.alias("quota"),
        ceil(quota / block_words).alias("blocks"),
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_cycle = lit([float(weight) for weight in weights])
        return weight_cycle[((col("source_no") - 1) % len(weights)).cast("int")]
    by_source = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"),
        lit(list(by_source.values())).cast("array<double>"),
    )
    mapped_weight = coalesce(try_element_at(weight_map, col("source")), lit(0.0))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(mapped_weight)


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    num_epochs = ceil(col("quota") / col("source_size")).cast("int")
    doc_epochs = documents.filter("size > 0 AND quota > 0").withColumn(
        "epoch", explode(sequence(lit(0), num_epochs - 1))
    )
    sort_key = (col("epoch") + _uniform_hash(seed, "doc_id", "epoch")) / num_epochs
    with_offsets = _with_exclusive_prefix_sum(
        doc_epochs, sort_key, "doc_id", col("size"), "first_word"
    )

    block_start = col("block") * block_words
    start = greatest("first_word", block_start)
    end = least("end_word", block_start + block_words)
    blocks = expr(
        f"sequence(first_word DIV {block_words}, (end_word - 1) DIV {block_words})"
    )
    return (
        with_offsets.filter("first_word < quota")
        .withColumn("end_word", least(col("first_word") + col("size"), "quota"))
        .withColumn("block", explode(blocks))
        .withColumn("offset", start - block_start)
        .withColumn("start", start - col("first_word"))
        .withColumn("length", end - start)
    )


def _build_schedule(sources: DataFrame, seed: int) -> DataFrame:
    """Assign a ``source_no`` and ``block`` to every ``slot``."""
    block_counts = sources.filter("blocks > 0").select("source_no", "blocks")
    num_slots = block_counts.agg(F.sum("blocks")).first()[0] or 1
    cumulative = add_window_columns(
        block_counts, ["source_no"], running={"high": col("blocks")}
    )
    # Bin the intervals into cells to turn the range join into an equi-join.
    cells = expr(
        f"sequence(low DIV {_POINTS_PER_CELL}, (high - 1) DIV {_POINTS_PER_CELL})"
    )
    intervals = cumulative.withColumn("low", col("high") - col("blocks"))
    point = (
        col("id").cast("decimal(19, 0)")
        * _find_golden_ratio_step(num_slots)
        % num_slots
    ).cast("long")
    assignments = stage(
        sources.sparkSession.range(num_slots)
        .select(col("id").alias("slot"), point.alias("point"))
        .join(
            intervals.withColumn("cell", explode(cells)),
            expr(
                f"point DIV {_POINTS_PER_CELL} = cell AND low <= point AND point < high"
            ),
        )
        .select("source_no", "slot", (col("point") - col("low")).alias("block"))
    )
    one = lit(1)
    ranked_slots = _with_exclusive_prefix_sum(
        assignments.drop("block"), col("slot") / num_slots, "slot", one, "rank"
    )
    random_key = _uniform_hash(seed, "source_no", "block")
    ranked_blocks = _with_exclusive_prefix_sum(
        assignments.drop("slot"), random_key, "block", one, "rank"
    )
    return ranked_slots.join(ranked_blocks, ["source_no", "rank"])


def _find_golden_ratio_step(num_slots: int) -> int:
    """Find a step coprime to ``num_slots`` and close to ``num_slots`` divided by the golden ratio.

    A coprime step visits every point once, so each source gets exactly its share of slots. Smaller
    continued fraction terms of step / num_slots spread consecutive points more evenly.
    """

    def sum_continued_fraction_terms(step: int) -> int:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(num_slots * _GOLDEN_SECTION)
    candidates = range(
        max(1, ideal_step - _MAX_STEP_CANDIDATES), ideal_step + _MAX_STEP_CANDIDATES
    )
    coprime_steps = (step for step in candidates if math.gcd(step, num_slots) == 1)
    return min(
        coprime_steps,
        key=lambda step: (sum_continued_fraction_terms(step), abs(step - ideal_step)),
    )


def _uniform_hash(seed: int, *columns: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 24) / float(2**40)


def _with_exclusive_prefix_sum(
    df: DataFrame, sort_key: Column, tiebreaker: str, value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per source, ordered by ``sort_key`` in [0, 1).

    The key range is split into slices that are summed in parallel; only slice totals are combined.
    """
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sliced = df.withColumn("place", sort_key).withColumn(
        "slice", floor(col("place") * num_slices)
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    source_window = (
        Window.partitionBy("source_no").orderBy("slice").rowsBetween(*preceding_rows)
    )
    slice_offsets = sliced.groupBy("source_no", "slice").agg(
        F.sum(F.sum(value)).over(source_window).alias("carried")
    )
    slice_window = (
        Window.partitionBy("source_no", "slice")
        .orderBy("place", tiebreaker)
        .rowsBetween(*preceding_rows)
    )
    total = coalesce("carried", lit(0)) + coalesce(
        F.sum(value).over(slice_window), lit(0)
    )
    return sliced.join(slice_offsets, ["source_no", "slice"]).select(
        *df.columns, total.alias(output_col)
    )
