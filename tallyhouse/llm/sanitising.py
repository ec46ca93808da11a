"""Information-theoretic text sanitisation using only DataFrame operations.

Masking an address is not enough if it can be inferred from a nearby word. Following Sánchez
and Batet, "C-sanitized" (2016), a term t discloses a protected entity c if it carries most of the
entity's information content:

    PMI(c; t) = log(p(c, t) / (p(c) p(t)))  >=  max_disclosure * -log p(c)

Probabilities are relative document frequencies over the whole corpus. A disclosing term is
generalised to a prefix, such as ``941*``, if that stays below the threshold, and removed otherwise.

Only texts that mention an entity are shuffled, and counts are partially aggregated before the
shuffle. Joins on frequent terms and entities use staged tables, so adaptive query execution (AQE)
can split the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import let, text_or_empty
from tallyhouse.llm.entities import PII_ENTITY_KINDS, EntityKind
from tallyhouse.sources.scratch import stage

GENERALISED, REMOVED = "generalised", "removed"

_TERM = r"[\p{L}\p{M}\p{N}]++"
_SPAN_FIELDS = ("start", "end", "kind", "replacement")
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, replacement: string>>"
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses an entity.

    A term and an entity co-occur when they appear in the same document, at any distance. They must
    co-occur in at least ``min_documents`` documents, since one is not enough evidence. A
    generalised term keeps its first ``stem_length`` characters.
    """

    max_disclosure: float = 0.9
    min_documents: int = 2
    stem_length: int = 3


def sanitise(
    docs: DataFrame,
    kinds: Sequence[EntityKind] = PII_ENTITY_KINDS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Mask protected entities in ``text``, and any terms in the same text that disclose them.

    Adds ``spans``, a sorted array with the ``start``, exclusive ``end``, ``kind`` and
    ``replacement`` of each match. Offsets are in code points of the original text. Each kind is
    matched separately, so spans can overlap, in which case one placeholder replaces the merged
    range. The disclosure threshold is inclusive.

    Texts without entities, including null and empty ones, are returned unchanged with no spans.
    Long texts are not truncated. Each row is a separate document, including duplicates, and no id
    column is required. Other columns are preserved, but an existing ``spans`` column is
    overwritten. Empty input produces empty output.
    """
    rows = docs.drop("spans").select(
        struct("*").alias("row"), text_or_empty().alias("text")
    )
    has_entity = reduce(or_, (kind.occurs_in(col("text")) for kind in kinds))
    # Stage the rows so that the generated ids stay stable across later task retries.
    sensitive_docs = stage(
        rows.filter(has_entity).withColumn("doc", monotonically_increasing_id())
    )
    mentions = stage(
        reduce(
            DataFrame.union, (_find_mentions(sensitive_docs, kind) for kind in kinds)
        )
    )
    terms = (
        _find_matches(sensitive_docs, _TERM)
        .withColumn("term", lower("match"))
        .drop("match")
    )

    entities = stage(_find_recurring_entities(mentions, policy))
    disclosures = stage(_find_disclosing_terms(sensitive_docs, entities, rows, policy))
    spans = mentions.select("doc", *_SPAN_FIELDS).union(
        _find_term_spans(terms, mentions, entities, disclosures, policy).select(
            "doc", *_SPAN_FIELDS
        )
    )
    clean_docs = rows.filter(~has_entity).select(
        "row.*", array().cast(_SPANS_TYPE).alias("spans")
    )
    return clean_docs.union(_apply_replacements(sensitive_docs, spans))


def _find_matches(docs: DataFrame, pattern: str) -> DataFrame:
    """Return each regex ``match`` with its ``start`` and ``end`` offsets.

    Offsets come from a running sum of the lengths of the matches and the gaps between them.
    """
    matches = regexp_extract_all("text", lit(pattern), 0)
    gap_lengths = transform(split("text", pattern), lambda gap: length(gap))
    pairs = docs.select(
        "doc", posexplode(arrays_zip(matches, gap_lengths)).alias("place", "pair")
    )
    match_rows = pairs.select(
        "doc", "place", col("pair")["0"].alias("match"), col("pair")["1"].alias("gap")
    ).filter(isnotnull("match"))
    window = (
        Window.partitionBy("doc")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return match_rows.withColumn(
        "end", F.sum(col("gap") + length("match")).over(window)
    ).select("doc", (col("end") - length("match")).alias("start"), "end", "match")


def _find_mentions(sensitive_docs: DataFrame, kind: EntityKind) -> DataFrame:
    matches = _find_matches(
        sensitive_docs.filter(col("text").rlike(kind.clue)), kind.pattern
    )
    return matches.filter(kind.check(col("match"))).select(
        "doc",
        "start",
        "end",
        lit(kind.name).alias("kind"),
        lit(f"[{kind.name.upper()}]").alias("replacement"),
        xxhash64(lit(kind.name), kind.identity(col("match"))).alias("entity"),
    )


def _find_recurring_entities(
    mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return (``doc``, ``entity``) pairs for entities that meet the minimum document frequency.

    ``entity_docs`` holds that frequency. Entities that occur in exactly the same documents are
    disclosed by the same terms, so they share one id. This keeps the cost linear for duplicates of
    a long address list.
    """
    doc_entities = mentions.select("doc", "entity")
    recurring = stage(
        doc_entities.distinct()
        .groupBy("entity")
        .agg(count("*").alias("entity_docs"), bit_xor(xxhash64("doc")).alias("doc_set"))
        .filter(col("entity_docs") >= policy.min_documents)
    )
    joined = doc_entities.join(recurring, "entity")
    return joined.select(
        "doc", col("doc_set").alias("entity"), "entity_docs"
    ).distinct()


def _generalise_term(term: Column, policy: DisclosurePolicy) -> Column:
    return concat(substring(term, 1, policy.stem_length), lit("*"))


def _explode_term_forms(policy: DisclosurePolicy) -> Column:
    """Explode ``text`` into one ``form`` row per distinct term and distinct generalisation."""

    def append_generalisations(terms: Column) -> Column:
        generalised = transform(terms, lambda term: _generalise_term(term, policy))
        return concat(terms, array_distinct(generalised))

    raw_terms = regexp_extract_all("text", lit(_TERM), 0)
    terms = array_distinct(transform(raw_terms, lambda term: lower(term)))
    return explode(let(terms, append_generalisations)).alias("form")


def _find_disclosing_terms(
    sensitive_docs: DataFrame,
    entities: DataFrame,
    rows: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return disclosing (``entity``, ``term``) pairs, flagged if the generalisation also discloses.

    A pair is pruned before counting only if it would stay below the threshold even at its maximum
    possible co-occurrence count, which is the smaller of the two document frequencies.
    """
    information_content = log(rows.count() / col("entity_docs"))

    def is_disclosing(joint_docs: Column) -> Column:
        pmi = information_content + log(joint_docs / col("form_docs"))
        has_min_support = joint_docs >= policy.min_documents
        return (
            has_min_support
            & (pmi > 0)
            & (pmi >= policy.max_disclosure * information_content)
        )

    form_counts = stage(
        rows.select(_explode_term_forms(policy))
        .groupBy("form")
        .agg(count("*").alias("form_docs"))
        .filter(col("form_docs") >= policy.min_documents)
    )
    disclosures = stage(
        sensitive_docs.select("doc", _explode_term_forms(policy))
        .join(form_counts, "form")
        .join(entities, "doc")
        .filter(is_disclosing(least("entity_docs", "form_docs")))
        .groupBy("entity", "form", "entity_docs", "form_docs")
        .agg(count("*").alias("joint_docs"))
        .filter(is_disclosing(col("joint_docs")))
        .select("entity", "form")
    )
    term = col("term")
    generalised = _generalise_term(col("term"), policy)
    unsafe_forms = disclosures.toDF("entity", "general").withColumn(
        "too_specific", lit(True)
    )
    return (
        disclosures.toDF("entity", "term")
        .filter(~term.endswith("*"))
        .withColumn("general", generalised)
        .join(unsafe_forms, ["entity", "general"], "left")
        .select("entity", "term", isnotnull("too_specific").alias("stem_discloses"))
    )


def _find_term_spans(
    terms: DataFrame,
    mentions: DataFrame,
    entities: DataFrame,
    disclosures: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return the spans of terms outside any mention that disclose an entity in the same document.

    Joining on the term first limits fan-out. A term only discloses entities mentioned in many of
    its documents, whereas a common entity can have any number of disclosing terms, each occurring
    in just a few of its documents.
    """
    candidates = stage(terms.join(disclosures, "term", "left_semi"))
    unsafe_terms = (
        candidates.select("doc", "term")
        .distinct()
        .join(disclosures, "term")
        .join(entities, ["doc", "entity"], "left_semi")
        .groupBy("doc", "term")
        .agg(bool_or("stem_discloses").alias("stem_discloses"))
    )
    should_remove = col("stem_discloses") | (length("term") <= policy.stem_length)
    generalised = _generalise_term(col("term"), policy)
    return (
        _drop_terms_overlapping_mentions(
            candidates.join(unsafe_terms, ["doc", "term"]), mentions
        )
        .withColumn("kind", when(should_remove, REMOVED).otherwise(GENERALISED))
        .withColumn(
            "replacement", when(should_remove, "[REMOVED]").otherwise(generalised)
        )
    )


def _drop_terms_overlapping_mentions(
    terms: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Drop terms that overlap an entity mention.

    A term is kept if every mention starting before the term ends also ends by the term's start.
    """
    intervals = mentions.select(
        "doc", col("start").alias("place"), col("end").alias("closes")
    )
    return (
        terms.withColumn("place", col("end") - 1)
        .unionByName(intervals, allowMissingColumns=True)
        .withColumn(
            "closes", F.max("closes").over(Window.partitionBy("doc").orderBy("place"))
        )
        .filter("term IS NOT NULL AND coalesce(closes, 0) <= start")
        .select(terms.columns)
    )


def _apply_replacements(sensitive_docs: DataFrame, spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc").orderBy(*_SPAN_FIELDS)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    edit = struct(struct(*_SPAN_FIELDS).alias("span"), "resume")
    edits = (
        spans.withColumn("resume", coalesce(prev_max_end, lit(0)))
        .groupBy("doc")
        .agg(sort_array(collect_list(edit)).alias("edits"), F.max("end").alias("tail"))
    )

    def apply_edits(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.slice(
                characters, (start + 1).cast("int"), (end - start).cast("int")
            )
            return array_join(segment, "")

        def render_edit(edit: Column) -> Column:
            resume_offset, span = edit["resume"], edit["span"]
            replaced = concat(
                slice_text(resume_offset, span["start"]), span["replacement"]
            )
            return when(span["start"] >= resume_offset, replaced)

        tail = slice_text(col("tail"), size(characters))
        return concat_ws("", transform("edits", render_edit), tail)

    masked_text = let(split("text", ""), apply_edits)
    return (
        sensitive_docs.join(edits, "doc")
        .select(col("row").withField("text", masked_text).alias("row"), "edits")
        .select("row.*", col("edits.span").alias("spans"))
    )
