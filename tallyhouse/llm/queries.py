"""Predefined reports for the corpus operators, run on a folder of ``<table>.parquet`` tables.

Each query applies one operator to a full table with typical parameters, and summarises the
resulting texts, spans or files in a few columns that are easy to audit.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
)

from tallyhouse.llm.entities import PII_ENTITY_KINDS
from tallyhouse.llm.language_id import identify_languages, train_language_identifier
from tallyhouse.llm.language_model import score_texts, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.minhash import MinHashScheme
from tallyhouse.llm.mixing import plan_mix, count_sampled_words
from tallyhouse.llm.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.neighbours import build_index, find_nearest_neighbours
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.quality import BASE_RULES, evaluate_quality
from tallyhouse.llm.sanitising import GENERALISED, REMOVED, sanitise
from tallyhouse.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import load_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 1024


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences and its best match, with category and offsets."""
    scanned = scan_licenses(load_table(spark, data_dir, "documents"))
    best_match = get(
        "matches", array_position("matches.dice", array_max("matches.dice")) - 1
    )
    return scanned.withColumn("closest", best_match).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        *(
            f"closest.{name}"
            for name in ("license", "category", "dice", "start", "end")
        ),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    vectors = load_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split and a unigram baseline."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE
    split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM split
        UNION ALL SELECT doc_id, words[1] FROM split WHERE len(words) = 1
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
    ),
    reached AS (
        SELECT doc_id AS origin, doc_id FROM documents
        UNION SELECT origin, other FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(origin) AS component_id,
           doc_id = min(origin) AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    docs = load_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHashScheme(shingle_words=2))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a data mix the size of the corpus."""
    mix = plan_mix(load_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return count_sampled_words(mix).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, a hash of the PII spans, and all masked spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    pii_kinds = [kind.name for kind in PII_ENTITY_KINDS]
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitise(docs).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        sha2(format_spans(pii_kinds), 256).alias("base_sha256"),
        format_spans([*pii_kinds, GENERALISED, REMOVED]).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and span count with a model trained on a 75% split."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics and filter results.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = lit([rule.name for rule in BASE_RULES])
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_quality(docs).select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


ARCHIVED_PAGES_SQL = f"""
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string(list_transform(range(32), lambda n: '{ascii_uppercase}234567'[
               1 + CAST('0b' || substr(unhex(sha1(payload))::BIT::TEXT, 5 * n + 1, 5) AS INT)
           ]), '') AS payload_digest,
           IF(page_id = first_id, 'response', 'revisit') AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages
    )
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and report each page's record."""
    folder = create_scratch_folder(spark, "warc")
    write_warc(load_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed sequences and its token id checksum."""
    docs = load_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
