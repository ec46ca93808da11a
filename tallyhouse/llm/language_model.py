"""Text scoring with a log-bilinear language model trained on the full corpus.

Each text is tokenised into ASCII-lowercased words plus one end token. The vocabulary is unbounded,
so the model has two levels. The neural level predicts a symbol: the end token, one of the most
frequent words, or a suffix class for any other word. Within a class, probability is proportional to
exact word counts with additive smoothing of 0.5, and a further 0.5 is reserved for unseen words.

Training uses iterative parameter mixing (McDonald et al., 2010): in each round, every task trains a
copy of the shared model on its partition, and the results are averaged, weighted by token count.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.log_bilinear import (
    LogBilinear,
    NextSymbolTable,
    build_context_windows,
)
from tallyhouse.llm.words import (
    Words,
    hash_strings,
    merge_counts,
    lookup_indices,
    split_words,
    run_offsets,
    iter_text_chunks,
    word_counts,
)
from tallyhouse.sources.scratch import stage

END_TOKEN = ""
SMOOTHING = 0.5

_SUFFIX_LENGTH = 3
_MAX_COMMON_WORD_LENGTH = 64
_FIRST_BATCH = 256
_BATCH_GROWTH = 1.02
_LARGEST_BATCH = 8192


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each of the ``epochs`` is one pass over the corpus, split into ``rounds`` shards. Counts for up
    to ``common_words`` words are shipped in the task closure; the rest are looked up with a join.
    """

    word_symbols: int = 1535
    ending_symbols: int = 512
    features: int = 15
    noise_draws: int = 8
    learning_rate: float = 0.1
    epochs: int = 1
    rounds: int = 2
    common_words: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from words to symbol ids.

    ``listed`` holds the end token followed by the frequent words, which take the first ids. All
    other words are hashed into ``endings`` suffix classes.
    """

    listed: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.listed) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
        classes = (hash_strings(suffixes.dictionary) % self.endings).astype(np.int32)
        indices = lookup_indices(words, self.listed)
        return np.where(
            indices >= 0,
            indices,
            len(self.listed) + classes[suffixes.indices.to_numpy()],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    ``counts`` holds every training ``word`` and its ``count``; ``common`` is the frequent subset.
    ``masses`` holds the sum of smoothed word counts for each symbol.
    """

    counts: DataFrame
    common: pa.Table
    tokens: int
    distinct_tokens: int
    symbols: Vocabulary
    masses: np.ndarray
    next_symbol: NextSymbolTable


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on all tokens in ``docs``. A null text counts as one end token.

    Frequency ties are broken by code point order. Training on empty input gives a uniform
    distribution over symbols.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    counts_df = stage(_count_tokens(texts_df))
    n_tokens, n_distinct_tokens = counts_df.agg(F.sum("count"), count("*")).first()
    common_counts = _select_common_words(counts_df, n_tokens or 0, config.common_words)
    top_words = [
        word
        for word in common_counts["word"][: config.word_symbols + 1].to_pylist()
        if word != END_TOKEN
    ]
    vocab = Vocabulary(
        pa.array([END_TOKEN, *top_words[: config.word_symbols]]), config.ending_symbols
    )
    masses = _compute_symbol_masses(counts_df, vocab)

    network = LogBilinear.untrained(masses / masses.sum(), config.features, config.seed)
    for step in range(config.epochs * config.rounds):
        shard_df = texts_df.filter(
            pmod(xxhash64("doc_id"), lit(config.rounds)) == step % config.rounds
        )
        network = _train_round(shard_df.select("text"), vocab, network, config, step)
    return LanguageModel(
        counts_df,
        common_counts,
        n_tokens or 0,
        n_distinct_tokens,
        vocab,
        masses,
        network.normalised(),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under
    a smoothed unigram baseline that ignores context. ``n_known`` counts tokens seen in training.

    A null or empty text counts as one end token, and texts are never truncated. Rows with null or
    duplicate ids are kept, other columns are ignored, and empty input produces empty output.
    """
    # Materialise the rows so that the generated ids stay stable across task retries.
    partial_scores_df = stage(
        _score_locally(docs, model).withColumn("row", monotonically_increasing_id())
    )
    # Rare words were scored as unseen; add a correction for those that occurred in training.
    corrections_df = (
        partial_scores_df.select("row", explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_logs"),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_logs", lit(0.0))
    total_mass = model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    score = log_counts + col("log_symbols")
    return partial_scores_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenise(chunk: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(chunk["text"]))


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_text_chunks(batches):
            chunk_counts = word_counts(_tokenise(chunk))
            yield chunk_counts
            yield pa.table([[END_TOKEN], [len(chunk)]], chunk_counts.schema)

    partial_counts_df = texts_df.select("text").mapInArrow(
        lambda batches: merge_counts(count_per_chunk(batches)),
        "word string, count bigint",
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _select_common_words(
    counts_df: DataFrame, n_tokens: int, max_words: int
) -> pa.Table:
    """Return the end token followed by the most frequent short words.

    Rare words are filtered out first to avoid sorting them.
    """
    is_eligible = (col("count") >= n_tokens / (20 * max(max_words, 1))) & (
        octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    is_word = col("word") != END_TOKEN
    ranked_df = counts_df.filter(is_eligible | ~is_word).orderBy(
        is_word, desc("count"), "word"
    )
    return ranked_df.limit(max_words + 1).toArrow().combine_chunks()


def _compute_symbol_masses(counts_df: DataFrame, vocab: Vocabulary) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(len(vocab))
        for batch in batches:
            np.add.at(
                masses, vocab.of(batch["word"]), batch["count"].to_numpy() + SMOOTHING
            )
        yield pa.record_batch({"symbol": np.arange(len(vocab)), "mass": masses})

    masses_df = (
        counts_df.mapInArrow(aggregate_partition, "symbol bigint, mass double")
        .groupBy("symbol")
        .sum("mass")
    )
    masses = np.zeros(len(vocab))
    masses[len(vocab.listed) :] = SMOOTHING
    for symbol, mass in masses_df.collect():
        masses[symbol] += mass
    return np.maximum(masses, SMOOTHING)


def _train_round(
    texts_df: DataFrame,
    vocab: Vocabulary,
    initial_network: LogBilinear,
    config: TrainingConfig,
    step: int,
) -> LogBilinear:
    columns = [f"c{i}" for i in range(2 * initial_network.weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = copy.deepcopy(initial_network)
        n_tokens = 0
        batch_size = _FIRST_BATCH
        for chunk in iter_text_chunks(batches):
            words = _tokenise(chunk)
            trigrams = build_context_windows(
                vocab.of(words.distinct)[words.codes], words.per_text
            )
            rng = np.random.default_rng([config.seed, step, int(trigrams.sum())])
            trigrams = trigrams.take(rng.permutation(len(trigrams)), axis=0)
            n_tokens += len(trigrams)
            while len(trigrams):
                batch = trigrams[:batch_size]
                trigrams = trigrams[batch_size:]
                noise = network.draw_noise(len(batch), config.noise_draws, rng)
                network.learn(batch, noise, config.learning_rate)
                batch_size = min(int(batch_size * _BATCH_GROWTH), _LARGEST_BATCH)
        if n_tokens:
            state = np.hstack([network.weights, network.squares]).T.astype(
                float, order="C"
            )
            row_ids = np.arange(state.shape[1])
            arrays = [row_ids, np.full(len(row_ids), n_tokens), *(state * n_tokens)]
            yield pa.record_batch(arrays, ["row", "tokens", *columns])

    schema = ", ".join(
        ["row bigint", "tokens bigint", *(f"{name} double" for name in columns)]
    )
    weighted_means = [
        expr(f"sum({name}) / sum(tokens)").alias(name) for name in columns
    ]
    averaged = (
        texts_df.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(*weighted_means)
        .toArrow()
        .sort_by("row")
    )
    if not len(averaged):
        return initial_network
    weights, squared_grads = np.hsplit(
        np.column_stack(averaged.select(columns).columns), 2
    )
    return LogBilinear(
        initial_network.unigram,
        weights.astype(np.float32),
        squared_grads.astype(np.float32),
    )


def _score_locally(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute map-side partial scores and list the ``rare_words`` whose counts require a join."""
    vocab = model.symbols
    next_symbol = model.next_symbol
    log_masses = np.log10(model.masses)
    common_words = model.common["word"].combine_chunks()
    # Append a sentinel so that a lookup miss (index -1) maps to a count of 0.
    common_counts = np.append(model.common["count"].to_numpy(), 0)
    end_count = int(
        common_counts[lookup_indices(pa.array([END_TOKEN]), common_words)[0]]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _tokenise(chunk)
            trigrams = build_context_windows(
                vocab.of(words.distinct)[words.codes], words.per_text
            )
            log_symbols = (
                next_symbol.log10_probabilities(trigrams) - log_masses[trigrams[:, 2]]
            )
            counts = common_counts[lookup_indices(words.distinct, common_words)]
            log_counts = np.log10(counts + SMOOTHING)[words.codes]
            is_rare = (counts == 0)[words.codes]
            n_rare = np.bincount(words.text_of[is_rare], minlength=len(chunk))
            rare_offsets = np.append(0, np.cumsum(n_rare)).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": words.per_text + 1,
                    "n_common": words.per_text - n_rare + (end_count > 0),
                    "log_counts": np.bincount(words.text_of, log_counts, len(chunk))
                    + math.log10(end_count + SMOOTHING),
                    "log_symbols": np.add.reduceat(
                        log_symbols, run_offsets(words.per_text + 1)
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, words.distinct.take(words.codes[is_rare])
                    ),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        score_partition,
        "doc_id bigint, n_tokens bigint, n_common bigint, log_counts double, log_symbols double,"
        " rare_words array<string>",
    )
