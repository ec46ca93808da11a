"""Log-bilinear next-symbol model trained with noise-contrastive estimation (NCE).

Implements Mnih and Hinton (2007) with diagonal context matrices: the predicted embedding is the
position-weighted sum of the two preceding symbols' embeddings, and each candidate symbol is scored
by the dot product of its target embedding with that prediction. Following Mnih and Teh (2012),
training avoids normalisation by learning to distinguish the true next symbol from noise sampled
from the unigram distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BOUNDARY = 0

_CONTEXT = 2
_TOKENS_PER_NOISE_DRAW = 32
_ROWS_PER_PRODUCT = 256
_TOKENS_PER_PRODUCT = 16_384


@dataclass
class LogBilinear:
    """Model parameters and optimiser state.

    ``weights`` stacks the context embeddings, target embeddings and position weights. The last
    target dimension is a bias, added to the log of the symbol's ``unigram`` probability.
    ``squares`` accumulates the squared gradients for AdaGrad.
    """

    unigram: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, embedding_dim: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts the unigram distribution in every context."""
        vocab_size = len(unigram)
        weights = np.zeros((2 * vocab_size + _CONTEXT, embedding_dim + 1), np.float32)
        weights[vocab_size:-_CONTEXT, :-1] = np.random.default_rng(seed).normal(
            0, 0.1, (vocab_size, embedding_dim)
        )
        weights[-_CONTEXT:, :-1] = 1
        return cls(unigram, weights, np.ones_like(weights))

    def learn(
        self, trigrams: np.ndarray, noise: np.ndarray, learning_rate: float
    ) -> None:
        """Run one AdaGrad step on a batch. Each group of trigrams shares one row of ``noise``."""
        vocab_size = len(self.unigram)
        dim = self.weights.shape[1]
        n_groups, n_samples = noise.shape
        # Pad the last group to full size and mask out the padding rows.
        mask = (np.arange(n_groups * _TOKENS_PER_NOISE_DRAW) < len(trigrams)).astype(
            np.float32
        )
        second_last, last, target = np.resize(trigrams, (len(mask), 3)).T
        position_weights = self.weights[-_CONTEXT:]
        context = self.weights.take(second_last, axis=0), self.weights.take(
            last, axis=0
        )
        predicted = context[0] * position_weights[0] + context[1] * position_weights[1]
        predicted[:, -1] = 1
        grouped = predicted.reshape(n_groups, -1, dim)
        target_emb = self.weights.take(vocab_size + target, axis=0)
        noise_emb = self.weights[vocab_size + noise]

        # The unigram term of the score cancels against the noise distribution.
        noise_log_odds = np.float32(np.log(n_samples))
        target_score_grad = mask * _sigmoid(
            noise_log_odds - np.einsum("ij,ij->i", predicted, target_emb)
        )
        noise_score_grad = -_sigmoid(
            grouped @ noise_emb.transpose(0, 2, 1) - noise_log_odds
        )
        noise_score_grad *= mask.reshape(n_groups, -1, 1)
        predicted_grad = target_score_grad[:, None] * target_emb + (
            noise_score_grad @ noise_emb
        ).reshape(-1, dim)

        # Avoid zeros_like: add.at is 25x slower with a dtype copied from an unpickled array.
        gradient = np.zeros(self.weights.shape, np.float32)
        _scatter_add_rows(
            gradient, vocab_size + target, target_score_grad[:, None] * predicted
        )
        _scatter_add_rows(
            gradient,
            vocab_size + noise.ravel(),
            noise_score_grad.transpose(0, 2, 1) @ grouped,
        )
        for position, symbols in enumerate((second_last, last)):
            _scatter_add_rows(
                gradient, symbols, predicted_grad * position_weights[position]
            )
            gradient[position - _CONTEXT, :-1] = np.einsum(
                "ij,ij->j", predicted_grad, context[position]
            )[:-1]
        self.squares += gradient**2
        self.weights += learning_rate * gradient / np.sqrt(self.squares)

    def draw_noise(
        self, n_tokens: int, n_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample noise symbols from the unigram distribution for a batch of ``n_tokens`` tokens."""
        n_groups = -(-n_tokens // _TOKENS_PER_NOISE_DRAW)
        return rng.choice(len(self.unigram), (n_groups, n_samples), p=self.unigram)

    def normalised(self) -> NextSymbolTable:
        """Precompute the exact softmax normaliser for every context.

        A score has one additive term per context symbol, so its exponential factorises and the
        sums over all next symbols can be computed as a matrix product.
        """
        vocab_size = len(self.unigram)
        second_last, last = (
            self.weights[:vocab_size, :-1] * p[:-1] for p in self.weights[-_CONTEXT:]
        )
        targets = self.weights[vocab_size:-_CONTEXT, :-1].copy()
        bias = self.weights[vocab_size:-_CONTEXT, -1] + np.log(self.unigram)
        last_factors = np.exp(last @ targets.T + bias)
        log_normalisers = np.empty((vocab_size, vocab_size), np.float32)
        for start in range(0, vocab_size, _ROWS_PER_PRODUCT):
            rows = slice(start, start + _ROWS_PER_PRODUCT)
            second_last_factors = np.exp(second_last[rows] @ targets.T, dtype=float)
            log_normalisers[rows] = np.log(second_last_factors @ last_factors.T)
        return NextSymbolTable(second_last, last, targets, bias, log_normalisers)


@dataclass(frozen=True)
class NextSymbolTable:
    """A trained model with precomputed normalisers, so probabilities sum to 1 in every context."""

    second_last: np.ndarray
    last: np.ndarray
    targets: np.ndarray
    bias: np.ndarray
    log_sums: np.ndarray

    def log10_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each trigram's third symbol given the first two."""
        log_probs = np.empty(len(trigrams))
        for start in range(0, len(trigrams), _TOKENS_PER_PRODUCT):
            rows = slice(start, start + _TOKENS_PER_PRODUCT)
            first, second, third = trigrams[rows].T
            predicted = self.second_last.take(first, axis=0) + self.last.take(
                second, axis=0
            )
            scores = np.einsum("ij,ij->i", predicted, self.targets.take(third, axis=0))
            log_probs[rows] = scores + self.bias[third] - self.log_sums[first, second]
        return np.minimum(log_probs, 0) / np.log(10)


def build_context_windows(symbols: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    """Return a (second last, last, target) trigram for each symbol and for the end of each text."""
    target = np.insert(symbols, np.cumsum(text_lengths), BOUNDARY)
    last = np.roll(target, 1)
    second_last = np.where(last == BOUNDARY, BOUNDARY, np.roll(last, 1))
    return np.column_stack([second_last, last, target])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-values, 30)))


def _scatter_add_rows(
    out: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    width = out.shape[1]
    flat_indices = row_indices.astype(np.intp)[:, None] * width + np.arange(width)
    np.add.at(out.ravel(), flat_indices.ravel(), values.ravel().view(np.float32))
