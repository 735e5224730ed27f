"""Gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018) over passages.

A text is a bag of passages. Each passage is encoded from its word-shape features and word
embeddings. Attention pooling then combines a bag's passages to predict its probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.batches import Words, hash_strings, start_offsets

PASSAGE_WORDS = 64

_WORD_BUCKETS = 2**15
_EMBEDDING, _HIDDEN, _ATTENTION = 4, 24, 12
_BATCH_SIZE = 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05
# Adam epsilon. The larger value for embeddings prevents overfitting to rare words.
_GUARD, _EMBEDDING_GUARD = 1e-6, 0.03
# Scales the surface features, which are mostly small fractions, to roughly unit magnitude.
_SURFACE_FEATURE_SCALE = 4

# Word shapes whose frequencies are passage features: sentence endings, clause endings,
# exclamations, digits, symbols, no letters, punctuation runs, capitalised and uppercase words.
_WORD_SHAPES = (
    r"\.$",
    r"[,;:]$",
    r"[!?]$",
    r"\pN",
    r"[^\pL\pN.,;:!?'\-]",
    r"^\PL+$",
    r"[^\pL\pN]{2}",
    r"^\p{Lu}\p{Ll}",
    r"\p{Lu}{2}",
)
# In addition to shapes: word length, long words, consecutive repeats, all repeats, passage length.
NUM_SURFACE_FEATURES = len(_WORD_SHAPES) + 5

Weights = dict[str, np.ndarray]


class Bags(NamedTuple):
    """The passages of a batch of texts, flattened in text order."""

    passage_counts: np.ndarray
    word_counts: np.ndarray
    surface: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Split each text into equal-length passages. A text with no words gets one empty passage."""
        words = Words.of(texts)
        passage_counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        positions = np.arange(len(text_ids)) - start_offsets(words.counts)[text_ids]
        passage_ids = start_offsets(passage_counts)[text_ids]
        passage_ids += positions * passage_counts[text_ids] // words.counts[text_ids]
        word_counts = np.bincount(passage_ids, minlength=passage_counts.sum())
        normalised_words = pc.utf8_lower(pc.ascii_trim(words.vocabulary, ".,;:!?\"'()"))
        buckets = (hash_strings(normalised_words) % _WORD_BUCKETS).astype(np.int16)[
            words.codes
        ]
        return cls(
            passage_counts,
            word_counts,
            _extract_surface_features(words, passage_ids, word_counts),
            buckets,
        )

    @classmethod
    def joined(cls, parts: Sequence["Bags"]) -> "Bags":
        return cls(*map(np.concatenate, zip(*parts)))

    def split(self) -> list["Bags"]:
        boundaries = np.cumsum(self.passage_counts)[:-1]
        fields = (
            self.passage_counts[:, None],
            np.split(self.word_counts, boundaries),
            np.split(self.surface, boundaries),
            np.split(self.buckets, start_offsets(self.word_counts)[boundaries]),
        )
        return list(map(Bags, *fields))


class ForwardPass:
    """A forward pass that computes each passage's `attention` and each bag's `probability`."""

    def __init__(self, weights: Weights, bags: Bags):
        self._weights, self._bags = weights, bags
        self._firsts = start_offsets(bags.passage_counts)
        self._bag = np.repeat(np.arange(len(self._firsts)), bags.passage_counts)
        self._passage = np.repeat(np.arange(len(self._bag)), bags.word_counts)
        self._scale = np.maximum(bags.word_counts, 1)[:, None] ** -0.5

        embedding_sums = [
            np.bincount(self._passage, row[bags.buckets], len(self._bag))
            for row in weights["embedding"]
        ]
        bias = np.ones_like(self._scale)
        self._input = np.hstack(
            [np.column_stack(embedding_sums) * self._scale, bags.surface, bias]
        )
        self._hidden = np.tanh(self._input @ weights["encoder"])
        self._signal = np.tanh(self._hidden @ weights["signal"])
        self._gate = _sigmoid(self._hidden @ weights["gate"])
        energy = (self._signal * self._gate) @ weights["energy"]
        exp_energy = np.exp(
            energy - np.maximum.reduceat(energy, self._firsts)[self._bag]
        )
        self.attention = exp_energy / self._per_bag(exp_energy)[self._bag]
        self._pooled = self._per_bag(self.attention[:, None] * self._hidden)
        self.probability = _sigmoid(self._pooled @ weights["output"] + weights["bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self._weights
        hidden = self._hidden
        signal = self._signal
        gate = self._gate
        grad_logit = (self.probability - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, weights["output"])[self._bag]
        grad_energy = self.attention * (
            (hidden - self._pooled[self._bag]) * grad_pooled
        ).sum(axis=1)
        grad_product = np.outer(grad_energy, weights["energy"])
        grad_signal = grad_product * gate * (1 - signal**2)
        grad_gate = grad_product * signal * gate * (1 - gate)
        grad_hidden = self.attention[:, None] * grad_pooled
        grad_hidden += grad_signal @ weights["signal"].T + grad_gate @ weights["gate"].T
        grad_encoded = grad_hidden * (1 - hidden**2)
        grad_sums = grad_encoded @ weights["encoder"][:_EMBEDDING].T * self._scale
        grad_embedding = [
            np.bincount(self._bags.buckets, column[self._passage], _WORD_BUCKETS)
            for column in grad_sums.T
        ]
        return {
            "embedding": np.stack(grad_embedding),
            "encoder": self._input.T @ grad_encoded,
            "signal": hidden.T @ grad_signal,
            "gate": hidden.T @ grad_gate,
            "energy": (signal * gate).T @ grad_energy,
            "output": self._pooled.T @ grad_logit,
            "bias": grad_logit.sum(keepdims=True),
        }

    def _per_bag(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._firsts)


def train(
    examples: Sequence[Bags], labels: np.ndarray, steps: int, seed: int = 0
) -> Weights:
    """Train on single-text bags with AdamW. With no examples, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    weights = _init_weights(rng)
    momentum = {name: np.zeros_like(value) for name, value in weights.items()}
    variance = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1 if examples else 0):
        batch_indices = rng.integers(len(examples), size=_BATCH_SIZE)
        forward = ForwardPass(
            weights, Bags.joined([examples[i] for i in batch_indices])
        )
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        for name, gradient in forward.gradients(labels[batch_indices]).items():
            momentum[name] += 0.1 * (gradient - momentum[name])
            variance[name] += 0.01 * (gradient**2 - variance[name])
            epsilon = _EMBEDDING_GUARD if name == "embedding" else _GUARD
            denominator = np.sqrt(variance[name] / (1 - 0.99**step)) + epsilon
            update = momentum[name] / (1 - 0.9**step) / denominator
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])
    return weights


def _init_weights(rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "embedding": np.zeros((_EMBEDDING, _WORD_BUCKETS)),
        "encoder": sample_normal(_EMBEDDING + NUM_SURFACE_FEATURES + 1, _HIDDEN),
        "signal": sample_normal(_HIDDEN, _ATTENTION),
        "gate": sample_normal(_HIDDEN, _ATTENTION),
        "energy": sample_normal(_ATTENTION),
        "output": np.zeros(_HIDDEN),
        "bias": np.zeros(1),
    }


def _extract_surface_features(
    words: Words, passage_ids: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute the vocabulary-independent features of each passage."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    shape_matches = [
        pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        for pattern in _WORD_SHAPES
    ]
    word_features = [
        values[words.codes]
        for values in (*shape_matches, np.log(lengths / 5) / 2, lengths > 12)
    ]
    word_keys = passage_ids * len(words.vocabulary) + words.codes
    word_features += [
        np.diff(word_keys, prepend=-1) == 0,
        np.diff(np.sort(word_keys), prepend=-1) == 0,
    ]
    totals = np.column_stack(
        [
            np.bincount(passage_ids, feature, len(word_counts))
            for feature in word_features
        ]
    )
    means = totals / np.maximum(word_counts, 1)[:, None]
    return _SURFACE_FEATURE_SCALE * np.column_stack(
        [means, word_counts / PASSAGE_WORDS / 4]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
