"""Toxicity classifier: a recurrent network over word and character n-gram embeddings.

A text's score is the maximum over its windows. Labels apply to whole texts, so training alternates
between selecting each text's highest-scoring window and running gradient descent on those windows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandflow.errors import ConfigError
from demandflow.llm.recurrent import (
    Adam,
    Weights,
    compute_gradients,
    init_weights,
    compute_logits,
    sigmoid,
)
from demandflow.llm.word_windows import WORD_FLAG, WordWindows, iter_feature_hashes

_WINDOWS_PER_STEP = 512
_UNTRAINED_SCORE = 0.5


@dataclass(frozen=True)
class NetworkConfig:
    """Model architecture and training hyperparameters.

    The vocabulary holds the `frequent_words` most common words and up to `telling_features` words
    and character n-grams predictive of toxicity. Each of the `passes` reselects the highest-scoring
    windows and runs `steps` mini-batch updates on them. `embedding_pace` scales the learning rate
    of the embeddings, keeping it low enough to avoid overfitting a small labelled set.
    """

    window_words: int = 64
    stride_words: int = 48
    embedding_size: int = 8
    hidden_size: int = 16
    frequent_words: int = 1024
    telling_features: int = 8192
    passes: int = 2
    steps: int = 120
    batch_size: int = 64
    learning_rate: float = 0.05
    embedding_pace: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ConfigError("windows must advance, and leave no words between them")


@dataclass(frozen=True)
class _EmbeddingLookup:
    """Sparse mapping from embedding `rows` to the per-word `slots` they are summed into.

    For word n, slot 2n holds the word embedding and slot 2n + 1 sums its character n-grams.
    """

    words: int
    slots: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: np.ndarray) -> Self:
        slots, rows = [], []
        for word_ids, hashes in iter_feature_hashes(words):
            vocab_indices = (
                pc.index_in(hashes, value_set=pa.array(vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            in_vocab = np.flatnonzero(vocab_indices >= 0)
            slots.append(2 * word_ids[in_vocab] + (hashes[in_vocab] < WORD_FLAG))
            rows.append(vocab_indices[in_vocab])
        return cls(len(words), np.concatenate(slots), np.concatenate(rows))

    def only(self, word_ids: np.ndarray) -> Self:
        """Return a lookup restricted to `word_ids`, reindexed from zero."""
        new_ids = np.full(self.words, -1)
        new_ids[word_ids] = np.arange(len(word_ids))
        slots = 2 * new_ids[self.slots // 2] + self.slots % 2
        return type(self)(len(word_ids), slots[slots >= 0], self.rows[slots >= 0])

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the input vectors, with shape (features, words)."""
        sums = _scatter_add_columns(
            embeddings[:, self.rows], self.slots, 2 * self.words
        )
        return np.concatenate([sums[:, 0::2], sums[:, 1::2]])

    def slopes(self, vector_grads: np.ndarray, vocab_size: int) -> np.ndarray:
        """Backpropagate gradients from the output of `vectors` to the embeddings."""
        slot_grads = np.stack(np.split(vector_grads, 2), axis=-1).reshape(
            -1, 2 * self.words
        )
        return _scatter_add_columns(slot_grads[:, self.slots], self.rows, vocab_size)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size depends only on `network` and is about 400 kB by default."""

    network: NetworkConfig
    vocabulary: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window score, from 0 to 1. Texts without words score 0."""
        windows = WordWindows(
            texts, self.network.window_words, self.network.stride_words
        )
        scores = np.zeros(len(texts))
        if not self.weights:
            scores[windows.owners] = _UNTRAINED_SCORE
        elif len(windows):
            logits = self._logits(
                windows, _EmbeddingLookup.of(windows.words, self.vocabulary)
            )
            np.maximum.at(scores, windows.owners, sigmoid(logits.astype(float)))
        return scores

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        network: NetworkConfig,
        positive_rate: float,
    ) -> Self:
        """Train on texts labelled 0 or 1. If either class has no words, texts with words score 0.5.

        Training batches are class-balanced. The output bias is then corrected for `positive_rate`,
        the fraction of all labelled texts with label 1, so scores can be read as probabilities.
        """
        windows = WordWindows(texts, network.window_words, network.stride_words)
        targets = labels[windows.owners].astype(np.float32)
        if len(np.unique(targets)) < 2:
            return cls(network, np.zeros(0, np.uint64), {})
        rng = np.random.default_rng(network.seed)
        vocabulary, feature_weights = _build_vocabulary(windows, labels, network)
        embeddings = rng.normal(0, 0.01, (network.embedding_size, len(vocabulary)))
        embeddings[0] = feature_weights
        weights = init_weights(2 * network.embedding_size, network.hidden_size, rng)
        model = cls(
            network, vocabulary, weights | {"embeddings": embeddings.astype(np.float32)}
        )
        model._train(windows, targets, rng)
        model.weights["output_bias"] += np.log(positive_rate / (1 - positive_rate))
        return model

    def _logits(self, windows: WordWindows, lookup: _EmbeddingLookup) -> np.ndarray:
        vectors = lookup.vectors(self.weights["embeddings"])
        return _map_window_batches(
            windows,
            lambda word_ids, mask: compute_logits(
                self.weights, _gather_inputs(vectors, word_ids), mask
            ),
        )

    def _train(
        self, windows: WordWindows, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        network = self.network
        optimiser = Adam(self.weights, decay=0.01)
        lookup = _EmbeddingLookup.of(windows.words, self.vocabulary)
        word_scores = lookup.vectors(self.weights["embeddings"][:1]).sum(axis=0)
        initial_scores = _map_window_batches(
            windows, lambda word_ids, mask: (word_scores[word_ids] * mask).sum(axis=0)
        )
        lr_schedule = (
            np.linspace(1, 0.1, network.passes * network.steps) * network.learning_rate
        )
        for pass_index, pass_lrs in enumerate(lr_schedule.reshape(network.passes, -1)):
            top_windows = windows.strongest(
                self._logits(windows, lookup) if pass_index else initial_scores
            )
            by_label = [top_windows[targets[top_windows] == label] for label in (0, 1)]
            for lr in pass_lrs.tolist():
                batch = np.ravel(
                    [
                        rng.choice(indices, network.batch_size // 2)
                        for indices in by_label
                    ]
                )
                grads = self._slopes(lookup, *windows.take(batch), targets[batch])
                lr_overrides = {"embeddings": lr * network.embedding_pace}
                optimiser.step(grads, dict.fromkeys(grads, lr) | lr_overrides)

    def _slopes(
        self,
        lookup: _EmbeddingLookup,
        word_ids: np.ndarray,
        mask: np.ndarray,
        targets: np.ndarray,
    ) -> Weights:
        unique_ids, local_ids = np.unique(word_ids, return_inverse=True)
        lookup = lookup.only(unique_ids)
        inputs = _gather_inputs(lookup.vectors(self.weights["embeddings"]), local_ids)
        grads, input_grads = compute_gradients(self.weights, inputs, mask, targets)
        step_grads = input_grads.swapaxes(0, 1).reshape(-1, local_ids.size)
        vector_grads = _scatter_add_columns(
            step_grads, local_ids.ravel(), len(unique_ids)
        )
        return grads | {"embeddings": lookup.slopes(vector_grads, len(self.vocabulary))}


def _gather_inputs(vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return vectors.take(word_ids, axis=1).swapaxes(0, 1)


def _map_window_batches(
    windows: WordWindows, score_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    batch_starts = range(0, len(windows), _WINDOWS_PER_STEP)
    return np.concatenate(
        [
            score_fn(*windows.take(slice(start, start + _WINDOWS_PER_STEP)))
            for start in batch_starts
        ]
    )


def _scatter_add_columns(
    values: np.ndarray, indices: np.ndarray, size: int
) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], np.float32)


def _build_vocabulary(
    windows: WordWindows, labels: np.ndarray, network: NetworkConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the features to embed and the weights that seed their embeddings."""
    num_words = len(windows.words)
    doc_words = [
        np.unique(ids) for ids in np.split(windows.sequence, windows.text_bounds[1:-1])
    ]
    toxic_docs = [ids for ids, label in zip(doc_words, labels) if label == 1]
    doc_freq, toxic_doc_freq = (
        np.bincount(np.concatenate(docs), minlength=num_words)
        for docs in (doc_words, toxic_docs)
    )
    hashes, feature_counts, word_ids, feature_ids = _find_candidate_features(
        windows.words, doc_freq, toxic_doc_freq
    )
    weights = _fit_feature_weights(
        toxic_docs, num_words, word_ids, feature_ids, feature_counts
    )
    top_features = np.argsort(-weights, kind="stable")[: network.telling_features]
    top_features = top_features[weights[top_features] > 1e-3]
    frequent_words = windows.words.take(
        np.argsort(-doc_freq, kind="stable")[: network.frequent_words]
    )
    extra_hashes = np.setdiff1d(
        next(iter_feature_hashes(frequent_words))[1], hashes[top_features]
    )
    return np.append(hashes[top_features], extra_hashes), np.pad(
        weights[top_features], (0, len(extra_hashes))
    )


def _find_candidate_features(
    words: pa.Array, doc_freq: np.ndarray, toxic_doc_freq: np.ndarray
) -> list[np.ndarray]:
    """Find features overrepresented in toxic texts, given each word's document frequencies.

    Returns the feature hashes and counts, and the word id and feature id of each occurrence.
    """
    families = []
    offset = 0
    base_rate = toxic_doc_freq.sum() / doc_freq.sum()
    for word_ids, hashes in iter_feature_hashes(words):
        encoded = pa.array(hashes).dictionary_encode()
        hashes, feature_ids = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
        counts, toxic_counts = (
            np.bincount(feature_ids, freq[word_ids])
            for freq in (doc_freq, toxic_doc_freq)
        )
        is_candidate = toxic_counts > np.maximum(1, base_rate * counts)
        new_ids = offset + np.cumsum(is_candidate) - 1
        mask = is_candidate[feature_ids]
        families.append(
            (
                hashes[is_candidate],
                counts[is_candidate],
                word_ids[mask],
                new_ids[feature_ids[mask]],
            )
        )
        offset += is_candidate.sum()
    return [np.concatenate(parts) for parts in zip(*families)]


def _fit_feature_weights(
    toxic_docs: list[np.ndarray],
    num_words: int,
    word_ids: np.ndarray,
    feature_ids: np.ndarray,
    feature_counts: np.ndarray,
    penalty: float = 3.0,
    iterations: int = 80,
) -> np.ndarray:
    """Estimate each feature's toxicity weight, given the word ids in each toxic document.

    A single word in a long text receives too little gradient to be learned from random weights, so
    the initial weights come from a noisy-OR model fitted by expectation maximisation. `penalty`
    encourages sparsity, favouring the few features that explain many toxic texts over those that
    merely occur in some.
    """
    doc_ids = np.repeat(np.arange(len(toxic_docs)), list(map(len, toxic_docs)))
    doc_words = np.concatenate(toxic_docs)
    weights = np.full(len(feature_counts), 1e-4)
    for _ in range(iterations):
        is_active = weights[feature_ids] > 1e-6
        word_ids = word_ids[is_active]
        feature_ids = feature_ids[is_active]
        doc_scores = np.bincount(
            doc_ids, np.bincount(word_ids, weights[feature_ids], num_words)[doc_words]
        )
        # A small leak probability absorbs label noise.
        inv_probs = 1 / -np.expm1(-doc_scores - 0.01)
        word_factors = np.bincount(doc_words, inv_probs[doc_ids], num_words)
        weights *= np.bincount(feature_ids, word_factors[word_ids], len(weights)) / (
            feature_counts + penalty
        )
    return weights
