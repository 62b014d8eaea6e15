"""Tokenize texts into sliding word windows, and hash words into word and subword features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from demandflow.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    byte_view,
    expand_row_indices,
)

# This bit is set in whole-word hashes and never in character n-gram hashes.
WORD_FLAG = np.uint64(2**63)
_NGRAM_BYTES = (4, 5, 6)
_STEM_BYTES = (7, 8, 9, 10, 11, 12)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordWindows:
    """Sliding windows of `width` words, `stride` apart, covering every word of the input texts.

    A word is a lowercased run of ASCII letters, digits and non-ASCII characters. `words` is the
    vocabulary. `owners` maps each window to its text index; a text without words has no windows.
    """

    def __init__(self, texts: pa.Array, width: int, stride: int) -> None:
        normalized = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        data, offsets = byte_view(normalized)
        is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        tokens = build_binary_array(
            data[is_word_byte], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        self.words: pa.Array = tokens.dictionary
        self.sequence = tokens.indices.to_numpy()
        self.text_bounds = np.searchsorted(starts, offsets)

        lengths = np.diff(self.text_bounds)
        self.owners, window_indices = expand_row_indices(
            -(-np.maximum(lengths - width, 0) // stride) + (lengths > 0)
        )
        self._firsts = self.text_bounds[self.owners] + window_indices * stride
        self._steps = np.arange(width)[:, None]

    def __len__(self) -> int:
        return len(self.owners)

    def take(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into `words` and a mask (1 = word, 0 = padding), shaped (step, window)."""
        positions = self._firsts[windows] + self._steps
        text_ends = self.text_bounds[self.owners[windows] + 1]
        return self.sequence[np.minimum(positions, text_ends - 1)], (
            positions < text_ends
        ).astype(np.float32)

    def strongest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has windows."""
        return np.lexsort((scores, self.owners))[np.diff(self.owners, append=-1) != 0]


def iter_feature_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for each feature type.

    The features are the whole word, its UTF-8 byte n-grams of length four to six with boundary
    markers, and its longer prefixes, so that an unseen inflection of a known stem is recognised.
    """
    hashes = np.fromiter(
        map(xxh64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )
    word_indices = np.arange(len(words), dtype=np.int32)
    yield word_indices, hashes | WORD_FLAG
    data, offsets = byte_view(pc.binary_join_element_wise(b"<", words, b">", b""))
    sizes = np.diff(offsets)
    byte_to_word = np.repeat(word_indices, sizes)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    for size in _NGRAM_BYTES:
        in_same_word = byte_to_word[: 1 - size] == byte_to_word[size - 1 :]
        yield byte_to_word[: 1 - size][in_same_word], byte_windows[: 1 - size][
            in_same_word
        ] & np.uint64(256**size - 1)
    stem_hashes = byte_windows[offsets[:-1]] & np.uint64(
        256 ** (_STEM_BYTES[0] - 1) - 1
    )
    for size in _STEM_BYTES:
        is_long_enough = sizes[word_indices] > size
        word_indices = word_indices[is_long_enough]
        stem_hashes = (
            stem_hashes[is_long_enough] * _HASH_MULTIPLIER
            + data[offsets[word_indices] + size - 1]
        )
        yield word_indices, stem_hashes & ~WORD_FLAG
