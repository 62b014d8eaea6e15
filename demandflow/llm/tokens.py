"""Encode text as token ids using a `tokenizers` file, caching the ids of each distinct word."""

import os
import re
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from demandflow.llm.arrays import (
    configure_arrow_batch_size,
    build_binary_array,
    sizes_to_offsets,
    byte_view,
    iter_row_ranges,
    iter_text_chunks,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 2_000_000
_MAX_CACHED_WORD_BYTES = 32
_BYTES_PER_CALL = 2**11
_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^ ?[{_LATIN_LETTERS}]+$"
_PROBE_TEXT = "It's 12.5, or 1,000...  So.\n\n Über é.\nA, b \n c\u00a0 d\u0301 \u0301e 中文, x.y ,z \n"

# The flattened token ids of a list of words, and the token count of each word.
_Encoded = tuple[list[int], list[int]]


class TokenEncoder:
    """Tokenizer for use in Spark tasks. The tokenizer file is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        configure_arrow_batch_size(spark)
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"json": Path(path).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with `end_id` after each text, and the n + 1 text offsets."""
        # Python workers reuse broadcast values across tasks, so the word cache persists too.
        worker_state = self._shared.value
        if "cache" not in worker_state:
            # Each task has one core, so the library's thread pool would only slow other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["cache"] = WordCache(Tokenizer.from_str(worker_state["json"]))
        ids, bounds = worker_state["cache"].encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def count(self, text: Column) -> Column:
        """Count the tokens in a non-null text, including the end token."""

        @arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = [
                np.diff(self.encode(chunk)[1]) for chunk in iter_text_chunks(texts)
            ]
            return pa.array(np.concatenate(counts))

        return count_tokens(text)


class WordCache:
    """Per-word cache of token ids that calls the tokenizer only on cache misses.

    Results match the tokenizer exactly as long as no token crosses a space, newline, comma or
    period following a word, as in byte-level and word-level BPE. Falls back to encoding whole texts
    if the tokenizer fails a probe for this property or its added tokens could overlap words.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = _MAX_CACHED_WORDS) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())
        data, bounds = byte_view(pa.array([_PROBE_TEXT]))
        words = (
            build_binary_array(data, _find_word_boundaries(data, bounds))
            .cast(pa.string())
            .to_pylist()
        )
        self.cuts_words = self._each(words)[0] == self._each([_PROBE_TEXT])[
            0
        ] and not any(
            re.search(r"[\s,.]|^\w+$", token.content) or token.lstrip or token.rstrip
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._spelling = {
            ord(char): self._spelled(char) for char in f" {_LATIN_LETTERS}"
        }
        alphabets = [_LATIN_LETTERS, f" {_LATIN_LETTERS[::-1]}"]
        self.spells_words = self.cuts_words and self._by_model(alphabets) == self._each(
            alphabets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the n + 1 text offsets."""
        data, bounds = byte_view(texts)
        split_offsets = (
            _find_word_boundaries(data, bounds)
            if self.cuts_words
            else np.unique(bounds)
        )
        words = build_binary_array(data, split_offsets).dictionary_encode()
        ids, word_bounds = byte_view(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_bounds[np.searchsorted(split_offsets, bounds)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # It is cheaper to hash the few requested words and probe with the much larger cache.
        request_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self.spells_words
        index_groups = misses[is_plain], misses[~is_plain]
        word_groups = [words.take(indices) for indices in index_groups]
        new_words = pa.concat_arrays(word_groups)
        new_ids = pa.concat_arrays(
            map(_encode_in_batches, word_groups, (self._by_model, self._each))
        )
        cache_indices[np.concatenate(index_groups)] = len(self._words) + np.arange(
            len(misses)
        )
        ids = pa.concat_arrays([self._ids, new_ids]).take(cache_indices)
        self._remember(new_words, new_ids)
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        num_retained = (
            self._capacity // 2
            if len(self._words) >= self._capacity
            else len(self._words)
        )
        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        self._words = pa.concat_arrays(
            [self._words[:num_retained], words.filter(is_cacheable)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[:num_retained], ids.filter(is_cacheable)]
        )

    def _each(self, words: list[str]) -> _Encoded:
        results = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [result.ids for result in results]
        return list(chain.from_iterable(ids)), list(map(len, ids))

    def _by_model(self, words: list[str]) -> _Encoded:
        """Encode plain words directly with the tokenizer's model.

        They need no splitting, so this gives the same result as `_each` at a third of the cost.
        """
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        tokens = [tokenize(word.translate(translation_table)) for word in words]
        return [token.id for token in chain.from_iterable(tokens)], list(
            map(len, tokens)
        )

    def _spelled(self, text: str) -> str:
        """Return the text after normalization and pre-tokenization, as passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _encode_in_batches(
    words: pa.Array, encode: Callable[[list[str]], _Encoded]
) -> pa.Array:
    """Return each word's token ids as bytes, encoding in batches that fit in the CPU cache."""
    strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    all_ids, all_sizes = array("I"), array("q")
    for rows in iter_row_ranges(byte_view(words)[1], _BYTES_PER_CALL):
        ids, sizes = encode(strings[rows])
        all_ids.fromlist(ids)
        all_sizes.fromlist(sizes)
    return build_binary_array(np.array(all_ids, ID_TYPE), sizes_to_offsets(all_sizes))


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of guaranteed token boundaries within texts.

    Texts are split before a space or newline that follows a visible character, after such a newline
    if a visible character follows, and before a comma or period that follows a Latin letter.
    Omitting other token boundaries affects only performance.
    """
    positions = np.flatnonzero(
        (data <= ord(" ")) | (data == ord(",")) | (data == ord("."))
    )
    current, prev, lead = (data.take(positions - lag, mode="clip") for lag in range(3))
    prev_lower = prev | 0x20
    # Two-byte characters from U+00C0 on are visible. Up to U+00FF, all but two symbols are letters.
    after_visible = (prev > ord(" ")) & (prev < 0x7F) | (lead >= 0xC3) & (lead < 0xE0)
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z")) | (
        lead == 0xC3
    ) & (prev_lower != 0xB7)
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (
        is_whitespace & after_visible | (current > ord(" ")) & after_letter
    )
    line_starts = positions[(current == ord("\n")) & after_visible] + 1
    first_byte = data.take(line_starts, mode="clip")
    is_boundary[line_starts] |= (first_byte > ord(" ")) & (first_byte < 0x7F) | (
        first_byte == 0xC3
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
