"""Pack documents into fixed-length training sequences using shortest-pack-first histogram packing.

Following Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021), the plan
uses only the histogram of piece lengths, so planning cost does not grow with the corpus. Each piece
is assigned to a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from demandflow.errors import ConfigError
from demandflow.llm.arrays import (
    build_binary_array,
    iter_text_batches,
    expand_row_indices,
)
from demandflow.llm.columns import text_or_empty
from demandflow.llm.frames import with_exclusive_cumsum
from demandflow.llm.tokens import ID_TYPE, TokenEncoder
from demandflow.storage import materialize

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "repeats",
)


class PackingPattern(NamedTuple):
    """A layout of piece `lengths` shared by `packs` sequences, each holding `used` tokens."""

    used: int
    lengths: tuple[int, ...]
    packs: int


def tokenize_and_split(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` tokens plus any remainder.

    Returns `doc_id`, `start` (token offset within the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32). Null or empty text yields one piece holding the end-of-text token.
    Duplicate rows are split separately, null ids are preserved, and other columns are ignored.
    """
    if capacity < 1:
        raise ConfigError("a sequence must hold at least one token")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            token_ids, doc_bounds = encoder.encode(batch["text"])
            token_counts = np.diff(doc_bounds)
            doc_indices, piece_indices = expand_row_indices(
                -(-token_counts // capacity)
            )
            piece_bounds = np.append(
                doc_bounds[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_bounds),
                    "doc_tokens": token_counts[doc_indices],
                    "ids": build_binary_array(token_ids, piece_bounds),
                }
            )

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return texts.mapInArrow(split_documents, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a contiguous `offset` in that sequence.

    Requires `doc_id`, `start` and `length`. Other columns are preserved, except that any existing
    `sequence_id` and `offset` are replaced. Pieces of equal length are ranked by a hash of `doc_id`
    and `start`, so the result is independent of partitioning. Empty input returns no rows.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    wrapped = materialize(unassigned.select(struct("*").alias("piece"), "length"))
    length_counts = wrapped.groupBy(
        when(col("length").between(1, capacity), col("length"))
    ).count()
    histogram = dict(length_counts.collect())
    if None in histogram:
        raise ConfigError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    # Each length adds at most three patterns, so `capacity` bounds the size of this table.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, capacity))
    )
    sort_key = xxhash64("piece.doc_id", "piece.start")
    ranked = with_exclusive_cumsum(wrapped, ["length"], sort_key, lit(1), "rank")
    return (
        ranked.join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS `offset`",
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded `ids` and piece `lengths` for attention masking."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return packed_pieces.groupBy("sequence_id").agg(
        rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        pieces["length"].alias("lengths"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest packs, creating new packs if none has room."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                num_packs = min(shortest.packs, remaining)
                repeats = 1
                if num_packs < shortest.packs:
                    heapq.heappush(
                        patterns, shortest._replace(packs=shortest.packs - num_packs)
                    )
            else:
                # Only a new pack has room for this length, so fill it with as many pieces as fit.
                repeats = min(capacity // length, remaining)
                num_packs = remaining // repeats
                shortest = PackingPattern(0, (), num_packs)
            lengths = shortest.lengths + (length,) * repeats
            heapq.heappush(
                patterns,
                PackingPattern(shortest.used + length * repeats, lengths, num_packs),
            )
            remaining -= num_packs * repeats
    return sorted(patterns, reverse=True)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map each length in each pattern to a range of piece ranks and a starting sequence and offset."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            repeats = len(list(group))
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * pattern.packs
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    sequence_id,
                    offset,
                    repeats,
                )
            )
            offset += repeats * length
        sequence_id += pattern.packs
    values = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS))
    return pa.table(dict(zip(_SLOT_COLUMNS, values.T)))
