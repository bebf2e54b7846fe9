"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenises and packs its documents as a stream, so there is no shuffle and memory use is
independent of corpus size. The number of open sequences is bounded. Each piece goes to the open
sequence that it fits best, and the fullest is closed when the limit would be exceeded (Csirik and
Johnson, 2001).
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridtally.functions.expressions import aliased_exprs
from gridtally.llm.tokens import TokenEncoder

ID_BYTES = 4

_PIECES_PER_BATCH = 256
_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "packer": pa.int64(),
        "bin": pa.int64(),
        "offset": pa.int64(),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    token_ids: bytes
    packer: int


class OpenBins:
    """Track up to ``limit`` open bins. Bit ``r`` of the bitset is set if one has ``r`` free slots.

    The best fit for an item is then the lowest set bit at or above its length, and the fullest bin
    is the lowest set bit overall. Bins with equal free space are used in FIFO order.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_room: dict[int, deque[int]] = defaultdict(deque)
        self.open = 0
        self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset within it."""
        if candidate_bits := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.used
            self.used += 1
        if free_space > length:
            if self.open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            self._by_room[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_room[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.popleft()


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    sequence_length: int = 2048,
    eos_token_id: int = 0,
    open_bins: int = 2048,
    lookahead: int = 4096,
) -> DataFrame:
    """Return one row per document piece, with its position in a packed sequence.

    Each document is encoded with ``tokenizer_json`` and terminated by ``eos_token_id``. It is split
    only if it exceeds ``sequence_length``; the first piece holds the remainder, the rest are full.
    The columns are ``doc_id``, ``piece``, ``start`` in the document, ``length``, ``token_ids`` as
    little-endian unsigned 32-bit integers, ``sequence_id`` and ``offset`` in the sequence. Pieces
    within a sequence are contiguous.

    Each window of ``lookahead`` pieces is packed longest first, with ties in id order, to reduce
    unused space; a value of 1 preserves id order. Partitions are sorted before packing, so task
    retries are deterministic. A null or empty text yields only ``eos_token_id``. Duplicate rows and
    rows with a null id are each packed. Other columns are ignored.
    """
    if min(sequence_length, open_bins, lookahead) < 1:
        raise ValueError("sequence_tokens, open_bins and lookahead must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(sequence_length, open_bins)
        pieces = _tokenize_into_pieces(
            batches, TokenEncoder(tokenizer_broadcast.value), eos_bytes, sequence_length
        )
        for window in batched(pieces, lookahead):
            longest_first = sorted(window, key=lambda piece: -piece.length)
            packed_rows = (
                (*piece, *bins.place(piece.length)) for piece in longest_first
            )
            for rows in batched(packed_rows, _PIECES_PER_BATCH):
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=_PACKED_PIECE_SCHEMA
                )
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        *aliased_exprs(
            doc_id="bigint(doc_id)",
            text="make_valid_utf8(text)",
            packer="spark_partition_id()",
        )
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(
        pack_partition, from_arrow_schema(_PACKED_PIECE_SCHEMA)
    ).selectExpr(
        *Piece._fields[:-1], "shiftleft(packer, 32) + bin AS sequence_id", "offset"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = (
        "aggregate(pieces.token_ids, X'', (head, tail) -> concat(head, tail))"
    )
    return sequences.select(
        "sequence_id",
        *aliased_exprs(
            token_ids=concatenated_ids, doc_ids="pieces.doc_id", offsets="pieces.offset"
        ),
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: TokenEncoder,
    eos_bytes: bytes,
    max_length: int,
) -> Iterator[Piece]:
    pending_keys: deque[tuple[int | None, int]] = deque()

    def extract_texts(batch: pa.RecordBatch) -> pa.Array:
        pending_keys.extend(
            zip(batch["doc_id"].to_pylist(), batch["packer"].to_pylist())
        )
        return batch["text"]

    for ids in encoder.encode(map(extract_texts, filter(len, batches))):
        (doc_id, partition_id), doc_bytes, start = (
            pending_keys.popleft(),
            ids.tobytes() + eos_bytes,
            0,
        )
        for piece_idx, stop in enumerate(
            range(len(ids) % max_length + 1, len(ids) + 2, max_length)
        ):
            token_ids = doc_bytes[start * ID_BYTES : stop * ID_BYTES]
            yield Piece(doc_id, piece_idx, start, stop - start, token_ids, partition_id)
            start = stop


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
