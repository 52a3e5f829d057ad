"""Pack tokenized documents into fixed-size windows by best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

``chunk_documents`` splits only documents longer than a window, ``pack_pieces`` assigns the pieces to sequences, and
``assemble_sequences`` concatenates their token ids into training rows.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from gaugehouse.llm.arrays import (
    pack_segments,
    run_offsets,
    segment_ids,
    segment_positions,
)
from gaugehouse.llm.texts import (
    Columns,
    iter_chunks,
    select_id_and_text,
    map_batches,
    map_groups,
)
from gaugehouse.llm.tokenization import TokenizerFile, WordwiseEncoder
from gaugehouse.operators.skew import HotKeys, find_hot_keys
from gaugehouse.workspace import stage

WINDOW = 1024
ID_BYTES = 4

# Best-fit packing in groups of this size needs barely more padding than packing the whole corpus at once.
PIECES_PER_GROUP = 16_384

# Words are deduplicated across this much text for tokenization. Larger batches would save little time and cost memory.
_SHARING_BYTES = 40 << 20


class OpenWindows:
    """Windows indexed by remaining capacity, in a segment tree whose nodes hold their subtree's maximum capacity."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, window_id: int, capacity: int) -> None:
        """Register a window with room for ``capacity`` more tokens."""
        if capacity:
            self._windows[capacity].append(window_id)
            self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the smallest capacity that fits ``length``, and return its id and capacity."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        window_id = self._windows[capacity].pop()
        if not self._windows[capacity]:
            self._set(capacity, 0)
        return window_id, capacity

    def _set(self, leaf: int, value: int) -> None:
        node = self._leaves + leaf
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window id and offset within that window. Equal lengths are placed in input order."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= window:
        raise ValueError(f"pieces must have from 1 to {window} tokens")
    window_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    open_windows, num_windows = OpenWindows(window), 0
    for piece_index, length in zip(
        order.tolist(), lengths[order].tolist(), strict=True
    ):
        window_id, capacity = open_windows.take_tightest(length) or (
            num_windows,
            window,
        )
        num_windows = max(num_windows, window_id + 1)
        window_ids[piece_index], offsets[piece_index] = window_id, window - capacity
        open_windows.add(window_id, capacity - length)
    return window_ids, offsets


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerFile, window: int = WINDOW, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows and at most one shorter piece.

    Each piece has ``doc_id``, its ``start`` offset within the document's ``doc_tokens``, its ``length``, and its
    ``ids`` as little-endian uint32 values. A null or empty text yields only the end id. Duplicate rows are kept, so a
    document that a mix samples twice is packed twice. Other columns are ignored. Requires no shuffle.
    """

    def split_into_pieces(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        doc_tokens = np.diff(offsets) + 1
        piece_offsets = run_offsets(-(-doc_tokens // window))
        doc_indices = segment_ids(piece_offsets)
        starts = segment_positions(piece_offsets) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        return {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pack_segments(
                np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                run_offsets(lengths),
            ),
        }

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in iter_chunks(batches, chunk_bytes=_SHARING_BYTES):
            encoder, chunks = encoder or WordwiseEncoder(tokenizer), list(
                iter_chunks([batch])
            )
            for chunk, encoded in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks]), strict=True
            ):
                yield split_into_pieces(chunk["doc_id"], *encoded)

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame, window: int = WINDOW, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, leaving no gaps. Other columns pass through.

    Pieces are hash-partitioned by ``doc_id`` and ``start`` into groups of bounded size, and each group is packed
    independently. Ties are broken by the same columns, so the result does not depend on input partitioning or order.
    Sequence ids are unique but not necessarily consecutive. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and an empty input returns no rows.

    An id (including null) that repeats more than ``pieces_per_group`` times is salted across several groups by row
    position. This is the only case in which input order matters.
    """
    staged_df = stage(pieces_df.drop("sequence_id", "offset"), "pieces")
    hot_keys = find_hot_keys(staged_df, ["doc_id", "start"], pieces_per_group)
    return _pack_in_groups(
        staged_df, staged_df.count() / pieces_per_group, window, hot_keys
    )


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerFile, window: int = WINDOW, end_id: int = 0
) -> DataFrame:
    """Combine ``chunk_documents`` and ``pack_pieces``, shuffling the token ids once without materializing them.

    Every token spans at least one byte, so text sizes bound the number of pieces before tokenization. The pieces are
    still materialized if an id repeats too often for one group, because salting requires stable row positions.
    """
    pieces_df = chunk_documents(docs, tokenizer, window, end_id)
    if find_hot_keys(docs, ["doc_id"], PIECES_PER_GROUP):
        return pack_pieces(pieces_df, window, PIECES_PER_GROUP)
    max_pieces = (
        select_id_and_text(docs)
        .agg(F.sum(floor(octet_length("text") / window) + 1))
        .first()[0]
        or 0
    )
    return _pack_in_groups(pieces_df, max_pieces / PIECES_PER_GROUP, window)


def assemble_sequences(
    packed_df: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence, with ``ids`` padded to the window and ``n_tokens`` excluding the padding.

    ``doc_ids`` and ``lengths`` describe its pieces in order, as needed to build an attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        rpad(
            concatenated_ids,
            window * ID_BYTES,
            lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
    )


def _pack_in_groups(
    pieces_df: DataFrame, min_groups: float, window: int, hot: HotKeys | None = None
) -> DataFrame:
    num_groups = max(1, math.ceil(min_groups))
    keyed_df = pieces_df.select("doc_id", "start", "length", struct("*").alias("piece"))
    group_id = pmod(xxhash64("doc_id", "start"), lit(num_groups))
    if hot is not None:
        keyed_df = hot.scatter(
            keyed_df.withColumn("row", monotonically_increasing_id()), "block"
        )
        group_id = (group_id + col("block")) % num_groups
    grouped_df = keyed_df.select(
        group_id.cast("int").alias("group"), "doc_id", "start", "length", "piece"
    )

    def pack_group(table: pa.Table) -> Columns:
        order = pc.sort_indices(
            table, [("doc_id", "ascending"), ("start", "ascending")]
        ).to_numpy()
        window_ids, offsets = np.zeros((2, len(order)), np.int64)
        window_ids[order], offsets[order] = best_fit_decreasing(
            table["length"].to_numpy()[order], window
        )
        return {
            "piece": table["piece"],
            "sequence_id": window_ids * num_groups + table["group"][0].as_py(),
            "offset": offsets,
        }

    schema = f"piece struct<{pieces_df.schema.toDDL()}>, sequence_id long, offset long"
    return map_groups(grouped_df, "group", pack_group, schema, num_groups).select(
        "piece.*", "sequence_id", "offset"
    )
