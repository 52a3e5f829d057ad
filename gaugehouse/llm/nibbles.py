"""Encode texts for the context mixer as a byte stream, with each byte encoded as one or more 4-bit nibbles.

The encoding is a 16-ary Huffman code. It is lossless, but a frequent byte takes four binary decisions instead of eight.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import iter_slices, string_bytes
from gaugehouse.llm.texts import Columns, iter_chunks, map_batches

SPACE, END_OF_TEXT = b" \n"
HISTORY_BYTES = 7

# Each internal node of the Huffman tree merges 16 subtrees into one.
_NODES = 255 // 15
BRANCHES = 16 * _NODES

# The initial history at the start of a text: all spaces.
BLANK_HISTORY = int.from_bytes(b" " * HISTORY_BYTES)


@dataclass(frozen=True)
class NibbleStreams:
    """Encoded texts. The nibbles from ``offsets[i]`` to ``offsets[i + 1]`` encode text ``i``'s ``n_bytes[i]`` bytes.

    A nibble's branch is 16 times its node index in the Huffman tree, plus its value. Its ``history`` packs the
    preceding bytes of its text, with the most recent in the least significant byte.
    """

    branches: np.ndarray
    history: np.ndarray
    offsets: np.ndarray
    n_bytes: np.ndarray


class NibbleCode:
    """A Huffman code for all 256 byte values, built from their frequencies."""

    def __init__(self, byte_counts: np.ndarray) -> None:
        paths: list[list[int]] = [[] for _ in range(256)]
        subtrees = sorted(
            (int(count) + 1, [byte]) for byte, count in enumerate(byte_counts)
        )
        for node in reversed(range(_NODES)):
            children = [heapq.heappop(subtrees) for _ in range(16)]
            for nibble, (_, symbols) in enumerate(children):
                for byte in symbols:
                    paths[byte].insert(0, 16 * node + nibble)
            weights, symbol_groups = zip(*children, strict=True)
            heapq.heappush(subtrees, (sum(weights), sum(symbol_groups, [])))
        self.lengths = np.array(list(map(len, paths)))
        self.paths = np.array(
            [path + [0] * (self.lengths.max() - len(path)) for path in paths], np.uint16
        )

    def nibbles(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the branches that encode ``data``, and the index of each branch's source byte."""
        data = data.astype(np.intp)
        lengths = self.lengths.take(data)
        ends = lengths.cumsum()
        byte_indices = np.zeros(lengths.sum(), np.intp)
        byte_indices[ends[:-1]] = 1
        byte_indices.cumsum(out=byte_indices)
        path_indices = (data * self.paths.shape[1] + lengths - ends).take(
            byte_indices
        ) + np.arange(len(byte_indices))
        return self.paths.take(path_indices), byte_indices

    def spell(self, data: np.ndarray, offsets: np.ndarray) -> NibbleStreams:
        """Encode the output of ``encode_normalized_bytes`` as nibble streams."""
        size = sum(
            self.lengths.take(data[byte_slice]).sum()
            for byte_slice in iter_slices(len(data))
        )
        branches = np.empty(size, np.uint16)
        history = np.empty(size, np.uint64)
        starts = np.full(len(offsets), size)
        write_offset = 0
        for byte_slice, byte_history in byte_histories(data, offsets):
            encoded, byte_indices = self.nibbles(data[byte_slice])
            out_slice = slice(write_offset, write_offset + len(byte_indices))
            text_slice = slice(
                *np.searchsorted(offsets, [byte_slice.start, byte_slice.stop])
            )
            branches[out_slice], history[out_slice] = encoded, byte_history.take(
                byte_indices
            )
            starts[text_slice] = write_offset + np.searchsorted(
                byte_indices, offsets[text_slice] - byte_slice.start
            )
            write_offset = out_slice.stop
        return NibbleStreams(branches, history, starts, np.diff(offsets))


def byte_histories(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Split ``encode_normalized_bytes`` output with ``iter_slices``, yielding each slice and its bytes' histories."""
    padded = np.concatenate(
        [np.zeros(HISTORY_BYTES, np.uint8), data, np.zeros(1, np.uint8)]
    )
    windows = np.ndarray(len(data), ">u8", padded, strides=1)
    text_indices, history_lengths = np.nonzero(
        np.diff(offsets)[:, None] > np.arange(HISTORY_BYTES)
    )
    prefix_positions = offsets[text_indices] + history_lengths
    masks = (256**history_lengths - 1).astype(np.uint64)
    for byte_slice in iter_slices(len(data)):
        history = windows[byte_slice] >> np.uint64(8)
        prefix_slice = slice(
            *np.searchsorted(prefix_positions, [byte_slice.start, byte_slice.stop])
        )
        positions = prefix_positions[prefix_slice] - byte_slice.start
        history[positions] = (
            history[positions] & masks[prefix_slice]
            | np.uint64(BLANK_HISTORY) & ~masks[prefix_slice]
        )
        yield byte_slice, history


def encode_normalized_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' normalized bytes and offsets.

    A-Z is lowercased, each word is followed by a single space, and each text ends with ``END_OF_TEXT``.
    """
    two_spaces = pa.scalar("  ", texts.type)
    separator = pa.scalar("", texts.type)
    raw, offsets = string_bytes(
        pc.binary_join_element_wise(texts, two_spaces, separator)
    )
    raw = raw + (raw - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    raw[raw - np.uint8(0x09) <= 4] = SPACE
    in_word = raw != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    ends = offsets[1:] - 1
    raw[ends], keep_mask[ends] = END_OF_TEXT, True
    return raw[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def fit_huffman_code(texts: DataFrame) -> NibbleCode:
    """Fit a Huffman code to the byte frequencies of the normalized ``text`` column."""

    def count_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            yield {
                "byte": np.arange(256),
                "count": np.bincount(
                    encode_normalized_bytes(chunk["text"])[0], minlength=256
                ),
            }

    counts = dict(
        map_batches(texts, count_bytes, "byte int, count long")
        .groupBy("byte")
        .agg(F.sum("count"))
        .collect()
    )
    return NibbleCode(np.array([counts.get(byte, 0) for byte in range(256)]))
