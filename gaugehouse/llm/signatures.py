"""Prefix filtering with token combinations (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

Two sets that meet the Jaccard threshold always share a signature. Tokens follow one global order, rarest first, and
are divided into frequency classes. A rare token is a signature by itself. Frequent tokens are hashed into groups, and
their signatures are combinations of two or three tokens from a group, which are far more selective than single tokens.

A set that shares no k-token combination from a group must be missing all but at most k - 1 of its tokens. Each token
after a group's first k - 1 therefore adds one guaranteed mismatch to the prefix's *coverage*. The prefix is extended
until its coverage exceeds the number of mismatches the threshold allows.

Larger sets need more groups to avoid a combinatorial explosion, so sets are divided into power-of-two size bands.
A pair is matched in the smaller set's band, so each set emits signatures for every band down to that of its smallest
possible match.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, least, shiftright, struct

from gaugehouse.llm.arrays import (
    extend_hashes,
    find_run_offsets,
    run_offsets,
    segment_ids,
    segment_positions,
    string_bytes,
)
from gaugehouse.llm.texts import Columns, iter_chunks, map_batches

# Tokens that occur in more than 2 ** 4 sets are indexed in pairs, and those in more than 2 ** 10 sets in triples.
CLASS_LEVELS = (4, 10)

_BITMAP_WORDS = [f"bitmap_{word}" for word in range(4)]
_TOKENS_PER_CHUNK = 1 << 19


def build_prefix_signatures(
    sets: DataFrame, threshold: Fraction, class_levels: tuple[int, ...] = CLASS_LEVELS
) -> DataFrame:
    """Expand ``find_shared_shingles`` output into ``signature, member`` rows.

    ``member`` is a struct with the fields that ``is_candidate_pair`` needs.
    """

    def emit_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "levels", _TOKENS_PER_CHUNK):
            levels, offsets = string_bytes(chunk["levels"])
            tokens = chunk["shingles"].flatten().to_numpy().view(np.uint64)
            sizes = chunk["size"].to_numpy()
            set_columns = {
                "doc_id": chunk["doc_id"].to_numpy(),
                "size": sizes,
                "unshared": sizes - np.diff(offsets),
            }
            set_columns |= zip(
                _BITMAP_WORDS, _parity_bitmaps(tokens, offsets).T, strict=True
            )
            arities = 1 + np.searchsorted(class_levels, levels)
            for set_idx, missed, signature in _generate_signatures(
                tokens, arities, offsets, sizes, threshold, len(class_levels) + 1
            ):
                member_columns = {
                    name: values[set_idx] for name, values in set_columns.items()
                }
                yield {
                    "signature": signature.view(np.int64),
                    "missed": missed,
                    **member_columns,
                }

    fields = ["missed", "doc_id", "size", "unshared", *_BITMAP_WORDS]
    signatures = map_batches(
        sets,
        emit_signatures,
        ", ".join(f"{name} long" for name in ["signature", *fields]),
    )
    return signatures.select("signature", struct(*fields).alias("member"))


def is_candidate_pair(left: Column, right: Column, threshold: Fraction) -> Column:
    """Apply the positional and bitmap filters to two sets that share a signature.

    The result is false only if they cannot meet the threshold or they share an earlier signature. At their first
    shared signature, each set's ``missed`` counts tokens that the other lacks. Each bit that differs between their
    parity bitmaps implies a token in the symmetric difference, as does each unshared token.
    """
    size_sum = left["size"] + right["size"]
    positional_bound = least(
        left["size"] - left["missed"], right["size"] - right["missed"]
    )
    hamming_distance = sum(
        bit_count(left[word].bitwiseXOR(right[word])) for word in _BITMAP_WORDS
    )
    bitmap_bound = shiftright(
        size_sum - hamming_distance - left["unshared"] - right["unshared"], 1
    )
    return meets_jaccard_threshold(
        least(positional_bound, bitmap_bound), size_sum, threshold
    )


def passes_positional_filter(
    member: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Return whether enough tokens remain to match a set of ``other_size`` that shares no earlier signature."""
    return meets_jaccard_threshold(
        member["size"] - member["missed"], member["size"] + other_size, threshold
    )


def meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Return whether two sets with this overlap and summed size meet the threshold, using exact integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _generate_signatures(
    tokens: np.ndarray,
    arities: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    num_classes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of signatures as arrays of set index, prefix coverage before the signature, and signature hash."""

    def min_overlap(size: np.ndarray) -> np.ndarray:
        return -(-size * threshold.numerator // threshold.denominator)

    max_band, min_band = (
        np.frexp(size)[1].astype(np.int64) - 1 for size in (sizes, min_overlap(sizes))
    )
    lengths = np.diff(offsets)
    for band_offset in range(int((max_band - min_band).max()) + 1):
        active_sets = np.flatnonzero(max_band - band_offset >= min_band)
        token_mask = np.repeat(max_band - band_offset >= min_band, lengths)
        token = tokens[token_mask]
        arity = arities[token_mask]
        set_offsets = run_offsets(lengths[active_sets])
        set_idx, size, band = (
            segment_ids(set_offsets),
            sizes[active_sets],
            max_band[active_sets] - band_offset,
        )

        # Limit groups per class so that every prefix can reach its required coverage despite tokens that add none.
        num_groups = (
            (min_overlap(1 << band) - 1) // max(num_classes * (num_classes - 1) // 2, 1)
        )[set_idx]
        arity = np.where(num_groups > 0, arity, 1)
        group = np.where(
            arity > 1,
            (token >> np.uint64(8)).view(np.int64)
            % np.maximum(num_groups, 1)
            * num_classes
            + arity,
            0,
        )
        group_order = np.argsort(set_idx << 32 | group, kind="stable")
        rank = np.empty(len(token), np.int64)
        rank[group_order] = segment_positions(
            find_run_offsets(set_idx[group_order], group[group_order])
        )

        adds_coverage = rank >= arity - 1
        coverage = run_offsets(adds_coverage)
        missed = (
            coverage[:-1]
            + (size - lengths[active_sets] - coverage[set_offsets[:-1]])[set_idx]
        )
        prefix_positions = np.flatnonzero(
            (adds_coverage & (missed <= (size - min_overlap(size))[set_idx]))[
                group_order
            ]
        )

        # Emit a signature for each token combined with every choice of k - 1 earlier tokens from its group.
        parts = []
        for k in range(1, num_classes + 1):
            positions = prefix_positions[arity[group_order[prefix_positions]] == k]
            ranks = rank[group_order[positions]]
            for lags in combinations(range(1, ranks.max(initial=0) + 1), k - 1):
                end_positions = positions[ranks >= max(lags, default=0)]
                signature = band[set_idx[group_order[end_positions]]].astype(np.uint64)
                for lag in (0, *lags):
                    signature = extend_hashes(
                        signature, token[group_order[end_positions - lag]]
                    )
                parts.append((group_order[end_positions], signature))
        last_token_idx, signatures = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(last_token_idx, kind="stable")
        yield active_sets[set_idx[last_token_idx[order]]], missed[
            last_token_idx[order]
        ], signatures[order]


def _parity_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, where a bit is 1 if an odd number of tokens hash to it (Sandes et al., 2020)."""
    bit_idx = tokens % np.uint64(64 * len(_BITMAP_WORDS))
    bitmaps = np.zeros((len(offsets) - 1) * len(_BITMAP_WORDS), np.uint64)
    word_idx = segment_ids(offsets) * len(_BITMAP_WORDS) + (
        bit_idx >> np.uint64(6)
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (bit_idx & np.uint64(63)))
    return bitmaps.view(np.int64).reshape(-1, len(_BITMAP_WORDS))
