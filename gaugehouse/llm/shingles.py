"""Convert documents to sets of word shingles and compute each shingle's document frequency.

Shingles are identified by a 64-bit hash. They are hash-partitioned into buckets for counting, and only those found in
multiple documents are shuffled back. Packing them into binary blocks keeps shuffle size near eight bytes per shingle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gaugehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    pack_segments,
    find_run_offsets,
    hash_strings,
    segment_max,
    run_offsets,
    segment_ids,
    segment_sum,
    mix64,
    unpack_segments,
)
from gaugehouse.llm.corpus import filter_most_frequent
from gaugehouse.llm.texts import Columns, map_chunks, map_groups, split_words
from gaugehouse.workspace import stage

# Bytes of input text per bucket. Each bucket's shingles are counted in memory.
BUCKET_BYTES = 12 << 20

# Shingles frequent enough to skew a bucket are detected up front by sampling one in every _SCOUTED documents.
MAX_COMMON_SHINGLES = 1 << 20
_SCOUTED = 64
_MIN_SAMPLE_HITS = 8

_BLOCKS_SCHEMA = "target int, runs binary, shingles binary, levels binary"
_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<u4"), ("size", "<u4")])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with per-text offsets.

    A shingle is ``width`` consecutive words after ASCII lowercasing. A shorter text produces a single shingle, and a
    text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(len(word_hashes))
    hashes = word_hashes.copy()
    for step in range(1, width):
        np.copyto(
            hashes[:-step],
            hashes[:-step] * GOLDEN_RATIO_64 + word_hashes[step:],
            where=remaining[:-step] > step,
        )
    is_shingle_start = remaining >= width
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    hashes = mix64(hashes[is_shingle_start])
    offsets = run_offsets(segment_sum(is_shingle_start, words.offsets))

    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:stop].sort()
    distinct_idx = find_run_offsets(segment_ids(offsets), hashes)[:-1]
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


@dataclass(frozen=True)
class _Postings:
    """(document, shingle) pairs. One posting per document stores the size of its shingle set; the others store 0."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    levels: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Postings":
        return _Postings(
            self.doc_ids[index],
            self.sizes[index],
            self.shingles[index],
            self.levels[index],
        )

    def packed(self, hashes: np.ndarray, num_buckets: int) -> Columns:
        """Partition the postings by ``hashes`` into one block per non-empty bucket, run-length encoding the doc ids."""
        bucket_ids = (
            (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order]
        postings = self[order]
        block_offsets = find_run_offsets(bucket_ids)
        doc_offsets = find_run_offsets(bucket_ids, postings.doc_ids)
        runs = np.zeros(len(doc_offsets) - 1, _RUN_DTYPE)
        runs["doc_id"], runs["length"] = postings.doc_ids[doc_offsets[:-1]], np.diff(
            doc_offsets
        )
        runs["size"] = segment_max(postings.sizes, doc_offsets)
        return {
            "target": bucket_ids[block_offsets[:-1]],
            "runs": pack_segments(
                runs.view(np.uint8),
                np.searchsorted(doc_offsets, block_offsets) * _RUN_DTYPE.itemsize,
            ),
            "shingles": pack_segments(postings.shingles, block_offsets),
            "levels": pack_segments(postings.levels, block_offsets),
        }

    @classmethod
    def unpack(cls, blocks: pa.Table) -> "_Postings":
        runs = unpack_segments(blocks["runs"], _RUN_DTYPE)
        shingles = unpack_segments(blocks["shingles"], np.uint64)
        sizes = np.zeros(len(shingles), np.uint32)
        sizes[run_offsets(runs["length"])[:-1]] = runs["size"]
        return cls(
            np.repeat(runs["doc_id"], runs["length"]),
            sizes,
            shingles,
            unpack_segments(blocks["levels"], np.uint8),
        )


def find_shared_shingles(
    texts: DataFrame,
    width: int,
    min_shared_ratio: Fraction,
    total_bytes: int,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, shingle set ``size`` and the ``shingles`` shared with other texts, for each text with words.

    Shingles follow one global order, rarest first. ``levels`` has one byte per shingle: level n means a document
    frequency of at most 2 ** n. Both are empty if less than ``min_shared_ratio`` of the set is shared. Sampling only
    affects ordering and performance, since shingles that are frequent in the sample are simply treated as shared.
    """
    num_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    common_shingles, common_levels = _estimate_common_shingles(texts, width)

    def build_postings(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(chunk["text"], width)
        lengths = np.diff(offsets)
        sizes = np.zeros(len(shingles), np.uint32)
        sizes[offsets[:-1][lengths > 0]] = lengths[lengths > 0]
        levels = common_levels[
            pc.index_in(shingles.view(np.int64), common_shingles)
            .fill_null(-1)
            .to_numpy()
        ]
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), lengths)
        partition_hashes = shingles.copy()
        partition_hashes[levels > 0] = mix64(doc_ids[levels > 0])
        return _Postings(doc_ids, sizes, shingles, levels).packed(
            partition_hashes, num_buckets
        )

    def count_shingles(blocks: pa.Table) -> Columns:
        postings = _Postings.unpack(blocks)
        order = np.argsort(postings.shingles)
        frequencies = np.diff(find_run_offsets(postings.shingles[order]))
        exact_levels = np.empty_like(postings.levels)
        exact_levels[order] = np.repeat(_frequency_level(frequencies), frequencies)
        np.copyto(postings.levels, exact_levels, where=postings.levels == 0)
        postings = postings[(postings.levels > 0) | (postings.sizes > 0)]
        return postings.packed(mix64(postings.doc_ids), num_buckets)

    def group_by_document(blocks: pa.Table) -> Columns:
        postings = _Postings.unpack(blocks)
        postings = postings[
            np.lexsort((postings.shingles, postings.levels, postings.doc_ids))
        ]
        doc_offsets = find_run_offsets(postings.doc_ids)
        sizes = segment_max(postings.sizes, doc_offsets).astype(np.int64)
        is_shared = np.zeros(len(postings.shingles), bool)
        is_shared[find_run_offsets(postings.doc_ids, postings.shingles)[:-1]] = True
        is_shared &= postings.levels > 0
        meets_ratio = (
            segment_sum(is_shared, doc_offsets) * min_shared_ratio.denominator
            >= sizes * min_shared_ratio.numerator
        )
        is_shared &= np.repeat(meets_ratio, np.diff(doc_offsets))
        shared_offsets = run_offsets(segment_sum(is_shared, doc_offsets))
        return {
            "doc_id": postings.doc_ids[doc_offsets[:-1]],
            "size": sizes,
            "shingles": pa.ListArray.from_arrays(
                shared_offsets, postings.shingles[is_shared].view(np.int64)
            ),
            "levels": pack_segments(postings.levels[is_shared], shared_offsets),
        }

    counted = map_groups(
        map_chunks(texts, build_postings, _BLOCKS_SCHEMA),
        "target",
        count_shingles,
        _BLOCKS_SCHEMA,
        num_buckets,
    )
    return map_groups(
        counted,
        "target",
        group_by_document,
        "doc_id long, size long, shingles array<long>, levels binary",
        num_buckets,
    )


def _frequency_level(frequencies: np.ndarray) -> np.ndarray:
    return np.frexp(frequencies - 1)[1].astype(np.uint8)


def _estimate_common_shingles(
    texts: DataFrame, width: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent shingle hashes and their estimated levels, with a trailing level 0 for all others."""

    def extract_shingles(chunk: pa.RecordBatch) -> Columns:
        return {"shingle": shingle_sets(chunk["text"], width)[0].view(np.int64)}

    sample = texts.filter(pmod(xxhash64("doc_id"), lit(_SCOUTED)) == 0)
    counts = (
        map_chunks(sample, extract_shingles, "shingle long").groupBy("shingle").count()
    )
    common = filter_most_frequent(
        stage(counts.filter(col("count") >= _MIN_SAMPLE_HITS), "common-shingles"),
        MAX_COMMON_SHINGLES,
    )
    table = common.toArrow()
    return table["shingle"].combine_chunks(), _frequency_level(
        np.append(table["count"].to_numpy() * _SCOUTED, 1)
    )
