"""Bit predictors: per-bit log-odds of the nibble that follows each context in the corpus.

Each context has 16 counters at every node of the code tree, one per nibble value. The odds of a nibble's four bits are
derived from sums of those counters, so the corpus is counted per nibble and each (context, nibble) cell holds four
predictions. The context table can be any size: the most frequent contexts are broadcast and the rest are joined.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from gaugehouse.llm.arrays import (
    ValueCounts,
    pack_segments,
    factorize,
    run_offsets,
    mix64,
    iter_slices,
    hash_to_slots,
    unpack_segments,
)
from gaugehouse.llm.lookups import LookupFn, get_unsigned_keys, map_with_lookups
from gaugehouse.llm.nibbles import (
    BLANK_HISTORY,
    BRANCHES,
    NibbleCode,
    NibbleStreams,
    byte_histories,
    encode_normalized_bytes,
)
from gaugehouse.llm.texts import (
    Columns,
    iter_chunks,
    map_batches,
    map_groups,
    small_batches,
)
from gaugehouse.workspace import releasing_shuffles, stage, staged_blocks

# N-gram context lengths in bytes. One additional predictor uses the current word prefix as its context.
ORDERS = (2, 3, 4)
PREDICTORS = len(ORDERS) + 1

# A task holds up to about ``2 ** TABLE_BITS * _UNIT_BYTES`` bytes of contexts. This does not affect predictions.
TABLE_BITS = 18
_UNIT_BYTES = 512

# Number of leading key bits used to shard the in-memory contexts for sorting and packing.
_SHARD_BITS = 4

# Texts are counted in this many folds so that each text can be scored with out-of-fold predictors.
FOLDS = 2

# Quantization step for storing log-odds as signed bytes.
LOG_ODDS_STEP = 0.1

_PRIOR_COUNT = 0.1

# Number of buffered cells at which a task flushes its counts, and the approximate cells per aggregation bucket.
_HELD_CELLS = 3 << 20
_BUCKET_CELLS = 1 << 19

# A task also flushes after reading this many bytes so that its counts fit in 32 bits.
_MAX_IN_MEMORY_BYTES = 1 << 30

# Tasks count and cache cells in hash tables of ``2 ** _SLOT_BITS`` slots. This does not affect counts or predictions.
_SLOT_BITS = 19

# A cached cell's odds are stored next to its context so that one memory access fetches both.
_NGRAM_SLOT_DTYPE = np.dtype(
    [("odds", np.uint32, (len(ORDERS),)), ("context", f"u{max(ORDERS)}")]
)
_WORD_SLOT_DTYPE = np.dtype(
    [("odds", np.uint32, (1,)), ("context", np.uint64)], align=True
)

# Prediction uses tens of bytes of memory per byte of text, and larger chunks are no faster.
_CHUNK_BYTES = 1 << 20

# A key is a bijective hash of the context bytes, with the node and predictor IDs packed into the high bits.
_NODE_SHIFT, _PREDICTOR_SHIFT = 56, 61

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def word_masks(history: np.ndarray) -> np.ndarray:
    """Return a mask of the bits after each history's last space. Subtracting 1 per byte finds the lowest zero byte."""
    spaces_as_zeros = history ^ np.uint64(BLANK_HISTORY)
    space_flags = (spaces_as_zeros - _BYTE_LSB_MASK & ~spaces_as_zeros) >> np.uint64(
        7
    ) & _BYTE_LSB_MASK
    return space_flags - np.uint64(1) & ~space_flags


@dataclass(frozen=True)
class OddsTable:
    """Sorted ``keys`` with ``rows`` indexing into ``odds``. Rare contexts mostly have identical rows, which are shared.

    Each row has 16 cells. A cell packs four signed bytes: the log-odds of the actual value of each bit of its nibble.
    """

    keys: np.ndarray
    rows: np.ndarray
    odds: np.ndarray

    @cached_property
    def _index(self) -> tuple[np.uint64, np.ndarray]:
        """Index the start offset of each key prefix. Keys are uniformly distributed, so a search takes few probes."""
        bits = max(len(self.keys).bit_length() - 1, 1)
        shift = np.uint64(64 - bits)
        starts = np.zeros((1 << bits) + 1, np.int32)
        for part in iter_slices(len(self.keys)):
            np.add.at(
                starts[1:], (self.keys[part] >> shift).view(np.int64), np.int32(1)
            )
        return shift, starts.cumsum(dtype=np.int32, out=starts)

    def find(
        self, keys: np.ndarray, nibbles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the odds of the given cells and the indices of missing contexts, which get even odds."""
        if not len(self.keys):
            return np.zeros(len(keys), np.uint32), np.arange(len(keys))
        (shift, starts), search_keys = self._index, np.minimum(keys, self.keys[-1])
        positions = starts.take(
            (search_keys >> shift).view(np.int64), mode="clip"
        ).astype(np.int64)
        pending = np.flatnonzero(self.keys.take(positions, mode="clip") < search_keys)
        while len(pending):
            positions[pending] = next_positions = positions.take(pending) + 1
            pending = pending.compress(
                self.keys.take(next_positions) < search_keys.take(pending)
            )
        missing = np.flatnonzero(self.keys.take(positions) != keys)
        odds = self.odds.take(np.int64(16) * self.rows.take(positions) + nibbles)
        odds[missing] = 0
        return odds, missing


class OddsCache:
    """Per-task, direct-mapped cache of an ``OddsTable`` that avoids a table search for most nibbles.

    A cell's slot is its context hash plus its branch, so a matching context in that slot is a cache hit. All orders
    share the slot of the highest order. Unless the table is ``complete``, missing cells are reported on every lookup.
    """

    def __init__(
        self, table: OddsTable, complete: bool = True, bits: int = _SLOT_BITS
    ) -> None:
        self._table = table
        self._complete = complete
        self._bits = max(bits, BRANCHES.bit_length())
        self._recent, self._word = (
            np.zeros((1 << self._bits) + BRANCHES, dtype)
            for dtype in (_NGRAM_SLOT_DTYPE, _WORD_SLOT_DTYPE)
        )

        # An empty slot must hold a context that hashes elsewhere. Context 0 maps to the first slots, so those use 1.
        self._recent["context"][:BRANCHES] = self._word["context"][:BRANCHES] = 1

    def odds(
        self,
        history: np.ndarray,
        branches: np.ndarray,
        word_mask: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return each nibble's odds per predictor, plus the flat indices, keys and nibbles of the missing cells."""
        odds = np.empty((len(branches), PREDICTORS), np.uint32)
        missing = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for part in iter_slices(len(branches)):
            ngrams, words = _extract_contexts(
                history[part],
                word_masks(history[part]) if word_mask is None else word_mask[part],
            )
            ngram_entries, *ngram_missing = self._find(
                self._recent, range(len(ORDERS)), ngrams, branches[part]
            )
            word_entries, *word_missing = self._find(
                self._word, range(len(ORDERS), PREDICTORS), words, branches[part]
            )

            # Overwrite the context field with the word odds so that they directly follow the n-gram odds.
            ngram_entries["context"] = word_entries["odds"][:, 0]
            odds[part] = ngram_entries.view(np.uint32).reshape(-1, PREDICTORS)
            missing += [
                (PREDICTORS * part.start + indices, keys)
                for indices, keys in (ngram_missing, word_missing)
            ]
        indices, keys = map(np.concatenate, zip(*missing, strict=True))
        return (
            odds,
            indices,
            keys,
            (branches.take(indices // PREDICTORS) & 15).astype(np.uint8),
        )

    def _find(
        self,
        cache: np.ndarray,
        predictors: range,
        contexts: np.ndarray,
        branches: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        slots = hash_to_slots(contexts, self._bits)
        slots += branches
        entries = cache.take(slots, mode="clip")
        cache_misses = np.flatnonzero(entries["context"] != contexts)
        slots = slots.take(cache_misses)
        contexts = contexts.take(cache_misses)
        branches = branches.take(cache_misses)
        node_contexts = _add_node_ids(contexts, branches)
        keys = mix64(
            np.concatenate(
                [
                    _build_context_keys(node_contexts, predictor)
                    for predictor in predictors
                ]
            )
        )
        odds, missing = self._table.find(keys, np.tile(branches & 15, len(predictors)))
        new_entries = np.zeros(len(cache_misses), cache.dtype)
        new_entries["context"], new_entries["odds"] = (
            contexts,
            odds.reshape(len(predictors), -1).T,
        )
        entries.put(cache_misses, new_entries)

        missing = missing[:0] if self._complete else missing
        columns, cells = np.divmod(missing, max(len(cache_misses), 1))

        # The last slot is never looked up, so entries with a missing predictor are discarded there.
        slots[cells] = len(cache) - 1
        cache.put(slots, new_entries)
        return (
            entries,
            PREDICTORS * cache_misses.take(cells) + predictors.start + columns,
            keys.take(missing),
        )


# A chunk, its nibble streams, and each predictor's odds for every nibble.
PredictionBatch = tuple[pa.RecordBatch, NibbleStreams, np.ndarray]


@dataclass(frozen=True)
class BitPredictors:
    """An in-memory ``head`` of the most frequent contexts, with any others in a ``tail`` of ``key`` and ``odds``."""

    head: OddsTable
    tail: DataFrame | None = None
    _sent: list[Broadcast] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __reduce__(self) -> tuple:
        """Exclude the broadcast when pickling, since it is tied to its Spark session."""
        return BitPredictors, (self.head, self.tail)

    def odds(
        self, history: np.ndarray, word_mask: np.ndarray, branches: np.ndarray
    ) -> np.ndarray:
        """Return each nibble's packed odds, given its ``word_masks``. The last axis is the predictor."""
        if self.tail is not None:
            raise ValueError(
                "these predictors do not fit in memory, so they can only be applied to a table"
            )
        bits = min(_SLOT_BITS, len(branches).bit_length() + 1)
        return OddsCache(self.head, bits=bits).odds(history, branches, word_mask)[0]

    def log_odds(
        self, history: np.ndarray, word_mask: np.ndarray, branches: np.ndarray
    ) -> np.ndarray:
        """Return the actual bits' log-odds in ``LOG_ODDS_STEP`` units, with the last axis by predictor, then bit."""
        return self.odds(history, word_mask, branches).view(np.int8).astype(np.float32)

    def map_predicted(
        self,
        texts: DataFrame,
        code: NibbleCode,
        func: Callable[[Iterable[PredictionBatch]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Like ``map_batches``, but pass ``func`` each chunk with its predictions. Shuffles only if there is a tail."""
        if not self._sent:
            # Broadcast a shallow copy to exclude any index cached on the driver.
            self._sent.append(
                texts.sparkSession.sparkContext.broadcast(replace(self.head))
            )
        head_broadcast = self._sent[0]
        complete = self.tail is None
        caches = []

        def lookup_head(chunk: pa.RecordBatch) -> tuple:
            # Every task gets its own copy of the empty list.
            if not caches:
                caches.append(OddsCache(head_broadcast.value, complete))
            streams = code.spell(*encode_normalized_bytes(chunk["text"]))
            odds, missing_indices, keys, nibbles = caches[0].odds(
                streams.history, streams.branches
            )
            return streams, odds, missing_indices, *_factorize_cells(keys, nibbles)

        def predict(
            chunk: pa.RecordBatch, responses: Iterable[pa.Table] = ()
        ) -> PredictionBatch:
            streams, odds, missing_indices, cell_codes, keys, _ = lookup_head(chunk)
            tail_odds = np.zeros(len(keys), np.uint32)
            for response in responses:
                tail_odds[response["place"].to_numpy()] = response["odds"].to_numpy()
            odds.put(missing_indices, tail_odds.take(cell_codes))
            return chunk, streams, odds

        def build_requests(chunk: pa.RecordBatch) -> pa.Table:
            *_, keys, nibbles = lookup_head(chunk)
            indices = np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
            return pa.table(
                {"key": keys.view(np.int64), "nibble": nibbles, "place": indices}
            )

        def apply_with_tail(
            chunks: Iterable[tuple[pa.RecordBatch, list[pa.Table]]],
        ) -> Iterable[Columns]:
            return func(predict(chunk, responses) for chunk, responses in chunks)

        def apply_head_only(batches: Iterable[pa.RecordBatch]) -> Iterable[Columns]:
            return func(map(predict, iter_chunks(batches, chunk_bytes=_CHUNK_BYTES)))

        if self.tail is None:
            return map_batches(texts, apply_head_only, schema)
        return map_with_lookups(
            texts,
            self.tail,
            build_requests,
            _make_lookup_fn,
            apply_with_tail,
            schema,
            _CHUNK_BYTES,
        )

    def release(self) -> None:
        """Unpersist the head broadcast from the executors. It is rebroadcast if needed later."""
        while self._sent:
            self._sent.pop().unpersist()


@dataclass(frozen=True)
class ContextCounts:
    """One row per context, with its ``key``, ``count``, full-corpus odds and out-of-fold odds for each fold."""

    contexts: DataFrame

    def predictors(
        self, table_bits: int = TABLE_BITS, without_fold: int | None = None
    ) -> BitPredictors:
        """Build predictors from all texts, optionally holding out one fold."""
        odds = col(
            "whole" if without_fold is None else f"without_{without_fold}"
        ).alias("odds")
        shard = shiftrightunsigned("key", 64 - _SHARD_BITS).cast("int").alias("shard")

        # A context seen only in the held-out fold has even odds, the same as a missing context.
        contexts = self.contexts.select("key", "count", odds, shard).filter(
            col("odds") != lit(bytes(64))
        )
        min_count = _find_min_count(contexts, _UNIT_BYTES << table_bits)
        tail = (
            contexts.filter(col("count") < min_count).select("key", "odds")
            if min_count
            else None
        )
        return BitPredictors(
            _collect_odds_table(
                contexts.filter(col("count") >= min_count).drop("count")
            ),
            tail,
        )


def count_contexts(texts: DataFrame, code: NibbleCode) -> ContextCounts:
    """Count the nibbles that follow each context in ``text``, both overall and with each ``fold`` held out.

    Tasks pre-aggregate their counts, so no context becomes a hot key. They count n-grams, each a context with the next
    byte in the low bits, and only distinct n-grams are encoded as nibbles. The number of aggregation buckets is derived
    from the number of partial counts.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = iter_chunks(batches, chunk_bytes=_CHUNK_BYTES)
        is_full = True
        while is_full:
            counters, bytes_read, is_full = (
                (ValueCounts(_SLOT_BITS), ValueCounts(_SLOT_BITS)),
                0,
                False,
            )
            for chunk in chunks:
                data, offsets = encode_normalized_bytes(chunk["text"])
                for part, history in byte_histories(data, offsets):
                    for counter, contexts in zip(
                        counters,
                        _extract_contexts(history, word_masks(history)),
                        strict=True,
                    ):
                        counter.add(contexts << np.uint64(8) | data[part])
                bytes_read += len(data)
                if (
                    is_full := sum(counter.set_aside for counter in counters)
                    >= _HELD_CELLS
                    or bytes_read >= _MAX_IN_MEMORY_BYTES
                ):
                    break
            for predictor, ngrams, counts in _count_ngrams_by_predictor(*counters):
                block = {
                    "grams": [ngrams.tobytes()],
                    "counts": [counts.astype(np.uint32).tobytes()],
                }
                yield {"predictor": [predictor], "cells": [len(ngrams)], **block}

    def split_into_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ngrams = np.frombuffer(row["grams"], np.uint64)
            counts = np.frombuffer(row["counts"], np.uint32)
            bucket = (mix64(ngrams >> np.uint64(8)) % np.uint64(n_buckets)).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            sizes = np.bincount(bucket)
            offsets = run_offsets(sizes[nonempty_buckets := np.flatnonzero(sizes)])
            yield {
                "bucket": nonempty_buckets,
                "fold": np.full(len(nonempty_buckets), row["fold"]),
                "predictor": np.full(len(nonempty_buckets), row["predictor"]),
                "grams": pack_segments(ngrams.take(order), offsets),
                "counts": pack_segments(counts.take(order), offsets),
            }

    def count_fold(fold: int) -> DataFrame:
        fold_texts = texts.filter(col("fold") == fold).select("text")
        fold_counts = map_batches(
            fold_texts,
            count_partition,
            "predictor int, cells long, grams binary, counts binary",
        )
        return fold_counts.filter("cells > 0").withColumn("fold", lit(fold))

    spark = texts.sparkSession
    partial_counts = reduce(DataFrame.union, map(count_fold, range(FOLDS)))
    schema = "key long, count long, whole binary, " + ", ".join(
        f"without_{fold} binary" for fold in range(FOLDS)
    )
    with (
        small_batches(spark),
        releasing_shuffles(spark),
        staged_blocks(partial_counts, "context-counts") as staged,
    ):
        n_buckets = (staged.agg(F.sum("cells")).first()[0] or 0) // _BUCKET_CELLS + 1
        bucketed = map_batches(
            staged,
            split_into_buckets,
            "bucket int, fold int, predictor int, grams binary, counts binary",
        )
        merged = map_groups(
            bucketed,
            "bucket",
            lambda blocks: _merge_count_blocks(blocks, code),
            schema,
            n_buckets,
        )
        return ContextCounts(stage(merged, "bit-predictors"))


def _extract_contexts(
    history: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order context and the word prefix. Mapping spaces to zero keeps word lengths distinct."""
    return (
        history & np.uint64(256 ** max(ORDERS) - 1),
        (history ^ np.uint64(BLANK_HISTORY)) & word_mask,
    )


def _add_node_ids(contexts: np.ndarray, branches: np.ndarray) -> np.ndarray:
    return contexts | (branches >> 4).astype(np.uint64) << np.uint64(_NODE_SHIFT)


def _build_context_keys(contexts: np.ndarray, predictor: int) -> np.ndarray:
    """Mask contexts to the bytes the predictor uses, keeping their node IDs, and put its ID in the high bits."""
    if predictor < len(ORDERS):
        contexts = contexts & np.uint64(
            256 ** ORDERS[predictor] - 1 | 31 << _NODE_SHIFT
        )
    return contexts | np.uint64(predictor << _PREDICTOR_SHIFT)


def _factorize_cells(
    contexts: np.ndarray, nibbles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a code for each (context, nibble) pair, plus the context and nibble of each distinct code."""
    cells, unique_contexts = factorize(contexts)
    cells <<= 4
    cells += nibbles
    codes, unique_cells = factorize(cells)
    return (
        codes,
        unique_contexts[unique_cells >> 4],
        (unique_cells & 15).astype(np.uint8),
    )


def _count_ngrams_by_predictor(
    ngram_counts: ValueCounts, word_counts: ValueCounts
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each predictor's distinct n-grams and counts. Lower orders are rolled up from the next higher order."""
    yield len(ORDERS), *word_counts.totals()
    ngrams, counts = ngram_counts.totals()
    yield len(ORDERS) - 1, ngrams, counts
    for predictor in reversed(range(len(ORDERS) - 1)):
        codes, ngrams = factorize(
            ngrams & np.uint64(256 ** (ORDERS[predictor] + 1) - 1)
        )
        counts = np.bincount(codes, counts)
        yield predictor, ngrams, counts


def _merge_count_blocks(blocks: pa.Table, code: NibbleCode) -> Columns:
    ngrams = unpack_segments(blocks["grams"], np.uint64)
    sizes = pc.binary_length(blocks["grams"]).to_numpy() // 8
    folds, predictors = (
        np.repeat(blocks[name].to_numpy().astype(np.uint8), sizes)
        for name in ("fold", "predictor")
    )
    branches, ngram_indices = code.nibbles(ngrams.astype(np.uint8))
    contexts = (
        ngrams >> np.uint64(8)
        | predictors.astype(np.uint64) << np.uint64(_PREDICTOR_SHIFT)
    ).take(ngram_indices)
    codes, contexts = factorize(_add_node_ids(contexts, branches))
    keys = mix64(contexts)
    counts = np.zeros((FOLDS, 16 * len(contexts)), np.int64)
    flat_indices = 16 * (folds.take(ngram_indices) * np.int64(len(keys)) + codes) + (
        branches & 15
    )
    np.add.at(
        counts.ravel(),
        flat_indices,
        unpack_segments(blocks["counts"], np.uint32)
        .take(ngram_indices)
        .astype(np.int64),
    )
    totals = counts.sum(axis=0)
    offsets = 64 * np.arange(len(keys) + 1)
    return {
        "key": keys.view(np.int64),
        "count": totals.reshape(-1, 16).sum(axis=1),
        "whole": pack_segments(_counts_to_log_odds(totals).ravel(), offsets),
        **{
            f"without_{fold}": pack_segments(
                _counts_to_log_odds(totals - fold_counts).ravel(), offsets
            )
            for fold, fold_counts in enumerate(counts)
        },
    }


def _find_min_count(contexts: DataFrame, budget_bytes: int) -> int:
    """Return the lowest power-of-two count threshold whose contexts fit in ``budget_bytes``, or 0 if all fit."""
    size = 12 * count("*") + 64 * approx_count_distinct(xxhash64("shard", "odds"))
    for bit_length, n_bytes in sorted(
        contexts.groupBy(length(F.bin("count"))).agg(size).collect(), reverse=True
    ):
        budget_bytes -= n_bytes
        if budget_bytes < 0:
            return 1 << bit_length
    return 0


def _collect_odds_table(contexts: DataFrame) -> OddsTable:
    """Collect contexts into one table. Tasks sort and pack the shards, and the driver copies them in one at a time."""

    def pack_shard(rows: pa.Table) -> Columns:
        keys = get_unsigned_keys(rows)
        encoded_odds = rows["odds"].dictionary_encode().combine_chunks()
        order = np.argsort(keys)
        return {
            "shard": rows["shard"][:1],
            "n_keys": [len(keys)],
            "n_rows": [len(encoded_odds.dictionary)],
            "keys": [keys[order].tobytes()],
            "rows": [encoded_odds.indices.to_numpy()[order].tobytes()],
            "odds": [unpack_segments(encoded_odds.dictionary, np.uint8).tobytes()],
        }

    spark = contexts.sparkSession
    schema = (
        "shard int, n_keys long, n_rows long, keys binary, rows binary, odds binary"
    )
    packed = map_groups(contexts, "shard", pack_shard, schema, 1 << _SHARD_BITS)
    with (
        small_batches(spark),
        releasing_shuffles(spark),
        staged_blocks(packed, "frequent-contexts") as shards,
    ):
        sizes = np.zeros((2, 1 << _SHARD_BITS), np.int64)
        for shard, *shard_sizes in shards.select("shard", "n_keys", "n_rows").collect():
            sizes[:, shard] = shard_sizes
        key_starts, row_starts = map(run_offsets, sizes)
        keys = np.empty(key_starts[-1], np.uint64)
        rows = np.empty(key_starts[-1], np.int32)
        odds = np.empty(16 * row_starts[-1], np.uint32)
        for block in shards.toLocalIterator():
            key_slice, (row_start, row_end) = (
                slice(*key_starts[block.shard :][:2]),
                row_starts[block.shard :][:2],
            )
            keys[key_slice] = np.frombuffer(block["keys"], np.uint64)
            rows[key_slice] = np.frombuffer(block["rows"], np.int32) + row_start
            odds[16 * row_start : 16 * row_end] = np.frombuffer(
                block["odds"], np.uint32
            )
    return OddsTable(keys, rows, odds)


def _make_lookup_fn(rows: pa.Table) -> LookupFn:
    order = np.argsort(keys := get_unsigned_keys(rows))
    table = OddsTable(keys[order], order, unpack_segments(rows["odds"], np.uint32))

    def lookup(requests: pa.Table) -> pa.Table:
        return pa.table(
            {
                "place": requests["place"],
                "odds": table.find(
                    get_unsigned_keys(requests), requests["nibble"].to_numpy()
                )[0],
            }
        )

    return lookup


def _counts_to_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert nibble counts (16 per context) to four log-odds per nibble. A bit's two values get opposite signs."""
    log_odds = np.empty((len(counts), 4), np.int8)
    for bit in (3, 2, 1, 0):
        zeros, ones = counts[0::2], counts[1::2]
        counts = zeros + ones
        observed = np.flatnonzero(counts > 0)
        log_odds_one = np.zeros(len(counts), np.int8)
        ratios = (ones[observed] + _PRIOR_COUNT) / (zeros[observed] + _PRIOR_COUNT)
        log_odds_one[observed] = np.rint(np.log(ratios) / LOG_ODDS_STEP).clip(-127, 127)
        log_odds[:, bit] = np.repeat(
            np.stack([-log_odds_one, log_odds_one], axis=1), 8 >> bit
        )
    return log_odds
