"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated by Spark and kept in sorted hash arrays.

Text is modelled as lower-cased runs of letters, each terminated by a boundary symbol. The context resets for every run,
so a word's score is independent of its position and only a chunk's distinct words have to be scored.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    left,
    lit,
    lpad,
    right,
    row_number,
    substr,
)

from gaugehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    extend_hashes,
    factorize,
    lookup_sorted,
    run_offsets,
)
from gaugehouse.llm.lookups import get_unsigned_keys
from gaugehouse.llm.texts import Columns, iter_chunks, map_batches, split_words
from gaugehouse.workspace import stage

ORDER = 5
DISCOUNT = 0.75
MAX_NGRAMS = 2_000_000
BOUNDARY = ord(" ")

# Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
ALPHABET_SIZE = 1 << 17

# Work is done per distinct word, so larger chunks than usual are more efficient.
NGRAM_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class CharacterNgrams:
    """Dictionary-encoded character n-grams. Those of word ``i`` are ``grams[codes[offsets[i]:offsets[i + 1]]]``.

    Each row of ``grams`` holds the code points of one n-gram, with the predicted symbol last.
    """

    grams: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def spell(words: pa.Array, order: int) -> CharacterNgrams:
    """Extract one n-gram per letter or combining mark in ``words``, plus one for the boundary that ends each run."""
    text = " " * order + " ".join(words.to_pylist()) + " "
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbol_lookup = np.full(code_points.max() + 1, BOUNDARY, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbol_lookup[code_point] = ord(chr(code_point).lower()[0])
    symbols = symbol_lookup[code_points]

    is_letter = symbols != BOUNDARY
    positions = np.flatnonzero(is_letter[1:] | is_letter[:-1]) + 1
    reversed_columns = [symbols[positions]]
    cursor = positions - 1
    hashes = reversed_columns[0].astype(np.uint64)
    for _ in range(order - 1):
        reversed_columns.append(symbols[cursor])
        cursor -= reversed_columns[-1] != BOUNDARY
        hashes = hashes * GOLDEN_RATIO_64 + reversed_columns[-1]

    codes, unique_hashes = factorize(hashes)
    unique_indices = np.zeros(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    ngrams = np.stack(
        [column[unique_indices] for column in reversed(reversed_columns)], axis=1
    )
    word_starts = order + run_offsets(np.asarray(pc.utf8_length(words)) + 1)
    return CharacterNgrams(ngrams, codes, np.searchsorted(positions, word_starts))


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights (``left_over``) for all orders, keyed by hash."""

    gram_hashes: np.ndarray
    discounted: np.ndarray
    context_hashes: np.ndarray
    left_over: np.ndarray

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, interpolated from unigrams up."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for context_hashes, ngram_hashes in _hashes_by_order(ngrams):
            probs *= lookup_sorted(
                self.context_hashes, self.left_over, context_hashes, 1.0
            )
            probs += lookup_sorted(self.gram_hashes, self.discounted, ngram_hashes, 0.0)
        return probs


def estimate_ngrams(
    labelled: DataFrame, order: int = ORDER, discount: float = DISCOUNT
) -> DataFrame:
    """Return each ``gram`` of every order per ``lang``, with its ``count`` and discounted probability ``share``.

    ``share`` is conditional on the n-gram's context. All rows are counted. Neither ``lang`` nor ``text`` may be null.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2 and the discount between 0 and 1"
        )
    highest_order = stage(_count_ngrams(labelled, order), "character-grams")

    # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
    suffixes = explode(
        array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    )
    distinct_suffixes = highest_order.select("lang", suffixes.alias("gram")).distinct()
    lower_orders = distinct_suffixes.groupBy(
        "lang", substr("gram", lit(2)).alias("gram")
    ).count()

    context_window = Window.partitionBy("lang", left("gram", F.length("gram") - 1))
    ngrams = highest_order.union(lower_orders).withColumn(
        "share", (col("count") - discount) / F.sum("count").over(context_window)
    )
    return stage(ngrams, "character-shares")


def estimate_models(
    labelled: DataFrame,
    order: int = ORDER,
    discount: float = DISCOUNT,
    max_grams: int | None = None,
) -> dict[str, CharacterModel]:
    """Estimate an in-memory model for each ``lang`` with any letters in its ``text``.

    If ``max_grams`` is set, the models are pruned to that many n-grams in total. These are selected round-robin across
    languages, shortest and most frequent first, and the pruned probability mass goes to the lower orders.
    """
    ngrams = estimate_ngrams(labelled, order, discount)
    if max_grams is not None:
        rank_window = Window.partitionBy("lang").orderBy(
            F.length("gram"), desc("count"), "gram"
        )
        ngrams = (
            ngrams.withColumn("rank", row_number().over(rank_window))
            .orderBy("rank", "lang")
            .limit(max_grams)
        )
    return collect_models(ngrams, order)


def collect_models(ngrams: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Collect the output of ``estimate_ngrams`` into one model per language. It must fit in driver memory."""
    padded = ngrams.select(
        "lang",
        F.length("gram").alias("order"),
        lpad("gram", order, " ").alias("gram"),
        "share",
    )
    return {
        language: _build_model(rows, order)
        for language, rows in _group_by_language(padded.toArrow())
    }


def build_model_entries(ngrams: DataFrame, order: int) -> DataFrame:
    """Build a lookup table from ``estimate_ngrams`` output: a ``value`` per ``lang`` and n-gram or context ``key``."""
    contexts = ngrams.groupBy("lang", left("gram", F.length("gram") - 1)).agg(
        F.min("gram").alias("gram"),
        greatest(1 - F.sum("share"), lit(np.finfo(float).eps)).alias("share"),
    )
    ngram_columns = F.length("gram").alias("order"), lpad("gram", order, " ").alias(
        "gram"
    )
    ngram_entries, context_entries = (
        df.select(
            "lang", *ngram_columns, "share", lit(df is contexts).alias("is_context")
        )
        for df in (ngrams, contexts)
    )

    def add_hash_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = np.where(
                np.asarray(batch["is_context"]), *_hash_ngrams(batch, order)
            ).view(np.int64)
            yield {
                "key": keys,
                "lang": batch["lang"],
                "is_context": batch["is_context"],
                "value": batch["share"],
            }

    schema = "key long, lang string, is_context boolean, value double"
    return stage(
        map_batches(ngram_entries.union(context_entries), add_hash_keys, schema),
        "character-entries",
    )


def get_required_keys(texts: pa.Array, order: int) -> pa.Table:
    """Return every ``key`` to look up in the ``build_model_entries`` table in order to score ``texts``."""
    ngrams = spell(split_words(texts).vocabulary, order).grams
    keys = np.concatenate(
        [hashes for pair in _hashes_by_order(ngrams) for hashes in pair]
    )
    return pa.table({"key": pc.unique(keys.view(np.int64))})


def models_from_entries(
    entries: Sequence[pa.Table], languages: Iterable[str]
) -> dict[str, CharacterModel]:
    """Build partial models from a subset of the ``build_model_entries`` table.

    They match the full models on any texts whose ``get_required_keys`` were used to select the subset.
    """

    def to_sorted_arrays(
        rows: pa.Table, is_context: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.filter(pc.equal(rows["is_context"], is_context))
        sort_indices = np.argsort(keys := get_unsigned_keys(rows))
        return keys[sort_indices], rows["value"].to_numpy()[sort_indices]

    models = dict.fromkeys(
        languages, CharacterModel(*[np.zeros(0, np.uint64), np.zeros(0)] * 2)
    )
    for language, rows in (
        _group_by_language(pa.concat_tables(entries)) if entries else ()
    ):
        models[language] = CharacterModel(
            *to_sorted_arrays(rows, False), *to_sorted_arrays(rows, True)
        )
    return models


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, chunk_bytes=NGRAM_CHUNK_BYTES):
            for language, rows in _group_by_language(chunk):
                words = split_words(rows["text"])
                encoded = spell(words.vocabulary, order)
                counts = np.bincount(
                    encoded.codes,
                    np.repeat(np.bincount(words.codes), np.diff(encoded.offsets)),
                )
                ngrams = encoded.grams.view(f"U{order}").ravel()
                yield {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts.astype(np.int64),
                }

    partial_counts = map_batches(
        labelled.select("lang", "text"),
        count_partition,
        "lang string, gram string, count long",
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for language in sorted(pc.unique(rows["lang"]).to_pylist()):
        yield language, rows.filter(pc.equal(rows["lang"], language))


def _hashes_by_order(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context and n-gram hashes of each row's length-n suffix, for n = 1, 2 and so on."""
    context_hashes = np.zeros(len(ngrams), np.uint64)
    for length in range(1, ngrams.shape[1] + 1):
        if length > 1:
            context_hashes = extend_hashes(context_hashes, ngrams[:, -length])
        yield context_hashes, extend_hashes(context_hashes, ngrams[:, -1])


def _hash_ngrams(
    rows: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hash and n-gram hash of each row."""
    ngrams = np.frombuffer(
        "".join(rows["gram"].to_pylist()).encode("utf-32-le"), np.uint32
    ).reshape(-1, order)
    lengths = rows["order"].to_numpy()
    context_hashes, ngram_hashes = np.zeros((2, len(ngrams)), np.uint64)
    for length, (suffix_context_hashes, suffix_hashes) in enumerate(
        _hashes_by_order(ngrams), 1
    ):
        np.copyto(context_hashes, suffix_context_hashes, where=lengths == length)
        np.copyto(ngram_hashes, suffix_hashes, where=lengths == length)
    return context_hashes, ngram_hashes


def _build_model(rows: pa.Table, order: int) -> CharacterModel:
    context_hashes, ngram_hashes = _hash_ngrams(rows, order)
    sort_indices = np.argsort(ngram_hashes)
    discounted_probs = rows["share"].to_numpy()[sort_indices]
    unique_context_hashes, context_indices = np.unique(
        context_hashes[sort_indices], return_inverse=True
    )
    backoff_weights = np.maximum(
        1 - np.bincount(context_indices, discounted_probs), np.finfo(float).eps
    )
    return CharacterModel(
        ngram_hashes[sort_indices],
        discounted_probs,
        unique_context_hashes,
        backoff_weights,
    )
