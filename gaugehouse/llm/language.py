"""Language identification by lowest per-symbol cross-entropy under character models, with a reject option."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    row_number,
    struct,
)

from gaugehouse.llm.arrays import run_offsets, segment_positions, segment_sum
from gaugehouse.llm.corpus import sample_rows
from gaugehouse.llm.kneser_ney import (
    MAX_NGRAMS,
    ORDER,
    NGRAM_CHUNK_BYTES,
    CharacterModel,
    collect_models,
    estimate_ngrams,
    build_model_entries,
    models_from_entries,
    get_required_keys,
    spell,
)
from gaugehouse.llm.lookups import LookupFn, map_with_lookups
from gaugehouse.llm.texts import Columns, select_id_and_text, map_chunks, split_words

UNDETERMINED = "und"
CALIBRATION_DOCS = 512
CALIBRATION_DOC_BYTES = 1 << 16

# At most one in this many of a language's documents is held out for calibration.
_CALIBRATION_STRIDE = 8

# Full documents are too easy to classify, so calibration also uses short passages with these word counts.
_PASSAGE_WORDS = (1, 4, 16)

# Beyond about this many symbols, variance in cross-entropy comes from a text's topic rather than from sampling noise.
_SATURATION_SYMBOLS = 200


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character model per language, with calibration parameters.

    ``sharpness`` is the inverse temperature that converts differences in total bits to log-odds. A text is rejected if
    its predicted language has a posterior below 0.5, or if its cross-entropy exceeds that language's ``typical_bits``
    by more than ``tolerance`` after length normalization. If the models are too large for a task's memory, ``models``
    holds empty placeholders and the parameters are stored in the ``entries`` lookup table.
    """

    models: dict[str, CharacterModel]
    order: int
    typical_bits: np.ndarray
    sharpness: float = 0.5
    tolerance: float = np.inf
    entries: DataFrame | None = None

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol as a (texts, languages) matrix, and the symbol count of each text."""
        if self.entries is not None:
            raise ValueError(
                "these models do not fit in memory, so they can only be applied to a table"
            )
        words = split_words(texts)
        encoded = spell(words.vocabulary, self.order)
        symbol_counts = words.total(np.diff(encoded.offsets))
        bits = np.zeros((len(texts), len(self.models)))
        for index, model in enumerate(self.models.values()):
            ngram_bits = -np.log2(model.probabilities(encoded.grams))
            bits[:, index] = words.total(
                segment_sum(ngram_bits[encoded.codes], encoded.offsets, float), float
            )
        return bits / np.maximum(symbol_counts, 1)[:, None], symbol_counts

    def classify(self, texts: pa.Array) -> Columns:
        """Classify ``texts`` and return the prediction columns described in ``identify_languages``."""
        entropies, symbol_counts = self.cross_entropies(texts)
        predicted = entropies.argmin(axis=1)
        has_no_letters = ~np.asarray(pc.match_substring_regex(texts, r"\pL"))
        score = np.where(
            has_no_letters,
            0.0,
            _posteriors(entropies, symbol_counts, self.sharpness).max(axis=1),
        )
        is_outlier = (
            _normalize_excess_bits(
                entropies.min(axis=1) - self.typical_bits[predicted], symbol_counts
            )
            > self.tolerance
        )
        return {
            "lang_pred": pa.array([*self.models, UNDETERMINED]).take(
                np.where(has_no_letters, len(self.models), predicted)
            ),
            "score": score,
            "cross_entropy": pa.array(entropies.min(axis=1), mask=has_no_letters),
            "rejected": is_outlier | (score < 0.5),
        }


def train_identifier(
    docs: DataFrame,
    order: int = ORDER,
    max_grams: int = MAX_NGRAMS,
    calibration_docs: int = CALIBRATION_DOCS,
    false_rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train a language identifier on the labels in ``lang``. Rows with a null label are ignored.

    Up to ``calibration_docs`` documents of at most ``CALIBRATION_DOC_BYTES`` are held out to calibrate the scores and
    to tune the outlier tolerance to ``false_rejection_rate``. All other documents are used for training.
    Models with up to ``max_grams`` n-grams in total are held in task memory, and larger ones are joined from a lookup
    table. This choice does not affect the results.
    """
    labelled = select_id_and_text(docs.filter(col("lang").isNotNull()), "lang")
    sampled = sample_rows(
        labelled.drop("text"),
        "doc_id",
        calibration_docs * _CALIBRATION_STRIDE,
        labelled.count(),
    )
    ranked = sampled.distinct().withColumn(
        "number", row_number().over(Window.partitionBy("lang").orderBy("doc_id"))
    )
    holdout_ids = [
        row.doc_id
        for row in ranked.filter(col("number") % _CALIBRATION_STRIDE == 0).collect()
    ]
    is_holdout = col("doc_id").isin(holdout_ids) & (
        octet_length("text") <= CALIBRATION_DOC_BYTES
    )

    ngrams = estimate_ngrams(labelled.filter(~coalesce(is_holdout, lit(False))), order)
    model_sizes = dict(ngrams.groupBy("lang").count().collect())
    holdout_docs = labelled.filter(is_holdout & col("text").rlike(r"\p{L}"))
    holdout_rows = (
        holdout_docs.groupBy("doc_id").agg(F.min(struct("lang", "text"))).collect()
    )
    examples = [
        (language, text)
        for _, (language, text) in sorted(holdout_rows)
        if language in model_sizes
    ]

    if sum(model_sizes.values()) <= max_grams:
        entries = None
        models = collect_models(ngrams, order)
    else:
        entries = build_model_entries(ngrams, order)
        keys = docs.sparkSession.createDataFrame(
            get_required_keys(pa.array(["", *(text for _, text in examples)]), order)
        )
        models = models_from_entries(
            [entries.join(keys, "key", "semi").toArrow()], sorted(model_sizes)
        )
    identifier = LanguageIdentifier(models, order, np.zeros(len(models)))
    if examples:
        identifier = _calibrate(identifier, examples, false_rejection_rate)
    return (
        identifier
        if entries is None
        else replace(
            identifier, models=models_from_entries([], models), entries=entries
        )
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, the prediction ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected``.

    Null texts and texts without letters are ``UNDETERMINED``, score 0 and are rejected, as are all texts if the
    identifier has no models. Ties are broken by language name. Each input row gives one output row, and texts are never
    truncated.
    """
    schema = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"
    if not identifier.models:
        default_row = struct("doc_id", *map(lit, [UNDETERMINED, 0.0, None, True])).cast(
            f"struct<{schema}>"
        )
        return select_id_and_text(docs).select(inline(array(default_row)))

    def classify_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], **identifier.classify(chunk["text"])}

    if identifier.entries is None:
        return map_chunks(
            select_id_and_text(docs),
            classify_chunk,
            schema,
            chunk_bytes=NGRAM_CHUNK_BYTES,
        )
    base_identifier = replace(identifier, entries=None)

    def get_lookup_keys(chunk: pa.RecordBatch) -> pa.Table:
        return get_required_keys(chunk["text"], base_identifier.order)

    def classify_with_entries(
        chunks: Iterable[tuple[pa.RecordBatch, list[pa.Table]]],
    ) -> Iterator[Columns]:
        for chunk, entries in chunks:
            chunk_identifier = replace(
                base_identifier,
                models=models_from_entries(entries, base_identifier.models),
            )
            yield {
                "doc_id": chunk["doc_id"],
                **chunk_identifier.classify(chunk["text"]),
            }

    return map_with_lookups(
        select_id_and_text(docs),
        identifier.entries,
        get_lookup_keys,
        _make_lookup_fn,
        classify_with_entries,
        schema,
        NGRAM_CHUNK_BYTES,
    )


def _make_lookup_fn(entries: pa.Table) -> LookupFn:
    entries = entries.sort_by("key").combine_chunks()
    keys = entries["key"].to_numpy()

    def lookup_entries(requests: pa.Table) -> pa.Table:
        starts, stops = (
            np.searchsorted(keys, requests["key"].to_numpy(), side)
            for side in ("left", "right")
        )
        return entries.take(
            np.repeat(starts, stops - starts)
            + segment_positions(run_offsets(stops - starts))
        )

    return lookup_entries


def _posteriors(
    entropies: np.ndarray, symbol_counts: np.ndarray, sharpness: float
) -> np.ndarray:
    odds = np.exp(
        -sharpness
        * symbol_counts[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _normalize_excess_bits(
    excess_bits: np.ndarray, symbol_counts: np.ndarray
) -> np.ndarray:
    """Rescale excess bits per symbol so that short and long texts have comparable variance."""
    return excess_bits / np.sqrt(
        1 / np.maximum(symbol_counts, 1) + 1 / _SATURATION_SYMBOLS
    )


def _calibrate(
    identifier: LanguageIdentifier,
    examples: list[tuple[str, str]],
    false_rejection_rate: float,
) -> LanguageIdentifier:
    language_to_index = {
        language: index for index, language in enumerate(identifier.models)
    }
    passages = []
    for _, text in examples:
        words = text.split()
        passages += [
            text,
            *(" ".join(words[len(words) // 2 :][:length]) for length in _PASSAGE_WORDS),
        ]
    labels = np.repeat(
        [language_to_index[language] for language, _ in examples],
        1 + len(_PASSAGE_WORDS),
    )
    entropies, symbol_counts = identifier.cross_entropies(pa.array(passages))
    entropies, labels, symbol_counts = (
        entropies[symbol_counts > 0],
        labels[symbol_counts > 0],
        symbol_counts[symbol_counts > 0],
    )
    row_indices = np.arange(len(labels))

    def log_loss(sharpness: float) -> float:
        return -np.log(
            _posteriors(entropies, symbol_counts, sharpness)[row_indices, labels] + 1e-6
        ).sum()

    label_entropies = entropies[row_indices, labels]
    median_bits = np.array(
        [
            np.median(
                label_entropies[labels == index] if index in labels else label_entropies
            )
            for index in language_to_index.values()
        ]
    )
    tolerance = np.quantile(
        _normalize_excess_bits(label_entropies - median_bits[labels], symbol_counts),
        1 - false_rejection_rate,
        method="higher",
    )
    sharpness = min(np.geomspace(0.01, np.log(2), 30), key=log_loss)
    return replace(
        identifier,
        typical_bits=median_bits,
        sharpness=float(sharpness),
        tolerance=float(tolerance),
    )
