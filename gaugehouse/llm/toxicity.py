"""Toxicity scores from gradient-boosted trees over dense text features, calibrated by isotonic regression.

The lexicon is learned from the same labels as the trees. To avoid target leakage, each training document is
featurized with an out-of-fold lexicon. The calibrator is likewise fitted only on out-of-fold margins.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from gaugehouse.functions.expressions import ColumnOrName, column
from gaugehouse.llm.arrays import pack_segments, factorize, segment_max, unpack_segments
from gaugehouse.llm.boosting import (
    BoostedTrees,
    IsotonicCalibrator,
    fit_isotonic,
    fit_trees,
    sigmoid,
)
from gaugehouse.llm.corpus import sample_rows
from gaugehouse.llm.shingles import shingle_sets
from gaugehouse.llm.texts import (
    Columns,
    iter_chunks,
    select_id_and_text,
    map_batches,
    map_chunks,
    apply_text_udf,
)
from gaugehouse.llm.toxicity_features import (
    EVIDENCE_THRESHOLDS,
    Lexicon,
    extract_dense_features,
    tokenize_and_normalize,
)
from gaugehouse.workspace import stage

MAX_TRAINING_ROWS = 20_000
FOLDS = 4
TOXICITY_THRESHOLD = 0.3

# Minimum count in toxic documents for a term to be included in a lexicon.
_MIN_SUPPORT = 2

# Weight of the uncalibrated probability in a score. It breaks ties on flat steps of the calibration curve.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicon, one tree ensemble per fold, and the calibrator for their mean margin."""

    lexicon: Lexicon
    ensembles: tuple[BoostedTrees, ...]
    calibration: IsotonicCalibrator

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = extract_dense_features(texts, self.lexicon)
        margins = np.mean([trees.margins(features) for trees in self.ensembles], axis=0)
        return (1 - _TIE_BREAK) * self.calibration(margins) + _TIE_BREAK * sigmoid(
            margins
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train on a hash-based sample of at most ``max_rows`` ``labels``, with columns ``doc_id`` and ``toxic`` (0 or 1).

    Null labels are ignored, a document is toxic if any of its labels is, and near-duplicates are removed. With no
    toxic examples, every score is close to 0. Training is deterministic regardless of partitioning.
    """
    sample = stage(_sample_training_data(docs, labels, max_rows), "toxicity-sample")
    *out_of_fold_lexicons, lexicon = _train_lexicons(sample)

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons):
                rows = chunk.filter(pc.equal(chunk["fold"], fold))
                vectors = extract_dense_features(rows["text"], fold_lexicon)
                packed = pack_segments(
                    vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1]
                )
                yield {
                    "family": rows["family"],
                    "toxic": rows["toxic"],
                    "fold": rows["fold"],
                    "features": packed,
                }

    feature_table = map_batches(
        sample, featurize, "family long, toxic int, fold int, features binary"
    ).toArrow()
    feature_table = feature_table.sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )
    targets = feature_table["toxic"].to_numpy()
    folds = feature_table["fold"].to_numpy()
    num_features = extract_dense_features(pa.array([""]), lexicon).shape[1]
    features = unpack_segments(feature_table["features"], float).reshape(
        -1, num_features
    )

    ensembles = tuple(
        fit_trees(features[folds != fold], targets[folds != fold])
        for fold in range(FOLDS)
    )
    margins = np.zeros(len(targets))
    for fold, trees in enumerate(ensembles):
        margins[folds == fold] = trees.margins(features[folds == fold])
    return ToxicityModel(lexicon, ensembles, fit_isotonic(margins, targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 that depends only on the full text. Requires no shuffle.

    Each input row produces one output row, and other columns are ignored. Null text is scored as an empty string.
    """
    return docs.select(col("doc_id").cast("long"), _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return apply_text_udf(lambda texts: {"score": model.scores(texts)}, "score double")[
        "score"
    ]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample ``family, toxic, text, fold`` rows, deduplicated per label by ``family``, the maximum word-trigram hash.

    Without this, every rare word in a toxic text with many near-duplicates would look like strong evidence.
    """

    def assign_family(chunk: pa.RecordBatch) -> Columns:
        max_hashes = segment_max(*shingle_sets(chunk["text"], 3))
        return {
            "family": max_hashes.view(np.int64),
            "toxic": chunk["toxic"],
            "text": chunk["text"],
        }

    any_toxic = F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    valid_labels = labels.filter(col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        any_toxic
    )
    sampled_labels = broadcast(
        sample_rows(doc_labels, "doc_id", max_rows, valid_labels.count())
    )
    hashed_docs = map_chunks(
        select_id_and_text(docs).join(sampled_labels, "doc_id"),
        assign_family,
        "family long, toxic int, text string",
    )
    deduplicated = hashed_docs.groupBy("family", "toxic").agg(
        F.min("text").alias("text")
    )
    return deduplicated.withColumn(
        "fold", pmod(xxhash64("family"), lit(FOLDS)).cast("int")
    )


def _train_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon trained on all folds."""

    def sum_by_cell(value: ColumnOrName) -> list[Column]:
        return [
            F.sum(when(col("cell") == n, column(value)).otherwise(0)).alias(str(n))
            for n in range(2 * FOLDS)
        ]

    def to_count_array(table: pa.Table) -> np.ndarray:
        cell_counts = [
            table[str(cell)].fill_null(0).to_numpy() for cell in range(2 * FOLDS)
        ]
        return np.array(cell_counts).reshape(2, FOLDS, table.num_rows)

    docs = sample.select("text", (col("toxic") * FOLDS + col("fold")).alias("cell"))
    counts = (
        map_chunks(docs, _count_terms, "term long, cell int, uses long")
        .groupBy("term")
        .agg(*sum_by_cell("uses"))
    )
    toxic_support = sum(col(str(cell)) for cell in range(FOLDS, 2 * FOLDS))
    candidates = counts.filter(toxic_support >= _MIN_SUPPORT).toArrow()
    terms = candidates["term"].to_numpy().view(np.uint64)
    term_counts = to_count_array(candidates)
    doc_counts = to_count_array(docs.agg(*sum_by_cell(lit(1))).toArrow())

    fold_masks = [np.arange(FOLDS) != held_out for held_out in range(FOLDS + 1)]
    return [
        _build_lexicon(
            terms, term_counts[:, mask].sum(axis=1), doc_counts[:, mask].sum(axis=1)
        )
        for mask in fold_masks
    ]


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    """Count terms per (label, fold) cell. Within a document, a word counts once and a stem once per distinct word."""
    normalized = tokenize_and_normalize(chunk["text"])
    cells = chunk["cell"].to_numpy().astype(np.int64)
    _, vocab_indices, word_ids = np.unique(
        normalized.terms[0], return_index=True, return_inverse=True
    )
    stride = max(len(vocab_indices), 1)
    _, doc_word_keys = factorize(
        normalized.words.owners * stride + word_ids[normalized.words.codes]
    )
    codes, terms = factorize(
        normalized.terms[:, vocab_indices[doc_word_keys % stride]].ravel()
    )
    keys, counts = np.unique(
        codes * 2 * FOLDS
        + np.tile(cells[doc_word_keys // stride], len(normalized.terms)),
        return_counts=True,
    )
    return {
        "term": terms[keys // (2 * FOLDS)].view(np.int64),
        "cell": keys % (2 * FOLDS),
        "uses": counts,
    }


def _build_lexicon(
    terms: np.ndarray, term_counts: np.ndarray, doc_counts: np.ndarray
) -> Lexicon:
    """Select terms whose toxic rate is at least halfway from the prior to 1. Count rows are non-toxic, then toxic.

    A term's evidence is the log-likelihood ratio of its own class rates against the class priors.
    """
    priors = (doc_counts + 0.5) / (doc_counts.sum() + 1)
    rates = term_counts / np.maximum(term_counts.sum(axis=0), 1)
    evidence = (term_counts * np.log(np.maximum(rates, 1e-12) / priors)).sum(axis=0)
    is_predictive = (
        (term_counts[1] >= _MIN_SUPPORT)
        & (rates[1] >= (1 + priors[1]) / 2)
        & (evidence >= min(EVIDENCE_THRESHOLDS))
    )
    order = np.argsort(terms[is_predictive])
    return Lexicon(terms[is_predictive][order], evidence[is_predictive][order])
