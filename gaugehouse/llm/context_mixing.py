"""Score texts by their compressed size in bits, using online logistic context mixing (Mahoney, 2005).

For every bit, the predictors' log-odds are mixed with weights that a gate selects by the offset within the word and the
bit position. An adaptive probability map (APM) then refines the mixed probability. The weights are updated by gradient
descent while a text is scored, but only from bytes that have already been scored, so the probabilities remain valid.
Each text starts from the trained state, so its score is independent of other texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gaugehouse.llm.arrays import iter_slices
from gaugehouse.llm.bit_predictors import (
    FOLDS,
    LOG_ODDS_STEP,
    PREDICTORS,
    TABLE_BITS,
    BitPredictors,
    PredictionBatch,
    count_contexts,
    word_masks,
)
from gaugehouse.llm.boosting import sigmoid
from gaugehouse.llm.nibbles import (
    HISTORY_BYTES,
    NibbleCode,
    NibbleStreams,
    fit_huffman_code,
)
from gaugehouse.llm.texts import Columns, select_id_and_text

# The weights are updated after every block of nibbles. They have stabilized by the end of the warm-up, so later blocks
# are longer and use a lower learning rate per nibble.
BLOCK_NIBBLES = 256
WARMUP_NIBBLES = 4_096
POST_WARMUP_BLOCK_NIBBLES = 1_024
LEARNING_RATE = 0.004

# Texts per vectorized batch, chosen so that the arrays are large enough for NumPy and still fit in the CPU cache.
_LANES = 32

# A byte's first nibble is gated by its offset within the word, and all later nibbles share the last gate.
_NUM_GATES = HISTORY_BYTES + 2

_MAX_UPDATE = 0.25
_MAX_LOG_ODDS = 12
_BUCKETS_PER_UNIT = 8
_BUCKETS = 2 * _MAX_LOG_ODDS * _BUCKETS_PER_UNIT + 1
_MAP_PRIOR = 50
_MIDDLE_BUCKETS = np.tile(
    np.arange(4, dtype=np.float32) * _BUCKETS + _BUCKETS // 2, POST_WARMUP_BLOCK_NIBBLES
)

# Sums over predictors and sums by gate are computed as products with a one-hot matrix, which is fastest in NumPy.
_BIT_ONE_HOT = np.tile(np.eye(4, dtype=np.float32), (PREDICTORS, 1))
_GATE_IDS = np.arange(_NUM_GATES, dtype=np.uint8)[:, None]


@dataclass(frozen=True)
class ContextMixer:
    """A context-mixing model: the nibble code, the predictors, initial ``weights`` per gate and the APM's ``tallies``.

    ``tallies`` is a histogram, per bit position, of the log-odds assigned to the observed bits. The copy of a mixer
    sent to the executors has no predictors, because it receives their log-odds precomputed.
    """

    code: NibbleCode
    predictors: BitPredictors | None
    weights: np.ndarray
    tallies: np.ndarray
    learning_rate: float = LEARNING_RATE

    @cached_property
    def refined(self) -> np.ndarray:
        """The smoothed empirical probability per log-odds bucket. The mirrored bucket counts the opposite outcome."""
        prior = sigmoid(np.linspace(-_MAX_LOG_ODDS, _MAX_LOG_ODDS, _BUCKETS))
        smoothed = (self.tallies + _MAP_PRIOR * prior) / (
            self.tallies + self.tallies[:, ::-1] + _MAP_PRIOR
        )
        return smoothed.astype(np.float32).ravel()

    def bits(
        self, streams: NibbleStreams, log_odds: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's code length in bits. If omitted, ``log_odds`` is looked up from the predictors."""
        if log_odds is None:
            log_odds = self.predictors.odds(
                streams.history, word_masks(streams.history), streams.branches
            )
        code_lengths = np.zeros(len(streams.offsets) - 1)
        gates = _select_gates(streams)
        for lanes in _batch_by_length(streams):
            for probability, buckets, valid_mask in self._read(
                streams, log_odds, gates, lanes, self._lane_weights(lanes)
            ):
                probability += self.refined.take(buckets, mode="clip")
                losses = np.subtract(
                    1, np.log2(probability, out=probability), out=probability
                )
                loss_by_bit = valid_mask[:, None].astype(np.float32) @ losses.reshape(
                    *valid_mask.shape, 4
                )
                code_lengths[lanes[: len(valid_mask)]] += loss_by_bit.sum(
                    axis=(1, 2), dtype=float
                )
        return code_lengths

    def trained_on(
        self, streams: NibbleStreams, log_odds: np.ndarray
    ) -> "ContextMixer":
        """Return a copy trained on ``streams``. Each batch starts from the previous batch's mean final weights."""
        mixer = self
        bucket_counts = self.tallies.copy()
        gates = _select_gates(streams)
        for lanes in _batch_by_length(streams):
            weights = mixer._lane_weights(lanes)
            for _, buckets, _ in self._read(streams, log_odds, gates, lanes, weights):
                bucket_counts += np.bincount(
                    buckets.ravel(), minlength=bucket_counts.size
                ).reshape(bucket_counts.shape)
            mixer = replace(mixer, weights=weights[:, :_NUM_GATES].mean(axis=0))

        # Counts in excess of one per nibble come from padding, which always falls in the middle bucket.
        bucket_counts[:, _BUCKETS // 2] -= (bucket_counts - self.tallies).sum(
            axis=1
        ) - len(gates)
        return replace(mixer, tallies=bucket_counts)

    def _lane_weights(self, lanes: np.ndarray) -> np.ndarray:
        """Return the initial weights for each text, with an extra all-zero gate for padding."""
        weights = np.zeros((len(lanes), _NUM_GATES + 1, 4 * PREDICTORS), np.float32)
        weights[:, :_NUM_GATES] = self.weights
        return weights

    def _read(
        self,
        streams: NibbleStreams,
        log_odds: np.ndarray,
        gates: np.ndarray,
        lanes: np.ndarray,
        weights: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the mixer over the texts indexed by ``lanes`` (longest first), updating their ``weights`` in place.

        For each block, yield the bit probabilities, their buckets and a mask of the non-padding nibbles, with one row
        per unfinished text. Padding bits have probability 0.5.
        """
        starts = streams.offsets[lanes, None]
        lengths = streams.offsets[lanes + 1, None] - starts
        gate_offsets = (_NUM_GATES + 1) * np.arange(len(lanes))[:, None]

        for offset, block_size in _blocks(lengths.max()):
            num_active = np.count_nonzero(lengths > offset)
            steps = np.arange(offset, offset + block_size)
            positions = starts[:num_active] + steps
            block_gates = gates.take(positions, mode="clip")
            valid_mask = steps < lengths[:num_active]
            block_gates[~valid_mask] = _NUM_GATES
            inputs = (
                log_odds.take(positions, axis=0, mode="clip")
                .view(np.int8)
                .astype(np.float32)
            )

            scaled_weights = (weights[:num_active] * np.float32(LOG_ODDS_STEP)).reshape(
                -1, 4 * PREDICTORS
            )
            weighted_inputs = scaled_weights.take(
                gate_offsets[:num_active] + block_gates, axis=0, mode="clip"
            )
            weighted_inputs *= inputs
            logits = (weighted_inputs @ _BIT_ONE_HOT).reshape(num_active, -1)
            logits.clip(
                np.float32(-_MAX_LOG_ODDS), np.float32(_MAX_LOG_ODDS), out=logits
            )
            probability = np.exp(-logits)
            probability += 1
            np.divide(1, probability, out=probability)

            inputs *= (
                (1 - probability)
                .reshape(-1, 4)
                .repeat(PREDICTORS, axis=0)
                .reshape(inputs.shape)
            )
            update = (
                (block_gates[:, None] == _GATE_IDS).view(np.uint8)
                * np.float32(LOG_ODDS_STEP)
                @ inputs
            )
            update *= np.float32(self.learning_rate * BLOCK_NIBBLES / block_size)
            weights[:num_active, :_NUM_GATES] += update.clip(-_MAX_UPDATE, _MAX_UPDATE)

            logits *= _BUCKETS_PER_UNIT
            np.rint(logits, out=logits)
            logits += _MIDDLE_BUCKETS[: 4 * block_size]
            yield probability, logits.astype(np.int32).astype(np.intp), valid_mask


def train_mixer(docs: DataFrame, table_bits: int = TABLE_BITS) -> ContextMixer:
    """Fit the nibble code, the context counts and the initial mixer state, each on all texts.

    The state is cross-fitted: each fold is predicted from the other folds' counts, and duplicate texts share a fold.
    Each task trains online on its own partition, and the tasks' weights are averaged in proportion to bytes processed.
    The weights, unlike the counts, therefore vary slightly with the partitioning. If ``docs`` is empty, every bit has
    probability 0.5.
    """
    texts = select_id_and_text(docs).withColumn(
        "fold", pmod(xxhash64("text"), lit(FOLDS))
    )
    code = fit_huffman_code(texts)
    context_counts = count_contexts(texts, code)
    stats = sum(
        _aggregate_training_stats(
            texts.filter(col("fold") == fold),
            code,
            context_counts.predictors(table_bits, without_fold=fold),
        )
        for fold in range(FOLDS)
    )
    return ContextMixer(
        code, context_counts.predictors(table_bits), *_compute_initial_state(stats)
    )


def score_texts(
    docs: DataFrame, mixer: ContextMixer, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``log10_probability`` and ``bits_per_byte`` for each input row.

    ``n_bytes`` is the text's length after ``encode_normalized_bytes``. Columns in ``carry`` are passed through after
    the id, and others are dropped. A null or empty text is scored as a single terminator byte. Texts are never
    truncated, and are shuffled only if the predictors do not fit in a task's memory.
    """
    texts = select_id_and_text(docs, *carry)
    passthrough_schema = texts.drop("text").schema
    scorer = replace(mixer, predictors=None)

    def score_chunks(chunks: Iterable[PredictionBatch]) -> Iterator[Columns]:
        for chunk, streams, log_odds in chunks:
            bits = scorer.bits(streams, log_odds)
            n_bytes = streams.n_bytes
            scores = {
                "n_bytes": n_bytes,
                "log10_probability": -bits * np.log10(2),
                "bits_per_byte": bits / n_bytes,
            }
            yield {name: chunk[name] for name in passthrough_schema.names} | scores

    schema = f"{passthrough_schema.toDDL()}, n_bytes long, log10_probability double, bits_per_byte double"
    return mixer.predictors.map_predicted(texts, mixer.code, score_chunks, schema)


def _aggregate_training_stats(
    texts: DataFrame, code: NibbleCode, predictors: BitPredictors
) -> np.ndarray:
    """Train a mixer per task and sum their flat vectors of byte count, weights times byte count, and bucket counts."""
    stats = np.zeros(1 + _NUM_GATES * PREDICTORS * 4 + 4 * _BUCKETS)
    initial_mixer = ContextMixer(code, None, *_compute_initial_state(stats))

    def train_partition(chunks: Iterable[PredictionBatch]) -> Iterator[Columns]:
        mixer, total_bytes = initial_mixer, 0
        for _, streams, log_odds in chunks:
            mixer = mixer.trained_on(streams, log_odds)
            total_bytes = total_bytes + streams.n_bytes.sum()
        state = np.concatenate(
            [[total_bytes], total_bytes * mixer.weights.ravel(), mixer.tallies.ravel()]
        )
        yield {"entry": np.arange(len(state)), "value": state}

    states = predictors.map_predicted(
        texts.select("text"), code, train_partition, "entry int, value double"
    )
    for index, value in states.groupBy("entry").agg(F.sum("value")).collect():
        stats[index] = value
    predictors.release()
    return stats


def _compute_initial_state(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``_aggregate_training_stats`` into mean weights and bucket counts.

    The weights are uniform if no bytes were processed.
    """
    [total_bytes], weights, bucket_counts = np.split(
        stats, [1, 1 + _NUM_GATES * PREDICTORS * 4]
    )
    weights = (
        weights / total_bytes if total_bytes else np.full_like(weights, 1 / PREDICTORS)
    )
    return weights.reshape(_NUM_GATES, -1), bucket_counts.reshape(4, _BUCKETS)


def _blocks(length: int) -> Iterator[tuple[int, int]]:
    """Yield the offset and size of each block of a text."""
    offset = 0
    while offset < length:
        block_size = (
            BLOCK_NIBBLES if offset < WARMUP_NIBBLES else POST_WARMUP_BLOCK_NIBBLES
        )
        yield offset, block_size
        offset += block_size


def _select_gates(streams: NibbleStreams) -> np.ndarray:
    """Return the gate index of each nibble."""
    gates = (streams.branches >= 16) * np.uint8(_NUM_GATES - 1)
    for chunk in iter_slices(len(gates)):
        np.maximum(
            gates[chunk],
            np.bitwise_count(word_masks(streams.history[chunk])) >> 3,
            out=gates[chunk],
        )
    return gates


def _batch_by_length(streams: NibbleStreams) -> Iterator[np.ndarray]:
    """Yield batches of text indices, grouped by similar text length, longest first."""
    order = np.argsort(-np.diff(streams.offsets), kind="stable")
    for start in range(0, len(order), _LANES):
        yield order[start : start + _LANES]
