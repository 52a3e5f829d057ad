"""An exact unigram model with add-one smoothing for any vocabulary size, used as a language model baseline.

Tokens are ASCII-lowercased words plus one end-of-text token per text. The counts stay in a DataFrame. The most frequent
tokens (the head) would be hot keys in a join, so they are looked up within each task and only the tail is joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from gaugehouse.llm.arrays import run_offsets
from gaugehouse.llm.corpus import filter_most_frequent
from gaugehouse.llm.texts import (
    Columns,
    TokenizedTexts,
    select_id_and_text,
    map_chunks,
    split_words,
)
from gaugehouse.workspace import stage

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""

HEAD_TOKENS = 1 << 19
HEAD_TOKEN_BYTES = 64

# Work is done once per distinct word in a chunk, so larger chunks than usual are more efficient.
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class UnigramCounts:
    """The ``count`` of every ``token``, the total token count, and the vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct: int


def count_tokens(docs: DataFrame) -> UnigramCounts:
    """Count the tokens in all texts. Null text is treated as empty and contributes only the end-of-text token."""

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        tokens = _tokenize(chunk["text"])
        return {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}

    partial_counts = map_chunks(
        select_id_and_text(docs),
        count_chunk_tokens,
        "token string, count long",
        chunk_bytes=_CHUNK_BYTES,
    )
    counts = stage(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    total_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    return UnigramCounts(counts, total_tokens or 0, vocab_size)


def compute_unigram_scores(
    docs: DataFrame,
    model: UnigramCounts,
    head_tokens: int = HEAD_TOKENS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each text's ``doc_id``, ``n_tokens``, in-vocabulary token count ``n_known``, and ``log10_probability``.

    A token's probability is (count + 1) / (total tokens + vocabulary size + 1), where the last 1 is for unknown tokens.
    Each input row produces one output row, with the ``carry`` columns passed through after ``doc_id``. The result does
    not depend on ``head_tokens``.
    """
    texts = select_id_and_text(docs, *carry)
    key_schema = texts.drop("text").schema
    short_tokens = model.counts.filter(octet_length("token") <= HEAD_TOKEN_BYTES)
    head = filter_most_frequent(short_tokens, head_tokens).toArrow()
    head_words = head["token"].combine_chunks()
    head_counts = head["count"].to_numpy()

    def score_head(chunk: pa.RecordBatch) -> Columns:
        tokens = _tokenize(chunk["text"])

        # index_in builds a hash table of its value set on every call, so use the smaller chunk vocabulary as that set.
        indices = pc.index_in(head_words, tokens.vocabulary).fill_null(-1).to_numpy()
        counts = np.zeros(len(tokens.vocabulary), np.int64)
        matched = np.flatnonzero(indices >= 0)
        counts[indices[matched]] = head_counts[matched]
        tail_tokens = tokens.vocabulary.take(tokens.codes[(counts == 0)[tokens.codes]])
        return {
            "keys": chunk.select(key_schema.names).to_struct_array(),
            "n_tokens": tokens.counts,
            "head_known": tokens.total(counts > 0),
            "head_sum": tokens.total(np.log10(counts + 1), float),
            "tail": pa.ListArray.from_arrays(
                run_offsets(tokens.total(counts == 0)), tail_tokens
            ),
        }

    schema = f"keys struct<{key_schema.toDDL()}>, n_tokens long, head_known long, head_sum double, tail array<string>"
    scored = map_chunks(texts, score_head, schema, chunk_bytes=_CHUNK_BYTES)
    head_scores = stage(
        scored.withColumn("row", monotonically_increasing_id()), "head-scores"
    )
    tail_scores = (
        head_scores.select("row", explode("tail").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("tail_known"),
            F.sum(log10(col("count") + 1)).alias("tail_sum"),
        )
    )
    log_denominator = col("n_tokens") * float(
        np.log10(model.tokens + model.distinct + 1)
    )
    return head_scores.join(tail_scores, "row", "left").select(
        "keys.*",
        "n_tokens",
        (col("head_known") + coalesce("tail_known", lit(0))).alias("n_known"),
        (col("head_sum") + coalesce("tail_sum", lit(0.0)) - log_denominator).alias(
            "log10_probability"
        ),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return TokenizedTexts(
        vocabulary, codes, words.offsets + np.arange(len(words.offsets))
    )
