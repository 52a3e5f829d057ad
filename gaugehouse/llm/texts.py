"""Helpers for running vectorized functions over size-bounded chunks of text, and for whitespace tokenization."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.functions.expressions import ColumnOrName, column
from gaugehouse.llm.arrays import run_offsets, segment_ids, segment_sum
from gaugehouse.session import cap_task_count

# Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Vectorized functions need tens of bytes of working memory per byte of text.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a chunk. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Per-word values are computed once per vocabulary entry and looked up through ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.offsets)

    def total(
        self, vocab_values: np.ndarray | pa.Array, dtype: type = np.int64
    ) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sum(np.asarray(vocab_values)[self.codes], self.offsets, dtype)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words matching ``WORD_PATTERN``. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = np.asarray(pc.binary_length(tokens)) > 0
    counts = segment_sum(is_word, run_offsets(np.asarray(token_lists.value_lengths())))
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        run_offsets(counts),
    )


def select_id_and_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    sizing_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` in the string or binary ``sizing_col``. Rows are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            np.asarray(pc.binary_length(batch[sizing_col])), dtype=np.int64
        )
        start = 0
        while start < batch.num_rows:
            byte_offset = cumulative_bytes[start - 1] if start else 0
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        cumulative_bytes, byte_offset + chunk_bytes, side="right"
                    )
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


@contextmanager
def small_batches(
    spark: SparkSession, batch_bytes: int = 4 * CHUNK_BYTES
) -> Iterator[None]:
    """Limit Arrow batches to about ``batch_bytes`` for actions in the block. The JVM and Python both hold copies."""
    previous = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields arrays keyed by column name, converting them to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield _to_record_batch(result, arrow_schema)
        # Python workers are reused, and the next task may need this memory for NumPy rather than Arrow.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sizing_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of the DataFrame, as produced by ``iter_chunks``."""
    return map_batches(
        df,
        lambda batches: map(func, iter_chunks(batches, sizing_col, chunk_bytes)),
        schema,
    )


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, text_col: ColumnOrName = "text"
) -> Column:
    """Apply ``func`` to ``text_col`` as an Arrow UDF and return a struct column.

    Null text is treated as empty. Other columns are not sent to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            func(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": texts})])
        )
        table = pa.Table.from_batches(
            [_to_record_batch(result, arrow_schema) for result in results], arrow_schema
        )
        return table.to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return arrow_udf(process_texts, spark_schema).asNondeterministic()(
        coalesce(column(text_col), lit(""))
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: str,
    num_groups: int,
) -> DataFrame:
    """Apply ``func`` to each group of rows, distributing the groups evenly across partitions.

    ``key`` must hold zero-based group ids, and the caller must ensure that each group fits in a task's memory.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return (
        df.repartitionById(cap_task_count(df.sparkSession, num_groups), key)
        .groupBy(key)
        .applyInArrow(process_group, spark_schema)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [columns[field.name] for field in schema]
    contiguous = [
        array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        for array in arrays
    ]
    return pa.record_batch(
        [
            pa.array(array, field.type)
            for array, field in zip(contiguous, schema, strict=True)
        ],
        schema,
    )
