"""Distributed key lookups from chunks of text into a model that is too large for a single task.

Lookup requests are shuffled to the model bucket that holds their key, and the responses are shuffled back to the chunk.
Both are batched into blocks per chunk and bucket, so a key that occurs in every text does not become a hot key.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, monotonically_increasing_id

from gaugehouse.llm.arrays import find_run_offsets
from gaugehouse.llm.texts import Columns, map_batches, map_chunks, small_batches
from gaugehouse.session import cap_task_count
from gaugehouse.workspace import releasing_shuffles, stage, staged_blocks

ROWS_PER_BUCKET = 1 << 18

_CHUNKS_PER_TASK = 24

LookupFn = Callable[[pa.Table], pa.Table]


def map_with_lookups(
    texts: DataFrame,
    model: DataFrame,
    build_requests: Callable[[pa.RecordBatch], pa.Table],
    make_lookup: Callable[[pa.Table], LookupFn],
    process_chunks: Callable[
        [Iterable[tuple[pa.RecordBatch, list[pa.Table]]]], Iterable[Columns]
    ],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Eagerly run ``process_chunks`` over the chunks of ``texts``, each paired with its lookup responses.

    ``build_requests`` returns a chunk's lookup requests. Both the model and the requests have a hashed ``key`` column.
    ``make_lookup`` takes the rows of one model bucket and returns its lookup function. An empty bucket produces no
    responses.
    """
    spark = texts.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_buckets = max(cores, -(-model.count() // ROWS_PER_BUCKET))

    def serialize_chunk(chunk: pa.RecordBatch) -> Columns:
        requests = {
            name: [values]
            for name, values in _partition_by_bucket(
                build_requests(chunk), num_buckets
            ).items()
        }
        return {"rows": [_serialize_table(pa.table(chunk))], **requests}

    def serialize_model(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (_partition_by_bucket(pa.table(batch), num_buckets) for batch in batches)

    def run_lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, blocks in groupby(_blocks(batches), itemgetter("bucket")):
            model_tables, lookup = [], None
            for block in blocks:
                if block["chunk"] is None:
                    model_tables.append(_deserialize_table(block["block"]))
                elif model_tables:
                    lookup = lookup or make_lookup(pa.concat_tables(model_tables))
                    response = _serialize_table(
                        lookup(_deserialize_table(block["block"]))
                    )
                    yield {
                        "chunk": [block["chunk"]],
                        "bucket": [block["bucket"]],
                        "block": [response],
                    }

    def pair_with_responses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list[pa.Table]]]:
        for _, blocks in groupby(_blocks(batches), itemgetter("chunk")):
            chunk_table, *responses = (
                _deserialize_table(block["block"]) for block in blocks
            )
            yield chunk_table.combine_chunks().to_batches()[0], responses

    serialized_df = map_chunks(
        texts,
        serialize_chunk,
        "rows binary, bucket array<int>, block array<binary>",
        "text",
        chunk_bytes,
    )
    numbered_df = serialized_df.withColumn("chunk", monotonically_increasing_id())
    with small_batches(spark), releasing_shuffles(spark), staged_blocks(
        numbered_df, "questions"
    ) as chunks_df:
        # Nulls sort first, so a bucket's model rows precede its requests, and a chunk's texts precede its responses.
        requests_df = chunks_df.select("chunk", inline(arrays_zip("bucket", "block")))
        by_bucket_df = requests_df.unionByName(
            map_batches(model, serialize_model, "bucket int, block binary"),
            allowMissingColumns=True,
        )
        by_bucket_df = by_bucket_df.repartitionById(
            cap_task_count(spark, num_buckets), "bucket"
        ).sortWithinPartitions("bucket", "chunk")
        responses_df = map_batches(
            by_bucket_df, run_lookups, "chunk long, bucket int, block binary"
        )
        by_chunk_df = responses_df.unionByName(
            chunks_df.select("chunk", col("rows").alias("block")),
            allowMissingColumns=True,
        )
        num_tasks = cap_task_count(
            spark, max(cores, chunks_df.count() // _CHUNKS_PER_TASK)
        )
        by_chunk_df = by_chunk_df.repartition(num_tasks, "chunk").sortWithinPartitions(
            "chunk", "bucket"
        )
        return stage(
            map_batches(
                by_chunk_df,
                lambda batches: process_chunks(pair_with_responses(batches)),
                schema,
            ),
            "answered",
        )


def get_unsigned_keys(table: pa.Table) -> np.ndarray:
    """Return the ``key`` column as unsigned hashes, which Spark stores as signed longs."""
    return table["key"].to_numpy().view(np.uint64)


def _partition_by_bucket(table: pa.Table, num_buckets: int) -> dict[str, list]:
    bucket_ids = (get_unsigned_keys(table) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    table, offsets = table.take(order), find_run_offsets(bucket_ids[order])
    blocks = [
        _serialize_table(table.slice(start, stop - start))
        for start, stop in zip(offsets, offsets[1:])
    ]
    return {"bucket": bucket_ids[order[offsets[:-1]]].tolist(), "block": blocks}


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (block for batch in batches for block in batch.to_pylist())


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        block, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
