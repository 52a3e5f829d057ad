"""Helpers for reading corpus tables, assigning folds, sampling rows and filtering by frequency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, length, xxhash64


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int, key: str = "doc_id") -> Column:
    """Return a predicate that matches about one in ``num_folds`` rows.

    Folds are assigned by the CRC-32 of the key cast to a string, so other tools can reproduce the split.
    """
    return crc32(col(key).cast("string").cast("binary")) % num_folds == fold


def sample_rows(df: DataFrame, key: str, max_rows: int, total_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes. ``total_rows`` is the approximate size of ``df``.

    Rows are pre-filtered with a generous hash cutoff, so that tasks do not each send ``max_rows`` candidates.
    """
    fraction = (2 * max_rows + 100) / max(total_rows, 1)
    return (
        df.filter(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
        .orderBy(xxhash64(key), *df.columns)
        .limit(max_rows)
    )


def filter_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Filter on ``count`` with the lowest power-of-two threshold that leaves at most ``max_rows`` rows.

    Runs one aggregation and no sort. The result has a bounded size, so it is safe to broadcast.
    """
    bit_length = length(F.bin("count")).alias("magnitude")
    cumulative_rows = 0
    for num_bits, num_rows in sorted(
        counts.groupBy(bit_length).agg(count("*")).collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > max_rows:
            return counts.filter(col("count") >= 1 << num_bits)
    return counts
