"""Deterministic, exact-size sampling without replacement.

Each row's unique key is hashed with the seed, and the rows with the lowest hashes form the sample. The same data and
seed therefore produce the same rows regardless of row order, partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64

from gaugehouse.functions.expressions import column
from gaugehouse.operators.ranking import top_k, top_k_per_group

TOP_K_LIMIT = 1_000

_SAMPLE_HASH_BITS = 60
_BITS_PER_PASS = 15


def sample_n(
    df: DataFrame, n: int, row_key: str, seed: int, top_k_limit: int = TOP_K_LIMIT
) -> DataFrame:
    """Sample exactly ``n`` rows, or return all rows if there are fewer.

    Small samples use top-k selection. Large samples use radix selection over the key column to find the n-th lowest
    hash, then filter on that cutoff, so the sampled rows are never shuffled or collected.
    """
    row_hash = _draw(row_key, seed)
    if n <= top_k_limit:
        return top_k(df, n, [row_hash, row_key])

    candidates = df.select(row_hash.alias("draw"), column(row_key).alias("key"))
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        prefix = shiftright("draw", shift)
        # The candidates share their high-order bits, so at most 2 ** _BITS_PER_PASS counts are collected.
        for prefix_value, row_count in sorted(
            candidates.groupBy(prefix).count().collect()
        ):
            if n <= row_count:
                break
            n -= row_count
        else:
            return df
        candidates = candidates.filter(prefix == prefix_value)
        if row_count <= top_k_limit:
            break
    cutoff = max(top_k(candidates, n, ["draw", "key"]).collect())
    return df.filter(
        (row_hash < cutoff.draw)
        | ((row_hash == cutoff.draw) & (column(row_key) <= cutoff.key))
    )


def sample_per_group(
    df: DataFrame, by: Sequence[str], n: int, row_key: str, seed: int
) -> DataFrame:
    """Sample exactly ``n`` rows per group, keeping all rows of smaller groups."""
    return top_k_per_group(
        df.withColumn("_draw", _draw(row_key, seed)), by, n, ["_draw", row_key]
    ).drop("_draw")


def _draw(row_key: str, seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), column(row_key)), 64 - _SAMPLE_HASH_BITS
    )
