"""Split exact per-source quotas across shards with the distribution of a global shuffle, without shuffling the data.

Each node of a binary tree over the shards holds a block count per source. The counts for its left child are a
multivariate hypergeometric sample. Nodes are rows and samples are Spark expressions, hash-seeded for reproducibility.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from gaugehouse.functions.expressions import struct_of
from gaugehouse.llm.permutation import integer_divide

# Beyond _TAIL_STDDEVS * (stddev + 1) from the mean, probabilities are negligible at double precision.
_TAIL_STDDEVS = 12

# Appending to an array copies it, so counts are accumulated in chunks of this many sources.
_SOURCES_PER_CHUNK = 256


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` are among ``draws`` items drawn without replacement from ``total``.

    Uses the Gumbel-max trick: one pass over the possible counts selects the largest log-probability plus Gumbel noise.
    """
    p = successes / greatest(total, lit(1))
    margin = _TAIL_STDDEVS * (sqrt(draws * p * (1 - p)) + 1)
    min_count = greatest(lit(0), draws + successes - total, floor(draws * p - margin))
    max_count = least(successes, draws, ceil(draws * p + margin))

    def update_best(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        candidate = struct_of(score=acc["log_weight"] - log(-log(uniform)), count=count)
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (total - successes - draws + count + 1)
        )
        return struct_of(
            log_weight=acc["log_weight"] + log(pmf_ratio),
            best=greatest(acc["best"], candidate),
        )

    initial = struct_of(
        log_weight=lit(0.0), best=struct_of(score=lit(float("-inf")), count=min_count)
    )
    return aggregate(
        sequence(min_count, max_count),
        initial,
        update_best,
        lambda acc: acc["best"]["count"],
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split ``source_index, blocks`` quotas into ``shard, source_index, first, blocks`` rows, omitting empty ones.

    A shard is assigned draws ``first`` to ``first + blocks - 1`` of a source. Across shards, these ranges cover each
    quota exactly once, and shard totals differ by at most one block. Each tree node holds one entry per source.
    """
    quota = _quota_struct(col("source_index"), lit(0), col("blocks"))
    nodes = quotas.filter(col("blocks") > 0).agg(
        lit(0).alias("shard"),
        lit(num_shards).alias("shards"),
        coalesce(F.sum("blocks"), lit(0)).alias("total"),
        sort_array(collect_list(quota)).alias("shares"),
    )
    for _ in range((num_shards - 1).bit_length()):
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", inline("shares"))


def _quota_struct(source_index: Column, first: Column, blocks: Column) -> Column:
    return struct_of(
        source_index=source_index, first=first.cast("long"), blocks=blocks.cast("long")
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into its children. A leaf has an empty left child and passes through as its own right child."""
    shard = col("shard")
    shards = col("shards")
    total = col("total")
    left_shards = col("left_shards")
    left_total = col("left_total")

    def build_child(
        first_shard: Column, num_shards: Column, num_blocks: Column, quotas: Column
    ) -> Column:
        non_empty = F.filter(quotas, lambda quota: quota["blocks"] > 0)
        return struct_of(
            shard=first_shard, shards=num_shards, total=num_blocks, shares=non_empty
        )

    left = zip_with(
        "shares",
        "drawn",
        lambda quota, count: _quota_struct(
            quota["source_index"], quota["first"], count
        ),
    )
    right = zip_with(
        "shares",
        "drawn",
        lambda quota, count: _quota_struct(
            quota["source_index"], quota["first"] + count, quota["blocks"] - count
        ),
    )
    children = array(
        build_child(shard, left_shards, left_total, left),
        build_child(
            shard + left_shards, shards - left_shards, total - left_total, right
        ),
    )
    return (
        nodes.withColumn("left_shards", shiftright(shards, 1))
        .withColumn(
            "left_total",
            integer_divide(total, shards) * left_shards
            + least(total % shards, left_shards),
        )
        .withColumn(
            "drawn",
            _sample_multivariate_hypergeometric(
                col("shares"), total, left_total, xxhash64(lit(seed), shard, shards)
            ),
        )
        .select(inline(children))
        .filter(col("total") > 0)
    )


def _sample_multivariate_hypergeometric(
    quotas: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample each source's count sequentially, conditional on the remaining blocks and draws."""
    empty_counts = array().cast("array<long>")

    def sample_source(acc: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            remaining = acc["remaining"] - quota["blocks"]
            drawn = array_append(acc["drawn"], count)
            return struct_of(
                remaining=remaining, wanted=acc["wanted"] - count, drawn=drawn
            )

        count = sample_hypergeometric(
            acc["remaining"],
            quota["blocks"],
            acc["wanted"],
            xxhash64(seed, quota["source_index"]),
        )
        # Bind the sample to a lambda argument so that it is evaluated once, not once per reference.
        return transform(array(count), update_state)[0]

    def sample_chunk(acc: Column, start: Column) -> Column:
        def concat_counts(chunk_acc: Column) -> Column:
            return chunk_acc.withField(
                "drawn", concat(acc["drawn"], chunk_acc["drawn"])
            )

        chunk = F.slice(quotas, start, _SOURCES_PER_CHUNK)
        return aggregate(
            chunk, acc.withField("drawn", empty_counts), sample_source, concat_counts
        )

    chunk_starts = sequence(lit(1), size(quotas) + 1, lit(_SOURCES_PER_CHUNK))
    return aggregate(
        chunk_starts,
        struct_of(remaining=total, wanted=draws, drawn=empty_counts),
        sample_chunk,
    )["drawn"]
