"""Mix sources to target weights, producing shards that each resemble a slice of a global shuffle.

Each source is treated as a stream of words: its documents in a seeded order, repeated until its target is reached. The
stream is split into blocks, ``split_quotas`` determines how many blocks each shard gets, and a permutation selects
which ones. Documents are never split and are assigned to the block of their first word. Uses only Spark expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugehouse.functions.expressions import columns, first_match, alias_columns
from gaugehouse.llm.permutation import permute, integer_divide
from gaugehouse.llm.quota_tree import split_quotas
from gaugehouse.llm.texts import WORD_PATTERN
from gaugehouse.operators.skew import (
    ROWS_PER_TASK,
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    join_null_safe,
)
from gaugehouse.session import get_cluster_parallelism
from gaugehouse.workspace import stage

# Maps a source's name and index to its weight. Sources are indexed in code-point order, with null last.
Weights = Callable[[Column, Column], Column]

BLOCK_WORDS = 8_192


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    return lambda source, _: first_match(
        ((source.eqNullSafe(name), value) for name, value in weights.items()), default
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` to the sources round-robin."""
    return lambda _, index: get(
        lit([float(weight) for weight in cycle]), index % len(cycle)
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix of ``scale`` times the corpus word count, allocated to sources by ``weights``.

    Each source is capped at ``max_epochs`` passes. Any excess allocation is redistributed to the others by weight.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: int = 3
    shards: int = 16
    block_words: int = BLOCK_WORDS
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError(
                "the scale cannot be negative, and epochs, shards and block words must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``sources`` has ``source, source_index, source_size, target, blocks``. ``documents`` has one row per input row: its
    ``size`` in words, its source's statistics, its ``start`` word offset within one epoch of the source, and its number
    of ``copies`` in the mix. ``row_key`` is the join key to ``rows``, whose ``row`` struct holds the carried columns.
    """

    recipe: MixConfig
    sources: DataFrame
    documents: DataFrame
    rows: DataFrame

    def placed(self) -> DataFrame:
        """Return one row per document copy with its ``epoch`` and ``shard``, or one row with nulls if unsampled."""
        epochs = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
        word_offset = col("epoch") * col("source_size") + col("start")
        block = least(
            integer_divide(word_offset, self.recipe.block_words), col("blocks") - 1
        )
        # Spread unsampled rows over negative block ids, since a null join key would send them all to one task.
        unsampled_block = -1 - col("start")
        copies_df = self.documents.withColumn("epoch", explode_outer(epochs))
        copies_df = copies_df.withColumn(
            "block", when(col("epoch").isNull(), unsampled_block).otherwise(block)
        )
        return copies_df.join(self._block_shards(), ["source_index", "block"], "left")

    def shuffled(self) -> DataFrame:
        """Return the mixed corpus: each copy's ``row``, ``epoch`` and ``shard``, in a seeded order within each shard.

        A shard that is too large for one task is range-partitioned on that order.
        """
        parallelism = get_cluster_parallelism(self.documents.sparkSession)
        num_ranges = -(-parallelism // self.recipe.shards)
        sort_key = shiftrightunsigned(
            xxhash64(lit(self.recipe.seed), "doc_id", "start", "epoch"), 1
        )
        partition_id = (
            col("shard") * num_ranges
            + integer_divide(col("order"), (1 << 63) // num_ranges - 1) % num_ranges
        )
        sampled_df = (
            self.placed()
            .dropna(subset="epoch")
            .select("row_key", sort_key.alias("order"), "epoch", "shard")
        )
        partitioned_df = self.rows.join(sampled_df, "row_key").repartitionById(
            self.recipe.shards * num_ranges, partition_id.cast("int")
        )
        return partitioned_df.sortWithinPartitions("order").select(
            "row", "epoch", "shard"
        )

    def _block_shards(self) -> DataFrame:
        """Assign every block to a shard by mapping each shard's draws through the source's permutation."""
        config = self.recipe
        quotas_df = self.sources.select("source_index", "blocks")
        shard_quotas_df = split_quotas(quotas_df, config.shards, config.seed)
        draws_df = shard_quotas_df.repartition(
            get_cluster_parallelism(quotas_df.sparkSession), "shard", "source_index"
        ).select(
            "shard",
            "source_index",
            explode(sequence("first", col("first") + col("blocks") - 1)).alias("draw"),
        )
        num_sources, num_blocks = quotas_df.agg(
            count("*"), coalesce(F.sum("blocks"), lit(0))
        ).first()
        block = permute(
            col("draw"), col("blocks"), xxhash64(lit(config.seed), "source_index")
        )
        joined_df = draws_df.join(
            broadcast_if_small(quotas_df, num_sources), "source_index"
        )
        return broadcast_if_small(
            joined_df.select("source_index", block.alias("block"), "shard"), num_blocks
        )


def mix_sources(
    docs: DataFrame, config: MixConfig, carry: Sequence[str] | None = None
) -> MixPlan:
    """Plan a mix of documents with ``doc_id``, ``source`` and ``text``, keeping the ``carry`` columns (default: all).

    Each source's word count is within half a document of its target, and its documents' copy counts differ by at most
    one. A null source is treated as its own source, and a null text has zero words. A source with no words or zero
    weight contributes nothing. Duplicate rows count as separate documents, and carried columns may have any names. The
    result depends only on the rows and the config, and an empty table gives an empty mix. The sources table is
    processed in a single task.

    An id (including null) with more than ``ROWS_PER_TASK`` rows is salted by row position. This is the only case in
    which input order matters.
    """
    row = struct(*columns(docs.columns if carry is None else carry))
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    derived_columns = alias_columns(
        {"size": word_count, "row_key": monotonically_increasing_id(), "row": row}
    )
    staged_df = stage(
        docs.select("doc_id", "source", *derived_columns), "sized-documents"
    )
    sizes_df = staged_df.drop("row")
    sources_df = stage(_compute_source_targets(sizes_df, config), "sources")

    hot_keys = find_hot_keys(sizes_df, ["doc_id"], ROWS_PER_TASK)
    offsets_df = _add_start_offsets(
        join_null_safe(sizes_df, broadcast_if_small(sources_df), ["source"]),
        config.seed,
        hot_keys,
    )
    # Include a copy if its midpoint in the word stream falls before the target.
    epochs = try_divide(
        col("target") - col("start") - col("size") / 2, col("source_size")
    )
    copies = least(greatest(ceil(epochs), lit(0)), lit(config.max_epochs)).cast("int")
    return MixPlan(
        config,
        sources_df,
        offsets_df.withColumn("copies", copies),
        staged_df.select("row_key", "row"),
    )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source, with its target word count computed by water-filling.

    Sources saturate in order of cap divided by weight. Assuming that exactly the sources before a given one are
    saturated yields a candidate level in words per unit of weight. The largest candidate is the true level.
    """
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_docs")
    )
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    raw_weight = coalesce(
        config.weights(col("source"), col("source_index")).cast("double"), lit(0.0)
    )
    validated_weight = when(
        raw_weight < 0, raise_error("a source's weight cannot be negative")
    ).otherwise(raw_weight)

    weight = col("weight")
    word_cap = col("source_size") * float(config.max_epochs)
    saturation_window = Window.orderBy(
        try_divide(word_cap, weight).asc_nulls_last(), "source_index"
    )
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_words = F.sum(word_cap).over(saturation_window) - word_cap
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * config.scale - saturated_words
    )
    level = when(weight > 0, try_divide(remaining_words, remaining_weight)).otherwise(
        0.0
    )
    return (
        totals_df.withColumn("source_index", source_index)
        .withColumn("weight", validated_weight)
        .withColumn("level", level)
        .withColumn(
            "target", least(word_cap, weight * F.max("level").over(global_window))
        )
        .withColumn("blocks", ceil(col("target") / config.block_words))
        .drop("level")
    )


def _add_start_offsets(docs: DataFrame, seed: int, hot: HotKeys | None) -> DataFrame:
    """Add ``start``, the number of words preceding each document in its source's seeded order.

    Uses a two-level prefix sum. A source of n documents is hashed into about sqrt(n) buckets (the ``cell`` column), so
    neither the sum within a bucket nor the sum across a source's buckets sends many rows to one task.
    """
    sort_key = xxhash64(lit(seed), "doc_id")
    num_buckets = ceil(sqrt("source_docs"))
    salted_df = (
        docs.withColumn("salt", lit(0)) if hot is None else hot.scatter(docs, "salt")
    )
    bucketed_df = salted_df.withColumn(
        "cell", (pmod(sort_key, num_buckets) + col("salt")) % num_buckets
    ).drop("salt")
    if hot is not None:
        # Materialize so that the aggregation and the join below see each salted row in the same bucket.
        bucketed_df = stage(bucketed_df, "cells")
    bucket_totals_df = bucketed_df.groupBy("source_index", "cell").agg(
        F.sum("size").alias("words")
    )
    bucket_cumsum = F.sum("words").over(
        Window.partitionBy("source_index").orderBy("cell")
    )
    bucket_starts_df = bucket_totals_df.select(
        "source_index", "cell", (bucket_cumsum - col("words")).alias("cell_start")
    )

    bucket_window = Window.partitionBy("source_index", "cell").orderBy(
        sort_key, "doc_id", "size"
    )
    doc_cumsum = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = col("cell_start") + doc_cumsum - col("size")
    return (
        bucketed_df.join(bucket_starts_df, ["source_index", "cell"])
        .withColumn("start", start)
        .drop("cell", "cell_start")
    )
