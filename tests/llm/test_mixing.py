import math
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from gaugehouse.llm import mixing, queries
from gaugehouse.llm.mixing import MixConfig, cyclic_weights, mix_sources, named_weights
from gaugehouse.llm.quota_tree import sample_hypergeometric, split_quotas
from gaugehouse.sources.tables import create_inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    load_sample_table,
    with_conflicting_columns,
    words_of,
)
from tests.support import data_folder, get_physical_plan, collect_sorted_rows

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes, weights, max_epochs=3):
    capped = set()
    while True:
        remaining_words = sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else remaining_words * weights[s] / remaining_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["B"] * 150 + ["a"] * 40 + [None] * 30 + ["é"] * 3
    rows = [(source, "word " * rng.randint(1, 30)) for source in sources]
    rows += [("silent", None), *(("odd", text) for text in EDGE_CASE_TEXTS)]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(population, successes, draws, num_samples):
        params = (lit(value).cast("long") for value in (population, successes, draws))
        return (
            spark.range(num_samples)
            .select(sample_hypergeometric(*params, col("id")))
            .toPandas()
            .iloc[:, 0]
        )

    frequencies = draw_samples(20, 7, 15, 8_000).value_counts(normalize=True)
    assert set(frequencies.index) <= set(range(2, 8))
    for count, frequency in frequencies.items():
        assert frequency == pytest.approx(
            math.comb(7, count) * math.comb(13, 15 - count) / math.comb(20, 15),
            abs=0.02,
        )
    samples = draw_samples(4_000_000, 1_000_000, 2_000_000, 200)
    assert samples.mean() == pytest.approx(500_000, abs=100)
    assert samples.std() == pytest.approx(433, rel=0.15)


@pytest.mark.parametrize("shards", [1, 7])
def test_quotas_are_split_exactly_across_shards(spark, shards):
    quotas = {0: 500, 1: 0, 2: 97} | dict.fromkeys(range(3, 600), 1)
    quotas_df = create_inline_table(
        spark, list(quotas.items()), "source_index int, blocks long"
    )
    allocations = split_quotas(quotas_df, shards).collect()
    assigned_blocks = sorted(
        (row.source_index, row.first + offset)
        for row in allocations
        for offset in range(row.blocks)
    )
    assert assigned_blocks == [
        (source, block) for source, blocks in quotas.items() for block in range(blocks)
    ]
    totals = Counter(row.shard for row in allocations for _ in range(row.blocks))
    assert (
        sorted(totals) == list(range(shards))
        and max(totals.values()) - min(totals.values()) <= 1
    )


def test_sources_reach_water_filling_targets(spark, uneven_rows):
    docs = create_inline_table(spark, uneven_rows, SCHEMA)
    planned = mix_sources(
        docs, MixConfig(cyclic_weights([1, 2, 3]))
    ).documents.collect()
    assert sorted((row.doc_id, row.size) for row in planned) == [
        (n, len(words_of(text))) for n, _, text in uneven_rows
    ]

    sources = ["B", "a", "hot", "odd", "silent", "é", None]
    sizes = {
        source: sum(row.size for row in planned if row.source == source)
        for source in sources
    }
    for source, target in reference_targets(
        sizes, {s: 1 + n % 3 for n, s in enumerate(sources)}
    ).items():
        source_rows = [row for row in planned if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_shards_are_balanced_shuffled_and_independent_of_partitioning(
    spark, uneven_rows
):
    docs = with_conflicting_columns(
        create_inline_table(spark, uneven_rows, SCHEMA), "size shard epoch row target"
    )
    config = MixConfig(named_weights({"hot": 1, "B": 1}), shards=3, block_words=16)

    def run_mixing(num_partitions):
        mixed_df = mix_sources(docs.repartition(num_partitions), config).shuffled()
        return mixed_df.select(
            "row.doc_id", "row.source", "row.text", "row.size", "epoch", "shard"
        ).toPandas()

    result = run_mixing(1)
    pd.testing.assert_frame_equal(result, run_mixing(4))
    assert set(result.source) == {"hot", "B"} and set(result["size"]) == {"extra"}
    assert not result.duplicated(["doc_id", "epoch"]).any()
    result["words"] = result.text.map(words_of).map(len)
    for _, shard in result.groupby("shard"):
        assert shard.words.sum() == pytest.approx(result.words.sum() / 3, rel=0.1)
        assert shard.words[
            shard.source == "B"
        ].sum() / shard.words.sum() == pytest.approx(0.5, abs=0.1)
        assert (shard.source != shard.source.shift()).mean() > 0.35


def test_skewed_id_is_salted_and_word_offsets_stay_unique(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(mixing, "ROWS_PER_TASK", 50)
    docs = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'a' AS source", "'x y' AS text"
    )
    planned = mix_sources(docs, queries.STANDARD_MIX_CONFIG).documents
    assert "SPARK_PARTITION_ID" in written_plans[-1].upper()
    assert collect_sorted_rows(planned.select("start", "copies")) == [
        (start, 1) for start in range(0, 1_800, 2)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None)], [(1, "a", "x y")] * 3, [(1, "a", "long " * 300_000)]],
)
def test_single_source_is_unchanged_unless_it_has_no_words(spark, rows):
    mixed_df = mix_sources(
        create_inline_table(spark, rows, SCHEMA), queries.STANDARD_MIX_CONFIG
    ).shuffled()
    assert collect_sorted_rows(mixed_df.select("row.*")) == [
        row for row in rows if row[2]
    ]


def test_standard_mixture_includes_all_documents_without_python_udfs(
    spark, written_plans
):
    mixture = queries.source_mixture(spark, data_folder("sf0.01"))
    plans = "".join([*written_plans, get_physical_plan(mixture)])
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    result = mixture.toPandas().merge(
        load_sample_table("documents"), how="outer", validate="one_to_one"
    )
    assert (result.taken <= 3 * result["size"]).all()
    for _, rows in result.groupby("source"):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max() / 2
