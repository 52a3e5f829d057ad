import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import gaugehouse
from gaugehouse.llm import components, queries, shingles
from gaugehouse.llm.candidates import SignatureBuckets
from gaugehouse.llm.components import connected_components
from gaugehouse.llm.jaccard import JaccardJoin, drop_near_duplicates, build_jaccard_join
from gaugehouse.llm.signatures import is_candidate_pair, build_prefix_signatures
from gaugehouse.operators import skew
from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.sources.tables import create_inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    UNSCALABLE_OPERATORS,
    assert_matches_sql,
    data_folder,
    collect_sorted_rows,
)

EDGES_SCHEMA = "left_id long, right_id long"


def make_shingles(text, width):
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def reference_edges(token_sets, threshold):
    pairs = combinations(enumerate(token_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return {node: min(group) for node, group in groups.items()}


def apply_random_edits(rng, tokens, vocabulary, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randrange(2)] = rng.choices(
            vocabulary, k=rng.randrange(2)
        )
    return tokens


@pytest.fixture(scope="module")
def tangled_texts():
    """Generate edit chains over 12 words so that most shingles are frequent and many pairs are near the threshold."""
    rng = random.Random(1)
    vocabulary = "a b c d e f G g h i j k".split()
    token_lists = [
        rng.choices(vocabulary, k=length)
        for length in (1, 2, 5, 9, 17, 33, 33, 64, 130)
    ]
    for _ in range(250):
        token_lists.append(
            apply_random_edits(
                rng, rng.choice(token_lists), vocabulary, rng.randrange(7)
            )
        )
    return [*map(" ".join, token_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1])
def test_candidate_generation_has_no_false_negatives(spark, threshold):
    rng = random.Random(2)
    vocabulary = [rng.getrandbits(63) for _ in range(1_500)]
    token_sets = [
        set(rng.sample(vocabulary, size))
        for size in (1, 3, 4, 7, 8, 15, 17, 31, 64, 70, 127, 260, 520)
    ]
    for _ in range(400):
        parent = sorted(rng.choice(token_sets))
        token_sets.append(
            set(
                apply_random_edits(
                    rng, parent, vocabulary, rng.randrange(2 + len(parent) // 4)
                )
            )
            or set(parent)
        )
    doc_freq = Counter(token for tokens in token_sets for token in tokens)
    levels = {token: rng.choice([1, 7, 7, 20, 20, 20]) for token in vocabulary}
    shared_tokens = [
        sorted((levels[token], token) for token in tokens if doc_freq[token] > 1)
        for tokens in token_sets
    ]
    rows = [
        (n, len(token_sets[n]), [t for _, t in entries], bytes(k for k, _ in entries))
        for n, entries in enumerate(shared_tokens)
        if entries
    ]

    exact_threshold = Fraction(str(threshold))
    df = create_inline_table(
        spark, rows, "doc_id long, size long, shingles array<long>, levels binary"
    ).coalesce(2)
    signatures = build_prefix_signatures(df, exact_threshold)
    pairs = signatures.join(signatures.toDF("signature", "other"), "signature").filter(
        "member.doc_id < other.doc_id"
    )
    candidates = pairs.filter(
        is_candidate_pair(col("member"), col("other"), exact_threshold)
    ).select("member.doc_id", "other.doc_id")
    assert (
        set(collect_sorted_rows(candidates.toDF("one", "other").distinct()))
        >= reference_edges(token_sets, threshold)
        != set()
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("width", "threshold", "broadcast_rows"), [(2, 0.8, 0), (3, 0.5, 1_000)]
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, tangled_texts, width, threshold, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(shingles, "_SCOUTED", 4)
    shingle_sets = [make_shingles(text, width) for text in tangled_texts]
    edges = reference_edges(shingle_sets, threshold)
    join = build_jaccard_join(
        documents(spark, tangled_texts),
        width,
        threshold,
        class_levels=(2, 4),
        bucket_bytes=5_000,
    )

    component_ids = reference_components(range(len(shingle_sets)), edges)
    expected = [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted_rows(
            join.components().select("doc_id", "n_shingles", "component_id")
        )
        == expected
    )
    representatives = {row.representative for row in join.members.collect()}
    expected_pairs = sorted(
        (i, j, len(shingle_sets[i] & shingle_sets[j]))
        for i, j in edges
        if {i, j} <= representatives
    )
    assert collect_sorted_rows(join.pairs().drop("jaccard")) == expected_pairs
    degrees = Counter(node for edge in edges for node in edge)
    assert collect_sorted_rows(join.link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(shingle_sets))
    ]


def test_token_combinations_produce_smaller_buckets_than_single_tokens(spark):
    rng = random.Random(3)
    docs = documents(
        spark, [" ".join(map(str, rng.sample(range(300), 60))) for _ in range(400)]
    )

    def count_bucket_pairs(class_levels):
        bucket_sizes = (
            build_jaccard_join(docs, 1, 0.8, class_levels)
            .buckets.led.groupBy("signature")
            .count()
        )
        return bucket_sizes.agg(F.sum(col("count") * (col("count") - 1))).first()[0]

    assert count_bucket_pairs((2, 4)) < count_bucket_pairs(()) / 5


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base_words = prose(1, 300).split()
    original_verify = JaccardJoin._verified
    verified_edges = []
    texts = [
        " ".join([*base_words[: n % 300], f"edit{n}", *base_words[n % 300 :]])
        for n in range(1_200)
    ] + [" ".join(base_words)] * 500
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda *args: verified_edges.append(original_verify(*args))
        or verified_edges[-1],
    )
    assert collect_sorted_rows(
        build_jaccard_join(documents(spark, texts))
        .components()
        .groupBy("component_id")
        .count()
    ) == [(0, 1_700)]
    assert sum(edges.count() for edges in verified_edges) < 20 * 1_200


def test_pages_sharing_only_boilerplate_pair_only_with_template(spark):
    template = prose("template", 170)
    join = build_jaccard_join(
        documents(
            spark,
            [template, *(f"{template} page{n} {prose(n, 29)}" for n in range(500))],
        )
    )
    assert collect_sorted_rows(
        join.buckets.still_apart(join.threshold).select("other.doc_id").distinct()
    ) == [(0,)]
    assert join.pairs().count() == 500


def test_salting_hot_buckets_preserves_candidate_pairs(spark, tangled_texts):
    join = build_jaccard_join(documents(spark, tangled_texts), 2)
    salted = SignatureBuckets.of(join.buckets.led.drop("other"), rows_per_task=3)
    assert salted.hot is not None
    assert collect_sorted_rows(
        salted.still_apart(join.threshold)
    ) == collect_sorted_rows(join.buckets.still_apart(join.threshold))


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_handles_chains_stars_and_duplicate_edges(
    spark, links_per_task
):
    ids = (np.random.default_rng(1).permutation(260) - 100).tolist()
    edges = [
        *zip(ids[:150], ids[1:151]),
        *((leaf, ids[151]) for leaf in ids[152:240]),
        *zip(ids[240::2], ids[241::2]),
    ]
    actual = connected_components(
        create_inline_table(spark, edges + edges[:5], EDGES_SCHEMA), links_per_task
    )
    assert dict(actual.collect()) == reference_components(ids, edges)


def test_no_single_task_receives_all_edges(spark, monkeypatch):
    edges = [(0, leaf) for leaf in range(1, 200)]
    original_union_find = components._union_find

    def checked_union_find(task_edges):
        if len(task_edges) >= len(edges):
            raise ValueError("one task got all the links")
        return original_union_find(task_edges)

    monkeypatch.setattr(components, "_union_find", checked_union_find)
    assert dict(
        connected_components(create_inline_table(spark, edges, EDGES_SCHEMA)).collect()
    ) == dict.fromkeys(range(200), 0)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(1, 60_000)
    short_text = prose(2, 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (7, short_text),
        (7, short_text),
        (9, short_text.upper()),
        (8, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        create_inline_table(spark, rows, "doc_id long, text string"),
        "digest size row stays",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "stays")) == [
        (doc_id, "extra") for doc_id in (3, 6, 7, 8)
    ]


def test_empty_input_has_no_components_or_pairs(spark):
    join = build_jaccard_join(documents(spark, []))
    assert join.components().count() == join.pairs().count() == 0


def test_near_duplicate_components_matches_sql_definition(spark, written_plans):
    data_dir = data_folder("sf0.01")
    sql = load_sql_definition(
        "near_duplicate_components", Path(gaugehouse.__file__).parent
    )
    assert_matches_sql(
        queries.near_duplicate_components(spark, data_dir), sql, data_dir
    )
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in written_plans
        if operator in plan
    ]
