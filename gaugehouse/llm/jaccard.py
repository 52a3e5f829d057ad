"""Near-duplicate detection with a Jaccard similarity self-join on word shingles.

Exact duplicates are reduced to one representative, shingles are counted over all representatives, candidate pairs come
from token-combination prefixes, and each pair is verified on its full sets. No filter introduces false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    left,
    length,
    lit,
    min_by,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from gaugehouse.llm.candidates import SignatureBuckets
from gaugehouse.llm.components import connected_components
from gaugehouse.llm.shingles import BUCKET_BYTES, find_shared_shingles
from gaugehouse.llm.signatures import (
    CLASS_LEVELS,
    is_candidate_pair,
    build_prefix_signatures,
    meets_jaccard_threshold,
)
from gaugehouse.llm.texts import select_id_and_text
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.joins import lookup_join, salted_join
from gaugehouse.operators.skew import broadcast_if_small, find_hot_keys
from gaugehouse.workspace import releasing_shuffles, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Candidate pairs carry full shingle sets during verification, so a task fits far fewer of them than ordinary rows.
_PAIRS_PER_TASK = 50_000


@dataclass(frozen=True)
class JaccardJoin:
    """An indexed corpus, from which ``pairs``, ``link_counts`` or ``components`` are computed.

    ``members`` has each ``doc_id``, its number of input rows ``n_rows``, and its ``representative``: the smallest id
    with the same text. ``sets`` and ``buckets`` hold the representatives' shingle sets and signature buckets.
    """

    threshold: Fraction
    members: DataFrame
    sets: DataFrame
    buckets: SignatureBuckets

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives (``left_id < right_id``) with ``overlap`` and ``jaccard``.

        A cluster of n near-duplicates has about n * n / 2 pairs. Prefer ``components`` unless the pairs are needed.
        """
        return self._verified(self.buckets.still_apart(self.threshold))

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents it matches, exact duplicates included.

        This computes all ``pairs``, but exact duplicates are only counted and never expanded into pairs.
        """
        non_empty_ids = self.sets.select(col("doc_id").alias("representative"))
        group_sizes = summarize(
            self.members, ["representative"], {"holders": count("*")}
        )
        group_sizes = stage(
            group_sizes.join(non_empty_ids, "representative", "semi"), "classes"
        )
        pairs = self.pairs().select("left_id", "right_id")
        directed_edges = pairs.union(pairs.select("right_id", "left_id")).toDF(
            "representative", "partner"
        )
        neighbour_sizes = lookup_join(
            directed_edges, group_sizes.toDF("partner", "holders"), ["partner"]
        ).drop("partner")
        partial_counts = neighbour_sizes.union(
            group_sizes.withColumn("holders", col("holders") - 1)
        )
        counts = summarize(
            partial_counts, ["representative"], {"n_links": F.sum("holders")}
        )
        return (
            lookup_join(self.members, counts, ["representative"])
            .select("doc_id", "n_links")
            .fillna(0, ["n_links"])
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        Equivalent to clustering all ``pairs``, but skips pairs already known to be connected. The first pass compares
        each member of a signature bucket with one leader, which connects n near-duplicates in n comparisons. The second
        compares the members still outside their leader's component with their remaining candidates.
        """
        edges = self._verified(self.buckets.led)
        components = connected_components(edges)
        extra_edges = self._verified(
            self.buckets.still_apart(self.threshold, components)
        )
        if not extra_edges.isEmpty():
            components = connected_components(edges.union(extra_edges))

        representatives = self.sets.select("doc_id", "size").join(
            components, "doc_id", "left"
        )
        enriched = lookup_join(
            self.members,
            representatives.withColumnRenamed("doc_id", "representative"),
            ["representative"],
        )
        component_id = when(col("size") > 0, coalesce("component_id", "representative"))
        return enriched.select(
            "doc_id",
            coalesce("size", lit(0)).alias("n_shingles"),
            coalesce(component_id, "doc_id").alias("component_id"),
            "representative",
            "n_rows",
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate (``member``, ``other``) pairs that meet the Jaccard threshold.

        Only shingles shared between documents can contribute to an overlap.
        """
        ids = col("member.doc_id"), col("other.doc_id")
        filtered = candidates.filter(
            (ids[0] != ids[1])
            & is_candidate_pair(col("member"), col("other"), self.threshold)
        )
        pairs = filtered.select(
            least(*ids).alias("left_id"), greatest(*ids).alias("right_id")
        )
        pairs = stage(pairs.distinct(), "candidate-pairs")
        num_pairs, joined = pairs.count(), pairs
        for side, key in (("left", "left_id"), ("right", "right_id")):
            sets = self.sets.select("doc_id", "size", "shingles").toDF(
                key, f"{side}_size", f"{side}_shingles"
            )
            required_sets = sets.join(
                broadcast_if_small(pairs.select(key).distinct(), num_pairs), key, "semi"
            )
            hot_keys = (
                find_hot_keys(pairs, [key], _PAIRS_PER_TASK)
                if num_pairs > _PAIRS_PER_TASK
                else None
            )
            joined = salted_join(joined, required_sets, [key], hot_keys, "inner")

        overlap = col("overlap")
        size_sum = col("sizes")
        pair_stats = joined.select(
            *pairs.columns,
            size(array_intersect("left_shingles", "right_shingles"))
            .cast("long")
            .alias("overlap"),
            (col("left_size") + col("right_size")).alias("sizes"),
        )
        matches = stage(pair_stats, "verified-pairs").filter(
            meets_jaccard_threshold(overlap, size_sum, self.threshold)
        )
        return matches.withColumn("jaccard", overlap / (size_sum - overlap)).drop(
            "sizes"
        )


def build_jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    class_levels: tuple[int, ...] = CLASS_LEVELS,
    bucket_bytes: int = BUCKET_BYTES,
) -> JaccardJoin:
    """Index documents to find pairs whose ``width``-word shingle sets have Jaccard similarity of ``threshold`` or more.

    A null or blank text has an empty set and matches nothing, not even other blank texts. Rows with the same ``doc_id``
    are one document; if their texts differ, the one with the smallest digest is used. Rows with a null id and all other
    columns are ignored. Empty input gives empty results. ``class_levels`` and ``bucket_bytes`` affect only performance.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = (
        select_id_and_text(docs)
        .filter(col("doc_id").isNotNull())
        .withColumn("digest", _hash_text(col("text")))
    )
    digests = stage(
        texts.select("doc_id", "digest", octet_length("text").alias("bytes")), "digests"
    )

    members = _assign_representatives(digests)
    join_keys = ["doc_id", "digest"]
    duplicates = digests.join(
        members.filter(col("doc_id") == col("representative")), join_keys, "anti"
    )
    representatives = texts.join(
        broadcast_if_small(stage(duplicates.select(join_keys), "copies")),
        join_keys,
        "anti",
    ).drop("digest")

    total_bytes = digests.agg(F.sum("bytes")).first()[0] or 0
    with releasing_shuffles(docs.sparkSession):
        sets = stage(
            find_shared_shingles(
                representatives, width, exact_threshold, total_bytes, bucket_bytes
            ),
            "shingle-sets",
        )
    signatures = build_prefix_signatures(
        sets.filter(length("levels") > 0), exact_threshold, class_levels
    )
    return JaccardJoin(
        exact_threshold,
        members.drop("digest"),
        sets,
        SignatureBuckets.of(stage(signatures, "signatures")),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate component, preserving all columns.

    Rows that share an id are deduplicated. Documents without words and rows with a null id are always kept.
    """
    components = build_jaccard_join(docs, width, threshold).components()
    is_canonical = col("doc_id") == col("component_id")
    duplicates = stage(
        components.filter(~is_canonical | (col("n_rows") > 1)).select(
            "doc_id", is_canonical.alias("stays")
        ),
        "duplicates",
    )
    num_duplicates, num_repeated_ids = duplicates.agg(
        count("*"), count_if("stays")
    ).first()

    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(duplicates, num_duplicates), "doc_id", "anti"
    )
    if num_repeated_ids:
        repeated_rows = rows.join(
            broadcast_if_small(duplicates.filter("stays"), num_repeated_ids),
            "doc_id",
            "semi",
        )
        digest = _hash_text(coalesce("row.text", lit("")))
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(min_by("row", digest))
        )
    return deduplicated.select("row.*")


def _assign_representatives(digests: DataFrame) -> DataFrame:
    """Return each id with its ``digest``, ``n_rows`` and ``representative``. Only duplicated texts are joined back."""
    doc_digests = summarize(
        digests, ["doc_id"], {"digest": F.min("digest"), "n_rows": count("*")}
    )
    digest_groups = summarize(
        doc_digests,
        ["digest"],
        {"representative": F.min("doc_id"), "holders": count("*")},
    )
    duplicate_groups = stage(
        digest_groups.filter(col("holders") > 1).drop("holders"), "copied-texts"
    )
    members = lookup_join(doc_digests, duplicate_groups, ["digest"])
    return stage(
        members.withColumn("representative", coalesce("representative", "doc_id")),
        "members",
    )


def _hash_text(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    return unhex(left(sha2(text, 256), lit(32)))
