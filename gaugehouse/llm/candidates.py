"""Candidate pair generation within signature buckets.

A bucket may hold a third of the corpus, which rules out comparing all pairs. Every member is first compared with one
leader. Only members outside the leader's component are then compared with others, and only if their sizes can match.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    length,
    lit,
    struct,
    when,
)

from gaugehouse.llm.signatures import passes_positional_filter
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.joins import join_many_to_many, salted_join
from gaugehouse.operators.skew import (
    ROWS_PER_TASK,
    HotKeys,
    broadcast_if_small,
    find_hot_keys_from_counts,
)
from gaugehouse.workspace import stage

# Set sizes that share this many leading bits form a cohort. One additional cohort holds members of all sizes.
_COHORT_BITS = 8
_ALL_SIZES = 0

# Large cohorts are split into blocks of this many members.
_MEMBERS_PER_BLOCK = 500


@dataclass(frozen=True)
class SignatureBuckets:
    """Signatures shared by multiple sets. ``led`` has each ``signature`` and ``member``, with the leader as ``other``.

    The leader is the member whose set has the signature earliest, which makes it central in a group of near-duplicates.
    """

    led: DataFrame
    hot: HotKeys | None

    @classmethod
    def of(cls, signatures: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> Self:
        """Group the output of ``build_prefix_signatures`` into buckets by signature."""
        bucket_stats = summarize(
            signatures, ["signature"], {"other": F.min("member"), "members": count("*")}
        )
        leaders = stage(bucket_stats.filter(col("members") > 1), "leaders")
        hot_keys = find_hot_keys_from_counts(
            leaders, ["signature"], col("members"), rows_per_task
        )
        return cls(
            stage(
                salted_join(
                    signatures,
                    leaders.drop("members"),
                    ["signature"],
                    hot_keys,
                    "inner",
                ),
                "buckets",
            ),
            hot_keys,
        )

    def still_apart(
        self, threshold: Fraction, components: DataFrame | None = None
    ) -> DataFrame:
        """Return candidate (``member``, ``other``) pairs that share a bucket but are in different ``components``.

        A member that fails the positional filter for a set of its own size can only match a smaller set, for which it
        passes the filter (Xiao et al., 2008). It therefore probes only the cohorts that are small enough.
        """
        member = col("member")
        doc_id = col("member.doc_id")
        labelled = self.led.select("signature", "member", doc_id.alias("component"))
        if components is not None:
            joined = labelled.join(
                broadcast_if_small(components),
                col("component") == col("doc_id"),
                "left",
            )
            labelled = joined.select(
                "signature",
                "member",
                coalesce("component_id", "component").alias("component"),
            )

        can_match_same_size = passes_positional_filter(
            member, member["size"], threshold
        )
        cohort = _round_down_size(member["size"])
        aggregations = {
            "main": F.min(struct("member.missed", doc_id, "component"))["component"],
            "mixed": F.min("component") < F.max("component"),
            "cohorts": collect_set(when(can_match_same_size, cohort)),
        }
        mixed_buckets = summarize(labelled, ["signature"], aggregations).filter(
            col("mixed") & (F.size("cohorts") > 0)
        )
        members = salted_join(
            labelled,
            stage(mixed_buckets, "mixed-buckets"),
            ["signature"],
            self.hot,
            "inner",
        )
        eligible_cohorts = F.filter(
            "cohorts", lambda size: passes_positional_filter(member, size, threshold)
        )
        probe_cohorts = when(can_match_same_size, array(lit(_ALL_SIZES))).otherwise(
            eligible_cohorts
        )
        members = stage(members.withColumn("cohorts", probe_cohorts), "mixed-members")

        non_main_members = members.filter(col("component") != col("main"))
        probes = non_main_members.select(
            "signature",
            explode("cohorts").alias("cohort"),
            "member",
            "component",
            "main",
        )
        target_columns = [
            "signature",
            member.alias("other"),
            col("component").alias("other_component"),
        ]
        targets_by_size = members.filter(can_match_same_size).select(
            cohort.alias("cohort"), *target_columns
        )
        targets = targets_by_size.union(
            members.select(lit(_ALL_SIZES), *target_columns)
        )
        is_canonical_pair = (col("other_component") == col("main")) | (
            col("other_component") < col("component")
        )
        return join_many_to_many(
            probes, [targets], ["signature", "cohort"], "inner", _MEMBERS_PER_BLOCK
        ).filter(is_canonical_pair)


def _round_down_size(size: Column) -> Column:
    dropped_bits = greatest(length(F.bin(size)) - _COHORT_BITS, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", size, dropped_bits), dropped_bits
    )
