"""Per-member contact metrics: exact counts of distinct allies and rivals, and the closest ally.

Two members are allies in an event if they share the same non-null side, and rivals otherwise.
Counting distinct contacts requires enumerating pairs. Members with the same (event, side)
memberships are equivalent, so only groups of equivalent members are paired, weighted by size.

Events are processed in size tiers, largest first, and members are equivalent in a tier if their
memberships match in that tier and all earlier ones. The members of a few huge events therefore
form few groups, even if their small events differ. A contact is counted in the first tier in
which the two members co-occur in that role.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from accrete.operators.graph import co_occurrence_pairs
from accrete.operators.skew import with_group_aggregates
from accrete.sources.folders import materialize

_TIER_RATIO = 100.0


def contact_summary(
    members: DataFrame, event_col: str, member_col: str, side_col: str
) -> DataFrame:
    """Return ``n_events``, ``n_allies``, ``n_rivals``, ``closest_ally``, ``together`` per member.

    ``members`` has one row per event and member. The closest ally is the one allied in the most
    events, with ties going to the smallest id, and ``together`` is that event count.
    """
    memberships = members.select(event_col, member_col, side_col).toDF(
        "event", "member", "side"
    )
    tier_expr = floor(log(_TIER_RATIO, count("*")))
    memberships = materialize(
        with_group_aggregates(memberships, ["event"], tier=tier_expr)
    )
    tiers = sorted(
        {0, *(row.tier for row in memberships.select("tier").distinct().collect())}
    )[::-1]
    member_groups = materialize(_group_equivalent_members(memberships, tiers))

    partial_dfs = [member_groups.select("member", "n_events")]
    pairs_by_tier = {}
    for tier in tiers:
        pairs_by_tier[tier] = materialize(
            _count_group_pair_events(memberships, member_groups, tier, pairs_by_tier)
        )
        partial_dfs.append(
            _compute_tier_contacts(
                pairs_by_tier[tier],
                member_groups.select("member", f"twins{tier}.group"),
            )
        )

    ally_sort_key = when(col("together") > 0, struct(-col("together"), "ally"))
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_dfs)
        .groupBy(col("member").alias(member_col))
        .agg(
            *(
                zeroifnull(F.sum(n)).alias(n)
                for n in ("n_events", "n_allies", "n_rivals")
            ),
            F.min(ally_sort_key)["ally"].alias("closest_ally"),
            zeroifnull(F.max("together")).alias("together"),
        )
    )


def _group_equivalent_members(memberships: DataFrame, tiers: list[int]) -> DataFrame:
    """Return each member's ``group`` (its minimum member id) and group ``size`` in every tier."""

    def build_digest(tier: int) -> Column:
        """Build two sums of 64-bit hashes, which merge across tasks for any membership count."""
        hashes = (
            xxhash64(lit(seed), "event", "side").cast("decimal(20,0)")
            for seed in (1, 2)
        )
        sums = (F.sum(when(col("tier") >= tier, hash_expr)) for hash_expr in hashes)
        return concat_ws(" ", *sums).alias(f"seats{tier}")

    digests = map(build_digest, tiers)
    member_groups = materialize(
        memberships.groupBy("member").agg(count("*").alias("n_events"), *digests)
    )
    group_agg = struct(F.min("member").alias("group"), count("*").alias("size"))
    for tier in tiers:
        member_groups = with_group_aggregates(
            member_groups, [f"seats{tier}"], **{f"twins{tier}": group_agg}
        )
    return member_groups


def _count_group_pair_events(
    memberships: DataFrame,
    member_groups: DataFrame,
    tier: int,
    pairs_by_tier: Mapping[int, DataFrame],
) -> DataFrame:
    """Count shared events for each pair of groups that co-occur in a tier, including self-pairs.

    ``allied`` and ``opposed`` count events in this tier, and ``..._before`` those in earlier tiers.
    """
    ancestors = (
        col(f"twins{prior_tier}.group").alias(f"group{prior_tier}")
        for prior_tier in pairs_by_tier
    )
    representatives = member_groups.where(
        col("member") == col(f"twins{tier}.group")
    ).select("member", f"twins{tier}.size", *ancestors)
    tier_df = (
        memberships.where(col("tier") == tier)
        .drop("tier")
        .join(representatives, "member")
    )
    membership = struct(*tier_df.drop("event").columns)
    self_pairs = tier_df.where("size > 1").select(
        membership.alias("subject"), membership.alias("object")
    )
    pair_keys = [
        col(f"{endpoint}.{name}").alias(f"{endpoint}_{name}")
        for endpoint in ("subject", "object")
        for name in representatives.columns
    ]
    allied_count = count_if(col("subject.side") == col("object.side"))
    pairs = (
        co_occurrence_pairs(tier_df, "event", "member")
        .union(self_pairs)
        .groupBy(*pair_keys)
        .agg(allied_count.alias("allied"), (count("*") - allied_count).alias("opposed"))
        .withColumns({"allied_before": lit(0), "opposed_before": lit(0)})
    )
    for prior_tier, prior_pairs in pairs_by_tier.items():
        group_cols = [
            f"{endpoint}_group{prior_tier}" for endpoint in ("subject", "object")
        ]
        prior_counts = prior_pairs.select(
            array("subject_member", "object_member").alias("groups"),
            struct("allied", "opposed").alias("then"),
        )
        running_totals = {
            f"{role}_before": col(f"{role}_before") + zeroifnull(f"then.{role}")
            for role in ("allied", "opposed")
        }
        pairs = pairs.withColumn(
            "groups", array(greatest(*group_cols), least(*group_cols))
        )
        pairs = (
            pairs.join(prior_counts, "groups", "left")
            .withColumns(running_totals)
            .drop("groups", "then")
        )
    return pairs


def _compute_tier_contacts(pairs: DataFrame, member_groups: DataFrame) -> DataFrame:
    """Return each member's counts of new contacts in a tier and its closest-ally candidates."""
    is_self = col("subject_member") == col("object_member")

    def orient_pair(source: str, target: str) -> Column:
        return struct(
            col(f"{source}_member").alias("group"),
            col(f"{target}_member").alias("ally"),
            (col(f"{target}_size") - is_self.cast("int")).alias("others"),
        )

    def count_new_contacts(role: str) -> Column:
        return F.sum(when(expr(f"{role} > 0 AND {role}_before = 0"), col("others")))

    directed_pairs = array_distinct(
        array(orient_pair("subject", "object"), orient_pair("object", "subject"))
    )
    allied_total = col("allied") + col("allied_before")
    group_stats = (
        pairs.select("*", inline(directed_pairs))
        .groupBy("group", is_self.alias("is_self"), allied_total.alias("together"))
        .agg(
            count_new_contacts("allied").alias("n_allies"),
            count_new_contacts("opposed").alias("n_rivals"),
            F.min("ally").alias("ally"),
        )
        .groupBy("group", "is_self")
        .agg(
            F.sum("n_allies").alias("n_allies"),
            F.sum("n_rivals").alias("n_rivals"),
            max_by("ally", "together").alias("ally"),
            F.max("together").alias("together"),
        )
    )
    contacts = member_groups.join(group_stats, "group")
    is_other = col("ally") != col("member")
    # A group's representative (minimum member) is a candidate for all the others, and vice versa.
    representative_pairs = contacts.where(col("is_self") & is_other).select(
        "ally", "member", "together"
    )
    return contacts.withColumn("together", when(is_other, col("together"))).unionByName(
        representative_pairs.toDF("member", "ally", "together"),
        allowMissingColumns=True,
    )
