"""Connected components and centrality of a bipartite membership graph.

Members (actors) are linked when they share a group (a film). Labels start
as the member's own id and the minimum label flows member -> group -> member
until nothing changes; every step is a grouped ``min`` with map-side partial
aggregation, so a group with very many members is pre-reduced per task.
Each round also replaces a label by the label of the member it names
(pointer jumping), so the number of rounds grows with the logarithm of the
graph's diameter, not with its size. Lineage is
cut with ``checkpoint()`` into the session's shared checkpoint folder, so a
lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.session import ensure_checkpoint_dir


def connected_components(
    edges: DataFrame, member: str, group: str
) -> DataFrame:
    """``(member, component_id, component_size)``: the smallest member id in each component.

    ``edges`` holds ``(member, group)`` memberships; repeats are ignored and a
    member alone in all its groups is a component of one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(member, group).distinct().checkpoint()
    labels = links.select(member).distinct().withColumn("label", F.col(member))
    while True:
        group_min = links.join(labels, member).groupBy(group).agg(F.min("label").alias("label"))
        spread = links.join(group_min, group).groupBy(member).agg(F.min("label").alias("label"))
        # Pointer jumping: a label is itself a member, so take that member's
        # label too. Paths to the minimum halve each round, so the number of
        # rounds grows with the logarithm of the diameter.
        hop = spread.select(F.col(member).alias("label"), F.col("label").alias("_hop"))
        new_labels = spread.join(hop, "label", "left").select(
            member, F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        )
        new_labels = new_labels.checkpoint()
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "_old"), member)
            .where(F.col("label") < F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        member, F.col("label").alias("component_id"), "component_size"
    )


def shared_group_rank(edges: DataFrame, member: str, group: str, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(member, score)``: how often a walk from member to member through shared groups is at each.

    A step goes to another member, as likely as the groups both are in are many; with
    ``1 - damping``, and from members without company, it goes to anyone. A member's
    share is spread over its groups and gathered there, so no pairs of members are made.
    Stops once no score changes by more than ``tolerance`` of itself; what is then missing
    is at most ``damping / (1 - damping)`` times that.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(member, group).distinct().checkpoint()
    others = links.groupBy(group).agg((F.count("*") - 1).alias("_others"))
    weights = links.join(others, group).groupBy(member).agg(F.sum("_others").alias("_ties")).checkpoint()
    count = weights.count()
    scores = weights.withColumn("score", F.lit(1.0) / max(count, 1)).checkpoint()
    while count:
        alone = scores.where("_ties = 0").agg(F.sum("score")).first()[0] or 0.0
        shares = links.join(scores.select(member, F.try_divide("score", "_ties").alias("_share")), member).where("_share is not null")
        sums = shares.groupBy(group).agg(F.sum("_share").alias("_sum"))
        got = shares.join(sums, group).groupBy(member).agg(F.sum(F.col("_sum") - F.col("_share")).alias("_got"))
        score = (1 - damping) / count + damping * (F.coalesce("_got", F.lit(0.0)) + alone / count)
        following = scores.withColumnRenamed("score", "_old").join(got, member, "left").select(member, "_ties", score.alias("score"), "_old").checkpoint()
        change = following.agg(F.max(F.abs(F.col("score") / F.col("_old") - 1))).first()[0]
        scores = following.drop("_old")
        if change <= tolerance:
            break
    return scores.select(member, "score")
