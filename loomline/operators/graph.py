"""Connected components over shared attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.session import checkpoint_root


def components(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label every node with the least node id of its component.

    ``members`` lists ``(node, group)`` memberships; two nodes are linked when
    they share a group, transitively.  Links are never expanded into node pairs.
    Each round takes the least label per group and offers it to the group's nodes
    and to the nodes that these are labelled with; every label then jumps to its
    own label.  So trees of labels merge and flatten at once, and a long chain takes
    a number of rounds that grows with the logarithm of its length.  Rounds stop
    when no label changes.  Each round's labels are checkpointed to the shared
    checkpoint folder, so lineage stays short and a lost executor recomputes one
    round only.  Nodes without any group are their own component.
    """
    checkpoint_root(members.sparkSession)
    links = (
        members.where(F.col(node).isNotNull() & F.col(group).isNotNull())
        .select(F.col(node).alias("_node"), F.col(group).alias("_group"))
        .distinct()
        .checkpoint()
    )
    labels = (
        members.where(F.col(node).isNotNull())
        .select(F.col(node).alias("_node"))
        .distinct()
        .withColumn("_label", F.col("_node"))
        .checkpoint()
    )
    changed = not links.isEmpty()
    while changed:
        labelled = links.join(labels, "_node")
        least = labelled.groupBy("_group").agg(F.min("_label").alias("_offer"))
        offers = (
            labelled.join(least, "_group")
            .where(F.col("_offer") < F.col("_label"))
            .select(F.explode(F.array("_node", "_label")).alias("_node"), "_offer")
            .groupBy("_node")
            .agg(F.min("_offer").alias("_offer"))
        )
        hooked = labels.join(offers, "_node", "left").select(
            "_node", F.col("_label").alias("_before"), F.least("_label", "_offer").alias("_label")
        ).checkpoint()
        parents = hooked.select(F.col("_node").alias("_label"), F.col("_label").alias("_parent"))
        jumped = hooked.join(parents, "_label").select("_node", "_before", F.col("_parent").alias("_label")).checkpoint()
        changed = not jumped.where(F.col("_label") != F.col("_before")).isEmpty()
        labels = jumped.select("_node", "_label")
    return labels.select(F.col("_node").alias(node), F.col("_label").alias("component"))
