"""Connected components of groups that share members, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsframe.sources.scratch import materialize


def components(memberships: DataFrame) -> DataFrame:
    """``node, component`` for rows ``group, node``: nodes of one group belong together.

    A component's name is its smallest node. Each round gives every node the
    smallest name among the nodes of its groups, then follows that name's own
    name, so long chains shrink by halves. All steps are aggregations and
    joins; a group of any size is summarised before it is shuffled.
    """
    labels = materialize(memberships.groupBy("node").agg(F.min("node").alias("component")), "labels")
    while True:
        of_group = memberships.join(labels, "node").groupBy("group").agg(F.min("component").alias("component"))
        lower = memberships.join(of_group, "group").groupBy("node").agg(F.min("component").alias("near"))
        names = lower.select(F.col("node").alias("near"), F.col("near").alias("far"))
        new = materialize(
            labels.join(lower, "node").join(names, "near", "left")
            .select("node", F.least("near", F.coalesce("far", "near")).alias("component"),
                    (F.col("component") != F.least("near", F.coalesce("far", "near"))).alias("changed")), "labels")
        if new.where("changed").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
