"""Groups of names that are linked directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayfunnel.session import fresh_dir
from stayfunnel.tables import write_table


def shared_groups(rows: DataFrame, group: str, member: str) -> DataFrame:
    """The distinct members of the groups that have several; a group of one links nothing."""
    rows = rows.select(group, member).distinct()
    several = rows.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1).select(group)
    return rows.join(several, group, "left_semi")


def star_links(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Link every member of a group to the group's smallest one: (node, other), node > other."""
    rows = shared_groups(rows, group, member).withColumnRenamed(member, "node")
    smallest = rows.groupBy(group).agg(F.min("node").alias("other"))
    return rows.join(smallest, group).where(F.col("node") > F.col("other")).select("node", "other")


def _relink(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    ``larger_only`` moves the neighbours above the node, else the node and the
    neighbours below it. Neither step joins or splits groups.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        around = links
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    joined = around.join(smallest, "node").withColumn("least", F.least("node", "least"))
    if larger_only:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "least")
    else:
        moved = (joined.select(F.col("other").alias("node"), "least")
                 .unionByName(smallest.select("node", "least")))
    return moved.where(F.col("node") > F.col("least")).select("node", F.col("least").alias("other")).distinct()


def group_leaders(links: DataFrame) -> DataFrame:
    """(node, leader): the smallest name of each linked node's group; leaders themselves are left out.

    Alternates two relinking steps until every node points straight at its
    leader, which takes a number of rounds that grows with the logarithm of
    the longest chain. Each round is a stored table, and only its row count and
    checksum reach the driver.
    """
    folder = fresh_dir(links.sparkSession, "groups")
    links = write_table(links.distinct(), f"{folder}/links-0")
    turn, before = 0, None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("leader"))
        turn, before = turn + 1, state
        links = write_table(_relink(_relink(links, True), False), f"{folder}/links-{turn}")
