"""Comparing the members of groups of any size in lists of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusflow.llm.tables import stored


def member_lists(members: DataFrame, group: list[str], member: Column, size: Column, most: int) -> DataFrame:
    """``(<group>, members)``: lists in which any two members of a group meet at least once.

    ``size`` is what a member takes up, and a list takes up about ``most``.  A
    group within that is one list.  A larger one is dealt into blocks by hash,
    and each of its lists holds two blocks, so no task needs a whole large
    group.  Groups with one member are left out.
    """
    members = members.select(*group, member.alias("member"), size.alias("size"))
    totals = members.groupBy(*group).agg(F.sum("size").alias("total"), F.count("*").alias("n")).where((F.col("total") > most) & (F.col("n") > 2))
    # Few groups are large, so that Spark sees a small table here and broadcasts it.
    large = stored(totals.select(*group, F.least("n", F.ceil(2 * F.col("total") / most)).cast("int").alias("blocks")), "large_groups")
    block = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    dealt = (
        members.join(large, group, "left")
        .withColumn("block", F.coalesce(block, F.lit(0)))
        .withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(0)))))
    )
    lists = dealt.groupBy(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return lists.agg(F.collect_list("member").alias("members")).where(F.size("members") > 1).select(*group, "members")
