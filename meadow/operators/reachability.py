"""Which pages lead to which by following links: click depth and groups that reach each other.

Both walk the graph in rounds. Each round's findings are written under a folder, which
cuts their lineage and lets the next round's joins see how small they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meadow.operators.graph import DEFAULT_CHUNK, distinct_edges, every_salt, salted_edges, salted_sources


def pages_of(edges: DataFrame) -> DataFrame:
    """Every distinct page on either side of an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("page")).distinct()


def click_depths(edges: DataFrame, start: str, folder: str) -> DataFrame:
    """``page`` and ``clicks``, the fewest links to follow from ``start`` to it.

    ``start`` itself has 0; pages that no path leads to have null, all of them if ``start``
    occurs in no edge. The search goes on until a round finds no new page, however deep.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = stored(distinct_edges(edges).where("src <> dst"), "links")
    pages = stored(pages_of(edges), "pages")
    clicks = 0
    newest = stored(pages.where(F.col("page") == start).withColumn("clicks", F.lit(0)), "clicks-0")
    while not newest.isEmpty():
        clicks += 1
        reached = spark.read.schema(newest.schema).parquet(*[f"{folder}/clicks-{i}" for i in range(clicks)])
        found = (
            links.join(newest.select(F.col("page").alias("src")), "src", "left_semi")
            .select(F.col("dst").alias("page"))
            .distinct()
            .join(reached, "page", "left_anti")
        )
        newest = stored(found.withColumn("clicks", F.lit(clicks)), f"clicks-{clicks}")
    reached = spark.read.schema(newest.schema).parquet(*[f"{folder}/clicks-{i}" for i in range(clicks + 1)])
    return pages.join(reached, "page", "left")


class _Links:
    """Distinct links that stay where they are while values of their pages travel along them.

    They are kept by the page they start from; those of a page with very many are dealt
    over several parts.
    """

    def __init__(self, links: DataFrame, stored: Callable[[DataFrame], DataFrame]):
        sources = stored(salted_sources(links, DEFAULT_CHUNK))
        self.split = stored(sources.where("salts > 1").select(F.col("src").alias("page"), "salts"))
        self.kept = salted_edges(links, sources).repartition("src", "salt").sortWithinPartitions("src", "salt")
        self.kept = self.kept.persist(StorageLevel.MEMORY_AND_DISK)
        self.kept.count()  # build the cache now, so that every join's plan sees its partitioning

    def carry(self, values: DataFrame) -> DataFrame:
        """The values of each ``page`` at every page that it links to."""
        salted = values.join(self.split, "page", "left").withColumn("salts", F.coalesce("salts", F.lit(1)))
        sent = salted.withColumn("salt", every_salt("salts")).drop("salts").withColumnRenamed("page", "src")
        return self.kept.join(sent, ["src", "salt"]).drop("src", "salt").withColumnRenamed("dst", "page")


def mutual_groups(edges: DataFrame, folder: str) -> DataFrame:
    """Pages that can all reach one another: ``page``, ``group_page`` and ``group_size``.

    ``group_page`` is the smallest page of the group. A page without such a partner is a
    group of its own.

    Pages that nothing leads to, or that lead nowhere, are alone and are taken away first, over
    and over. Then every page takes the least page that leads to it as its root. A group
    lies within one root's pages, and the root's own group are those of them that lead back to
    it. These groups are taken away, and what is left starts anew.

    Pages go by numbers, and links never move after they have been dealt out once. A round only
    moves what pages with news tell their neighbours, and one row for each page.
    """
    spark = edges.sparkSession
    step = 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        df.write.parquet(f"{folder}/{step}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{step}")

    seed = 0
    pages = stored(pages_of(edges).select("page", F.xxhash64(F.lit(seed), "page").alias("number")))
    while not pages.groupBy("number").count().where("count > 1").isEmpty():
        seed += 1
        pages = stored(pages.select("page", F.xxhash64(F.lit(seed), "page").alias("number")))
    numbers = [F.xxhash64(F.lit(seed), side).alias(side) for side in ("src", "dst")]
    links = stored(distinct_edges(edges.where("src <> dst").select(*numbers)))
    onward = _Links(links, stored)
    back = _Links(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), stored)
    try:
        groups = _numbered_groups(links, onward, back, stored)
    finally:
        onward.kept.unpersist()
        back.kept.unpersist()
    named = pages.join(groups.withColumnRenamed("page", "number"), "number", "left")
    sizes = stored(named.where("root is not null").groupBy("root").agg(F.min("page").alias("group_page"), F.count("*").alias("group_size")))
    # A page that is alone looks for its own number, so that such pages don't all meet in one task.
    return (
        named.withColumn("root", F.coalesce("root", "number"))
        .join(sizes, "root", "left")
        .select("page", F.coalesce("group_page", "page").alias("group_page"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    )


def _numbered_groups(links: DataFrame, onward: _Links, back: _Links, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``page`` and ``root`` of all pages in groups of two or more."""

    def counted(ends: DataFrame) -> DataFrame:
        return stored(ends.groupBy("page").agg(F.sum("ins").alias("ins"), F.sum("outs").alias("outs"), F.max("here").alias("here")).where("here"))

    def ends(pages: DataFrame, ins: int, outs: int, here: bool | None = None) -> DataFrame:
        return pages.select("page", F.lit(ins).cast("long").alias("ins"), F.lit(outs).cast("long").alias("outs"), F.lit(here).cast("boolean").alias("here"))

    def without(left: DataFrame, gone: DataFrame) -> DataFrame:
        """The pages left, with their links from and to one another counted."""
        gone = gone.select("page")
        return counted(left.union(ends(onward.carry(gone), -1, 0)).union(ends(back.carry(gone), 0, -1)))

    sources, targets = links.select(F.col("src").alias("page")), links.select(F.col("dst").alias("page"))
    left = counted(ends(sources, 0, 1, True).union(ends(targets, 1, 0, True)))
    groups = left.select("page", F.col("page").alias("root")).limit(0)
    while True:
        while not (alone := left.where("ins = 0 or outs = 0")).isEmpty():
            left = without(left.where("ins > 0 and outs > 0"), alone)
        if left.isEmpty():
            return groups
        # Onward: the least page that leads to each page.
        roots = stored(left.select("page", F.col("page").alias("root"), F.lit(True).alias("moved")))
        while not (moved := roots.where("moved")).isEmpty():
            told = onward.carry(moved.select("page", "root"))
            own = roots.select("page", "root", F.col("root").alias("own"))
            nearest = own.unionByName(told, allowMissingColumns=True).groupBy("page").agg(F.min("root").alias("root"), F.max("own").alias("own"))
            roots = stored(nearest.where("own is not null").select("page", "root", (F.col("root") < F.col("own")).alias("moved")))
        # Back: the pages of each root that lead to it. No page links to one with a greater root, so
        # the greatest root that a page hears of is its own, or none of them is.
        members = stored(roots.where("page = root").select("page", "root"))
        others, newest = stored(roots.where("page <> root").select("page", "root")), members
        while not newest.isEmpty():
            told = back.carry(newest).withColumnRenamed("root", "heard")
            heard = others.unionByName(told, allowMissingColumns=True).groupBy("page").agg(F.max("root").alias("root"), F.max("heard").alias("heard"))
            heard = stored(heard.where("root is not null").select("page", "root", F.coalesce(F.col("heard") == F.col("root"), F.lit(False)).alias("found")))
            newest, others = heard.where("found").select("page", "root"), heard.where("not found").select("page", "root")
            members = members.union(newest)
        groups = groups.union(members)
        if others.isEmpty():
            return groups
        left = without(left.join(others.select("page"), "page", "left_semi"), members)
