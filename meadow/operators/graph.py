"""Link-graph operators and PageRank.

PageRank here keeps the recurrence of the project's original job exactly:

* round 0 gives rank 1.0 to every page with an outgoing edge;
* round t+1 gives each page v that receives at least one contribution
  ``(1 - damping) + damping * sum(rank_t(u) / outdeg(u))`` over distinct edges
  u -> v whose u is ranked in round t;
* a page that receives nothing has no row in the next round, so it passes
  nothing on later; ranks are never normalised and mass at pages without
  outgoing edges is lost; there is no convergence test.

Execution plan. Distinct edges are persisted once, hash-partitioned on
``(src, salt)``. A source's edges are spread over ``ceil(outdeg / chunk)``
salts chosen by a hash of the destination, so a page linking to a large share
of the graph is split across many tasks instead of one. Each round joins the
edges with the rank shares of their sources, replicated to each salt of that
source only, so only the (smaller) share table is shuffled to match the
edges' partitioning; contributions are summed per destination with map-side
partial aggregation, which absorbs heavily linked pages. The out-degrees and
salt counts that the next round needs go through the same aggregation, so a
round is one shuffle of shares and one of partial sums, and no join ever
brings all links of a page into one task. Every round's ranks are written to a
state folder and read back, which cuts the lineage and lets a stopped run
resume from its last finished round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000
# Most sources with several salts that are broadcast to their edges; page names are short.
BROADCAST_SOURCES = 200_000
_RANKS = "page string, rank double"
# A round's table: ranks plus each ranked page's out-degree and salt count
# (null for a page without outgoing edges, which passes nothing on).
_ROUND = f"{_RANKS}, out_degree bigint, salts int"


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Edges with repeats removed; self-links stay."""
    return edges.select("src", "dst").distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Distinct destinations per source page: ``src, out_degree``."""
    return distinct_edges(edges).groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Distinct sources linking to each page: ``page, in_degree``."""
    return (
        distinct_edges(edges)
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Per source page: its distinct destinations sorted by code point and their number.

    Edges are deduplicated first (a shuffle on the whole edge, which spreads
    evenly), so the per-source collection only gathers distinct values. The
    array is the result row itself, so it must fit one row in memory.
    """
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("destinations"))
        .select("src", "destinations", F.size("destinations").alias("out_degree"))
    )


def salted_sources(unique: DataFrame, chunk: int) -> DataFrame:
    """Per source of distinct edges: ``src, out_degree, salts``, one salt for each ``chunk`` edges begun."""
    return (
        unique.groupBy("src")
        .agg(F.count(F.lit(1)).alias("out_degree"))
        .withColumn("salts", F.ceil(F.col("out_degree") / F.lit(chunk)).cast("int"))
    )


def salted_edges(unique: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct edges with the ``salt`` that spreads each source's edges over its salts.

    Only sources with several salts are looked up, by a broadcast while they are
    few. Beyond that they are joined by a shuffle.
    """
    split = sources.where("salts > 1").select("src", "salts")
    if split.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        split = F.broadcast(split)
    salts = F.coalesce("salts", F.lit(1))
    return unique.join(split, "src", "left").select(
        "src", F.pmod(F.xxhash64("dst"), salts).cast("int").alias("salt"), "dst"
    )


def every_salt(salts: str) -> Column:
    """One row for each salt of a source."""
    return F.explode(F.sequence(F.lit(0), F.col(salts) - 1))


def first_round_contributions(edges: DataFrame, folder: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each distinct edge with its source's out-degree and share ``1.0 / out_degree``.

    The distinct edges are needed several times, so they are written to ``folder`` once.
    """
    distinct_edges(edges).write.parquet(folder)
    unique = edges.sparkSession.read.parquet(folder)
    sources = salted_sources(unique, chunk)
    degrees = sources.select("src", every_salt("salts").alias("salt"), F.col("out_degree").cast("int").alias("out_degree"))
    return salted_edges(unique, sources).join(degrees, ["src", "salt"]).select(
        "src", "dst", "out_degree", (F.lit(1.0) / F.col("out_degree")).alias("contribution")
    )


def graph_profile(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Lines, distinct edges, pages, self-links, and linking, dangling and unlinked pages."""
    unique = distinct_edges(edges)
    ends = unique.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("page"), F.lit(1).alias("links_out"), F.lit(0).alias("linked_to")),
                F.struct(F.col("dst").alias("page"), F.lit(0).alias("links_out"), F.lit(1).alias("linked_to")),
            )
        ).alias("end")
    ).select("end.*")
    pages = ends.groupBy("page").agg(F.max("links_out").alias("out"), F.max("linked_to").alias("inn"))
    zero = F.lit(0).cast("bigint")
    counts = ("lines", "distinct_edges", "pages", "self_links", "linking_pages", "dangling_pages", "unlinked_pages")

    def part(**values):
        return [values.get(name, zero).cast("bigint").alias(name) for name in counts]

    # Three one-row aggregates, stacked and summed into a single row.
    page_counts = pages.agg(
        *part(
            pages=F.count(F.lit(1)),
            linking_pages=F.coalesce(F.sum("out"), zero),
            dangling_pages=F.coalesce(F.sum(F.when(F.col("out") == 0, 1).otherwise(0)), zero),
            unlinked_pages=F.coalesce(F.sum(F.when(F.col("inn") == 0, 1).otherwise(0)), zero),
        )
    )
    edge_counts = unique.agg(
        *part(
            distinct_edges=F.count(F.lit(1)),
            self_links=F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)), zero),
        )
    )
    line_count = lines.agg(*part(lines=F.count(F.lit(1))))
    stacked = line_count.unionByName(edge_counts).unionByName(page_counts)
    return stacked.agg(*[F.sum(name).cast("bigint").alias(name) for name in counts])


def distinct_page_estimate(edges: DataFrame) -> DataFrame:
    """Sketched estimate of the number of distinct page names, within about one percent."""
    names = edges.select(F.explode(F.array("src", "dst")).alias("page"))
    return names.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("page"), 14)).cast("double").alias("pages_estimate"))


class PageRank:
    """A PageRank run whose rounds live in ``state_dir``.

    ``state_dir/ranks/iteration=<t>`` holds the ranks after round t (with
    each page's out-degree and salt count for the next round). When
    ``resumable``, ``state_dir/progress`` also records each finished round,
    written only after the round's ranks are committed, and running again with
    the same ``state_dir`` resumes after the last recorded round. Runs with another
    damping or chunk have a state of their own. A run in a
    fresh folder that will never be resumed can skip the record.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        iterations: int = 10,
        damping: float = 0.85,
        chunk: int = DEFAULT_CHUNK,
        resumable: bool = True,
    ):
        self.spark = spark
        self.state_dir = f"{state_dir.rstrip('/')}/damping={damping}/chunk={chunk}"
        self.iterations = iterations
        self.damping = damping
        self.chunk = chunk
        self.resumable = resumable

    def _round_path(self, t: int) -> str:
        return f"{self.state_dir}/ranks/iteration={t}"

    def last_finished_round(self) -> int | None:
        if not self.resumable:
            return None
        try:
            row = self.spark.read.parquet(f"{self.state_dir}/progress").agg(F.max("iteration")).first()
        except AnalysisException:
            return None
        return None if row[0] is None else int(row[0])

    def _commit_round(self, t: int, ranks: DataFrame) -> DataFrame:
        ranks.select("page", "rank", "out_degree", "salts").write.mode("overwrite").parquet(self._round_path(t))
        if self.resumable:
            self.spark.createDataFrame([(t,)], "iteration int").write.mode("append").parquet(
                f"{self.state_dir}/progress"
            )
        return self.round_table(t)

    def round_table(self, t: int) -> DataFrame:
        """Round ``t``'s table: ranks with each page's out-degree and salt count."""
        return self.spark.read.schema(_ROUND).parquet(self._round_path(t))

    def run(self, edges: DataFrame) -> DataFrame:
        """Run (or finish) all rounds over ``edges`` (``src``, ``dst``); return the final ranks."""
        last = self.last_finished_round()
        if last is not None and last >= self.iterations:
            return self.final_ranks()
        salted, sources = self.prepare(edges)
        try:
            if last is None:
                start = sources.select(F.col("src").alias("page"), F.lit(1.0).alias("rank"), "out_degree", "salts")
                ranks = self._commit_round(0, start)
                last = 0
            else:
                ranks = self.round_table(last)
            for t in range(last + 1, self.iterations + 1):
                ranks = self._commit_round(t, self._step(salted, sources, ranks))
        finally:
            salted.unpersist()
            sources.unpersist()
        return self.final_ranks()

    def prepare(self, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Persist the salted distinct edges and the per-source table.

        Edges are hash-partitioned on ``(src, salt)`` and sorted within each
        partition before caching, so every round's join reads them in place,
        with no shuffle and no sort; only the share table moves. Lost cache
        blocks are rebuilt from the short lineage (scan, parse, distinct, salts).
        """
        unique = distinct_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
        sources = salted_sources(unique, self.chunk).persist(StorageLevel.MEMORY_AND_DISK)
        salted = (
            salted_edges(unique, sources).repartition("src", "salt").sortWithinPartitions("src", "salt")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        salted.count()  # build the cache now, so every round's plan sees its partitioning
        unique.unpersist()
        return salted, sources

    def _step(self, salted: DataFrame, sources: DataFrame, ranks: DataFrame) -> DataFrame:
        shares = ranks.where(F.col("salts").isNotNull()).select(
            F.col("page").alias("src"),
            every_salt("salts").alias("salt"),
            (F.col("rank") / F.col("out_degree")).alias("share"),
        )
        # Sources join the sums as rows without a share; pages with nothing else received nothing.
        own = sources.select(F.col("src").alias("dst"), F.lit(None).cast("double").alias("share"), "out_degree", "salts")
        contributions = (
            salted.join(shares, ["src", "salt"])
            .select("dst", "share")
            .unionByName(own, allowMissingColumns=True)
            .groupBy("dst")
            .agg(F.sum("share").alias("total"), F.max("out_degree").alias("out_degree"), F.max("salts").alias("salts"))
            .where("total is not null")
        )
        return contributions.select(
            F.col("dst").alias("page"),
            (F.lit(1.0 - self.damping) + F.lit(self.damping) * F.col("total")).alias("rank"),
            "out_degree",
            "salts",
        )

    def final_ranks(self) -> DataFrame:
        return self.spark.read.schema(_RANKS).parquet(self._round_path(self.iterations))

    def trace(self) -> DataFrame:
        """Ranks of every finished round: ``iteration, page, rank``."""
        rounds = self.spark.read.schema(f"{_RANKS}, iteration int").parquet(f"{self.state_dir}/ranks")
        return rounds.where(F.col("iteration") <= self.iterations).select(
            F.col("iteration").cast("int").alias("iteration"), "page", "rank"
        )


def round_summary(trace: DataFrame) -> DataFrame:
    """Pages ranked and total rank in each round of a PageRank trace.

    Ranks are never normalised and pages without outgoing edges pass nothing
    on, so the total shows how much rank the graph loses round by round.
    """
    return trace.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total_rank")
    )


def rank_changes(trace: DataFrame) -> DataFrame:
    """How far ranks move in each round of a PageRank trace.

    For each round t, over the pages ranked in both t - 1 and t: their
    number, the largest and the summed absolute change of rank. Each page's
    rounds are ordered by a window partitioned by page, at most one row per
    round, so no window partition grows with the graph.
    """
    by_page = Window.partitionBy("page").orderBy("iteration")
    paired = trace.select(
        "iteration",
        "rank",
        F.lag("iteration").over(by_page).alias("previous_iteration"),
        F.lag("rank").over(by_page).alias("previous_rank"),
    )
    change = F.abs(F.col("rank") - F.col("previous_rank"))
    return (
        paired.where(F.col("previous_iteration") == F.col("iteration") - 1)
        .groupBy("iteration")
        .agg(
            F.count(F.lit(1)).alias("compared_pages"),
            F.max(change).alias("max_change"),
            F.sum(change).alias("total_change"),
        )
    )


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    state_dir: str,
    iterations: int = 10,
    damping: float = 0.85,
    chunk: int = DEFAULT_CHUNK,
    resumable: bool = True,
) -> DataFrame:
    """Final ranks after ``iterations`` rounds; see :class:`PageRank`."""
    return PageRank(spark, state_dir, iterations, damping, chunk, resumable).run(edges)
