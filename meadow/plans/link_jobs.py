"""Link-graph jobs over ``link_lines`` (one crawled edge per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadow.operators import graph, item_sets, reachability
from meadow.session import input_folder, input_version, job_folder
from meadow.sources.links import parse_links, short_link_lines
from meadow.tables import read_table, table_path

# The portal's home page, where visitors start.
HOME_PAGE = "https://portal.example.org/"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_lines")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_links(_lines(spark, data_dir).select("line"))


def link_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and destination page of every link line, repeated edges kept."""
    return parse_links(_lines(spark, data_dir), keep=("file_name", "line_no"))


def link_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link lines with fewer than two fields, with their file, line number and field count.

    The graph jobs stop at the first such line; this lists all of them in one
    pass, so a crawl can be checked (an empty result) before ranking.
    """
    return short_link_lines(_lines(spark, data_dir), keep=("file_name", "line_no"))


def link_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct destinations and out-degree of every linking page."""
    return graph.adjacency(_edges(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first PageRank round's contribution along every distinct edge."""
    return graph.first_round_contributions(_edges(spark, data_dir), job_folder(spark, "rank_contributions"))


def page_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct pages linking to each page."""
    return graph.in_degrees(_edges(spark, data_dir))


def link_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and shape of the link graph in one row."""
    lines = _lines(spark, data_dir)
    return graph.graph_profile(lines.select("line_no"), parse_links(lines.select("line")))


def page_click_depth(spark: SparkSession, data_dir: str, start: str = HOME_PAGE) -> DataFrame:
    """Fewest links to follow from the home page to each page; null where no path leads."""
    return reachability.click_depths(_edges(spark, data_dir), start, job_folder(spark, "page_click_depth"))


def mutually_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of pages that each page can reach and be reached from, and the group's size."""
    return reachability.mutual_groups(_edges(spark, data_dir), job_folder(spark, "mutually_linked_pages"))


def pages_linked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of pages that at least 10 pages, and 0.5 % of all linking pages, link to together."""
    found = item_sets.frequent_sets(
        _edges(spark, data_dir), "src", "dst", least=10, share=0.005, folder=job_folder(spark, "pages_linked_together")
    )
    return found.withColumnsRenamed({"items": "pages", "owners": "linking_pages"})


def distinct_page_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct pages."""
    return graph.distinct_page_estimate(_edges(spark, data_dir))


def _run(spark: SparkSession, data_dir: str) -> graph.PageRank:
    job = graph.PageRank(spark, job_folder(spark, "pagerank"), resumable=False)
    job.run(_edges(spark, data_dir))
    return job


def pagerank_ten_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten damped PageRank rounds; the final ranks table of every page still ranked."""
    job = _run(spark, data_dir)
    out = f"{job.state_dir}/final"
    job.final_ranks().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pagerank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of every page at the start and after each of the ten rounds."""
    return _run(spark, data_dir).trace()


def pagerank_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-round PageRank under a run id fixed by the input path.

    Starting the job again for the same input resumes from the last finished
    round recorded in the shared folder instead of starting over.
    """
    path = table_path(data_dir, "link_lines")
    job = graph.PageRank(spark, input_folder(spark, "pagerank_resumable", path, input_version(spark, path)))
    job.run(_edges(spark, data_dir))
    out = f"{job.state_dir}/final"
    job.final_ranks().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pagerank_round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ranked and total rank after each of the ten rounds (round 0 included)."""
    return graph.round_summary(_run(spark, data_dir).trace())


def pagerank_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages compared, largest and total absolute rank change in each of the ten rounds."""
    return graph.rank_changes(_run(spark, data_dir).trace())


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest-ranked pages after ten rounds, with their position."""
    ranks = _run(spark, data_dir).final_ranks()
    top = ranks.orderBy(F.desc("rank"), F.asc("page")).limit(20)
    order = Window.orderBy(F.desc("rank"), F.asc("page"))
    return top.select(F.row_number().over(order).alias("position"), "page", "rank")


_EDGE_FIELDS = "regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+')"
_PARSED = f"SELECT file_name, line_no, f[1] AS src, f[2] AS dst FROM (SELECT file_name, line_no, {_EDGE_FIELDS} AS f FROM link_lines)"
_EDGES = f"SELECT DISTINCT src, dst FROM ({_PARSED})"


def _pagerank_rounds_sql(iterations: int = 10, damping: float = 0.85) -> str:
    rounds = [
        f"e AS ({_EDGES})",
        "d AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src)",
        "r0 AS (SELECT src AS page, CAST(1.0 AS DOUBLE) AS rank FROM d)",
    ]
    for t in range(1, iterations + 1):
        rounds.append(
            f"r{t} AS (SELECT e.dst AS page, {1 - damping!r} + {damping!r} * sum(r.rank / d.outdeg) AS rank "
            f"FROM e JOIN r{t - 1} r ON e.src = r.page JOIN d ON d.src = e.src GROUP BY e.dst)"
        )
    return "WITH " + ", ".join(rounds)


# DuckDB statements stating what the link jobs return, over a view named link_lines.
LINK_LINES_PARSE_SQL = _PARSED

_TRIMMED = "regexp_replace(line, '^\\s+|\\s+$', '', 'g')"
LINK_LINES_REJECTS_SQL = f"""
SELECT file_name, line_no, line, fields FROM (
  SELECT file_name, line_no, line,
         CAST(CASE WHEN coalesce({_TRIMMED}, '') = '' THEN 0 ELSE len(regexp_split_to_array({_TRIMMED}, '\\s+')) END AS INTEGER) AS fields
  FROM link_lines)
WHERE fields < 2
"""

LINK_ADJACENCY_SQL = f"""
SELECT src, list_sort(list(dst)) AS destinations, CAST(count(*) AS INTEGER) AS out_degree
FROM ({_EDGES}) GROUP BY src
"""

RANK_CONTRIBUTIONS_SQL = f"""
SELECT src, dst, CAST(count(*) OVER (PARTITION BY src) AS INTEGER) AS out_degree,
       1.0 / count(*) OVER (PARTITION BY src) AS contribution
FROM ({_EDGES})
"""

PAGE_IN_DEGREES_SQL = f"SELECT dst AS page, CAST(count(*) AS BIGINT) AS in_degree FROM ({_EDGES}) GROUP BY dst"

LINK_GRAPH_PROFILE_SQL = f"""
WITH e AS ({_EDGES}),
p AS (SELECT page, max(o) AS o, max(i) AS i FROM (SELECT src AS page, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e) GROUP BY page)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM link_lines) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM e) AS distinct_edges,
       (SELECT CAST(count(*) AS BIGINT) FROM p) AS pages,
       (SELECT CAST(count(*) AS BIGINT) FROM e WHERE src = dst) AS self_links,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE o = 1) AS linking_pages,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE o = 0) AS dangling_pages,
       (SELECT CAST(count(*) AS BIGINT) FROM p WHERE i = 0) AS unlinked_pages
"""

PAGERANK_TEN_ROUNDS_SQL = _pagerank_rounds_sql() + " SELECT page, rank FROM r10"

PAGERANK_TRACE_SQL = (
    _pagerank_rounds_sql()
    + " "
    + " UNION ALL ".join(f"SELECT CAST({t} AS INTEGER) AS iteration, page, rank FROM r{t}" for t in range(11))
)

TOP_RANKED_PAGES_SQL = (
    _pagerank_rounds_sql()
    + " SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position, page, rank"
    + " FROM r10 ORDER BY rank DESC, page LIMIT 20"
)

PAGERANK_ROUND_SUMMARY_SQL = (
    _pagerank_rounds_sql()
    + " SELECT iteration, CAST(count(*) AS BIGINT) AS pages, sum(rank) AS total_rank FROM ("
    + " UNION ALL ".join(f"SELECT CAST({t} AS INTEGER) AS iteration, page, rank FROM r{t}" for t in range(11))
    + ") GROUP BY iteration"
)

PAGERANK_RANK_CHANGES_SQL = f"""
SELECT iteration, CAST(count(*) AS BIGINT) AS compared_pages,
       max(abs(rank - previous_rank)) AS max_change, sum(abs(rank - previous_rank)) AS total_change
FROM (SELECT iteration, rank,
             lag(iteration) OVER (PARTITION BY page ORDER BY iteration) AS previous_iteration,
             lag(rank) OVER (PARTITION BY page ORDER BY iteration) AS previous_rank
      FROM ({PAGERANK_TRACE_SQL}) trace)
WHERE previous_iteration = iteration - 1
GROUP BY iteration
"""
