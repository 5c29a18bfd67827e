"""Link parsing, graph shape and PageRank, including its non-standard corners."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meadow.operators import graph
from meadow.plans import link_jobs as jobs
from meadow.sources.links import parse_links, short_link_lines
from tests.oracle import assert_same_rows, duckdb_rows, physical_plan

CHECKED = [
    ("link_lines_parse", jobs.LINK_LINES_PARSE_SQL),
    ("link_lines_rejects", jobs.LINK_LINES_REJECTS_SQL),
    ("link_adjacency", jobs.LINK_ADJACENCY_SQL),
    ("rank_contributions", jobs.RANK_CONTRIBUTIONS_SQL),
    ("page_in_degrees", jobs.PAGE_IN_DEGREES_SQL),
    ("link_graph_profile", jobs.LINK_GRAPH_PROFILE_SQL),
    ("pagerank_ten_rounds", jobs.PAGERANK_TEN_ROUNDS_SQL),
    ("pagerank_trace", jobs.PAGERANK_TRACE_SQL),
    ("pagerank_resumable", jobs.PAGERANK_TEN_ROUNDS_SQL),
    ("pagerank_round_summary", jobs.PAGERANK_ROUND_SUMMARY_SQL),
    ("pagerank_rank_changes", jobs.PAGERANK_RANK_CHANGES_SQL),
]


@pytest.mark.parametrize("name, sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_duckdb(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_top_ranked_pages(spark, small_dir):
    assert_same_rows(jobs.top_ranked_pages(spark, small_dir), jobs.TOP_RANKED_PAGES_SQL, small_dir, ordered=True)


def test_page_estimate_within_bound(spark, small_dir):
    exact = duckdb_rows(jobs.LINK_GRAPH_PROFILE_SQL, small_dir)[0][2]
    estimate = jobs.distinct_page_estimate(spark, small_dir).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _rounds(spark, scratch_dir, pairs, iterations, chunk=graph.DEFAULT_CHUNK):
    job = graph.PageRank(spark, f"{scratch_dir}/pr", iterations=iterations, chunk=chunk)
    job.run(_edges(spark, pairs))
    trace = job.trace().collect()
    return {t: {r.page: r.rank for r in trace if r.iteration == t} for t in range(iterations + 1)}


def test_chain_vanishes(spark, scratch_dir):
    rounds = _rounds(spark, scratch_dir, [("a", "b"), ("b", "c")], 3)
    assert rounds[1] == {"b": 1.0, "c": 1.0}
    assert rounds[2] == {"c": 1.0}
    assert rounds[3] == {}


def test_rounds_after_the_graph_empties(spark, scratch_dir):
    rounds = _rounds(spark, scratch_dir, [("a", "b"), ("b", "c")], 5)
    assert rounds[3] == rounds[4] == rounds[5] == {}
    final = graph.PageRank(spark, f"{scratch_dir}/pr", iterations=5).final_ranks()
    assert final.count() == 0 and final.columns == ["page", "rank"]


def test_self_loop_and_repeated_edges(spark, scratch_dir):
    rounds = _rounds(spark, scratch_dir, [("a", "a"), ("a", "b"), ("a", "b"), ("b", "a")], 1)
    assert rounds[1] == pytest.approx({"a": 1.425, "b": 0.575})


def plain_pagerank(pairs, iterations, damping=0.85):
    """The recurrence written out in plain Python, for comparison."""
    edges = set(pairs)
    out = {}
    for src, dst in edges:
        out.setdefault(src, []).append(dst)
    ranks = {src: 1.0 for src in out}
    history = [dict(ranks)]
    for _ in range(iterations):
        totals = {}
        for src, rank in ranks.items():
            for dst in out.get(src, []):
                totals[dst] = totals.get(dst, 0.0) + rank / len(out[src])
        ranks = {page: (1 - damping) + damping * total for page, total in totals.items()}
        history.append(dict(ranks))
    return history


def test_matches_plain_python_recurrence(spark, scratch_dir):
    # made-up graph: a cycle, a page only linked to, a page only linking, a self-link
    pairs = [("p", "q"), ("q", "r"), ("r", "p"), ("r", "s"), ("t", "p"), ("q", "q"), ("p", "q")]
    rounds = _rounds(spark, scratch_dir, pairs, 6)
    for t, expected in enumerate(plain_pagerank(pairs, 6)):
        assert rounds[t] == pytest.approx(expected)


def test_salting_does_not_change_ranks(spark, scratch_dir, tmp_path):
    # made-up graph with one hub linking to most pages
    pairs = [("hub", f"p{i}") for i in range(200)] + [(f"p{i}", f"p{(i * 7) % 200}") for i in range(200)]
    pairs += [(f"p{i}", "hub") for i in range(0, 200, 3)]
    plain = _rounds(spark, scratch_dir, pairs, 4)
    salted = _rounds(spark, str(tmp_path), pairs, 4, chunk=7)
    for t in range(5):
        assert salted[t] == pytest.approx(plain[t])


def test_contributions_of_a_hub_meet_by_source_and_salt(spark, scratch_dir):
    # made-up graph with one hub
    pairs = [("hub", f"p{i}") for i in range(50)] + [("p1", "hub"), ("p1", "p2"), ("hub", "p0")]
    found = graph.first_round_contributions(_edges(spark, pairs), f"{scratch_dir}/edges", chunk=7)
    degrees = {"hub": 50, "p1": 2}
    expected = sorted((src, dst, degrees[src], 1 / degrees[src]) for src, dst in set(pairs))
    assert sorted(map(tuple, found.collect())) == expected
    joins = [line for line in physical_plan(found, "simple").splitlines() if "Join [src" in line]
    assert joins and all("salt" in line or "BroadcastHashJoin" in line for line in joins)


def test_resume_after_stop(spark, scratch_dir, tmp_path):
    pairs = [("1", "3"), ("2", "1"), ("3", "1"), ("3", "4"), ("4", "1"), ("4", "2")]
    expected = _rounds(spark, scratch_dir, pairs, 6)[6]
    state = str(tmp_path / "state")
    graph.PageRank(spark, state, iterations=3).run(_edges(spark, pairs))  # a run stopped after round 3
    resumed = graph.PageRank(spark, state, iterations=6)
    assert resumed.last_finished_round() == 3
    final = {r.page: r.rank for r in resumed.run(_edges(spark, pairs)).collect()}
    assert final == pytest.approx(expected)
    assert resumed.last_finished_round() == 6


def test_parse_links(spark):
    # made-up crawl lines with tabs, runs of spaces and extra fields
    lines = spark.createDataFrame(
        [("  HTTPS://a.test/x\t https://b.test/ 12",), ("a b anchor=c",), ("x\tx",)], "line string"
    )
    assert [tuple(r) for r in parse_links(lines).collect()] == [
        ("HTTPS://a.test/x", "https://b.test/"), ("a", "b"), ("x", "x")
    ]
    with pytest.raises(PySparkException, match="fewer than two fields"):
        parse_links(spark.createDataFrame([("lonely",)], "line string")).collect()


def test_round_join_reads_cached_edges_in_place(spark, scratch_dir, small_dir):
    edges = jobs._edges(spark, small_dir)
    job = graph.PageRank(spark, f"{scratch_dir}/plan", iterations=1)
    job.run(edges)
    salted, sources = job.prepare(edges)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        lines = physical_plan(job._step(salted, sources, job.round_table(1)), "simple").splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        salted.unpersist()
        sources.unpersist()
    scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan [src" in line and "salt" in line)
    above = [line for line in lines[max(0, scan - 3) : scan]]
    assert not any("Exchange" in line or "Sort [" in line for line in above), "\n".join(lines)


def test_rejects_list_every_short_line(spark, scratch_dir):
    # made-up link lines, several deliberately malformed
    rows = [
        ("f", 1, "a b"), ("f", 2, "lonely"), ("f", 3, ""), ("f", 4, " \t "),
        ("f", 5, None), ("f", 6, "\tx\t"), ("f", 7, "a\tb c"), ("g", 1, "b a"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted((tuple(r) for r in short_link_lines(lines, keep=("file_name", "line_no")).collect()), key=lambda r: r[:2])
    assert got == [("f", 2, "lonely", 1), ("f", 3, "", 0), ("f", 4, " \t ", 0), ("f", 5, None, 0), ("f", 6, "\tx\t", 1)]
    path = f"{scratch_dir}/link_lines"
    lines.write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW link_lines AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert sorted(con.execute(jobs.LINK_LINES_REJECTS_SQL).fetchall(), key=lambda r: r[:2]) == got
    accepted = lines.where("line_no in (1, 7)")
    assert parse_links(accepted).count() == 3
