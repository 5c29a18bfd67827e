"""Click depth, mutual links and linked sets against plain searches over small made-up graphs."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

from meadow.operators.item_sets import frequent_sets
from meadow.operators.reachability import click_depths, mutual_groups

EDGES = "src string, dst string"


def reached_from(start: str, edges: set[tuple[str, str]]) -> dict[str, int]:
    links = defaultdict(set)
    for src, dst in edges:
        links[src].add(dst)
    clicks, frontier = {start: 0}, [start]
    while frontier:
        frontier = [dst for src in frontier for dst in links[src] if clicks.setdefault(dst, clicks[src] + 1) == clicks[src] + 1]
        frontier = list(dict.fromkeys(f for f in frontier if clicks[f] == max(clicks.values())))
    return clicks


def test_depth_of_a_long_chain_with_shortcuts_and_unreachable_pages(spark, scratch_dir):
    edges = {(f"p{i}", f"p{i + 1}") for i in range(52)} | {("p0", "p9"), ("p3", "p3"), ("p20", "p1"), ("island", "p4"), ("a", "b")}
    rows = [*edges, ("p0", "p1"), ("p0", "P1")]
    found = click_depths(spark.createDataFrame(rows, EDGES), "p0", f"{scratch_dir}/chain").collect()
    expected = reached_from("p0", {*edges, ("p0", "P1")})
    assert len(found) == len({page for edge in rows for page in edge})
    assert {r.page: r.clicks for r in found if r.clicks is not None} == expected
    assert {r.page for r in found if r.clicks is None} == {"island", "a", "b"}


def test_depth_without_the_start_page(spark, scratch_dir):
    edges = spark.createDataFrame([("a", "b")], EDGES)
    assert {tuple(r) for r in click_depths(edges, "home", f"{scratch_dir}/none").collect()} == {("a", None), ("b", None)}
    assert click_depths(edges.limit(0), "home", f"{scratch_dir}/empty").count() == 0


def test_mutual_groups_equal_pairwise_reachability(spark, scratch_dir):
    chooser, edges = random.Random(4), {("x", "x"), ("y", "x"), ("x", "Y")}
    for part in range(12):
        pages = [f"{part:02}-{chooser.randint(0, 99):02}-{i}" for i in range(chooser.randint(2, 9))]
        edges |= {(chooser.choice(pages), chooser.choice(pages)) for _ in range(len(pages) + chooser.randint(0, 4))}
    reached = {page: set(reached_from(page, edges)) for edge in edges for page in edge}
    groups = {page: {other for other in reach if page in reached[other]} for page, reach in reached.items()}
    expected = {(page, min(group), len(group)) for page, group in groups.items()}
    assert any(size > 2 for _, _, size in expected)
    rows = spark.createDataFrame([*edges, *list(edges)[:5]], EDGES)
    assert {tuple(r) for r in mutual_groups(rows, f"{scratch_dir}/mutual").collect()} == expected


def test_rounds_of_mutual_groups_write_each_page_name_once(spark, scratch_dir):
    # Names that don't compress, so that files show how often they were written.
    names = [f"p{random.Random(i).getrandbits(8000):x}" for i in range(500)]
    edges = [(names[i], names[(i * 7 + step) % 500]) for i in range(500) for step in (1, 2)] + [(names[0], "end"), ("end", "last")]
    groups = mutual_groups(spark.createDataFrame(edges, EDGES), f"{scratch_dir}/names").collect()
    assert {r.group_size for r in groups if r.page not in ("end", "last")} == {500}
    written = sum(f.stat().st_size for f in Path(f"{scratch_dir}/names").rglob("*.parquet"))
    assert written < 2 * sum(map(len, names))


def test_mutual_groups_with_the_links_of_a_page_in_several_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("meadow.operators.reachability.DEFAULT_CHUNK", 3)
    edges = [("hub", f"p{i}") for i in range(20)] + [(f"p{i}", "hub") for i in range(0, 20, 2)] + [("a", "b"), ("b", "a"), ("b", "hub")]
    groups = {tuple(r) for r in mutual_groups(spark.createDataFrame(edges, EDGES), f"{scratch_dir}/hub").collect()}
    together = {(p, "hub", 11) for p in ("hub", *[f"p{i}" for i in range(0, 20, 2)])}
    assert groups == together | {("a", "a", 2), ("b", "a", 2)} | {(f"p{i}", f"p{i}", 1) for i in range(1, 20, 2)}


def test_frequent_sets_equal_a_count_of_all_sets(spark, scratch_dir):
    chooser = random.Random(5)
    baskets = {f"o{i}": {f"i{int(chooser.random() ** 2 * 9)}" for _ in range(chooser.randint(1, 7))} for i in range(200)}
    counts = defaultdict(int)
    for items in baskets.values():
        for size in range(2, len(items) + 1):
            for chosen in combinations(sorted(items), size):
                counts[chosen] += 1
    pairs = [(owner, item) for owner, items in baskets.items() for item in items]
    rows = spark.createDataFrame(pairs + pairs[:50], "owner string, item string")
    for least, share in ((10, 0.0), (1, 0.07), (500, 0.0)):
        found = frequent_sets(rows, "owner", "item", least, share, f"{scratch_dir}/{least}").collect()
        enough = max(least, round(share * 200))
        assert {tuple(r["items"]): r.owners for r in found} == {s: n for s, n in counts.items() if n >= enough}
        assert len(found) == len({tuple(r["items"]) for r in found})
