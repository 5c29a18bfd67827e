"""Property checks with generated inputs; each example runs as one Spark job."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meadow.functions.words import letter_count, split_words, word_count
from meadow.operators import features, graph

FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

lines = st.lists(st.text(alphabet=[" ", "a", "b", "\t", "é", "\U0001F600"], max_size=12), min_size=1, max_size=30)


@FAST
@given(lines)
def test_token_counts_match_python_split_semantics(spark, batch):
    df = spark.createDataFrame([(line,) for line in batch], "line string")
    rows = df.select("line", split_words("line").alias("w"), word_count("line").alias("n"), letter_count("line").alias("l")).collect()
    for row in rows:
        expected = row.line.split(" ")
        while expected and expected[-1] == "" and row.line != "":
            expected.pop()
        assert row.w == expected
        assert row.n == len(expected)
        assert row.l == sum(len(w) for w in expected)


edges = st.lists(st.tuples(st.sampled_from("abcdef"), st.sampled_from("abcdef")), min_size=1, max_size=15)


@FAST
@given(edges, st.integers(min_value=1, max_value=4))
def test_repeats_and_partitioning_leave_ranks_alone(spark, tmp_path_factory, pairs, parts):
    base = spark.createDataFrame(pairs, "src string, dst string")
    noisy = base.unionByName(base).repartition(parts)
    first = graph.pagerank(spark, base, str(tmp_path_factory.mktemp("a")), iterations=3)
    second = graph.pagerank(spark, noisy, str(tmp_path_factory.mktemp("b")), iterations=3, chunk=1)
    a = {r.page: r.rank for r in first.collect()}
    b = {r.page: r.rank for r in second.collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)


@FAST
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=200, unique=True), st.integers(0, 99))
def test_split_is_disjoint_complete_and_partition_free(spark, ids, seed):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    one = {r.id: r.side for r in features.hash_split(df, ["id"], seed=seed).collect()}
    many = {r.id: r.side for r in features.hash_split(df.repartition(5), ["id"], seed=seed).collect()}
    assert one == many
    assert set(one) == set(ids) and set(one.values()) <= {"train", "test"}


# Zero or at least 1e-6 in magnitude: squares of far smaller doubles underflow to zero,
# so no norm can be computed for them; measurements never come near that range.
coordinate = st.one_of(
    st.just(0.0),
    st.floats(min_value=1e-6, max_value=1e3),
    st.floats(min_value=-1e3, max_value=-1e-6),
)
vectors = st.lists(st.tuples(coordinate, coordinate, coordinate), min_size=1, max_size=30)


@FAST
@given(vectors)
def test_normalised_vectors_have_unit_length(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double, z double")
    for row in features.normalize_array(df, ["x", "y", "z"]).collect():
        norm = math.sqrt(sum(v * v for v in row.normalized))
        if any(row.features):
            assert norm == pytest.approx(1.0)
        else:
            assert row.normalized == [0.0, 0.0, 0.0]
