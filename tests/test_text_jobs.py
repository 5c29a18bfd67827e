"""Word statistics: tokenizer edge cases and the corpus jobs against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meadow.functions.words import split_words
from meadow.operators import text_stats
from meadow.plans import text_jobs
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a  b ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("    ", []),
        ("a\tb", ["a\tb"]),
        ("\t", ["\t"]),
        ("a \t", ["a", "\t"]),
        ("x,y. z!", ["x,y.", "z!"]),
    ],
)
def test_split_words_follows_jvm_split(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_words("line").alias("w")).first().w == tokens


def test_lengths_count_code_points(spark):
    # made-up tokens: composed and decomposed e-acute, a family emoji of 5 code points
    df = spark.createDataFrame([("é é \U0001F468‍\U0001F469‍\U0001F467",)], "line string")
    rows = text_stats.word_totals(df).orderBy("word").collect()
    assert {r.word: r.total_length for r in rows} == {
        "é": 1, "é": 2, "\U0001F468‍\U0001F469‍\U0001F467": 5,
    }


def test_empty_corpus_gives_null_mean(spark):
    df = spark.createDataFrame([], "line string")
    row = text_stats.word_length_stats(df).first()
    assert (row.words, row.letters, row.avg_word_length) == (0, 0, None)


def test_blank_only_document_has_null_mean(spark):
    df = spark.createDataFrame([("d1", "   "), ("d2", "ab c")], "doc_name string, line string")
    rows = {r.doc_name: r for r in text_stats.word_length_stats(df, by=("doc_name",)).collect()}
    assert rows["d1"].words == 0 and rows["d1"].avg_word_length is None
    assert (rows["d2"].words, rows["d2"].letters) == (2, 3)


def test_word_length_average_matches_duckdb(spark, small_dir):
    assert_same_rows(text_jobs.word_length_average(spark, small_dir), text_jobs.WORD_LENGTH_AVERAGE_SQL, small_dir)


def test_counters_equal_aggregate(spark, odd_dir):
    counters = text_jobs.word_length_counters(spark, odd_dir).first()
    direct = text_jobs.word_length_average(spark, odd_dir).first()
    assert counters == direct


def test_word_tokens_match_duckdb(spark, tiny_dir):
    assert_same_rows(text_jobs.word_tokens(spark, tiny_dir), text_jobs.WORD_TOKENS_SQL, tiny_dir)


def test_word_totals_match_duckdb(spark, odd_dir):
    assert_same_rows(text_jobs.word_length_totals(spark, odd_dir), text_jobs.WORD_LENGTH_TOTALS_SQL, odd_dir)


def test_top_words_order(spark, small_dir):
    assert_same_rows(text_jobs.top_words(spark, small_dir), text_jobs.TOP_WORDS_SQL, small_dir, ordered=True)


def test_by_document_matches_duckdb(spark, odd_dir):
    assert_same_rows(
        text_jobs.word_length_by_document(spark, odd_dir), text_jobs.WORD_LENGTH_BY_DOCUMENT_SQL, odd_dir
    )


def test_length_distribution_matches_duckdb(spark, odd_dir):
    assert_same_rows(
        text_jobs.word_length_distribution(spark, odd_dir), text_jobs.WORD_LENGTH_DISTRIBUTION_SQL, odd_dir
    )


def test_distinct_word_estimate_within_bound(spark, small_dir):
    exact = len(duckdb_rows(text_jobs.WORD_LENGTH_TOTALS_SQL, small_dir))
    estimate = text_jobs.distinct_word_estimate(spark, small_dir).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_frequent_words_meet_bounds(spark, small_dir):
    exact = dict((w, n) for w, n, _ in duckdb_rows(text_jobs.WORD_LENGTH_TOTALS_SQL, small_dir))
    total = sum(exact.values())
    reported = {r.word: r.occurrences_estimate for r in text_jobs.frequent_words_estimate(spark, small_dir).collect()}
    assert {w for w, n in exact.items() if n >= 0.01 * total} <= set(reported)
    for word, estimate in reported.items():
        assert exact[word] >= 0.005 * total
        assert abs(estimate - exact[word]) <= 0.005 * total


def test_frequent_words_on_skewed_rows(spark):
    # made-up corpus: one word holds a third of all tokens
    lines = [("hot hot hot",)] * 30 + [(f"w{i} v{i % 7}",) for i in range(300)]
    df = spark.createDataFrame(lines, "line string").repartition(5)
    rows = {r.word: r.occurrences_estimate for r in text_stats.frequent_words(df).collect()}
    assert rows["hot"] == 90
    assert all(rows[f"v{i}"] in (42, 43) for i in range(7))
    assert not any(w.startswith("w") for w in rows)


@pytest.mark.parametrize("line", ["a  b ", " a", "", "    ", "a\tb", "\t", "a \t", "x,y. z!", "é  \U0001F600 "])
def test_counts_without_tokens_agree_with_tokens(spark, line):
    from meadow.functions.words import letter_count, word_count

    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(
        word_count("line").alias("n"), letter_count("line").alias("l"), split_words("line").alias("w")
    ).first()
    assert row.n == len(row.w)
    assert row.l == sum(len(w) for w in row.w)


def test_text_files_feed_the_word_jobs(spark, tmp_path):
    from meadow.sources.text import read_lines

    # made-up document written by the test
    (tmp_path / "doc.md").write_text("a  b \n\n   \nccc\n")
    lines = read_lines(spark, str(tmp_path / "doc.md"))
    assert [r.line for r in lines.collect()] == ["a  b ", "", "   ", "ccc"]
    row = text_stats.word_length_stats(lines).first()
    assert (row.words, row.letters) == (5, 5)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_top_words_by_document_matches_duckdb(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(text_jobs.top_words_by_document(spark, data_dir), text_jobs.TOP_WORDS_BY_DOCUMENT_SQL, data_dir)


def test_top_words_by_group_limits_each_task_before_the_shuffle(spark, small_dir):
    from tests.oracle import physical_plan

    plan = physical_plan(text_jobs.top_words_by_document(spark, small_dir), "simple")
    lines = plan.splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    assert any("Exchange hashpartitioning(doc_name" in line for line in lines[:partial]), plan
