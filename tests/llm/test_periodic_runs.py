"""Periodic runs against a search that tries every period. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from meadow.llm import periodic_runs

DOCS = "doc_id long, text string, runs string, text_key string"


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, found period by period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += i == start or i + period < len(words)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(chooser: random.Random, size: int) -> list[int]:
    words: list[int] = []
    while len(words) < size:
        pattern = [chooser.randint(0, chooser.choice([1, 2, 9])) for _ in range(chooser.choice([1, 1, 2, 3, 5, 8, 17, 40]))]
        words += pattern * chooser.randint(1, 9) + [chooser.randint(0, 3) for _ in range(chooser.randint(0, 3))]
    return words


@pytest.mark.parametrize("tile", [1, 100, 1 << 16])
def test_fragments_of_tiles_join_to_all_runs(tile):
    chooser = random.Random(tile)
    for _ in range(100):
        texts = [repetitive_words(chooser, chooser.choice([0, 5, 30, 200, 900])) for _ in range(3)]
        pieces = defaultdict(list)
        for text, period, begin, end in periodic_runs.fragments([np.array(t, np.int64) for t in texts], tile).tolist():
            pieces[text, period].append((begin, end))
        found: list[dict] = [{} for _ in texts]
        for (text, period), own in pieces.items():
            joined: list[list[int]] = []
            for begin, end in sorted(own):
                if joined and begin <= joined[-1][1]:
                    joined[-1][1] = max(end, joined[-1][1])
                else:
                    joined.append([begin, end])
            for begin, end in joined:
                length = end - begin + period
                if length >= max(6, 4 * period):
                    found[text][begin, length] = min(period, found[text].get((begin, length), period))
        assert [sorted((a, n, p) for (a, n), p in own.items()) for own in found] == [runs_of(t) for t in texts]


def test_runs_of_odd_rows(spark):
    texts = [None, "", " \n ", "one", "ha " * 5, "ha " * 6, "a b c " * 4 + "a\tb\nx", "  " * 9, "say it " * 3000, "no run here at all"]
    rows = [(i, t, "own column", "own column") for i, t in enumerate(texts)]
    # Repeated rows, rows without an id, and one id on two texts.
    rows += [rows[5], (None, "no id " * 5, None, None), (None, "ha " * 6, None, None), (5, "other text " * 4, None, None)]
    found = periodic_runs.with_runs(spark.createDataFrame(rows, DOCS)).withColumn(
        "once", periodic_runs.said_once("text", "runs")
    )
    got = found.collect()
    assert len(got) == len(rows)
    assert sorted(str((r.doc_id, r.text)) for r in got) == sorted(str((r[0], r[1] or "")) for r in rows)
    for row in got:
        words = row.text.replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        expected = runs_of(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.once == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.with_runs(spark.createDataFrame([], DOCS)).count() == 0
