"""Repeated passages against a count of every passage. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from meadow.llm import repeated_passages

DOCS = "doc_id long, text string, spans string, at string"


def expected(texts: list[bytes], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """What is left of each text, and the removed spans, from a count of all its passages."""
    number = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for text in texts:
        covered = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if number[text[i : i + length]] > 1:
                covered[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(np.diff(covered)).tolist()
        found.append((bytes(b for b, gone in zip(text, covered[1:]) if not gone), list(zip(edges[::2], edges[1::2]))))
    return found


@pytest.fixture(scope="module")
def patchwork():
    """Texts put together from shared and own parts, with extreme ones."""
    chooser = random.Random(7)

    def letters(n: int) -> str:
        return "".join(chooser.choice("abcdefgh ") for _ in range(n))

    shared = [letters(chooser.choice([300, 450, 600, 1000, 3000])) for _ in range(10)]
    texts = [None, "", "x" * 900, "x" * 399, "ab" * 500, "é日" * 300, letters(20_000)]
    for _ in range(60):
        parts = [
            chooser.choice(shared)[chooser.choice([0, 0, 3]) :] if chooser.random() < 0.6 else letters(chooser.randint(0, 500))
            for _ in range(chooser.randint(0, 7))
        ]
        texts.append("".join(parts))
    return [*texts, texts[6][1:], texts[6][:-1]]


@pytest.mark.parametrize("length, bucket", [(400, 250_000), (400, 3_000), (40, 250_000)])
def test_removes_what_stands_elsewhere(spark, patchwork, monkeypatch, length, bucket):
    monkeypatch.setattr(repeated_passages, "BUCKET", bucket)
    rows = [(i, t, "own column", "own column") for i, t in enumerate(patchwork)]
    # A repeated row, rows without an id, and one id on two texts.
    rows += [rows[10], (None, patchwork[11], None, None), (None, "short", None, None), (12, patchwork[13], None, None)]
    got = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(3), length).collect()
    wanted = expected([(r[1] or "").encode() for r in rows], length)
    assert Counter((r.doc_id, bytes(r.kept), str([tuple(s) for s in r.spans])) for r in got) == Counter(
        (row[0], kept, str(spans)) for row, (kept, spans) in zip(rows, wanted)
    )


def test_empty_table(spark):
    assert repeated_passages.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_multikey_order_equals_a_plain_sort():
    chooser = np.random.default_rng(3)
    for size in (0, 1, 2, 500):
        keys = [chooser.integers(0, top, size) for top in (4, 3, 50)]
        rows = list(zip(*keys))
        assert [rows[i] for i in repeated_passages.multikey_order(keys)] == sorted(rows)
