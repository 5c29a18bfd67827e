"""Stretches of text that say the same words over and over.

A run is a stretch of words in which each word equals the one ``period`` words before
it, and which can't be made longer on either side. Runs of at least four periods and
six words are found, each under its smallest period.

Texts are cut into overlapping tiles once for each octave of periods (1, 2 to 3, 4 to 7
and so on), longer ones for longer periods. Inside a tile, borders stand as close as
the octave's least period. From each border a Z-function tells how far the words ahead
equal those some words further on; shifts whose value is too low for a run are ruled
out by fingerprints, the others are followed word by word in both directions. A run
that crosses tiles gives a fragment in each. Only fragments are shuffled, by document
and period, and stitched together where they meet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meadow.llm.text_keys import attach, keyed_texts

WORD = re.compile(rb"[^ \t-\r]+")
LEAST_WORDS, LEAST_PERIODS = 6, 4
# Words in a tile at least, and 64 times the octave's least period if that is more.
TILE = 1 << 16
# Words whose tiles are solved together; one text may have more.
TOGETHER = 1 << 19
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def word_codes(text: str) -> np.ndarray:
    """One number for each word between ASCII white space, the same for equal words within a process."""
    return np.fromiter((hash(m[0]) for m in WORD.finditer(text.encode())), np.int64)


def _fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """A number for each stretch of ``length`` words, the same for equal stretches."""
    forth = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words) - 1, STEP)]))
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words) - 1, BACK)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.view(np.uint64) * forth)])
    return (sums[length:] - sums[:-length]) * back[: len(words) - length + 1]


def _equal_words(words: np.ndarray, at: np.ndarray, periods: np.ndarray, direction: int) -> np.ndarray:
    """How many words from ``at`` on, or before it if ``direction`` is -1, equal the word a period later."""
    last = len(words) - 1
    found, open_, size = np.zeros(len(at), np.int64), np.arange(len(at)), 4
    while len(open_):
        offsets = found[open_, None] + np.arange(size)
        left = at[open_, None] + (offsets if direction > 0 else -1 - offsets)
        right = left + periods[open_, None]
        # The first and the last two words differ from all others, so they end every stretch.
        same = words[np.clip(left, 0, last - 1)] == words[np.clip(right, 1, last)]
        whole = same.all(axis=1)
        found[open_] += np.where(whole, size, same.argmin(axis=1))
        open_, size = open_[whole], size * 2
    return found


def solve_tiles(tiles: list[np.ndarray], octave: int) -> tuple[np.ndarray, ...]:
    """Fragments with periods from 2^octave to less than its double: tile, period, first word, end.

    ``end`` is the number of the first word whose successor a period later differs. Some
    fragments may have a multiple of the smallest period.
    """
    least = 1 << octave
    # Distinct marks between tiles keep fragments inside them.
    marks = np.iinfo(np.int64).min + np.arange(len(tiles) + 3 + 3 * least)
    parts = [marks[:1]]
    for tile, mark in zip(tiles, marks[1:]):
        parts += [tile, [mark]]
    words = np.concatenate([*parts, marks[len(tiles) + 1 :]]).astype(np.int64)
    starts = np.cumsum([1, *(len(t) + 1 for t in tiles)])
    prints = _fingerprints(words, 2 * least)
    prints = prints[: len(prints) // least * least].reshape(-1, least)
    hits = np.flatnonzero(prints[1:] == prints[:-1, :1])
    row, period = hits // least, least + hits % least
    first = np.diff(row, prepend=-1) > 0
    row, period = row[first], period[first]
    # Neighbouring borders with one shift lie in one fragment.
    new = (np.diff(row, prepend=-2) > 1) | (np.diff(period, prepend=0) != 0)
    border, period = row[new] * least, period[new]
    begin = border - _equal_words(words, border, period, -1)
    end = border + _equal_words(words, border, period, 1)
    tile = np.searchsorted(starts, begin, side="right") - 1
    enough = end - begin >= (LEAST_PERIODS - 1) * period
    return tile[enough], period[enough], (begin - starts[tile])[enough], (end - starts[tile])[enough]


def _cut(words: np.ndarray, octave: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Tiles of a text and where each starts; neighbours share four of the octave's longest periods."""
    size, shared = max(least, 64 << octave), 8 << octave
    for start in range(0, max(len(words) - shared, 1), size):
        yield start, words[start : start + size + shared]


def fragments(texts: list[np.ndarray], least: int = TILE) -> np.ndarray:
    """Rows of text, period, first word and end for all fragments of some texts."""
    found, octave = [np.zeros((0, 4), np.int64)], 0
    while any(len(words) >= LEAST_PERIODS << octave for words in texts):
        owners, tiles = [], []
        for text, words in enumerate(texts):
            if len(words) >= LEAST_PERIODS << octave:
                for start, tile in _cut(words, octave, least):
                    owners.append((text, start))
                    tiles.append(tile)
        tile, period, begin, end = solve_tiles(tiles, octave)
        text, start = np.array(owners)[tile].T
        found.append(np.stack([text, period, begin + start, end + start], axis=1))
        octave += 1
    return np.concatenate(found)


def _fragment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, keys, texts = [], [], []

    def solved() -> pa.RecordBatch:
        text, period, begin, end = fragments(texts).T
        owner = pa.array(text)
        return pa.record_batch(
            [pa.array(ids, pa.int64()).take(owner), pa.array(keys, pa.int64()).take(owner), *map(pa.array, (period, begin, end))],
            ["doc_id", "text_key", "period", "begin", "end"],
        )

    for batch in batches:
        for doc_id, key, text in zip(*batch.columns):
            ids.append(doc_id.as_py())
            keys.append(key.as_py())
            texts.append(word_codes(text.as_py()))
            if sum(map(len, texts[-1:])) > TOGETHER or len(texts) % 256 == 0 and sum(map(len, texts)) > TOGETHER:
                yield solved()
                ids, keys, texts = [], [], []
    if texts:
        yield solved()


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text that has any: ``doc_id``, ``text_key`` and ``runs``.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and ``period``, by
    start and period. ``text_key`` is the hash that ``keyed_texts`` gives.
    """
    found = (
        keyed_texts(docs)
        .select(F.col("doc_id").cast("long"), "text_key", "text")
        .mapInArrow(_fragment_rows, "doc_id long, text_key long, period long, begin long, end long")
    )
    own = Window.partitionBy("doc_id", "text_key", "period").orderBy("begin", "end")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("apart", F.coalesce(F.col("begin") > before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(own))
        .groupBy("doc_id", "text_key", "period", "run")
        .agg(F.min("begin").alias("start"), (F.max("end") - F.min("begin") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
        # A run also repeats after any multiple of its period.
        .groupBy("doc_id", "text_key", "start", "length")
        .agg(F.min("period").alias("period"))
        .groupBy("doc_id", "text_key")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct("start", "period", "length"))),
                lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")),
            ).alias("runs")
        )
    )


def with_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``runs`` of every row of documents.

    A null text counts as empty. Texts without runs, such as empty ones, have an empty
    array. Rows that are repeated keep their number, and other columns play no part.
    """
    found = attach(keyed_texts(docs), find_runs(docs))
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    return found.select("doc_id", "text", F.coalesce("runs", none).alias("runs"))


def _said_once(texts: pa.Array, runs: pa.Array) -> pa.Array:
    kept = []
    for text, own in zip(texts, runs):
        words = [m[0] for m in WORD.finditer(text.as_py().encode())]
        stays = np.ones(len(words), bool)
        for run in own.as_py():
            stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
        kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]).decode())
    return pa.array(kept, pa.string())


def said_once(text: Column, runs: Column) -> Column:
    """The words of a text, joined by single spaces, with only the first period left of each run."""
    return F.arrow_udf(_said_once, "string")(text, runs)
