"""Passages that stand more than once in a corpus, found byte for byte by sorting suffixes.

A passage of ``length`` bytes starts at nearly every byte, so sorting a suffix for each
would cost many times the corpus. Suffixes are only taken where the text itself calls
for one: each passage is anchored at the gram in it that hashes lowest, and neighbouring
passages mostly share their anchor. Equal passages have equal anchors wherever they
stand, so nothing is missed.

A suffix stands for the passages that share its anchor. It has two fingerprints: of the
core, which all of these passages contain, and of the reach, which contains all of them.
Splitters sampled from the data deal the suffixes to buckets by their leading bytes and
fingerprints. Each bucket sorts its suffixes by multikey quicksort and compares
neighbours; the ends of neighbouring buckets are compared as well, so that a passage with
any number of copies may fill many buckets.

- Equal reach: all passages of the suffix stand elsewhere too.
- No equal core: none of them does.
- Equal core with different reaches: the text around is cut out and looked at again with
  passages in smaller groups, and at last one by one. Of suffixes with equal reaches one or
  two go along, so that others can still equal them.

Both fingerprints together have 128 bits, so texts are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meadow.llm.text_keys import attach, keyed_texts
from meadow.session import job_folder

LENGTH = 400
# Bytes of text that are hashed together; longer texts are cut into overlapping pieces.
TOGETHER = 1 << 20
# Suffixes in a bucket, about.
BUCKET = 250_000

_RANDOM = np.random.default_rng(1970)
VALUES = _RANDOM.integers(1, 1 << 63, (2, 256), dtype=np.uint64)
STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
PLACE = np.uint64((1 << 24) - 1)
OWNER = ("doc_id", "text_key", "at")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Fingerprints of any stretch of some bytes."""

    def __init__(self, data: np.ndarray, number: int):
        step = STEPS[number]
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), step, np.uint64)]))
        self.back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), pow(step, -1, 1 << 64), np.uint64)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[number][data] * powers[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start])

    def of_all(self, length: int) -> np.ndarray:
        return _mix((self.sums[length:] - self.sums[:-length]) * self.back[:-length])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def suffixes(texts: list[bytes], length: int, group: int) -> tuple[np.ndarray, ...]:
    """The suffixes of some texts: text, first and last passage, leading bytes, core and reach.

    A passage is named by the byte at which it starts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    ends = np.cumsum(sizes)
    gram = length // 4
    core_hash, reach_hash = _Hashes(data, 0), _Hashes(data, 1)
    # Of equal grams the first counts, so the place stands in the low bits.
    grams = core_hash.of_all(gram) & ~PLACE | np.arange(len(data) - gram + 1, dtype=np.uint64)
    anchor = (_lowest(grams, length - gram + 1) & PLACE).astype(np.int64)
    passage = np.flatnonzero((np.repeat(ends, sizes) - np.arange(len(data)))[: len(anchor)] >= length)
    anchor = anchor[passage]
    place = (anchor - passage) // group
    new = np.flatnonzero((np.diff(passage, prepend=-2) != 1) | (np.diff(anchor, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    first, last = passage[new], passage[np.append(new[1:], len(passage)) - 1] if len(new) else new
    text = np.searchsorted(ends, first, side="right")
    start, end = (ends - sizes)[text], ends[text]
    latest = anchor[new] - place[new] * group
    earliest = latest - group + 1
    # Two anchors may lead to one stretch of text, so the way from the anchor is part of the fingerprint.
    core = _mix(core_hash.of(latest, earliest + length) + place[new].astype(np.uint64))
    # The reach ends with the text; how far it was cut is part of its fingerprint.
    left = np.maximum(earliest, start)
    reach = _mix(reach_hash.of(left, np.minimum(latest + length, end)) + (left - earliest).astype(np.uint64))
    lead = np.zeros(len(new), np.uint64)
    for i in range(min(8, length - group + 1)):
        lead = lead << np.uint64(8) | data[np.minimum(latest + i, len(data) - 1)]
    return text, first - start, last - start, (lead ^ np.uint64(1 << 63)).view(np.int64), core.view(np.int64), reach.view(np.int64)


def _pieces(data: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of a text that hold each of its passages once, and where they start."""
    for start in range(0, max(len(data) - length + 1, 1), TOGETHER):
        yield start, data[start : start + TOGETHER + length - 1]


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several keys; each key only sorts the rows that those before it left tied."""
    order, tied = np.arange(len(keys[0])), np.arange(len(keys[0]))
    group = np.zeros(len(order), np.int64)
    for key in keys:
        rows = order[tied]
        rows = rows[np.lexsort((key[rows], group))]
        order[tied] = rows
        new = np.append(True, (np.diff(group) != 0) | (key[rows][1:] != key[rows][:-1]))[: len(rows)]
        shared = ~(new & np.append(new[1:], True))[: len(rows)]
        tied, group = tied[shared], np.cumsum(new)[shared]
    return order


SUFFIX = {name: pa.int64() for name in (*OWNER, "first", "last", "lead", "core", "reach")}


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of a bucket that have a neighbour with an equal core, and always the first and the last one.

    ``whole`` is true if a neighbour has the same reach, ``unclear`` if one with the same core
    has another reach. The first and the last suffix have an ``end``, which puts the ends of all
    buckets in order.
    """
    table = pa.Table.from_batches(batches, pa.schema(SUFFIX)).combine_chunks()
    if not len(table):
        return
    keys = [table[key].to_numpy() for key in ("lead", "core", "reach")]
    order = multikey_order(keys)
    lead, core, reach = (key[order][1:] == key[order][:-1] for key in keys)
    end = np.full(len(table), -1)
    end[-1] = 2 * TaskContext.get().partitionId() + 1
    end[0] = 2 * TaskContext.get().partitionId()
    whole, unclear = (np.append(near, False) | np.append(False, near) for near in (lead & core & reach, lead & core & ~reach))
    rows = np.flatnonzero(whole | unclear | (end >= 0))
    found = table.take(pa.array(order[rows]))
    for name, values in (("end", end), ("whole", whole), ("unclear", unclear)):
        found = found.append_column(name, pa.array(values[rows]))
    yield from found.to_batches()


def _with_neighbours(ends: DataFrame) -> DataFrame:
    """Compare the ends of buckets, two rows for each bucket, with those next to them."""
    order, core, reach = Window.orderBy("end"), F.struct("lead", "core"), F.col("reach")

    def near(equal_reach: bool) -> Column:
        found = F.lit(False)
        for to in (F.lag, F.lead):
            same = (to(core).over(order) == core) & ((to(reach).over(order) == reach) == F.lit(equal_reach))
            found = found | F.coalesce(same, F.lit(False))
        return found

    return ends.withColumns({"whole": F.col("whole") | near(True), "unclear": F.col("unclear") | near(False)})


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The texts around some passages; neighbouring ones stay together."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            for first, end in merged([(r["first"], r["last"] + 1) for r in row["unclear"]]):
                rows.append({**{k: row[k] for k in OWNER}, "at": row["at"] + first, "data": row["data"][first : end + length - 1]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema({**{k: SUFFIX[k] for k in OWNER}, "data": pa.binary()}))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch made one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(found[-1][1], end)
        else:
            found.append((start, end))
    return found


def find_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where each text holds passages of ``length`` bytes (8 at least) that stand elsewhere too.

    One row for each text with any: ``doc_id``, ``text_key`` (the hash that ``keyed_texts``
    gives) and ``spans``, an array of ``start`` and ``end`` in UTF-8 bytes, in order and apart
    from each other. Elsewhere means another document or another place in the same one;
    the two may overlap. A repeated row is another document. Null and short texts have no
    passages.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "repeated-passages")

    def suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, texts, held = [], [], 0

        def solved() -> pa.RecordBatch:
            text, first, last, *keys = suffixes(texts, length, group)
            doc_id, key, at, offset = (pa.array(c, pa.int64()).take(pa.array(text)) for c in zip(*owners))
            first, last = first + offset.to_numpy(), last + offset.to_numpy()
            return pa.record_batch([doc_id, key, at, *map(pa.array, (first, last, *keys))], pa.schema(SUFFIX))

        for batch in batches:
            for *owner, data in zip(*batch.columns):
                for offset, piece in _pieces(data.as_py(), length):
                    owners.append((*(o.as_py() for o in owner), offset))
                    texts.append(piece)
                    held += len(piece)
                    if held > TOGETHER:
                        yield solved()
                        owners, texts, held = [], [], 0
        if texts:
            yield solved()

    texts = keyed_texts(docs).select(
        F.col("doc_id").cast("long"), "text_key", F.lit(0).cast("long").alias("at"), F.col("text").cast("binary").alias("data")
    )
    types = ", ".join(f"{name} long" for name in SUFFIX)
    found = []
    for look, group in enumerate((length - length // 4 + 1, max(length // 25, 1), 1)):
        size = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
        (
            texts.mapInArrow(suffix_rows, types)
            # The owner is part of the order, so that equal suffixes don't all meet in one bucket.
            .repartitionByRange(2 * size // group // BUCKET + 1, "lead", "core", "reach", *OWNER, "first")
            .mapInArrow(_compare, f"{types}, end long, whole boolean, unclear boolean")
            .write.parquet(f"{folder}/suffixes-{look}")
        )
        compared = spark.read.parquet(f"{folder}/suffixes-{look}")
        repeated = compared.where("end < 0").unionByName(_with_neighbours(compared.where("end >= 0")))
        found.append(repeated.where("whole").select(*OWNER, "first", "last"))
        if group > 1:
            unclear = repeated.where("unclear").groupBy(*OWNER).agg(F.collect_list(F.struct("first", "last")).alias("unclear"))
            same = [texts[name].eqNullSafe(unclear[name]) for name in OWNER]
            texts.join(unclear, same).select(*[texts[name] for name in OWNER], "data", "unclear").mapInArrow(
                lambda batches: _cut_out(batches, length), "doc_id long, text_key long, at long, data binary"
            ).write.parquet(f"{folder}/texts-{look}")
            texts = spark.read.parquet(f"{folder}/texts-{look}")

    def joined(lists: pa.Array) -> pa.Array:
        spans = [[{"start": a, "end": b} for a, b in merged([(s["start"], s["end"]) for s in own])] for own in lists.to_pylist()]
        return pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))

    start = F.col("at") + F.col("first")
    spans = F.struct(start.alias("start"), (F.col("at") + F.col("last") + length).alias("end"))
    return (
        found[0].union(found[1]).union(found[2])
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(spans).alias("spans"))
        .select("doc_id", "text_key", F.arrow_udf(joined, "array<struct<start:bigint,end:bigint>>")("spans").alias("spans"))
    )


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row's ``doc_id``, ``text``, removed ``spans`` and ``kept``, the bytes that are left.

    A passage is removed wherever it stands, its first place included. ``kept`` is binary, as
    a cut may part the bytes of a character. A null text counts as empty, and texts
    without repeated passages have no spans.
    """

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, own in zip(texts, spans.to_pylist()):
            data, end = text.as_py().encode(), 0
            if own:
                parts = []
                for span in own:
                    parts.append(data[end : span["start"]])
                    end = span["end"]
                data = b"".join([*parts, data[end:]])
            kept.append(data)
        return pa.array(kept, pa.binary())

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (
        attach(keyed_texts(docs), find_repeated_passages(docs, length))
        .select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
        .withColumn("kept", F.arrow_udf(cut, "binary")("text", "spans"))
    )
