"""Near-duplicate documents: texts that share at least 0.8 of their five-word shingles.

Each text gets a DartMinHash sketch. Every shingle owns a region of a plane, as wide
as its weight, on which hashing throws darts at random ranks. A sketch keeps the
earliest dart for each of its coordinates, so two sketches agree in a coordinate as
often as the texts' weighted shingles agree. The work grows with the shingles plus
the coordinates, not with their product.

Texts that agree in a whole band of coordinates are candidates. They are not paired
with each other: each is compared with the text of its bucket that meets most others.
Only what does not match that one is compared with the rest of the bucket, in blocks,
which give no more links than they hold texts. All comparisons use all shingles of
both texts, and linked texts form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meadow.llm.exact_dedup import text_digest
from meadow.session import job_folder

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 6
COORDINATES = BANDS * ROWS
# Texts in a block of comparisons.
BLOCK = 500
# Bytes of text that are hashed together.
TOGETHER = 1 << 20

MASK = (1 << 64) - 1
_RANDOM = np.random.default_rng(20230)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACES = _RANDOM.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))])


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the number of the text of each.

    Words are parted by ASCII white space. A text with fewer words is one shingle.
    """
    data = np.frombuffer("\n".join([*texts, ""]).encode(), dtype=np.uint8)
    sizes = np.array([len(t.encode()) + 1 for t in texts])
    space = (data == 32) | (data >= 9) & (data <= 13)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is the sum of its bytes' values times powers of STEP, counted from the word's start.
    powers, back = _powers(STEP, len(data)), _powers(pow(STEP, -1, 1 << 64), len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * powers[:-1])])
    words = mix((sums[ends] - sums[starts]) * back[starts])
    text = np.searchsorted(np.cumsum(sizes), starts, side="right")
    n = len(words)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    owner = np.concatenate([text, np.full(WORDS, -1)])
    total = np.zeros(n, np.uint64)
    for i in range(WORDS):
        total += np.where(owner[i : n + i] == text, padded[i : n + i], np.uint64(0)) * PLACES[i]
    first = np.concatenate([[True], text[1:] != text[:-1]])[:n]
    full = (owner[WORDS - 1 : n + WORDS - 1] == text) | first
    return mix(total[full]), text[full]


def _strips() -> list[tuple[float, float, np.ndarray]]:
    """Strips of ranks, each as wide as all before it, with the chances of up to so many darts in a unit of weight."""
    strips, low, high = [], 0.0, 1 / 16
    while low < 1 << 12:
        width = high - low
        counts = np.arange(int(width + 12 * np.sqrt(width) + 12))
        logs = np.concatenate([[0.0], np.cumsum(np.log(np.maximum(counts[1:], 1)))])
        strips.append((low, width, np.cumsum(np.exp(counts * np.log(width) - width - logs))))
        low, high = high, high * 2
    return strips


STRIPS = _strips()


def dart_sketches(elements: np.ndarray, owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """DartMinHash sketches of ``n`` weighted sets: an array of shape (n, COORDINATES).

    ``elements`` are hashes, ``owner`` the set of each and ``weights`` their weights, 1
    by default. Elements given twice with one weight count once. A set without
    elements has a sketch of zeros.
    """
    weights = np.ones(len(elements)) if weights is None else weights
    # An element of weight w covers the units 0 to w of its region, the last one in part.
    units = np.ceil(weights).astype(np.int64)
    unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    region = mix(np.repeat(elements, units) + unit.astype(np.uint64) * np.uint64(STEP))
    width, owner = np.repeat(weights, units) - unit, np.repeat(owner, units)
    total = np.bincount(owner, np.minimum(width, 1), minlength=n)
    sketch = np.zeros(n * COORDINATES, np.uint64)
    pending = np.flatnonzero(total > 0)
    limit = np.zeros(n)
    limit[pending] = COORDINATES * (np.log(COORDINATES) + 3) / total[pending]
    while len(pending):
        # Darts up to a rank that leaves few coordinates empty; sets with an empty one go again with more.
        ranks = np.full(n * COORDINATES, np.inf)
        asked = np.zeros(n, bool)
        asked[pending] = True
        darts = []
        for s, (low, size, chances) in enumerate(STRIPS):
            use = np.flatnonzero(asked[owner] & (limit[owner] > low))
            if not len(use):
                break
            seed = mix(region[use] ^ np.uint64((s + 1) * STEP & MASK))
            thrown = np.searchsorted(chances, uniform(seed))
            which = np.repeat(use, thrown)
            number = np.arange(len(which)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
            dart = mix(np.repeat(seed, thrown) + (number + 1).astype(np.uint64) * np.uint64(STEP))
            rank, across = low + size * uniform(dart), uniform(mix(dart ^ np.uint64(STEP)))
            hit = (rank < limit[owner[which]]) & (across < width[which])
            place = owner[which] * COORDINATES + (mix(dart + np.uint64(1)) % np.uint64(COORDINATES)).astype(np.int64)
            darts.append((dart[hit], rank[hit], place[hit]))
        for _, rank, place in darts:
            np.minimum.at(ranks, place, rank)
        for dart, rank, place in darts:
            earliest = rank == ranks[place]
            sketch[place[earliest]] = dart[earliest]
        empty = np.isinf(ranks).reshape(n, COORDINATES).any(axis=1)
        pending = pending[empty[pending]]
        limit[pending] *= 2
    return sketch.reshape(n, COORDINATES)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key for each band; texts with the same key agree in the whole band."""
    keys = np.zeros((len(sketches), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(STEP) + sketches[:, row::ROWS])
    return keys.view(np.int64)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def sketch_texts(texts: pa.Array) -> pa.Array:
    """The band keys of each text, and its distinct shingles as 32-bit hashes."""
    keys, values, sizes = [np.zeros((0, BANDS), np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for part in _slices(texts):
        hashes, owner = shingles(part)
        found = dart_sketches(hashes, owner, len(part))
        own = band_keys(found)
        # Texts without words meet only as equal texts.
        own[~found.any(axis=1)] = 0
        keys.append(own)
        pairs = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
        values.append((pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
        sizes.append(np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=len(part)))
    bands = np.concatenate(keys)
    return pa.StructArray.from_arrays(
        [_lists(bands.reshape(-1), np.full(len(bands), BANDS)), _lists(np.concatenate(values), np.concatenate(sizes))],
        ["keys", "own"],
    )


class _Block:
    """Texts of a block with their shingles, to be compared with one text after another."""

    def __init__(self, nodes: np.ndarray, linked: np.ndarray, sets: pa.Array):
        self.nodes = nodes
        self.sizes = np.diff(np.asarray(sets.offsets))
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:-1])]).astype(np.int64)
        self.known, self.codes = np.unique(np.asarray(sets.flatten()), return_inverse=True)
        # Texts of one group so far have one number; those that match the bucket's leader begin as one.
        self.groups = np.where(linked, -1, np.arange(len(nodes)))

    def links(self, node: int, own: np.ndarray) -> list[int]:
        """Texts to link ``node`` with: one of each group that it is similar to."""
        place = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        shared = np.zeros(len(self.known), np.int64)
        shared[place[self.known[place] == own]] = 1
        both = np.add.reduceat(shared[self.codes], self.starts)
        similar = np.flatnonzero((both >= SIMILARITY * (len(own) + self.sizes - both)) & (self.nodes != node))
        mine = self.groups[self.nodes == node]
        groups, first = np.unique(self.groups[similar], return_index=True)
        found = [int(self.nodes[similar[i]]) for g, i in zip(groups, first) if g not in mine]
        self.groups[np.isin(self.groups, np.concatenate([groups, mine]))] = groups[0] if len(groups) else mine[0] if len(mine) else 0
        return found


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the unmatched texts of each block and its other texts.

    Rows come sorted by bucket and block, with ``asked`` true for the texts that are
    compared with all others. Links that others already imply are left out, so there
    are no more of them than texts.
    """
    schema = pa.schema([("node", pa.int64()), ("other", pa.int64())])
    held: list[pa.RecordBatch] = []

    def compare(table: pa.Table) -> pa.RecordBatch:
        node, asked, linked = (table[c].to_numpy() for c in ("node", "asked", "linked"))
        sets = table["own"].combine_chunks()
        block = np.stack([table[c].to_numpy() for c in ("bucket", "i", "j")])
        cuts = [0, *(np.flatnonzero((block[:, 1:] != block[:, :-1]).any(axis=0)) + 1), len(node)]
        left, right = [], []
        for a, b in zip(cuts, cuts[1:]):
            others, rows = a + np.flatnonzero(~asked[a:b]), a + np.flatnonzero(asked[a:b])
            if len(others) and len(rows):
                texts = _Block(node[others], linked[others], sets.take(pa.array(others)))
                for row in rows:
                    found = texts.links(node[row], sets[row].values.to_numpy())
                    left += [node[row]] * len(found)
                    right += found
        return pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())], schema=schema)

    for batch in batches:
        if not batch.num_rows:
            continue
        # The last block of what has come may go on in the next batch.
        table = pa.Table.from_batches([*held, batch])
        same = np.all([table[c].to_numpy() == table[c][-1].as_py() for c in ("bucket", "i", "j")], axis=0)
        cut = int(np.argmax(same))
        if cut:
            yield compare(table.slice(0, cut))
        held = table.slice(cut).to_batches()
    if held:
        yield compare(pa.Table.from_batches(held))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node is connected with: ``node`` and ``group``.

    Each round gives every node the smallest group among its neighbours, and then
    that group's own group, which halves long chains. Rounds are written under
    ``folder``, which cuts their lineage.
    """
    spark = links.sparkSession
    links.select("node", "other").union(links.select("other", "node")).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    edges.groupBy("node").agg(F.least("node", F.min("other")).alias("group")).write.parquet(f"{folder}/0")
    step = 0
    while True:
        groups = spark.read.parquet(f"{folder}/{step}")
        nearest = (
            edges.join(groups.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("group").alias("near"))
        )
        parents = groups.select(F.col("node").alias("near"), F.col("group").alias("parent"))
        moved = groups.join(nearest, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("near"))
        step += 1
        moved.join(parents, "near").select("node", F.least("near", "parent").alias("group"), "old").write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}")
        if now.where("group <> old").isEmpty():
            return now.drop("old")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``group_id``, ``kept`` and the text's ``digest``.

    Texts are linked, directly or over others, by a similarity of at least 0.8.
    ``group_id`` is the smallest ``doc_id`` of all documents linked with this one, null
    if none of them has an id, and ``kept`` is true for that document. Equal texts are
    always linked; texts without words, null ones included, are linked with equal
    texts only.

    Texts are told apart by their digests, so different texts that share a ``doc_id``
    can be in different groups. Rows that agree in both ``doc_id`` and text are one
    document. That holds for null ids too.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Row numbers stay the same once they are written. They name texts in all that follows.
    sketched = stored(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
            F.monotonically_increasing_id().alias("node"),
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            F.arrow_udf(sketch_texts, "struct<keys:array<bigint>,own:array<int>>")("text").alias("sketch"),
        ),
        "sketches",
    )
    # Equal texts are represented by one of them.
    texts = stored(sketched.groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id")), "texts")
    nodes = sketched.select("node", F.col("sketch.keys").alias("keys")).join(texts.select("node"), "node", "left_semi")
    banded = nodes.select("node", F.explode("keys").alias("bucket")).where("bucket <> 0")
    # Written first, so that the join can split a bucket that holds much of the corpus.
    shared = stored(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = stored(banded.join(shared, "bucket"), "members")
    # The text that meets most others is close to what a group of copies was made from.
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    leaders = stored(
        members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("leader")), "leaders"
    )
    led = stored(members.join(leaders, "bucket"), "led")
    # Shingles are only needed of texts that share a bucket. Their number grows with the corpus, so it is never broadcast.
    candidates = met.select("node").hint("merge")
    sets = stored(sketched.select("node", F.col("sketch.own").alias("own")).join(candidates, "node", "left_semi"), "shingles")
    both = F.size(F.array_intersect("own", "others"))
    first = stored(
        led.where("node <> leader").select("node", F.col("leader").alias("other")).distinct()
        .join(sets, "node")
        .join(sets.select(F.col("node").alias("other"), F.col("own").alias("others")), "other")
        .where(both >= SIMILARITY * (F.size("own") + F.size("others") - both))
        .select("node", "other"),
        "first-links",
    )
    matched = first.select("node", F.col("other").alias("leader"), F.lit(True).alias("matched"))
    linked = F.col("matched").isNotNull() | (F.col("node") == F.col("leader"))
    marked = stored(
        led.join(matched, ["node", "leader"], "left").select("bucket", "n", "node", linked.alias("linked")), "marked"
    )
    open_buckets = stored(marked.where("not linked").groupBy("bucket").agg(F.count("*").alias("n_loose")), "open-buckets")
    rows = marked.join(open_buckets, "bucket")
    loose_blocks, all_blocks = F.ceil(F.col("n_loose") / BLOCK).cast("int"), F.ceil(F.col("n") / BLOCK).cast("int")

    def blocks(rows: DataFrame, asked: bool) -> DataFrame:
        """Each row in one part of its own side, and there against every part of the other side."""
        own, others = (loose_blocks, all_blocks) if asked else (all_blocks, loose_blocks)
        place, every = F.pmod(F.xxhash64("node"), own).cast("int"), F.explode(F.sequence(F.lit(0), others - 1))
        i, j = (place, every) if asked else (every, place)
        return rows.select("bucket", i.alias("i"), j.alias("j"), "node", "linked", F.lit(asked).alias("asked"))

    second = (
        blocks(rows.where("not linked"), True)
        .unionByName(blocks(rows, False))
        .join(sets, "node")
        .repartition("bucket", "i", "j")
        .sortWithinPartitions("bucket", "i", "j")
        .mapInArrow(compare_blocks, "node long, other long")
    )
    links = first.union(second)
    groups = connected(links, f"{folder}/groups")
    smallest = F.min(F.struct(F.col("first_id").isNull().alias("nameless"), "first_id", "node"))
    chosen = groups.join(texts, "node").groupBy("group").agg(smallest.alias("first"))
    linked_texts = groups.join(chosen, "group").select("node", "first")
    alone = F.col("first").isNull()
    found = texts.join(linked_texts, "node", "left").select(
        "digest",
        F.when(alone, F.col("first_id")).otherwise(F.col("first.first_id")).alias("group_id"),
        (alone | (F.col("first.node") == F.col("node"))).alias("chosen"),
    )
    return (
        sketched.select("doc_id", "digest")
        .join(stored(found, "found"), "digest")
        .select("doc_id", "group_id", (F.col("chosen") & F.col("doc_id").eqNullSafe(F.col("group_id"))).alias("kept"), "digest")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one left of each group of near-duplicates, as ``near_duplicate_groups`` chooses it."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id", "digest").distinct()
    same_text = text_digest(F.coalesce(docs["text"], F.lit(""))) == dropped["digest"]
    return docs.join(dropped, same_text & docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
