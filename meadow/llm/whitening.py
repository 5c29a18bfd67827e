"""Whitening of embeddings: centre them, turn them onto their main axes, scale each axis to variance 1.

Entries are first rounded down to a grid of integers, so that everything up to the
covariance is exact and doesn't depend on how rows are spread over tasks.

Cross-products come from bit planes. A task shifts each dimension of a block of
vectors to start at zero and packs every bit of it, across the rows, into 64-bit
words. The product of two dimensions is the number of rows in which bit p of one and
bit q of the other are set, times 2^(p + q), summed over all pairs of bits: an AND, a
popcount and a weight. Only one matrix for each task is shuffled, whatever the number
of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Vectors whose bits are packed together.
BLOCK = 8192
# Exact sums travel as four signed parts of 40 bits, which Spark adds up as longs.
PART_BITS, PARTS = 40, 4


def on_grid(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``, the embedding times ``scale`` rounded down to whole numbers.

    Rows whose ``embedding`` is null or empty, or holds a null, NaN or infinite entry, are
    left out. Whole numbers beyond the range of a long become its nearest end.
    """
    entry = F.col("embedding")
    unusable = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == math.inf))
    return vectors.where(F.size(entry) > 0).where(~unusable).select(
        "vec_id", F.transform(entry, lambda c: F.floor(c.cast("double") * scale)).alias("x")
    )


def bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Bits of unsigned integers (rows by dimensions), packed over the rows: bit, dimension, word."""
    rows, dimensions = shifted.shape
    words = np.zeros((int(shifted.max()).bit_length(), dimensions, -(-rows // 64)), np.uint64)
    for bit, plane in enumerate(words):
        packed = np.packbits((shifted >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1)
        plane.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each dimension and of the products of each two, as Python integers of any size."""
    low = x.min(axis=0)
    # The difference of two longs always fits an unsigned one, even where the signed one wraps.
    planes = bit_planes((x - low).view(np.uint64))
    bits, dimensions, words = planes.shape
    exact = np.int64 if 2 * bits + len(x).bit_length() < 63 else object
    sums, products = np.zeros(dimensions, object), np.zeros((dimensions, dimensions), exact)
    flat = planes.reshape(bits * dimensions, words)
    for p in range(bits):
        sums += np.bitwise_count(planes[p]).sum(axis=1, dtype=np.int64).astype(object) << p
        for i in range(dimensions):
            both = np.bitwise_count(flat & planes[p, i]).sum(axis=1, dtype=np.int64).reshape(bits, dimensions)
            for q in range(bits):
                products[i] += both[q].astype(exact) << (p + q)
    low = low.astype(object)
    products = products.astype(object) + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    return sums + len(x) * low, products


def _parts(total: int) -> list[int]:
    mask = (1 << PART_BITS) - 1
    return [total >> PART_BITS * k & mask for k in range(PARTS - 1)] + [total >> PART_BITS * (PARTS - 1)]


def _matrix(batch: pa.Array) -> np.ndarray:
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _scatter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's sums: rows (i, j) for products, (-1, j) for sums, (-1, -1) for the number of vectors."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            x = _matrix(batch.column(0).slice(start, BLOCK))
            more_sums, more_products = scatter(x)
            n, sums, products = n + len(x), sums + more_sums, products + more_products
    if n:
        size = len(sums)
        rows = [(-1, -1, n), *((-1, j, sums[j]) for j in range(size))]
        rows += [(i, j, products[i, j]) for i in range(size) for j in range(i, size)]
        i, j, totals = zip(*rows)
        parts = zip(*map(_parts, totals))
        yield pa.record_batch(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(p, pa.int64()) for p in parts)],
            ["i", "j", *(f"part{k}" for k in range(PARTS))],
        )


@dataclass
class Whitening:
    """What was learned: the number of vectors, their sums and the kept components."""

    n: int
    sums: list[int]
    components: np.ndarray  # one column for each component, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance

    def transform(self, x: Column) -> Column:
        """``deviation`` and ``whitened`` of vectors on the grid.

        ``deviation`` is the squared distance from the mean times the squared number of
        learned vectors, which is a whole number; null if it doesn't fit a long.
        """
        n, sums = self.n, np.array(self.sums, object)
        mean = np.array([total / n for total in self.sums], np.float64)
        turn = self.components / np.sqrt(self.variances)
        largest = max(map(abs, self.sums))

        @F.arrow_udf("struct<deviation:bigint,whitened:array<double>>")
        def apply(vectors: pa.Array) -> pa.Array:
            values = _matrix(vectors) if len(vectors) else np.zeros((0, len(mean)), np.int64)
            furthest = n * max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0)))) + largest
            exact = np.int64 if furthest**2 * len(mean) < 1 << 63 else object
            squares = ((n * values.astype(exact) - sums.astype(exact)) ** 2).sum(axis=1)
            deviation = pa.array([int(s) if s < 1 << 63 else None for s in squares], pa.int64())
            whitened = (values - mean) @ turn
            borders = pa.array(np.arange(len(values) + 1) * turn.shape[1], pa.int32())
            return pa.StructArray.from_arrays(
                [deviation, pa.ListArray.from_arrays(borders, pa.array(whitened.reshape(-1)))], ["deviation", "whitened"]
            )

        return apply(x)


def learn_whitening(grid: DataFrame, components: int = 4) -> Whitening | None:
    """Learn up to ``components`` components from the vectors ``x`` of a table, each row counted once.

    All vectors must have the same length. Components without variance are left out.
    None for an empty table. What reaches the driver is one number for each pair of
    dimensions.
    """
    parts = [f"part{k}" for k in range(PARTS)]
    found = {
        (row.i, row.j): sum(row[f"part{k}"] << PART_BITS * k for k in range(PARTS))
        for row in grid.select("x")
        .mapInArrow(_scatter_rows, "i int, j int, " + ", ".join(f"{p} long" for p in parts))
        .groupBy("i", "j")
        .agg(*[F.sum(p).alias(p) for p in parts])
        .collect()
    }
    if not found:
        return None
    n = found[-1, -1]
    size = max(j for _, j in found) + 1
    sums = [found[-1, j] for j in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            # Centred in whole numbers; only the last division rounds.
            covariance[i, j] = covariance[j, i] = (n * found[i, j] - sums[i] * sums[j]) / n**2
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    total = float(np.trace(covariance))
    order = order[variances[order] > total * 1e-12]
    return Whitening(n, sums, axes[:, order], variances[order], variances[order] / total if total else variances[order])


def common_length(grid: DataFrame) -> int | None:
    """The length that most vectors have, the greater one of two equally frequent; None without vectors."""
    top = grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return top and top.length


def identity_error(grid: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    kept = range(len(whitening.variances))
    if not kept:
        return 0.0
    values = grid.select(whitening.transform(F.col("x"))["whitened"].alias("w")).select(*[F.col("w")[i].alias(f"w{i}") for i in kept])
    pairs = [(i, j) for i in kept for j in kept if i <= j]
    row = values.agg(*[F.covar_pop(f"w{i}", f"w{j}").alias(f"{i},{j}") for i, j in pairs]).first()
    return max(abs(row[f"{i},{j}"] - (i == j)) for i, j in pairs)
