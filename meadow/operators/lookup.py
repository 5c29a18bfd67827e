"""Lookup enrichment: map each row's key through a dimension table.

A dictionary lookup gives exactly one value per input row and fails on an
unknown key. Here the dictionary is a DataFrame joined on the key. Before the
join, one small aggregation over the dimension checks that its keys are
unique and measures its size; the dimension is broadcast only when that
measured size is under the limit, otherwise Spark shuffles both sides (and
adaptive execution splits hot keys). A missing key is detected by a marker
column from the dimension, so a null value in the dimension is not mistaken
for a miss, and the job fails through ``raise_error`` inside the plan without
a second pass over the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 5_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


class DuplicateKeyError(ValueError):
    """The dimension table holds a key more than once."""


def dimension_size(dim: DataFrame, key: str, values: Sequence[str]) -> tuple[int, int, int]:
    """Rows, payload bytes and the largest number of rows sharing one key."""
    payload = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in (key, *values)), F.lit(0))
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(payload).alias("bytes"))
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.coalesce(F.max("n"), F.lit(0)).alias("max_per_key"),
    ).first()
    return int(row["rows"]), int(row["bytes"]), int(row["max_per_key"])


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    values: Sequence[str],
    on_missing: str = "error",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Append ``values`` of the ``dim`` row whose ``key`` equals each fact row's key.

    Keeps every fact row exactly once. ``on_missing="error"`` fails the job
    when a fact key has no entry; ``"null"`` leaves the values null instead.
    A key appearing twice in ``dim`` always raises :class:`DuplicateKeyError`.
    A null fact key matches nothing and gets null values.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    if not values:
        raise ValueError("name at least one value column")
    rows, size, max_per_key = dimension_size(dim, key, values)
    if max_per_key > 1:
        raise DuplicateKeyError(f"dimension key {key!r} is not unique")
    marked = dim.select(key, *values, F.lit(True).alias("_entry_found"))
    if rows <= broadcast_max_rows and size <= broadcast_max_bytes:
        marked = F.broadcast(marked)
    joined = facts.join(marked, key, "left")
    enriched = []
    for i, name in enumerate(values):
        value = F.col(name)
        if on_missing == "error" and i == 0:
            value = F.when(
                F.col("_entry_found").isNull() & F.col(key).isNotNull(),
                F.raise_error(F.concat(F.lit(f"no entry for {key} = "), F.col(key).cast("string"))),
            ).otherwise(value)
        enriched.append(value.alias(name))
    others = [c for c in facts.columns if c not in values]
    return joined.select(*others, *enriched)
