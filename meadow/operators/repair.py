"""Mending measurements that were entered in the wrong unit, and labels written in several ways."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meadow.operators.quantiles import exact_quantiles


def tidy_label(label: Column) -> Column:
    """A label in lower case without white space around it; null if nothing is left."""
    tidy = F.regexp_replace(F.lower(label), r"(?U)^\s+|\s+$", "")
    return F.when(tidy != "", tidy)


def repair_units(
    rows: DataFrame, measures: Sequence[str], label: str, folder: str, factor: float = 10.0, flag: str = "in_mm"
) -> DataFrame:
    """Rows with tidy labels, and with measures divided by ``factor`` where all were entered that much too large.

    Measures that are not finite and above 0 become null. A row is compared with the medians
    of its label (null is a label too): it is too large if its measures, taken together as a
    geometric mean, exceed them by more than the square root of ``factor``. ``flag`` says
    whether it was. Other columns stay as they are, and so do repeated rows.
    """

    def usable(name: str) -> Column:
        value = F.col(name)
        return F.when((value > 0) & ~F.isnan(value) & (value != float("inf")), value)

    tidy = rows.withColumns({**{m: usable(m) for m in measures}, label: tidy_label(F.col(label))})
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
    medians = exact_quantiles(tidy.select(label, F.inline(pairs)), [label, "measure"], "value", {"median": 0.5}, folder)
    typical = medians.groupBy(F.col(label).alias("typical label")).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"typical {m}") for m in measures]
    )
    excess = F.filter(F.array(*[F.log(F.col(m) / F.col(f"typical {m}")) for m in measures]), lambda e: e.isNotNull())
    total = F.aggregate(excess, F.lit(0.0), lambda a, b: a + b)
    too_large = total > F.size(excess) * F.log(F.lit(factor)) / 2
    return (
        tidy.join(typical, F.col(label).eqNullSafe(F.col("typical label")), "left")
        .withColumn(flag, too_large)
        .withColumns({m: F.when(F.col(flag), F.col(m) / factor).otherwise(F.col(m)) for m in measures})
        .select(*[F.col(f"`{c}`") for c in rows.columns], flag)
    )
