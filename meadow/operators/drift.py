"""How far each week's values have moved away from all earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7 * 24 * 3600
# Seconds from the first Monday before 1970 to 1970, which began on a Thursday.
SINCE_MONDAY = 3 * 24 * 3600


def weekly_drift(rows: DataFrame, at: str, measures: Sequence[str], folder: str) -> DataFrame:
    """For each week and measure, the largest gap between the shares of new and of earlier values up to any number.

    One row for each week (Monday to Sunday, UTC) that has rows: ``week_start``, ``measure``,
    ``measured``, the week's number of finite values, and ``drift``, from 0 (spread alike) to
    1 (no overlap). ``drift`` is null where the week or the time before it has no value.
    Rows without a time belong to no week.

    The gap is largest at one of the week's own values, so each of these needs to know how many
    earlier values lie below it. Week numbers are compared bit by bit: of two weeks, the earlier
    one has a 0 where they first differ. For each bit, the weeks that agree in all higher ones
    form a group, in which values of weeks with a 0 are counted for those with a 1. That takes
    one row for each bit of a value, however many weeks there are.

    Values are dealt to tasks in order, and ``folder`` takes the dealt ones. A task needs from
    the tasks before it only the number of values of each group.
    """
    spark = rows.sparkSession
    week = F.floor((F.unix_seconds(F.col(at)) + SINCE_MONDAY) / WEEK).cast("long")
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    long = rows.where(F.col(at).isNotNull()).select(week.alias("week"), F.inline(F.array(*pairs)))
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    counted = long.groupBy("measure", "week", F.when(finite, F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("times"))
    counted.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()).write.parquet(folder)
    dealt = spark.read.parquet(folder)

    known = F.when(F.col("value").isNotNull(), F.col("times")).otherwise(0)
    before = Window.partitionBy("measure").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = dealt.groupBy("measure", "week").agg(F.sum(known).alias("measured")).withColumn("earlier", F.sum("measured").over(before))

    first, last = dealt.agg(F.min("week"), F.max("week")).first()
    number = F.col("week") - F.lit(first or 0)
    bits = ((last or 0) - (first or 0)).bit_length()
    # Besides the groups of each bit, every week is a group of its own.
    groups = [F.struct(F.lit(-1).alias("bit"), number.alias("team"), F.lit(True).alias("counts"), F.lit(True).alias("asks"))]
    for bit in range(bits):
        later = F.shiftright(number, bit).bitwiseAND(F.lit(1)) == 1
        groups.append(
            F.struct(F.lit(bit).alias("bit"), F.shiftright(number, bit + 1).alias("team"), (~later).alias("counts"), later.alias("asks"))
        )
    group = ["measure", "bit", "team"]
    placed = dealt.where("value is not null").select("part", "measure", "week", "value", "times", F.inline(F.array(*groups)))
    placed = placed.withColumn("times", F.when(F.col("counts"), F.col("times")).otherwise(0))
    parts = placed.groupBy("part", *group).agg(F.sum("times").alias("times"))
    parts_before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # What lies in earlier tasks comes as a row without a value, which is sorted first.
    carried = parts.withColumn("times", F.coalesce(F.sum("times").over(parts_before), F.lit(0)))
    up_to = Window.partitionBy("part", *group).orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    ranked = (
        placed.unionByName(carried, allowMissingColumns=True)
        .withColumn("up_to", F.sum("times").over(up_to))
        .withColumn("below", F.col("up_to") - F.sum("times").over(Window.partitionBy("part", *group, "value")))
        .where("asks")
    )
    own, others = F.col("bit") == -1, F.col("bit") >= 0

    def total(name: str, which: Column) -> Column:
        return F.sum(F.when(which, F.col(name)).otherwise(0))

    values = ranked.groupBy("part", "measure", "week", "value").agg(
        *[total(name, which).alias(f"{whose}_{name}") for name in ("up_to", "below") for whose, which in (("own", own), ("earlier", others))]
    )
    gaps = [F.abs(F.col(f"own_{name}") / F.col("measured") - F.col(f"earlier_{name}") / F.col("earlier")) for name in ("up_to", "below")]
    drift = (
        values.join(weeks.where("measured > 0 and earlier > 0"), ["measure", "week"])
        .groupBy("measure", "week")
        .agg(F.max(F.greatest(*gaps)).alias("drift"))
    )
    monday = F.date_from_unix_date((F.col("week") * 7 - 3).cast("int"))
    return weeks.join(drift, ["measure", "week"], "left").select(monday.alias("week_start"), "measure", "measured", "drift")
