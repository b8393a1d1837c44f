"""How far the values of a feature have moved from those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import checkpoint_root


def value_counts(df: DataFrame, text: list[str], numeric: list[str], by: list[str]) -> DataFrame:
    """Rows ``n`` for each ``by`` group, ``feature`` and value; ``label`` holds a text value, ``x`` a number."""
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("label"), F.lit(None).cast("double").alias("x")) for c in text]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("label"), F.col(c).cast("double").alias("x"))
              for c in numeric]
    return df.select(*by, F.inline(F.array(*cells))).groupBy(*by, "feature", "label", "x").agg(F.count("*").alias("n"))


def running_totals(df: DataFrame, groups: list[str], order: str, amount: str) -> DataFrame:
    """Add ``upto``: the sum of ``amount`` over the rows of a group up to this one in ``order``.

    Rows are sorted into ranges, summed within each range, and raised by the
    total of the ranges before it, so that no group has to fit in one task.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, "_range").agg(F.sum(amount).alias("_total"))
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    within = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_within", F.sum(amount).over(within)).join(totals, [*groups, "_range"])
            .withColumn("upto", F.col("_before") + F.col("_within")).drop("_range", "_within", "_before"))


def text_distance(live: DataFrame, trained: DataFrame, by: list[str]) -> DataFrame:
    """Half the sum of the differences between the shares of each value, for each group and feature.

    Both tables have ``feature``, ``label``, ``n`` and the group's rows as
    ``total``. Values that a group lacks add their whole share of training.
    """
    known = trained.select("feature", "label", (F.col("n") / F.col("total")).alias("known"))
    both = live.alias("l").join(
        known.alias("t"), (F.col("l.feature") == F.col("t.feature")) & F.col("l.label").eqNullSafe(F.col("t.label")), "left")
    share, known = F.col("n") / F.col("total"), F.coalesce("known", F.lit(0.0))
    return both.groupBy(*by, "l.feature").agg(
        F.greatest(F.lit(0.0), (F.sum(F.abs(share - known)) + 1 - F.sum(known)) / 2).alias("distance"))


def number_distance(live: DataFrame, trained: DataFrame, by: list[str]) -> DataFrame:
    """The largest difference between the shares of values up to x, over all x, for each group and feature.

    Both tables have ``feature``, ``x``, ``n`` and the group's rows as
    ``total``. Between two live values only the training share grows, so it is
    enough to compare at each live value and just below it.
    """
    grid = trained.select("feature", "x", "n").union(live.select("feature", "x", F.lit(0)))
    grid = running_totals(grid.groupBy("feature", "x").agg(F.sum("n").alias("n")), ["feature"], "x", "n")
    size = trained.groupBy("feature").agg(F.max("total").alias("trained"))
    known = grid.join(size, "feature").select(
        "feature", "x", (F.col("upto") / F.col("trained")).alias("known"), ((F.col("upto") - F.col("n")) / F.col("trained")).alias("known_below"))
    share, below = F.col("upto") / F.col("total"), (F.col("upto") - F.col("n")) / F.col("total")
    return running_totals(live, [*by, "feature"], "x", "n").join(known, ["feature", "x"]).groupBy(*by, "feature").agg(
        F.max(F.greatest(F.abs(share - F.col("known")), F.abs(below - F.col("known_below")))).alias("distance"))
