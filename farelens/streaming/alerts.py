"""Price alerts: offers on a live topic that undercut all earlier ones for the same departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.rows import utc_day
from farelens.schema import LABEL
from farelens.streaming.sinks import read_batches, write_batch

DEPARTURE = ["flight", "class", "departure"]


class FareDrops:
    """A ``foreachBatch`` handler that reports each offer cheaper than all before it, in the order of ``message_id``.

    A departure is a flight, a class and the UTC date on which the flight
    leaves; its first offer is no drop. The lowest fares of each micro-batch
    are stored under ``lowest``, so a stream that starts again knows them, and
    a batch that runs again gives the same rows. Put ``FirstCopies`` before
    this handler if redelivered messages shouldn't count.
    """

    def __init__(self, output: str):
        self.lowest = f"{output}/lowest"
        self.drops = f"{output}/drops"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        departure = F.date_add(utc_day("sent_at"), F.col("days_left")).alias("departure")
        offers = batch.where(F.col("reason").isNull()).select("message_id", "flight", "class", departure, LABEL).dropna().persist()
        try:
            write_batch(offers.groupBy(*DEPARTURE).agg(F.min(LABEL).alias("lowest")), self.lowest, batch_id)
            known = read_batches(batch.sparkSession, self.lowest).where(F.col("batch_id") < batch_id)
            known = known.groupBy(*DEPARTURE).agg(F.min("lowest").alias("lowest"))
            before = Window.partitionBy(*DEPARTURE).orderBy("message_id").rowsBetween(Window.unboundedPreceding, -1)
            compared = offers.join(known, DEPARTURE, "left").withColumn("lowest_before", F.least("lowest", F.min(LABEL).over(before)))
            drops = compared.where(F.col(LABEL) < F.col("lowest_before"))
            write_batch(drops.select("message_id", *DEPARTURE, LABEL, "lowest_before"), self.drops, batch_id)
        finally:
            offers.unpersist()
