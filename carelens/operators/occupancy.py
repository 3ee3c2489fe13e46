"""Beds in use per hospital and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bed_occupancy(admissions: DataFrame) -> DataFrame:
    """Beds in use, admissions and discharges of each hospital on every day that has any.

    A stay uses a bed from its admission date up to the day before its end: the discharge date
    or, without one, ``length_of_stay`` days after admission. Stays without a start or end, or
    that end before they start, are left out.

    Stays become two changes, which tasks add up per hospital and day before any shuffle. Only
    these daily changes are put in order, so a large hospital costs one row per day, and days
    without a change are filled in at the end.
    """
    ends = F.coalesce("discharge_date", F.date_add("admission_date", F.col("length_of_stay")))
    stays = (admissions.select("admission_id", "hospital_code", "admission_date", ends.alias("_end"))
             .dropDuplicates(["admission_id"]).where("admission_date <= _end"))
    changes = stays.select("hospital_code", F.inline(F.array(
        F.struct(F.col("admission_date").alias("_day"), F.lit(1).alias("_in"), F.lit(0).alias("_out")),
        F.struct(F.col("_end").alias("_day"), F.lit(0).alias("_in"), F.lit(1).alias("_out")))))
    by_day = Window.partitionBy("hospital_code").orderBy("_day")
    levels = (changes.groupBy("hospital_code", "_day").agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
              .withColumns({"occupied_beds": F.sum(F.col("_in") - F.col("_out")).over(by_day), "_next": F.lead("_day").over(by_day)}))
    same_level = F.when(F.col("occupied_beds") > 0, F.sequence("_day", F.date_sub("_next", 1))).otherwise(F.array("_day"))

    def on_its_day(count: str):
        return F.when(F.col("day") == F.col("_day"), F.col(count)).otherwise(F.lit(0)).cast("bigint")

    return levels.withColumn("day", F.explode(same_level)).select(
        "hospital_code", "day", "occupied_beds", on_its_day("_in").alias("admissions"), on_its_day("_out").alias("discharges"))
