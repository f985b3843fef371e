"""Features as of the end of each day of a stay, from what had happened by then.

Events are first reduced to one row per stay and day, which bounds a stay with
very many readings; running aggregates over a stay's days do the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acuity.functions import presets as P
from acuity.operators import features as FE

DAY_MINUTES = 1440


def first_day(offset: Column) -> Column:
    """The first day whose end lies after the offset; all before admission counts from day 1 on."""
    return (F.greatest(F.floor(offset / DAY_MINUTES), F.lit(0)) + 1).cast("int")


def _parts(how: str, value: Column, out: str) -> list[Column]:
    """What a day keeps of an aggregate so that days can be combined."""
    if how == "avg":
        return [F.sum(value).alias(f"{out}_sum"), F.count(value).alias(f"{out}_n")]
    return [getattr(F, how)(value).alias(out)]


def daily_features(tables: dict[str, DataFrame], key: str = P.KEY) -> DataFrame:
    """One uncleaned feature row per patient row and day begun before discharge, with its ``day``."""
    vitals = FE.dedupe_by_id(tables["vitalperiodic"], "vitalperiodicid")
    labs = FE.latest_versions(tables["lab"], columns=[key, "labname", "labresult", "labresultoffset"], with_count=False)
    drugs = (tables["medication"].groupBy(key, "drugname")
             .agg(F.min(first_day(F.col("drugorderoffset"))).alias("day")))
    lab_specs = [(f"{how}_{stem}", how, F.when(F.col("labname") == name, FE.not_nan("labresult")))
                 for name, stem in P.LAB_PIVOT for how in P.LAB_STATS]
    name = FE.ascii_lower(F.col("drugname"))
    blocks = [
        (vitals.withColumn("day", first_day(F.col("observationoffset"))),
         [(out, how, FE.not_nan(source)) for out, how, source in P.VITAL_ROLLUPS]),
        (labs.withColumn("day", first_day(F.col("labresultoffset"))), lab_specs),
        (drugs, [("num_unique_meds", "sum", F.col("drugname").isNotNull().cast("int"))] + [
            (out, "max", F.coalesce(name.contains(word), F.lit(False)).cast("int")) for out, word in P.DRUG_FLAGS]),
    ]
    patient = tables["patient"]
    last = F.ceil(F.col("unitdischargeoffset") / DAY_MINUTES).cast("int")
    days = (patient.groupBy(key).agg(F.max(last).alias("last")).where("last > 0")
            .select(key, F.explode(F.sequence(F.lit(1), F.col("last"))).alias("day")))
    so_far = Window.partitionBy(key).orderBy("day")
    running = []
    for events, specs in blocks:
        per_day = events.groupBy(key, "day").agg(*[part for out, how, value in specs for part in _parts(how, value, out)])
        days = days.join(per_day, [key, "day"], "left")
        for out, how, _ in specs:
            if how == "avg":
                n = F.sum(f"{out}_n").over(so_far)
                running.append(F.when(n > 0, F.sum(f"{out}_sum").over(so_far) / n).alias(out))
            else:
                running.append(getattr(F, how)(out).over(so_far).alias(out))
    scores = FE.first_score(tables["apachepatientresult"], key, columns=list(P.SCORE_COLUMNS)).select(
        key, *[FE.not_nan(F.col(c).cast("double")).alias(c) for c in P.SCORE_COLUMNS])
    spine = patient.select(key, "age", "gender", "ethnicity", last.alias("last"))
    return (days.select(key, "day", *running).join(spine, key).where(F.col("day") <= F.col("last")).drop("last")
            .join(scores, key, "left"))
