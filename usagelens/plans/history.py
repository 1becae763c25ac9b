"""Each object's migration wave over time, as periods of validity in a stored table.

The table has two parts below its folder. ``current/upto=<week>`` holds the
periods that last until that week; ``ended/week=<week>`` holds those that ended
with it, and never changes later. A new week is worked out from its snapshot
and the periods current before it, and replaces only its own two folders, so
applying it again changes nothing and an interrupted run can be repeated.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import IDENTITY
from ..operators.scoring import wave_of_rank, wave_rank

PERIOD_COLUMNS = (*IDENTITY, "migration_wave", "valid_from", "valid_to")
CURRENT = ", ".join(f"{c} string" for c in (*IDENTITY, "migration_wave")) + ", valid_from timestamp_ntz"
ENDED = f"{CURRENT}, valid_to timestamp_ntz"
_WEEK = "%Y%m%d%H%M%S"


def object_waves(snapshots: DataFrame) -> DataFrame:
    """The earliest wave of each object in each snapshot."""
    waves = snapshots.groupBy("as_of", *IDENTITY).agg(F.min(wave_rank()).alias("rank"))
    return waves.select("as_of", *IDENTITY, wave_of_rank(F.col("rank")).alias("migration_wave"))


def start_history(table_dir: str, snapshots: DataFrame, weeks: list[datetime]) -> None:
    """Fill an empty history from the snapshots of all ``weeks`` at once."""
    weeks = sorted(weeks)
    places = F.create_map(*(F.lit(x) for i, week in enumerate(weeks) for x in (week.strftime(_WEEK), i)))
    waves = object_waves(snapshots).withColumn("place", places[F.date_format("as_of", "yyyyMMddHHmmss")])
    order = Window.partitionBy(*IDENTITY).orderBy("place")
    same = (F.lag("place").over(order) == F.col("place") - 1) & (F.lag("migration_wave").over(order) == F.col("migration_wave"))
    runs = waves.withColumn("opens", (~F.coalesce(same, F.lit(False))).cast("int")).withColumn("run", F.sum("opens").over(order))
    periods = runs.groupBy(*IDENTITY, "run", "migration_wave").agg(F.min("as_of").alias("valid_from"), F.max("place").alias("last"))
    ends = F.array(*(F.lit(week).cast("timestamp_ntz") for week in weeks[1:]), F.lit(None).cast("timestamp_ntz"))
    periods = periods.withColumn("valid_to", F.get(ends, "last")).select(*PERIOD_COLUMNS)
    ended = periods.where("valid_to is not null").withColumn("week", F.date_format("valid_to", "yyyyMMddHHmmss"))
    ended.write.partitionBy("week").parquet(f"{table_dir}/ended")
    periods.where("valid_to is null").drop("valid_to").write.parquet(_current(table_dir, weeks[-1]))


def add_week(table_dir: str, snapshot: DataFrame, week: datetime) -> None:
    """Bring the history up to date with the snapshot of ``week``, the latest week or the one after it.

    An object that the snapshot lacks, or has in another wave, ends its period.
    """
    spark = snapshot.sparkSession
    before = max((w for w in _weeks(spark, table_dir) if w < week), default=None)
    known = spark.createDataFrame([], CURRENT) if before is None else spark.read.schema(CURRENT).parquet(_current(table_dir, before))
    new = object_waves(snapshot).select(*IDENTITY, F.col("migration_wave").alias("new_wave"))
    met = known.join(new, [known[c].eqNullSafe(new[c]) for c in IDENTITY], "full")
    stays = F.coalesce(F.col("migration_wave") == F.col("new_wave"), F.lit(False))
    now = F.lit(week).cast("timestamp_ntz")
    ended = met.where(~stays & F.col("valid_from").isNotNull()).select(*(known[c] for c in IDENTITY), "migration_wave", "valid_from", now.alias("valid_to"))
    ended.write.mode("overwrite").parquet(f"{table_dir}/ended/week={week.strftime(_WEEK)}")
    current = met.where("new_wave is not null").select(
        *(new[c] for c in IDENTITY), F.col("new_wave").alias("migration_wave"), F.when(stays, F.col("valid_from")).otherwise(now).alias("valid_from")
    )
    current.write.mode("overwrite").parquet(_current(table_dir, week))


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All periods; ``valid_to`` is null for those that include the latest week."""
    current = spark.read.schema(CURRENT).parquet(_current(table_dir, max(_weeks(spark, table_dir))))
    ended = current.limit(0).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    try:
        ended = spark.read.schema(ENDED).parquet(f"{table_dir}/ended").select(*PERIOD_COLUMNS)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    return current.withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).select(*PERIOD_COLUMNS).union(ended)


def _current(table_dir: str, week: datetime) -> str:
    return f"{table_dir}/current/upto={week.strftime(_WEEK)}"


def _weeks(spark: SparkSession, table_dir: str) -> set[datetime]:
    """The weeks applied so far."""
    try:
        files = spark.read.schema(CURRENT).parquet(f"{table_dir}/current").inputFiles()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {datetime.strptime(found[1], _WEEK) for file in files if (found := re.search(r"/upto=(\d+)/", file))}
