"""Live tables over the portal stream: hourly outcomes and tier-1 attack pairs.

Every micro-batch stores what it adds, under its own id: counts per hour and province, or counts
per pair and second.  A replayed batch overwrites its part, so nothing counts twice, and the current tables sum all
parts, so rows count whenever and in whatever order they arrive.  No state is held between batches and nothing expires.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import classify as C
from ..operators.attacks import FIXED_PARAM_THRESHOLD, login_attempts
from ..operators.dims import controller_lookup
from ..sources import loaders, sinks

HOUR_KEYS = ["window_start", "prov_id"]
PAIR_KEYS = ["odate", "user_ip", "ac_ip"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("prov_id", T.IntegerType()),
    T.StructField("attempts", T.LongType()), T.StructField("successes", T.LongType()),
    T.StructField("wrong_passwords", T.LongType())])
PAIR_TIME_SCHEMA = T.StructType([
    T.StructField("user_ip", T.StringType()), T.StructField("ac_ip", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()), T.StructField("n", T.LongType())])
PAIR_OUTPUT_SCHEMA = T.StructType([
    T.StructField("odate", T.DateType()), T.StructField("user_ip", T.StringType()),
    T.StructField("ac_ip", T.StringType()), T.StructField("attempts", T.LongType()),
    T.StructField("crossed_at", T.TimestampNTZType())])
_BATCH = T.StructField("batch_id", T.LongType())


def hourly_outcomes(portal_rows: DataFrame, controllers: DataFrame) -> DataFrame:
    """Attempts, successes and wrong passwords per clock hour and controller province."""
    rows = controller_lookup(login_attempts(loaders.load_portal_log(portal_rows)), controllers)
    return (rows.groupBy(F.date_trunc("hour", "date_time").cast("timestamp_ntz").alias("window_start"), "prov_id")
            .agg(F.count("*").alias("attempts"),
                 F.count_if(F.col("detail_info") == F.lit(C.MSG_SUCCESS)).alias("successes"),
                 F.count_if(F.col("detail_info") == F.lit(C.MSG_WRONG_PASSWORD)).alias("wrong_passwords")))


def hourly_writer(path: str, controllers: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: the counts that a batch adds."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_part(hourly_outcomes(batch, controllers), path, batch_id)
    return write


def current_hours(spark: SparkSession, path: str) -> DataFrame:
    """The hourly table as of the last batch."""
    parts = spark.read.schema(T.StructType([*HOURLY_SCHEMA.fields, _BATCH])).parquet(path)
    return parts.groupBy(*HOUR_KEYS).agg(*[F.sum(c).alias(c) for c in ("attempts", "successes", "wrong_passwords")])


def pair_times(portal_rows: DataFrame) -> DataFrame:
    """Attempts per pair and second: a pair has at most one row for each second of its day."""
    attempts = login_attempts(loaders.load_portal_log(portal_rows)).filter(F.col("user_ip").isNotNull())
    return attempts.groupBy(*PAIR_KEYS, "date_time").agg(F.count("*").alias("n"))


def crossed_pairs(times: DataFrame, threshold: int = FIXED_PARAM_THRESHOLD) -> DataFrame:
    """Pairs with more than ``threshold`` attempts, and when the first attempt beyond it came.

    Attempts are put in order for these pairs only, which are few.
    """
    many = times.groupBy(*PAIR_KEYS).agg(F.sum("n").alias("n")).filter(F.col("n") > threshold).select(*PAIR_KEYS)
    times = times.join(many, PAIR_KEYS, "left_semi")
    seconds = times.groupBy(*PAIR_KEYS, "date_time").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*PAIR_KEYS).orderBy("date_time"))
    return (seconds.withColumn("so_far", so_far).groupBy(*PAIR_KEYS)
            .agg(F.sum("n").alias("attempts"), F.min(F.when(F.col("so_far") > threshold, F.col("date_time"))).alias("crossed_at"))
            .filter(F.col("attempts") > threshold))


def pair_writer(parts: str, emitted: str, threshold: int = FIXED_PARAM_THRESHOLD) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: stores what a batch adds, then emits its pairs that are past the threshold as they stand now.

    Only the days that the batch has rows for are read back, so its cost doesn't grow with the days stored before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sinks.write_part(pair_times(batch), parts, batch_id, "odate")
        fields = [*PAIR_TIME_SCHEMA.fields, _BATCH, PAIR_OUTPUT_SCHEMA["odate"]]
        stored = spark.read.schema(T.StructType(fields)).parquet(parts)
        added = stored.filter(F.col("batch_id") == batch_id).select(*PAIR_KEYS)
        days = [row["odate"] for row in added.select("odate").distinct().collect()]
        crossed = crossed_pairs(stored.filter(F.col("odate").isin(days)), threshold)
        sinks.write_part(added.distinct().join(crossed, PAIR_KEYS).select(*PAIR_OUTPUT_SCHEMA.names), emitted, batch_id)
    return write


def current_pairs(spark: SparkSession, emitted: str) -> DataFrame:
    """The latest row emitted for each pair."""
    log = spark.read.schema(T.StructType([*PAIR_OUTPUT_SCHEMA.fields, _BATCH])).parquet(emitted)
    latest = F.max_by(F.struct("attempts", "crossed_at"), "batch_id").alias("latest")
    return log.groupBy(*PAIR_KEYS).agg(latest).select(*PAIR_KEYS, "latest.*")
