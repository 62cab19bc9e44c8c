"""Logs stored so that one account's rows are found without reading the rest.

Each day's rows are sorted by account.  Parquet then keeps the first and last account of every row group and a Bloom filter of
all of them, and Spark skips the groups that can't hold the account it looks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classify import strip_realm
from .inputs import Reports

# Logs that can be searched by account, with the column that holds an event's time.
LOG_TIMES = {"portal": "date_time", "usage": "start_time", "radius": "date_time", "provisioning": "log_time"}
ACCOUNT = "account"                 # the user name without its realm
_GROUP_BYTES = 16 << 20             # small row groups leave little to read around a match
_GROUP_ACCOUNTS = 100_000


def _path(store: str, log: str) -> str:
    return f"{store.rstrip('/')}/{log}_by_account"


def index_log(rows: DataFrame, store: str, log: str) -> None:
    """Store a log's rows by day and account; days that ``rows`` holds are replaced, others stay.

    An account with very many rows spans several files, as rows are dealt by time as well.
    """
    order = ["odate", ACCOUNT, LOG_TIMES[log]]
    (rows.withColumn(ACCOUNT, strip_realm(F.col("user_name"))).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("odate")
     .option(f"parquet.bloom.filter.enabled#{ACCOUNT}", "true")
     .option(f"parquet.bloom.filter.expected.ndv#{ACCOUNT}", _GROUP_ACCOUNTS)
     .option("parquet.block.size", _GROUP_BYTES).parquet(_path(store, log)))


def index_logs(spark: SparkSession, data_dir: str, store: str) -> None:
    """Store all four logs of a folder of tables by account."""
    r = Reports(spark, data_dir)
    for log in LOG_TIMES:
        index_log(getattr(r, log), store, log)


def account_rows(spark: SparkSession, store: str, log: str, account: str) -> DataFrame:
    """The rows of one account in an indexed log, whatever realm its name carries there."""
    return spark.read.parquet(_path(store, log)).filter(F.col(ACCOUNT) == F.lit(account)).drop(ACCOUNT)
