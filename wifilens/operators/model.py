"""A learned score for automated login attacks per client address and day.

The threshold tiers label addresses that attack by sheer volume.  A logistic regression learns from them how attackers
behave, not how much they do: no feature depends on the number of attempts, so an address that behaves like them but
stays under the thresholds gets a high score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import classify as C
from .attacks import CLASS_ACCOUNT, CLASS_FIXED_PARAM, CLASS_IP

SHARES = ("wrong_pwd_share", "success_share", "error_share")
REPEATS = ("same_name", "same_agent")
FEATURES = SHARES + REPEATS


def address_features(classified: DataFrame) -> DataFrame:
    """Per (odate, user_ip): behaviour features and the tier label (1 if any tier took it).

    ``same_name`` and ``same_agent`` are the shares of an address's pairs of attempts that agree in account name and
    browser.  Unlike counts of distinct values they don't change with the number of attempts.  Rates per minute are left
    out: they would let the model find the labelled addresses by their volume again.
    A single attempt has no pairs, and its shares are 0; missing names and browsers each count as one value.
    """
    keys = ["odate", "user_ip"]
    rows = classified.filter(F.col("user_ip").isNotNull())
    detail = F.col("detail_info")
    values = {"same_name": F.col("user_name"), "same_agent": F.col("user_agent")}
    counted = (rows.select(*keys, F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()])))
               .groupBy(*keys, "kind", "value").agg(F.count("*").cast("double").alias("n")))
    same = counted.groupBy(*keys).agg(*[
        F.sum(F.when(F.col("kind") == k, F.col("n") * (F.col("n") - 1)).otherwise(0.0)).alias(k) for k in REPEATS])
    base = rows.groupBy(*keys).agg(
        F.count("*").alias("attempts"), F.count_distinct("user_name").alias("names"),
        F.max(F.col("login_class").isin(CLASS_FIXED_PARAM, CLASS_IP, CLASS_ACCOUNT).cast("int")).alias("label"),
        F.count_if(detail == F.lit(C.MSG_WRONG_PASSWORD)).alias("wrong_pwd_share"),
        F.count_if(detail == F.lit(C.MSG_SUCCESS)).alias("success_share"), F.count("err_type").alias("error_share"))
    pairs = F.greatest(F.col("attempts") * (F.col("attempts") - 1.0), F.lit(1.0))
    return base.join(same, keys).select(
        *keys, "attempts", "names", "label", *[(F.col(c) / F.col("attempts")).alias(c) for c in SHARES],
        *[(F.col(c) / pairs).alias(c) for c in REPEATS])


def fit_attack_model(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the scaler and a class-weighted logistic regression on labelled addresses."""
    pos = F.avg(F.col("label").cast("double"))
    rate = features.select(pos).first()[0] or 0.0
    weighted = features.withColumn(
        "w", F.when(F.col("label") == 1, F.lit(0.5 / max(rate, 1e-6))).otherwise(F.lit(0.5 / max(1 - rate, 1e-6))))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=reg,
                           maxIter=50),
    ])
    return pipe.fit(weighted.withColumn("label", F.col("label").cast("double")))


def score_addresses(model: PipelineModel, features: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Attack probability per (odate, user_ip); ``suspect`` marks high scores the tiers missed."""
    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("odate", "user_ip", "attempts", "names", "label", p.alias("score"),
                         ((p >= cutoff) & (F.col("label") == 0)).alias("suspect"))
