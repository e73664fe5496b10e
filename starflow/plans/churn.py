"""Churn propensity: a score of confirming a cancellation after a cut-off date.

What a listener did before the cut-off describes them, and whether they cancelled later is the
label, so cancelling listeners are observed for as long as all others. Known at the cut-off is who
has an earlier action and no earlier cancellation. A logistic regression from Spark ML learns from
three quarters of them, chosen by a hash of the listener's id; the rest are held out to measure it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.plans.activity import known_events
from starflow.plans.inputs import StarInputs, read_input

CANCELLED = "Cancel Confirmed"
PAGES = ("NextSong", "Like", "Dislike", "Add to Playlist", "Follow Artist", "Home", "Help", "Error", "Ad Break", "Upgrade", "Downgrade")
RECENT_MS = 14 * 24 * 60 * 60 * 1000


def known_listeners(actions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """One row per listener of ``actions`` known at ``cutoff`` (UTC), with features and ``cancelled``.

    ``actions`` holds ``user_id``, ``ts`` in epoch milliseconds, ``page`` and ``level``. Features are
    each page's share of the listener's actions, how much they did lately and before, and their level.
    """
    end = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    before, cancels = F.col("ts") < end, F.col("page") == CANCELLED
    seen = F.count_if(before)
    counts = actions.where("user_id IS NOT NULL").groupBy("user_id").agg(
        (F.count_if(cancels & (F.col("ts") >= end)) > 0).alias("cancelled"),
        F.count_if(cancels & before).alias("left_before"),
        seen.alias("seen"),
        F.log1p(F.count_if(before & (F.col("ts") >= end - RECENT_MS))).alias("recent"),
        F.log1p(F.count_if(F.col("ts") < end - RECENT_MS)).alias("earlier"),
        F.coalesce(F.avg(F.when(before, (F.col("level") == "paid").cast("double"))), F.lit(0.0)).alias("paid"),
        *[F.try_divide(F.count_if(before & (F.col("page") == p)), seen).alias(f"page_{i}") for i, p in enumerate(PAGES)],
    )
    return counts.where("seen > 0 AND left_before = 0").drop("seen", "left_before")


def with_churn_score(listeners: DataFrame) -> DataFrame:
    """Known listeners with ``held_out`` and ``score``, learned from those not held out."""
    first_digit = F.substring(F.md5(F.col("user_id").cast("string").cast("binary")), 1, 1)
    data = listeners.withColumn("held_out", first_digit.isin("0", "1", "2", "3")).withColumn("label", F.col("cancelled").cast("double"))
    inputs = [c for c in listeners.columns if c not in ("user_id", "cancelled")]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, maxIter=50),
        ]
    ).fit(data.where("NOT held_out"))
    return model.transform(data).withColumn("score", vector_to_array("probability")[1])


def held_out_auc(scores: DataFrame) -> float:
    """The share of pairs of a cancelled and another held-out listener that the scores put in order."""
    held_out = scores.where("held_out").withColumn("label", F.col("cancelled").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(held_out)


def churn_propensity(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2026, 11, 1)) -> DataFrame:
    """The score of every listener of the play log who is known at ``cutoff``."""
    events = known_events(StarInputs(spark, data_dir).log_records)
    scores = with_churn_score(known_listeners(events.select(F.col("listener").alias("user_id"), "ts", "page", "level"), cutoff))
    return scores.select(F.col("user_id").cast("string").alias("user_id"), F.col("score").alias("churn_score"), "cancelled", "held_out")


def churn_propensity_held_out(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2026, 8, 1)) -> DataFrame:
    """Scores of the account holders kept out of training; prints how well they rank cancellations."""
    scores = with_churn_score(known_listeners(read_input(spark, data_dir, "account_actions"), cutoff))
    print(f"AUC over held-out account holders: {held_out_auc(scores):.3f}")
    return scores.where("held_out").select("user_id", "cancelled", "score")
