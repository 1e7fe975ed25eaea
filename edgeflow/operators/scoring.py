"""Learned scores from follow behaviour: suspension risk and follow-back likelihood.

Features are per-account aggregates of the follow graph (distinct follower
and following counts, follow-back share) and account age, computed with
grouped aggregations and key joins.  Models are Spark ML pipelines
(``VectorAssembler`` -> ``StandardScaler`` -> ``LogisticRegression``), so
training and scoring run on the executors.  A held-out slice chosen by id
is never used for training and gives the reported area under the ROC curve.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.events import valid_events
from edgeflow.operators.joins import partition_by_keys
from edgeflow.plans.durable import save_table

log = logging.getLogger(__name__)


def account_features(accounts_df: DataFrame, follows_df: DataFrame) -> DataFrame:
    """Per account: log follower/following counts, their ratio, follow-back share, age and profile flags."""
    pairs = (
        follows_df.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select("src", "dst")
        .distinct()
    )
    back = pairs.alias("f").join(
        pairs.alias("r"), (F.col("f.dst") == F.col("r.src")) & (F.col("f.src") == F.col("r.dst")), "left_semi"
    )
    following = pairs.groupBy(F.col("src").alias("account_id")).agg(F.count(F.lit(1)).alias("following"))
    followers = pairs.groupBy(F.col("dst").alias("account_id")).agg(F.count(F.lit(1)).alias("followers"))
    mutual = back.groupBy(F.col("src").alias("account_id")).agg(F.count(F.lit(1)).alias("mutual"))
    created = F.unix_micros(F.col("created_at").cast("timestamp"))
    ref = accounts_df.agg(F.max(created)).collect()[0][0] or 0
    a = accounts_df.select("account_id", "created_at", "bio", "lang", "display_name")
    j = a.join(following, "account_id", "left").join(followers, "account_id", "left").join(mutual, "account_id", "left")
    fo = F.coalesce("following", F.lit(0)).cast("double")
    fe = F.coalesce("followers", F.lit(0)).cast("double")
    age_days = F.greatest(F.lit(1.0), (F.lit(ref) - created) / F.lit(86_400e6))
    return j.select(
        "account_id",
        F.log1p(fo).alias("log_following"),
        F.log1p(fe).alias("log_followers"),
        (F.log1p(fo) - F.log1p(fe)).alias("log_ratio"),
        (F.coalesce("mutual", F.lit(0)) / F.greatest(fo, F.lit(1.0))).alias("follow_back_share"),
        F.log(age_days).alias("log_age_days"),
        (F.log1p(fo) - F.log(age_days)).alias("log_follow_rate"),
        F.col("bio").isNull().cast("double").alias("no_bio"),
        F.col("lang").isNull().cast("double").alias("no_lang"),
        F.log1p(F.coalesce(F.length("display_name"), F.lit(0))).alias("log_name_len"),
    )


ACCOUNT_FEATURES = [
    "log_following", "log_followers", "log_ratio", "follow_back_share", "log_age_days", "log_follow_rate",
    "no_bio", "no_lang", "log_name_len",
]


def _pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])


def _auc(scored: DataFrame) -> float | None:
    counts = scored.groupBy("label").count().collect()
    if len(counts) < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored))


def suspended_account_scoring(
    accounts_df: DataFrame, follows_df: DataFrame, holdout_mod: int = 10
) -> tuple[DataFrame, float | None]:
    """``account_id``, ``score`` in [0, 1] for every account, and the held-out ROC AUC.

    Labels: ``suspended`` = 1, ``active`` = 0, others unlabelled.  Accounts with
    ``account_id % holdout_mod == 0`` are held out of training.
    """
    feats = account_features(accounts_df, follows_df).join(
        accounts_df.select("account_id", "status"), "account_id"
    )
    label = F.when(F.col("status") == "suspended", 1.0).when(F.col("status") == "active", 0.0)
    data = feats.withColumn("label", label).withColumn("held_out", F.col("account_id") % holdout_mod == 0).persist()
    model = _pipeline(ACCOUNT_FEATURES).fit(data.where(F.col("label").isNotNull() & ~F.col("held_out")))
    scored = model.transform(data)
    auc = _auc(scored.where(F.col("label").isNotNull() & F.col("held_out")))
    log.info("suspension scoring: held-out area under ROC = %s", auc)
    out = scored.select("account_id", vector_to_array("probability")[1].alias("score"))
    return out, auc


def follow_back_prediction(
    follows_df: DataFrame, events: DataFrame, accounts_df: DataFrame, holdout_mod: int = 10
) -> tuple[DataFrame, float | None]:
    """For every one-way follow ``src -> dst`` of the snapshot: the chance ``dst`` follows back.

    Label: a valid ``follow`` event ``dst -> src`` appears in the event feed.
    Features: both accounts' graph features.  Pairs whose ``src`` falls in the
    hold-out slice (``src % holdout_mod == 0``) are not trained on and give the AUC.
    """
    pairs = follows_df.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    pairs = pairs.select("src", "dst").distinct()
    one_way = pairs.alias("f").join(
        pairs.alias("r"), (F.col("f.dst") == F.col("r.src")) & (F.col("f.src") == F.col("r.dst")), "left_anti"
    )
    back = (
        valid_events(events)
        .where(F.col("act") == "follow")
        .select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    # stored, so that Spark can split the pairs of a hub in the joins with it
    feats = save_table(account_features(accounts_df, follows_df), "account-features")
    fs = feats.select(F.col("account_id").alias("src"), *[F.col(c).alias(f"s_{c}") for c in ACCOUNT_FEATURES])
    fd = feats.select(F.col("account_id").alias("dst"), *[F.col(c).alias(f"d_{c}") for c in ACCOUNT_FEATURES])
    cols = [f"s_{c}" for c in ACCOUNT_FEATURES] + [f"d_{c}" for c in ACCOUNT_FEATURES]
    # the followers of a hub are split in its join, and a cached partition holds about as many rows at any size
    data = one_way.join(back, ["src", "dst"], "left").join(fd, "dst", "left")
    data = (
        partition_by_keys(data, follows_df.count(), "src")
        .join(fs, "src", "left")
        .fillna(0.0, subset=cols + ["label"])
        .withColumn("held_out", F.col("src") % holdout_mod == 0)
        .persist()
    )
    model = _pipeline(cols).fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    auc = _auc(scored.where(F.col("held_out")))
    log.info("follow-back prediction: held-out area under ROC = %s", auc)
    out = scored.select("src", "dst", vector_to_array("probability")[1].alias("score"), F.col("label").cast("int"))
    return out, auc
