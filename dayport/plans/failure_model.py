"""A model of delivery failures: which file transfers are likely to fail.

Each delivery attempt gets features from the attempt log and the bucket
listing -- file size, storage class, hour and weekday, how many times the
file was tried before and how many of those failed, how many distinct files
target the same remote path, and the file's age when tried.  A logistic
regression is trained on the older attempts and scores the newest ones
(a time-ordered hold-out), so scores can drive retry scheduling and alerts.
A failure is any attempt whose outcome is not ``ok`` (lost attempts too).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayport.session import new_run_dir, pin_utc, read_table

NUMERIC = ["log_size", "hour", "weekday", "retry_no", "prior_failures", "path_writers", "age_hours"]


def attempt_features(attempts: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per attempt with its features and the ``failed`` label."""
    sizes = objects.select("object_key", "size_bytes", "storage_class", "last_modified")
    per_object = Window.partitionBy("object_key").orderBy("started_at", "attempt_id")
    earlier = per_object.rowsBetween(Window.unboundedPreceding, -1)
    failed = (F.coalesce(F.col("outcome"), F.lit("lost")) != F.lit("ok")).cast("double")
    writers = attempts.groupBy("remote_path").agg(F.countDistinct("object_key").alias("path_writers"))
    return (
        attempts.join(sizes, "object_key", "left")
        .join(writers, "remote_path", "left")
        .withColumn("failed", failed)
        .select(
            "attempt_id",
            "object_key",
            "started_at",
            "failed",
            F.log1p(F.coalesce("size_bytes", F.lit(0))).alias("log_size"),
            F.coalesce("storage_class", F.lit("UNKNOWN")).alias("storage_class"),
            F.hour("started_at").cast("double").alias("hour"),
            F.dayofweek("started_at").cast("double").alias("weekday"),
            (F.row_number().over(per_object) - 1).cast("double").alias("retry_no"),
            F.coalesce(F.sum(failed).over(earlier), F.lit(0.0)).alias("prior_failures"),
            F.col("path_writers").cast("double"),
            F.coalesce(
                (F.unix_seconds("started_at") - F.unix_seconds("last_modified")) / F.lit(3600.0), F.lit(0.0)
            ).alias("age_hours"),
        )
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="storage_class", outputCol="_class_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_class_ix"], outputCols=["_class_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC + ["_class_vec"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="failed", regParam=0.1, maxIter=100),
        ]
    )


def split_by_time(features: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Older attempts for training, the newest ``holdout`` share for scoring."""
    cut = features.approxQuantile("_t", [1.0 - holdout], 0.001)[0]
    return features.where(F.col("_t") < cut), features.where(F.col("_t") >= cut)


def train_and_score(attempts: DataFrame, objects: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, float]:
    """Fit on older attempts; score the newest.  Returns (scores, held-out AUC)."""
    feats = attempt_features(attempts, objects).withColumn("_t", F.unix_seconds("started_at").cast("double"))
    train, test = split_by_time(feats, holdout)
    # A fitted regression keeps a summary that refers to the session, which can't be sent to tasks once
    # the session has observed a write; a model read back from its files has none.
    saved = new_run_dir(attempts.sparkSession, "failure-model")
    _pipeline().fit(train).write().save(saved)
    scored = PipelineModel.load(saved).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="failed", rawPredictionCol="rawPrediction").evaluate(scored)
    out = scored.select(
        "attempt_id",
        "object_key",
        "started_at",
        vector_to_array("probability")[1].alias("failure_probability"),
        (F.col("prediction") == 1.0).alias("predicted_failure"),
        (F.col("failed") == 1.0).alias("failed"),
    )
    return out, auc


def delivery_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probabilities for the newest fifth of delivery attempts."""
    pin_utc(spark)
    scores, _ = train_and_score(
        read_table(spark, tables_dir, "delivery_attempts"), read_table(spark, tables_dir, "landed_objects")
    )
    return scores
