"""Predict which devices will return within a week, using logistic regression on recent activity."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, log1p, to_date, when

from firstlight.plans.shaping import stage
from firstlight.sources.datasets import create_small_dataframe

HISTORY_DAYS = 28
HORIZON_DAYS = 7

ACTIVITY_FEATURES = (
    "days_away",
    "days_known",
    "last_week",
    "last_fortnight",
    "active_days",
)
# Features, label and weight for two synthetic devices: a daily active one that returns and a
# churned one that does not. Used only when the training data is empty or has a single class.
PRIOR_ROWS = [(0, 27, 7, 14, 28, 1.0, 1), (27, 27, 0, 0, 1, 0.0, 1)]


def build_activity_features(dau_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute `ACTIVITY_FEATURES` for each device active in the four weeks up to `as_of_date`.

    `label` indicates whether the device appears in `dau_df` during the following week.
    """
    days_ago = col("age")
    activity = dau_df.select(
        "mid", datediff(lit(as_of_date), to_date("dt")).alias("age")
    )
    device_days = activity.filter(
        days_ago.between(-HORIZON_DAYS, HISTORY_DAYS - 1)
    ).distinct()
    features_df = device_days.groupBy("mid").agg(
        F.min(when(days_ago >= 0, days_ago)).alias("days_away"),
        F.max(days_ago).alias("days_known"),
        count_if(days_ago.between(0, 6)).alias("last_week"),
        count_if(days_ago.between(0, 13)).alias("last_fortnight"),
        count_if(days_ago >= 0).alias("active_days"),
        F.max(days_ago < 0).cast("double").alias("label"),
    )
    return features_df.filter(col("active_days") > 0)


def train(dau_df: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit and save a model on features from a week before `cutoff`, so that labels are known.

    Devices with identical features and label are aggregated into one weighted example, so the
    cost per solver iteration is independent of the number of devices.
    """
    features_df = build_activity_features(
        _filter_as_of(dau_df, cutoff), cutoff - timedelta(HORIZON_DAYS)
    )
    train_df = stage(features_df.groupBy(*ACTIVITY_FEATURES, "label").count())
    if train_df.select("label").distinct().count() < 2:
        train_df = train_df.union(
            create_small_dataframe(
                dau_df.sparkSession, PRIOR_ROWS, train_df.schema.toDDL()
            )
        )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, tol=1e-4, family="binomial"
    )
    estimator.fit(_with_features(train_df)).save(model_path)


def score(dau_df: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict each recently active device's probability of returning in the week after `cutoff`."""
    features_df = build_activity_features(_filter_as_of(dau_df, cutoff), cutoff)
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_features(features_df)
    )
    return predictions.select(
        "mid", vector_to_array("probability")[1].alias("return_probability")
    )


def _filter_as_of(dau_df: DataFrame, cutoff: date) -> DataFrame:
    return dau_df.filter(col("index_day") <= cutoff.isoformat())


def _with_features(df: DataFrame) -> DataFrame:
    feature_cols = {f"log_{name}": log1p(name) for name in ACTIVITY_FEATURES}
    # Inactivity is a stronger churn signal for a daily active device than for an occasional one.
    visit_rate = col("active_days") / (col("days_known") - col("days_away") + 2)
    feature_cols["missed_visits"] = log1p(visit_rate * col("days_away"))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.withColumns(feature_cols))
