"""Log-linear model of loading time by device model, app version and entry point."""

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exp, log, percentile_approx

from firstlight.logs.parse import (
    launch_entry,
    launch_number,
    startups,
    with_ingest_date,
)
from firstlight.plans.shaping import stage
from firstlight.sources.datasets import create_small_dataframe

FEATURE_COLUMNS = ["md", "vc", "entry"]
NUM_HASH_FEATURES = 2**14
# Fallback prediction when there is no training data.
DEFAULT_LOADING_MS = 1_000


def get_timed_launches(requests: DataFrame) -> DataFrame:
    """Return startups with a positive `loading_time`, plus ingest date and `FEATURE_COLUMNS`."""
    launches = with_ingest_date(startups(requests)).select(
        "request_id",
        "ingest_date",
        "md",
        "vc",
        launch_entry(),
        launch_number("loading_time"),
    )
    return launches.filter(col("loading_time") > 0)


def train(launches: DataFrame, model_path: str) -> None:
    """Fit a ridge regression on log-transformed loading time and save it to `model_path`.

    Trains on the median of each feature combination, weighted by launch count. This keeps training
    cheap and prevents the slow outliers that the model should detect from biasing it upward.
    """
    medians = launches.groupBy(*FEATURE_COLUMNS).agg(
        log(percentile_approx("loading_time", 0.5, 1000)).alias("label"),
        count("*").alias("launches"),
    )
    train_df = stage(medians)
    if train_df.isEmpty():
        default_row = (None, None, None, math.log(DEFAULT_LOADING_MS), 1)
        train_df = create_small_dataframe(
            launches.sparkSession, [default_row], train_df.schema.toDDL()
        )
    estimator = LinearRegression(
        weightCol="launches", regParam=0.01, solver="l-bfgs", tol=1e-4
    )
    estimator.fit(_with_features(train_df)).save(model_path)


def score(launches: DataFrame, model_path: str) -> DataFrame:
    """Return actual and predicted loading times. Null or unseen feature values have no effect."""
    predictions = LinearRegressionModel.load(model_path).transform(
        _with_features(launches)
    )
    return predictions.select(
        "request_id", "loading_time", exp("prediction").alias("expected_ms")
    )


def _with_features(launches: DataFrame) -> DataFrame:
    """Add hashed features. No vocabulary is needed, so model size is independent of cardinality."""
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(launches)
