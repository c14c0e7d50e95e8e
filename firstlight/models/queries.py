"""Entry points that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firstlight.functions.times import parse_day
from firstlight.models import forecasts, habits, loading_time, returns
from firstlight.plans.shaping import stage
from firstlight.sources.datasets import read_requests, read_dau_store
from firstlight.sources.folders import create_scratch_folder


def device_return_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-02-15"
) -> DataFrame:
    """Predict each device's probability of returning in the week after `cutoff`."""
    dau_df = read_dau_store(spark, data_dir)
    model_path = f"{create_scratch_folder(spark, 'model')}/returns"
    returns.train(dau_df, parse_day(cutoff), model_path)
    return returns.score(dau_df, parse_day(cutoff), model_path)


def dau_hourly_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-02-22"
) -> DataFrame:
    """Forecast first-seen devices for each hour of the week after `cutoff`."""
    return forecasts.forecast_hourly_dau(
        read_dau_store(spark, data_dir), parse_day(cutoff)
    )


def dau_day_end_projection(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-02-16",
    end_date: str = "2024-02-29",
) -> DataFrame:
    """Project the end-of-day DAU for each date as of noon."""
    dau_df = read_dau_store(spark, data_dir)
    return forecasts.project_daily_totals(
        dau_df, parse_day(start_date), parse_day(end_date)
    )


def device_habit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regularly active devices into four segments by the time of first daily launch."""
    return habits.cluster_devices_by_activity(read_dau_store(spark, data_dir))


def launch_time_model(
    spark: SparkSession, data_dir: str, score_from: str = "2024-03-09"
) -> DataFrame:
    """Train on launches ingested before `score_from` and predict loading times for the rest."""
    is_train = col("ingest_date") < str(parse_day(score_from))
    launches = stage(loading_time.get_timed_launches(read_requests(spark, data_dir)))
    model_path = f"{create_scratch_folder(spark, 'model')}/loading-time"
    loading_time.train(launches.filter(is_train), model_path)
    return loading_time.score(launches.filter(~is_train), model_path)
