"""Device segmentation by the time of day of the first app launch."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    floor,
    lit,
)

from firstlight.dau.rows import deduplicate_device_days
from firstlight.plans.shaping import measure, stage

NUM_SEGMENTS = 4
MIN_ACTIVE_DAYS = 5
NUM_DAY_PARTS = 6
# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)


def build_day_part_profiles(
    dau_df: DataFrame, min_active_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Return `active_days` and first-launch `shares` by day part for regularly active devices."""
    day_part = floor(col("hr").cast("int") * NUM_DAY_PARTS / 24)
    shares = array(
        *(count_if(day_part == i) / count("*") for i in range(NUM_DAY_PARTS))
    )
    profiles = deduplicate_device_days(dau_df, "hr").groupBy("mid")
    profiles = profiles.agg(count("*").alias("active_days"), shares.alias("shares"))
    return profiles.filter(col("active_days") >= min_active_days)


def cluster_devices_by_activity(
    dau_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster device profiles with k-means, numbering segments by ascending mean time of day.

    Identical profiles are aggregated into one weighted point to reduce the cost per iteration.
    """
    features = array_to_vector(col("shares"))
    profiles = stage(build_day_part_profiles(dau_df))
    distinct_profiles = measure(profiles.groupBy("shares").count())
    if not distinct_profiles.count:
        return profiles.select("mid", "active_days", lit(0).alias("segment"))

    train_df = distinct_profiles.rows.withColumn("features", features)
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    estimator = KMeans(
        k=num_segments, weightCol="count", maxIter=50, tol=1e-3, solver="row"
    )
    models = (estimator.setSeed(seed).fit(train_df) for seed in SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    mean_day_parts = [
        center @ range(NUM_DAY_PARTS) for center in best_model.clusterCenters()
    ]
    cluster_order = sorted(range(len(mean_day_parts)), key=mean_day_parts.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    predictions = best_model.transform(profiles.withColumn("features", features))
    return predictions.select("mid", "active_days", segment.alias("segment"))
