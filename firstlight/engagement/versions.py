"""App version history and adoption across devices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, regexp_extract_all, when

from firstlight.dau.rows import deduplicate_device_days

VERSION_PATTERN = r"\Av[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def build_version_history(dau_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version history per device, with rows valid in `[valid_from, valid_to)`.

    The windows run over one row per device-day, so the number of days bounds each partition.
    """
    device_window = Window.partitionBy("mid").orderBy("dt")
    device_days_df = deduplicate_device_days(dau_df, "vc").filter(col("vc").isNotNull())
    flagged_df = device_days_df.withColumn(
        "changed", ~col("vc").eqNullSafe(lag("vc").over(device_window))
    )
    valid_from = F.max(when(col("changed"), col("dt"))).over(device_window)
    periods_df = (
        flagged_df.withColumn("valid_from", valid_from)
        .groupBy("mid", "vc", "valid_from")
        .count()
    )
    valid_to = lead("valid_from").over(Window.partitionBy("mid").orderBy("valid_from"))
    return periods_df.select(
        "mid",
        "vc",
        "valid_from",
        valid_to.alias("valid_to"),
        col("count").alias("active_days"),
    )


def version_adoption(dau_df: DataFrame) -> DataFrame:
    """Compute each version's daily share of devices, alone and including all newer versions.

    Versions such as `v3.10.0` are compared numerically; values in other formats are excluded.
    """
    valid_df = deduplicate_device_days(dau_df, "vc").filter(
        col("vc").rlike(VERSION_PATTERN)
    )
    counts_df = valid_df.groupBy("dt", "vc").agg(count("*").alias("devices"))
    version_parts = regexp_extract_all("vc", lit("[0-9]+"), 0).cast("array<int>")
    day_window = Window.partitionBy("dt")
    total = F.sum("devices").over(day_window)
    same_or_newer = F.sum("devices").over(day_window.orderBy(version_parts.desc()))
    shares = {"share": col("devices") / total, "share_or_newer": same_or_newer / total}
    return counts_df.withColumns(shares)
