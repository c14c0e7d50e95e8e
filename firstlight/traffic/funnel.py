"""Funnel analysis of daily active devices across a sequence of screens."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, inline, lit, struct, when

from firstlight.dau.rows import DEVICE_DAY_KEY
from firstlight.functions import json_fields
from firstlight.logs.parse import is_startup, get_usable_logs
from firstlight.plans.shaping import measure, stage

START_STEP = "start"
PURCHASE_SCREENS = ("browse", "basket", "checkout")


def screen_funnel(
    requests: DataFrame, screens: Sequence[str] = PURCHASE_SCREENS
) -> DataFrame:
    """Return the device count, conversion rate and mean time from startup per event date and step.

    Step 1 is a device's first startup of the day. Each later step is its first view of the next
    screen strictly after the previous step. A step takes one join and one min aggregation, which
    avoids sorting or collecting a device's logs.
    """
    label = when(~is_startup(), json_fields.text_field(col("log"), "screen.label"))
    logs = get_usable_logs(requests).filter(is_startup() | label.isin(*screens))
    events = stage(logs.select(*DEVICE_DAY_KEY, label.alias("label"), "ts"))

    def aggregate_step(views: DataFrame, start_col: str, step_no: int) -> DataFrame:
        min_times = F.min(start_col).alias("started"), F.min("ts").alias("reached")
        return (
            views.groupBy(*DEVICE_DAY_KEY)
            .agg(*min_times)
            .withColumn("step_no", lit(step_no))
        )

    steps = [measure(aggregate_step(events.filter(col("label").isNull()), "ts", 1))]
    for step_no, screen in enumerate(screens, start=2):
        views = events.filter(col("label") == screen).join(
            steps[-1].for_join(), DEVICE_DAY_KEY
        )
        steps.append(
            measure(aggregate_step(views.filter("ts > reached"), "started", step_no))
        )

    def summarize(step_no: int, step_name: str) -> Column:
        is_step = col("step_no") == step_no
        return struct(
            lit(step_no).alias("step_no"),
            lit(step_name).alias("step_name"),
            count_if(is_step).alias("devices"),
            (count_if(is_step) / count_if(col("step_no") == 1)).alias("share"),
            avg(when(is_step, col("reached") - col("started"))).alias("mean_after_ms"),
        )

    summaries = array(
        *(summarize(*step) for step in enumerate([START_STEP, *screens], start=1))
    )
    device_steps = reduce(DataFrame.union, (step.rows for step in steps))
    return (
        device_steps.groupBy("dt")
        .agg(summaries.alias("steps"))
        .select("dt", inline("steps"))
    )
