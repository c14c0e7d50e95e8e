"""Fault injection: simulate a crash during a bulk write and capture its effect on the reports."""

from contextlib import suppress
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_json, when

from firstlight.dau.upkeep import upsert_writes
from firstlight.functions import payloads
from firstlight.plans.shaping import stage
from firstlight.sources.table import Layout, Table
from firstlight.streaming.health import DrillCrash

CRASH_PHASES = ("before", "during", "after")


class FailingTable(Table):
    """A table whose rewrites overwrite every other affected day partition and then fail."""

    def _publish(self, df: DataFrame, layout: Layout | None = None) -> None:
        days = sorted(self.partitions_of(df))[::2]
        super()._publish(df.filter(col(self.partition_by).isin(days)), layout)
        raise DrillCrash(f"stopped on purpose after replacing {len(days)} days")


def snapshot_reports_around_crash(table: Table, writes_df: DataFrame) -> DataFrame:
    """Return daily and hourly counts before a bulk upsert, after it crashes and after its retry."""
    before_df = _snapshot_hourly_counts(table, "before")
    with suppress(DrillCrash):
        upsert_writes(
            FailingTable(*(getattr(table, field.name) for field in fields(table))),
            writes_df,
        )
    during_df = _snapshot_hourly_counts(table, "during")
    upsert_writes(table, writes_df)
    after_df = _snapshot_hourly_counts(table, "after")

    counts = {
        phase: when(col("moment") == phase, col("count")) for phase in CRASH_PHASES
    }
    total_cols = (
        coalesce(F.sum(counts[phase]), lit(0)).alias(f"dau_{phase}")
        for phase in CRASH_PHASES
    )
    count_maps = {
        phase: payloads.hour_counts(col("hr"), counts[phase]) for phase in CRASH_PHASES
    }
    hourly_cols = (
        to_json(count_maps[phase]).alias(f"hours_{phase}") for phase in CRASH_PHASES
    )
    return (
        before_df.union(during_df)
        .union(after_df)
        .groupBy("index_day")
        .agg(*total_cols, *hourly_cols)
    )


def _snapshot_hourly_counts(table: Table, phase: str) -> DataFrame:
    counts_df = table.read().groupBy("index_day", "hr").count()
    return stage(counts_df.withColumn("moment", lit(phase)))
