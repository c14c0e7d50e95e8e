"""Replay repaired logs from the quarantine into the DAU table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from firstlight.dau.rows import (
    deduplicate_by_arrival,
    increment_revision,
    filter_new_device_days,
)
from firstlight.functions.times import UTC, day_of
from firstlight.logs.parse import REQUEST_ORDER, is_bad_log, parse_logs, startups
from firstlight.operators.merge import delete
from firstlight.operators.picks import last_per_key
from firstlight.plans.shaping import broadcast_if_small, measure, stage
from firstlight.sources.table import Table


@dataclass(frozen=True)
class ReplayReport:
    released: int
    added: int


def append_missing_rows(table: Table, dau_rows: DataFrame) -> int:
    """Append the `dau_rows` whose device-day is not in the table, and return the number added."""
    table.recover()
    missing = measure(filter_new_device_days(stage(dau_rows), table.read()))
    if missing.count:
        increment_revision(table)
        table.append(missing.rows)
    return missing.count


def replay_repairs(
    quarantine: Table, repairs: DataFrame, table: Table, zone: str = UTC
) -> ReplayReport:
    """Revalidate each quarantined request using its latest repair, and release those that pass.

    A repaired startup is written to the partition for its repair date, unless its device-day
    already exists. Rows are appended before requests are released, so an interrupted run is safe
    to retry.
    """
    quarantine.recover()
    quarantined = quarantine.read().select(*REQUEST_ORDER)
    latest_repairs = last_per_key(repairs, ["request_id"], ["repair_id"]).join(
        quarantined, "request_id"
    )
    valid_repairs = stage(
        parse_logs(latest_repairs, "body")
        .filter(~is_bad_log())
        .select(*latest_repairs.columns)
    )

    order_by = [*REQUEST_ORDER, "repair_id", "repaired_at"]
    first_startups = deduplicate_by_arrival(
        startups(valid_repairs, zone), order_by, zone
    )
    added_count = append_missing_rows(
        table, first_startups.withColumn("index_day", day_of("repaired_at", zone))
    )

    delete_markers = broadcast_if_small(
        valid_repairs.select("request_id", lit(True).alias("is_deleted"))
    )
    released_counts = delete(
        quarantine, lambda requests: requests.join(delete_markers, "request_id", "left")
    )
    return ReplayReport(sum(released_counts.values()), added_count)
