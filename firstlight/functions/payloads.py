"""JSON payloads for dashboards."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    collect_list,
    create_map,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)

# The lookup id and display name that dashboards use for the total.
TOTAL_ID = "dau"
TOTAL_NAME = "new_dau"


def total_payload(
    dau: Column, label_id: str = TOTAL_ID, label_name: str = TOTAL_NAME
) -> Column:
    """Build the DAU total payload, e.g. `[{"id":"dau","name":"new_dau","value":15}]`."""
    total = struct(
        lit(label_id).alias("id"), lit(label_name).alias("name"), dau.alias("value")
    )
    return to_json(array(total))


def hour_counts(hour: Column, count: Column) -> Column:
    """Aggregate a day's hourly counts (at most 24) into a map sorted by hour, skipping nulls."""
    entries = collect_list(when(count.isNotNull(), struct(hour, count)))
    return map_from_entries(sort_array(entries))


def empty_hour_counts() -> Column:
    return create_map().cast("map<string, bigint>")


def hour_payload(yesterday: Column, today: Column) -> Column:
    """Build the hourly payload, e.g. `{"yesterday":{},"today":{"07":12,"09":3}}`."""
    return to_json(struct(yesterday.alias("yesterday"), today.alias("today")))
