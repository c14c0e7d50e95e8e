import json

import pytest
from pyspark.sql.functions import unix_millis

from firstlight.logs.sql import LOGS
from firstlight.sources import kafka
from firstlight.sources.datasets import create_small_dataframe
from firstlight.topics.queries import topic_sink
from firstlight.topics.records import publish, read_published
from tests.helpers import (
    from_epoch_ms,
    make_log_json,
    make_records_df,
    requests,
    run_sql,
    collect_sorted_rows,
)


def test_publish_assigns_contiguous_offsets_by_arrival_and_balances_partitions(
    spark, data_dir
):
    published_pdf = topic_sink(spark, data_dir).toPandas().set_index("request_id")
    ordered_logs_sql = (
        f"FROM {LOGS} WHERE route <> 'rejected' ORDER BY received_at, request_id"
    )
    expected_pdf = run_sql(
        f"SELECT request_id, route, body {ordered_logs_sql}", data_dir
    ).to_pandas()
    assert sorted(published_pdf.index) == sorted(expected_pdf.request_id)

    published_pdf = published_pdf.loc[expected_pdf.request_id]
    assert list(published_pdf.topic) == list(expected_pdf.route)
    assert list(published_pdf.payload) == list(expected_pdf.body)
    expected_offsets = published_pdf.groupby(["topic", "partition_id"]).cumcount()
    assert list(published_pdf.record_offset) == list(expected_offsets)
    for _, topic_pdf in published_pdf.groupby("topic"):
        partition_shares = topic_pdf.partition_id.value_counts(normalize=True)
        assert sorted(partition_shares.index) == [0, 1, 2, 3]
        assert len(topic_pdf) < 1000 or partition_shares.between(0.18, 0.32).all()


def test_republishing_continues_offsets_without_duplicates(spark, tmp_path):
    logs_df = requests(spark, *((ts, make_log_json("a", 1)) for ts in (20, 10, 30)))
    for predicate in ("request_id <= 2", "request_id >= 2", "false", "true"):
        publish(logs_df.where(predicate), str(tmp_path), partitions=1)
    published_df = read_published(spark, str(tmp_path))
    assert collect_sorted_rows(published_df, "record_offset", "request_id") == [
        (0, 2),
        (1, 1),
        (2, 3),
    ]


def test_kafka_starts_from_committed_offsets_or_earliest():
    # Dummy broker address; no connection is made.
    assert (
        kafka.source_options("broker.invalid:9092", "t")["startingOffsets"]
        == "earliest"
    )
    options = kafka.source_options(
        "broker.invalid:9092", "t", {0: 2**33}, 2, max_records=500
    )
    assert options["maxOffsetsPerTrigger"] == "500"
    assert json.loads(options["startingOffsets"]) == {
        "t": {"0": 2**33, "1": kafka.EARLIEST_OFFSET}
    }


@pytest.mark.parametrize("partitions", [0, 7])
def test_kafka_rejects_committed_offset_for_unknown_partition(partitions):
    # Dummy broker address; no connection is made.
    with pytest.raises(ValueError, match="partition 7"):
        kafka.source_options("broker.invalid:9092", "t", {0: 5, 7: 1}, partitions)


def test_kafka_messages_convert_to_records_and_back(spark):
    schema = (
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    )
    messages_df = create_small_dataframe(
        spark, [("t", 1, 5, from_epoch_ms(9), "é".encode())], schema
    )
    records_df = kafka.from_kafka_messages(messages_df)
    assert records_df.dtypes == make_records_df(spark).dtypes
    assert collect_sorted_rows(
        records_df, "record_offset", unix_millis("appended_at")
    ) == [(5, 9)]
    assert kafka.to_kafka_messages(records_df, "topic", "payload").first().asDict() == {
        "topic": "t",
        "value": "é",
    }
