"""Tests for log parsing. The malformed payloads are synthetic test data."""

import json
import random

import pytest
from pyspark.sql.functions import col

from firstlight.dau.rows import count_hourly_devices_by_zone
from firstlight.functions.times import parse_day, valid_day_or_null
from firstlight.logs.collector import route_requests
from firstlight.logs.parse import get_bad_logs, flatten_logs, startups
from firstlight.sources.datasets import create_small_dataframe
from firstlight.traffic.delivery import profile_schema_drift
from tests.helpers import make_log_json, to_epoch_ms, requests, collect_sorted_rows

BODIES_BY_ROUTE = {
    "app_start": [
        '{"start":{"entry":"icon"}}',
        '{"start":{}}',
        '{"start":[]}',
        '{"start":0}',
        '{"start":false}',
        '{"start":" "}',
        '{"start":"null"}',
        ' \r\n\t{"st\\u0061rt":1}\n',
        '{"start":null,"start":1}',
    ],
    "app_event": [
        "{}",
        '{"start":""}',
        '{"start":null}',
        '{"Start":1}',
        '{"page":{"start":1}}',
        '{"start":1,"start":""}',
    ],
    "rejected": [
        None,
        "",
        "null",
        '[{"start":1}]',
        '{"start":{"a":1},',
        '{"start":1,}',
        "{'start':1}",
        '{"start":NaN}',
        '{"start":01}',
        '{"start":"a\tb"}',
        '{"start":1} x',
        '{"start":1}{"start":1}',
        '{"start":1},5',
        '{"start":1},5] x',
        '﻿{"start":1}',
    ],
}


def make_requests_df(spark, bodies):
    return requests(spark, *((0, body) for body in bodies))


@pytest.mark.parametrize("route", BODIES_BY_ROUTE)
def test_routes_requests_by_body(spark, route):
    routed_df = route_requests(make_requests_df(spark, BODIES_BY_ROUTE[route]))
    assert dict(collect_sorted_rows(routed_df, "body", "route")) == dict.fromkeys(
        BODIES_BY_ROUTE[route], route
    )


def test_fuzzed_json_validation_matches_python_strict_parser(spark):
    rng = random.Random(1)
    valid_body = make_log_json("d1", 1709251242365, uid="7")

    def mutate_body():
        pos = rng.randrange(len(valid_body) + 1)
        return (
            valid_body[:pos]
            + rng.choice(['"', *"\\\t{}[],: 0x", ""])
            + valid_body[pos + rng.randrange(3) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    bodies = {mutate_body() for _ in range(3000)}
    accepted_df = route_requests(make_requests_df(spark, bodies)).filter(
        "route != 'rejected'"
    )
    assert {body for (body,) in collect_sorted_rows(accepted_df, "body")} == set(
        filter(is_json_object, bodies)
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    bodies = [
        '{"common":"n/a","start":{"loading_time":"slow","open_ad_id":"-4"},"ts":"5"}',
        '{"common":{"mid":12,"uid":" \\u00e9"},"start":"{\\"open_ad_id\\":1}","ts":5.0}',
        '{"common":{"mid":"old","mid":"new"},"ts":1,"ts":2}',
        '{"common":{"mid":"gone"},"common":7,"ts":12345678901234}',
    ]
    flattened_df = flatten_logs(make_requests_df(spark, bodies))
    assert collect_sorted_rows(
        flattened_df, "request_id", "mid", "uid", "loading_time", "open_ad_id", "ts"
    ) == [
        (1, None, None, None, -4, 5),
        (2, "12", " é", None, None, None),
        (3, "new", None, None, None, 2),
        (4, None, None, None, None, None),
    ]


def test_unicode_escaped_start_key_is_recognized(spark):
    body = make_log_json("d1", 9).replace("start", "st\\u0061rt")
    assert collect_sorted_rows(startups(make_requests_df(spark, [body])), "mid") == [
        ("d1",)
    ]


def test_large_payload_is_parsed_without_truncation(spark):
    body = json.dumps(
        {"fault": {"trace": "x" * 2_000_000}, "common": {"mid": "d1"}, "ts": 9}
    )
    assert collect_sorted_rows(
        flatten_logs(make_requests_df(spark, [body])), "mid", "ts"
    ) == [("d1", 9)]


def test_quarantine_reports_first_failure_reason_and_skips_events(spark):
    bodies = [
        " \n",
        " ",
        make_log_json("", None),
        make_log_json(5, "soon"),
        make_log_json("", None, False),
    ]
    assert collect_sorted_rows(
        get_bad_logs(make_requests_df(spark, bodies)), "request_id", "reason"
    ) == [
        (1, "empty"),
        (2, "not_object"),
        (3, "no_mid"),
        (4, "bad_ts"),
    ]


def test_schema_drift_counts_duplicate_key_once_with_last_type(spark):
    drift_df = profile_schema_drift(
        make_requests_df(spark, ['{"a":1,"a":{"b":"1","b":null}}', "{}"])
    )
    assert collect_sorted_rows(
        drift_df, "parent_key", "field_key", "json_type", "share"
    ) == [
        (None, "a", "object", 0.5),
        ("a", "b", "null", 0.5),
    ]


def test_deduplicates_by_local_date_in_each_time_zone(spark):
    times = ["2024-03-09 23:59:59.999", "2024-03-10 00:00", "2024-03-10 07:00"]
    startups_df = startups(
        make_requests_df(
            spark, [make_log_json("d1", to_epoch_ms(time)) for time in times]
        )
    )
    assert collect_sorted_rows(
        count_hourly_devices_by_zone(
            startups_df, ["UTC", "Asia/Shanghai", "America/New_York"]
        )
    ) == [
        ("America/New_York", "2024-03-09", "18", 1),
        ("America/New_York", "2024-03-10", "03", 1),
        ("Asia/Shanghai", "2024-03-10", "07", 1),
        ("UTC", "2024-03-09", "23", 1),
        ("UTC", "2024-03-10", "00", 1),
    ]


def test_argument_and_column_validation_reject_same_dates(spark):
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-2-5",
        "20240215",
        "2024-W07-4",
        " 2024-02-15",
        "2024",
    ]
    dates_df = create_small_dataframe(
        spark, [(text,) for text in [*invalid_dates, "2024-02-29"]], "text STRING"
    )
    assert collect_sorted_rows(
        dates_df.filter(valid_day_or_null(col("text")).isNotNull())
    ) == [("2024-02-29",)]
    for text in invalid_dates:
        with pytest.raises(ValueError, match="yyyy-MM-dd"):
            parse_day(text)


def test_numeric_literals_preserve_original_text(spark):
    numbers = [
        "2.10",
        "12",
        "12.0",
        "1e3",
        "-0",
        "-1.0E+2",
        "1" * 40,
        "1" * 39 + "2",
        "9" * 19,
    ]
    json_like_string = json.dumps('\\":1.50,' * 30_000)
    bodies = [
        f'{{"x":{json_like_string},"y":[0,-7,1.5],"common":{{"mid" :\n{n} }},"ts":{n}}}'
        for n in numbers
    ]
    parsed_df = flatten_logs(requests(spark, *((0, body) for body in bodies)))
    expected = [(number, 12 if number == "12" else None) for number in numbers]
    assert [
        row[1:] for row in collect_sorted_rows(parsed_df, "request_id", "mid", "ts")
    ] == expected


def test_preserving_numeric_literals_does_not_repair_malformed_json(spark):
    bodies = [
        '{"a":1.5,2.5:1}',
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":1.5.2}',
        '{"a":--0}',
        '{"a":1e}',
    ]
    assert flatten_logs(requests(spark, *((0, body) for body in bodies))).isEmpty()
