"""Generators for small tables with many edge cases. All data is synthetic.

One device sends a third of the logs. Timestamps fall on or near the jobs' boundary values
and often tie. Payloads are deliberately corrupted, IDs differ only in case or whitespace,
and every nullable column contains some nulls.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firstlight.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tests.helpers import make_dau_row, from_epoch_ms, to_epoch_ms

START_MS = to_epoch_ms("2024-03-01")
DEVICES = ["hot"] * 6 + [
    "a",
    "A",
    "a ",
    "b_1",
    "7",
    7,
    "é",
    "红",
    "😀",
    "～",
    "null",
    "x/y=z",
]
ACCOUNTS = [None, "", "1", 1, "01", "2", "3", "hot"]
CHANNELS = [None, "", "web", "Web", "web ", "商店"]
VERSIONS = [
    None,
    "v3.9.4",
    "v3.10.0",
    "v03.10.0",
    "v4.0.0",
    "V4.0.0",
    "v4.0",
    "v4.0.0\n",
]
NUMERIC_FIELD_VALUES = [
    0,
    5,
    5,
    900,
    "900",
    "007",
    -3,
    10**9,
    10**18,
    1.5,
    12.0,
    "slow",
    "",
    None,
    True,
]
DELAYS_MS = [0] * 8 + [
    1,
    -1,
    MINUTE_MS,
    HOUR_MS,
    DAY_MS,
    DAY_MS + 1,
    -DAY_MS,
    -DAY_MS - 1,
    4 * DAY_MS,
]
ARRIVAL_GAPS_MS = [
    0,
    0,
    0,
    1,
    4_999,
    5_000,
    MINUTE_MS - 1,
    MINUTE_MS,
    30 * MINUTE_MS,
    2 * HOUR_MS,
]
INVALID_BODIES = [
    None,
    "",
    " \r\n",
    "[]",
    "7",
    "null",
    '"text"',
    "{",
    '{"ts":1} x',
    "{}{}",
    "<p>",
]
WORDS = [
    "red",
    "Red",
    "RED-kite",
    "red00",
    "tired",
    "réd",
    "réd",
    "harbor's",
    "café",
    "x++",
]
WORDS += ["红海", "Red红红", "Ｒｅｄ", "ЗАРЯ", "<em>", "🎬", "a_red", "\n", "$1", "\\"]
ACTORS = ["Ilvoq Darreth"] * 4 + [
    "ilvoq darreth",
    "Ilvoq Darreth ",
    "",
    None,
    "😀",
    "～",
    "A|B",
]

DAU_COLUMNS = ["doc_id", "index_day", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"]


def write_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    records = _generate_records(rng)
    tables = {
        "app_logs": _generate_requests(rng),
        "topic_records": records,
        "offset_commits": _generate_commits(rng, records),
        "dau_store": _table(
            DAU_COLUMNS, {row[:2]: row for row in _generate_dau_rows(rng, 700)}.values()
        ),
        "dau_writes": _table_with_ids(
            "write_id", DAU_COLUMNS, _generate_dau_rows(rng, 150, first_day=55)
        ),
        "report_requests": _generate_report_requests(rng),
        "films": _generate_films(rng),
        "search_requests": _generate_searches(rng),
        "doc_puts": _generate_puts(rng),
        "log_repairs": _generate_repairs(rng),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.sample(range(len(table)), len(table)))
        pq.write_table(shuffled, output_dir / f"{name}.parquet")


def _table(columns, rows) -> pa.Table:
    return pa.table(list(map(list, zip(*rows))), names=columns)


def _table_with_ids(id_column, columns, rows) -> pa.Table:
    return _table(
        [id_column, *columns], [(3 * n - 10, *row) for n, row in enumerate(rows)]
    )


def _generate_log_body(
    rng: random.Random, arrival_ms: int, is_startup: bool
) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(INVALID_BODIES)
    ts = arrival_ms - rng.choice(DELAYS_MS)
    common = {
        "mid": rng.choice([*DEVICES, "", None]),
        "uid": rng.choice(ACCOUNTS),
        "ar": rng.choice(["11", 11, None]),
        "ch": rng.choice(CHANNELS),
        "vc": rng.choice(VERSIONS[:3]),
        "md": rng.choice(["K3", None]),
    }
    ts_edge_cases = [
        str(ts),
        0,
        ts // 1000,
        ts * 1000,
        -ts,
        float(ts),
        f"{ts}\n",
        10**13 - 1,
        None,
    ]
    log = {
        "common": (
            common if rng.random() < 0.95 else rng.choice(["n/a", [common], None])
        ),
        "ts": ts if rng.random() < 0.88 else rng.choice(ts_edge_cases),
        rng.choice(["screen", "Start", "a.b", ""]): rng.choice(
            [{"start": 1, "ts": {}}, [1], 2.5]
        ),
    }
    numeric_fields = ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")
    launch = {name: rng.choice(NUMERIC_FIELD_VALUES) for name in numeric_fields}
    launch["entry"] = rng.choice(["icon", "push", None])
    if is_startup:
        log["start"] = rng.choice([launch] * 28 + [{}, [], 0, False, " ", "", None])
    return json.dumps(
        log, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )


def _generate_traffic(rng: random.Random, count: int):
    """Yield (arrival time, is_startup, body), with some resent bodies and two one-day gaps."""
    arrival_ms, sent = START_MS, []
    for index in range(count):
        arrival_ms += {200: DAY_MS, 400: DAY_MS + 1}.get(
            index, rng.choice(ARRIVAL_GAPS_MS)
        )
        is_startup = rng.random() < 0.5
        new_log = is_startup, _generate_log_body(rng, arrival_ms, is_startup)
        sent.append(rng.choice(sent[-20:]) if sent and rng.random() < 0.08 else new_log)
        yield from_epoch_ms(arrival_ms), *sent[-1]


def _generate_requests(rng: random.Random) -> pa.Table:
    sub_ms_offsets = [timedelta(0), timedelta(0), timedelta(microseconds=999)]
    rows = [
        (
            received_at + rng.choice(sub_ms_offsets),
            rng.choice(["192.0.2.1", None]),
            body,
        )
        for received_at, _, body in _generate_traffic(rng, 800)
    ]
    rng.shuffle(rows)
    return _table_with_ids("request_id", ["received_at", "client_ip", "body"], rows)


def _generate_records(rng: random.Random) -> pa.Table:
    rows, offsets = [], {}
    for appended_at, is_startup, payload in _generate_traffic(rng, 700):
        topic = "app_start" if is_startup else "app_event"
        topic = rng.choice([topic] * 20 + ["app_start", "App_Start"])
        topic_partition = topic, rng.choice([0, 0, 0, 1, 2, 5])
        step = rng.choice([1] * 12 + [2, 9, 2**19])
        offsets[topic_partition] = (
            offsets.get(topic_partition, topic_partition[1] * 2**30 - 1) + step
        )
        rows += [
            (*topic_partition, offsets[topic_partition], appended_at, payload)
        ] * rng.choice([1] * 9 + [2, 3])
    return _table(
        ["topic", "partition_id", "record_offset", "appended_at", "payload"], rows
    )


def _generate_commits(rng: random.Random, records: pa.Table) -> pa.Table:
    rows, record_rows = [], records.to_pylist()
    for _ in range(150):
        record = rng.choice(record_rows)
        partition = 9 if record["partition_id"] == 5 else record["partition_id"]
        next_offset = record["record_offset"] + rng.choice(
            [0, 0, 0, 1, 1, 1, -(2**28), 2**28]
        )
        group_id = rng.choice(["dau_group", "default_group", "DAU_group", ""])
        rows.append(
            (from_epoch_ms(START_MS), record["topic"], group_id, partition, next_offset)
        )
    columns = ["committed_at", "topic", "group_id", "partition_id", "next_offset"]
    return _table_with_ids("commit_id", columns, rows)


def _generate_dau_rows(rng: random.Random, count: int, first_day: int = 0):
    days = [
        day for day in range(first_day, 62 + first_day // 20) if day not in (20, 21, 40)
    ]
    for _ in range(count):
        index_day = date(2024, 1, 1) + timedelta(rng.choice(days))
        event_day = index_day - timedelta(rng.choice([0] * 10 + [1, 1, 3, -1, 19_000]))
        yield make_dau_row(
            str(rng.choice([*DEVICES, "", *range(20)])),
            str(event_day),
            str(index_day),
            rng.choice(["00", "07", "11", "12", "23"]),
            rng.choice([None, "", "hot"] + [None] * 60 + [str(n) for n in range(3)]),
            rng.choice(["11", "", None]),
            rng.choice(CHANNELS),
            rng.choice(VERSIONS),
        )


def _generate_report_requests(rng: random.Random) -> pa.Table:
    dates = [str(date(2023, 12, 30) + timedelta(day)) for day in range(68)]
    dates += [
        None,
        "",
        "2024-02-30",
        "2023-02-29",
        "2024-2-5",
        " 2024-02-15",
        "2024-02-15\n",
    ]
    dates += ["2024-02-15T", "２０２４-02-15", "0000-01-01", "1582-10-10", "9999-12-31"]
    endpoints = ["realtime-total", "realtime-hour", "Realtime-Total"]
    rows = [
        (endpoint, day)
        for day in dates + rng.sample(dates, 9)
        for endpoint in endpoints
    ]
    return _table_with_ids("report_id", ["endpoint", "report_date"], rows)


def _generate_films(rng: random.Random) -> pa.Table:
    def make_film():
        title = " ".join(rng.choices(WORDS, k=rng.randrange(6)))
        actors = [
            rng.choice([{"name": rng.choice(ACTORS)}] * 6 + [None]) for _ in range(3)
        ]
        score = rng.choice([None, float("nan"), 0.0, -0.0, 5.5, 5.5, 9.0])
        return (
            rng.choice([title] * 9 + [None]),
            score,
            rng.choice([actors] * 6 + [[], None]),
        )

    return _table_with_ids(
        "film_id", ["title", "score", "actor_list"], [make_film() for _ in range(300)]
    )


def _generate_searches(rng: random.Random) -> pa.Table:
    texts = [
        None,
        None,
        "",
        ".* (",
        "red",
        "RED red harbor",
        "红",
        "заря x",
        "ｒｅｄ",
        "absent",
    ]
    columns = {
        "search_id": range(80),
        "match_text": rng.choices(texts, k=80),
        "actor_name": rng.choices([None] * 6 + ACTORS, k=80),
        "page_from": pa.array(
            rng.choices([None, 0, 0, 7, 90, -1, 2**31 - 1], k=80), pa.int32()
        ),
        "page_size": pa.array(
            rng.choices([None, None, 1, 0, -5, 2**31 - 1], k=80), pa.int32()
        ),
    }
    return pa.table(columns)


def _generate_repairs(rng: random.Random) -> pa.Table:
    rows = [
        (3 * rng.randrange(820) - 10, repaired_at, body)
        for repaired_at, _, body in _generate_traffic(rng, 1500)
    ]
    return _table_with_ids("repair_id", ["request_id", "repaired_at", "body"], rows)


def _generate_puts(rng: random.Random) -> pa.Table:
    column_choices = (
        ["access", "Access", "", "a/b"],
        ["01"] * 4 + ["1", "1 ", "", None, "x", "X"],
        ["192.0.2.7", "", None],
        ["GET", "PUT", None],
    )
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(120)]
    return _table_with_ids(
        "put_id", ["index_name", "doc_id", "ip", "http_method"], rows
    )
