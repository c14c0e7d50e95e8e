"""Tests for fake-device scoring on synthetic data with known fake devices."""

from firstlight.functions.times import HOUR_MS
from firstlight.sources.datasets import REQUEST_SCHEMA, create_small_dataframe
from firstlight.traffic.devices import score_fake_devices
from firstlight.traffic.queries import fake_device_scores
from tests.helpers import from_epoch_ms, make_log_json, collect_sorted_rows


def test_emulators_and_device_farms_score_higher_than_normal_devices(spark):
    requests = [
        (n * HOUR_MS, f"192.0.2.{n}", make_log_json(f"phone{n}", 1, uid=n))
        for n in range(250)
    ]
    requests += [
        (n, "198.51.100.1", make_log_json("emulator", 1, uid=n, md=f"M{n}"))
        for n in range(20)
    ]
    requests += [(n, "203.0.113.1", make_log_json(f"farm{n}", 1)) for n in range(8)]
    requests += [
        (0, None, make_log_json("guest", 1, uid="")),
        (0, None, None),
        (0, None, make_log_json("", 1)),
    ]
    rows = [
        (n, from_epoch_ms(ts), ip_address, body)
        for n, (ts, ip_address, body) in enumerate(requests)
    ]

    scored_rows = collect_sorted_rows(
        score_fake_devices(create_small_dataframe(spark, rows, REQUEST_SCHEMA)),
        "mid",
        "fake_score",
        "reasons",
    )
    flagged_devices = {
        mid: (score, reasons) for mid, score, reasons in scored_rows if score > 0
    }
    assert len(scored_rows) == 260
    assert flagged_devices.pop("emulator") > (0.99, "")
    assert flagged_devices == {
        f"farm{n}": (0.5, "devices_at_address") for n in range(8)
    }


def test_high_volume_placeholder_device_scores_highest_in_sample(spark, sample_dir):
    scored_rows = collect_sorted_rows(
        fake_device_scores(spark, sample_dir), "fake_score", "mid"
    )
    assert scored_rows[-1][1] == "dv0000000000"
    assert 0 == scored_rows[len(scored_rows) // 2][0] < scored_rows[-1][0] <= 1
