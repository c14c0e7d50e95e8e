"""Evaluate the models on held-out data and check for data leakage from after the cutoff."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from firstlight.models import forecasts, habits, loading_time, queries, returns
from firstlight.sources.datasets import (
    read_requests,
    read_dau_store,
    create_small_dataframe,
)
from tests.helpers import make_dau_row, make_dau_df, collect_sorted_rows


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def device_days(folder) -> pd.DataFrame:
    dau_pdf = pd.read_parquet(f"{folder}/dau_store.parquet")
    return dau_pdf.sort_values("index_day").drop_duplicates(["dt", "mid"])


def assert_close_to_counts(
    predicted: pd.Series, actual: pd.Series, rel_tol: float
) -> None:
    """Assert that total error is within `rel_tol` of the actual total, plus Poisson noise."""
    actual = actual.reindex(predicted.index, fill_value=0)
    assert (predicted - actual).abs().sum() <= rel_tol * actual.sum() + np.sqrt(
        actual
    ).sum()


def test_return_probabilities_have_high_auc_and_are_calibrated(
    spark, folder, device_days
):
    scores = (
        queries.device_return_model(spark, folder).toPandas().set_index("mid").squeeze()
    )
    history_pdf = device_days[device_days.index_day <= "2024-02-15"]
    recent_pdf = history_pdf[history_pdf.dt.between("2024-01-19", "2024-02-15")]
    assert sorted(scores.index) == sorted(set(recent_pdf.mid))

    next_week_pdf = device_days[device_days.dt.between("2024-02-16", "2024-02-22")]
    returned = scores.index.isin(next_week_pdf.mid)
    auc = (scores.rank()[returned].mean() - (returned.sum() + 1) / 2) / sum(~returned)
    assert auc >= 0.8
    assert abs(scores.mean() - returned.mean()) <= 0.1


def test_hourly_forecast_is_within_tolerance(spark, folder, device_days):
    forecast_pdf = (
        queries.dau_hourly_forecast(spark, folder).toPandas().set_index(["dt", "hr"])
    )
    assert len(forecast_pdf) == 168
    assert_close_to_counts(
        forecast_pdf.forecast, device_days.groupby(["dt", "hr"]).size(), 0.1
    )


def test_day_end_projection_is_within_tolerance(spark, folder, device_days):
    projected_pdf = (
        queries.dau_day_end_projection(spark, folder).toPandas().set_index("dt")
    )
    morning_pdf = device_days[
        (device_days.dt == device_days.index_day) & (device_days.hr < "12")
    ]
    assert len(projected_pdf) == 14
    assert list(projected_pdf.morning_dau) == list(
        morning_pdf.groupby("dt").size()[projected_pdf.index]
    )
    assert_close_to_counts(
        projected_pdf.projected_dau, device_days.groupby("dt").size(), 0.05
    )


def test_segments_are_compact_and_ordered_by_time_of_day(spark, folder, device_days):
    devices_pdf = (
        queries.device_habit_segments(spark, folder)
        .toPandas()
        .set_index("mid")
        .sort_index()
    )
    counts = pd.crosstab(device_days.mid, device_days.hr.astype(int) // 4)
    counts = counts[counts.sum(axis=1) >= 5]
    assert devices_pdf.active_days.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    centroids = np.array(
        [profiles[devices_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(profiles)), devices_pdf.segment]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97
    assert (
        assigned_distances.sum()
        <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert np.all(np.diff(centroids @ np.arange(6)) > 0)


def test_loading_time_model_outperforms_median_baseline(spark, folder):
    scored_pdf = queries.launch_time_model(spark, folder).toPandas()
    launches_pdf = loading_time.get_timed_launches(
        read_requests(spark, folder)
    ).toPandas()
    is_train = launches_pdf.ingest_date < "2024-03-09"
    assert sorted(scored_pdf.request_id) == sorted(launches_pdf[~is_train].request_id)

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / scored_pdf.loading_time)).mean()

    assert mean_abs_log_error(scored_pdf.expected_ms) <= 0.75 * mean_abs_log_error(
        launches_pdf[is_train].loading_time.median()
    )


def test_null_and_unseen_categories_get_loading_time_within_training_range(
    spark, tmp_path
):
    schema = (
        "request_id BIGINT, md STRING, vc STRING, entry STRING, loading_time BIGINT"
    )
    train_df = create_small_dataframe(
        spark, [(1, "K3", "v1", "icon", 100), (2, "K1", "v1", None, 900)], schema
    )
    test_df = create_small_dataframe(
        spark, [(3, None, None, None, 5), (4, "new", "v9", "link", 5)], schema
    )
    loading_time.train(train_df, str(tmp_path / "model"))
    predictions = collect_sorted_rows(
        loading_time.score(test_df, str(tmp_path / "model")), "expected_ms"
    )
    assert [100 < value < 900 for (value,) in predictions] == [True, True]


def test_rows_written_after_cutoff_do_not_affect_predictions(
    spark, sample_dir, tmp_path
):
    cutoff = date(2024, 2, 15)

    def train_and_predict(dau_df, model_path):
        returns.train(dau_df, cutoff, model_path)
        scores = collect_sorted_rows(returns.score(dau_df, cutoff, model_path))
        forecast = collect_sorted_rows(forecasts.forecast_hourly_dau(dau_df, cutoff))
        return {row[:-1]: row[-1] for row in scores + forecast}

    full_df = read_dau_store(spark, sample_dir)
    expected = train_and_predict(
        full_df.where(f"index_day <= '{cutoff}'"), str(tmp_path / "by-then")
    )
    assert train_and_predict(full_df, str(tmp_path / "everything")) == pytest.approx(
        expected
    )


def test_projection_uses_only_morning_rows_and_earlier_writes(spark):
    previous_day, day = "2024-03-01", "2024-03-02"
    dau_df = make_dau_df(
        spark,
        *(
            make_dau_row(mid, previous_day, hr=hr)
            for mid, hr in [("a", "08"), ("b", "12"), ("c", "20")]
        ),
        make_dau_row("written late", previous_day, day),
        *(
            make_dau_row(mid, day, hr=hr)
            for mid, hr in [("a", "00"), ("b", "11"), ("c", "12")]
        ),
    )
    projected_df = forecasts.project_daily_totals(
        dau_df, date(2024, 3, 2), date(2024, 3, 3)
    )
    assert collect_sorted_rows(projected_df) == [(day, 2, 6.0), ("2024-03-03", 0, 0.0)]


def test_forecast_without_recent_history_is_zero_for_every_hour(spark):
    stale_df = make_dau_df(spark, make_dau_row("a", "1970-01-01"))
    forecast_df = forecasts.forecast_hourly_dau(stale_df, date(2024, 3, 1))
    assert collect_sorted_rows(forecast_df, "forecast") == [(0.0,)] * 168


def test_frequent_device_outranks_one_time_device_without_training_labels(
    spark, tmp_path
):
    frequent_rows = [make_dau_row("regular", f"2024-03-0{day}") for day in range(1, 7)]
    edge_case_rows = [
        make_dau_row("", "2024-03-01"),
        make_dau_row("", "2024-03-01", "2024-03-02"),
    ]
    dau_df = make_dau_df(
        spark,
        *frequent_rows,
        *edge_case_rows,
        make_dau_row("fast clock", "2024-03-09", "2024-03-02"),
    )
    returns.train(dau_df, date(2024, 3, 6), str(tmp_path / "model"))
    scores = dict(
        collect_sorted_rows(
            returns.score(dau_df, date(2024, 3, 6), str(tmp_path / "model"))
        )
    )
    assert set(scores) == {"regular", ""}
    assert 0 < scores[""] < scores["regular"] < 1


def test_clustering_handles_fewer_profiles_than_segments_and_duplicate_days(spark):
    days = [f"2024-03-0{day}" for day in range(1, 6)]
    hour_by_device = {"lark": "05", "Lark": "06", "owl": "23"}
    rows = [
        make_dau_row(mid, day, hr=hr)
        for mid, hr in hour_by_device.items()
        for day in days
    ]
    rows += [make_dau_row("four days", day) for day in days[:4]] + [
        make_dau_row("four days", *days[:2])
    ]
    segments_df = habits.cluster_devices_by_activity(make_dau_df(spark, *rows))
    assert collect_sorted_rows(segments_df) == [
        ("Lark", 5, 0),
        ("lark", 5, 0),
        ("owl", 5, 1),
    ]
