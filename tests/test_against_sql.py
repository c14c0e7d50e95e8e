"""Compare every deterministic query with its equivalent DuckDB SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from firstlight.dau import queries as dau
from firstlight.dau import sql as dau_sql
from firstlight.documents import queries as documents
from firstlight.documents import sql as documents_sql
from firstlight.engagement import queries as engagement
from firstlight.engagement import sql as engagement_sql
from firstlight.logs import queries as logs
from firstlight.logs import sql as logs_sql
from firstlight.reports import queries as reports
from firstlight.reports import sql as reports_sql
from firstlight.search import queries as search
from firstlight.search import sql as search_sql
from firstlight.streaming import queries as streaming
from firstlight.streaming import sql as streaming_sql
from firstlight.topics import queries as topics
from firstlight.topics import sql as topics_sql
from firstlight.traffic import queries as traffic
from firstlight.traffic import sql as traffic_sql
from tests.helpers import assert_matches_sql, get_query_plan

SQL_BY_QUERY = {
    logs.collect_logs: logs_sql.ROUTED_BODIES,
    logs.raw_archive_daily: logs_sql.ARCHIVED_REQUESTS,
    logs.raw_log_source: logs_sql.ARCHIVED_LINES,
    logs.archive_replay: logs_sql.ARCHIVED_LINE_SUMMARY,
    logs.log_route: logs_sql.ROUTES,
    logs.log_parse: logs_sql.FLAT_LOGS,
    logs.log_fields: logs_sql.READABLE_FIELDS,
    logs.event_date_hour: logs_sql.LOGS_BY_EVENT_HOUR,
    logs.ingest_date: logs_sql.DAILY_INGEST_VOLUME,
    logs.log_quarantine: logs_sql.BAD_LOGS,
    topics.topic_source: topics_sql.LANDED_EVENTS,
    topics.stream_progress_commit: topics_sql.FINAL_POSITIONS,
    topics.stream_resume: topics_sql.RESUMED_RECORDS,
    topics.topic_source_from_offsets: topics_sql.UNREAD_RECORDS,
    topics.offset_ranges: topics_sql.BATCH_RANGES,
    topics.offset_gaps: topics_sql.GAPS,
    topics.topic_misroutes: topics_sql.MISROUTES,
    topics.consumer_lag: topics_sql.CONSUMER_LAG,
    topics.offset_rewinds: topics_sql.REWINDS,
    topics.offset_commits_compact: topics_sql.COMPACTED_COMMITS,
    dau.dau_project: dau_sql.FLAT_STARTUPS,
    dau.dau_doc_id: dau_sql.STARTUPS_PER_ID,
    dau.dau_first_seen: dau_sql.FIRST_SEEN,
    dau.daily_partitioned_sink: dau_sql.ROWS_PER_INDEX_DAY,
    dau.dau_earliest_startup: dau_sql.EARLIEST_STARTUPS,
    dau.dau_new_vs_seen: dau_sql.NEW_DEVICE_DAYS,
    dau.dau_by_time_zone: dau_sql.HOURLY_BY_ZONE,
    dau.day_scan: dau_sql.ONE_DAY,
    dau.keyed_bulk_upsert: dau_sql.AFTER_BULK_WRITES,
    dau.dau_backfill: dau_sql.AFTER_BACKFILL,
    dau.dau_reconcile: dau_sql.BACKFILL_CHANGES,
    dau.dau_refile_by_event_day: dau_sql.REPARTITIONED_BY_EVENT_DAY,
    dau.dau_lost_writes: dau_sql.MISSING_WRITES,
    dau.device_erasure: dau_sql.ERASURE_REPORT,
    dau.quarantine_replay: dau_sql.AFTER_REPAIRS,
    dau.device_profile_merge: dau_sql.DEVICE_PROFILES,
    documents.document_upsert: documents_sql.LATEST_DOCUMENTS,
    reports.report_total: reports_sql.TOTAL_RESPONSES,
    reports.report_hourly: reports_sql.HOURLY_RESPONSES,
    reports.previous_day: reports_sql.REQUESTED_DATES,
    reports.dau_total: reports_sql.DAILY_TOTALS,
    reports.dau_total_payload: reports_sql.TOTAL_PAYLOADS,
    reports.dau_hour_payload: reports_sql.HOUR_PAYLOADS,
    reports.dau_by_hour: reports_sql.HOURS_WITH_DAY_TOTAL,
    reports.dau_today_vs_yesterday: reports_sql.TODAY_VS_YESTERDAY,
    reports.terms_top_n: reports_sql.TOP_TERMS,
    reports.dau_cube: reports_sql.CUBE,
    reports.dau_hourly_anomalies: reports_sql.HOURLY_ANOMALIES,
    streaming.stream_dau_job: streaming_sql.RESUMED_TABLE,
    streaming.stream_dau_restart: streaming_sql.TABLE_FROM_SCRATCH,
    streaming.stream_dau_rewind: streaming_sql.ADDED_AROUND_REWIND,
    streaming.logs_to_reports: streaming_sql.REPORTS_FROM_LOGS,
    streaming.stream_dedup_expiry: streaming_sql.EXPIRING_SETS,
    streaming.stream_late_events: streaming_sql.LATE_REVISIONS,
    streaming.stream_batch_metrics: streaming_sql.SLOT_METRICS,
    streaming.stream_hourly_dau: streaming_sql.HOURLY_BY_CHANNEL,
    streaming.stream_active_windows: streaming_sql.ACTIVE_WINDOWS,
    streaming.stream_sessions: streaming_sql.SESSIONS,
    streaming.stream_event_tables: streaming_sql.EVENT_ITEMS,
    streaming.stream_startup_followups: streaming_sql.STARTUP_FOLLOWUPS,
    search.search_query: search_sql.FIRST_PAGE,
    search.search_match: search_sql.MATCH_COUNTS,
    search.search_bool: search_sql.FILTERED_MATCHES,
    search.search_page: search_sql.THIRD_PAGE,
    search.search_sort: search_sql.PAGINATED,
    search.search_highlight: search_sql.HIGHLIGHTS,
    search.search_term: search_sql.FILMS_BY_ACTOR,
    search.search_batch: search_sql.SAVED_PAGES,
    search.search_facets: search_sql.ACTOR_FACETS,
    search.search_relevance: search_sql.MOST_RELEVANT,
    engagement.active_devices_rolling: engagement_sql.ROLLING_ACTIVES,
    engagement.dau_growth_accounting: engagement_sql.GROWTH_ACCOUNTING,
    engagement.retention_cohorts: engagement_sql.RETENTION,
    engagement.device_streaks: engagement_sql.STREAKS,
    engagement.device_version_history: engagement_sql.VERSION_HISTORY,
    engagement.version_adoption: engagement_sql.VERSION_ADOPTION,
    traffic.arrival_delay_profile: traffic_sql.DELAY_PROFILE,
    traffic.resent_logs: traffic_sql.DUPLICATE_REQUESTS,
    traffic.log_field_drift: traffic_sql.SCHEMA_DRIFT,
    traffic.dau_definitions_compared: traffic_sql.DAU_DEFINITION_COMPARISON,
    traffic.device_burst_peaks: traffic_sql.BURST_PEAKS,
    traffic.event_launch_attribution: traffic_sql.ATTRIBUTED_EVENTS,
    traffic.launch_time_percentiles: traffic_sql.LOADING_PERCENTILES,
    traffic.open_ad_report: traffic_sql.OPEN_ADS,
    traffic.screen_funnel: traffic_sql.PURCHASE_FUNNEL,
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_no_slow_operators(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected test cases, each run in its own Spark session.

    Queries over small tables mostly wait for the scheduler, so several run concurrently. The
    physical plan of every intermediate Parquet write is checked for slow operators before it runs.
    """
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args):
        assert_no_slow_operators(writer._df)
        write_parquet(writer, *args)

    def run_query(query, input_dir):
        return query(spark.newSession(), input_dir)

    selected = [
        (item.callspec.params["query"], item.callspec.params["data_dir"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_its_sql
    ]
    cases = [
        (query, request.getfixturevalue(f"{dataset}_dir"))
        for query, dataset in selected
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        pool = ThreadPoolExecutor(max_workers=4)
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_its_sql(results, data_dir, query):
    result_df = results[query, data_dir].result()
    assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
    assert_no_slow_operators(result_df)


@pytest.mark.parametrize(
    "query",
    [
        reports.report_hourly,
        topics.offset_rewinds,
        search.search_sort,
        search.search_batch,
        traffic.event_launch_attribution,
        streaming.stream_batch_metrics,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_without_coalesce_or_broadcast(
    spark, awkward_dir, query, uncoalesced, nothing_fits_broadcast
):
    result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], awkward_dir)
    assert "Broadcast" not in get_query_plan(result_df)
