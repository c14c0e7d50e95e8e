"""The command line: one subcommand for each job that a team schedules or keeps running."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json

from firstlight.catalog import STREAMING_JOBS, discover_queries
from firstlight.dau import erasure, repairs, upkeep
from firstlight.dau.rows import dau_table
from firstlight.functions import payloads
from firstlight.functions.times import UTC
from firstlight.logs.archive import archive_table, quarantine_table
from firstlight.logs.collector import Collector
from firstlight.logs.parse import EVENT_TOPIC, START_TOPIC, get_bad_logs
from firstlight.operators import merge
from firstlight.reports.answers import read_hourly_report, read_total_report
from firstlight.search import single
from firstlight.session import build_session
from firstlight.sources import kafka
from firstlight.sources.datasets import (
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    SCHEMAS,
    stream_records,
    stream_requests,
)
from firstlight.sources.lines import stream_log_lines
from firstlight.streaming.behavior import SettlingJob
from firstlight.streaming.chain import LogsToReports
from firstlight.streaming.dau_job import DauJob, DauLocations
from firstlight.streaming.events import EventTables
from firstlight.streaming.runner import DEFAULT_INTERVAL, await_all, keep_running
from firstlight.topics import records
from firstlight.topics.positions import DAU_GROUP, DEFAULT_GROUP
from firstlight.topics.store import PositionStore

Options = argparse.Namespace

MAX_FILES = 1000
MAX_RECORDS = 5_000_000
BATCH_LIMIT_HELP = "in one batch; default: %(default)s"
LINES_HELP = (
    "the inbox holds text files with one log per line, not Parquet files of requests"
)


def collect(spark: SparkSession, options: Options) -> None:
    """Archive landed requests and route them to the two topics."""
    collector = Collector(
        spark, options.output, options.progress, options.zone, options.kafka_servers
    )
    await_all(collector.start(_read_request_stream(spark, options), options.interval))


def publish(spark: SparkSession, options: Options) -> None:
    """Append the requests that are new since the last run to the two topics, as files."""
    requests = stream_requests(spark, options.requests, options.max_files)
    await_all(
        records.start_publishing(
            requests, options.output, options.partitions, interval=None
        )
    )


def dau(spark: SparkSession, options: Options) -> None:
    """Keep the daily-active table current from a topic."""
    job = _build_dau_job(spark, options)
    if options.inbox:
        topic = stream_records(spark, options.inbox, options.max_files)
    else:
        positions = job.consumer.positions(options.topic)
        source = kafka.source_options(
            options.kafka_servers,
            options.topic,
            positions,
            options.partitions,
            options.max_records,
        )
        topic = kafka.stream_topic(spark, source)
    keep_running(partial(job.start, topic), options.interval)


def rewind(spark: SparkSession, options: Options) -> None:
    """Move the stopped daily-active job to given offsets, or back to the writes that it lost."""
    job = _build_dau_job(spark, options)
    offsets = dict(options.to or [])
    if options.to_lost_writes:
        retained = spark.read.schema(RECORD_SCHEMA).parquet(options.to_lost_writes)
        offsets = upkeep.find_rewind_offsets(
            retained.filter(col("topic") == options.topic), job.rows()
        )
    job.consumer.store.seek(options.topic, options.group, offsets)
    print(f"moved {len(offsets)} partitions")


def tidy(spark: SparkSession, options: Options) -> None:
    """Compact the stopped daily-active job's table, commit history and other outputs."""
    _build_dau_job(spark, options).tidy()


def chain(spark: SparkSession, options: Options) -> None:
    """Run the collector and the daily-active stage together."""
    stages = LogsToReports(spark, options.output, options.progress, options.zone)
    keep_running(
        partial(stages.start, _read_request_stream(spark, options)), options.interval
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Run one of the other streaming jobs over landed topic records."""
    job = STREAMING_JOBS[options.job](spark, options.output, options.progress)
    topics = stream_records(spark, options.inbox, options.max_files)
    keep_running(partial(job.start, topics), options.interval)
    if isinstance(job, SettlingJob):
        job.snapshot()


def events(spark: SparkSession, options: Options) -> None:
    """Unpack landed topic records into tables of screen views, taps and faults."""
    job = EventTables(
        spark, options.output, options.progress, options.topics, options.group
    )
    await_all(
        job.start(
            stream_records(spark, options.inbox, options.max_files), options.interval
        )
    )


def total(spark: SparkSession, options: Options) -> None:
    """Print the total report of each date."""
    answers = read_total_report(
        spark, options.table, options.dates, options.id, options.name
    )
    _print_payloads(answers)


def hourly(spark: SparkSession, options: Options) -> None:
    """Print the hourly report of each date."""
    _print_payloads(read_hourly_report(spark, options.table, options.dates))


def upsert(spark: SparkSession, options: Options) -> None:
    """Merge a bulk of writes into the daily-active table."""
    writes = spark.read.schema(SCHEMAS["dau_writes"]).parquet(options.writes)
    report = upkeep.upsert_writes(dau_table(spark, options.table), writes)
    print(
        f"applied {report.writes_applied} writes to {report.partitions_rewritten} days"
    )


def backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild a range of event days from archived requests."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(options.requests)
    table = dau_table(spark, options.table)
    upkeep.backfill(table, requests, options.first_day, options.last_day, options.zone)


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite the fragmented days of the daily-active table into fewer files."""
    files = merge.compact(dau_table(spark, options.table))
    before, after = files.select(F.sum("files_before"), F.sum("files_after")).first()
    print(f"{before or 0} files before, {after or 0} after")


def prune(spark: SparkSession, options: Options) -> None:
    """Shrink a commit history to the positions in force and their rewinds."""
    PositionStore(spark, options.positions).compact()


def replay(spark: SparkSession, options: Options) -> None:
    """Feed repaired logs from the quarantine into the daily-active table."""
    mended = spark.read.schema(SCHEMAS["log_repairs"]).parquet(options.repairs)
    quarantine = quarantine_table(spark, options.quarantine)
    table = dau_table(spark, options.table)
    report = repairs.replay_repairs(quarantine, mended, table, options.zone)
    print(f"released {report.released} requests and added {report.added} rows")


def validate(spark: SparkSession, options: Options) -> None:
    """Write the bad logs among archived requests to a quarantine, replacing its same days."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(options.requests)
    quarantine_table(spark, options.quarantine).overwrite(get_bad_logs(requests))


def erase(spark: SparkSession, options: Options) -> None:
    """Erase devices from the raw archive and the daily-active table."""
    archive = archive_table(spark, options.archive)
    table = dau_table(spark, options.table)
    for day in sorted(erasure.erase_devices(options.devices, archive, table).collect()):
        print(
            f"{day.dataset} {day.stored_day}: erased {day.erased} of {day.rows_before} rows"
        )


def search(spark: SparkSession, options: Options) -> None:
    """Print one page of matching films as JSON lines."""
    films = spark.read.schema(SCHEMAS["films"]).parquet(options.films)
    page = single.search(
        films,
        options.text,
        options.actor,
        options.sort,
        options.page_from,
        options.page_size,
    )
    for (line,) in page.orderBy("hit_no").select(to_json(struct("*"))).collect():
        print(line)


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query over a data folder."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=80)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firstlight", description=__doc__)
    parser.add_argument(
        "--zone",
        default=UTC,
        help="whose days collect, dau, chain and backfill use; default: UTC",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *required: str, streams: bool = False
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(run.__name__, help=summary, description=summary)
        sub.set_defaults(run=run)
        for name in required:
            sub.add_argument(name, required=True)
        if streams:
            _add_trigger_args(sub)
        return sub

    sub = command(collect, "--inbox", "--output", "--progress", streams=True)
    sub.add_argument(
        "--kafka-servers", help="also publish both topics to these brokers"
    )
    sub.add_argument("--lines", action="store_true", help=LINES_HELP)

    sub = command(publish, "--requests", "--output")
    sub.add_argument("--partitions", type=int, default=records.DEFAULT_PARTITIONS)
    sub.add_argument("--max-files", type=int, default=MAX_FILES, help=BATCH_LIMIT_HELP)

    sub = command(dau, "--folder", streams=True)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--inbox", help="a folder in which topic records land as Parquet files"
    )
    source.add_argument("--kafka-servers")
    sub.add_argument(
        "--partitions", type=int, default=0, help="needed to resume from Kafka"
    )
    sub.add_argument(
        "--max-records",
        type=int,
        default=MAX_RECORDS,
        help=f"of Kafka {BATCH_LIMIT_HELP}",
    )
    _add_dau_job_args(sub)

    sub = command(rewind, "--folder")
    target = sub.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--to", type=int, nargs=2, action="append", metavar=("PARTITION", "OFFSET")
    )
    target.add_argument(
        "--to-lost-writes", metavar="RECORDS", help="a folder of retained records"
    )
    _add_dau_job_args(sub)
    _add_dau_job_args(command(tidy, "--folder"))

    sub = command(events, "--inbox", "--output", "--progress", streams=True)
    sub.add_argument("--topics", nargs="+", default=[START_TOPIC, EVENT_TOPIC])
    sub.add_argument("--group", default=DEFAULT_GROUP)

    sub = command(chain, "--inbox", "--output", "--progress", streams=True)
    sub.add_argument("--lines", action="store_true", help=LINES_HELP)

    sub = command(stream, "--inbox", "--output", "--progress", streams=True)
    sub.add_argument("job", choices=list(STREAMING_JOBS))

    sub = command(total, "--table")
    sub.add_argument("dates", nargs="+")
    sub.add_argument("--id", default=payloads.TOTAL_ID)
    sub.add_argument("--name", default=payloads.TOTAL_NAME)
    command(hourly, "--table").add_argument("dates", nargs="+")

    command(upsert, "--table", "--writes")
    command(backfill, "--table", "--requests", "--first-day", "--last-day")
    command(compact, "--table")
    command(prune, "--positions")
    command(validate, "--requests", "--quarantine")
    command(replay, "--quarantine", "--repairs", "--table")
    command(erase, "--archive", "--table").add_argument("devices", nargs="+")

    sub = command(search, "--films")
    sub.add_argument("--text")
    sub.add_argument("--actor")
    sub.add_argument("--sort", default="score")
    sub.add_argument("--page-from", type=int, default=0)
    sub.add_argument("--page-size", type=int, default=single.DEFAULT_PAGE_SIZE)

    sub = command(query, "--data-dir")
    sub.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    sub.add_argument(
        "--output", help="a new folder for the result; default: show the first rows"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _add_dau_job_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", help="default: `table` under --folder")
    parser.add_argument("--topic", default=START_TOPIC)
    parser.add_argument("--group", default=DAU_GROUP)


def _build_dau_job(spark: SparkSession, options: Options) -> DauJob:
    locations = DauLocations.under(options.folder)
    locations = replace(locations, table=options.table or locations.table)
    return DauJob(spark, locations, options.topic, options.group, options.zone)


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-files", type=int, default=MAX_FILES, help=BATCH_LIMIT_HELP
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    pace.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="catch up, then end",
    )


def _read_request_stream(spark: SparkSession, options: Options) -> DataFrame:
    if options.lines:
        return stream_log_lines(spark, options.inbox, options.max_files).drop("file")
    return stream_requests(spark, options.inbox, options.max_files)


def _print_payloads(answers: DataFrame) -> None:
    for answer in answers.orderBy("report_id").collect():
        print(answer.payload or answer.status)
