"""Command-line interface with one subcommand per job. Cluster settings come from ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import threading
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

import awardlake
from awardlake import models, plans, reports, streaming
from awardlake.operators import answers
from awardlake.operators.summaries import COUNTRY, DECADE, GENDER
from awardlake.plans import (
    columnar,
    compaction,
    crawler,
    erasure,
    incremental,
    lake,
    loading,
    producer,
    retention,
    summary_jobs,
)
from awardlake.sources import message_folder, reruns, settings, zones
from awardlake.sources.drop_folder import (
    ARRAYS,
    LINES,
    PACKED,
    read_source_files,
    stream_source_files,
)
from awardlake.streaming import (
    buffered,
    delivery,
    live_summaries,
    monitors,
    redeliveries,
    routed_delivery,
)
from awardlake.streaming.producer import publish_new_files

_SUMMARIES = {"gender": GENDER, "decade": DECADE, "country": COUNTRY}
_LIVE_TABLES = {
    "decades": live_summaries.live_decade_counts,
    "awards": live_summaries.live_awards,
    "traffic": monitors.live_traffic,
    "new-fields": monitors.live_new_fields,
}


def table_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public functions in the job packages whose signature is ``(spark, data_dir)``."""
    queries = {}
    packages = (models, plans, reports, streaming)
    module_iters = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in packages
    )
    for module in chain.from_iterable(module_iters):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            param_names = list(inspect.signature(function).parameters)
            if param_names == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish, ingest, catalog and summarise the input files not yet in the lake."""
    lake.run_pipeline(
        spark, args.input, lake.Lake(args.lake), args.database, args.layout
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every input record as a message with a key and a sequence number."""
    if args.in_order and args.layout == LINES:
        raise SystemExit("--in-order takes JSON arrays, not lines")
    if args.in_order:
        producer.publish_in_order(
            read_source_files(spark, args.input, args.layout), args.stream
        )
    else:
        producer.publish(spark, args.input, args.stream, args.layout)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each input file once, as it arrives."""
    source_files = stream_source_files(spark, args.input, args.layout)
    publish_new_files(source_files, args.stream, args.checkpoint, args.interval)


def _build_zones(args: argparse.Namespace) -> delivery.Zones:
    return delivery.Zones(args.raw, args.errors, args.checkpoint)


def _build_crawler(spark: SparkSession, args: argparse.Namespace) -> crawler.RawCrawler:
    return crawler.RawCrawler(spark, args.raw, args.database, args.table, args.profile)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write valid messages to the raw zone and invalid ones to the error zone."""
    job = buffered.BufferedDelivery(
        message_folder.stream_messages(spark, args.stream), _build_zones(args)
    )
    if args.continuous:
        stop_event = threading.Event()
        signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
        job.run(stop_event)
    else:
        job.flush()


def _deliver_numbered(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each published message once, deduplicating redeliveries."""
    messages = message_folder.stream_messages(spark, args.stream)
    redeliveries.deliver_numbered(
        messages, _build_zones(args), args.requests, args.interval
    )


def _deliver_routed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a custom transform and write its output to the partitions it selects."""
    user_function = pkgutil.resolve_name(args.transform or args.handler)
    transform = (
        user_function
        if args.transform
        else answers.transform_from_handler(user_function)
    )
    messages = message_folder.stream_messages(spark, args.stream)
    routed_delivery.deliver_transformed(
        messages, transform, args.partition_keys, _build_zones(args), args.interval
    )


def _retain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a raw table's date partitions that are older than the retention period."""
    retention.archive_expired_partitions(
        _build_crawler(spark, args), args.archive, args.days, args.through
    )


def _upkeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a lake's raw zone, archive its expired partitions and refresh its summaries."""
    lake.run_maintenance(
        spark, lake.Lake(args.lake), args.database, args.days, args.through
    )
    lake.refresh_summaries(spark, lake.Lake(args.lake), args.database)


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a lake's date partitions from a corrected raw folder and refresh its tables."""
    paths = lake.Lake(args.lake)
    compaction.overwrite_date_partitions(
        zones.read_lines(spark, args.corrected), paths.raw, paths.retired
    )
    lake.refresh_summaries(spark, paths, args.database)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the people listed in a Parquet table of IDs from a lake's zones and summaries."""
    ids = spark.read.parquet(args.ids)
    erasure.erase_people(lake.Lake(args.lake), args.database, ids, args.set_aside).show(
        100, truncate=False
    )


def _crawl_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the raw zone's schema and partitions as a catalog table."""
    raw_crawler = _build_crawler(spark, args)
    raw_crawler.crawl(args.since)
    raw_crawler.columns().orderBy("column_name").show(100, truncate=False)


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate a catalog table into one of the three summaries."""
    summary = _SUMMARIES[args.summary]
    summary_jobs.summarize_table(
        spark, summary, args.database, args.table, args.output_path, args.mode
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally add unprocessed dates to a summary, rewriting only the affected partitions."""
    records = summary_jobs.read_records(spark, args.database, args.table)
    summary = incremental.IncrementalSummary(
        spark, _SUMMARIES[args.summary], args.progress
    )
    summary.catch_up(
        records.filter(records[zones.DATE_COLUMN] <= args.through), args.output_path
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from the message stream."""
    messages = message_folder.with_ordering_sequence(
        message_folder.stream_messages(spark, args.stream)
    )
    _LIVE_TABLES[args.name](messages, args.path).run(args.interval).show(truncate=False)


def _crawl_processed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register every dataset under a folder as a table."""
    crawler.crawl_processed_zone(spark, args.root, args.database)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a backlog of input files directly into a raw folder."""
    loading.backfill(read_source_files(spark, args.input, args.layout), args.raw)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay recoverable records from an error zone into a raw folder."""
    failures = loading.read_failures(spark, args.errors)
    loading.replay(failures, args.raw, args.rest).groupBy("status").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a raw zone's small files into a few large ones per date partition."""
    compaction.compact_zone(spark, args.raw, args.retired)


def _to_parquet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a raw folder to a registered Parquet table with a typed column for every field."""
    lines = columnar.read_numbered_lines(spark, args.raw)
    columnar.convert_all_fields(lines, args.output, args.database, args.table)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder of tables, and show or write its result."""
    result = table_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="awardlake", description=awardlake.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        if "input" in required_options:
            layout_group = subparser.add_mutually_exclusive_group()
            flag_kwargs = {"dest": "layout", "action": "store_const", "default": ARRAYS}
            layout_group.add_argument(
                "--packed",
                const=PACKED,
                help="the files are rows of Parquet",
                **flag_kwargs,
            )
            if job is not _backfill:
                layout_group.add_argument(
                    "--lines",
                    const=LINES,
                    help="the files are JSON lines",
                    **flag_kwargs,
                )
        return subparser

    add_command("run", _run, "input", "lake", "database")
    publish = add_command("publish", _publish, "input", "stream")
    publish.add_argument(
        "--in-order",
        action="store_true",
        help="number the messages by file time and path",
    )
    delivery_options = "stream", "raw", "errors", "checkpoint"
    deliver = add_command("deliver", _deliver, *delivery_options)
    deliver.add_argument(
        "--continuous", action="store_true", help="flush at 64 MB or 60 seconds"
    )
    numbered = add_command("deliver-numbered", _deliver_numbered, *delivery_options)
    numbered.add_argument(
        "--requests",
        help="pack the messages into requests of 1 MiB, kept in this folder",
    )
    routed = add_command("deliver-routed", _deliver_routed, *delivery_options)
    routed.add_argument("--partition-keys", required=True, nargs="+")
    transform_group = routed.add_mutually_exclusive_group(required=True)
    transform_group.add_argument(
        "--transform",
        help="module:function, from a DataFrame of records to one of answers",
    )
    transform_group.add_argument(
        "--handler", help="module:function, from a request and a context to a response"
    )
    watch = add_command("watch", _watch, "input", "stream", "checkpoint")
    live = add_command("live", _live, "stream", "path")
    live.add_argument("name", choices=_LIVE_TABLES)
    for streaming_parser in (watch, live, numbered, routed):
        streaming_parser.add_argument(
            "--interval", help="such as '10 seconds'; without it, stop when caught up"
        )
    raw_options = "raw", "database", "table", "profile"
    crawl = add_command("crawl-raw", _crawl_raw, *raw_options)
    crawl.add_argument(
        "--since", help="the first date on which files were changed past the loaders"
    )
    retain = add_command("retain", _retain, *raw_options, "archive")
    upkeep = add_command("upkeep", _upkeep, "lake", "database")
    for retention_parser in (retain, upkeep):
        retention_parser.add_argument(
            "--days", type=int, default=retention.RETAINED_DAYS
        )
        retention_parser.add_argument(
            "--through", help="the last of these days; without it, the newest date"
        )
    add_command("correct", _correct, "lake", "database", "corrected")
    add_command("erase", _erase, "lake", "database", "ids", "set-aside")
    summarize = add_command("summarize", _summarize, "database", "table", "output-path")
    summarize.add_argument(
        "--mode", choices=[reruns.OVERWRITE, reruns.APPEND], default=reruns.OVERWRITE
    )
    refresh = add_command(
        "refresh", _refresh, "database", "table", "output-path", "progress"
    )
    refresh.add_argument(
        "--through", required=True, help="the last date whose records have all landed"
    )
    for summary_parser in (summarize, refresh):
        summary_parser.add_argument("summary", choices=_SUMMARIES)
    add_command("crawl-processed", _crawl_processed, "root", "database")
    add_command("backfill", _backfill, "input", "raw")
    add_command("replay", _replay, "errors", "raw", "rest")
    add_command("compact", _compact, "raw", "retired")
    add_command("to-parquet", _to_parquet, "raw", "output", "database", "table")
    query = add_command("query", _query, "data-dir")
    query.add_argument(
        "name", choices=table_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("--output", help="a new folder for the whole result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("awardlake").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("awardlake")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with settings.preferring(spark, settings.WIDE_ROW_CONF):
        args.job(spark, args)
