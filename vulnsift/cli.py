"""Re-score vulnerabilities by the public evidence of their exploitation."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnsift.errors import EmptyFeedError
from vulnsift.operators.mentions import MENTION_FEEDS
from vulnsift.operators.watchlist import find_hot_cves
from vulnsift.plans import evidence
from vulnsift.plans.daily_run import backfill, run_daily
from vulnsift.plans.nvd_refresh import refresh_nvd
from vulnsift.plans.publishing import publish_wide_report
from vulnsift.policy import EPSS_THRESHOLD, Policy
from vulnsift.queries.index import QUERIES
from vulnsift.session import build_session
from vulnsift.sources.tables import LandedTables, stream_table
from vulnsift.sources.warehouse import Warehouse
from vulnsift.streaming import catalogues, scores, signals, watchlist
from vulnsift.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Streaming jobs whose only input is a single source table.
_SIMPLE_STREAMS = {
    "nvd-table": ("nvd_entries", catalogues.nvd_table),
    "nvd-changes": ("nvd_entries", catalogues.nvd_change_feed),
    "mitre-table": ("mitre_files", catalogues.mitre_table),
    "scored-rows": ("scoring_inputs", scores.scored_rows),
    "severity-totals": ("scoring_inputs", scores.severity_totals),
    "probability-alerts": ("epss_scores", signals.probability_alerts),
}


def probability(text: str) -> float:
    """Validate an EPSS threshold during argument parsing, before Spark starts."""
    return Policy(epss_threshold=float(text)).epss_threshold


def _build_policy(options: argparse.Namespace) -> Policy:
    return Policy(
        maturity=options.maturity,
        epss_threshold=options.epss_threshold,
        legacy=options.legacy,
    )


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Snapshot the catalogues and publish one day's reports."""
    settings = dict(policy=_build_policy(options), input_format=options.input_format)
    published = run_daily(
        spark, options.input, options.output, options.run_date, **settings
    )
    if options.wide:
        warehouse = Warehouse(spark, options.output)
        feeds = LandedTables(spark, options.input)
        publish_wide_report(
            published.full.read(),
            warehouse,
            options.run_date,
            feeds,
            settings["policy"],
        )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the reports of a range of past days."""
    settings = dict(
        policy=_build_policy(options),
        input_format=options.input_format,
        full_only=options.full_only,
    )
    backfill(
        spark,
        options.input,
        options.output,
        options.first_date,
        options.last_date,
        **settings,
    )


def _refresh_nvd(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the stored NVD snapshots up to a day."""
    refresh_nvd(
        LandedTables(spark, options.input),
        Warehouse(spark, options.output),
        options.run_date,
    )


def _build_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    def read_stream(table: str) -> DataFrame:
        return stream_table(spark, options.input, table)

    if options.job in _SIMPLE_STREAMS:
        table, make_job = _SIMPLE_STREAMS[options.job]
        return make_job(read_stream(table), options.output)
    if options.job == "mentions":
        return signals.mention_table(
            {feed.table: read_stream(feed.table) for feed in MENTION_FEEDS},
            options.output,
        )
    if not options.run_date:
        raise SystemExit(f"{options.job} needs --run-date")
    make_job, load_lookup_df = {
        "urgent-alerts": (watchlist.urgent_alerts, evidence.report),
        "hourly-counts": (watchlist.hourly_counts, evidence.kev_edition),
    }[options.job]
    feeds = LandedTables(spark, options.input)
    hot_keys = find_hot_cves(feeds.table("watchlist"))
    return make_job(
        read_stream("watchlist"),
        options.output,
        load_lookup_df(feeds, options.run_date),
        hot_keys,
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume a stream job, and stop once it has caught up."""
    job = _build_stream_job(spark, options)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
        if options.export:
            job.read().write.parquet(options.export)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or save them all."""
    query = QUERIES[options.name]
    if options.run_date and "run_date" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} does not depend on a run date")
    result_df = query(
        spark,
        options.input,
        **({"run_date": options.run_date} if options.run_date else {}),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vulnsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="where the feeds have landed"
        )
        subparser.add_argument("--output", required=needs_output, help="where to write")
        subparser.set_defaults(run=handler)
        return subparser

    daily_parser = add_command("daily", _run_daily)
    backfill_parser = add_command("backfill", _run_backfill)
    daily_parser.add_argument("--run-date", type=date.fromisoformat, required=True)
    daily_parser.add_argument(
        "--wide",
        action="store_true",
        help="also publish a report with a column per CVSS key",
    )
    backfill_parser.add_argument("--first-date", type=date.fromisoformat, required=True)
    backfill_parser.add_argument("--last-date", type=date.fromisoformat, required=True)
    backfill_parser.add_argument(
        "--full-only",
        action="store_true",
        help="leave out the partial reports and their exports",
    )
    for subparser in (daily_parser, backfill_parser):
        subparser.add_argument(
            "--input-format", choices=("tables", "downloads"), default="tables"
        )
        subparser.add_argument(
            "--maturity", choices=("count", "rules"), default="count"
        )
        subparser.add_argument(
            "--epss-threshold", type=probability, default=EPSS_THRESHOLD
        )
        subparser.add_argument(
            "--legacy",
            action="store_true",
            help="match legacy reports, defects included",
        )

    add_command("refresh-nvd", _refresh_nvd).add_argument(
        "--run-date", type=date.fromisoformat, required=True
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "job", choices=(*_SIMPLE_STREAMS, "mentions", "urgent-alerts", "hourly-counts")
    )
    stream_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day that listings are checked against",
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    mode_group.add_argument(
        "--export",
        help="a new location for a plain Parquet copy of the caught-up table",
    )

    query_parser = add_command("query", _run_query, needs_output=False)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("--run-date", type=date.fromisoformat)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vulnsift").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(), options)
    except EmptyFeedError as error:
        log.error("no result was published: %s", error)
        return 1
    return 0
