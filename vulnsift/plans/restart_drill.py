"""Failure recovery drill that verifies a new storage location does not expose the output of incomplete runs."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vulnsift.plans.daily_run import Step, run_daily
from vulnsift.sources.warehouse import Warehouse


class RunInterrupted(RuntimeError):
    """Raised by the drill to simulate a failure during a run."""


def run_restart_drill(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    run_date: date,
    stop_after: Step = "full_report_written",
) -> DataFrame:
    """Run the previous day's job, interrupt and restart the run date's job, and return all published full reports.

    Raises:
        RuntimeError: If the interrupted attempt changed the published full reports.
    """

    def inject_failure(step: Step) -> None:
        if step == stop_after:
            raise RunInterrupted(f"stopped after {step}")

    full_reports = Warehouse(spark, output_location).full_reports
    run_daily(spark, input_location, output_location, run_date - timedelta(1))
    published_before = full_reports.published()
    with suppress(RunInterrupted):
        run_daily(
            spark, input_location, output_location, run_date, on_step=inject_failure
        )
    if full_reports.published() != published_before:
        raise RuntimeError(
            f"an unfinished report is visible in {full_reports.folder.location}"
        )
    restart_result = run_daily(spark, input_location, output_location, run_date)
    return full_reports.read(schema=restart_result.full.schema)
