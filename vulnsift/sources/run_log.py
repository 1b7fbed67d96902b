"""Run log that records every job attempt, stored alongside the job's output."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnsift.frames import first_per_key
from vulnsift.sources.storage import Folder, generate_sortable_id

log = logging.getLogger(__name__)

_SCHEMA = "attempt STRING, job STRING, run_date DATE, status STRING, error STRING, summary STRING"


class RunLog:
    """Writes one small JSON file per event. Writes need no Spark job, so logging still works when jobs fail."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    @contextmanager
    def attempt(self, job: str, run_date: date) -> Iterator[dict]:
        """Log the start and outcome of the wrapped block, including anything it adds to the yielded summary."""
        attempt_id, summary = generate_sortable_id(), {}

        def log_event(status: str, error: str | None = None) -> None:
            entry = dict(
                attempt=attempt_id,
                job=job,
                run_date=run_date,
                status=status,
                error=error,
                summary=summary,
            )
            self._folder.write_text(
                f"{attempt_id}-{status}.json", json.dumps(entry, default=str)
            )
            log.log(
                logging.ERROR if error else logging.INFO,
                "%s %s %s: %s",
                job,
                run_date,
                status,
                error or summary,
            )

        log_event("started")
        try:
            yield summary
        except BaseException as error:
            log_event("failed", f"{type(error).__name__}: {error}")
            raise
        log_event("succeeded")

    def read(self) -> DataFrame:
        """Return one row per attempt. An attempt with status ``started`` is either still running or was killed."""
        events_df = self._spark.read.schema(_SCHEMA).json(self._folder.location)
        return first_per_key(events_df, ["attempt"], "status = 'started'")
