"""Models trained on the CVE catalogue."""

import json
import logging

from pyspark.sql import SparkSession

from vulnsift.sources.storage import Folder

log = logging.getLogger(__name__)

# Hold out about 30% of CVEs. Splitting by id keeps the train/holdout assignment stable across daily runs.
IS_HOLDOUT = "right(CVE_ID, 1) IN ('0', '1', '2')"


def report_holdout_metrics(spark: SparkSession, location: str, metrics: dict) -> None:
    """Log a model's holdout figures, and keep them beside it as ``quality.json``."""
    log.info("holdout quality of %s: %s", location, metrics)
    Folder(spark, location).write_text("quality.json", json.dumps(metrics))
