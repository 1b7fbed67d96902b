"""Scoring job for user-supplied tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from vulnsift.operators.scoring import rescore, find_unscored_rows
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.session import observe_counts
from vulnsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rescore_and_report(
    df: DataFrame,
    key_columns: Sequence[str],
    warehouse: Warehouse,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Record the ``key_columns``, vector and reject reason of each row that cannot be scored, then `rescore` ``df``.

    The first pass only parses and validates the vectors.
    """
    reject_columns = (*key_columns, "cvss_vector_used", "cvss_version_used", "verdict")
    rejects_df, observation = observe_counts(
        find_unscored_rows(df, policy).selectExpr(*reject_columns)
    )
    warehouse.unscored_rows.stage(rejects_df, run_date).publish()
    if n_unscored := observation.get["n_rows"]:
        log.warning(
            "%d rows cannot be scored, listed in %s",
            n_unscored,
            warehouse.unscored_rows.folder.location,
        )
    return rescore(df, policy)
