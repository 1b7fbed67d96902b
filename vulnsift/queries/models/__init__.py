"""Queries that train and apply machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnsift.models import kev_likelihood, severity_text, signal_weights
from vulnsift.operators.scoring import first_submissions
from vulnsift.plans import evidence
from vulnsift.queries import RUN_DATE
from vulnsift.session import new_scratch_dir
from vulnsift.sources.tables import LandedTables, read_table


def kev_likelihood_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict the likelihood of a KEV listing for every catalogued CVE."""
    report_df = evidence.report(LandedTables(spark, data_dir), run_date)
    return kev_likelihood.train_and_predict(
        report_df, new_scratch_dir(spark, "kev-likelihood")
    )


def signal_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights that measure how strongly each signal predicts known exploitation."""
    return signal_weights.fit_signal_weights(
        first_submissions(read_table(spark, data_dir, "scoring_inputs"))
    )


def severity_from_description(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict base severity from the description of every CVE that has one."""
    reconciled_df = evidence.build_reconciled_catalogue(
        LandedTables(spark, data_dir), run_date
    )
    return severity_text.train_and_predict(
        reconciled_df, new_scratch_dir(spark, "severity-text")
    )
