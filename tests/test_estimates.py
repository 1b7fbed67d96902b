"""Test the error bounds of approximate queries and the holdout performance of models."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tests.builders import V3_CRITICAL, column_by_key, cve, create_table_df
from tests.support import shared_tables_dir, sql_views
from vulnsift.models import IS_HOLDOUT, kev_likelihood, severity_text, signal_weights
from vulnsift.operators.scoring import first_submissions
from vulnsift.plans import evidence
from vulnsift.queries import RUN_DATE, feeds, models, watchlist
from vulnsift.queries.specs import render_spec
from vulnsift.sources.tables import LandedTables, read_table


@pytest.fixture(params=["shared", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else shared_tables_dir("sf0.1")


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    daily_scores = (
        sql_views(data_dir)
        .sql(render_spec("epss_daily_scores"))
        .filter("EPSS IS NOT NULL")
    )
    sorted_scores_by_date = dict(
        daily_scores.aggregate("score_date, list(EPSS ORDER BY EPSS)").fetchall()
    )
    rows = feeds.epss_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (day, pct) for day in sorted(sorted_scores_by_date) for pct in (50, 90, 95, 99)
    ]
    for day, percentile, n, value in rows:
        min_rank = math.floor((percentile / 100 - 0.001) * n)
        max_rank = math.ceil((percentile / 100 + 0.001) * n)
        assert n == len(sorted_scores_by_date[day])
        assert value in sorted_scores_by_date[day][max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    agg_expr = (
        "cve_id, (count(DISTINCT asset_id), count(DISTINCT team_id), max(listed_at))"
    )
    exact = dict(
        sql_views(data_dir)
        .sql("FROM watchlist WHERE cve_id != ''")
        .aggregate(agg_expr)
        .fetchall()
    )
    rows = watchlist.exposed_assets_approx(spark, data_dir).collect()
    assert sorted(row.cve_id for row in rows) == sorted(exact)
    for cve_id, *estimates, last_listed_at in rows:
        assert estimates == pytest.approx(exact[cve_id][:2], rel=0.05)
        assert last_listed_at == exact[cve_id][2]


def test_signal_weights_match_mllib_logistic_regression(spark, data_dir):
    submissions_df = first_submissions(read_table(spark, data_dir, "scoring_inputs"))
    flags_df = submissions_df.selectExpr(
        *(
            f"double(int({name}) <=> 1) AS {name}"
            for name in (*signal_weights.FEATURE_COLUMNS, "kev")
        )
    )
    train_df = VectorAssembler(
        inputCols=signal_weights.FEATURE_COLUMNS, outputCol="features"
    ).transform(flags_df)
    model = LogisticRegression(
        labelCol="kev", regParam=0.01, standardization=False, tol=1e-12
    ).fit(train_df)
    expected = dict(
        zip(signal_weights.FEATURE_COLUMNS, model.coefficients),
        intercept=model.intercept,
    )
    weights_df = models.signal_weight_fit(spark, data_dir)
    assert column_by_key(weights_df, "term", "weight") == pytest.approx(
        expected, rel=1e-3
    )
    assert (
        column_by_key(weights_df, "term", "n_on")["intercept"] == submissions_df.count()
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_signal_weights_are_null_without_both_classes(spark, n_rows):
    inputs_df = create_table_df(
        spark,
        "scoring_inputs",
        [dict(row_id=n, kev=0, nuclei=n) for n in range(n_rows)],
    )
    assert [
        row.weight for row in signal_weights.fit_signal_weights(inputs_df).collect()
    ] == [None] * 9


def roc_auc(scores: list[float], labels: list[int]) -> float:
    positive_scores, negative_scores = (
        np.array(scores)[np.array(labels) == label] for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_likelihood_model_outperforms_epss_baseline(spark, tmp_path):
    report_df = evidence.report(
        LandedTables(spark, shared_tables_dir("sf0.1")), RUN_DATE
    )
    holdout_rows = (
        kev_likelihood.train_and_predict(report_df, str(tmp_path))
        .filter("is_holdout")
        .collect()
    )
    epss = column_by_key(report_df, "CVE_ID", "EPSS")
    labels = [row.label for row in holdout_rows]
    probabilities = [row.probability for row in holdout_rows]
    assert roc_auc(probabilities, labels) > roc_auc(
        [epss[row.CVE_ID] or 0 for row in holdout_rows], labels
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.02)
    reported_metrics = json.loads(Path(tmp_path, "quality.json").read_text())
    assert reported_metrics["model_area_under_roc"] == pytest.approx(
        roc_auc(probabilities, labels), abs=0.002
    )


def test_likelihood_model_has_no_holdout_or_target_leakage(spark, odd_dir, tmp_path):
    report_df = evidence.report(LandedTables(spark, odd_dir), RUN_DATE)
    leakage_columns = "KEV, Vulncheck_KEV, Ransomware_Affiliation, Sum_of_Flagging_Sources, temporal_score, temporal_severity"
    altered_df = report_df.selectExpr(
        f"* EXCEPT ({leakage_columns})", f"IF({IS_HOLDOUT}, 1 - KEV, KEV) AS KEV"
    )
    baseline = column_by_key(
        kev_likelihood.train_and_predict(report_df, f"{tmp_path}/usual"),
        "CVE_ID",
        "probability",
    )
    kev_likelihood.train_and_predict(altered_df, f"{tmp_path}/altered")
    predictions_df = kev_likelihood.predict(report_df, f"{tmp_path}/altered")
    assert column_by_key(predictions_df, "CVE_ID", "probability") == pytest.approx(
        baseline
    )
    assert all(0 <= probability <= 1 for probability in baseline.values())


def test_severity_model_outperforms_majority_class_baseline(spark):
    rows = models.severity_from_description(spark, shared_tables_dir("sf0.1")).collect()
    train_labels = [row.base_severity for row in rows if row.row_use == "train"]
    holdout_rows = [row for row in rows if row.row_use == "holdout"]
    majority_class = max(set(train_labels), key=train_labels.count)
    accuracy = np.mean(
        [row.predicted_severity == row.base_severity for row in holdout_rows]
    )
    assert (
        accuracy
        >= np.mean([row.base_severity == majority_class for row in holdout_rows]) + 0.10
    )
    assert {row.predicted_severity for row in rows} <= set(train_labels)


@pytest.mark.parametrize(
    "trained_id, prediction", [(cve(5), "CRITICAL"), (cve(2), None)]
)
def test_predicts_only_severities_seen_in_training(
    spark, tmp_path, trained_id, prediction
):
    rows = [
        (trained_id, "total takeover", None, V3_CRITICAL),
        (cve(1), "", "slight leak", V3_CRITICAL.replace(":H", ":L")),
        (cve(6), "123 !", None, None),
        (cve(7), "", "", V3_CRITICAL),
    ]
    schema = "CVE_ID STRING, NVD_Description STRING, Mitre_Description STRING, NVD_vectorString STRING"
    constant_columns = (
        "'3.1' AS NVD_version",
        "string(NULL) AS Mitre_version",
        "string(NULL) AS Mitre_vectorString",
    )
    reconciled_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", *constant_columns
    )
    result_df = severity_text.train_and_predict(reconciled_df, str(tmp_path))
    assert column_by_key(result_df, "CVE_ID", "predicted_severity") == dict.fromkeys(
        [trained_id, cve(1), cve(6)], prediction
    )
    if prediction:
        inference_df = severity_text.predict(
            reconciled_df.filter(f"CVE_ID = '{cve(6)}'"), str(tmp_path)
        )
        assert column_by_key(inference_df, "CVE_ID", "predicted_severity") == {
            cve(6): prediction
        }
