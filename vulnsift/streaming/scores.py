"""Streaming jobs for scoring. Each job stores its tables and checkpoint under ``location``."""

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, single_row_df, project, union_by_name
from vulnsift.functions.cvss.severity import SEVERITIES, UNSCORED, or_unscored
from vulnsift.functions.sql import literal, inline_structs, struct
from vulnsift.operators.scoring import SCORE_COLUMNS, first_submissions, rescore
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.streaming.job import (
    StreamJob,
    create_append_job,
    create_foreach_batch_writer,
)
from vulnsift.streaming.live_table import LiveTable


def scored_rows(
    submissions: DataFrame, location: str, policy: Policy = DEFAULT_POLICY
) -> StreamJob:
    """Append every submitted row with its scores, or with a ``verdict`` explaining why it was not scored."""
    scored_df = rescore(submissions, policy).selectExpr(
        "row_id", "cve_id", "verdict", "temporal_vector", *SCORE_COLUMNS
    )
    return create_append_job(scored_df, location)


def _compute_count_deltas(affected_df: DataFrame, batch_id: int) -> DataFrame:
    """Compute a batch's severity count deltas, including retractions for the rows it supersedes.

    ``affected_df`` must contain all stored rows for the CVEs in the batch.
    """
    severity_struct = "struct(base, temporal)"
    transitions_df = aggregate(
        affected_df,
        "cve_id",
        before=f"min_by({severity_struct}, IF(batch_id < {batch_id}, row_id, NULL))",
        after=f"min_by({severity_struct}, row_id)",
    )
    delta_structs = [
        struct(severity="after.base", n_base="1L", n_temporal="0L"),
        struct(severity="after.temporal", n_base="0L", n_temporal="1L"),
        struct(severity="before.base", n_base="-1L", n_temporal="0L"),
        struct(severity="before.temporal", n_base="0L", n_temporal="-1L"),
    ]
    return transitions_df.selectExpr(inline_structs(delta_structs)).filter(
        "severity IS NOT NULL"
    )


def severity_totals(
    submissions: DataFrame, location: str, policy: Policy = DEFAULT_POLICY
) -> StreamJob:
    """Maintain CVE counts per severity before and after rescoring, using each CVE's row with the lowest ``row_id``."""
    spark = submissions.sparkSession
    severities_df = project(
        rescore(submissions.filter("cve_id != ''"), policy),
        "cve_id",
        "row_id",
        base=or_unscored("base_severity"),
        temporal=or_unscored("temporal_severity"),
    )
    severity_expr = f"explode({literal([*SEVERITIES, UNSCORED])})"
    zero_counts_df = project(
        single_row_df(spark), severity=severity_expr, n_base="0L", n_temporal="0L"
    )
    state_table = LiveTable(
        spark,
        f"{location}/counted",
        severities_df.schema,
        first_submissions,
        lookup_key="cve_id",
    )
    totals_table = LiveTable(spark, f"{location}/table", zero_counts_df.schema)

    def sum_counts(*dfs: DataFrame) -> DataFrame:
        return aggregate(
            union_by_name(dfs),
            "severity",
            n_base="sum(n_base)",
            n_temporal="sum(n_temporal)",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(first_submissions(batch_df), batch_id)
        totals_table.replace(
            sum_counts(
                zero_counts_df,
                totals_table.read(),
                _compute_count_deltas(state_table.touched_by_last_batch(), batch_id),
            ),
            batch_id,
        )

    return StreamJob(
        create_foreach_batch_writer(severities_df, location, process_batch),
        lambda: sum_counts(zero_counts_df, totals_table.read()),
    )
