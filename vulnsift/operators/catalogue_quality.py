"""Data quality checks for inconsistencies within and between the catalogues and feeds."""

from datetime import date

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, single_row_df, project, union_by_name
from vulnsift.functions.cve_ids import id_year, is_well_formed, normalize_id
from vulnsift.functions.cvss.severity import score, severity
from vulnsift.functions.sql import literal, inline_structs, struct
from vulnsift.operators.catalogue import Evidence, union_feed_cve_ids
from vulnsift.operators.mentions import MENTION_FEEDS
from vulnsift.operators.scoring import with_base_score
from vulnsift.policy import SIGNALS
from vulnsift.session import checkpoint

FEED_NAMES = ("nvd", "mitre", "kev", "epss", *(feed.name for feed in MENTION_FEEDS))


def feed_status(evidence: Evidence, run_date: date) -> DataFrame:
    """Return each feed's distinct id count, data date, and freshness and acceptance flags, including empty feeds."""
    ids = union_by_name(
        [
            project(evidence.nvd, feed="'nvd'", CVE_ID="NVD_CVE_ID"),
            project(evidence.mitre, feed="'mitre'", CVE_ID="Mitre_CVE_ID"),
            union_feed_cve_ids(evidence.kev, evidence.epss, evidence.mentions),
            project(
                single_row_df(evidence.nvd.sparkSession),
                feed=f"explode({literal(FEED_NAMES)})",
            ),
        ]
    )
    feed_stats = aggregate(
        ids, "feed", n_cves="count(DISTINCT CVE_ID)", own_date="max(data_date)"
    )
    summary = project(
        feed_stats,
        "feed",
        "n_cves",
        data_date=f"IF(n_cves > 0, coalesce(own_date, {literal(run_date)}), NULL)",
    )
    return extend(
        summary, up_to_date=f"data_date <=> {literal(run_date)}", accepted="n_cves > 0"
    )


def roll_up_coverage_gaps(reconciled: DataFrame) -> DataFrame:
    """Count the CVEs present in both catalogues or missing from one, by year and assigner, with subtotals.

    Subtotals are summed from the finest-grain counts, because ``rollup`` would triple the input rows.
    """
    labelled = extend(
        reconciled,
        year=f"coalesce({id_year('CVE_ID')}, 'other')",
        body="coalesce(Mitre_Assigner_Org, 'Unknown Assigner Org')",
    )
    count_cols = {"n_both": "", "n_missing_nvd": "NVD", "n_missing_mitre": "MITRE"}
    base_counts = aggregate(
        labelled,
        "year",
        "body",
        **{
            name: f"count_if(CVE_TrueUp_Missing = '{missing}')"
            for name, missing in count_cols.items()
        },
    )
    total_keys = dict(grain="'total'", cve_year="'ALL'", assigner="'ALL'")
    levels = [
        struct(grain="'assigner'", cve_year="year", assigner="body"),
        struct(grain="'year'", cve_year="year", assigner="'ALL'"),
        struct(**total_keys),
    ]
    zero_total = project(
        single_row_df(reconciled.sparkSession),
        **total_keys,
        **dict.fromkeys(count_cols, "0L"),
    )
    counts = union_by_name(
        [base_counts.selectExpr(inline_structs(levels), *count_cols), zero_total]
    )
    return aggregate(
        counts, *total_keys, **{name: f"sum({name})" for name in count_cols}
    )


def find_score_conflicts(reconciled: DataFrame) -> DataFrame:
    """Return the CVEs whose NVD and MITRE vectors yield different non-null base scores."""
    vectors = reconciled.select(
        "CVE_ID",
        "NVD_vectorString",
        "NVD_version",
        "Mitre_vectorString",
        "Mitre_version",
    )
    mismatched = vectors.filter("NVD_vectorString != Mitre_vectorString")
    with_nvd_score = with_base_score(
        mismatched, "NVD_vectorString", "NVD_version", "nvd"
    )
    with_both_scores = with_base_score(
        with_nvd_score, "Mitre_vectorString", "Mitre_version", "mitre"
    )
    return project(
        with_both_scores.filter("nvd_tenths != mitre_tenths"),
        "CVE_ID",
        "nvd_family",
        "mitre_family",
        nvd_score=score("nvd_tenths"),
        mitre_score=score("mitre_tenths"),
        nvd_severity=severity("nvd_tenths", "nvd_family"),
        mitre_severity=severity("mitre_tenths", "mitre_family"),
    )


def summarise_score_discrepancies(snapshot: DataFrame) -> DataFrame:
    """Summarise per NVD source how often and how much published base scores differ from those its vectors yield."""
    recomputed = with_base_score(snapshot, "NVD_vectorString", "NVD_version", "nvd")
    published_tenths = "int(CAST(NVD_baseScore AS DECIMAL(3, 1)) * 10)"
    return aggregate(
        extend(
            recomputed,
            gap=f"IF(NVD_baseScore >= 0 AND NVD_baseScore <= 10, {published_tenths} - nvd_tenths, NULL)",
        ),
        "NVD_Source_Identifier",
        n_cves="count(*)",
        n_comparable="count(gap)",
        n_overstated="count_if(gap > 0)",
        n_understated="count_if(gap < 0)",
        max_gap_tenths="max(abs(gap))",
    )


def find_orphan_ids(enriched: DataFrame) -> DataFrame:
    """Return flagged ids missing from both catalogues, with the catalogue id each matches once normalized, if any."""
    signal_names = ", ".join(
        f"IF({signal} = 1, '{signal}', NULL)" for signal in SIGNALS
    )
    # Both sides of the join read the enriched catalogue, so checkpoint a narrow projection to compute it only once.
    ids = checkpoint(
        project(
            enriched,
            "CVE_ID",
            signals=f"IF(CVE_TrueUp_Missing IS NULL, concat_ws(',', {signal_names}), NULL)",
        )
    )
    orphans = extend(
        ids.filter("signals != ''"),
        well_formed=is_well_formed("CVE_ID"),
        tidied=normalize_id("CVE_ID"),
    )
    catalogue_ids = project(
        ids.filter("signals IS NULL"), tidied="CVE_ID", likely_id="CVE_ID"
    )
    return orphans.join(catalogue_ids, "tidied", "left").drop("tidied")
