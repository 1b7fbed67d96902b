"""Queries on the eight threat intelligence feeds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vulnsift.days import dates_between
from vulnsift.operators import epss, faults, graphs, kev, mentions
from vulnsift.plans import feed_loads
from vulnsift.policy import EPSS_THRESHOLD
from vulnsift.queries import RUN_DATE, create_scratch_warehouse
from vulnsift.sources.tables import LandedTables, read_table


def kev_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the current KEV catalogue as two signals per CVE: KEV listing and ransomware use."""
    return feed_loads.load_kev(LandedTables(spark, data_dir), run_date).drop(
        "date_added", "due_date"
    )


def kev_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive editions of the KEV catalogue."""
    return kev.diff_editions(read_table(spark, data_dir, "kev_entries"))


def epss_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    threshold: float = EPSS_THRESHOLD,
) -> DataFrame:
    """Load the run date's EPSS scores, falling back to the previous day, and flag those at or above the threshold."""
    return feed_loads.load_epss(LandedTables(spark, data_dir), run_date, threshold)


def epss_file_choice(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, n_days: int = 14
) -> DataFrame:
    """Report which EPSS file each of the last ``n_days`` daily runs would use, and which runs would fail."""
    dates = dates_between(run_date - timedelta(n_days - 1), run_date)
    return epss.summarise_file_selection(
        read_table(spark, data_dir, "epss_scores"), dates
    )


def epss_threshold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges during which each CVE's EPSS score stayed at or above the threshold."""
    return epss.find_threshold_streaks(read_table(spark, data_dir, "epss_scores"))


def epss_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest EPSS score increases per day."""
    return epss.find_top_movers(read_table(spark, data_dir, "epss_scores"))


def epss_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily EPSS quantiles to reveal distribution drift relative to a fixed threshold."""
    return epss.compute_daily_quantiles(read_table(spark, data_dir, "epss_scores"))


def _load_mention_feed(
    feed: mentions.MentionFeed, spark: SparkSession, data_dir: str
) -> DataFrame:
    return feed_loads.load_mentions(
        feed, LandedTables(spark, data_dir), create_scratch_warehouse(spark), RUN_DATE
    )


def exploitdb_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CVEs in the Exploit-DB index, using only the first CVE in each row."""
    return _load_mention_feed(mentions.EXPLOITDB, spark, data_dir)


def metasploit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CVEs referenced by Metasploit modules."""
    return _load_mention_feed(mentions.METASPLOIT, spark, data_dir)


def nuclei_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IDs that have a Nuclei template."""
    return _load_mention_feed(mentions.NUCLEI, spark, data_dir)


def github_poc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CVEs whose PoC note lists a public GitHub repository named after the CVE."""
    return _load_mention_feed(mentions.GITHUB_POC, spark, data_dir)


def project_zero_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CVEs found in the file paths of Project Zero's repository of in-the-wild analyses."""
    return _load_mention_feed(mentions.PROJECT_ZERO, spark, data_dir)


def vulncheck_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CVEs from the zipped VulnCheck KEV backups."""
    return _load_mention_feed(mentions.VULNCHECK, spark, data_dir).drop("n_mentions")


def feed_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Quarantine corrupt envelopes and archives with their failure reasons, so they can be downloaded again."""
    corrupt_df = feed_loads.quarantine_downloads(
        LandedTables(spark, data_dir), create_scratch_warehouse(spark), run_date
    )
    return corrupt_df.select("feed", "download", "reason")


def json_fault_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location and cause of decode errors in record files, envelopes, lines and archive members."""
    table_names = (
        "mitre_files",
        "metasploit_blobs",
        "nuclei_blobs",
        "vulncheck_archives",
    )
    return faults.locate_decode_errors(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def exploit_chain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of CVEs, linking those referenced by the same exploit or module."""
    feeds = LandedTables(spark, data_dir)
    return graphs.find_exploit_chain_groups(
        feeds.table("exploitdb_rows"), feeds.table("metasploit_blobs")
    )
