"""EPSS exploit probability scores, ingested as one file per day. If a file has duplicate CVEs, the first line is used."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from vulnsift.days import (
    compare_with_previous,
    group_days_by_source,
    distinct_days,
    create_days_df,
    explode_target_days,
)
from vulnsift.frames import aggregate, extend, project, top_per_key, union_by_name
from vulnsift.functions.paths import epss_file_date, epss_file_name
from vulnsift.functions.sql import literal, lookup, is_in
from vulnsift.policy import EPSS_THRESHOLD

FILE_DATE = epss_file_date("file_name")
_SCORE = "nanvl(epss, NULL)"


def filter_lines_for_runs(lines: DataFrame, run_dates: Iterable[date]) -> DataFrame:
    """Filter to the files dated on each run date or the day before. The predicate is pushed down to the scan."""
    candidate_dates = {
        day - timedelta(offset) for day in run_dates for offset in (0, 1)
    }
    return lines.filter(
        is_in("file_name", map(epss_file_name, sorted(candidate_dates)))
    )


def list_file_dates(lines: DataFrame) -> list[date]:
    """Return the dates that have an EPSS file."""
    return distinct_days(lines, "file_name", FILE_DATE)


def resolve_file_date(file_dates: Collection[date], run_date: date) -> date | None:
    """Return the file date for a run: the run date, falling back to the previous day. Files are never combined."""
    return next(
        (day for day in (run_date, run_date - timedelta(1)) if day in file_dates), None
    )


def select_score_lines(
    lines: DataFrame, file_dates: Iterable[date | None] | None = None
) -> DataFrame:
    """Select lines with a CVE id from the given files (all by default) and add ``score_date``. NaN scores become null."""
    if file_dates is None:
        score_date = FILE_DATE
        file_filter = f"{FILE_DATE} IS NOT NULL"
    else:
        dates_by_file = {epss_file_name(day): day for day in file_dates if day}
        score_date = f"CAST({lookup('file_name', dates_by_file)} AS DATE)"
        file_filter = is_in("file_name", dates_by_file)
    cve_lines = lines.filter(f"{file_filter} AND cve != ''")
    return project(
        cve_lines,
        "line_id",
        "percentile",
        score_date=score_date,
        CVE_ID="cve",
        EPSS=_SCORE,
    )


def get_current_lines(lines: DataFrame, run_date: date) -> DataFrame:
    """Return `select_score_lines` for the run's file, or an empty DataFrame if there is no such file."""
    return select_score_lines(
        lines,
        [
            resolve_file_date(
                list_file_dates(filter_lines_for_runs(lines, [run_date])), run_date
            )
        ],
    )


def daily_scores(dated: DataFrame) -> DataFrame:
    """Deduplicate the output of `select_score_lines`, keeping the first line per CVE and date."""
    return aggregate(
        dated,
        "CVE_ID",
        "score_date",
        line_id="min(line_id)",
        EPSS="min_by(EPSS, line_id)",
        percentile="min_by(percentile, line_id)",
    )


def format_percent(fraction: str) -> str:
    """Build SQL that formats a fraction as a percentage such as ``97.32%``. The decimal cast rounds half up."""
    return f"concat(CAST(CAST(try_cast({fraction} AS DECIMAL(34, 4)) * 100 AS DECIMAL(38, 2)) AS STRING), '%')"


def above(score: str, threshold: float) -> str:
    """Build a SQL predicate for a score at or above the threshold. It is false for a null score."""
    return f"(({score} >= {literal(float(threshold))}) IS TRUE)"


def to_signals(dated: DataFrame, threshold: float = EPSS_THRESHOLD) -> DataFrame:
    """Deduplicate one file's score lines by CVE and flag scores at or above the threshold. Lower scores are kept."""
    return project(
        daily_scores(dated),
        "CVE_ID",
        "EPSS",
        EPSS_Percentile=format_percent("percentile"),
        EPSS_Above_Threshold=above("EPSS", threshold),
        data_date="score_date",
    )


def summarise_file_selection(
    lines: DataFrame, run_dates: Sequence[date], threshold: float = EPSS_THRESHOLD
) -> DataFrame:
    """Return the file selected for each run date, with its CVE counts in total and at or above the threshold."""
    file_dates = list_file_dates(filter_lines_for_runs(lines, run_dates))
    run_dates_by_file = group_days_by_source(
        run_dates, lambda day: resolve_file_date(file_dates, day)
    )
    file_counts = aggregate(
        daily_scores(select_score_lines(lines, run_dates_by_file)),
        "score_date",
        n_cves="count(*)",
        n_above=f"count_if({above('EPSS', threshold)})",
    )
    zero_counts = extend(
        create_days_df(lines.sparkSession, run_dates, "run_date"),
        n_cves="0L",
        n_above="0L",
    )
    run_counts = union_by_name(
        [
            explode_target_days(
                file_counts, "score_date", run_dates_by_file, "run_date"
            ),
            zero_counts,
        ]
    )
    return aggregate(
        run_counts,
        "run_date",
        choice="""CASE
            WHEN max(score_date) = run_date THEN 'current'
            WHEN max(score_date) < run_date THEN 'fallback'
            ELSE 'missing'
        END""",
        data_date="max(score_date)",
        n_cves="max(n_cves)",
        n_above="max(n_above)",
    )


def summarise_files(lines: DataFrame, threshold: float = EPSS_THRESHOLD) -> DataFrame:
    """Return line counts and the mean score for each file date, without deduplicating."""
    file_stats = aggregate(
        extend(lines, score=_SCORE),
        "file_name",
        n_lines="count(*)",
        n_cves="count(DISTINCT nullif(cve, ''))",
        n_scored="count(score)",
        n_above=f"count_if({above('score', threshold)})",
        mean_epss="avg(score)",
    )
    return file_stats.selectExpr(
        f"{FILE_DATE} AS score_date", "* EXCEPT (file_name)"
    ).filter("score_date IS NOT NULL")


def find_threshold_streaks(
    lines: DataFrame, threshold: float = EPSS_THRESHOLD
) -> DataFrame:
    """Find streaks of consecutive files in which a CVE is at or above the threshold. Days without a file are ignored.

    Uses gaps and islands: the file index minus the CVE's row number is constant within a streak, so it identifies it.
    """
    file_dates = list_file_dates(lines)
    file_index = lookup(
        "score_date", {day: position for position, day in enumerate(file_dates)}
    )
    high_scores = daily_scores(select_score_lines(lines, file_dates)).filter(
        above("EPSS", threshold)
    )
    streaks = aggregate(
        extend(
            high_scores,
            spell=f"{file_index} - row_number() OVER (PARTITION BY CVE_ID ORDER BY score_date)",
        ),
        "CVE_ID",
        "spell",
        first_date="min(score_date)",
        last_date="max(score_date)",
        n_files="int(count(*))",
        peak_epss="max(EPSS)",
        ongoing=f"max(score_date) = {literal(max(file_dates, default=None))}",
    )
    return streaks.drop("spell")


def find_top_movers(
    lines: DataFrame, top_n: int = 20, threshold: float = EPSS_THRESHOLD
) -> DataFrame:
    """Return each file's largest score increases over the previous file, and whether they crossed the threshold."""
    file_dates = list_file_dates(lines)
    score_pairs = compare_with_previous(
        select_score_lines(lines, file_dates),
        file_dates,
        day="score_date",
        key="CVE_ID",
        value="EPSS",
        order="line_id",
    )
    increases = extend(
        score_pairs.filter("new > old"), rise="round(new - old, 5)"
    ).filter("rise > 0")
    return project(
        top_per_key(increases, ["score_date"], "rise DESC, CVE_ID", top_n),
        "score_date",
        "place",
        "CVE_ID",
        old_epss="old",
        new_epss="new",
        rise="rise",
        crossed=f"{above('new', threshold)} AND NOT {above('old', threshold)}",
    )


def compute_daily_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    relative_error: float = 0.0001,
) -> DataFrame:
    """Compute approximate quantiles of each day's scores, using sketches that merge across tasks."""
    scores = daily_scores(select_score_lines(lines, list_file_dates(lines))).filter(
        "EPSS IS NOT NULL"
    )
    fractions = literal([percentile / 100 for percentile in percentiles])
    daily_quantiles = aggregate(
        scores,
        "score_date",
        n_scores="count(*)",
        found=f"percentile_approx(EPSS, {fractions}, {round(1 / relative_error)})",
    )
    exploded = daily_quantiles.selectExpr(
        "*", f"posexplode({literal(list(percentiles))}) AS (position, quantile_pct)"
    )
    return project(
        exploded, "score_date", "quantile_pct", "n_scores", epss_value="found[position]"
    )


def compute_alert_states(
    scores: DataFrame, threshold: float = EPSS_THRESHOLD
) -> DataFrame:
    """Aggregate `daily_scores` into one alert state per CVE. A CVE is on alert if ``n_days_above`` is non-zero."""
    is_above = above("EPSS", threshold)
    scored_date = "IF(EPSS IS NULL, NULL, score_date)"
    states = aggregate(
        scores,
        "CVE_ID",
        first_alert_date=f"min(IF({is_above}, score_date, NULL))",
        n_days_above=f"int(count_if({is_above}))",
        latest_date=f"max({scored_date})",
        latest_epss=f"max_by(EPSS, {scored_date})",
    )
    return extend(states, still_above=above("latest_epss", threshold))
