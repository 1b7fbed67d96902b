"""Readers for the six feeds in which any mention of a CVE counts as a signal.

Ids are extracted without normalization. Each reader adds a ``cve_ids`` column to the raw rows. Three feeds arrive
wrapped in base64 envelopes or zip archives; their rows also get a ``problem`` column, which is null for valid rows.
The readers do not shuffle, so they also work on streaming DataFrames.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from vulnsift.frames import (
    allow_duplicate_json_keys,
    aggregate,
    extend,
    first_per_key,
    project,
    union_by_name,
)
from vulnsift.functions import paths, unwrapping
from vulnsift.functions.decoding import json_string, transform_json
from vulnsift.functions.nested import explode_once
from vulnsift.functions.sql import let, literal, matches, inline_structs
from vulnsift.tasks import archives

# CVE id patterns for each feed, and fixed strings found in the notes and archives.
EXPLOIT_INDEX_ID = "CVE-[0-9]{4}-[0-9]{4,7}"
ANALYSIS_PATH_ID = "CVE-[0-9]{4}-[0-9]*"
NOTE_ID = "CVE-[0-9]{4}-[0-9]+"
NOTE_LIST_START = r"(?i)#### Github\s*-"
NOTE_WITHOUT_REPOSITORIES = "No PoCs found on GitHub currently."
ARCHIVE_MEMBER = "vulncheck_known_exploited_vulnerabilities.json"

# Ids are parsed as VARIANT where a number or an array could otherwise be coerced to a string id.
_MODULES_SCHEMA = "MAP<STRING, STRUCT<references: ARRAY<STRING>>>"
_CHECK_SCHEMA = "STRUCT<ID: VARIANT, file_path: VARIANT>"
_EXPLOITED_LIST_SCHEMA = "ARRAY<STRUCT<cve: ARRAY<VARIANT>>>"


def _extract_first_match(text: str, pattern: str) -> str:
    return f"regexp_extract({text}, {literal(pattern)}, 0)"


def _to_id_array(cve_id: str) -> str:
    """Build SQL that wraps the id in an array, which is empty if the id is null or empty."""
    return f"array_remove(array(coalesce({cve_id}, '')), '')"


def read_exploit_codes(rows: DataFrame) -> DataFrame:
    """Extract the first CVE id from the ``codes`` of each ExploitDB row."""
    return extend(
        rows, cve_ids=_to_id_array(_extract_first_match("codes", EXPLOIT_INDEX_ID))
    )


def read_analysis_paths(nodes: DataFrame) -> DataFrame:
    """Extract the first CVE id from each file or directory path in the Project Zero analysis repository."""
    return extend(
        nodes, cve_ids=_to_id_array(_extract_first_match("tree_path", ANALYSIS_PATH_ID))
    )


def read_notes(notes: DataFrame) -> DataFrame:
    """Extract the CVE id from each note's file name, if it matches the first id in the note's repository list."""
    repositories = f"get(split(content, {literal(NOTE_LIST_START)}, 2), 1)"
    file_cve_id = _extract_first_match("file_path", rf"(?<=/){NOTE_ID}(?=\.md\z)")
    is_mention = f"""{paths.is_note_file("file_path")}
        AND NOT contains(content, {literal(NOTE_WITHOUT_REPOSITORIES)})
        AND {_extract_first_match(repositories, NOTE_ID)} = {file_cve_id}"""
    return extend(notes, cve_ids=_to_id_array(f"IF({is_mention}, {file_cve_id}, NULL)"))


def _with_outcome(rows: DataFrame, result_expr: str) -> DataFrame:
    return allow_duplicate_json_keys(rows).selectExpr(
        "*", inline_structs([result_expr])
    )


def _non_empty_strings(variants: str) -> str:
    return (
        f"filter(transform({variants}, item -> {json_string('item')}), id -> id != '')"
    )


def read_modules(envelopes: DataFrame, by_module: bool = False) -> DataFrame:
    """Extract all CVE references from each module metadata envelope, as one array per module if ``by_module``."""
    ids = "filter(listed, item -> startswith(item, 'CVE-'))"
    id_arrays = (
        f"transform(array_compact(map_values(value).references), listed -> {ids})"
    )
    parse_expr = unwrapping.from_document(
        _MODULES_SCHEMA, id_arrays if by_module else f"flatten({id_arrays})"
    )
    return _with_outcome(envelopes, unwrapping.from_base64("content", parse_expr))


def extract_module_records(envelopes: DataFrame) -> DataFrame:
    """Return ``(record_name, CVE_ID)`` for each module's CVE references, named by the module's key in the envelope."""
    result_expr = unwrapping.from_base64(
        "content", unwrapping.from_document(_MODULES_SCHEMA, "map_entries(value)")
    )
    entries = project(
        _with_outcome(envelopes, result_expr), module=explode_once("cve_ids")
    )
    references = project(
        entries, record_name="module.key", CVE_ID="explode(module.value.references)"
    )
    return references.filter("startswith(CVE_ID, 'CVE-')")


def _decode_checks(envelopes: DataFrame, extract_expr: str) -> DataFrame:
    """Parse lines into ``checks`` for ``extract_expr``. Malformed lines are null; blank lines have null fields."""
    is_not_blank = matches("line", r"\S")
    lines = rf"transform(split(text, '\n'), line -> IF({is_not_blank}, line, '{{}}'))"
    parsed = f"transform({lines}, line -> {transform_json('line', _CHECK_SCHEMA)})"
    malformed_lines = (
        "array_compact(transform(checks, (item, n) -> IF(item IS NULL, n + 1, NULL)))"
    )
    result_expr = unwrapping.parsed_result(
        extract_expr, "forall(checks, item -> item IS NOT NULL)", malformed_lines
    )
    return _with_outcome(
        envelopes, unwrapping.from_base64("content", let("checks", parsed, result_expr))
    )


def read_checks(envelopes: DataFrame) -> DataFrame:
    """Extract ids from JSON Lines envelopes of scanner checks. A malformed line does not affect the others."""
    return _decode_checks(envelopes, _non_empty_strings("checks.ID"))


def extract_check_records(envelopes: DataFrame) -> DataFrame:
    """Return ``(record_name, CVE_ID)`` for each scanner check, named by its file path, or '' if it has none."""
    lines = project(_decode_checks(envelopes, "checks"), item=explode_once("cve_ids"))
    name = f"coalesce({json_string('item.file_path')}, '')"
    return project(lines, record_name=name, CVE_ID=json_string("item.ID")).filter(
        "CVE_ID != ''"
    )


def read_archives(files: DataFrame, keep_content: bool = False) -> DataFrame:
    """Extract all ids from each zipped list of known-exploited CVEs. Python only unzips; parsing runs in the JVM.

    The archive's ``content`` is null in the result unless ``keep_content`` is set.
    """
    members = files.select("file_path", "content").mapInArrow(
        partial(archives.extract_member, ARCHIVE_MEMBER, keep_content=keep_content),
        archives.MEMBER_COLUMNS,
    )
    parse_expr = unwrapping.from_document(
        _EXPLOITED_LIST_SCHEMA, _non_empty_strings("flatten(array_compact(value.cve))")
    )
    result_expr = f"IF(payload IS NULL, {unwrapping.error_result('zip_problem')}, {unwrapping.from_utf8('payload', parse_expr)})"
    return _with_outcome(members, result_expr)


@dataclass(frozen=True)
class MentionFeed:
    """The definition of one of the six mention feeds.

    Attributes:
        name: The feed name used in reports and errors.
        table: The raw source table.
        signal: The flag column that the feed sets.
        download: For a wrapped feed, the column that identifies a download.
        repeats_by: The deduplication key for raw rows, if the feed can contain duplicates.
        read_keeping_content: A reader that preserves the raw ``content``, for a feed whose ``read`` discards it.
    """

    name: str
    table: str
    signal: str
    read: Callable[[DataFrame], DataFrame]
    download: str | None = None
    repeats_by: str | None = None
    read_keeping_content: Callable[[DataFrame], DataFrame] | None = None

    def findings(self, raw_df: DataFrame) -> DataFrame:
        """Return ``feed`` and ``cve_ids`` for each raw row, plus ``download`` and error details for wrapped feeds."""
        diagnostic_cols = (
            dict(download=self.download, problem="problem", broken_lines="broken_lines")
            if self.download
            else {}
        )
        return project(
            self.read(raw_df),
            feed=literal(self.name),
            **diagnostic_cols,
            cve_ids="cve_ids",
        )

    def records(self, raw_df: DataFrame, name_col: str) -> DataFrame:
        """Return ``(record_name, CVE_ID)`` per mention, for a feed with one record per raw row."""
        return project(
            self.read(raw_df),
            record_name=f"string({name_col})",
            CVE_ID=explode_once("cve_ids"),
        )

    def without_repeats(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate by ``repeats_by``, if set. Only counts need this; duplicates do not affect flags."""
        return (
            first_per_key(raw_df, [self.repeats_by], self.repeats_by)
            if self.repeats_by
            else raw_df
        )

    def count(self, mentions: DataFrame) -> DataFrame:
        """Return one row per id, with the signal set to 1 and the mention count in ``n_mentions``."""
        return aggregate(
            mentions, "CVE_ID", **{self.signal: "1"}, n_mentions="count(*)"
        )


def extract_mentions(findings: Iterable[DataFrame]) -> DataFrame:
    """Union `MentionFeed.findings` outputs and explode them into one ``(feed, CVE_ID)`` row per mention."""
    return project(union_by_name(findings), "feed", CVE_ID=explode_once("cve_ids"))


EXPLOITDB = MentionFeed(
    "exploitdb", "exploitdb_rows", "ExploitDB", read_exploit_codes, repeats_by="codes"
)
METASPLOIT = MentionFeed(
    "metasploit", "metasploit_blobs", "Metasploit_Module", read_modules, "sha", "sha"
)
GITHUB_POC = MentionFeed("github_poc", "github_notes", "POC_In_Github", read_notes)
PROJECT_ZERO = MentionFeed(
    "project_zero", "project_zero_tree", "Google_Project_Zero", read_analysis_paths
)
NUCLEI = MentionFeed("nuclei", "nuclei_blobs", "Nuclei", read_checks, "sha", "sha")
VULNCHECK = MentionFeed(
    "vulncheck",
    "vulncheck_archives",
    "Vulncheck_KEV",
    read_archives,
    "file_path",
    read_keeping_content=partial(read_archives, keep_content=True),
)

MENTION_FEEDS = (EXPLOITDB, METASPLOIT, GITHUB_POC, PROJECT_ZERO, NUCLEI, VULNCHECK)
WRAPPED_FEEDS = tuple(feed for feed in MENTION_FEEDS if feed.download)
