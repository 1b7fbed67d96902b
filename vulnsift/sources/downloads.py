"""Read raw feed downloads in their publishers' formats and convert them to the landed table schemas.

Download folder layout:

    nvd/run_date=<date>/fetch_id=<n>/*.json     API pages
    mitre/<year>/**/*.json                      one CVE record per file
    kev/**/*.json                               one catalogue per version
    epss/**/epss_scores-<date>.csv.gz           one or more files per day
    exploitdb/*.csv                             the exploit index
    metasploit/**/*.json, nuclei/**/*.json      envelopes with base64 content
    github/**/<year>/<id>.md                    notes
    project_zero/**/*.json                      tree listings
    vulncheck/**/*.zip                          archives

Where deduplication depends on order, records are ordered by file path and then by position within the file.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vulnsift.days import dates_between, distinct_days, create_days_df
from vulnsift.errors import EmptyFeedError
from vulnsift.frames import extend, parse_json_files, project
from vulnsift.functions import paths
from vulnsift.functions.cvss.keys import split_cvss_keys
from vulnsift.functions.sql import literal, is_in, struct
from vulnsift.schemas import NVD_METRIC_LISTS
from vulnsift.session import checkpoint, checkpoint_and_count, run_concurrently
from vulnsift.sources.file_tree import estimate_max_read_tasks, read_file_tree
from vulnsift.sources.long_documents import propagate_file_status, read_document_parts
from vulnsift.sources.storage import Folder
from vulnsift.tasks import archives

_NVD_METRICS = (
    "ARRAY<STRUCT<source: STRING, type: STRING, cvssData: MAP<STRING, STRING>>>"
)
NVD_PAGE_SCHEMA = f"""STRUCT<
    startIndex: BIGINT,
    totalResults: BIGINT,
    vulnerabilities: ARRAY<STRUCT<cve: STRUCT<
        id: STRING, sourceIdentifier: STRING, published: STRING, lastModified: STRING, vulnStatus: STRING,
        descriptions: ARRAY<STRUCT<lang: STRING, value: STRING>>,
        metrics: STRUCT<{", ".join(f"{name}: {_NVD_METRICS}" for name in NVD_METRIC_LISTS)}>,
        references: ARRAY<STRUCT<url: STRING, tags: ARRAY<STRING>>>,
        weaknesses: ARRAY<STRUCT<description: ARRAY<STRUCT<value: STRING>>>>,
        configurations: STRING
    >>>
>"""
KEV_CATALOGUE_SCHEMA = """STRUCT<
    catalogVersion: STRING,
    vulnerabilities: ARRAY<STRUCT<
        cveID: STRING, vendorProject: STRING, product: STRING, dateAdded: STRING, dueDate: STRING,
        knownRansomwareCampaignUse: STRING
    >>
>"""
ENVELOPE_SCHEMA = "STRUCT<sha: STRING, size: BIGINT, content: STRING>"
TREE_LISTING_SCHEMA = (
    "STRUCT<tree: ARRAY<STRUCT<path: STRING, type: STRING, sha: STRING, size: BIGINT>>>"
)
EPSS_CSV_SCHEMA = "cve STRING, epss DOUBLE, percentile DOUBLE"
EXPLOIT_INDEX_COLUMNS = {
    "exploit_id": "BIGINT",
    "date_published": "STRING",
    "platform": "STRING",
    "codes": "STRING",
}

_MAX_PARTITIONS = 2**31 - 1
_EPSS_FILE_GLOB = "epss_scores-*.csv.gz"
_QUOTED_CSV_OPTIONS = dict(
    header=True, multiLine=True, escape='"', recursiveFileLookup=True
)


def list_documents(
    spark: SparkSession, folder: str, partitioned: bool = False
) -> DataFrame:
    """Load the JSON files under a folder as binary. If ``partitioned``, ``name=value`` folders become columns."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.json", recursiveFileLookup=not partitioned
    )
    return reader.load(folder)


def _get_input_size_bytes(files: DataFrame) -> int:
    """Return the total file size before filtering, using the statistics from Spark's file listing."""
    return int(files._jdf.queryExecution().analyzed().stats().sizeInBytes())


def parse_documents[Stored](
    files: DataFrame,
    schema: str,
    materialize: Callable[[DataFrame], Stored] = checkpoint,
) -> Stored:
    """Parse each file as one JSON document, adding ``file_status`` and ``value`` (null for a corrupt file).

    The result is materialized so each file is read and parsed once, however many jobs use it. By default, Spark would
    launch a task for every 32 files, however small, in each of those jobs.

    Args:
        materialize: Materializes the result. Override it to collect counts in the same pass.
    """
    n_partitions = min(
        estimate_max_read_tasks(files.sparkSession, _get_input_size_bytes(files)),
        _MAX_PARTITIONS,
    )
    return materialize(
        parse_json_files(files.coalesce(n_partitions), schema).drop("content")
    )


def parse_kev_catalogues(spark: SparkSession, folder: str) -> DataFrame:
    """Parse KEV catalogues of any size, as `parse_documents` does for other feeds.

    A large catalogue is split into several rows, each with its own ``first_position``.
    """
    parsed = parse_json_files(
        read_document_parts(spark, folder, "vulnerabilities"), KEV_CATALOGUE_SCHEMA
    )
    parts = propagate_file_status(
        parsed.select("file_path", "first_position", "file_status", "value.*"),
        "catalogVersion",
    )
    return project(
        parts,
        "first_position",
        "file_status",
        path=f"concat({literal(Folder(spark, folder) / '')}, file_path)",
        value="IF(file_status = 'valid', struct(catalogVersion, vulnerabilities), NULL)",
    )


def _is_corrupt(required_field: str) -> str:
    return f"value.{required_field} IS NULL"


def find_corrupt_documents(
    documents: DataFrame, feed: str, required_field: str
) -> DataFrame:
    """Return ``(feed, download, problem)`` for parsed documents that are invalid JSON or lack the required field.

    A missing field usually means an API error response was saved instead of the data.
    """
    problem = f"IF(file_status = 'valid', 'no_{required_field}', file_status)"
    return project(
        documents.filter(_is_corrupt(required_field)),
        feed=literal(feed),
        download="path",
        problem=problem,
    )


def _explode_items(
    documents: DataFrame, items: str, aliases: str, **header: str
) -> DataFrame:
    """Explode ``items`` into rows. The header is projected first to avoid copying the whole document into each row."""
    return project(documents, **header, items=items).selectExpr(
        *header, f"posexplode(items) AS ({aliases})"
    )


def nvd_page_entries(pages: DataFrame) -> DataFrame:
    """Flatten valid `NVD_PAGE_SCHEMA` documents to one row per entry.

    ``page_position`` is the entry's position in its page, and ``seq`` is its position in the fetch.
    ``entry_id`` orders a run's entries by fetch and then by ``seq``; fetch IDs must be below 2**31.
    """
    entries = _explode_items(
        pages,
        "value.vulnerabilities.cve",
        "page_position, cve",
        run_date="run_date",
        fetch_id="bigint(fetch_id)",
        start_index="coalesce(value.startIndex, 0)",
        total_results="value.totalResults",
    )
    typed_metric = struct(
        source="item.source",
        type="item.type",
        cvssData=struct(**split_cvss_keys("item.cvssData")),
    )
    return project(
        entries,
        "* EXCEPT (cve)",
        seq="start_index + page_position",
        entry_id=f"fetch_id * {2**32} + start_index + page_position",
        cve_id="cve.id",
        source_identifier="cve.sourceIdentifier",
        published="cve.published",
        last_modified="cve.lastModified",
        vuln_status="cve.vulnStatus",
        descriptions="cve.descriptions",
        metrics=struct(
            **{
                name: f"transform(cve.metrics.{name}, item -> {typed_metric})"
                for name in NVD_METRIC_LISTS
            }
        ),
        refs="cve.references",
        weaknesses="cve.weaknesses",
        configurations="cve.configurations",
    )


def kev_catalogue_entries(catalogues: DataFrame) -> DataFrame:
    """Flatten valid catalogues from `parse_kev_catalogues` to one row per entry, with its ``entry_position``."""
    header = dict(
        path="path",
        first_position="first_position",
        catalog_version="value.catalogVersion",
    )
    entries = _explode_items(
        catalogues, "value.vulnerabilities", "part_position, entry", **header
    )
    return project(
        extend(entries, entry_position="first_position + part_position"),
        "catalog_version",
        "entry_position",
        kev_entry_id="struct(path, entry_position)",
        cve_id="entry.cveID",
        vendor_project="entry.vendorProject",
        product="entry.product",
        date_added="entry.dateAdded",
        due_date="entry.dueDate",
        known_ransomware_campaign_use="entry.knownRansomwareCampaignUse",
    )


def envelope_contents(envelopes: DataFrame) -> DataFrame:
    """Return one row per valid `ENVELOPE_SCHEMA` document. A missing ``sha`` defaults to the file path."""
    valid_envelopes = envelopes.filter("file_status = 'valid'")
    return project(
        valid_envelopes,
        sha="coalesce(value.sha, path)",
        byte_size="value.size",
        content="value.content",
    )


def tree_listing_nodes(listings: DataFrame) -> DataFrame:
    """Flatten valid `TREE_LISTING_SCHEMA` documents to one row per tree node."""
    return listings.selectExpr(
        "inline(value.tree) AS (tree_path, node_type, sha, byte_size)"
    )


def _epss_file_filter(days: Iterable[date]) -> str:
    return is_in("_metadata.file_name", map(paths.epss_file_name, days))


def read_epss_files(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the data rows of the daily EPSS score files, optionally filtered to ``days``."""
    reader = spark.read.schema(EPSS_CSV_SCHEMA).options(
        comment="#", pathGlobFilter=_EPSS_FILE_GLOB, **_QUOTED_CSV_OPTIONS
    )
    scores = reader.csv(folder)
    if days is not None:
        scores = scores.filter(_epss_file_filter(days))
    # Gzip is not splittable, so one task reads each file and the IDs give the same line order across retries.
    line_id = struct(path="_metadata.file_path", line="monotonically_increasing_id()")
    return extend(scores, file_name="_metadata.file_name", line_id=line_id)


def find_corrupt_epss_files(
    spark: SparkSession, folder: str, days: Iterable[date]
) -> DataFrame:
    """Return ``(feed, download, problem)`` for the given days' EPSS files that are truncated or not valid gzip."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=_EPSS_FILE_GLOB, recursiveFileLookup=True)
        .load(folder)
    )
    selected_files = files.filter(_epss_file_filter(days)).select("path", "content")
    corrupt_files = selected_files.mapInArrow(
        archives.damaged_gzip_paths, "path STRING"
    )
    return project(corrupt_files, feed="'epss'", download="path", problem="'bad_gzip'")


def read_exploit_index(
    spark: SparkSession, folder: str, columns: Mapping[str, str] = EXPLOIT_INDEX_COLUMNS
) -> DataFrame:
    """Read the given columns from the quoted exploit index CSV and cast them to the given types.

    Mismatched headers between files fail the read instead of silently misaligning columns.
    """
    try:
        exploits = spark.read.options(
            pathGlobFilter="*.csv", enforceSchema=False, **_QUOTED_CSV_OPTIONS
        ).csv(folder)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise EmptyFeedError("exploitdb") from error
        raise
    return project(
        exploits,
        **{
            name: f"try_cast(nullif({name}, '') AS {dtype})"
            for name, dtype in columns.items()
        },
    )


def read_record_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the CVE record files as bytes. They are stored in block folders nested under year folders."""
    return read_file_tree(
        spark, root, paths.is_record_file("file_path"), spread_levels=2
    )


def read_note_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the Markdown notes as text. Invalid UTF-8 bytes become replacement characters."""
    notes = read_file_tree(spark, root, paths.is_note_file("file_path"))
    return project(
        notes, "file_path", content="make_valid_utf8(CAST(content AS STRING))"
    )


def read_archive_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the zip archives as bytes."""
    return read_file_tree(spark, root, paths.is_archive_file("file_path"))


class _DocumentFeed(NamedTuple):
    name: str
    schema: str
    main_field: str
    to_rows: Callable[[DataFrame], DataFrame]

    def parse(self, files: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Parse and checkpoint the documents, counting the corrupt ones as ``n_damaged``."""
        materialize = partial(
            checkpoint_and_count, n_damaged=_is_corrupt(self.main_field)
        )
        return parse_documents(files, self.schema, materialize)


_DOCUMENT_FEEDS = {
    "nvd_entries": _DocumentFeed(
        "nvd", NVD_PAGE_SCHEMA, "vulnerabilities", nvd_page_entries
    ),
    "kev_entries": _DocumentFeed(
        "kev", KEV_CATALOGUE_SCHEMA, "vulnerabilities", kev_catalogue_entries
    ),
    "metasploit_blobs": _DocumentFeed(
        "metasploit", ENVELOPE_SCHEMA, "content", envelope_contents
    ),
    "nuclei_blobs": _DocumentFeed(
        "nuclei", ENVELOPE_SCHEMA, "content", envelope_contents
    ),
    "project_zero_tree": _DocumentFeed(
        "project_zero", TREE_LISTING_SCHEMA, "tree", tree_listing_nodes
    ),
}


class Downloads:
    """`Feeds` implementation backed by a download folder, for runs from ``first_run`` through ``last_run``.

    The documents and EPSS files those runs can use are parsed eagerly and checkpointed to the shared folder.
    Dates and corruption are recorded while loading, so a valid feed does not need another scan for either.
    """

    def __init__(
        self, spark: SparkSession, folder: str, first_run: date, last_run: date
    ):
        self.spark = spark
        self._folder = Folder(spark, folder)
        feeds = [feed for feed in _DOCUMENT_FEEDS.values() if feed.name != "kev"]
        files = {
            feed.name: list_documents(
                spark, self._location(feed.name), feed.name == "nvd"
            )
            for feed in feeds
        }
        if "run_date" not in files["nvd"].columns:
            raise EmptyFeedError("nvd")
        run_dates = distinct_days(files["nvd"], "run_date")
        # A snapshot never uses data from before the month of its latest run.
        start_date = max(
            (day for day in run_dates if day <= first_run), default=first_run
        ).replace(day=1)
        self._nvd_days = [day for day in run_dates if start_date <= day <= last_run]
        files["nvd"] = files["nvd"].filter(
            f"run_date BETWEEN {literal(start_date)} AND {literal(last_run)}"
        )

        (self._damaged_epss_files, self._epss_lines), kev_catalogues, *parsed = (
            run_concurrently(
                spark,
                lambda: self._decode_epss(first_run, last_run),
                lambda: parse_kev_catalogues(spark, self._location("kev")),
                *(partial(feed.parse, files[feed.name]) for feed in feeds),
            )
        )
        self._documents = {
            name: documents for name, (documents, _) in zip(files, parsed)
        } | {"kev": kev_catalogues}
        self._sound = {
            name for name, (_, counts) in zip(files, parsed) if not counts["n_damaged"]
        }

    def _location(self, feed: str) -> str:
        if not self._folder.has(feed):
            raise EmptyFeedError(feed)
        return self._folder / feed

    def _decode_epss(
        self, first_run: date, last_run: date
    ) -> tuple[DataFrame, DataFrame]:
        """Return the corrupt EPSS files and the parsed scores.

        A day with any corrupt file is treated as missing, so the run falls back instead of using partial data.
        The day before the first run is always checked for corruption, but parsed only if that run falls back to it.
        """
        folder = self._location("epss")
        days = dates_between(first_run, last_run)
        day_before = first_run - timedelta(1)
        corrupt_files, corrupt_counts = checkpoint_and_count(
            find_corrupt_epss_files(self.spark, folder, [day_before, *days])
        )
        corrupt_files = (
            corrupt_files if corrupt_counts["n_rows"] else corrupt_files.filter("false")
        )
        corrupt_days = distinct_days(
            corrupt_files, "download", paths.epss_file_date(paths.file_name("download"))
        )
        scores, score_counts = checkpoint_and_count(
            read_epss_files(
                self.spark, folder, [day for day in days if day not in corrupt_days]
            ),
            n_of_first_run=f"file_name = {literal(paths.epss_file_name(first_run))}",
        )
        if not score_counts["n_of_first_run"] and day_before not in corrupt_days:
            scores = scores.unionByName(
                checkpoint(read_epss_files(self.spark, folder, [day_before]))
            )
        return corrupt_files, scores

    def table(self, name: str) -> DataFrame:
        match name:
            case "mitre_files":
                return read_record_tree(self.spark, self._location("mitre"))
            case "github_notes":
                return read_note_tree(self.spark, self._location("github"))
            case "vulncheck_archives":
                return read_archive_tree(self.spark, self._location("vulncheck"))
            case "exploitdb_rows":
                return read_exploit_index(
                    self.spark, self._location("exploitdb"), {"codes": "STRING"}
                )
            case "epss_scores":
                return self._epss_lines
        feed = _DOCUMENT_FEEDS[name]
        return feed.to_rows(self._documents[feed.name])

    def nvd_runs(self) -> DataFrame:
        return create_days_df(self.spark, self._nvd_days, "run_date")

    def unreadable_files(self) -> dict[str, DataFrame]:
        unreadable = {"epss": self._damaged_epss_files}
        for feed in _DOCUMENT_FEEDS.values():
            corrupt_files = find_corrupt_documents(
                self._documents[feed.name], feed.name, feed.main_field
            )
            unreadable[feed.name] = (
                corrupt_files.filter("false")
                if feed.name in self._sound
                else corrupt_files
            )
        return unreadable
