"""Locate and describe decode errors in files, envelopes, lines and archive members."""

from pyspark.sql import DataFrame

from vulnsift.frames import with_columns_no_pushdown, project, union_by_name
from vulnsift.functions import paths
from vulnsift.functions.decoding import decode_base64, file_status, remove_whitespace
from vulnsift.functions.sql import literal
from vulnsift.operators.mentions import METASPLOIT, NUCLEI, VULNCHECK, MentionFeed
from vulnsift.tasks import json_faults


def _select_undecodable(
    feed: MentionFeed,
    raw_df: DataFrame,
    payload: str,
    opening_char: str,
    by_line: bool = False,
) -> DataFrame:
    malformed = feed.without_repeats(
        feed.read(raw_df).filter("problem IN ('bad_utf8', 'bad_json')")
    )
    format_cols = dict(opener=literal(opening_char), by_line=literal(by_line))
    return project(
        malformed,
        feed=literal(feed.name),
        download=feed.download,
        payload=payload,
        **format_cols
    )


def locate_decode_errors(
    record_files: DataFrame, modules: DataFrame, checks: DataFrame, archives: DataFrame
) -> DataFrame:
    """Return the first error in each undecodable payload and each malformed scanner check line, with a ``message``.

    ``line_no`` and ``column_no`` are 1-based, counted in line feeds and code points. Valid payloads are filtered out
    in the JVM, so only the few malformed ones reach Python.
    """
    files = with_columns_no_pushdown(
        record_files.filter(paths.is_json_file("file_path")),
        status=file_status("content"),
    )
    decoded_content = decode_base64(remove_whitespace("content"))
    malformed = [
        project(
            files.filter("status != 'valid'"),
            feed="'mitre'",
            download="file_path",
            payload="content",
        ),
        _select_undecodable(METASPLOIT, modules, decoded_content, "{"),
        _select_undecodable(NUCLEI, checks, decoded_content, "{", by_line=True),
        _select_undecodable(VULNCHECK, archives, "payload", "["),
    ]
    return union_by_name(malformed).mapInArrow(
        json_faults.locate_faults, json_faults.JSON_ERROR_COLUMNS
    )
