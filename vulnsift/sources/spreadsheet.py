"""Spreadsheet-compatible CSV export."""

from pyspark.sql import DataFrame, DataFrameWriter

from vulnsift.functions.sql import literal, is_in

# Escape leading characters that trigger formula evaluation, plus the apostrophe that marks a cell as plain text.
_ESCAPE_PREFIX = "'"
_PREFIXES_TO_ESCAPE = ("=", "+", "-", "@", "\t", "\r", _ESCAPE_PREFIX)

# Without a leading BOM, spreadsheets decode UTF-8 files using a legacy code page.
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _escape_formula(column: str) -> str:
    needs_escape = is_in(f"left(`{column}`, 1)", _PREFIXES_TO_ESCAPE)
    return f"IF({needs_escape}, concat({literal(_ESCAPE_PREFIX)}, `{column}`), `{column}`) AS `{column}`"


def as_spreadsheet_csv(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for RFC 4180 CSV files with a header row, each within the row limit of a single sheet.

    Descriptions are untrusted input, so formula-like text is prefixed with an apostrophe to prevent CSV injection.
    Stripping one leading apostrophe restores any value. Nulls are written as empty fields, empty strings as ``""``.
    """
    select_exprs = [
        _escape_formula(name) if dtype == "string" else f"`{name}`"
        for name, dtype in rows.dtypes
    ]
    first_column = rows.columns[0]
    return (
        rows.selectExpr(*select_exprs)
        .withColumnRenamed(first_column, _BYTE_ORDER_MARK + first_column)
        .write.format("csv")
        .options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=1_000_000,
        )
    )
