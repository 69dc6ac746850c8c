"""Parse the Raw zone's CSV files and JSON payloads into raw quote rows.

Each object is parsed within a single row, so rejecting a whole file for one malformed line needs no shuffle. Both
readers replace each object's `body` with:

* `source` and `status`: `read`, `malformed`, `archive` or `no_rows`;
* `columns`: the field names that the object uses;
* `records`: its quotes, each a struct of the seven raw string values; empty unless the status is `read`.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions import csv_text
from quotemill.functions.columns import (
    with_sql_columns,
    with_column_no_pushdown,
    struct,
)
from quotemill.functions.json_text import (
    quote_high_precision_numbers,
    is_json_object,
    nan_as_null,
    parse_object_array,
    parse_json,
)
from quotemill.functions.numbers import is_whole, parse_number, truncate_to_bigint
from quotemill.functions.times import parse_offset_time
from quotemill.schemas import API, DATASET, OHLCV, RAW_COLUMNS, columns_ddl

# Tokens treated as null in any column of a CSV file.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Values are read as strings so that an invalid one doesn't affect the others; the cleaning step casts them.
RECORD_TYPE = f"STRUCT<{columns_ddl(tuple(RAW_COLUMNS), 'STRING')}>"
PAYLOAD_SCHEMA_TEMPLATE = "records ARRAY<{element}>"
ENVELOPE_SCHEMA = """
    ingested_at STRING, params STRUCT<tickers ARRAY<STRING>, period STRING, interval STRING>,
    record_count STRING, records ARRAY<STRING>, quotes ARRAY<STRING>"""

_REQUIRED_COLUMNS_EXPR = f"array{tuple(RAW_COLUMNS)}"


def read_csv_files(objects: DataFrame) -> DataFrame:
    """Parse each CSV file using its own header. An unclosed quote or a line with extra fields makes it malformed."""
    lines_expr = (
        f"transform({csv_text.split_lines('body')}, line -> {csv_text.fields('line')})"
    )
    files = with_sql_columns(
        with_column_no_pushdown(objects, "lines", lines_expr),
        columns="get(lines, 0)",
        places=f"transform({_REQUIRED_COLUMNS_EXPR}, name -> CAST(array_position(get(lines, 0), name) AS INT) - 1)",
        status="""CASE
            WHEN exists(lines, line -> line IS NULL OR size(line) > size(lines[0])) THEN 'malformed'
            WHEN size(lines) > 1 THEN 'read' ELSE 'no_rows' END""",
    )
    value_exprs = {
        column: f"get(line, places[{index}])"
        for index, column in enumerate(RAW_COLUMNS.values())
    }
    record_expr = struct(
        *(
            f"IF({value} IN {NULL_TOKENS}, NULL, {value}) AS {column}"
            for column, value in value_exprs.items()
        )
    )
    records_expr = f"transform(slice(lines, 2, IF(status = 'read', size(lines), 0)), line -> {record_expr})"
    return with_sql_columns(files, source=f"'{DATASET}'", records=records_expr).drop(
        "body", "lines", "places"
    )


def read_json_payloads(objects: DataFrame) -> DataFrame:
    """Parse each payload's `records`. Malformed documents and archives of posted batches yield no records."""
    envelope_expr = parse_json("document", ENVELOPE_SCHEMA, non_finite=True)
    parsed_expr = parse_object_array(
        "document", PAYLOAD_SCHEMA_TEMPLATE, "records", RECORD_TYPE, non_finite=True
    )
    # A document without records costs three parses, so skip those that can't contain the key, literally or escaped.
    records_expr = rf"coalesce(IF(contains(document, 'records') OR contains(document, r'\u'), {parsed_expr}, NULL), array())"
    field_names_expr = f"transform({envelope_expr}.records, record -> coalesce(json_object_keys(record), array()))"
    record_expr = struct(
        *(f"record.{name} AS {column}" for name, column in RAW_COLUMNS.items())
    )
    return with_sql_columns(
        with_column_no_pushdown(
            _with_json_document(objects),
            "records",
            f"transform({records_expr}, record -> {record_expr})",
        ),
        source=f"'{API}'",
        columns=f"array_distinct(flatten({field_names_expr}))",
        status=f"""CASE
            WHEN size(records) > 0 THEN 'read'
            WHEN document IS NULL THEN 'malformed'
            WHEN {envelope_expr}.quotes IS NOT NULL THEN 'archive'
            ELSE 'no_rows' END""",
    ).drop("body", "document")


def read_sources(objects_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Parse the objects of each source with that source's reader."""
    readers = {DATASET: read_csv_files, API: read_json_payloads}
    return reduce(
        DataFrame.unionByName,
        (readers[source](objects) for source, objects in objects_by_source.items()),
    )


def explode_records(parsed_df: DataFrame, with_skipped: bool = False) -> DataFrame:
    """Return one row per record, with its 1-based position `pos`.

    `with_skipped` adds a row with a null `pos` for each skipped object.
    """
    object_columns = ("object_key", "modified_at", "source", "status")
    # With a plain posexplode, Catalyst adds a filter for empty arrays that evaluates the records two more times.
    exploded_df = parsed_df.selectExpr(
        *object_columns, "posexplode_outer(records) AS (place, record)"
    )
    records_df = exploded_df.selectExpr(
        *object_columns, "place + 1L AS pos", "record.*"
    )
    return records_df if with_skipped else records_df.filter("pos IS NOT NULL")


def check_csv_headers(objects: DataFrame) -> DataFrame:
    """Compare the header of each CSV file with the seven required columns."""
    headers_df = with_column_no_pushdown(
        objects, "header", f"get({csv_text.split_lines('body')}, 0)"
    )
    return with_column_no_pushdown(
        headers_df, "names", f"coalesce({csv_text.fields('header')}, array())"
    ).selectExpr(
        "object_key",
        "size(names) AS column_count",
        f"array_join(array_except({_REQUIRED_COLUMNS_EXPR}, names), ',') AS missing_columns",
        f"size(filter(names, name -> NOT array_contains({_REQUIRED_COLUMNS_EXPR}, name))) AS extra_count",
        f"names = {_REQUIRED_COLUMNS_EXPR} AS is_standard",
    )


def extract_provenance(objects: DataFrame) -> DataFrame:
    """Extract each vendor payload's fetch time and parameters, and compare its declared and actual record counts."""
    payloads = with_column_no_pushdown(
        _with_json_document(objects),
        "payload",
        parse_json("document", ENVELOPE_SCHEMA, non_finite=True),
    )
    count_exprs = ("payload.record_count", parse_number("payload.record_count"))
    provenance_df = payloads.filter("payload.records IS NOT NULL").selectExpr(
        "object_key",
        f"{parse_offset_time('payload.ingested_at')} AS ingested_at",
        "payload.params.period AS lookback",
        "payload.params.interval AS bar_size",
        "array_size(payload.params.tickers) AS requested_tickers",
        f"IF({is_whole(*count_exprs)}, {truncate_to_bigint(*count_exprs)}, NULL) AS declared_count",
        "CAST(size(payload.records) AS BIGINT) AS actual_count",
    )
    return with_sql_columns(
        provenance_df, is_complete="declared_count <=> actual_count"
    )


def _with_json_document(objects: DataFrame) -> DataFrame:
    """Add `document`: the body with unquoted NaN replaced by null, or null if it isn't a complete JSON object."""
    document_expr = f"IF({is_json_object('body', non_finite=True)}, {quote_high_precision_numbers(nan_as_null('body'), OHLCV)}, NULL)"
    return with_column_no_pushdown(objects, "document", document_expr)
