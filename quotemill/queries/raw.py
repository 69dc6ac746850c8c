"""Queries that land, read and clean Raw zone data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns
from quotemill.functions.numbers import is_finite, parse_number
from quotemill.operators import cleaning, feed, inventory
from quotemill.plans import landing
from quotemill.plans.reporting import filter_unread_objects, warn_if_any_rows
from quotemill.plans.staging import quarantine_rejects
from quotemill.queries.snapshot import Snapshot
from quotemill.schemas import API, DATASET, KEY, OHLCV, PREFIXES
from quotemill.sources import quote_files
from quotemill.sources.raw_zone import filter_packed_objects

log = logging.getLogger(__name__)


def land_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Land the download folder's CSV files unchanged and report whether each was new, replaced or empty."""
    snapshot = Snapshot(spark, folder)
    return landing.land_csv_files(
        snapshot.lake("raw_objects"), snapshot.table("inbox_files")
    )


def land_api_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Land each vendor poll response as a JSON payload with its provenance and return one row per payload."""
    snapshot = Snapshot(spark, folder)
    return landing.land_polls(
        snapshot.lake(), snapshot.table("feed_runs"), snapshot.table("feed_bars")
    )


def poll_quote_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Poll the recorded vendor for each run's tickers, land the responses and return each requested ticker's outcome."""
    snapshot = Snapshot(spark, folder)
    return landing.poll_vendor(
        snapshot.lake(), snapshot.table("feed_runs"), snapshot.vendor()
    ).drop("status", "error")


def landing_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Classify downloaded files as landed, missing, changed or empty, and list objects with no matching file."""
    snapshot = Snapshot(spark, folder)
    prefix = PREFIXES[DATASET]
    objects = filter_packed_objects(snapshot.table("raw_objects"), prefix)
    return inventory.compare_folder(snapshot.table("inbox_files"), objects, prefix)


def read_csv_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Read every data row of the well-formed CSV files as strings, mapping columns by each file's header."""
    rows = _extract_readable_rows(
        quote_files.read_csv_files(Snapshot(spark, folder).objects(DATASET))
    )
    return rows.select(
        "object_key",
        "pos",
        "raw_ticker",
        "raw_date",
        *(f"raw_{name}" for name in OHLCV),
    )


def read_api_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return every record of the readable vendor payloads, replacing non-numeric and non-finite OHLCV values with null."""
    rows = _extract_readable_rows(
        quote_files.read_json_payloads(Snapshot(spark, folder).objects(API))
    )
    typed_rows = with_sql_columns(
        rows, **{name: parse_number(f"raw_{name}") for name in OHLCV}
    )
    finite_exprs = (f"IF({is_finite(name)}, {name}, NULL) AS {name}" for name in OHLCV)
    return typed_rows.selectExpr(
        "object_key", "pos", "raw_ticker", "raw_date", *finite_exprs
    )


def raw_object_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the Staging load reads each source object, or why it is skipped."""
    row_count_expr = "CAST(size(records) AS BIGINT) AS row_count"
    return _parse_raw_objects(spark, folder).selectExpr(
        "object_key", "source", "size_bytes", row_count_expr, "status"
    )


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each CSV file's missing required columns and its number of extra columns."""
    return quote_files.check_csv_headers(Snapshot(spark, folder).objects(DATASET))


def payload_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Report when and how each vendor payload was fetched, and whether it is complete."""
    return quote_files.extract_provenance(Snapshot(spark, folder).objects(API))


def feed_ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often the vendor returns data for each polled ticker."""
    snapshot = Snapshot(spark, folder)
    return feed.ticker_coverage(
        snapshot.table("feed_runs"), snapshot.table("feed_bars")
    )


def clean_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate Raw to the first valid quote per key, with typed values and the originating object and line."""
    return cleaning.first_valid(_validate_raw_rows(spark, folder)).select(
        *KEY, *OHLCV, "object_key", "pos"
    )


def quarantine_raw_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected raw quotes to the quarantine table and return each with the first validation rule it fails."""
    quarantined = quarantine_rejects(Snapshot(spark, folder).lake("raw_objects"))
    return quarantined.select("object_key", "pos", "source", "reason")


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw quotes dropped by each cleaning rule, per source."""
    return cleaning.audit(_validate_raw_rows(spark, folder), list(PREFIXES))


def _parse_raw_objects(spark: SparkSession, folder: str) -> DataFrame:
    return quote_files.read_sources(
        {source: Snapshot(spark, folder).objects(source) for source in PREFIXES}
    )


def _validate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.check(
        quote_files.explode_records(_parse_raw_objects(spark, folder))
    )


def _extract_readable_rows(parsed_objects: DataFrame) -> DataFrame:
    warn_if_any_rows(
        log,
        "Skipped objects",
        filter_unread_objects(
            materialize(parsed_objects.select("object_key", "status"))
        ),
        "object_key",
        "status",
    )
    return quote_files.explode_records(parsed_objects)
