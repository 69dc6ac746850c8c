"""Jobs that derive Curated from Staging.

`build_curated` computes every series. The two incremental jobs compute only the documents affected by Staging changes:
`build_curated_incremental` inserts missing documents and leaves existing ones unchanged, while `repair_curated` also
corrects those made stale by late-arriving quotes. Each job commits its last processed Staging version to Curated
together with the documents, so an interruption between the two zones loses no data.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from quotemill.errors import EmptyInputError
from quotemill.folders import materialize, scratch_scope
from quotemill.functions.columns import with_sql_columns
from quotemill.functions.tickers import parse_ticker_option
from quotemill.functions.times import timestamp_literal, utc_now
from quotemill.lake import Lake
from quotemill.model import Model
from quotemill.operators.anomaly_reports import curated_validation
from quotemill.operators.documents import flatten, nest_documents
from quotemill.operators.indicators import STANDARD_WINDOWS, build_documents
from quotemill.operators.joins import prune_to_batch
from quotemill.operators.repair import touched_rows
from quotemill.operators.scoring import score_documents
from quotemill.plans.histories import sync_histories
from quotemill.plans.reporting import format_row
from quotemill.schemas import INDICATORS, KEY, OHLCV, SERIES_KEY
from quotemill.session import run_concurrently
from quotemill.sources.keyed_table import DELETED_COLUMN, InsertResult, Progress

log = logging.getLogger(__name__)

BATCH_ORIGIN = "staging"
EXTENDED_TO, REPAIRED_TO = "extended_to_staging_version", "repaired_to_staging_version"

_DOCUMENT_TO_QUOTE_SIZE_RATIO = 4


@dataclass(frozen=True)
class CuratedBuildStats:
    """Staged row counts for a build, by outcome: insufficient history, undefined indicator, already present or inserted."""

    staged_rows: int
    short_history: int
    undefined: int
    already_present: int
    inserted: int


def build_curated(
    lake: Lake, tickers: str | None = None, model: Model | None = None
) -> CuratedBuildStats:
    """Insert missing documents for all tickers or a comma-separated list, scoring them if a model is given."""
    series_counts = (
        lake.staging.read(tickers=parse_ticker_option(tickers) or None)
        .groupBy(*SERIES_KEY)
        .count()
    )
    totals = series_counts.selectExpr(
        "coalesce(sum(count), 0)",
        f"coalesce(sum(least(count, {STANDARD_WINDOWS.warm_up})), 0)",
    )
    with scratch_scope(lake.spark):
        (staged_count, warm_up_count), result = run_concurrently(
            lake.spark,
            totals.first,
            lambda: insert_missing_curated(lake, tickers, model),
        )
        candidate_count, inserted_count, _ = run_concurrently(
            lake.spark,
            result.offered.count,
            result.inserted.count,
            lambda: validate_curated(lake),
        )
    if not candidate_count:
        if lake.staging.read().isEmpty():
            raise EmptyInputError("Staging has no rows to build from. Load it first.")
        if not parse_ticker_option(tickers):
            raise EmptyInputError("No staged row has enough history for a document.")
        log.warning("None of the listed tickers has enough history for a document.")
    stats = CuratedBuildStats(
        staged_count,
        warm_up_count,
        staged_count - warm_up_count - candidate_count,
        candidate_count - inserted_count,
        inserted_count,
    )
    log.info("Built Curated: %s", stats)
    return stats


def insert_missing_curated(
    lake: Lake, tickers: str | None = None, model: Model | None = None
) -> InsertResult:
    """Run the write step of `build_curated` without validation or reporting."""
    staging_manifest = lake.staging.manifest()
    progress_keys = (
        (EXTENDED_TO, REPAIRED_TO) if lake.curated.is_empty() else (EXTENDED_TO,)
    )
    if selected_tickers := parse_ticker_option(tickers):
        return insert_documents(
            lake, lake.staging.read(staging_manifest, tickers=selected_tickers), model
        )
    missing_bytes = (
        _DOCUMENT_TO_QUOTE_SIZE_RATIO * staging_manifest.size_bytes
        - lake.curated.manifest().size_bytes
    )
    progress = dict.fromkeys(progress_keys, staging_manifest.version)
    return insert_documents(
        lake, lake.staging.read(staging_manifest), model, progress, missing_bytes
    )


def insert_documents(
    lake: Lake,
    quotes: DataFrame,
    model: Model | None = None,
    progress: Progress | None = None,
    size_bytes: int = 0,
) -> InsertResult:
    """Build documents from the given staged quotes and insert those whose key is not yet in Curated.

    Only quotes and existing keys are shuffled. For documents that already exist, only the key is retained.
    """
    buckets, candidates = lake.curated.buckets_for(size_bytes), None

    def build_missing_documents(existing: DataFrame) -> DataFrame:
        nonlocal candidates
        if lake.curated.is_empty():
            return _to_curated_schema(build_documents(quotes, buckets), model)
        _, existing_keys = prune_to_batch(quotes, existing, KEY)
        documents = build_documents(quotes, buckets, is_stored=existing_keys)
        value_exprs = {
            name: f"IF(is_stored, NULL, {name})" for name in (*OHLCV, *INDICATORS)
        }
        candidates = materialize(with_sql_columns(documents, **value_exprs))
        return _to_curated_schema(candidates.filter("NOT is_stored"), model)

    inserted = lake.curated.insert(
        build_missing_documents, progress, size_bytes, is_gathered=True
    )
    sync_histories(lake)
    return InsertResult(
        inserted if candidates is None else candidates.select(*KEY), inserted
    )


def build_curated_incremental(lake: Lake, model: Model | None = None) -> DataFrame:
    """Insert and return the documents made computable by Staging changes since the last build."""
    staging_manifest = lake.staging.manifest()
    processed_version = lake.curated.progress(EXTENDED_TO)
    if processed_version == staging_manifest.version:
        return lake.curated.no_rows()

    def build_missing_documents(existing: DataFrame) -> DataFrame:
        affected = touched_rows(
            lake.staging.read(staging_manifest),
            lake.staging.written_since(processed_version, staging_manifest),
            existing,
        )
        return _to_curated_schema(
            affected.filter("is_complete AND NOT is_stored"), model
        )

    with scratch_scope(lake.spark):
        if not processed_version:
            return insert_missing_curated(lake, model=model).inserted
        inserted = lake.curated.insert(
            build_missing_documents, {EXTENDED_TO: staging_manifest.version}
        )
    sync_histories(lake)
    return inserted


def repair_curated(lake: Lake, model: Model | None = None) -> None:
    """Recompute documents affected by Staging changes since the last repair, so Curated matches a full rebuild."""
    staging_manifest = lake.staging.manifest()
    processed_version = lake.curated.progress(REPAIRED_TO)
    if processed_version == staging_manifest.version:
        return
    if lake.curated.is_empty():
        with scratch_scope(lake.spark):
            insert_missing_curated(lake, model=model)
        return
    progress = dict.fromkeys((EXTENDED_TO, REPAIRED_TO), staging_manifest.version)
    recompute_affected_documents(
        lake,
        lake.staging.read(staging_manifest),
        lake.staging.written_since(processed_version, staging_manifest),
        model,
        progress,
    )


def recompute_affected_documents(
    lake: Lake,
    quotes: DataFrame,
    changed_quotes: DataFrame,
    model: Model | None = None,
    progress: Progress | None = None,
) -> DataFrame:
    """Insert, replace or delete only the documents whose window over `quotes` includes a row of `changed_quotes`.

    Returns the changes as flattened documents with an `outcome` column. Replaced documents are unscored unless a model
    is given.
    """
    previous_keys = lake.curated.read().selectExpr(*KEY, "true AS existed")

    def build_changes(existing: DataFrame) -> DataFrame:
        affected = touched_rows(quotes, changed_quotes, existing).filter(
            "is_complete OR is_stored AND NOT is_complete"
        )
        return _to_curated_schema(
            with_sql_columns(affected, **{DELETED_COLUMN: "NOT is_complete"}),
            model,
            DELETED_COLUMN,
        )

    with scratch_scope(lake.spark):
        written = lake.curated.update(build_changes, progress)
    sync_histories(lake)
    outcome_expr = f"CASE WHEN {DELETED_COLUMN} THEN 'deleted' WHEN existed THEN 'replaced' ELSE 'inserted' END"
    joined = written.join(previous_keys, list(KEY), "left")
    labeled = with_sql_columns(
        joined, outcome=outcome_expr, features=f"IF({DELETED_COLUMN}, NULL, features)"
    )
    return flatten(labeled, "outcome")


def validate_curated(lake: Lake) -> Row:
    """Read Curated back from storage, then log and return its summary statistics."""
    summary = curated_validation(flatten(lake.curated.read())).first()
    log.info("Curated holds %s", format_row(summary))
    return summary


def _to_curated_schema(
    documents: DataFrame, model: Model | None, *extra_columns: str
) -> DataFrame:
    scored = score_documents(documents, model) if model else documents
    return nest_documents(
        with_sql_columns(
            scored, origin=f"'{BATCH_ORIGIN}'", computed_at=timestamp_literal(utc_now())
        ),
        *extra_columns,
    )
