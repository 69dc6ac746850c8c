"""Streaming jobs that process vendor payloads as they land in the Raw zone."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns
from quotemill.functions.times import truncate_to_hour, timestamp_literal
from quotemill.lake import Lake
from quotemill.model import Model
from quotemill.operators import cleaning
from quotemill.operators.documents import nest_documents
from quotemill.operators.indicators import STANDARD_WINDOWS
from quotemill.operators.joins import select_incremental_rows, anti_join
from quotemill.operators.load_history import first_computable_documents
from quotemill.operators.scoring import score_documents
from quotemill.plans.histories import sync_histories
from quotemill.plans.reporting import record_unread_objects
from quotemill.plans.staging import as_staged
from quotemill.schemas import API, KEY, RAW_VALUES, SERIES_KEY
from quotemill.session import run_concurrently
from quotemill.sources.keyed_table import DELETED_COLUMN
from quotemill.sources.quote_files import explode_records, read_json_payloads
from quotemill.streaming import runner

log = logging.getLogger(__name__)

REFRESH_ORIGIN = "hourly_refresh"


def load_staging(
    lake: Lake, objects: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Insert each payload's valid quotes into Staging. For duplicates, keep the existing row or the first arrival."""
    return runner.start(
        lake,
        "load_staging",
        objects,
        lambda batch, _: _stage_payloads(lake, batch),
        trigger_interval,
    )


def refresh_hourly(
    lake: Lake, objects: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load Staging like `load_staging`, and insert scored documents as if a refresh ran at the end of each clock hour.

    A document's `computed_at` is the start of its hour. Documents for the current hour are written immediately and
    updated as more data arrives in that hour; those for earlier hours never change.
    """
    model = lake.models.current()

    def apply_batch(batch: DataFrame, _: int) -> None:
        validated_df = _stage_payloads(lake, batch)
        (first_hour,) = (
            validated_df.filter("reason IS NULL")
            .selectExpr(truncate_to_hour("min(modified_at)"))
            .first()
        )
        if first_hour:
            _refresh_from(lake, first_hour, model)

    return runner.start(lake, "refresh_hourly", objects, apply_batch, trigger_interval)


def _stage_payloads(lake: Lake, objects: DataFrame) -> DataFrame:
    """Insert the payloads' new valid quotes into Staging, and return all rows with their validation results."""
    validated_df = materialize(
        cleaning.check(
            explode_records(read_json_payloads(objects), with_skipped=True)
        ).drop(*RAW_VALUES)
    )
    quotes = with_sql_columns(
        cleaning.first_valid(validated_df, cleaning.ARRIVAL_ORDER),
        landed_at="modified_at",
    )
    run_concurrently(
        lake.spark,
        lambda: lake.staging.insert_derived(
            as_staged(quotes), validated_df.filter("reason IS NULL")
        ),
        lambda: record_unread_objects(lake, log, validated_df),
    )
    return validated_df


def _refresh_from(lake: Lake, first_hour: datetime, model: Model) -> None:
    """Compute all refreshes from `first_hour` onward in one pass. Idempotent, since they derive only from Staging."""
    start_literal = timestamp_literal(first_hour)
    loaded_at_expr = f"IF(landed_at >= {start_literal}, {truncate_to_hour('landed_at')}, {start_literal} - INTERVAL 1 HOUR)"
    quotes = with_sql_columns(lake.staging.read(source=API), loaded_at=loaded_at_expr)
    incremental_df = materialize(
        select_incremental_rows(
            quotes,
            quotes.filter(f"landed_at >= {start_literal}"),
            SERIES_KEY,
            STANDARD_WINDOWS.warm_up,
        )
    )
    scored_df = score_documents(
        first_computable_documents(incremental_df).filter(
            f"computed_at >= {start_literal}"
        ),
        model,
    )
    documents = materialize(
        nest_documents(with_sql_columns(scored_df, origin=f"'{REFRESH_ORIGIN}'"))
    )
    is_replaceable = f"metadata.origin = '{REFRESH_ORIGIN}' AND metadata.computed_at >= {start_literal}"

    def compute_changes(existing_df: DataFrame) -> DataFrame:
        existing_df = existing_df.filter(f"source = '{API}'")
        upserts = anti_join(
            documents, existing_df.filter(f"NOT ({is_replaceable})"), KEY
        )
        deletes = existing_df.filter(is_replaceable).join(
            documents.select(*KEY), list(KEY), "left_anti"
        )
        return with_sql_columns(upserts, **{DELETED_COLUMN: "false"}).unionByName(
            with_sql_columns(deletes, **{DELETED_COLUMN: "true"})
        )

    lake.curated.update(compute_changes)
    sync_histories(lake)
