"""Maintain a table of each ticker's latest points, so scoring a posted quote never scans that ticker's documents.

The table records the last Curated version it has processed. It is built lazily when hot ingest first needs it. After
that, every job that writes documents propagates its changes to the table.
"""

from pyspark.sql import DataFrame

from quotemill.folders import scratch_scope
from quotemill.functions.columns import with_sql_columns
from quotemill.lake import Lake
from quotemill.operators.documents import flatten
from quotemill.operators.joins import semi_join, get_batch_scope
from quotemill.operators.ranking import first_per_key
from quotemill.operators.recent_points import POINT_COLUMNS, histories
from quotemill.schemas import KEY
from quotemill.sources.keyed_table import DELETED_COLUMN, Manifest

CURATED_VERSION_KEY = "follows_curated_version"


def ensure_histories_current(lake: Lake) -> Manifest:
    """Refresh `lake.histories` if it is stale and return a manifest that reflects every document stored so far."""
    curated_manifest = lake.curated.manifest()
    while (
        processed_version := (
            histories_manifest := lake.histories.manifest()
        ).progress.get(CURATED_VERSION_KEY, 0)
    ) < curated_manifest.version:
        with scratch_scope(lake.spark):
            if processed_version and processed_version >= curated_manifest.settled:
                _apply_curated_changes(lake, curated_manifest, processed_version)
            else:
                rebuilt = histories(flatten(lake.curated.read(curated_manifest)))
                lake.histories.rewrite(
                    lambda _: rebuilt, {CURATED_VERSION_KEY: curated_manifest.version}
                )
    return histories_manifest


def sync_histories(lake: Lake) -> None:
    """Refresh the histories table if it is in use, so the next request doesn't have to."""
    if lake.histories.progress(CURATED_VERSION_KEY):
        ensure_histories_current(lake)


def _apply_curated_changes(
    lake: Lake, curated_manifest: Manifest, processed_version: int
) -> None:
    changes = flatten(
        lake.curated.changes_since(processed_version, curated_manifest), DELETED_COLUMN
    ).select("ticker", *POINT_COLUMNS, DELETED_COLUMN)
    scope = get_batch_scope(changes)

    def merge_changes(existing: DataFrame) -> DataFrame:
        affected = (
            existing
            if scope.is_small
            else existing.join(
                changes.select("ticker").distinct(), "ticker", "left_semi"
            )
        )
        points = changes.unionByName(
            affected.selectExpr("ticker", "inline(history)"), allowMissingColumns=True
        )
        return histories(
            first_per_key(scope.fit(points), KEY, f"{DELETED_COLUMN} NULLS LAST")
        )

    def rebuild_from_curated(_: DataFrame) -> DataFrame:
        """Rebuild the affected histories, since a deleted point is backfilled by an older one found only in Curated."""
        documents = flatten(lake.curated.read(curated_manifest, tickers=scope.tickers))
        rebuilt = histories(
            semi_join(documents, changes, ["ticker"], spread_by=["quote_date"])
        )
        return with_sql_columns(
            changes.select("ticker").distinct().join(rebuilt, "ticker", "left"),
            **{DELETED_COLUMN: "history IS NULL"},
        )

    update_fn = (
        merge_changes
        if scope.fit(changes.filter(DELETED_COLUMN)).isEmpty()
        else rebuild_from_curated
    )
    lake.histories.update(
        update_fn, {CURATED_VERSION_KEY: curated_manifest.version}, scope.tickers
    )
