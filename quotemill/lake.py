"""Data lake layout: the raw, staging and curated zones and the model store under one root directory."""

from pyspark.sql import SparkSession

from quotemill import schemas
from quotemill.folders import HadoopDirectory
from quotemill.schemas import KEY, SERIES_KEY
from quotemill.sources.keyed_table import KeyedTable
from quotemill.sources.model_store import ModelStore
from quotemill.sources.raw_zone import RawZone


class Lake:
    """Entry point to the lake's tables. Zones are created on first write and read as empty until then.

    `hot_journal` logs every accepted posted quote and its score before it is written to the curated zone. `receipts`
    stores the response to each accepted batch, and `histories` each ticker's latest data points. `loaded_objects`
    tracks the payloads read by refreshes, and `skipped_objects` records every unreadable or rejected object or batch
    with the reason.
    """

    def __init__(self, spark: SparkSession, root: str, model_path: str | None = None):
        series_order = (*SERIES_KEY, "quote_date")
        self.spark, self.root = spark, root
        self.raw = RawZone(spark, f"{root}/raw")
        self.staging = KeyedTable(
            spark, f"{root}/staging/quotes", schemas.STAGING, KEY, series_order
        )
        self.curated = KeyedTable(
            spark, f"{root}/curated/documents", schemas.CURATED, KEY, series_order
        )
        self.hot_journal = self.side_table(
            "hot_journal", schemas.HOT_JOURNAL, ("object_key", "pos"), ("received_at",)
        )
        self.receipts = self.side_table("receipts", schemas.RECEIPTS, ("object_key",))
        self.histories = self.side_table("histories", schemas.HISTORIES, ("ticker",))
        self.loaded_objects = self.side_table(
            "loaded_objects", schemas.LOADED_OBJECTS, ("object_key",)
        )
        self.skipped_objects = self.side_table(
            "skipped_objects", schemas.SKIPPED_OBJECTS, ("object_key",)
        )
        self.models = ModelStore(spark, model_path or f"{root}/models")

    def side_table(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...],
        sort_by: tuple[str, ...] = (),
    ) -> KeyedTable:
        """Return an auxiliary table stored outside the zones, such as the quarantine or a stream's counters."""
        return KeyedTable(
            self.spark, f"{self.root}/tables/{name}", schema, key, sort_by
        )

    def tables(self) -> list[KeyedTable]:
        """Return the zone tables, the model table and every side table that has been written to."""
        names = sorted(HadoopDirectory(self.spark, self.root).names("tables"))
        side_tables = (
            KeyedTable.reopen(self.spark, f"{self.root}/tables/{name}")
            for name in names
        )
        return [
            self.raw.packs,
            self.staging,
            self.curated,
            self.models.table,
            *filter(None, side_tables),
        ]

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/streams/{name}"
