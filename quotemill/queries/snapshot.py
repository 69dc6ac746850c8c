"""Access to a snapshot: a folder of Parquet tables that captures a lake and its pending inputs."""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.folders import create_session_dir
from quotemill.lake import Lake
from quotemill.model import Model
from quotemill.operators.documents import flatten
from quotemill.operators.indicators import build_documents
from quotemill.operators.scoring import extract_features, score_documents
from quotemill.plans.curated import insert_missing_curated
from quotemill.session import run_concurrently, repartition_if_small
from quotemill.sources.model_store import current_model
from quotemill.sources.raw_zone import filter_packed_objects
from quotemill.sources.vendor import RecordedVendor

TABLES = {
    "raw_objects": schemas.RAW_OBJECTS,
    "staged_quotes": schemas.STAGED_QUOTES,
    "model_artifacts": schemas.MODELS,
    "inbox_files": schemas.INBOX_FILES,
    "feed_runs": schemas.FEED_RUNS,
    "feed_bars": schemas.FEED_BARS,
    "vendor_replies": schemas.VENDOR_REPLIES,
    "hot_requests": schemas.HOT_REQUESTS,
    "read_requests": schemas.READ_REQUESTS,
}


class Snapshot:
    """Reader for tables stored as `NAME.parquet` in a folder. Curated is derived from Staging rather than stored."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self._path(name))

    def objects(self, source: str) -> DataFrame:
        """Return the Raw objects for one source, ready for parsing."""
        return repartition_if_small(
            filter_packed_objects(self.table("raw_objects"), schemas.PREFIXES[source]),
            "object_key",
        )

    def listing(self) -> DataFrame:
        return filter_packed_objects(self.table("raw_objects")).drop("body")

    def quotes(self) -> DataFrame:
        return self.table("staged_quotes")

    def vendor(self) -> RecordedVendor:
        return RecordedVendor(self.table("vendor_replies"))

    def model(self) -> Model:
        return current_model(self.table("model_artifacts"))

    def documents(self) -> DataFrame:
        return build_documents(self.quotes())

    def features(self) -> DataFrame:
        return extract_features(self.documents())

    def scored_documents(self) -> DataFrame:
        return score_documents(
            *run_concurrently(self.spark, self.documents, self.model)
        )

    def lake(self, *table_names: str) -> Lake:
        """Create a temporary lake seeded with only the named tables, which are referenced in place."""
        lake = Lake(self.spark, create_session_dir(self.spark))
        lake_tables = {
            "raw_objects": lake.raw.packs,
            "staged_quotes": lake.staging,
            "model_artifacts": lake.models.table,
        }
        for name in table_names:
            lake_tables[name].adopt(self._path(name))
        return lake

    def curated_lake(self, *table_names: str, model: Model | None = None) -> Lake:
        """Create a temporary lake with Staging and the named tables, then build Curated, scored if a model is given."""
        lake = self.lake("staged_quotes", *table_names)
        insert_missing_curated(lake, model=model)
        return lake

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def read_curated_documents(lake: Lake, source: str | None = None) -> DataFrame:
    return flatten(lake.curated.read(source=source))
