"""Running counts for operational dashboards."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import truncate_to_hour
from quotemill.lake import Lake
from quotemill.operators import cleaning
from quotemill.schemas import PREFIXES
from quotemill.sources.keyed_table import KeyedTable
from quotemill.sources.posted_batches import validate_requests
from quotemill.sources.quote_files import explode_records, read_sources
from quotemill.sources.raw_zone import filter_packed_objects
from quotemill.streaming import runner

_AUDIT_KEY = ("landed_day", "source", "outcome")
AUDIT_COUNTS_SCHEMA = (
    "landed_day DATE, source STRING, outcome STRING, row_count BIGINT, objects BIGINT"
)
REQUEST_COUNTS_SCHEMA = """
    hour_start TIMESTAMP_NTZ, endpoint STRING, accepted BIGINT, refused BIGINT, quotes BIGINT, largest_batch INT"""

_BATCHES_ADDED_KEY = "batches_added"


def audit_table(lake: Lake) -> KeyedTable:
    return lake.side_table("cleaning_counts", AUDIT_COUNTS_SCHEMA, _AUDIT_KEY)


def count_cleaning_outcomes(
    lake: Lake, objects: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of valid and rejected raw quotes, and of their source objects, in `audit_table`.

    Each object arrives once, so distinct object counts can be summed across micro-batches. The table records the last
    batch applied, which makes replays idempotent.
    """
    table = audit_table(lake)

    def apply_batch(batch: DataFrame, batch_number: int) -> None:
        counts = batch.groupBy(*_AUDIT_KEY).agg(
            expr("count(*) AS row_count"), expr("count(DISTINCT object_key) AS objects")
        )

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(counts).groupBy(*_AUDIT_KEY)
            return grouped.agg(
                expr("sum(row_count) AS row_count"), expr("sum(objects) AS objects")
            )

        if batch_number > table.progress(_BATCHES_ADDED_KEY):
            table.rewrite(merge_counts, {_BATCHES_ADDED_KEY: batch_number})

    parsed_df = read_sources(
        {
            source: filter_packed_objects(objects, prefix)
            for source, prefix in PREFIXES.items()
        }
    )
    outcomes = cleaning.check(explode_records(parsed_df)).selectExpr(
        "CAST(modified_at AS DATE) AS landed_day",
        "source",
        "coalesce(reason, 'valid') AS outcome",
        "object_key",
    )
    return runner.start(
        lake, "count_cleaning_outcomes", outcomes, apply_batch, trigger_interval
    )


def request_count_table(lake: Lake) -> KeyedTable:
    return lake.side_table(
        "request_counts", REQUEST_COUNTS_SCHEMA, ("hour_start", "endpoint")
    )


def count_requests(
    lake: Lake, requests: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of distinct accepted and rejected requests per endpoint in `request_count_table`."""

    def deduplicate_locally(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate each Arrow batch before the shuffle.

        Streaming dropDuplicates has no map-side aggregation, so a retry storm would otherwise skew a single task.
        """
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    validated_df = validate_requests(requests).selectExpr(
        "request_id",
        f"{truncate_to_hour('received_at')} AS hour_start",
        "endpoint",
        "IF(status = 'accepted', quote_count, 0) AS quotes",
    )
    counts = (
        validated_df.mapInArrow(deduplicate_locally, validated_df.schema)
        .dropDuplicates(["request_id"])
        .groupBy("hour_start", "endpoint")
        .agg(
            expr("count_if(quotes > 0) AS accepted"),
            expr("count_if(quotes = 0) AS refused"),
            expr("sum(quotes) AS quotes"),
            expr("max(quotes) AS largest_batch"),
        )
    )
    table = request_count_table(lake)
    return runner.start(
        lake,
        "count_requests",
        counts,
        lambda batch, _: table.upsert(batch),
        trigger_interval,
        "update",
    )
