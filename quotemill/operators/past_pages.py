"""Point-in-time pagination of the Curated zone for a whole table of requests.

Distinct timestamps are indexed by a segment tree. Each document version is assigned to the few segments that cover its
validity interval, and each segment keeps only its first page. A request reads the segments that contain its timestamp,
one per tree level. The cost is therefore O((versions + output rows) * log(timestamps)).
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns, struct
from quotemill.operators.blocks import OWN, split_into_blocks
from quotemill.operators.joins import join_lookup, plan_join_side
from quotemill.operators.paging import (
    CURATED_FILTERS,
    CURATED_ORDER,
    MAX_LIMITS,
    curated_requests,
    explode_document_filters,
)
from quotemill.operators.ranking import first_per_key, number_rows, top_per_key
from quotemill.schemas import INDICATORS, KEY, OHLCV

DOCUMENT_COLUMNS = (
    *KEY,
    *OHLCV,
    *INDICATORS,
    "score",
    "threshold",
    "is_anomaly",
    "scored_at",
    "origin",
    "computed_at",
)

_PAGE_GROUP_KEYS = (*CURATED_FILTERS, "span")
_TASK_ROWS = 250_000


def get_curated_pages_as_of(
    requests: DataFrame, static_documents: DataFrame, journal: DataFrame
) -> DataFrame:
    """Return full flat documents for each Curated request as of its `received_at`, including writes at that timestamp.

    `static_documents` are the flat documents that no posted quote changes. `journal` is the stored table of posted quotes.
    """
    valid_requests = curated_requests(requests)
    writes = journal.filter("score IS NOT NULL")
    timestamps = materialize(
        with_sql_columns(
            valid_requests.select("received_at")
            .union(writes.select("received_at"))
            .distinct(),
            clock="0",
        )
    )
    time_index = materialize(
        number_rows(timestamps, ["clock"], ["received_at"]).selectExpr(
            "received_at", "row_no AS moment"
        )
    )
    levels = time_index.count().bit_length()

    versions = _build_validity_intervals(
        join_lookup(writes, time_index, ["received_at"], ["object_key", "pos"]),
        end=2**levels,
    )
    version_segments = with_sql_columns(
        versions,
        computed_at="NULL",
        span=f"explode({_covering_segments_expr('moment', 'replaced', levels)})",
    )
    documents = version_segments.select(*DOCUMENT_COLUMNS, "span").unionByName(
        static_documents.selectExpr(*DOCUMENT_COLUMNS, "1L AS span")
    )

    enclosing_segments = f"explode(transform(sequence(0, {levels}), level -> shiftright(moment + {2**levels}L, level)))"
    num_partitions = _task_count(valid_requests, valid_requests.count() * (levels + 1))
    reads = join_lookup(
        valid_requests, time_index, ["received_at"], ["read_id"]
    ).repartition(num_partitions, "read_id")
    reads = with_sql_columns(reads, span=enclosing_segments)
    top_documents = _top_documents_per_segment(
        documents, reads.repartition(num_partitions, *_PAGE_GROUP_KEYS)
    )
    segment_sizes = materialize(
        top_documents.groupBy(*_PAGE_GROUP_KEYS).agg(expr("max(place) AS filled"))
    )
    segment_reads = join_lookup(
        reads, segment_sizes, _PAGE_GROUP_KEYS, ["read_id"], num_partitions
    )
    segment_reads = materialize(
        segment_reads.selectExpr(
            "read_id",
            "page_limit",
            *_PAGE_GROUP_KEYS,
            "least(page_limit, filled) AS taken",
        )
    )
    return _merge_segment_pages(segment_reads, top_documents)


def _top_documents_per_segment(documents: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the top documents, ranked by `place`, for each requested filter and segment, up to its largest page limit."""
    depths = materialize(
        reads.groupBy(*_PAGE_GROUP_KEYS).agg(expr("max(page_limit) AS depth"))
    )
    exploded, filters = explode_document_filters(documents), depths.filter(
        "span = 1"
    ).select(*CURATED_FILTERS)
    can_broadcast, _ = plan_join_side(filters, CURATED_FILTERS)
    if can_broadcast:
        exploded = exploded.join(broadcast(filters), CURATED_FILTERS, "left_semi")

    def rank_documents(condition: str) -> DataFrame:
        top_documents = top_per_key(
            exploded.filter(condition),
            _PAGE_GROUP_KEYS,
            CURATED_ORDER,
            MAX_LIMITS["curated"],
        )
        return (
            top_documents.join(depths, list(_PAGE_GROUP_KEYS))
            .filter("place <= depth")
            .drop("depth")
        )

    # Every document appears under both its ticker and the wildcard. Ranking them separately halves each task's sort.
    return materialize(
        rank_documents("for_ticker = ''").unionByName(
            rank_documents("for_ticker != ''")
        )
    )


def _merge_segment_pages(
    segment_reads: DataFrame, top_documents: DataFrame
) -> DataFrame:
    """Build each request's page by merging the first `taken` documents of every segment it reads.

    Small request rows fan out to many wide rows here, so the partition count is derived from row counts.
    """
    (candidate_count,) = segment_reads.selectExpr("coalesce(sum(taken), 0)").first()
    num_partitions = _task_count(
        segment_reads, max(candidate_count, top_documents.count())
    )
    positions = with_sql_columns(
        segment_reads.repartition(num_partitions, "read_id"),
        place="explode(sequence(1, taken))",
    )
    candidates = join_lookup(
        positions,
        top_documents,
        [*_PAGE_GROUP_KEYS, "place"],
        ["read_id"],
        num_partitions,
    ).repartition(num_partitions, "read_id")
    pages = top_per_key(
        candidates.drop("place"), ["read_id"], CURATED_ORDER, MAX_LIMITS["curated"]
    )
    return pages.filter("place <= page_limit").select(
        "read_id", "place", *DOCUMENT_COLUMNS
    )


def _task_count(df: DataFrame, row_count: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, ceil(row_count / _TASK_ROWS)
    )


def _build_validity_intervals(writes: DataFrame, end: int) -> DataFrame:
    """Deduplicate to the last write per key and `moment`, and add `replaced`, the time index at which it is superseded."""
    latest_writes = materialize(
        first_per_key(
            writes, [*KEY, "moment"], "request_id DESC, object_key DESC, pos DESC"
        )
    )
    blocks = split_into_blocks(latest_writes, KEY, "-moment", lead_in=1)
    valid_to = f"lag(moment, 1, {end}L) OVER (PARTITION BY {', '.join(blocks.partition)} ORDER BY moment DESC)"
    return with_sql_columns(blocks.shuffled(), replaced=valid_to).filter(OWN)


def _covering_segments_expr(start: str, stop: str, levels: int) -> str:
    """Build a SQL expression for the minimal set of segments covering the time index range [`start`, `stop`).

    Segment 1 is the root and covers all time. Segment n has children 2n and 2n + 1.
    """
    lower_bound = f"shiftright({start} + {2**levels - 1}L, level) + 1"
    upper_bound = f"shiftright({stop} + {2**levels}L, level)"
    level_ranges = f"transform(sequence(0, {levels}), level -> {struct(f'{lower_bound} AS low', f'{upper_bound} AS high')})"
    boundary_segments = "array(IF(run.low % 2 = 1, run.low, NULL), IF(run.high % 2 = 1, run.high - 1, NULL))"
    return f"array_compact(flatten(transform(filter({level_ranges}, run -> run.low < run.high), run -> {boundary_segments})))"
