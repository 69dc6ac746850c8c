"""Paginated queries over the zones, for a single request or a whole table of requests.

In bulk, rows are ranked once per distinct filter, however many requests share it. Each request is then expanded to the
row numbers it needs and equi-joined to them, so the cost scales with zone size plus output size, not their product.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from quotemill.errors import RequestError
from quotemill.folders import materialize
from quotemill.functions.columns import with_sql_columns
from quotemill.functions.times import epoch_micros, format_iso_timestamp
from quotemill.operators.anomaly_reports import ANOMALY_ORDER
from quotemill.operators.documents import nest_documents
from quotemill.operators.joins import join_lookup
from quotemill.operators.ranking import number_rows, top_per_key
from quotemill.schemas import API, DATASET, INDICATORS, KEY, OHLCV, PRICES
from quotemill.session import BLOCK_ROWS, get_setting

DEFAULT_LIMIT = 50
MAX_LIMITS = {"raw": 500, "staging": 1000, "curated": 500}
CURATED_FILTERS = ["for_ticker", "for_anomalies"]
CURATED_ORDER = f"badness, recency DESC, {', '.join(ANOMALY_ORDER[1:])}"

_NEWEST_FIRST = (f"-{epoch_micros('quote_date')}", "ticker", "source")
_KEY_OUTPUT_COLUMNS = (
    "ticker",
    f"{format_iso_timestamp('quote_date')} AS quote_date",
    "source",
)
_OBJECT_OUTPUT_COLUMNS = ("object_key", "size_bytes", "modified_at")
_QUOTE_OUTPUT_COLUMNS = (
    *_KEY_OUTPUT_COLUMNS,
    *(f"double({name}) AS {name}" for name in PRICES),
    "volume",
)
_DOCUMENT_OUTPUT_COLUMNS = (
    *_KEY_OUTPUT_COLUMNS,
    *OHLCV,
    *INDICATORS,
    "score",
    "is_anomaly",
)

# An empty string in a filter is a wildcard. Each row matches both the wildcard and its own value.
_TICKER_FILTER = "coalesce(upper(ticker), '')"


def raw_page(
    listing: DataFrame, prefix: str | None = None, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the first `limit` objects whose key starts with `prefix`."""
    _check_limit("raw", limit)
    matches = listing.filter(col("object_key").startswith(prefix or ""))
    return (
        matches.orderBy("object_key").limit(limit).selectExpr(*_OBJECT_OUTPUT_COLUMNS)
    )


def staging_page(
    quotes: DataFrame,
    ticker: str | None = None,
    source: str | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return a page of quotes, newest first, optionally filtered by ticker and source.

    For large offsets, the skipped rows are never collected.
    """
    _check_limit("staging", limit)
    if offset < 0 or source not in (None, DATASET, API):
        raise RequestError(
            f"The offset can't be negative, and the source is {DATASET} or {API}."
        )
    matches = _filter_by_ticker(quotes, ticker).filter(
        col("source") == source if source else lit(True)
    )
    if offset > MAX_LIMITS["staging"]:
        numbered = number_rows(
            with_sql_columns(matches, page="0"),
            ["page"],
            _NEWEST_FIRST,
            up_to=f"{offset + limit}L",
        )
        matches = numbered.filter(f"row_no > {offset}L")
        offset = 0
    page = (
        matches.orderBy(desc("quote_date"), "ticker", "source")
        .offset(offset)
        .limit(limit)
    )
    return page.selectExpr(*_QUOTE_OUTPUT_COLUMNS)


def curated_page(
    documents: DataFrame,
    ticker: str | None = None,
    anomalies_only: bool = False,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the newest or most anomalous flat `documents` in full nested form, optionally filtered by ticker."""
    _check_limit("curated", limit)
    matches = _filter_by_ticker(documents, ticker)
    if anomalies_only:
        ordered = matches.filter("is_anomaly").orderBy(*map(expr, ANOMALY_ORDER))
    else:
        ordered = matches.orderBy(desc("quote_date"), "ticker", "source")
    return with_sql_columns(
        nest_documents(ordered.limit(limit)),
        quote_date=format_iso_timestamp("quote_date"),
    )


def raw_pages(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Serve `raw_page` requests in bulk. Keys are truncated to the requested prefix lengths to allow an equi-join."""
    valid_requests = with_sql_columns(
        _filter_valid_requests(requests, "raw"),
        prefix="coalesce(prefix, '')",
        page_offset="0L",
    )
    filter_stats = _summarize_requests(valid_requests, ["prefix"])
    (prefix_lengths,) = filter_stats.selectExpr(
        "array_join(collect_set(length(prefix)), ', ')"
    ).first()
    valid_lengths = f"filter(CAST(array({prefix_lengths}) AS ARRAY<INT>), n -> n <= length(object_key))"
    key_prefixes = listing.selectExpr(
        *_OBJECT_OUTPUT_COLUMNS,
        f"explode(transform({valid_lengths}, n -> left(object_key, n))) AS prefix",
    )
    matches = join_lookup(
        key_prefixes, filter_stats, ["prefix"], spread_by=["object_key"]
    )
    ranked = _first_rows(matches, ["prefix"], "object_key", "raw")
    return _join_requests_to_rows(
        valid_requests, filter_stats, ranked, ["prefix"]
    ).selectExpr("read_id", "place", *_OBJECT_OUTPUT_COLUMNS)


def staging_pages(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Serve `staging_page` requests in bulk, at any offset. Only deeply paginated filters are numbered in blocks."""
    filters = ["for_ticker", "for_source"]
    is_valid = f"coalesce(page_offset, 0) >= 0 AND (source IS NULL OR source IN ('{DATASET}', '{API}'))"
    valid_requests = with_sql_columns(
        _filter_valid_requests(requests, "staging").filter(is_valid),
        page_offset="coalesce(page_offset, 0L)",
        for_ticker=_TICKER_FILTER,
        for_source="coalesce(source, '')",
    )
    filter_stats = _summarize_requests(valid_requests, filters)
    exploded = _explode_quote_filters(quotes.select(*KEY, *OHLCV))
    shallow_filters, deep_filters = (
        filter_stats.filter(f"depth {op} {MAX_LIMITS['staging']}") for op in ("<=", ">")
    )
    matches = join_lookup(exploded, shallow_filters, filters, ["ticker", "quote_date"])
    ranked = _first_rows(matches, filters, "quote_date DESC, ticker, source", "staging")
    if not deep_filters.isEmpty():
        with_cutoffs = join_lookup(
            exploded,
            materialize(_compute_cutoff_months(quotes, deep_filters, filters)),
            filters,
            ["ticker", "quote_date"],
        )
        matches = materialize(
            with_cutoffs.filter("quote_date >= horizon").drop("horizon")
        )
        ranked = ranked.unionByName(
            number_rows(matches, filters, _NEWEST_FIRST, up_to="depth")
        )
    return _join_requests_to_rows(
        valid_requests, filter_stats, ranked, filters
    ).selectExpr("read_id", "place", *_QUOTE_OUTPUT_COLUMNS)


def _explode_quote_filters(quotes: DataFrame) -> DataFrame:
    return with_sql_columns(
        with_sql_columns(quotes, for_ticker=_explode_filter_values("ticker")),
        for_source=_explode_filter_values("source"),
    )


def _compute_cutoff_months(
    quotes: DataFrame, filter_stats: DataFrame, filters: list[str]
) -> DataFrame:
    """Use monthly counts to find the oldest month each filter's deepest page needs, so older quotes can be pruned."""
    month = "CAST(trunc(CAST(quote_date AS DATE), 'MONTH') AS TIMESTAMP_NTZ) AS month"
    counts = _explode_quote_filters(
        quotes.groupBy("ticker", "source", expr(month)).count()
    )
    monthly_counts = (
        counts.groupBy(*filters, "month")
        .agg(expr("sum(count) AS count"))
        .join(filter_stats, filters)
    )
    newer_count = f"sum(count) OVER (PARTITION BY {', '.join(filters)} ORDER BY month DESC) - count"
    required_months = with_sql_columns(monthly_counts, newer=newer_count).filter(
        "newer < depth"
    )
    return required_months.groupBy(*filters, "depth", "copies").agg(
        expr("min(month) AS horizon")
    )


def curated_pages(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Serve `curated_page` requests in bulk, returning flat documents."""
    valid_requests = curated_requests(requests)
    filter_stats = _summarize_requests(valid_requests, CURATED_FILTERS)
    matches = join_lookup(
        explode_document_filters(documents),
        filter_stats,
        CURATED_FILTERS,
        spread_by=["ticker", "quote_date"],
    )
    ranked = _first_rows(matches, CURATED_FILTERS, CURATED_ORDER, "curated")
    return _join_requests_to_rows(
        valid_requests, filter_stats, ranked, CURATED_FILTERS
    ).selectExpr("read_id", "place", *_DOCUMENT_OUTPUT_COLUMNS)


def curated_requests(requests: DataFrame) -> DataFrame:
    """Return the valid Curated requests with their `CURATED_FILTERS` columns."""
    valid_requests = _filter_valid_requests(requests, "curated")
    with_filters = with_sql_columns(
        valid_requests,
        for_ticker=_TICKER_FILTER,
        for_anomalies="coalesce(anomalies_only, false)",
    )
    return with_filters.selectExpr(
        "read_id", "received_at", "page_limit", "0L AS page_offset", *CURATED_FILTERS
    )


def explode_document_filters(documents: DataFrame) -> DataFrame:
    """Explode flat documents to one row per matching `CURATED_FILTERS` combination and add `CURATED_ORDER` sort keys."""
    exploded = with_sql_columns(documents, for_ticker=_explode_filter_values("ticker"))
    exploded = with_sql_columns(
        exploded,
        for_anomalies="explode(IF(is_anomaly, array(false, true), array(false)))",
    )
    return with_sql_columns(
        exploded,
        badness=f"IF(for_anomalies, {ANOMALY_ORDER[0]}, NULL)",
        recency="IF(for_anomalies, NULL, quote_date)",
    )


def _summarize_requests(requests: DataFrame, filters: list[str]) -> DataFrame:
    """Compute each filter's highest requested row number (`depth`) and number of salt buckets for the join (`copies`)."""
    salt_buckets = (
        f"ceil(count(*) / {get_setting(requests.sparkSession, BLOCK_ROWS)}) AS copies"
    )
    return materialize(
        requests.groupBy(*filters).agg(
            expr("max(page_offset + page_limit) AS depth"), expr(salt_buckets)
        )
    )


def _first_rows(
    matches: DataFrame, filters: list[str], order_by: str, endpoint: str
) -> DataFrame:
    ranked = top_per_key(matches, filters, order_by, MAX_LIMITS[endpoint])
    return (
        with_sql_columns(ranked, row_no="bigint(place)")
        .drop("place")
        .filter("row_no <= depth")
    )


def _join_requests_to_rows(
    requests: DataFrame, filter_stats: DataFrame, ranked: DataFrame, filters: list[str]
) -> DataFrame:
    """Join each request to the rows of its page. The join is salted to avoid skew when many requests share a filter."""
    pages = join_lookup(
        requests.select("read_id", "page_limit", "page_offset", *filters),
        filter_stats,
        filters,
        ["read_id"],
    )
    positions = with_sql_columns(pages, place="explode(sequence(1, page_limit))")
    salted_requests = with_sql_columns(
        positions,
        row_no="page_offset + place",
        copy_no="pmod(xxhash64(read_id), copies)",
    )
    replicated = with_sql_columns(ranked, copy_no="explode(sequence(0, copies - 1))")
    return salted_requests.drop("depth", "copies").join(
        replicated, [*filters, "row_no", "copy_no"]
    )


def _check_limit(endpoint: str, limit: int) -> None:
    if not 1 <= limit <= MAX_LIMITS[endpoint]:
        raise RequestError(
            f"The limit of a {endpoint} page is from 1 to {MAX_LIMITS[endpoint]}."
        )


def _filter_by_ticker(df: DataFrame, ticker: str | None) -> DataFrame:
    return df.filter(col("ticker") == ticker.upper()) if ticker else df


def _filter_valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    with_defaults = with_sql_columns(
        requests.filter(f"endpoint = '{endpoint}'"),
        page_limit=f"coalesce(page_limit, {DEFAULT_LIMIT})",
    )
    return with_defaults.filter(f"page_limit BETWEEN 1 AND {MAX_LIMITS[endpoint]}")


def _explode_filter_values(column: str) -> str:
    return f"explode(IF({column} = '', array(''), array('', {column})))"
