"""Parse and validate quote batches posted by clients, and their archives.

Each batch is validated within a single row, so rejecting it for one invalid quote needs no shuffle. The readers return
one row per batch with `request_id`, `received_at`, `endpoint`, the `object_key` of its archive, and:

* `status`: `accepted`, `malformed`, `empty` or `invalid`; `quote_count` and `bad_quotes`;
* `sent`: the seven fields of each quote as strings; `quotes`: the same fields typed, null where validation fails.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.columns import (
    all_not_null,
    with_sql_columns,
    with_column_no_pushdown,
    struct,
)
from quotemill.functions.json_text import (
    quote_high_precision_numbers,
    is_json_object,
    parse_object_array,
)
from quotemill.functions.numbers import (
    is_finite,
    is_whole,
    parse_number,
    truncate_to_bigint,
)
from quotemill.functions.times import format_key_timestamp, parse_time
from quotemill.schemas import (
    API,
    ARCHIVE_KEY_PATTERN,
    MAX_TICKER_LENGTH,
    OHLCV,
    PREFIXES,
    PRICES,
    QUOTE_BY_QUOTE,
    WHOLE_BATCH,
    columns_ddl,
)
from quotemill.session import repartition_if_small

FIELDS = ("ticker", "date", *OHLCV)
ARCHIVE_PREFIX = f"{PREFIXES[API]}/ingest_"

# Numbers may be quoted, so they are read as strings. VARIANT distinguishes the ticker "7" from the number 7.
QUOTE_TYPE = f"STRUCT<ticker VARIANT, date STRING, {columns_ddl(OHLCV, 'STRING')}>"
ARCHIVE_SCHEMA_TEMPLATE = "quotes ARRAY<{element}>"
REQUEST_SCHEMA_TEMPLATE = f"data STRUCT<{ARCHIVE_SCHEMA_TEMPLATE}>"


def read_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate posted requests by `request_id` and validate them."""
    return validate_requests(
        repartition_if_small(requests, "request_id").dropDuplicates(["request_id"])
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate every row of a table or stream of posted requests."""
    endpoint_label = f"IF(endpoint = '{WHOLE_BATCH}', 'fast', 'baseline')"
    archive_name = f"concat_ws('_', {endpoint_label}, {format_key_timestamp('received_at', micros=True)}, request_id)"
    keyed_df = with_sql_columns(
        requests, object_key=f"concat('{ARCHIVE_PREFIX}', {archive_name}, '.json')"
    )
    return _validate(keyed_df, REQUEST_SCHEMA_TEMPLATE, "data.quotes")


def read_archives(objects: DataFrame, anonymous: bool = False) -> DataFrame:
    """Validate the batch archives among Raw objects as requests received at their `modified_at`.

    The endpoint and request id are parsed from the object key. The id is null if `anonymous` is set or the key doesn't
    match the archive pattern.
    """
    request_id_expr = (
        "NULL"
        if anonymous
        else f"regexp_extract(object_key, r'{ARCHIVE_KEY_PATTERN}', 3)"
    )
    archives = objects.filter(col("object_key").startswith(ARCHIVE_PREFIX)).selectExpr(
        f"try_cast({request_id_expr} AS BIGINT) AS request_id",
        "modified_at AS received_at",
        f"IF(startswith(object_key, '{ARCHIVE_PREFIX}baseline_'), '{QUOTE_BY_QUOTE}', '{WHOLE_BATCH}') AS endpoint",
        "body",
        "object_key",
    )
    return _validate(archives, ARCHIVE_SCHEMA_TEMPLATE, "quotes")


def extract_accepted_quotes(batches: DataFrame) -> DataFrame:
    """Explode accepted batches into one typed row per quote, with its 1-based position `pos`."""
    batch_columns = ("request_id", "received_at", "endpoint", "object_key")
    quotes = batches.filter("status = 'accepted'").selectExpr(
        *batch_columns, "posexplode(quotes) AS (place, quote)"
    )
    value_columns = (f"quote.{name}" for name in OHLCV)
    return quotes.selectExpr(
        *batch_columns,
        "place + 1 AS pos",
        "quote.ticker",
        "quote.date AS quote_date",
        *value_columns,
    )


def build_archives(batches: DataFrame) -> DataFrame:
    """Build the JSON archive `body` of each accepted batch, along with its quote and ticker counts.

    Dates keep their original format and numbers are written unquoted.
    """
    quote_expr = struct(
        "quote.ticker AS ticker",
        "text.date AS date",
        *(f"quote.{name} AS {name}" for name in OHLCV),
    )
    return batches.filter("status = 'accepted'").selectExpr(
        "request_id",
        "object_key",
        "quote_count",
        "size(array_distinct(quotes.ticker)) AS tickers",
        f"to_json(struct(zip_with(quotes, sent, (quote, text) -> {quote_expr}) AS quotes)) AS body",
    )


def extract_field_errors(batches: DataFrame) -> DataFrame:
    """Return one row per `missing` or `invalid` quote field in the rejected batches."""
    quotes = batches.filter("status = 'invalid'").selectExpr(
        "request_id", "posexplode(arrays_zip(quotes, sent)) AS (place, pair)"
    )
    field_checks = ", ".join(
        f"'{name}', CASE WHEN pair.sent.{name} IS NULL THEN 'missing' "
        f"WHEN pair.quotes.{name} IS NULL THEN 'invalid' END"
        for name in FIELDS
    )
    unpivot_expr = f"stack({len(FIELDS)}, {field_checks}) AS (field, problem)"
    fields_df = quotes.selectExpr("request_id", "place + 1 AS pos", unpivot_expr)
    return fields_df.filter("problem IS NOT NULL")


def _validate(batches: DataFrame, schema_template: str, quotes_path: str) -> DataFrame:
    elements_expr = parse_object_array(
        quote_high_precision_numbers("body", OHLCV),
        schema_template,
        quotes_path,
        QUOTE_TYPE,
    )
    raw_quote_expr = struct(
        "CAST(element.ticker AS STRING) AS ticker",
        "schema_of_variant(element.ticker) = 'STRING' AS ticker_is_text",
        *(f"element.{name} AS {name}" for name in FIELDS[1:]),
    )
    sent_expr = f"transform(IF({is_json_object('body')}, {elements_expr}, NULL), element -> {raw_quote_expr})"
    numbers_expr = struct(
        *(f"{parse_number(f'text.{name}')} AS {name}" for name in OHLCV)
    )
    volume_exprs = ("text.volume", "number.volume")
    typed_quote_expr = struct(
        f"IF(text.ticker_is_text AND length(text.ticker) <= {MAX_TICKER_LENGTH}, nullif(text.ticker, ''), NULL) ticker",
        f"{parse_time('text.date', separators='T ')} AS date",
        *(
            f"IF(number.{p} > 0 AND {is_finite(f'number.{p}')}, number.{p}, NULL) AS {p}"
            for p in PRICES
        ),
        f"IF(number.volume >= 0 AND {is_whole(*volume_exprs)}, {truncate_to_bigint(*volume_exprs)}, NULL) AS volume",
    )
    quotes_expr = f"zip_with(sent, transform(sent, text -> {numbers_expr}), (text, number) -> {typed_quote_expr})"
    is_valid = all_not_null(f"quote.{name}" for name in FIELDS)
    validated_df = with_sql_columns(
        with_column_no_pushdown(
            with_column_no_pushdown(batches, "sent", sent_expr).drop("body"),
            "quotes",
            quotes_expr,
        ),
        quote_count="coalesce(array_size(quotes), 0)",
        bad_quotes=f"coalesce(array_size(filter(quotes, quote -> NOT {is_valid})), 0)",
    )
    return with_sql_columns(
        validated_df,
        status="""CASE
            WHEN quotes IS NULL THEN 'malformed' WHEN quote_count = 0 THEN 'empty'
            WHEN bad_quotes > 0 THEN 'invalid' ELSE 'accepted' END""",
    )
