"""Column lists and schema definitions shared across the library."""

KEY = ("ticker", "quote_date", "source")
SERIES_KEY = ("ticker", "source")
PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
INDICATORS = (
    "daily_return",
    "ma_5",
    "ma_20",
    "volatility_20",
    "rsi_14",
    "volume_ratio",
    "hl_range",
    "gap",
)
FEATURES = (
    "daily_return",
    "volatility_20",
    "rsi_norm",
    "volume_ratio",
    "hl_range",
    "gap",
    "ma_ratio",
    "price_to_ma20",
)

# Maps quote fields in CSV files and vendor payloads, in standard order, to raw column names.
RAW_COLUMNS = {
    "date": "raw_date",
    "open": "raw_open",
    "high": "raw_high",
    "low": "raw_low",
    "close": "raw_close",
    "volume": "raw_volume",
    "Name": "raw_ticker",
}
RAW_VALUES = tuple(RAW_COLUMNS.values())

SOURCES = DATASET, API, INGEST = "dataset", "api", "ingest"
PREFIXES = {DATASET: "source_dataset", API: "source_api"}

# The endpoints that clients post to.
QUOTE_BY_QUOTE = "ingest"
WHOLE_BATCH = "ingest_fast"

# A posted batch's archive key encodes the endpoint type, arrival timestamp and request ID.
ARCHIVE_KEY_PATTERN = (
    rf"^{PREFIXES[API]}/ingest_(fast|baseline)_(\d{{8}}T\d{{12}})Z_(-?\d+)\.json\z"
)

PRICE_TYPE = "DECIMAL(14,4)"
MAX_TICKER_LENGTH = 10


def columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    """Build the DDL for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


_KEY_DDL = "ticker STRING, quote_date TIMESTAMP_NTZ, source STRING"
_BAR_DDL = f"{columns_ddl(PRICES, 'DOUBLE')}, volume BIGINT"

RAW_OBJECTS = "object_key STRING, modified_at TIMESTAMP_NTZ, body STRING"
INBOX_FILES = "file_path STRING, modified_at TIMESTAMP_NTZ, body STRING"
FEED_RUNS = "run_id BIGINT, started_at TIMESTAMP_NTZ, tickers STRING, lookback STRING, bar_size STRING"
FEED_BARS = f"run_id BIGINT, seq BIGINT, fetched_at TIMESTAMP_NTZ, ticker STRING, bar_time TIMESTAMP_NTZ, {_BAR_DDL}"
VENDOR_REPLIES = (
    "run_id BIGINT, ticker STRING, ended_at TIMESTAMP_NTZ, status INT, body STRING"
)
HOT_REQUESTS = (
    "request_id BIGINT, received_at TIMESTAMP_NTZ, endpoint STRING, body STRING"
)
READ_REQUESTS = """
    read_id BIGINT, received_at TIMESTAMP_NTZ, endpoint STRING, prefix STRING, ticker STRING, source STRING,
    anomalies_only BOOLEAN, page_limit INT, page_offset INT"""

STAGED_QUOTES = f"{_KEY_DDL}, {columns_ddl(PRICES, PRICE_TYPE)}, volume BIGINT, loaded_at TIMESTAMP_NTZ"

# object_key identifies the row's source object in Raw; landed_at is its arrival time, for rows loaded by a stream.
STAGING = f"{STAGED_QUOTES}, object_key STRING, landed_at TIMESTAMP_NTZ"

# For hot-path documents, request_id identifies the posted batch and object_key its archive.
CURATED = f"""
    {_KEY_DDL},
    ohlcv STRUCT<{_BAR_DDL}>,
    features STRUCT<{columns_ddl(INDICATORS, "DOUBLE")}>,
    metadata STRUCT<origin STRING, computed_at TIMESTAMP_NTZ, request_id BIGINT, object_key STRING>,
    anomaly STRUCT<score DOUBLE, is_anomaly BOOLEAN, threshold DOUBLE, scored_at TIMESTAMP_NTZ, model_id BIGINT>"""

HOT_JOURNAL = f"""
    object_key STRING, pos INT, request_id BIGINT, received_at TIMESTAMP_NTZ, origin STRING,
    {_KEY_DDL}, {_BAR_DDL}, {columns_ddl(INDICATORS, "DOUBLE")},
    score DOUBLE, is_anomaly BOOLEAN, threshold DOUBLE, scored_at TIMESTAMP_NTZ, model_id BIGINT"""

RECEIPTS = """
    object_key STRING, request_id BIGINT, received INT, processed INT, ignored INT, anomalies INT, new_documents INT"""

HISTORIES = """
    ticker STRING, history ARRAY<STRUCT<quote_date TIMESTAMP_NTZ, source STRING, close DOUBLE, volume BIGINT>>"""

LOADED_OBJECTS = "object_key STRING, modified_at TIMESTAMP_NTZ"
SKIPPED_OBJECTS = "object_key STRING, status STRING"

MODELS = """
    model_id BIGINT, trained_at TIMESTAMP_NTZ, features ARRAY<STRING>, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>,
    weights ARRAY<ARRAY<ARRAY<DOUBLE>>>, biases ARRAY<ARRAY<DOUBLE>>,
    threshold DOUBLE, contamination DOUBLE, training_size BIGINT"""
