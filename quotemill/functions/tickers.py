"""Parsing and normalization of user-entered tickers and ticker lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Stored tables bucket rows by this hash modulo the bucket count.
TICKER_HASH = "crc32(ticker)"


def normalize_ticker(text: str) -> str:
    """Trim surrounding whitespace and convert to uppercase."""
    return f"upper(btrim({text}, '{WHITESPACE}'))"


def parse_ticker_array(text: str) -> str:
    """Split on commas into normalized, non-blank tickers, keeping order and duplicates. Null yields an empty array."""
    tickers = f"transform(split(coalesce({text}, ''), ','), piece -> {normalize_ticker('piece')})"
    return f"array_remove({tickers}, '')"


def parse_ticker_option(option: str | None) -> list[str]:
    """Parse a comma-separated option into a sorted list of distinct, normalized tickers."""
    return sorted(
        {ticker.strip(WHITESPACE).upper() for ticker in (option or "").split(",")}
        - {""}
    )


def filter_tickers(df: DataFrame, option: str | None) -> DataFrame:
    """Filter to the listed tickers, or keep all rows if none are listed. The filter is pushed down to Parquet."""
    tickers = parse_ticker_option(option)
    return df.filter(col("ticker").isin(tickers)) if tickers else df
