-- Every staged quote with its standard indicators.
WITH steps AS (
    SELECT *, lag(close) OVER series AS previous_close, row_number() OVER series AS seen
    FROM staged_quotes
    WINDOW series AS (PARTITION BY ticker, source ORDER BY quote_date)
), moves AS (
    SELECT *,
        close::DOUBLE / nullif(previous_close, 0)::DOUBLE - 1 AS daily_return,
        greatest(close - previous_close, 0) AS rise,
        greatest(previous_close - close, 0) AS fall
    FROM steps
)
SELECT ticker, quote_date, source, open, high, low, close, volume, loaded_at, previous_close, seen, daily_return,
    CASE WHEN seen >= 5 THEN avg(close) OVER last_5 END AS ma_5,
    CASE WHEN seen >= 20 THEN avg(close) OVER last_20 END AS ma_20,
    CASE WHEN count(daily_return) OVER last_20 = 20 THEN stddev_samp(daily_return) OVER last_20 END AS volatility_20,
    CASE WHEN seen <= 14 THEN NULL WHEN sum(fall) OVER last_14 = 0 THEN 100
        ELSE 100 * (sum(rise) OVER last_14)::DOUBLE / (sum(rise + fall) OVER last_14)::DOUBLE END AS rsi_14,
    CASE WHEN seen >= 20 THEN avg(volume) OVER last_20 END AS mean_volume_20,
    CASE WHEN seen >= 20 THEN volume / nullif(avg(volume) OVER last_20, 0) END AS volume_ratio,
    (high - low)::DOUBLE / nullif(close, 0)::DOUBLE AS hl_range,
    (open - previous_close)::DOUBLE / nullif(previous_close, 0)::DOUBLE AS gap
FROM moves
WINDOW last_5 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS 4 PRECEDING),
    last_14 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS 13 PRECEDING),
    last_20 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS 19 PRECEDING)
