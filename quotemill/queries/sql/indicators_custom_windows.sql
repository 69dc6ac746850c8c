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
SELECT ticker, quote_date, source, daily_return,
    avg(close) OVER last_10 AS ma_short,
    avg(close) OVER last_50 AS ma_long,
    stddev_samp(daily_return) OVER last_30 AS volatility,
    CASE WHEN sum(fall) OVER last_21 = 0 THEN 100
        ELSE 100 * (sum(rise) OVER last_21)::DOUBLE / (sum(rise + fall) OVER last_21)::DOUBLE END AS rsi,
    volume / avg(volume) OVER last_30 AS volume_ratio,
    (high - low)::DOUBLE / close::DOUBLE AS hl_range,
    (open - previous_close)::DOUBLE / previous_close::DOUBLE AS gap
FROM moves
WINDOW last_10 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS 9 PRECEDING),
    last_21 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS 20 PRECEDING),
    last_30 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS 29 PRECEDING),
    last_50 AS (PARTITION BY ticker, source ORDER BY quote_date ROWS 49 PRECEDING)
QUALIFY seen >= 50 AND close <> 0 AND count(daily_return) OVER last_30 = 30 AND sum(volume) OVER last_30 <> 0
