SELECT ticker, quote_date, source, lag(quote_date) OVER series AS previous_date,
    (quote_date::DATE - (lag(quote_date) OVER series)::DATE)::INT AS gap_days,
    close::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE - 1 AS close_change
FROM staged_quotes
WINDOW series AS (PARTITION BY ticker, source ORDER BY quote_date)
QUALIFY gap_days > 4
