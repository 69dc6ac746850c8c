SELECT ticker, source, quote_date::DATE AS quote_day,
    arg_min(open, quote_date) AS open, max(high) AS high, min(low) AS low, arg_max(close, quote_date) AS close,
    sum(volume)::DECIMAL(38, 0) AS volume, count(*) AS bars
FROM staged_quotes
GROUP BY ALL
