SELECT ticker, count(*) AS pairs, min(quote_date) AS first_date, max(quote_date) AS last_date,
    count(*) FILTER (a.open <> b.open OR a.high <> b.high OR a.low <> b.low OR a.close <> b.close) AS price_mismatches,
    count(*) FILTER (a.volume <> b.volume) AS volume_mismatches,
    max(abs(a.close - b.close))::DECIMAL(15, 4) AS max_close_difference
FROM staged_quotes a JOIN staged_quotes b USING (ticker, quote_date)
WHERE a.source = 'dataset' AND b.source = 'api'
GROUP BY ticker
