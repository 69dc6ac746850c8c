SELECT CASE WHEN grouping(source) = 1 THEN 'all' ELSE 'source' END AS scope, coalesce(source, '') AS source,
    count(*) AS row_count, count(DISTINCT ticker) AS tickers,
    min(quote_date) AS first_date, max(quote_date) AS last_date,
    count(*) FILTER (close IS NULL OR volume IS NULL) AS null_rows
FROM staged_quotes
GROUP BY ROLLUP (source)
