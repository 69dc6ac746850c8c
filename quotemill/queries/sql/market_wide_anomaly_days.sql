SELECT quote_date::DATE AS quote_day, count(DISTINCT ticker) AS tickers,
    count(DISTINCT ticker) FILTER (is_anomaly) AS flagged_tickers, flagged_tickers / tickers AS flagged_share,
    first(ticker ORDER BY round(score, 6) DESC, ticker) AS worst_ticker, max(score) AS worst_score
FROM {{scored_documents}}
WHERE score IS NOT NULL
GROUP BY quote_day
HAVING flagged_tickers >= 2
