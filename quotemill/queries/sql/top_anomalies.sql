SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, ticker, source, quote_date))::INT AS place,
    ticker, quote_date, source, score, daily_return, volume_ratio
FROM {{scored_documents}}
WHERE is_anomaly
QUALIFY place <= 10
