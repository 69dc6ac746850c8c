SELECT (row_number() OVER (ORDER BY count(*) DESC, ticker))::INT AS place, ticker, count(*) AS anomalies
FROM {{scored_documents}}
WHERE is_anomaly
GROUP BY ticker
QUALIFY place <= 10
