WITH blocks AS (
    SELECT * FROM {{reconstructions}}
    WHERE IF(ticker IN ('XQZ-IDX', 'MWXWKH', 'NWNKWW', 'UNLISTED'), is_current, previous_model_id IS NULL)
)
SELECT ticker, quote_date, source, model_id, score, threshold, score > threshold AS is_anomaly
FROM {{build_curated}} LEFT JOIN blocks USING (ticker, quote_date, source)
