-- Every document with its anomaly block under the current model.
SELECT d.*, model_id, score, threshold, score > threshold AS is_anomaly
FROM {{build_curated}} d
LEFT JOIN (SELECT * FROM {{reconstructions}} WHERE is_current) USING (ticker, quote_date, source)
