SELECT max(model_id) AS model_id, count(*) AS documents, count(score) AS scored,
    count(*) FILTER (is_anomaly) AS anomalies, count(*) FILTER (is_anomaly) / nullif(count(score), 0) AS anomaly_share,
    avg(score) AS mean_score, median(score) AS median_score, max(score) AS max_score
FROM {{scored_documents}}
