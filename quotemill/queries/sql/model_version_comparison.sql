WITH flags AS MATERIALIZED (
    SELECT ticker, quote_date, source, model_id, previous_model_id, score, score > threshold AS flagged
    FROM {{reconstructions}}
)
SELECT n.model_id, n.previous_model_id, count(*) AS scored, count(*) FILTER (n.flagged) AS anomalies,
    avg(n.score) AS mean_score,
    sum((n.flagged > o.flagged)::INT)::BIGINT AS gained, sum((n.flagged < o.flagged)::INT)::BIGINT AS lost
FROM flags n LEFT JOIN flags o
    ON o.model_id = n.previous_model_id AND o.ticker = n.ticker AND o.quote_date = n.quote_date AND o.source = n.source
GROUP BY n.model_id, n.previous_model_id
