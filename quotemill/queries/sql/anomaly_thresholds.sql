WITH scores AS MATERIALIZED (SELECT score FROM {{scored_documents}}),
thresholds AS (
    SELECT unnest([0.005, 0.01, 0.02, 0.05])::DECIMAL(4, 3) AS contamination,
        unnest(quantile_cont(score, [0.995, 0.99, 0.98, 0.95])) AS threshold, count(score) AS scored
    FROM scores
)
SELECT *, (SELECT count(*) FROM scores WHERE score > threshold) AS flagged FROM thresholds
