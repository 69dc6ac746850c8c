WITH curated AS MATERIALIZED (SELECT ticker, is_anomaly FROM {{scored_documents}}),
metrics (zone, metric, detail, amount) AS (
    SELECT 'raw', 'objects', '', count(*) FROM raw_objects
    UNION ALL SELECT 'raw', 'bytes', '', coalesce(sum(strlen(body)), 0)::BIGINT FROM raw_objects
    UNION ALL SELECT 'raw', 'objects_by_prefix', split_part(object_key, '/', 1), count(*) FROM raw_objects GROUP BY 3
    UNION ALL SELECT 'staging', 'rows', '', count(*) FROM staged_quotes
    UNION ALL SELECT 'staging', 'tickers', '', count(DISTINCT ticker) FROM staged_quotes
    UNION ALL SELECT 'staging', 'rows_by_source', source, count(*) FROM staged_quotes GROUP BY 3
    UNION ALL SELECT 'curated', 'documents', '', count(*) FROM curated
    UNION ALL SELECT 'curated', 'tickers', '', count(DISTINCT ticker) FROM curated
    UNION ALL SELECT 'curated', 'anomalies', '', count(*) FILTER (is_anomaly) FROM curated
    UNION ALL SELECT 'curated', 'anomaly_rate', '',
        coalesce((20000 * count(*) FILTER (is_anomaly) + count(*)) // nullif(2 * count(*), 0), 0) * 0.0001 FROM curated
)
SELECT * REPLACE (amount::DECIMAL(24, 4) AS amount) FROM metrics
