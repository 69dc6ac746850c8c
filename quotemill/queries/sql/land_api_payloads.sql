SELECT run_id, 'source_api/feed_' || strftime(started_at, '%Y%m%dT%H%M%SZ_') || run_id || '.json' AS object_key,
    array_to_string(asked, ',') AS tickers, count(*) AS record_count,
    date_trunc('second', min(bar_time)) AS first_date, date_trunc('second', max(bar_time)) AS last_date
FROM {{asking_runs}} JOIN {{distinct_bars}} USING (run_id)
WHERE len(asked) > 0
GROUP BY run_id, started_at, asked
