WITH questions AS (SELECT DISTINCT run_id, started_at, unnest(asked) AS ticker FROM {{asking_runs}})
SELECT ticker, count(DISTINCT run_id) AS runs_asked, count(DISTINCT run_id) FILTER (seq IS NOT NULL) AS runs_answered,
    count(seq) AS bars, max(started_at) FILTER (seq IS NOT NULL) AS last_answered_at
FROM questions LEFT JOIN {{distinct_bars}} USING (run_id, ticker)
GROUP BY ticker
