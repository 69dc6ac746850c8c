WITH ends AS (
    SELECT ticker, quote_date, count(*) AS deliveries, count(DISTINCT bar) AS versions,
        first(bar ORDER BY fetched_at, run_id, seq) AS oldest, last(bar ORDER BY fetched_at, run_id, seq) AS newest
    FROM (SELECT *, struct_pack(open, high, low, close, volume) AS bar FROM {{sound_bars}})
    GROUP BY ticker, quote_date
)
SELECT ticker, quote_date, deliveries, versions, oldest.close AS first_close, newest.close AS last_close,
    oldest.volume AS first_volume, newest.volume AS last_volume, newest.close / oldest.close - 1 AS close_change
FROM ends
WHERE oldest <> newest
