SELECT ticker, quote_date, run_id, fetched_at, open, high, low, close, volume
FROM {{sound_bars}}
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY fetched_at, run_id, seq) = 1
