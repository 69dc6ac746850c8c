SELECT ticker, quote_date, source, open, high, low, close, volume
FROM {{build_curated}}
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quote_date DESC, source DESC) = 1
