WITH latest AS (
    SELECT * FROM {{build_curated}}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quote_date DESC, source DESC) <= 20
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY quote_date, source))::INT AS point_no,
    quote_date, source, close, volume
FROM latest
