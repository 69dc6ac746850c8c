WITH latest AS (
    SELECT ticker, quote_date, 'api' AS source, volume,
        open::VARCHAR::DECIMAL(38, 24)::DECIMAL(14, 4) AS open, high::VARCHAR::DECIMAL(38, 24)::DECIMAL(14, 4) AS high,
        low::VARCHAR::DECIMAL(38, 24)::DECIMAL(14, 4) AS low, close::VARCHAR::DECIMAL(38, 24)::DECIMAL(14, 4) AS close
    FROM {{sound_bars}}
    QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY fetched_at DESC, run_id DESC, seq DESC) = 1
)
SELECT ticker, quote_date, source,
    coalesce(l.open, s.open) AS open, coalesce(l.high, s.high) AS high, coalesce(l.low, s.low) AS low,
    coalesce(l.close, s.close) AS close, coalesce(l.volume, s.volume) AS volume,
    CASE WHEN s.close IS NULL THEN 'inserted'
        WHEN l.open <> s.open OR l.high <> s.high OR l.low <> s.low OR l.close <> s.close OR l.volume <> s.volume
        THEN 'updated' ELSE 'unchanged' END AS outcome
FROM staged_quotes s FULL JOIN latest l USING (ticker, quote_date, source)
