WITH states AS (
    SELECT *, CASE WHEN round(rsi_14, 6) > 70 THEN 'overbought' WHEN round(rsi_14, 6) < 30 THEN 'oversold' END AS state
    FROM {{quote_indicators}}
), runs AS (
    SELECT *, seen - row_number() OVER (PARTITION BY ticker, source, state ORDER BY quote_date) AS run
    FROM states
    WHERE state IS NOT NULL
)
SELECT ticker, source, min(quote_date) AS first_date, max(quote_date) AS last_date, state, count(*) AS bars,
    CASE WHEN state = 'overbought' THEN max(rsi_14) ELSE min(rsi_14) END AS extreme_rsi
FROM runs
GROUP BY ticker, source, state, run
