WITH vectors AS (
    SELECT ticker, quote_date, source, list((amount - feature_mean) / feature_scale ORDER BY feature_no) AS z
    FROM {{feature_values}} JOIN {{scaler_fit}} USING (feature_no)
    GROUP BY ticker, quote_date, source
)
SELECT ticker, quote_date, source, z[1] AS daily_return, z[2] AS volatility_20, z[3] AS rsi_norm, z[4] AS volume_ratio,
    z[5] AS hl_range, z[6] AS gap, z[7] AS ma_ratio, z[8] AS price_to_ma20
FROM vectors
