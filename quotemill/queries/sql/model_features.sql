SELECT ticker, quote_date, source, daily_return, volatility_20, rsi_14 / 100 AS rsi_norm, volume_ratio, hl_range, gap,
    ma_5 / ma_20 AS ma_ratio, close / ma_20 AS price_to_ma20
FROM {{build_curated}}
WHERE ma_5 <> 0 AND ma_20 <> 0
