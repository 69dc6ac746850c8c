SELECT ticker, quote_date, source, daily_return, ma_5, ma_20, volatility_20, rsi_14, volume_ratio, hl_range, gap,
    score, is_anomaly
FROM {{scored_documents}}
