SELECT ticker, quote_date, source,
    open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close, volume,
    daily_return, ma_5, ma_20, volatility_20, rsi_14, volume_ratio, hl_range, gap
FROM {{quote_indicators}}
WHERE daily_return + ma_5 + ma_20 + volatility_20 + rsi_14 + volume_ratio + hl_range + gap IS NOT NULL
