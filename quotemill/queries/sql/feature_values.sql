-- One row per document and model feature.
SELECT ticker, quote_date, source, unnest(range(1, 9))::INT AS feature_no,
    unnest(['daily_return', 'volatility_20', 'rsi_norm', 'volume_ratio',
        'hl_range', 'gap', 'ma_ratio', 'price_to_ma20'])
        AS feature,
    unnest([daily_return, volatility_20, rsi_norm, volume_ratio, hl_range, gap, ma_ratio, price_to_ma20]) AS amount
FROM {{model_features}}
