SELECT ticker, quote_date, source, feature, z[feature_no] AS standardized, y[feature_no] AS reconstructed,
    pow(z[feature_no] - y[feature_no], 2) / (8 * score) AS error_share
FROM {{reconstructions}} JOIN {{feature_values}} USING (ticker, quote_date, source)
WHERE is_current AND score > threshold
