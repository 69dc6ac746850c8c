SELECT ticker, quote_date, source, mean_volume_20, volume_ratio FROM {{quote_indicators}}
