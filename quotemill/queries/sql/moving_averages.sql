SELECT ticker, quote_date, source, ma_5, ma_20 FROM {{quote_indicators}}
