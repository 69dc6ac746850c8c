SELECT ticker, quote_date, source, volatility_20 FROM {{quote_indicators}}
