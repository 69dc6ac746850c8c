SELECT ticker, quote_date, source, rsi_14 FROM {{quote_indicators}}
