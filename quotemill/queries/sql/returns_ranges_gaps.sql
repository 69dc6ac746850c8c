SELECT ticker, quote_date, source, daily_return, gap, hl_range FROM {{quote_indicators}}
