SELECT ticker, quote_date, source, score, threshold, is_anomaly FROM {{scored_documents}}
