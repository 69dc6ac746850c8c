SELECT ticker, quote_date, source, q.previous_close, q.close, d.daily_return, d.gap, d.volume_ratio, score, is_anomaly
FROM {{quote_indicators}} q JOIN {{scored_documents}} d USING (ticker, quote_date, source)
WHERE q.previous_close > 0 AND q.close BETWEEN 0.4 * q.previous_close AND 0.5 * q.previous_close
