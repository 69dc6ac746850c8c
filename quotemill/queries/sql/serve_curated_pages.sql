SELECT read_id,
    (row_number() OVER (
        PARTITION BY read_id
        ORDER BY CASE WHEN anomalies_only THEN round(score, 6) END DESC,
            CASE WHEN anomalies_only IS NOT TRUE THEN d.quote_date END DESC, d.ticker, d.source, d.quote_date
    ))::INT AS place,
    d.ticker, strftime(d.quote_date, '%Y-%m-%dT%H:%M:%S') AS quote_date, d.source, open, high, low, close, volume,
    daily_return, ma_5, ma_20, volatility_20, rsi_14, volume_ratio, hl_range, gap, score, is_anomaly
FROM read_requests r JOIN {{scored_documents}} d
    ON (coalesce(r.ticker, '') = '' OR upper(r.ticker) = d.ticker) AND (anomalies_only IS NOT TRUE OR is_anomaly)
WHERE endpoint = 'curated' AND coalesce(page_limit, 50) BETWEEN 1 AND 500
QUALIFY place <= coalesce(page_limit, 50)
