SELECT source, date_trunc('month', quote_date)::DATE AS quote_month, feature, count(*) AS row_count,
    avg(z[feature_no]) AS mean_z, stddev_pop(z[feature_no]) AS std_z
FROM {{reconstructions}} JOIN {{feature_values}} USING (ticker, quote_date, source)
WHERE is_current
GROUP BY ALL
