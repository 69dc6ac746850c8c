SELECT feature_no, feature, count(*) AS row_count, avg(amount) AS feature_mean,
    CASE WHEN min(amount) = max(amount) THEN 1 ELSE stddev_pop(amount) END AS feature_scale
FROM {{feature_values}}
GROUP BY feature_no, feature
