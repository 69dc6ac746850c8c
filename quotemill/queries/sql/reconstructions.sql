-- Every document that can be scored under every stored model: its inputs z, outputs y and score.
WITH models AS (
    SELECT *, row_number() OVER (ORDER BY trained_at DESC, model_id DESC) = 1 AS is_current,
        lag(model_id) OVER (ORDER BY trained_at, model_id) AS previous_model_id
    FROM model_artifacts
), inputs AS (
    SELECT *, [daily_return, volatility_20, rsi_norm, volume_ratio, hl_range, gap, ma_ratio, price_to_ma20] AS x
    FROM {{model_features}}, models
), layer_0 AS (
    SELECT *, [(x[i] - means[i]) / scales[i] FOR i IN range(1, 9)] AS z FROM inputs
), layer_1 AS (
    SELECT *, [greatest(biases[1][j] + list_sum([z[i] * weights[1][i][j] FOR i IN range(1, 9)]), 0)
        FOR j IN range(1, 7)] AS a
    FROM layer_0
), layer_2 AS (
    SELECT *, [greatest(biases[2][j] + list_sum([a[i] * weights[2][i][j] FOR i IN range(1, 7)]), 0)
        FOR j IN range(1, 4)] AS b
    FROM layer_1
), layer_3 AS (
    SELECT *, [greatest(biases[3][j] + list_sum([b[i] * weights[3][i][j] FOR i IN range(1, 4)]), 0)
        FOR j IN range(1, 7)] AS c
    FROM layer_2
), layer_4 AS (
    SELECT *, [biases[4][j] + list_sum([c[i] * weights[4][i][j] FOR i IN range(1, 7)]) FOR j IN range(1, 9)] AS y
    FROM layer_3
)
SELECT ticker, quote_date, source, model_id, previous_model_id, is_current, threshold, z, y,
    list_avg([pow(z[i] - y[i], 2) FOR i IN range(1, 9)]) AS score
FROM layer_4
