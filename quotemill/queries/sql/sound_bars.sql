-- The bars that Staging could hold.
SELECT *, bar_time AS quote_date
FROM {{distinct_bars}}
WHERE open + high + low + close + volume IS NOT NULL AND low > 0 AND try_cast(high AS DECIMAL(14, 4)) IS NOT NULL
    AND high = greatest(open, high, low, close) AND low = least(open, high, low, close) AND length(ticker) <= 10
