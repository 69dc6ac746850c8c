-- The polls with their list of normal tickers.
SELECT *, list_filter(
    list_transform(
        string_split(coalesce(tickers, ''), ','),
        lambda piece: upper(regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))),
    lambda piece: piece <> '') AS asked
FROM feed_runs
