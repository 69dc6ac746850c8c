SELECT read_id,
    (row_number() OVER (PARTITION BY read_id ORDER BY q.quote_date DESC, q.ticker, q.source)
        - coalesce(page_offset, 0))::INT AS place,
    q.ticker, strftime(q.quote_date, '%Y-%m-%dT%H:%M:%S') AS quote_date, q.source,
    open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close, volume
FROM read_requests r JOIN staged_quotes q
    ON (coalesce(r.ticker, '') = '' OR upper(r.ticker) = q.ticker) AND coalesce(r.source = q.source, true)
WHERE endpoint = 'staging' AND coalesce(page_limit, 50) BETWEEN 1 AND 1000 AND coalesce(page_offset, 0) >= 0
    AND coalesce(r.source IN ('dataset', 'api'), true)
QUALIFY place BETWEEN 1 AND coalesce(page_limit, 50)
