SELECT row_number() OVER (ORDER BY ticker, source, quote_date) AS row_no,
    ticker, quote_date, source, open, high, low, close, volume
FROM staged_quotes
