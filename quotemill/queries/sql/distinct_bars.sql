-- The vendor's bars without exact repeats, under their normal ticker.
SELECT DISTINCT * REPLACE (upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS ticker) FROM feed_bars
