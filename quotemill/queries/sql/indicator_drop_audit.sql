WITH staged AS (SELECT ticker, source, count(*) AS staged_rows FROM staged_quotes GROUP BY ALL),
built AS (SELECT ticker, source, count(*) AS built_rows FROM {{build_curated}} GROUP BY ALL)
SELECT ticker, source, staged_rows, least(staged_rows, 20) AS warmup_rows,
    staged_rows - least(staged_rows, 20) - coalesce(built_rows, 0) AS undefined_rows,
    coalesce(built_rows, 0) AS documents
FROM staged LEFT JOIN built USING (ticker, source)
