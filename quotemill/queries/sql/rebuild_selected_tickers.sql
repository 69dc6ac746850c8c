SELECT * FROM {{build_curated}} WHERE ticker IN ('XQZ-IDX', 'MWXWKH', 'NWNKWW', 'UNLISTED')
