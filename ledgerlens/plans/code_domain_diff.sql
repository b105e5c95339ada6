-- Tax codes present but not sole-proprietor codes, and sole-proprietor codes never present.
SELECT 'unexpected' AS kind, NA2_CODE AS code, CAST(COUNT(*) AS BIGINT) AS rows FROM ledger_rows
WHERE NA2_CODE IS NOT NULL AND NA2_CODE NOT IN (100, 46, 51, 130) GROUP BY NA2_CODE
UNION ALL
SELECT 'missing', CAST(c AS INTEGER), CAST(0 AS BIGINT)
FROM (VALUES (100), (46), (51), (130)) t(c)
WHERE c NOT IN (SELECT NA2_CODE FROM ledger_rows WHERE NA2_CODE IS NOT NULL)
