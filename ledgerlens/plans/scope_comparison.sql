-- Rows, taxpayers, amounts and collection rate of the two tax scopes.
WITH s AS (
  SELECT 'sole' AS scope, * FROM ledger_rows WHERE NA2_CODE IN (100, 46, 51, 130)
  UNION ALL
  SELECT 'full', * FROM ledger_rows
  WHERE NA2_CODE IN (1, 32, 38, 46, 47, 51, 99, 100, 130, 134, 172, 181, 182, 186, 199)),
g AS (
  SELECT scope, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT JSHSHIR) AS BIGINT) AS taxpayers,
         CAST(SUM(COALESCE(NAC, 0)) AS DECIMAL(38,2)) AS accrued,
         CAST(SUM(COALESCE(UPL, 0)) AS DECIMAL(38,2)) AS paid
  FROM s GROUP BY scope)
SELECT scope, rows, taxpayers, accrued, paid,
       CASE WHEN accrued > 0 THEN CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS rate
FROM g
