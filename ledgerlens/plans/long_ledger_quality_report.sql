-- Audit findings of the published sole-proprietor ledger.
WITH ids AS (
  SELECT JSHSHIR AS raw_id FROM ledger_rows WHERE JSHSHIR IS NOT NULL
  UNION SELECT JSHSHIR FROM balance_rows WHERE JSHSHIR IS NOT NULL),
n AS (SELECT raw_id, row_number() OVER (ORDER BY raw_id COLLATE "binary") AS seq FROM ids),
m AS (SELECT raw_id, printf('YTT_%06d', seq) AS taxpayer_id FROM n),
sole AS (SELECT m.taxpayer_id AS JSHSHIR, l.NS10_CODE, l.NS11_CODE, l.NA2_CODE, l.MONTH, l.NAC, l.UPL,
                CAST(2026 AS INTEGER) AS YEAR, d.name AS DISTRICT_NAME
         FROM ledger_rows l LEFT JOIN m ON l.JSHSHIR = m.raw_id LEFT JOIN districts d ON d.code = l.NS11_CODE
         WHERE l.NA2_CODE IN (100, 46, 51, 130)),
small AS (SELECT COUNT(*) AS value FROM (
  SELECT 1 FROM sole WHERE JSHSHIR IS NOT NULL AND NA2_CODE IS NOT NULL AND NS11_CODE IS NOT NULL
  GROUP BY JSHSHIR, NA2_CODE, NS11_CODE HAVING COUNT(*) < 5)),
nulls AS (
  UNPIVOT (SELECT COUNT(*) - COUNT(JSHSHIR) AS JSHSHIR, COUNT(*) - COUNT(NS10_CODE) AS NS10_CODE,
                  COUNT(*) - COUNT(NS11_CODE) AS NS11_CODE, COUNT(*) - COUNT(NA2_CODE) AS NA2_CODE,
                  COUNT(*) - COUNT(MONTH) AS MONTH, COUNT(*) - COUNT(NAC) AS NAC, COUNT(*) - COUNT(UPL) AS UPL,
                  COUNT(*) - COUNT(YEAR) AS YEAR, COUNT(*) - COUNT(DISTRICT_NAME) AS DISTRICT_NAME FROM sole)
  ON COLUMNS(*) INTO NAME subject VALUE value)
SELECT 'small_groups' AS "check", CAST(NULL AS VARCHAR) AS subject, CAST(value AS BIGINT) AS value FROM small
UNION ALL
SELECT 'null_count', subject, CAST(value AS BIGINT) FROM nulls WHERE value > 0
UNION ALL
SELECT DISTINCT 'extra_code', CAST(NA2_CODE AS VARCHAR), CAST(1 AS BIGINT) FROM sole
WHERE NA2_CODE IS NOT NULL AND NA2_CODE NOT IN (100, 46, 51, 130)
UNION ALL
SELECT 'missing_code', CAST(c AS VARCHAR), CAST(1 AS BIGINT) FROM (VALUES (100), (46), (51), (130)) t(c)
WHERE c NOT IN (SELECT NA2_CODE FROM sole WHERE NA2_CODE IS NOT NULL)
UNION ALL
SELECT DISTINCT 'unmapped_district', CAST(NS11_CODE AS VARCHAR), CAST(1 AS BIGINT) FROM sole
WHERE NS11_CODE IS NOT NULL AND NS11_CODE NOT IN (SELECT code FROM districts)
