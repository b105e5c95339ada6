-- Published long ledger, one row per row and tax scope it falls in.
WITH ids AS (
  SELECT JSHSHIR AS raw_id FROM ledger_rows WHERE JSHSHIR IS NOT NULL
  UNION SELECT JSHSHIR FROM balance_rows WHERE JSHSHIR IS NOT NULL),
n AS (SELECT raw_id, row_number() OVER (ORDER BY raw_id COLLATE "binary") AS seq FROM ids),
m AS (SELECT raw_id, printf('YTT_%06d', seq) AS taxpayer_id FROM n),
p AS (SELECT m.taxpayer_id AS JSHSHIR, l.NS10_CODE, l.NS11_CODE, l.NA2_CODE, l.MONTH, l.NAC, l.UPL,
             CAST(2026 AS INTEGER) AS YEAR, d.name AS DISTRICT_NAME
      FROM ledger_rows l LEFT JOIN m ON l.JSHSHIR = m.raw_id LEFT JOIN districts d ON d.code = l.NS11_CODE)
SELECT 'sole' AS scope, * FROM p WHERE NA2_CODE IN (100, 46, 51, 130)
UNION ALL
SELECT 'full', * FROM p WHERE NA2_CODE IN (1, 32, 38, 46, 47, 51, 99, 100, 130, 134, 172, 181, 182, 186, 199)
