-- Taxpayer, tax and district groups of the published sole-proprietor ledger with fewer than 5 rows.
WITH ids AS (
  SELECT JSHSHIR AS raw_id FROM ledger_rows WHERE JSHSHIR IS NOT NULL
  UNION SELECT JSHSHIR FROM balance_rows WHERE JSHSHIR IS NOT NULL),
n AS (SELECT raw_id, row_number() OVER (ORDER BY raw_id COLLATE "binary") AS seq FROM ids),
m AS (SELECT raw_id, printf('YTT_%06d', seq) AS taxpayer_id FROM n),
sole AS (SELECT m.taxpayer_id AS JSHSHIR, l.NA2_CODE, l.NS11_CODE
         FROM ledger_rows l LEFT JOIN m ON l.JSHSHIR = m.raw_id WHERE l.NA2_CODE IN (100, 46, 51, 130))
SELECT JSHSHIR, NA2_CODE, NS11_CODE, CAST(COUNT(*) AS BIGINT) AS rows FROM sole
WHERE JSHSHIR IS NOT NULL AND NA2_CODE IS NOT NULL AND NS11_CODE IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) < 5
