-- Balances with raw ids replaced by the shared sorted pseudonyms, name removed.
WITH ids AS (
  SELECT JSHSHIR AS raw_id FROM ledger_rows WHERE JSHSHIR IS NOT NULL
  UNION SELECT JSHSHIR FROM balance_rows WHERE JSHSHIR IS NOT NULL),
n AS (SELECT raw_id, row_number() OVER (ORDER BY raw_id COLLATE "binary") AS seq FROM ids),
m AS (SELECT raw_id, printf('YTT_%06d', seq) AS taxpayer_id FROM n)
SELECT m.taxpayer_id AS JSHSHIR, b.NS10_CODE, b.NS11_CODE, b.NA2_CODE, b.QARZ_SALDO, b.PENYA, b.ORTIQCHA
FROM balance_rows b LEFT JOIN m ON b.JSHSHIR = m.raw_id
