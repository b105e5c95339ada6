-- Long ledger with raw ids replaced by their sorted pseudonyms.
WITH ids AS (
  SELECT JSHSHIR AS raw_id FROM ledger_rows WHERE JSHSHIR IS NOT NULL
  UNION SELECT JSHSHIR FROM balance_rows WHERE JSHSHIR IS NOT NULL),
n AS (SELECT raw_id, row_number() OVER (ORDER BY raw_id COLLATE "binary") AS seq FROM ids),
m AS (SELECT raw_id, printf('YTT_%06d', seq) AS taxpayer_id FROM n)
SELECT m.taxpayer_id AS JSHSHIR, l.NS10_CODE, l.NS11_CODE, l.NA2_CODE, l.MONTH, l.NAC, l.UPL, l.F_I_SH, l.ADDRESS
FROM ledger_rows l LEFT JOIN m ON l.JSHSHIR = m.raw_id
