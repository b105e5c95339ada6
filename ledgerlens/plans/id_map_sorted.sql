-- Raw ids numbered in ascending code-point order, with their pseudonyms.
WITH ids AS (
  SELECT JSHSHIR AS raw_id FROM ledger_rows WHERE JSHSHIR IS NOT NULL
  UNION SELECT JSHSHIR FROM balance_rows WHERE JSHSHIR IS NOT NULL),
n AS (SELECT raw_id, CAST(row_number() OVER (ORDER BY raw_id COLLATE "binary") AS BIGINT) AS seq FROM ids)
SELECT raw_id, seq, printf('YTT_%06d', seq) AS taxpayer_id
FROM n
