-- District codes of the long ledger that the district dimension does not name.
SELECT NS11_CODE, CAST(COUNT(*) AS BIGINT) AS rows FROM ledger_rows
WHERE NS11_CODE IS NOT NULL AND NS11_CODE NOT IN (SELECT code FROM districts)
GROUP BY NS11_CODE
