-- One account per taxpayer of both long extracts under its sorted pseudonym.
WITH l AS (
  SELECT JSHSHIR AS id, COUNT(*) AS charges, SUM(COALESCE(NAC, 0)) AS accrued, SUM(COALESCE(UPL, 0)) AS paid
  FROM ledger_rows WHERE JSHSHIR IS NOT NULL GROUP BY JSHSHIR),
b AS (
  SELECT JSHSHIR AS id, COUNT(*) AS balances, SUM(COALESCE(QARZ_SALDO, 0)) AS debt, SUM(COALESCE(PENYA, 0)) AS penalty,
         SUM(COALESCE(ORTIQCHA, 0)) AS overpaid
  FROM balance_rows WHERE JSHSHIR IS NOT NULL GROUP BY JSHSHIR)
SELECT printf('YTT_%06d', row_number() OVER (ORDER BY id COLLATE "binary")) AS JSHSHIR,
       COALESCE(charges, 0) AS charges, COALESCE(accrued, 0) AS accrued, COALESCE(paid, 0) AS paid,
       COALESCE(balances, 0) AS balances, COALESCE(debt, 0) AS debt, COALESCE(penalty, 0) AS penalty, COALESCE(overpaid, 0) AS overpaid
FROM l FULL JOIN b USING (id)
