-- Accrued and paid per calendar month, twelve rows.
WITH m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
g AS (
  SELECT MONTH AS month, SUM(COALESCE(NAC, 0)) AS accrued, SUM(COALESCE(UPL, 0)) AS paid
  FROM dash_facts WHERE MONTH BETWEEN 1 AND 12 GROUP BY MONTH)
SELECT m.month,
       CAST(COALESCE(g.accrued, 0) AS DECIMAL(38,2)) AS accrued,
       CAST(COALESCE(g.paid, 0) AS DECIMAL(38,2)) AS paid
FROM m LEFT JOIN g USING (month) ORDER BY m.month
