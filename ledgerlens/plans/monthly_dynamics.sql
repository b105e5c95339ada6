-- Monthly accrued, paid, collection rate and distinct taxpayers, twelve rows.
WITH m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
g AS (
  SELECT MONTH AS month, SUM(COALESCE(NAC, 0)) AS accrued, SUM(COALESCE(UPL, 0)) AS paid,
         COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers
  FROM dash_facts WHERE MONTH BETWEEN 1 AND 12 GROUP BY MONTH),
j AS (
  SELECT m.month, CAST(COALESCE(g.accrued, 0) AS DECIMAL(38,2)) AS accrued,
         CAST(COALESCE(g.paid, 0) AS DECIMAL(38,2)) AS paid, COALESCE(g.taxpayers, 0) AS taxpayers
  FROM m LEFT JOIN g USING (month))
SELECT month, accrued, paid,
       CASE WHEN accrued > 0 THEN CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS rate,
       CAST(taxpayers AS BIGINT) AS taxpayers
FROM j ORDER BY month
