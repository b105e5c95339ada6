-- Monthly paid as a percentage of the twelve-month mean.
WITH m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
g AS (
  SELECT MONTH AS month, SUM(COALESCE(UPL, 0)) AS paid
  FROM dash_facts WHERE MONTH BETWEEN 1 AND 12 GROUP BY MONTH),
j AS (SELECT m.month, CAST(COALESCE(g.paid, 0) AS DECIMAL(38,2)) AS paid FROM m LEFT JOIN g USING (month)),
s AS (SELECT CAST(SUM(paid) AS DOUBLE) / 12.0 AS mean FROM j)
SELECT month, paid,
       CASE WHEN s.mean > 0 THEN CAST(paid AS DOUBLE) / s.mean * 100 ELSE 100 END AS "index"
FROM j, s ORDER BY month
