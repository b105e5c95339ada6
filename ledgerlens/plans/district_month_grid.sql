-- Paid per district name and month, zero-filled.
WITH d AS (SELECT DISTINCT DISTRICT_NAME AS district_name FROM dash_facts WHERE DISTRICT_NAME IS NOT NULL),
m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
g AS (SELECT DISTRICT_NAME AS district_name, MONTH AS month, SUM(COALESCE(UPL, 0)) AS paid
      FROM dash_facts WHERE DISTRICT_NAME IS NOT NULL AND MONTH BETWEEN 1 AND 12 GROUP BY 1, 2)
SELECT d.district_name, m.month, CAST(COALESCE(g.paid, 0) AS DECIMAL(38,2)) AS paid
FROM d CROSS JOIN m LEFT JOIN g ON g.district_name = d.district_name AND g.month = m.month
