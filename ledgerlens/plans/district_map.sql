-- Per known district code: amounts, taxpayers, rate and map band.
WITH g AS (
  SELECT DISTRICT_CODE AS district_code,
         CAST(SUM(COALESCE(NAC, 0)) AS DECIMAL(38,2)) AS accrued,
         CAST(SUM(COALESCE(UPL, 0)) AS DECIMAL(38,2)) AS paid,
         COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers
  FROM dash_facts WHERE DISTRICT_CODE BETWEEN 2601 AND 2612 GROUP BY DISTRICT_CODE),
r AS (SELECT *, CASE WHEN accrued > 0 THEN CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS rate FROM g)
SELECT CAST(district_code AS INTEGER) AS district_code, accrued, paid, CAST(taxpayers AS BIGINT) AS taxpayers, rate,
       CAST(CASE WHEN rate >= 86 THEN 1 WHEN rate >= 85 THEN 2 WHEN rate >= 84.5 THEN 3
                 WHEN rate >= 84 THEN 4 WHEN rate >= 83.5 THEN 5 ELSE 6 END AS INTEGER) AS band
FROM r ORDER BY district_code
