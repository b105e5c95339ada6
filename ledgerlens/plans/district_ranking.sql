-- Flagship district table: rank by rate, medal, population, taxpayers, amounts, share, status.
WITH g AS (
  SELECT DISTRICT_NAME AS district_name,
         CAST(SUM(COALESCE(NAC, 0)) AS DECIMAL(38,2)) AS accrued,
         CAST(SUM(COALESCE(UPL, 0)) AS DECIMAL(38,2)) AS paid,
         COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers, MIN(line_no) AS first_line
  FROM dash_facts GROUP BY DISTRICT_NAME),
f AS (
  SELECT DISTRICT_NAME, POPULATION, GDP_SHARE FROM dash_facts
  QUALIFY row_number() OVER (PARTITION BY DISTRICT_NAME ORDER BY line_no) = 1),
r AS (
  SELECT g.*, f.POPULATION AS population, f.GDP_SHARE AS gdp_share,
         CASE WHEN accrued > 0 THEN CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS rate
  FROM g JOIN f ON g.district_name IS NOT DISTINCT FROM f.DISTRICT_NAME),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY rate DESC, first_line) AS INTEGER) AS rank FROM r)
SELECT rank,
       CASE rank WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END AS medal,
       district_name, population, CAST(taxpayers AS BIGINT) AS taxpayers, accrued, paid, rate, gdp_share,
       CASE WHEN rate >= 86 THEN 'A''lo' WHEN rate >= 84 THEN 'Yaxshi' ELSE 'O''rtacha' END AS status
FROM k ORDER BY rank
