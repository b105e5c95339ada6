-- Per district name: first-row population (thousands), density, distinct taxpayers.
WITH f AS (
  SELECT DISTRICT_NAME, POPULATION, DENSITY FROM dash_facts
  QUALIFY row_number() OVER (PARTITION BY DISTRICT_NAME ORDER BY line_no) = 1),
t AS (SELECT DISTRICT_NAME, COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers FROM dash_facts GROUP BY DISTRICT_NAME)
SELECT f.DISTRICT_NAME AS district_name, CAST(f.POPULATION AS DOUBLE) / 1000.0 AS population_k,
       f.DENSITY AS density, CAST(t.taxpayers AS BIGINT) AS taxpayers
FROM f JOIN t ON f.DISTRICT_NAME IS NOT DISTINCT FROM t.DISTRICT_NAME
