-- Sorted distinct districts, sectors and regimes.
WITH v AS (
  SELECT DISTINCT 'district' AS dimension, DISTRICT_NAME AS value FROM dash_facts WHERE DISTRICT_NAME IS NOT NULL
  UNION SELECT DISTINCT 'sector', SECTOR_NAME FROM dash_facts WHERE SECTOR_NAME IS NOT NULL
  UNION SELECT DISTINCT 'regime', REGIME_NAME FROM dash_facts WHERE REGIME_NAME IS NOT NULL)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM v ORDER BY dimension, position
