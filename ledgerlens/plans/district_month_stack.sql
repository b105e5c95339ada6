-- Monthly paid per month column for the first five district names alphabetically.
WITH d AS (SELECT DISTINCT DISTRICT_NAME AS district_name FROM dash_facts WHERE DISTRICT_NAME IS NOT NULL
           ORDER BY district_name LIMIT 5)
SELECT d.district_name,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 1 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_01,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 2 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_02,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 3 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_03,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 4 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_04,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 5 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_05,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 6 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_06,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 7 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_07,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 8 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_08,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 9 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_09,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 10 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_10,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 11 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_11,
  CAST(COALESCE(SUM(CASE WHEN f.MONTH = 12 THEN COALESCE(f.UPL, 0) END), 0) AS DECIMAL(38,2)) AS paid_12
FROM d LEFT JOIN dash_facts f ON f.DISTRICT_NAME = d.district_name
GROUP BY d.district_name ORDER BY d.district_name
