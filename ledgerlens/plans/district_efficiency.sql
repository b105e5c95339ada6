-- Collection rate per district name, ranked, strict band.
WITH g AS (
  SELECT DISTRICT_NAME AS district_name, SUM(COALESCE(NAC, 0)) AS accrued,
         SUM(COALESCE(UPL, 0)) AS paid, MIN(line_no) AS first_line
  FROM dash_facts GROUP BY DISTRICT_NAME),
r AS (
  SELECT district_name, first_line,
         CASE WHEN accrued > 0 THEN CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS rate
  FROM g)
SELECT district_name, CAST(row_number() OVER (ORDER BY rate DESC, first_line) AS INTEGER) AS rank, rate,
       CASE WHEN rate > 86 THEN 'high' WHEN rate > 84 THEN 'mid' ELSE 'low' END AS band
FROM r ORDER BY rank
