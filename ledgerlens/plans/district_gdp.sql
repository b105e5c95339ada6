-- Economic share per district name from its first non-zero row, ranked and tiered.
WITH f AS (
  SELECT DISTRICT_NAME, GDP_SHARE FROM dash_facts WHERE GDP_SHARE IS NOT NULL AND GDP_SHARE <> 0
  QUALIFY row_number() OVER (PARTITION BY DISTRICT_NAME ORDER BY line_no) = 1),
o AS (SELECT DISTRICT_NAME, MIN(line_no) AS first_line FROM dash_facts GROUP BY DISTRICT_NAME),
r AS (
  SELECT f.DISTRICT_NAME AS district_name, f.GDP_SHARE AS gdp_share,
         CAST(row_number() OVER (ORDER BY f.GDP_SHARE DESC, o.first_line) AS INTEGER) AS rank
  FROM f JOIN o ON f.DISTRICT_NAME IS NOT DISTINCT FROM o.DISTRICT_NAME)
SELECT district_name, gdp_share, rank,
       CAST(CASE WHEN rank <= 3 THEN 1 WHEN rank <= 6 THEN 2 ELSE 3 END AS INTEGER) AS tier
FROM r ORDER BY rank
