-- Accrued against paid per district name, by paid descending.
WITH g AS (
  SELECT DISTRICT_NAME AS district_name,
         CAST(SUM(COALESCE(NAC, 0)) AS DECIMAL(38,2)) AS accrued,
         CAST(SUM(COALESCE(UPL, 0)) AS DECIMAL(38,2)) AS paid, MIN(line_no) AS first_line
  FROM dash_facts GROUP BY DISTRICT_NAME)
SELECT district_name, accrued, paid,
       CAST(row_number() OVER (ORDER BY paid DESC, first_line) AS INTEGER) AS rank
FROM g ORDER BY rank
