-- Seven taxes with the most paid, shares of those seven.
WITH g AS (
  SELECT concat_ws(' - ', CAST(TAX_CODE AS VARCHAR), TAX_NAME) AS label,
         CAST(SUM(COALESCE(UPL, 0)) AS DECIMAL(38,2)) AS paid, MIN(line_no) AS first_line
  FROM dash_facts GROUP BY 1),
r AS (SELECT label, paid, CAST(row_number() OVER (ORDER BY paid DESC, first_line) AS INTEGER) AS rank FROM g),
k AS (SELECT * FROM r WHERE rank <= 7)
SELECT rank, label, paid,
       CASE WHEN SUM(paid) OVER () <> 0 THEN CAST(paid AS DOUBLE) / CAST(SUM(paid) OVER () AS DOUBLE) * 100 END AS share
FROM k ORDER BY rank
