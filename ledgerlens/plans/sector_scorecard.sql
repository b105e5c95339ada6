-- Per sector: rank by paid, medal, taxpayers, amounts, rate, band, paid per taxpayer, share.
WITH g AS (
  SELECT SECTOR_NAME AS sector_name,
         CAST(SUM(COALESCE(NAC, 0)) AS DECIMAL(38,2)) AS accrued,
         CAST(SUM(COALESCE(UPL, 0)) AS DECIMAL(38,2)) AS paid,
         COUNT(DISTINCT JSHSHIR_ANON) AS taxpayers, MIN(line_no) AS first_line
  FROM dash_facts GROUP BY SECTOR_NAME),
r AS (
  SELECT *, CASE WHEN accrued > 0 THEN CAST(paid AS DOUBLE) / CAST(accrued AS DOUBLE) * 100 ELSE 0 END AS rate,
         CAST(row_number() OVER (ORDER BY paid DESC, first_line) AS INTEGER) AS rank,
         SUM(paid) OVER () AS total
  FROM g)
SELECT rank, CASE rank WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END AS medal,
       sector_name, CAST(taxpayers AS BIGINT) AS taxpayers, accrued, paid, rate,
       CASE WHEN rate > 86 THEN 'high' WHEN rate > 84 THEN 'mid' ELSE 'low' END AS band,
       CASE WHEN taxpayers > 0 THEN CAST(paid AS DOUBLE) / CAST(taxpayers AS DOUBLE) ELSE 0 END AS paid_per_taxpayer,
       CASE WHEN total <> 0 THEN CAST(paid AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS share
FROM r ORDER BY rank
