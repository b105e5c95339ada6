-- Per district of the published balance lines: lines, taxpayers, debtors, debt and penalty.
WITH lpos AS (SELECT CASE WHEN x.JSHSHIR IS NULL OR isnan(x.JSHSHIR) THEN NULL ELSE CAST(CAST(trunc(x.JSHSHIR) AS BIGINT) AS VARCHAR) END AS raw_id, 0 AS part, x.source_file, x.source_row
             FROM nac_upl_wide x WHERE x.Boshqarma = 26),
bpos AS (SELECT CASE WHEN y.JSHSHIR IS NULL OR isnan(y.JSHSHIR) THEN NULL ELSE CAST(CAST(trunc(y.JSHSHIR) AS BIGINT) AS VARCHAR) END AS raw_id, 1 AS part, y.source_file, y.source_row
             FROM pochta_balances y WHERE y.Boshqarma_kodi = 26),
pos AS (SELECT * FROM lpos UNION ALL SELECT * FROM bpos),
f AS (SELECT * FROM pos WHERE raw_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY part, source_file, source_row) = 1),
m AS (SELECT raw_id, CAST(row_number() OVER (ORDER BY part, source_file, source_row) AS BIGINT) AS seq FROM f),
balances AS (
  SELECT printf('YTT_%06d', m.seq) AS JSHSHIR, CAST(26 AS INTEGER) AS NS10_CODE,
         CAST(y.Inspeksiya_kodi + 2600 AS INTEGER) AS NS11_CODE, y.Soliq_kodi AS NA2_CODE,
         CASE WHEN y.Inspeksiya_kodi + 2600 BETWEEN 2601 AND 2612 THEN d.name END AS DISTRICT_NAME,
         CAST(COALESCE(y.Qarzdorlik, 0) AS DECIMAL(18,2)) AS QARZDORLIK, CAST(COALESCE(y.Penya, 0) AS DECIMAL(18,2)) AS PENYA
  FROM pochta_balances y LEFT JOIN m ON m.raw_id = CASE WHEN y.JSHSHIR IS NULL OR isnan(y.JSHSHIR) THEN NULL ELSE CAST(CAST(trunc(y.JSHSHIR) AS BIGINT) AS VARCHAR) END
  LEFT JOIN districts d ON d.code = y.Inspeksiya_kodi + 2600
  WHERE y.Boshqarma_kodi = 26)
SELECT DISTRICT_NAME AS district_name, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT JSHSHIR) AS BIGINT) AS taxpayers,
       CAST(COUNT(DISTINCT CASE WHEN QARZDORLIK > 0 THEN JSHSHIR END) AS BIGINT) AS debtors,
       CAST(COALESCE(SUM(QARZDORLIK), 0) AS DECIMAL(38,2)) AS debt,
       CAST(COALESCE(SUM(PENYA), 0) AS DECIMAL(38,2)) AS penalty
FROM balances GROUP BY DISTRICT_NAME
