-- Pseudonymised monthly rows of the city workbook lines.
WITH lpos AS (SELECT CASE WHEN x.JSHSHIR IS NULL OR isnan(x.JSHSHIR) THEN NULL ELSE CAST(CAST(trunc(x.JSHSHIR) AS BIGINT) AS VARCHAR) END AS raw_id, 0 AS part, x.source_file, x.source_row
             FROM nac_upl_wide x WHERE x.Boshqarma = 26),
pos AS (SELECT * FROM lpos),
f AS (SELECT * FROM pos WHERE raw_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY part, source_file, source_row) = 1),
m AS (SELECT raw_id, CAST(row_number() OVER (ORDER BY part, source_file, source_row) AS BIGINT) AS seq FROM f),
w AS (SELECT printf('YTT_%06d', m.seq) AS JSHSHIR, CAST(26 AS INTEGER) AS NS10_CODE,
                 CAST(x.Inspeksiya + 2600 AS INTEGER) AS NS11_CODE, x.Soliq_kodi AS NA2_CODE, x.*
          FROM nac_upl_wide x LEFT JOIN m ON m.raw_id = CASE WHEN x.JSHSHIR IS NULL OR isnan(x.JSHSHIR) THEN NULL ELSE CAST(CAST(trunc(x.JSHSHIR) AS BIGINT) AS VARCHAR) END WHERE x.Boshqarma = 26),
u AS (  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(1 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_01_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_01_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_01_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(2 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_02_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_02_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_02_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(3 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_03_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_03_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_03_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(4 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_04_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_04_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_04_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(5 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_05_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_05_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_05_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(6 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_06_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_06_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_06_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(7 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_07_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_07_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_07_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(8 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_08_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_08_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_08_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(9 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_09_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_09_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_09_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(10 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_10_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_10_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_10_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(11 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_11_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_11_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_11_2026, 0) > 0
  UNION ALL
  SELECT JSHSHIR, NS10_CODE, NS11_CODE, NA2_CODE, CAST(12 AS INTEGER) AS MONTH, CAST(COALESCE(Hisoblandi_12_2026, 0) AS DECIMAL(18,2)) AS NAC, CAST(COALESCE(Tolandi_12_2026, 0) AS DECIMAL(18,2)) AS UPL FROM w WHERE COALESCE(Hisoblandi_12_2026, 0) > 0),
ledger AS (SELECT u.JSHSHIR, u.NS10_CODE, u.NS11_CODE, u.NA2_CODE, u.MONTH, u.NAC, u.UPL, CAST(2026 AS INTEGER) AS YEAR,
                  CASE WHEN u.NS11_CODE BETWEEN 2601 AND 2612 THEN d.name END AS DISTRICT_NAME
           FROM u LEFT JOIN districts d ON d.code = u.NS11_CODE)
SELECT * FROM ledger
