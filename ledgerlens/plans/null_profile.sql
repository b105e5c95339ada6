-- Null count of each workbook column that has nulls (NaN counts as null).
WITH c AS (SELECT COUNT(*) FILTER (WHERE source_file IS NULL) AS source_file,
       COUNT(*) FILTER (WHERE source_row IS NULL) AS source_row,
       COUNT(*) FILTER (WHERE JSHSHIR IS NULL OR isnan(JSHSHIR)) AS JSHSHIR,
       COUNT(*) FILTER (WHERE Boshqarma IS NULL) AS Boshqarma,
       COUNT(*) FILTER (WHERE Inspeksiya IS NULL) AS Inspeksiya,
       COUNT(*) FILTER (WHERE Soliq_kodi IS NULL) AS Soliq_kodi,
       COUNT(*) FILTER (WHERE Hisoblandi_01_2026 IS NULL) AS Hisoblandi_01_2026,
       COUNT(*) FILTER (WHERE Tolandi_01_2026 IS NULL) AS Tolandi_01_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_02_2026 IS NULL) AS Hisoblandi_02_2026,
       COUNT(*) FILTER (WHERE Tolandi_02_2026 IS NULL) AS Tolandi_02_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_03_2026 IS NULL) AS Hisoblandi_03_2026,
       COUNT(*) FILTER (WHERE Tolandi_03_2026 IS NULL) AS Tolandi_03_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_04_2026 IS NULL) AS Hisoblandi_04_2026,
       COUNT(*) FILTER (WHERE Tolandi_04_2026 IS NULL) AS Tolandi_04_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_05_2026 IS NULL) AS Hisoblandi_05_2026,
       COUNT(*) FILTER (WHERE Tolandi_05_2026 IS NULL) AS Tolandi_05_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_06_2026 IS NULL) AS Hisoblandi_06_2026,
       COUNT(*) FILTER (WHERE Tolandi_06_2026 IS NULL) AS Tolandi_06_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_07_2026 IS NULL) AS Hisoblandi_07_2026,
       COUNT(*) FILTER (WHERE Tolandi_07_2026 IS NULL) AS Tolandi_07_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_08_2026 IS NULL) AS Hisoblandi_08_2026,
       COUNT(*) FILTER (WHERE Tolandi_08_2026 IS NULL) AS Tolandi_08_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_09_2026 IS NULL) AS Hisoblandi_09_2026,
       COUNT(*) FILTER (WHERE Tolandi_09_2026 IS NULL) AS Tolandi_09_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_10_2026 IS NULL) AS Hisoblandi_10_2026,
       COUNT(*) FILTER (WHERE Tolandi_10_2026 IS NULL) AS Tolandi_10_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_11_2026 IS NULL) AS Hisoblandi_11_2026,
       COUNT(*) FILTER (WHERE Tolandi_11_2026 IS NULL) AS Tolandi_11_2026,
       COUNT(*) FILTER (WHERE Hisoblandi_12_2026 IS NULL) AS Hisoblandi_12_2026,
       COUNT(*) FILTER (WHERE Tolandi_12_2026 IS NULL) AS Tolandi_12_2026,
       COUNT(*) FILTER (WHERE Familiya IS NULL) AS Familiya,
       COUNT(*) FILTER (WHERE Ism IS NULL) AS Ism,
       COUNT(*) FILTER (WHERE Sharif IS NULL) AS Sharif,
       COUNT(*) FILTER (WHERE Manzil IS NULL) AS Manzil
           FROM nac_upl_wide),
u AS (UNPIVOT c ON COLUMNS(*) INTO NAME "column" VALUE nulls)
SELECT "column", CAST(nulls AS BIGINT) AS nulls FROM u WHERE nulls > 0
