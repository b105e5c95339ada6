-- One row per workbook line and month with a positive accrual.
SELECT source_file, source_row, CAST(1 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_01_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_01_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_01_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(2 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_02_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_02_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_02_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(3 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_03_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_03_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_03_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(4 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_04_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_04_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_04_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(5 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_05_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_05_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_05_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(6 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_06_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_06_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_06_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(7 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_07_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_07_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_07_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(8 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_08_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_08_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_08_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(9 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_09_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_09_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_09_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(10 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_10_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_10_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_10_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(11 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_11_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_11_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_11_2026, 0) > 0
UNION ALL
SELECT source_file, source_row, CAST(12 AS INTEGER) AS month, CAST(COALESCE(Hisoblandi_12_2026, 0) AS DECIMAL(18,2)) AS accrued, CAST(COALESCE(Tolandi_12_2026, 0) AS DECIMAL(18,2)) AS paid FROM nac_upl_wide WHERE COALESCE(Hisoblandi_12_2026, 0) > 0
