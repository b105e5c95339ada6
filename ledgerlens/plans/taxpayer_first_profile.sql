-- Profile of each taxpayer's earliest row.
SELECT JSHSHIR_ANON, line_no AS first_line, COUNT(*) OVER (PARTITION BY JSHSHIR_ANON) AS rows,
       FISH, DISTRICT_NAME, SECTOR_NAME, REGIME_NAME, YTT_AGE, DEBT_STATUS
FROM dash_facts
QUALIFY row_number() OVER (PARTITION BY JSHSHIR_ANON ORDER BY line_no) = 1
