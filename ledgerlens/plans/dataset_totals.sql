-- Rows, taxpayers, district codes and years of the published fact table.
SELECT CAST(COUNT(*) AS BIGINT) AS total_records, CAST(COUNT(DISTINCT JSHSHIR_ANON) AS BIGINT) AS total_taxpayers,
       CAST(COUNT(DISTINCT DISTRICT_CODE) AS BIGINT) AS district_codes,
       MIN(YEAR) AS first_year, MAX(YEAR) AS last_year
FROM dash_facts
