-- Workbook ids as exact whole-number digit strings.
SELECT x.source_file, x.source_row, CASE WHEN x.JSHSHIR IS NULL OR isnan(x.JSHSHIR) THEN NULL ELSE CAST(CAST(trunc(x.JSHSHIR) AS BIGINT) AS VARCHAR) END AS raw_id FROM nac_upl_wide x
