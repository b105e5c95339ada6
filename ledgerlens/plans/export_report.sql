-- Lines of the filter-options export: BOM and quoted header, then every field trimmed, quotes doubled, quoted.
WITH v AS (
  SELECT DISTINCT 'district' AS dimension, DISTRICT_NAME AS value FROM dash_facts WHERE DISTRICT_NAME IS NOT NULL
  UNION SELECT DISTINCT 'sector', SECTOR_NAME FROM dash_facts WHERE SECTOR_NAME IS NOT NULL
  UNION SELECT DISTINCT 'regime', REGIME_NAME FROM dash_facts WHERE REGIME_NAME IS NOT NULL),
o AS (SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position FROM v),
lines AS (
  SELECT 0 AS part, 0 AS pos, chr(65279) || '"dimension","value","position"' AS text
  UNION ALL
  SELECT 1, row_number() OVER (ORDER BY dimension, position),
         '"' || replace(regexp_replace(dimension, '^\s+|\s+$', '', 'g'), '"', '""') || '","'
             || replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '"', '""') || '","'
             || CAST(position AS VARCHAR) || '"'
  FROM o)
SELECT CAST(row_number() OVER (ORDER BY part, pos) AS INTEGER) AS line_no, text FROM lines
