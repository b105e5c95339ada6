-- Taxpayers per tenure class of their first row.
WITH f AS (
  SELECT JSHSHIR_ANON, YTT_AGE FROM dash_facts WHERE JSHSHIR_ANON IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY JSHSHIR_ANON ORDER BY line_no) = 1),
c AS (SELECT * FROM (VALUES (1, 'Yangi (< 1 yil)'), (2, 'O''rta (1-5 yil)'), (3, 'Tajribali (5+ yil)')) t(position, tenure))
SELECT CAST(c.position AS INTEGER) AS position, c.tenure,
       CAST((SELECT COUNT(*) FROM f WHERE f.YTT_AGE = c.tenure) AS BIGINT) AS taxpayers
FROM c ORDER BY position
