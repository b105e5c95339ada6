-- Display labels of taxes, districts, sectors and months.
WITH t AS (SELECT DISTINCT concat_ws(' - ', CAST(TAX_CODE AS VARCHAR), TAX_NAME) AS source FROM dash_facts),
d AS (SELECT DISTINCT DISTRICT_NAME AS source FROM dash_facts WHERE DISTRICT_NAME IS NOT NULL),
ds AS (SELECT source,
              CASE WHEN strpos(source, ' tumani') > 0
                   THEN substr(source, 1, strpos(source, ' tumani') - 1) || substr(source, strpos(source, ' tumani') + 7)
                   ELSE source END AS stripped FROM d),
s AS (SELECT DISTINCT SECTOR_NAME AS source FROM dash_facts WHERE SECTOR_NAME IS NOT NULL),
m AS (SELECT * FROM (VALUES ('1', 'Yanvar'), ('2', 'Fevral'), ('3', 'Mart'), ('4', 'Aprel'), ('5', 'May'),
      ('6', 'Iyun'), ('7', 'Iyul'), ('8', 'Avgust'), ('9', 'Sentabr'), ('10', 'Oktabr'), ('11', 'Noyabr'),
      ('12', 'Dekabr')) x(source, label))
SELECT 'tax' AS kind, source, source AS label FROM t
UNION ALL
SELECT 'district', source,
       CASE WHEN length(stripped) > 30 THEN substr(stripped, 1, 28) || '...' ELSE stripped END FROM ds
UNION ALL
SELECT 'sector', source, CASE WHEN length(source) > 18 THEN substr(source, 1, 16) || '...' ELSE source END FROM s
UNION ALL
SELECT 'month', source, label FROM m
