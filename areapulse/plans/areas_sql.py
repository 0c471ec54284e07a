"""Reference SQL (DuckDB dialect) for the area-key jobs, over views named like the sources.

Each constant states what its job returns; tests compare the Spark job with it.
DuckDB's ``regexp_replace`` without the 'g' option replaces the first match only.
"""

AREA_DIMENSION_SQL = """
SELECT regexp_replace(regexp_replace(NAME, ' town| Town', ''), ' city', '') AS muni_name,
       STATE || CASE WHEN length(c) < 11 THEN rpad(c, 11, '0') ELSE c END AS muni_id,
       CAST(POPESTIMATE2010 AS DOUBLE) AS popest_2010,
       CAST(POPESTIMATE2019 AS DOUBLE) AS popest_2019
FROM (SELECT *, CASE COUSUB WHEN '08130' THEN '08085' WHEN '56000' THEN '55955' ELSE COUSUB END AS c
      FROM subcounty_population)
WHERE FUNCSTAT = 'A' AND PRIMGEO_FLAG = 1
"""

HOUSEHOLD_CHARACTERISTICS_SQL = f"""
WITH dim AS ({AREA_DIMENSION_SQL}),
hh AS (
  SELECT t.*, i.pc_inc, i.me_pc_inc,
         regexp_replace(t.muni_id, '0600000US', '') AS rid
  FROM housing_tenure t
  LEFT JOIN percapita_income i
    ON t.muni_id IS NOT DISTINCT FROM i.muni_id AND t.muni_name IS NOT DISTINCT FROM i.muni_name
),
keyed AS (
  SELECT *, CASE WHEN length(substr(rid, 1, 2) || substr(rid, 6)) < 13
                 THEN rpad(substr(rid, 1, 2) || substr(rid, 6), 13, '0')
                 ELSE substr(rid, 1, 2) || substr(rid, 6) END AS id13
  FROM hh
)
SELECT d.muni_name,
       CAST(tot_hu AS DOUBLE) AS hu_tot, TRY_CAST(trim(me_tot_hu) AS DOUBLE) AS hu_tot_me,
       CAST(oo_hu AS DOUBLE) AS hu_oo, TRY_CAST(trim(me_oo_hu) AS DOUBLE) AS hu_oo_me,
       CAST(ro_hu AS DOUBLE) AS hu_ro, TRY_CAST(trim(me_ro_hu) AS DOUBLE) AS hu_ro_me,
       CAST(pc_inc AS DOUBLE) AS inc_pcap, CAST(me_pc_inc AS DOUBLE) AS inc_pcap_me
FROM keyed k LEFT JOIN dim d ON k.id13 = d.muni_id
"""

BOUNDARY_DIMENSION_SQL = f"""
WITH dim AS ({AREA_DIMENSION_SQL}),
b AS (SELECT CASE WHEN municipal = 'Manchester' THEN 'Manchester-by-the-Sea' ELSE municipal END AS muni_name,
             geometry FROM area_boundary)
SELECT b.muni_name, d.muni_id, d.popest_2010, d.popest_2019, b.geometry
FROM b LEFT JOIN dim d ON b.muni_name = d.muni_name
"""

BLOCK_CROSSWALK_CLEAN_SQL = f"""
WITH dim AS ({AREA_DIMENSION_SQL}),
x AS (SELECT tabblk2010 AS censusblk_id,
             CASE WHEN length(substr(ctycsub, 1, 2) || substr(ctycsub, 6)) < 13
                  THEN rpad(substr(ctycsub, 1, 2) || substr(ctycsub, 6), 13, '0')
                  ELSE substr(ctycsub, 1, 2) || substr(ctycsub, 6) END AS muni_id
      FROM block_xwalk)
SELECT x.censusblk_id, x.muni_id, d.muni_name FROM x LEFT JOIN dim d ON x.muni_id = d.muni_id
"""

MARGIN_SENTINEL_REPORT_SQL = """
WITH cells AS (
  SELECT 'me_tot_hu' AS column_name, me_tot_hu AS cell FROM housing_tenure
  UNION ALL SELECT 'me_oo_hu', me_oo_hu FROM housing_tenure
  UNION ALL SELECT 'me_ro_hu', me_ro_hu FROM housing_tenure
)
SELECT column_name, trim(cell) AS code, count(*) AS rows
FROM cells WHERE cell IS NOT NULL AND TRY_CAST(trim(cell) AS DOUBLE) IS NULL
GROUP BY 1, 2
"""

AREA_NAME_RECONCILIATION_SQL = f"""
WITH dim AS ({AREA_DIMENSION_SQL}),
names AS (
  SELECT 'boundary' AS source, CASE WHEN municipal = 'Manchester' THEN 'Manchester-by-the-Sea' ELSE municipal END AS name
  FROM area_boundary
  UNION ALL SELECT 'cases', muni_name FROM case_counts
  UNION ALL SELECT 'crowding', muni_name FROM area_crowding
),
counted AS (SELECT source, name, count(*) AS rows FROM names GROUP BY 1, 2),
folded AS (
  SELECT lower(trim(muni_name)) AS fold, max(muni_name) AS near_match
  FROM (SELECT DISTINCT muni_name FROM dim WHERE muni_name IS NOT NULL)
  GROUP BY 1 HAVING count(*) = 1
)
SELECT c.source, c.name, c.rows, f.near_match
FROM counted c LEFT JOIN folded f ON lower(trim(c.name)) = f.fold
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.muni_name = c.name)
"""
