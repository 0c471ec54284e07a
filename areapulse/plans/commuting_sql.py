"""Reference SQL (DuckDB dialect) for the commuting jobs."""

from areapulse.plans.areas_sql import AREA_DIMENSION_SQL, BLOCK_CROSSWALK_CLEAN_SQL

COMMUTERS_SQL = f"""
WITH b AS (SELECT DISTINCT censusblk_id, muni_id FROM ({BLOCK_CROSSWALK_CLEAN_SQL}))
SELECT h.muni_id AS home, w.muni_id AS work, sum(f.S000) AS jobs
FROM block_flows f LEFT JOIN b h ON f.h_geocode = h.censusblk_id LEFT JOIN b w ON f.w_geocode = w.censusblk_id
GROUP BY ALL
"""

LABOUR_MARKET_ZONES_SQL = f"""
WITH RECURSIVE a AS (SELECT DISTINCT muni_id FROM ({AREA_DIMENSION_SQL}) WHERE muni_id IS NOT NULL),
p AS MATERIALIZED ({COMMUTERS_SQL}),
n AS (SELECT a.muni_id, coalesce(sum(p.jobs), 0) AS workers FROM a LEFT JOIN p ON p.home = a.muni_id GROUP BY a.muni_id),
l AS (
  SELECT p.home, p.work FROM p JOIN n ON n.muni_id = p.home JOIN a ON a.muni_id = p.work
  WHERE p.home <> p.work AND n.workers > 0 AND 5 * p.jobs >= n.workers
),
e AS (SELECT home, work FROM l UNION SELECT work, home FROM l),
r AS (SELECT muni_id, muni_id AS seen FROM a UNION SELECT r.muni_id, e.work FROM r JOIN e ON e.home = r.seen),
z AS (SELECT muni_id, min(seen) AS zone_id FROM r GROUP BY muni_id),
s AS (SELECT z.zone_id, count(*) AS zone_areas, sum(n.workers) AS zone_workers FROM z JOIN n USING (muni_id) GROUP BY z.zone_id),
i AS (
  SELECT h.zone_id, sum(p.jobs) AS local
  FROM p JOIN z h ON h.muni_id = p.home JOIN z w ON w.muni_id = p.work AND w.zone_id = h.zone_id GROUP BY h.zone_id
)
SELECT z.muni_id, z.zone_id, s.zone_areas, CAST(s.zone_workers AS BIGINT) AS zone_workers,
       CASE WHEN s.zone_workers > 0 THEN coalesce(i.local, 0) / s.zone_workers END AS local_share
FROM z JOIN s USING (zone_id) LEFT JOIN i USING (zone_id)
"""

COMMUTE_DISTANCES_SQL = f"""
WITH b AS (SELECT DISTINCT censusblk_id, muni_id FROM ({BLOCK_CROSSWALK_CLEAN_SQL})),
d AS (
  SELECT b.muni_id, f.S000 AS jobs, f.SE01 + f.SE02 AS lowinc,
         2 * 6371 * asin(sqrt(least(1, sin(radians(h.blklatdd - w.blklatdd) / 2) ** 2
           + cos(radians(h.blklatdd)) * cos(radians(w.blklatdd)) * sin(radians(h.blklondd - w.blklondd) / 2) ** 2))) AS km
  FROM block_flows f JOIN block_xwalk h ON h.tabblk2010 = f.h_geocode JOIN block_xwalk w ON w.tabblk2010 = f.w_geocode
  JOIN b ON b.censusblk_id = f.h_geocode
),
c AS (SELECT muni_id, km, sum(sum(jobs)) OVER (PARTITION BY muni_id ORDER BY km) AS upto,
             sum(sum(jobs)) OVER (PARTITION BY muni_id) AS total FROM d GROUP BY muni_id, km),
m AS (SELECT muni_id, min(km) AS median_km FROM c WHERE 2 * upto >= total AND total > 0 GROUP BY muni_id)
SELECT d.muni_id, CAST(sum(jobs) AS BIGINT) AS jobs, CASE WHEN sum(jobs) > 0 THEN sum(km * jobs) / sum(jobs) END AS mean_km,
       any_value(m.median_km) AS median_km, CAST(sum(lowinc) AS BIGINT) AS lowinc_jobs,
       CASE WHEN sum(lowinc) > 0 THEN sum(km * lowinc) / sum(lowinc) END AS lowinc_mean_km
FROM d LEFT JOIN m ON m.muni_id IS NOT DISTINCT FROM d.muni_id GROUP BY d.muni_id
"""
