"""Reference SQL (DuckDB dialect) for the block-level job and flow jobs."""

from areapulse.plans.areas_sql import AREA_DIMENSION_SQL, BLOCK_CROSSWALK_CLEAN_SQL
from areapulse.sources.schemas import FLOW_COUNTS, RESIDENCE_COUNTS


def _strict_sums(cols: list[str]) -> str:
    return ", ".join(f"CASE WHEN count(*) = count({c}) THEN sum({c}) END AS {c}" for c in cols)


def _annotate_flows(source: str) -> str:
    return f"""
WITH xw AS ({BLOCK_CROSSWALK_CLEAN_SQL})
SELECT f.*, w.muni_id AS w_muni_id, w.muni_name AS w_muni_name, h.muni_id AS h_muni_id, h.muni_name AS h_muni_name
FROM {source} f
LEFT JOIN xw w ON f.w_geocode = w.censusblk_id
LEFT JOIN xw h ON f.h_geocode = h.censusblk_id
"""


def _annotate_residence(source: str) -> str:
    return f"""
WITH xw AS ({BLOCK_CROSSWALK_CLEAN_SQL})
SELECT r.h_geocode, x.muni_id, x.muni_name, r.createdate, {", ".join("r." + c for c in RESIDENCE_COUNTS)}
FROM {source} r LEFT JOIN xw x ON r.h_geocode = x.censusblk_id
"""


def _flow_summary(annotated: str) -> str:
    return f"""
WITH a AS ({annotated}),
s AS (SELECT h_muni_id, h_muni_name, w_muni_id, w_muni_name, {_strict_sums(FLOW_COUNTS)}
      FROM a GROUP BY ALL)
SELECT *, SE01 + SE02 AS lowinc_jobs FROM s
"""


def _residence_summary(annotated: str) -> str:
    return f"""
WITH a AS ({annotated}),
s AS (SELECT muni_name, {_strict_sums(RESIDENCE_COUNTS)} FROM a GROUP BY muni_name)
SELECT *, C000 AS jobs_tot, CD02 AS jobs_nocolg, CE01 + CE02 AS jobs_lowinc,
       CASE WHEN C000 <> 0 THEN ((CE01 + CE02) / C000::DOUBLE) * 100 END AS jobs_lowinc_pc,
       CR02 + CR03 + CR04 + CR05 + CT02 AS jobs_nonwhite,
       CASE WHEN C000 <> 0 THEN ((CR02 + CR03 + CR04 + CR05 + CT02) / C000::DOUBLE) * 100 END AS jobs_nonwhite_pc
FROM s
"""


def _latest(source: str, keys: str) -> str:
    return f"""
SELECT * EXCLUDE (__latest) FROM (
  SELECT *, max(createdate) OVER (PARTITION BY {keys}) AS __latest FROM (SELECT DISTINCT * FROM {source})
) WHERE createdate = __latest
"""


FLOWS_ANNOTATED_SQL = _annotate_flows("block_flows")
RESIDENCE_ANNOTATED_SQL = _annotate_residence("block_residence")
FLOW_AREA_SUMMARY_SQL = _flow_summary(FLOWS_ANNOTATED_SQL)
RESIDENCE_AREA_SUMMARY_SQL = _residence_summary(RESIDENCE_ANNOTATED_SQL)
RESIDENCE_LATEST_UPSERT_SQL = _latest("block_residence", "h_geocode")
FLOWS_LATEST_UPSERT_SQL = _latest("block_flows", "w_geocode, h_geocode")
RESIDENCE_AREA_SUMMARY_CURRENT_SQL = _residence_summary(_annotate_residence(f"({RESIDENCE_LATEST_UPSERT_SQL})"))
FLOW_AREA_SUMMARY_CURRENT_SQL = _flow_summary(_annotate_flows(f"({FLOWS_LATEST_UPSERT_SQL})"))

BOUNDARY_FOR_WORK_SQL = f"""
WITH dim AS ({AREA_DIMENSION_SQL})
SELECT d.muni_id, b.muni_name, d.popest_2010, d.popest_2019, b.geometry
FROM (SELECT CASE WHEN municipal = 'Manchester' THEN 'Manchester-by-the-Sea' ELSE municipal END AS muni_name,
             geometry FROM area_boundary) b
LEFT JOIN dim d ON b.muni_name = d.muni_name
"""

FLOW_SUMMARY_GEO_SQL = f"""
WITH s AS ({FLOW_AREA_SUMMARY_SQL}), b AS ({BOUNDARY_FOR_WORK_SQL})
SELECT s.*, b.popest_2010, b.popest_2019, b.geometry
FROM s LEFT JOIN b ON s.w_muni_id IS NOT DISTINCT FROM b.muni_id AND s.w_muni_name IS NOT DISTINCT FROM b.muni_name
"""

FLOW_SAMPLE_DESTINATIONS_SQL = f"""
WITH g AS ({FLOW_SUMMARY_GEO_SQL}), dim AS ({AREA_DIMENSION_SQL}),
home AS (SELECT muni_name FROM dim ORDER BY popest_2019 DESC NULLS LAST, muni_name ASC NULLS LAST LIMIT 1)
SELECT * FROM g WHERE h_muni_name = (SELECT muni_name FROM home)
ORDER BY lowinc_jobs DESC NULLS LAST, w_muni_id ASC NULLS LAST, w_muni_name ASC NULLS LAST LIMIT 5
"""

UNMATCHED_BLOCKS_REPORT_SQL = f"""
WITH f AS ({FLOWS_ANNOTATED_SQL}), r AS ({RESIDENCE_ANNOTATED_SQL}),
ft AS (SELECT sum(S000) AS tot FROM block_flows), rt AS (SELECT sum(C000) AS tot FROM block_residence)
SELECT 'flows_home' AS source, count(*) AS rows, coalesce(sum(S000), 0) AS jobs,
       coalesce(sum(S000), 0) / nullif((SELECT tot FROM ft), 0)::DOUBLE AS share
FROM f WHERE h_muni_name IS NULL
UNION ALL
SELECT 'flows_work', count(*), coalesce(sum(S000), 0), coalesce(sum(S000), 0) / nullif((SELECT tot FROM ft), 0)::DOUBLE
FROM f WHERE w_muni_name IS NULL
UNION ALL
SELECT 'residence', count(*), coalesce(sum(C000), 0), coalesce(sum(C000), 0) / nullif((SELECT tot FROM rt), 0)::DOUBLE
FROM r WHERE muni_name IS NULL
"""

TOP5_DESTINATIONS_ALL_AREAS_SQL = f"""
WITH s AS ({FLOW_AREA_SUMMARY_SQL})
SELECT h_muni_id, h_muni_name, pos, w_muni_id, w_muni_name, S000, lowinc_jobs FROM (
  SELECT *, row_number() OVER (PARTITION BY h_muni_id, h_muni_name
           ORDER BY lowinc_jobs DESC NULLS LAST, w_muni_id ASC NULLS LAST, w_muni_name ASC NULLS LAST) AS pos
  FROM s) WHERE pos <= 5
"""

WORK_AREA_INFLOW_SQL = f"""
WITH f AS ({FLOWS_ANNOTATED_SQL})
SELECT w_muni_id, w_muni_name, sum(S000) AS jobs, sum(SE01 + SE02) AS lowinc_jobs,
       sum(SE01 + SE02) / nullif(sum(S000), 0)::DOUBLE AS lowinc_share,
       count(DISTINCT h_muni_id) AS home_areas,
       coalesce(sum(S000) FILTER (WHERE h_muni_id = w_muni_id), 0) AS internal_jobs
FROM f GROUP BY w_muni_id, w_muni_name
"""

COMMUTE_SELF_CONTAINMENT_SQL = f"""
WITH f AS ({FLOWS_ANNOTATED_SQL})
SELECT h_muni_id, max(h_muni_name) AS h_muni_name, sum(S000) AS workers,
       coalesce(sum(S000) FILTER (WHERE w_muni_id = h_muni_id), 0) AS local,
       coalesce(sum(S000) FILTER (WHERE w_muni_id = h_muni_id), 0) / nullif(sum(S000), 0)::DOUBLE AS local_share,
       coalesce(sum(SE01 + SE02) FILTER (WHERE w_muni_id = h_muni_id), 0)
         / nullif(sum(SE01 + SE02), 0)::DOUBLE AS lowinc_local_share
FROM f WHERE h_muni_id IS NOT NULL GROUP BY h_muni_id
"""

JOBS_HOUSING_BALANCE_SQL = f"""
WITH f AS ({FLOWS_ANNOTATED_SQL}), r AS ({RESIDENCE_ANNOTATED_SQL}), dim AS ({AREA_DIMENSION_SQL}),
j AS (SELECT w_muni_id, sum(S000) AS jobs FROM f GROUP BY 1),
w AS (SELECT muni_id, sum(C000) AS workers FROM r GROUP BY 1)
SELECT d.muni_id, d.muni_name, coalesce(j.jobs, 0) AS jobs_here, coalesce(w.workers, 0) AS workers_here,
       coalesce(j.jobs, 0) / nullif(coalesce(w.workers, 0), 0)::DOUBLE AS balance
FROM dim d LEFT JOIN j ON j.w_muni_id = d.muni_id LEFT JOIN w ON w.muni_id = d.muni_id
"""

BLOCK_JOBS_PERCENT_RANK_SQL = f"""
WITH l AS ({RESIDENCE_LATEST_UPSERT_SQL})
SELECT h_geocode, createdate, C000,
       CASE WHEN C000 IS NOT NULL AND count(*) OVER (PARTITION BY C000 IS NULL) > 1
            THEN percent_rank() OVER (PARTITION BY C000 IS NULL ORDER BY C000) END AS pct
FROM l
"""

TOP_AREA_PAIRS_SQL = f"""
WITH s AS ({FLOW_AREA_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY lowinc_jobs DESC NULLS LAST, h_muni_id, w_muni_id, h_muni_name, w_muni_name)
         AS pos, h_muni_id, h_muni_name, w_muni_id, w_muni_name, lowinc_jobs, S000
FROM s WHERE h_muni_id IS NOT NULL AND w_muni_id IS NOT NULL AND h_muni_id <> w_muni_id
QUALIFY pos <= 100
"""

MAIN_DESTINATION_SHARE_SQL = f"""
WITH s AS ({FLOW_AREA_SUMMARY_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY h_muni_id
              ORDER BY lowinc_jobs DESC NULLS LAST, w_muni_id ASC NULLS LAST, w_muni_name ASC NULLS LAST) AS rn,
         sum(lowinc_jobs) OVER (PARTITION BY h_muni_id) AS total_lowinc
  FROM s WHERE h_muni_id IS NOT NULL
)
SELECT h_muni_id, w_muni_id, w_muni_name, lowinc_jobs, total_lowinc,
       lowinc_jobs / nullif(total_lowinc, 0)::DOUBLE AS share
FROM r WHERE rn = 1
"""

HOME_BLOCKS_PER_WORK_AREA_EXACT_SQL = f"""
WITH f AS ({FLOWS_ANNOTATED_SQL})
SELECT w_muni_id, count(DISTINCT h_geocode) AS home_blocks, count(*) AS rows FROM f GROUP BY w_muni_id
"""
