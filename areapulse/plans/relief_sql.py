"""Reference SQL (DuckDB dialect) for the relief jobs."""

from areapulse.plans.areas_sql import AREA_DIMENSION_SQL
from areapulse.plans.flows_sql import FLOWS_ANNOTATED_SQL

INCOME_RANK_CERTAINTY_SQL = """
WITH c AS (SELECT pc_inc AS x, me_pc_inc AS m FROM percapita_income WHERE pc_inc IS NOT NULL AND me_pc_inc IS NOT NULL),
v AS (SELECT DISTINCT x, m FROM c),
n AS (
  SELECT v.x, v.m, count(*) AS compared, count(*) FILTER (v.x > c.x AND (v.x - c.x) ** 2 > v.m ** 2 + c.m ** 2) AS poorer,
         count(*) FILTER (v.x < c.x AND (v.x - c.x) ** 2 > v.m ** 2 + c.m ** 2) AS richer
  FROM v CROSS JOIN c GROUP BY ALL
)
SELECT muni_id, muni_name, pc_inc, poorer AS poorer_areas, richer AS richer_areas, compared - 1 - poorer - richer AS unclear_areas
FROM percapita_income LEFT JOIN n ON x = pc_inc AND m = me_pc_inc
"""

# Each step joins rides to rides, so six steps cover rides of up to 64 trips.
_RIDES = ["r0 AS MATERIALIZED (SELECT time_or AS o, time_de AS d, min(time_s) AS s FROM travel_times WHERE time_s > 0 GROUP BY ALL)"] + [
    f"r{i} AS MATERIALIZED (SELECT o, d, min(s) AS s FROM (FROM r{i - 1} UNION ALL SELECT a.o, b.d, a.s + b.s FROM r{i - 1} a JOIN r{i - 1} b ON a.d = b.o)"
    " WHERE round(s, 3) <= 3600 GROUP BY ALL)" for i in range(1, 7)
]

TRANSIT_JOB_ACCESS_SQL = f"""
WITH {", ".join(_RIDES)},
a AS (SELECT DISTINCT muni_name, replace(muni_name, ' ', '+') || '+MA' AS place FROM ({AREA_DIMENSION_SQL}) WHERE muni_name IS NOT NULL),
t AS (SELECT h.muni_name, w.muni_name AS reached FROM r6 JOIN a h ON h.place = r6.o JOIN a w ON w.place = r6.d UNION SELECT muni_name, muni_name FROM a),
j AS MATERIALIZED (SELECT w_muni_name, sum(S000) AS jobs, sum(SE01 + SE02) AS lowinc FROM ({FLOWS_ANNOTATED_SQL}) WHERE w_muni_name IS NOT NULL GROUP BY ALL)
SELECT t.muni_name, count(*) AS areas, CAST(coalesce(sum(jobs), 0) AS BIGINT) AS jobs, CAST(coalesce(sum(lowinc), 0) AS BIGINT) AS lowinc_jobs,
       coalesce(sum(jobs), 0) / nullif((SELECT sum(jobs) FROM j), 0) AS jobs_share
FROM t LEFT JOIN j ON w_muni_name = reached GROUP BY t.muni_name
"""
