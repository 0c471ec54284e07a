"""Reference SQL (DuckDB dialect) for the demographic table and its lists."""

from areapulse.plans.areas_sql import BOUNDARY_DIMENSION_SQL, HOUSEHOLD_CHARACTERISTICS_SQL
from areapulse.plans.flows_sql import FLOW_AREA_SUMMARY_SQL, RESIDENCE_AREA_SUMMARY_SQL
from areapulse.plans.series_sql import EMPLOYMENT_VOLATILITY_SQL, SERIES_MONTHLY_LONG_SQL

DEMOGRAPHIC_TABLE_SQL = f"""
WITH b AS ({BOUNDARY_DIMENSION_SQL}),
c AS (SELECT muni_name, CAST(covid_tot_cases AS DOUBLE) AS covid_tot_cases, covid_pc_pv, covid_rel_change
      FROM case_counts),
k AS (SELECT muni_name, hu_crowding FROM area_crowding),
h AS ({HOUSEHOLD_CHARACTERISTICS_SQL}),
r AS (SELECT muni_name, jobs_nocolg, jobs_tot, jobs_lowinc_pc, jobs_nonwhite_pc FROM ({RESIDENCE_AREA_SUMMARY_SQL})),
v AS (SELECT muni_name, emp_vltl, unemp_avg_rate, unemp_rate_change FROM ({EMPLOYMENT_VOLATILITY_SQL})),
j1 AS (SELECT coalesce(b.muni_name, c.muni_name) AS muni_name, b.muni_id, b.popest_2010, b.popest_2019, b.geometry,
              c.covid_tot_cases, c.covid_pc_pv, c.covid_rel_change
       FROM b FULL JOIN c ON b.muni_name IS NOT DISTINCT FROM c.muni_name),
j2 AS (SELECT coalesce(j1.muni_name, k.muni_name) AS muni_name, j1.* EXCLUDE (muni_name), k.hu_crowding
       FROM j1 FULL JOIN k ON j1.muni_name IS NOT DISTINCT FROM k.muni_name),
j3 AS (SELECT coalesce(j2.muni_name, h.muni_name) AS muni_name, j2.* EXCLUDE (muni_name), h.* EXCLUDE (muni_name)
       FROM j2 FULL JOIN h ON j2.muni_name IS NOT DISTINCT FROM h.muni_name),
j4 AS (SELECT coalesce(j3.muni_name, r.muni_name) AS muni_name, j3.* EXCLUDE (muni_name), r.* EXCLUDE (muni_name)
       FROM j3 FULL JOIN r ON j3.muni_name IS NOT DISTINCT FROM r.muni_name),
j5 AS (SELECT coalesce(j4.muni_name, v.muni_name) AS muni_name, j4.* EXCLUDE (muni_name), v.* EXCLUDE (muni_name)
       FROM j4 FULL JOIN v ON j4.muni_name IS NOT DISTINCT FROM v.muni_name)
SELECT muni_id, muni_name, popest_2010, popest_2019, emp_vltl, unemp_avg_rate, unemp_rate_change,
       jobs_tot, jobs_nocolg, jobs_lowinc_pc, jobs_nonwhite_pc, inc_pcap, inc_pcap_me,
       hu_tot, hu_tot_me, hu_oo, hu_oo_me, hu_ro, hu_ro_me, hu_crowding,
       covid_tot_cases, covid_pc_pv, covid_rel_change, geometry
FROM j5
"""

CASE_CROWDING_MERGE_SQL = """
SELECT coalesce(c.muni_name, k.muni_name) AS muni_name, c.covid_tot_cases, c.covid_pc_pv, c.covid_rel_change,
       k.hu_crowding
FROM case_counts c FULL JOIN area_crowding k ON c.muni_name IS NOT DISTINCT FROM k.muni_name
"""

POOL_ORDER = "popest_2019 DESC NULLS LAST, muni_name ASC NULLS LAST, muni_id ASC NULLS LAST"

MAP_DATA_SQL = f"SELECT * FROM ({DEMOGRAPHIC_TABLE_SQL}) ORDER BY {POOL_ORDER} LIMIT 100"


def _lists(score: str) -> str:
    """The pool, its top 10 by score and the last 10 of the descending order."""
    return f"""
pool AS ({MAP_DATA_SQL}),
hi AS (SELECT * FROM pool ORDER BY {score} DESC NULLS LAST, muni_name ASC NULLS LAST, muni_id ASC NULLS LAST LIMIT 10),
lo AS (SELECT * FROM pool ORDER BY {score} ASC NULLS FIRST, muni_name DESC NULLS FIRST, muni_id DESC NULLS FIRST
       LIMIT 10)
"""


VOLATILITY_EXTREMES_SQL = f"""
WITH {_lists('emp_vltl')}
SELECT muni_name, popest_2019, emp_vltl FROM hi UNION ALL SELECT muni_name, popest_2019, emp_vltl FROM lo
"""

UNEMPLOYMENT_EXTREMES_SQL = f"""
WITH {_lists('unemp_avg_rate')}
SELECT muni_name, emp_vltl, unemp_avg_rate, 'high' AS empvltl_type FROM hi
UNION ALL SELECT muni_name, emp_vltl, unemp_avg_rate, 'low' FROM lo
"""

RIDGE_DATA_SQL = f"""
WITH {_lists('unemp_avg_rate')},
m AS (SELECT muni_name, year_month, ue_rate FROM ({SERIES_MONTHLY_LONG_SQL})),
st AS (
  SELECT hi.muni_name, hi.emp_vltl, m.year_month, m.ue_rate, 'high' AS empvltl_type
  FROM hi LEFT JOIN m ON hi.muni_name IS NOT DISTINCT FROM m.muni_name
  UNION ALL
  SELECT lo.muni_name, lo.emp_vltl, m.year_month, m.ue_rate, 'low'
  FROM lo LEFT JOIN m ON lo.muni_name IS NOT DISTINCT FROM m.muni_name
),
rk AS (
  SELECT muni_name, CAST(row_number() OVER (ORDER BY ue_rate ASC NULLS LAST,
           CASE WHEN empvltl_type = 'high' THEN 0 ELSE 1 END, muni_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM st WHERE year_month = DATE '2020-08-01'
)
SELECT st.*, rk.rank FROM st LEFT JOIN rk ON st.muni_name IS NOT DISTINCT FROM rk.muni_name
"""

VITAL_COLUMNS = """muni_name, popest_2019, emp_vltl, unemp_avg_rate, inc_pcap, jobs_lowinc_pc, jobs_nonwhite_pc,
       hu_crowding, (hu_ro / nullif(hu_tot, 0)) * 100 AS hu_ro_pc, covid_pc_pv * 1000 AS covid_p100k_pv"""

VITAL_STATS_ALL_SQL = f"SELECT {VITAL_COLUMNS} FROM ({DEMOGRAPHIC_TABLE_SQL})"

TOP_DESTINATIONS_PER_EXTREME_SQL = f"""
WITH e AS ({VOLATILITY_EXTREMES_SQL}),
s AS ({FLOW_AREA_SUMMARY_SQL}),
b AS ({BOUNDARY_DIMENSION_SQL}),
j AS (SELECT e.muni_name, s.* EXCLUDE (h_muni_name) FROM e LEFT JOIN s ON e.muni_name IS NOT DISTINCT FROM s.h_muni_name),
t AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY muni_name
        ORDER BY lowinc_jobs DESC NULLS LAST, h_muni_id ASC NULLS LAST, w_muni_id ASC NULLS LAST,
                 w_muni_name ASC NULLS LAST) <= 5)
SELECT t.*, b.popest_2010, b.popest_2019, b.geometry
FROM t LEFT JOIN b ON t.w_muni_id IS NOT DISTINCT FROM b.muni_id AND t.w_muni_name IS NOT DISTINCT FROM b.muni_name
"""

TRAVEL_CLEAN_SQL = """
SELECT time_s / 60 AS minutes, distance_m * 0.000621371 AS miles, time_or || '+' || time_de AS odpair
FROM travel_times WHERE time_s / 60 > 0
"""

DESTINATIONS_WITH_TRAVEL_SQL = f"""
WITH d AS ({TOP_DESTINATIONS_PER_EXTREME_SQL}), tr AS ({TRAVEL_CLEAN_SQL}),
k AS (SELECT *, replace(muni_name, ' ', '+') || '+MA+' || replace(w_muni_name, ' ', '+') || '+MA' AS odpair FROM d)
SELECT k.*, tr.minutes, tr.miles FROM k LEFT JOIN tr ON k.odpair = tr.odpair
"""

TRAVEL_AVERAGES_SQL = f"""
SELECT muni_name, avg(minutes) AS avg_tr_min, avg(miles) AS avg_tr_mi
FROM ({DESTINATIONS_WITH_TRAVEL_SQL}) GROUP BY muni_name
"""


def _vital(order: str) -> str:
    return f"""
WITH pool AS ({MAP_DATA_SQL}),
chosen AS (SELECT {VITAL_COLUMNS} FROM pool ORDER BY {order} LIMIT 10),
t AS ({TRAVEL_AVERAGES_SQL})
SELECT chosen.*, t.avg_tr_min, t.avg_tr_mi FROM chosen LEFT JOIN t ON chosen.muni_name IS NOT DISTINCT FROM t.muni_name
"""


VITAL_STATS_TOP_SQL = _vital("emp_vltl DESC NULLS LAST, muni_name ASC NULLS LAST, pool.muni_id ASC NULLS LAST")
VITAL_STATS_BOTTOM_SQL = _vital("emp_vltl ASC NULLS LAST, muni_name ASC NULLS LAST, pool.muni_id ASC NULLS LAST")

DEMOGRAPHIC_TABLE_CHECKS_SQL = f"""
WITH d AS ({DEMOGRAPHIC_TABLE_SQL}),
n AS (SELECT muni_name, count(*) AS c FROM d WHERE muni_name IS NOT NULL GROUP BY 1),
tot AS (SELECT count(*) AS t FROM d),
x AS (
  SELECT 'repeated_name' AS "check", coalesce((SELECT sum(c) FROM n WHERE c > 1), 0) AS rows
  UNION ALL SELECT 'null_name', (SELECT count(*) FROM d WHERE muni_name IS NULL)
  UNION ALL SELECT 'null_id', (SELECT count(*) FROM d WHERE muni_id IS NULL)
  UNION ALL SELECT 'no_geometry', (SELECT count(*) FROM d WHERE geometry IS NULL)
  UNION ALL SELECT 'no_score', (SELECT count(*) FROM d WHERE emp_vltl IS NULL)
)
SELECT "check", CAST(rows AS BIGINT) AS rows, rows / nullif((SELECT t FROM tot), 0)::DOUBLE AS share FROM x
"""
