"""Reference SQL (DuckDB dialect) for the factor jobs."""

from itertools import combinations

from areapulse.plans.flows_sql import RESIDENCE_ANNOTATED_SQL, RESIDENCE_AREA_SUMMARY_SQL
from areapulse.plans.index_sql import VITAL_STATS_ALL_SQL
from areapulse.plans.series_sql import EMPLOYMENT_VOLATILITY_SQL, SERIES_CLEAN_SQL
from areapulse.sources.schemas import RESIDENCE_COUNTS

FACTORS = ["covid_p100k_pv", "emp_vltl", "hu_crowding", "hu_ro_pc", "inc_pcap", "jobs_lowinc_pc", "jobs_nonwhite_pc", "unemp_avg_rate"]

KNOWN_FACTORS_SQL = f"""
SELECT row_number() OVER () AS row, muni_name, popest_2019, {", ".join(f"CASE WHEN NOT isnan({f}) THEN {f} END AS {f}" for f in FACTORS)}
FROM ({VITAL_STATS_ALL_SQL})
"""


def _rank(factor: str) -> str:
    value = f"round({factor}, 9)" + (" * -1" if factor == "inc_pcap" else "")
    return (f"CASE WHEN {factor} IS NOT NULL AND count({factor}) OVER () > 1 THEN (rank() OVER (ORDER BY {value} ASC NULLS LAST) - 1)"
            f" / (count({factor}) OVER () - 1) END AS {factor}")


COMMUNITY_VULNERABILITY_SCORE_SQL = f"""
WITH v AS MATERIALIZED ({KNOWN_FACTORS_SQL}), r AS (SELECT row, muni_name, popest_2019, {", ".join(map(_rank, FACTORS))} FROM v)
SELECT muni_name, popest_2019, {" + ".join(f"({f} IS NOT NULL)::INT" for f in FACTORS)} AS factors_used,
       list_avg([{", ".join(FACTORS)}]) AS vulnerability
FROM r
"""

VULNERABILITY_FACTOR_CORRELATIONS_SQL = f"WITH v AS MATERIALIZED ({KNOWN_FACTORS_SQL})" + " UNION ALL ".join(
    f""" SELECT '{a}' AS factor_a, '{b}' AS factor_b, count(*) AS areas,
    CASE WHEN count(DISTINCT round({a}, 9)) > 1 AND count(DISTINCT round({b}, 9)) > 1 THEN corr({a}, {b}) END AS correlation
    FROM v WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(FACTORS, 2)
)


def _weighted(value: str, weight: str) -> str:
    return f"sum({value} * {weight}) / nullif(sum({weight}) FILTER (WHERE {value} IS NOT NULL), 0)"


GROUP_UNEMPLOYMENT_EXPOSURE_SQL = f"""
WITH j AS MATERIALIZED (
  SELECT r.*, v.unemp_avg_rate, v.emp_vltl FROM ({RESIDENCE_AREA_SUMMARY_SQL}) r LEFT JOIN ({EMPLOYMENT_VOLATILITY_SQL}) v USING (muni_name)
  WHERE r.muni_name IS NOT NULL
)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS worker_group, CAST(coalesce(sum({c}), 0) AS BIGINT) AS workers, {_weighted('unemp_avg_rate', c)} AS avg_unemp_rate,"
    f" {_weighted('emp_vltl', c)} AS avg_emp_vltl FROM j"
    for c in RESIDENCE_COUNTS
)

TRACT_SHARES = {"black_pc": "CR02", "hispanic_pc": "CT02", "women_pc": "CS02", "nocolg_pc": "CD02", "lowinc_pc": "CE01 + CE02"}
_SHARES = ", ".join(f"sum({c}) / nullif(sum(C000), 0) * 100 AS {name}" for name, c in TRACT_SHARES.items())

VULNERABLE_WORKER_TRACTS_SQL = f"""
WITH r AS MATERIALIZED ({RESIDENCE_ANNOTATED_SQL}), v AS ({EMPLOYMENT_VOLATILITY_SQL}), a AS (SELECT {_SHARES} FROM r),
t AS (
  SELECT left(r.h_geocode, 11) AS tract, CAST(sum(C000) AS BIGINT) AS workers, {_SHARES}, {_weighted('v.emp_vltl', 'C000')} AS avg_emp_vltl
  FROM r LEFT JOIN v USING (muni_name) GROUP BY 1
)
SELECT t.*, {" + ".join(f"coalesce((t.{name} > a.{name})::INT, 0)" for name in TRACT_SHARES)} AS groups_above FROM t, a
"""

EXCESS_UNEMPLOYMENT_SQL = f"""
WITH m AS (
  SELECT muni_id, muni_name, year_month AS ym, CASE WHEN count(*) = count(value) THEN avg(value) END AS n
  FROM ({SERIES_CLEAN_SQL}) WHERE right(series_id, 2) = '04' AND muni_name IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT m.muni_id, m.muni_name, CASE WHEN p.n IS NOT NULL THEN m.n END AS now, CASE WHEN m.n IS NOT NULL THEN p.n END AS ago
  FROM m LEFT JOIN m p ON p.muni_name = m.muni_name AND p.muni_id IS NOT DISTINCT FROM m.muni_id AND p.ym = m.ym - INTERVAL 1 YEAR
  WHERE m.ym BETWEEN DATE '2020-04-01' AND DATE '2020-12-01'
)
SELECT muni_id, muni_name, CAST(count(now) AS INT) AS months, avg(now) AS ue_2020, avg(ago) AS ue_2019, avg(now) - avg(ago) AS excess,
       avg(now) / nullif(avg(ago), 0) - 1 AS change
FROM c GROUP BY muni_id, muni_name
"""
