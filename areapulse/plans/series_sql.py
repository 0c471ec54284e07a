"""Reference SQL (DuckDB dialect) for the series jobs."""

from areapulse.plans.areas_sql import AREA_DIMENSION_SQL

SERIES_CLEAN_SQL = f"""
WITH dim AS ({AREA_DIMENSION_SQL}),
t AS (
  SELECT trim(series_id) AS sid, year AS y, trim(period) AS p, trim(value) AS v, trim(footnote_codes) AS fc
  FROM area_series
),
k AS (
  SELECT *, regexp_replace(sid, 'LAUCT|LAUCS', '') AS short_id, regexp_replace(p, 'M', '') AS mtxt
  FROM t
  WHERE (strpos(sid, 'LAUCT25') > 0 OR strpos(sid, 'LAUCS25') > 0) AND y >= 2018 AND p <> 'M13'
),
c AS (
  SELECT short_id AS series_id, p AS period, TRY_CAST(v AS DOUBLE) AS value, fc AS footnote_codes,
         regexp_replace(short_id, '(03|04|05|06)$', '') AS muni_id,
         CASE WHEN regexp_full_match(mtxt, '[0-9]{{1,2}}') AND CAST(mtxt AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(y, CAST(mtxt AS INTEGER), 1) END AS year_month
  FROM k
)
SELECT c.series_id, CAST(year(c.year_month) AS INTEGER) AS year, c.period, c.value, c.footnote_codes,
       c.muni_id, c.year_month, d.muni_name, d.popest_2010, d.popest_2019
FROM c LEFT JOIN dim d ON c.muni_id = d.muni_id
"""


def _means(period_col: str, where: str) -> str:
    def m(code: str, name: str) -> str:
        f = f"FILTER (WHERE right(series_id, 2) = '{code}')"
        return (f"CASE WHEN count(*) {f} = count(value) {f} AND count(*) {f} > 0 "
                f"THEN avg(value) {f} END AS {name}")

    return f"""
WITH s AS ({SERIES_CLEAN_SQL})
SELECT muni_name, muni_id, {period_col},
       CASE WHEN count(*) = count(popest_2010) THEN avg(popest_2010) END AS popest_2010,
       CASE WHEN count(*) = count(popest_2019) THEN avg(popest_2019) END AS popest_2019,
       {m('03', 'ue_rate')}, {m('04', 'ue_count')}, {m('05', 'emp_count')}, {m('06', 'labor_force')}
FROM s
WHERE right(series_id, 2) IN ('03', '04', '05', '06') {where}
GROUP BY muni_name, muni_id, {period_col}
"""


SERIES_ANNUAL_LONG_SQL = _means("year", "")
SERIES_MONTHLY_LONG_SQL = _means("year_month", "AND year_month >= DATE '2020-01-01'")


def _volatility(window: str) -> str:
    return f"""
WITH s AS ({SERIES_CLEAN_SQL}),
rates AS (
  SELECT muni_name, muni_id, year_month,
         CASE WHEN count(*) = count(value) THEN avg(value) END AS ue_rate
  FROM s WHERE right(series_id, 2) = '03' AND {window}
  GROUP BY 1, 2, 3
),
per AS (
  SELECT muni_name,
         CASE WHEN count(*) = count(ue_rate) THEN avg(ue_rate) END AS unemp_avg_rate,
         CASE WHEN count(*) >= 2 AND count(*) = count(ue_rate) AND min(ue_rate) > 0
              THEN stddev_samp(ln(ue_rate)) END AS sd_ue_rate,
         arg_max_null(ue_rate, (muni_id, year_month)) - arg_min_null(ue_rate, (muni_id, year_month))
           AS unemp_rate_change
  FROM rates GROUP BY muni_name
),
scored AS (
  SELECT *, CASE WHEN unemp_avg_rate IS NULL OR sd_ue_rate IS NULL THEN NULL
                 WHEN sd_ue_rate = 0 THEN CASE WHEN unemp_avg_rate > 0 THEN 'infinity'::DOUBLE END
                 ELSE unemp_avg_rate / sd_ue_rate END AS score
  FROM per
)
SELECT muni_name, unemp_avg_rate, sd_ue_rate, unemp_rate_change,
       CASE WHEN score IS NOT NULL AND count(*) OVER (PARTITION BY score IS NULL) > 1
            THEN percent_rank() OVER (PARTITION BY score IS NULL ORDER BY score) END AS emp_vltl
FROM scored
"""


EMPLOYMENT_VOLATILITY_SQL = _volatility("year_month >= DATE '2020-04-01'")
VOLATILITY_WINDOW_SQL = _volatility("year_month >= DATE '2020-04-01' AND year_month <= DATE '2020-08-01'")

MONTHLY_RATE_PERCENT_RANK_SQL = f"""
WITH m AS ({SERIES_MONTHLY_LONG_SQL})
SELECT muni_id, muni_name, year_month, ue_rate,
       CASE WHEN ue_rate IS NOT NULL AND count(*) OVER (PARTITION BY year_month, ue_rate IS NULL) > 1
            THEN percent_rank() OVER (PARTITION BY year_month, ue_rate IS NULL ORDER BY ue_rate) END AS pct
FROM m WHERE muni_id IS NOT NULL
"""

SERIES_QUARANTINE_SQL = """
WITH t AS (SELECT trim(series_id) AS series_id, year, trim(period) AS period, trim(value) AS value FROM area_series)
SELECT * FROM (
  SELECT *, CASE WHEN NOT starts_with(series_id, 'LA') OR length(series_id) <> 20 THEN 'bad_id'
                 WHEN NOT regexp_full_match(period, 'M(0[1-9]|1[0-3])') THEN 'bad_period'
                 WHEN TRY_CAST(value AS DOUBLE) IS NULL THEN 'bad_value' END AS reason
  FROM t) WHERE reason IS NOT NULL
"""

SERIES_LATEST_UPSERT_SQL = """
WITH t AS (
  SELECT trim(series_id) AS series_id, year, trim(period) AS period,
         TRY_CAST(trim(value) AS DOUBLE) AS v, trim(footnote_codes) AS fc
  FROM area_series WHERE TRY_CAST(trim(value) AS DOUBLE) IS NOT NULL
),
g AS (
  SELECT series_id, year, period, bool_or(coalesce(fc = 'R', false)) AS has_r,
         bool_or(coalesce(fc = 'P', false)) AS has_p,
         avg(DISTINCT v) FILTER (WHERE fc = 'R') AS vr, avg(DISTINCT v) AS va
  FROM t GROUP BY 1, 2, 3
)
SELECT series_id, year, period, CASE WHEN has_r THEN vr ELSE va END AS value,
       CASE WHEN has_r THEN 'R' WHEN has_p THEN 'P' END AS footnote_codes
FROM g
"""

SERIES_COVERAGE_GAPS_SQL = f"""
WITH s AS ({SERIES_CLEAN_SQL}),
dim AS ({AREA_DIMENSION_SQL}),
areas AS (SELECT muni_id, min(muni_name) AS muni_name FROM dim GROUP BY muni_id),
months AS (
  SELECT CAST(unnest(generate_series(DATE '2020-04-01', (SELECT max(year_month) FROM s), INTERVAL 1 MONTH)) AS DATE)
         AS year_month
),
r AS (
  SELECT muni_id, year_month, count(*) AS n, count(value) AS nn, min(value) AS mn
  FROM s WHERE right(series_id, 2) = '03' AND year_month >= DATE '2020-04-01' GROUP BY 1, 2
)
SELECT * FROM (
  SELECT a.muni_id, a.muni_name, m.year_month,
         CASE WHEN r.n IS NULL THEN 'missing' WHEN r.nn = 0 THEN 'null' WHEN r.mn <= 0 THEN 'nonpositive' END AS status
  FROM areas a, months m
  LEFT JOIN r ON r.muni_id = a.muni_id AND r.year_month = m.year_month
) WHERE status IS NOT NULL
"""

_EARLIER_SERIES = f"""
SELECT * FROM ({SERIES_CLEAN_SQL}) WHERE footnote_codes IS DISTINCT FROM 'R'
AND year_month IS DISTINCT FROM (SELECT max(year_month) FROM ({SERIES_CLEAN_SQL}))
"""

INDEX_RELEASE_CHANGES_SQL = f"""
WITH n AS ({EMPLOYMENT_VOLATILITY_SQL}), o AS ({EMPLOYMENT_VOLATILITY_SQL.replace(SERIES_CLEAN_SQL, _EARLIER_SERIES)}), p AS (SELECT *, true AS there FROM o)
SELECT n.muni_name, p.unemp_avg_rate AS old_rate, n.unemp_avg_rate AS new_rate, p.emp_vltl AS old_score, n.emp_vltl AS new_score,
       n.emp_vltl - p.emp_vltl AS score_move, p.there IS NULL AS is_new
FROM n LEFT JOIN p ON n.muni_name IS NOT DISTINCT FROM p.muni_name
"""
