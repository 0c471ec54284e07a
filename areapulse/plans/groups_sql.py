"""Reference SQL (DuckDB dialect) for the jobs on worker groups and spells of unemployment."""

import re

from areapulse.plans.flows_sql import RESIDENCE_LATEST_UPSERT_SQL
from areapulse.plans.series_sql import SERIES_CLEAN_SQL, SERIES_MONTHLY_LONG_SQL
from areapulse.sources.schemas import RESIDENCE_COUNTS

GROUPS = RESIDENCE_COUNTS[1:]


def _segregation(group: str) -> str:
    kind = re.sub("[0-9]", "", group)
    rest = " + ".join(c for c in GROUPS if re.sub("[0-9]", "", c) == kind and c != group)
    return f"""
SELECT '{group}' AS worker_group, CAST(coalesce(sum(g), 0) AS BIGINT) AS workers, sum(g) / nullif(sum(g) + sum(o), 0) AS share,
       sum(abs(g / nullif(tg, 0) - o / nullif(t_o, 0))) / 2 AS dissimilarity,
       sum(CASE WHEN g > 0 THEN g * g / (g + o) END) / nullif(sum(g), 0) AS isolation
FROM (SELECT {group} AS g, {rest} AS o, sum({group}) OVER () AS tg, sum({rest}) OVER () AS t_o FROM t)
"""


WORKER_GROUP_SEGREGATION_SQL = f"""
WITH t AS MATERIALIZED (
  SELECT left(h_geocode, 11) AS tract, {", ".join(f"sum({c})::DOUBLE AS {c}" for c in GROUPS)} FROM ({RESIDENCE_LATEST_UPSERT_SQL}) GROUP BY 1
)
""" + " UNION ALL ".join(map(_segregation, GROUPS))

ALL_MONTHS_SQL = SERIES_MONTHLY_LONG_SQL.replace(SERIES_CLEAN_SQL, SERIES_CLEAN_SQL.replace("AND y >= 2018", "")).replace(
    "AND year_month >= DATE '2020-01-01'", "AND muni_name IS NOT NULL AND year_month IS NOT NULL"
)

UNEMPLOYMENT_SPELLS_SQL = f"""
WITH m AS MATERIALIZED ({ALL_MONTHS_SQL}),
s AS (SELECT year_month, 100 * sum(ue_count) / nullif(sum(labor_force), 0) AS rate FROM m WHERE ue_count IS NOT NULL AND labor_force IS NOT NULL GROUP BY 1),
h AS (SELECT m.*, s.rate, year(m.year_month) * 12 + month(m.year_month) AS no FROM m JOIN s USING (year_month) WHERE round(m.ue_rate, 9) > round(s.rate, 9)),
b AS (SELECT *, CASE WHEN no - lag(no) OVER (PARTITION BY muni_id, muni_name ORDER BY no) = 1 THEN 0 ELSE 1 END AS fresh FROM h),
r AS (SELECT *, sum(fresh) OVER (PARTITION BY muni_id, muni_name ORDER BY no) AS run FROM b)
SELECT muni_id, muni_name, min(year_month) AS start_month, max(year_month) AS end_month, CAST(count(*) AS INT) AS months,
       avg(ue_rate - rate) AS avg_excess, max(ue_rate) AS peak_rate, max(year_month) = (SELECT max(year_month) FROM m) AS ongoing
FROM r GROUP BY muni_id, muni_name, run
"""
