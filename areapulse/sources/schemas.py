"""Declared schemas of the raw sources.

Every source is read with one of these schemas; nothing is inferred.  Code
columns (state, county, subdivision, block and series ids, dates in text) are
strings so that leading zeros and padding survive the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SUBCOUNTY_POPULATION = _struct(
    ("SUMLEV", S), ("STATE", S), ("COUNTY", S), ("PLACE", S), ("COUSUB", S),
    ("PRIMGEO_FLAG", I), ("FUNCSTAT", S), ("NAME", S), ("CENSUS2010POP", L),
    *[(f"POPESTIMATE{year}", L) for year in range(2010, 2020)],
)

HOUSING_TENURE = _struct(
    ("muni_id", S), ("muni_name", S), ("tot_hu", L), ("me_tot_hu", S),
    ("oo_hu", L), ("me_oo_hu", S), ("ro_hu", L), ("me_ro_hu", S),
)

PERCAPITA_INCOME = _struct(("muni_id", S), ("muni_name", S), ("pc_inc", L), ("me_pc_inc", L))

AREA_SERIES = _struct(("series_id", S), ("year", I), ("period", S), ("value", S), ("footnote_codes", S))

BLOCK_XWALK = _struct(
    ("tabblk2010", S), ("st", S), ("stusps", S), ("cty", S), ("ctyname", S),
    ("ctycsub", S), ("ctycsubname", S), ("trct", S), ("blklatdd", D), ("blklondd", D),
    ("createdate", S),
)

# Residence (home-block) job counts, in the published column order.
RESIDENCE_COUNTS = (
    ["C000", "CA01", "CA02", "CA03", "CE01", "CE02", "CE03"]
    + [f"CNS{i:02d}" for i in range(1, 21)]
    + [f"CR{i:02d}" for i in range(1, 8)]
    + ["CT01", "CT02", "CD01", "CD02", "CD03", "CD04", "CS01", "CS02"]
)
BLOCK_RESIDENCE = _struct(("h_geocode", S), *[(c, I) for c in RESIDENCE_COUNTS], ("createdate", S))

# Origin-destination job counts, in the published column order.
FLOW_COUNTS = ["S000", "SA01", "SA02", "SA03", "SE01", "SE02", "SE03", "SI01", "SI02", "SI03"]
BLOCK_FLOWS = _struct(("w_geocode", S), ("h_geocode", S), *[(c, I) for c in FLOW_COUNTS], ("createdate", S))

AREA_BOUNDARY = _struct(("municipal", S), ("geometry", B), ("area_acres", D))

CASE_COUNTS = _struct(("muni_name", S), ("covid_tot_cases", L), ("covid_pc_pv", D), ("covid_rel_change", D))

AREA_CROWDING = _struct(("muni_name", S), ("hu_crowding", D))

TRAVEL_TIMES = _struct(("time_or", S), ("time_de", S), ("time_s", D), ("distance_m", D), ("departure", S))

SOURCES: dict[str, T.StructType] = {
    "subcounty_population": SUBCOUNTY_POPULATION,
    "housing_tenure": HOUSING_TENURE,
    "percapita_income": PERCAPITA_INCOME,
    "area_series": AREA_SERIES,
    "block_xwalk": BLOCK_XWALK,
    "block_residence": BLOCK_RESIDENCE,
    "block_flows": BLOCK_FLOWS,
    "area_boundary": AREA_BOUNDARY,
    "case_counts": CASE_COUNTS,
    "area_crowding": AREA_CROWDING,
    "travel_times": TRAVEL_TIMES,
}

# Tables of codes and counts only.  Their records never span lines, so a text file of them can be read in many splits.
CODE_TABLES = {"block_residence", "block_flows"}

# Coordinate system of the outlines: NAD83 Massachusetts Mainland state plane
# (metres), as published with the boundary files.
STATE_PLANE_CRS_WKT = (
    'PROJCS["NAD_1983_StatePlane_Massachusetts_Mainland_FIPS_2001",'
    'GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",'
    'SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],'
    'UNIT["Degree",0.0174532925199433]],PROJECTION["Lambert_Conformal_Conic"],'
    'PARAMETER["False_Easting",200000.0],PARAMETER["False_Northing",750000.0],'
    'PARAMETER["Central_Meridian",-71.5],PARAMETER["Standard_Parallel_1",42.6833333333333],'
    'PARAMETER["Standard_Parallel_2",41.7166666666667],PARAMETER["Latitude_Of_Origin",41.0],'
    'UNIT["Meter",1.0]]'
)
