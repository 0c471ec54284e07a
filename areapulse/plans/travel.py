"""The supplied transit travel table: cleaning and routing requests.

Travel times come from a routing service as (origin, destination, seconds,
metres).  The index uses a supplied table of such answers; this module cleans
it to minutes and miles keyed by the '+'-joined origin-destination pair and
lists the pairs a routing service would have to answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions.text import plus_words
from areapulse.plans.study import Study

#: Metres to miles.
MILES_PER_METRE = 0.000621371
SECONDS_PER_MINUTE = 60.0
DEPARTURE = "2020-10-20 09:00"
STATE_SUFFIX = "MA"


def build_travel_clean(travel: DataFrame) -> DataFrame:
    minutes = F.col("time_s") / F.lit(SECONDS_PER_MINUTE)
    return travel.where(minutes > 0).select(
        minutes.alias("minutes"),
        (F.col("distance_m") * F.lit(MILES_PER_METRE)).alias("miles"),
        F.concat(F.col("time_or"), F.lit("+"), F.col("time_de")).alias("odpair"),
    )


def place(name) -> F.Column:
    """Place name as a routing query: blanks to '+', then '+' and the state abbreviation."""
    return F.concat(plus_words(name), F.lit(f"+{STATE_SUFFIX}"))


def travel_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel table in minutes and miles with its pair key, positive times only; written and read back."""
    return Study(spark, source_dir).travel_clean()


def travel_time_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routing requests for every home area's five main low-income destinations.

    One row per distinct (origin, destination) place pair between different
    areas, in the form a transit routing service takes, with the departure
    time used for the whole study.  The service itself is outside the
    library; its answers come back as the travel table.
    """
    from areapulse.plans.flows import DESTINATIONS, destination_order
    from areapulse.operators.rank import top_n_per_group

    summary = Study(spark, source_dir).flow_area_summary()
    named = summary.where(F.col("h_muni_name").isNotNull() & F.col("w_muni_name").isNotNull())
    top = top_n_per_group(named, ["h_muni_id", "h_muni_name"], DESTINATIONS, destination_order())
    pairs = top.where(F.col("h_muni_name") != F.col("w_muni_name")).select(
        place("h_muni_name").alias("origin"), place("w_muni_name").alias("destination")
    ).distinct()
    return pairs.select(
        "origin", "destination",
        F.concat("origin", F.lit("+"), "destination").alias("odpair"),
        F.lit("transit").alias("mode"),
        F.lit(DEPARTURE).alias("departure"),
    )
