"""A GTFS feed of the service as it ran: observed vehicle runs written out as trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaire.functions.text import ntz_seconds

AGENCY = ("observed", "Observed service", "https://example.org", "Europe/Paris")
#: References within the feed: file, column, and the file that must define its values.
REFERENCES = (("stop_times", "trip_id", "trips"), ("stop_times", "stop_id", "stops"), ("trips", "route_id", "routes"), ("trips", "service_id", "calendar_dates"))


def feed_tables(calls: DataFrame, stops: DataFrame) -> dict[str, DataFrame]:
    """The files of the feed from the calls of runs (see ``passages.run_calls``) and the operator's stop list.

    A trip runs on the date on which its run began, and its times count from that midnight. Stops
    that the list lacks stay, without name and place.
    """
    spark = calls.sparkSession
    day = F.col("start_time").cast("date")
    seconds = ntz_seconds("observed_time") - ntz_seconds(day.cast("timestamp_ntz"))
    time = F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    written = calls.select(
        "line", "direction", "stop", day.alias("day"), F.concat_ws(":", "line", "direction", "start_stop", "start_passage").alias("trip_id"),
        time.alias("arrival_time"), F.concat_ws(":", "line", "stop").alias("stop_id"), F.col("place").alias("stop_sequence"))
    listed = stops.groupBy("line", F.col("bdgeo").alias("stop")).agg(F.min(F.struct("dir", "stop_name", "lat", "lon")).alias("s"))
    trips = written.where(F.col("stop_sequence") == 0)
    service = F.date_format("day", "yyyyMMdd")
    route = F.col("line").cast("string")
    return {
        "agency": spark.createDataFrame([AGENCY], "agency_id string, agency_name string, agency_url string, agency_timezone string"),
        "routes": written.select("line").distinct().select(
            route.alias("route_id"), F.lit(AGENCY[0]).alias("agency_id"), route.alias("route_short_name"), F.lit(3).alias("route_type")),
        "trips": trips.select(route.alias("route_id"), service.alias("service_id"), "trip_id", F.when(F.col("direction") == "A", 0).otherwise(1).alias("direction_id")),
        "calendar_dates": trips.select(service.alias("service_id"), service.alias("date"), F.lit(1).alias("exception_type")).distinct(),
        "stops": written.select("line", "stop", "stop_id").distinct().join(listed, ["line", "stop"], "left").select(
            "stop_id", F.col("s.stop_name").alias("stop_name"), F.col("s.lat").alias("stop_lat"), F.col("s.lon").alias("stop_lon")),
        "stop_times": written.select("trip_id", "arrival_time", F.col("arrival_time").alias("departure_time"), "stop_id", "stop_sequence"),
    }


def undefined_references(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Ids that the feed uses but doesn't define, and those that it defines more than once, by column."""
    found = {}
    for table, column, target in REFERENCES:
        defined = tables[target].groupBy(column).count()
        used = tables[table].select(column).distinct()
        bad = used.join(defined, column, "left").where(F.coalesce(F.col("count"), F.lit(0)) != 1).count()
        if bad:
            found[f"{table}.{column}"] = bad
    return found
