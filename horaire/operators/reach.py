"""How far a timetable takes passengers within a given time, changes included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: GTFS transfer_type of places where changing is not possible.
NO_TRANSFER = 3


def walks(transfers: DataFrame, most_s: int) -> DataFrame:
    """(feed_id, src, dst, walk_s): shortest walks over any number of transfers, up to ``most_s`` seconds.

    Each round joins walks end to end, so the transfers covered double. A round can only add walks or shorten
    them: when their number and total stay, nothing has changed.
    """
    size = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum("walk_s")).first())
    shortest = lambda df: df.where("src != dst and walk_s <= %d" % most_s).groupBy("feed_id", "src", "dst").agg(F.min("walk_s").alias("walk_s")).checkpoint()
    found = shortest(transfers.where(F.coalesce("transfer_type", F.lit(0)) != NO_TRANSFER).select(
        "feed_id", F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst"),
        F.greatest(F.coalesce("min_transfer_time", F.lit(0)), F.lit(0)).cast("bigint").alias("walk_s")))
    before = None
    while (now := size(found)) != before:
        before = now
        onward = found.select("feed_id", F.col("src").alias("_mid"), F.col("dst").alias("_end"), F.col("walk_s").alias("_more"))
        joined = found.withColumnRenamed("dst", "_mid").join(onward, ["feed_id", "_mid"])
        found = shortest(found.unionByName(joined.select("feed_id", "src", F.col("_end").alias("dst"), (F.col("walk_s") + F.col("_more")).alias("walk_s"))))
    return found


def rides(calls: DataFrame, on_foot: DataFrame, start_s: int, end_s: int) -> DataFrame:
    """(feed_id, stop, dst, times): what one boarding at a stop gives, a walk afterwards included.

    ``times`` lists departures with the earliest arrival that each allows. ``calls`` has departure and
    arrival in seconds; only those between ``start_s`` and ``end_s`` matter.
    """
    trip = ["feed_id", "trip_id"]
    on = calls.where(F.col("departure_s").between(start_s, end_s)).select(*trip, F.col("stop_id").alias("stop"), F.col("stop_sequence").alias("_on"), "departure_s").dropna().distinct()
    off = calls.where(F.col("arrival_s").between(start_s, end_s)).select(*trip, F.col("stop_id").alias("dst"), F.col("stop_sequence").alias("_off"), "arrival_s").dropna().distinct()
    earliest = lambda df: df.where(F.col("stop") != F.col("dst")).groupBy("feed_id", "stop", "dst", "departure_s").agg(F.min("arrival_s").alias("arrival_s"))
    direct = earliest(on.join(off, trip).where("_off > _on and arrival_s >= departure_s")).checkpoint()
    walked = direct.withColumnRenamed("dst", "src").join(on_foot, ["feed_id", "src"]).select(
        "feed_id", "stop", "dst", "departure_s", (F.col("arrival_s") + F.col("walk_s")).alias("arrival_s")).where(F.col("arrival_s") <= end_s)
    return earliest(direct.unionByName(walked)).groupBy("feed_id", "stop", "dst").agg(F.collect_list(F.struct("departure_s", "arrival_s")).alias("times"))


def reachable_stops(calls: DataFrame, transfers: DataFrame, start_s: int, end_s: int) -> DataFrame:
    """(feed_id, from_stop_id, to_stop_id, arrival_s, n_rides) of all other stops reached from each stop in time.

    Round n boards once more, but only where the round before arrived earlier than any with fewer
    rides; a later arrival with more rides can't lead anywhere sooner. Every pair of stops keeps one row,
    so the state is never larger than the result and its starting stops.
    """
    on_foot = walks(transfers, end_s - start_s)
    legs = rides(calls, on_foot, start_s, end_s).checkpoint()
    starts = legs.select("feed_id", "stop").union(on_foot.select("feed_id", "src")).distinct()
    best = starts.select("feed_id", F.col("stop").alias("origin"), "stop", F.lit(start_s).cast("bigint").alias("arrival_s"), F.lit(0).alias("n_rides")).unionByName(
        on_foot.select("feed_id", F.col("src").alias("origin"), F.col("dst").alias("stop"), (F.col("walk_s") + start_s).alias("arrival_s"), F.lit(0).alias("n_rides"))
    ).checkpoint()
    n = 0
    while not (latest := best.where(F.col("n_rides") == n)).isEmpty():
        n += 1
        caught = F.filter("times", lambda t: t["departure_s"] >= F.col("arrival_s"))
        arrived = latest.join(legs, ["feed_id", "stop"]).select(
            "feed_id", "origin", F.col("dst").alias("stop"), F.array_min(F.transform(caught, lambda t: t["arrival_s"])).alias("arrival_s"), F.lit(n).alias("n_rides"))
        best = (
            best.unionByName(arrived.where(F.col("arrival_s").isNotNull())).groupBy("feed_id", "origin", "stop")
            .agg(F.min(F.struct("arrival_s", "n_rides")).alias("_best")).select("feed_id", "origin", "stop", "_best.*").checkpoint()
        )
    return best.where(F.col("origin") != F.col("stop")).select(
        "feed_id", F.col("origin").alias("from_stop_id"), F.col("stop").alias("to_stop_id"), "arrival_s", "n_rides")
