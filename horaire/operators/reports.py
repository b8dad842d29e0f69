"""Reports over the observation table ``timetable_actual`` and the raw poll log.

All are aggregations that Spark runs with a partial (map-side) aggregate before
the shuffle, so the exchanged data is one row per group and task, never the
facts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horaire.functions.text import ntz_seconds
from horaire.operators import polls


def first_vehicle_waits(actual: DataFrame) -> DataFrame:
    """First-vehicle predictions with an arrival and a wait at a known line and stop."""
    return actual.where(
        ~F.col("next")
        & F.col("line").isNotNull()
        & F.col("stop").isNotNull()
        & F.col("arrival_time").isNotNull()
        & F.col("delay").isNotNull()
        & F.col("direction").isin("A", "R")
    )


def next_arrivals(actual: DataFrame, line: int, direction: str, stops: list[int]) -> DataFrame:
    """First-vehicle predictions with an arrival for one line, direction and stop set."""
    return actual.where(
        (F.col("line") == line)
        & (F.col("direction") == direction)
        & ~F.col("next")
        & F.col("arrival_time").isNotNull()
        & F.col("stop").isin(*stops)
    ).select("stamp", "stop", "delay")


def delay_grid(arrivals: DataFrame, stops: list[int]) -> DataFrame:
    """Pivot waits to one row per poll stamp and one int column per stop, in list order.

    A cell is the minimum wait announced for that stamp and stop; a listed stop
    never seen keeps an all-NULL column. One aggregate with a fixed column list:
    a single exchange on ``stamp`` (``pivot`` would add a second one).
    """
    cells = [F.min(F.when(F.col("stop") == s, F.col("delay"))).cast("int").alias(str(s)) for s in stops]
    if not cells:
        return arrivals.select("stamp").distinct()
    return arrivals.groupBy("stamp").agg(*cells)


def line_delay_grids(actual: DataFrame, order: DataFrame, line: int | None = None, direction: str | None = None) -> DataFrame:
    """Announced waits per poll minute of every line and direction, or of those asked for.

    ``waits`` has one element for each stop of ``order(line, direction, position, stop)``, in travel order, NULL where
    no poll announced a wait. Lists instead of columns let lines with different stops share a table.
    """
    for column, wanted in (("line", line), ("direction", direction)):
        if wanted is not None:
            actual, order = actual.where(F.col(column) == wanted), order.where(F.col(column) == wanted)
    sizes = order.groupBy("line", "direction").agg(F.max("position").alias("_last"))
    cells = (
        actual.where(~F.col("next") & F.col("arrival_time").isNotNull())
        .join(order.join(sizes, ["line", "direction"]), ["line", "direction", "stop"])
        .groupBy("line", "direction", "stamp", "_last", "position").agg(F.min("delay").alias("wait"))
    )
    # A list is as long as the line has stops, whatever the number of polls.
    rows = cells.groupBy("line", "direction", "stamp", "_last").agg(F.map_from_entries(F.collect_list(F.struct("position", "wait"))).alias("_waits"))
    return rows.select(
        "line", "direction", "stamp", F.transform(F.sequence(F.lit(0), "_last"), lambda i: F.try_element_at("_waits", i)).alias("waits"))


def grid_lines(grids: DataFrame, order: DataFrame) -> DataFrame:
    """The grids as CSV text ``line, direction, stamp, value``, each headed (stamp NULL) by the names of its own stops."""
    stops = order.join(grids.select("line", "direction").distinct(), ["line", "direction"], "left_semi")
    named = stops.groupBy("line", "direction").agg(F.array_sort(F.collect_list(F.struct("position", "stop"))).alias("_stops"))
    text = lambda values: F.transform(values, lambda v: F.coalesce(v.cast("string"), F.lit("")))
    header = named.select("line", "direction", F.lit(None).cast("timestamp_ntz").alias("stamp"), F.concat_ws(",", F.lit("stamp"), text(F.col("_stops.stop"))).alias("value"))
    return header.unionByName(grids.select("line", "direction", "stamp", F.concat_ws(",", F.date_format("stamp", "yyyy-MM-dd HH:mm"), text(F.col("waits"))).alias("value")))


def preview(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """A repeatable sample: the first ``n`` rows in a total order (a top-n, not a sort of everything)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def observed_lines(actual: DataFrame) -> DataFrame:
    return actual.select("line").distinct()


def notice_vocabulary(actual: DataFrame) -> DataFrame:
    return actual.where((F.col("direction") != "error") & F.col("message").isNotNull()).select("message").distinct()


def unparsed_count(actual: DataFrame) -> DataFrame:
    return actual.agg(F.count_if(F.col("direction") == "error").alias("n"))


def stops_by_direction(actual: DataFrame) -> DataFrame:
    return (
        actual.where(F.col("stop").isNotNull() & F.col("direction").isin("A", "R"))
        .select("line", "direction", "stop")
        .distinct()
    )


def stops_in_both_directions(actual: DataFrame) -> DataFrame:
    """(line, stop) seen both outbound and on return: one grouped pass with two flags."""
    return (
        stops_by_direction(actual)
        .groupBy("line", "stop")
        .agg(
            F.bool_or(F.col("direction") == "A").alias("_a"),
            F.bool_or(F.col("direction") == "R").alias("_r"),
        )
        .where("_a AND _r")
        .select("line", "stop")
    )


def wait_stats_by_stop_hour(actual: DataFrame) -> DataFrame:
    return (
        first_vehicle_waits(actual)
        .withColumn("hour_start", floor_to(F.col("stamp"), 3600))
        .groupBy("line", "direction", "stop", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("delay").alias("mean_wait"),
            F.min("delay").alias("min_wait"),
            F.max("delay").alias("max_wait"),
        )
    )


def _top_ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top ``n`` rows of a small aggregate with a 1-based rank in that order."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def worst_stops_by_wait(actual: DataFrame, n: int = 20) -> DataFrame:
    per_stop = (
        first_vehicle_waits(actual)
        .groupBy("line", "direction", "stop")
        .agg(F.avg("delay").alias("mean_wait"), F.count(F.lit(1)).alias("n"))
    )
    order = [F.col("mean_wait").desc(), F.col("line").asc(), F.col("direction").asc(), F.col("stop").asc()]
    return _top_ranked(per_stop, order, n).select("rank", "line", "direction", "stop", "mean_wait", "n")


def frequent_unparsed_messages(unparsed: DataFrame, n: int = 20) -> DataFrame:
    counts = unparsed.groupBy("message").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("message").asc()]
    return _top_ranked(counts, order, n).select("rank", "message", "n")


def duplicate_polls(poll_lines: DataFrame) -> DataFrame:
    return (
        poll_lines.groupBy("poll_id")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def late_poll_arrivals(poll_lines: DataFrame, late_after_min: int = 30) -> DataFrame:
    """Per requested line: kept rows, rows stored over ``late_after_min`` after their stamp, worst lag."""
    recs = polls.classify_lines(poll_lines).where(F.col("reason").isNull())
    lag_us = F.timestamp_diff("MICROSECOND", F.col("stamp"), F.col("received_at").cast("timestamp_ntz"))
    return recs.groupBy("route_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag_us > late_after_min * 60 * 1_000_000).alias("n_late"),
        F.max(F.floor(lag_us / 1_000_000)).cast("bigint").alias("max_lag_s"),
    )


def floor_to(ts, seconds: int):
    """A zone-less timestamp rounded down to a whole multiple of ``seconds`` since 1970-01-01."""
    secs = ntz_seconds(ts)
    start = secs - F.pmod(secs, F.lit(seconds))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=start.cast("decimal(18,6)"))


def _quality(poll_lines: DataFrame, bucket_name: str, seconds: int) -> DataFrame:
    """Line-level counters summed per (route_code, bucket of received_at): one pass, one exchange."""
    counted = polls.line_item_counts(poll_lines).withColumn(
        bucket_name, floor_to(F.col("received_at").cast("timestamp_ntz"), seconds)
    )
    return counted.groupBy("route_code", bucket_name).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("n_dropped"),
        F.sum("n_placeholders").alias("n_placeholders"),
        F.sum("n_predictions").alias("n_predictions"),
        F.sum("n_notices").alias("n_notices"),
        F.sum("n_errors").alias("n_errors"),
    )


def quality_by_line_hour(poll_lines: DataFrame) -> DataFrame:
    """Per (route_code, hour of receipt): rows, dropped lines and decoded item counts."""
    return _quality(poll_lines, "hour_start", 3600).select(
        "route_code", "hour_start", "n_rows", "n_dropped", "n_placeholders", "n_predictions", "n_notices", "n_errors"
    )


def quality_by_line_window(poll_lines: DataFrame, minutes: int = 5) -> DataFrame:
    """Per (window of receipt, route_code): rows, dropped lines and unparsed messages."""
    return _quality(poll_lines, "window_start", minutes * 60).select(
        "window_start", "route_code", "n_rows", "n_dropped", "n_errors"
    )


def approx_wait_quantiles(actual: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of first-vehicle waits per stop, from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and task, so its
    relative rank error is about 1/accuracy whatever the group size.
    """
    return (
        first_vehicle_waits(actual)
        .groupBy("line", "direction", "stop")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "line", "direction", "stop", "n",
            F.col("_q")[0].cast("int").alias("p50_wait"),
            F.col("_q")[1].cast("int").alias("p90_wait"),
        )
    )


def approx_distinct_stops(actual: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stops per line (fixed-size sketch per group)."""
    return (
        actual.where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(F.approx_count_distinct("stop", rsd).cast("bigint").alias("approx_stops"))
    )


def approx_busiest_stops(actual: DataFrame, share: float = 0.01) -> DataFrame:
    """Line and stop pairs holding at least ``share`` of stop-level observations.

    Counts per pair are exact and partially aggregated before the shuffle. The
    grand total is a scalar subquery, summed in every partition of these counts first.
    """
    counts = (
        actual.where(F.col("line").isNotNull() & F.col("stop").isNotNull())
        .groupBy("line", "stop")
        .agg(F.count(F.lit(1)).alias("est_n"))
    )
    total = counts.agg(F.sum("est_n")).scalar()
    return counts.where(F.col("est_n") >= F.lit(share) * total).select("line", "stop", "est_n")
