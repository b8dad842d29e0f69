"""From repeated predictions to observed vehicle passages, legs and runs.

Polls carry no vehicle or trip id, so passages are inferred: at one stop, a
vehicle's predictions form a run of polls whose announced arrival barely moves.
This can merge bunched buses or split a suddenly delayed one; results are
estimates, not ground truth.

Scale: predictions are first reduced to one row per (line, direction, stop,
poll minute), so each window partition holds at most one row per minute of
service at one stop, whatever the number of collectors polling it. Joins between
stops are equi-joins on time buckets, never per-pair products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horaire.functions.text import ntz_seconds
from horaire.operators import graph

STOP_KEY = ["line", "direction", "stop"]
NEW_PASSAGE_JUMP_MIN = 3
NEW_PASSAGE_GAP_MIN = 10
LEG_WINDOW_MIN = 15


def first_vehicle_polls(actual: DataFrame) -> DataFrame:
    """One row per (line, direction, stop, stamp): the earliest first-vehicle arrival announced."""
    return (
        actual.where(
            ~F.col("next")
            & F.col("arrival_time").isNotNull()
            & F.col("line").isNotNull()
            & F.col("stop").isNotNull()
            & F.col("direction").isin("A", "R")
        )
        .groupBy(*STOP_KEY, "stamp")
        .agg(F.min("arrival_time").alias("arrival_time"))
    )


def polls_with_passage(polls: DataFrame, jump_min: int = NEW_PASSAGE_JUMP_MIN, gap_min: int = NEW_PASSAGE_GAP_MIN) -> DataFrame:
    """Number the passages at each stop: a new one starts when the arrival jumps or polls pause."""
    w = Window.partitionBy(*STOP_KEY).orderBy("stamp")
    prev_arr = F.lag("arrival_time").over(w)
    prev_stamp = F.lag("stamp").over(w)
    starts = (
        prev_stamp.isNull()
        | (F.timestamp_diff("SECOND", prev_arr, F.col("arrival_time")) > jump_min * 60)
        | (F.timestamp_diff("SECOND", prev_stamp, F.col("stamp")) > gap_min * 60)
    )
    flagged = polls.withColumn("_start", starts.cast("int"))
    return flagged.withColumn(
        "passage", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    ).drop("_start")


def passages_from_polls(numbered: DataFrame) -> DataFrame:
    """Collapse numbered polls: observed time is the last poll's announced arrival."""
    return numbered.groupBy(*STOP_KEY, "passage").agg(
        F.max_by("arrival_time", "stamp").alias("observed_time"),
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
        F.count(F.lit(1)).alias("n_polls"),
    )


def observed_passages(actual: DataFrame) -> DataFrame:
    return passages_from_polls(polls_with_passage(first_vehicle_polls(actual)))


def observed_headways(passages: DataFrame, bunched_below_min: float = 2.0) -> DataFrame:
    """Headways between consecutive passages at each stop: count, mean, variation, bunching."""
    w = Window.partitionBy(*STOP_KEY).orderBy("passage")
    h = passages.withColumn(
        "_h", F.timestamp_diff("SECOND", F.lag("observed_time").over(w), F.col("observed_time")) / 60.0
    ).where(F.col("_h").isNotNull())
    stats = h.groupBy(*STOP_KEY).agg(
        F.count(F.lit(1)).alias("n_headways"),
        F.avg("_h").alias("mean_headway_min"),
        F.stddev_pop("_h").alias("_sd"),
        F.count_if(F.col("_h") < bunched_below_min).alias("n_bunched"),
    )
    return stats.select(
        *STOP_KEY, "n_headways", "mean_headway_min",
        F.when(F.col("mean_headway_min") > 0, F.col("_sd") / F.col("mean_headway_min")).alias("cv"),
        "n_bunched",
    )


def prediction_errors(actual: DataFrame) -> DataFrame:
    """Each first-vehicle poll with its error against the passage's observed time and its horizon."""
    numbered = polls_with_passage(first_vehicle_polls(actual))
    pw = Window.partitionBy(*STOP_KEY, "passage").orderBy("stamp").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_obs = numbered.withColumn("_observed", F.last("arrival_time").over(pw))
    return with_obs.select(
        *STOP_KEY, "stamp", "passage",
        (F.timestamp_diff("SECOND", F.col("_observed"), F.col("arrival_time")) / 60.0).alias("error_min"),
        F.least(
            F.greatest(F.floor(F.timestamp_diff("SECOND", F.col("stamp"), F.col("arrival_time")) / 60.0), F.lit(0)),
            F.lit(60),
        ).cast("int").alias("horizon_min"),
    )


def accuracy_by_horizon(errors: DataFrame) -> DataFrame:
    return errors.groupBy("horizon_min").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("error_min").alias("mean_error_min"),
        F.avg(F.abs("error_min")).alias("mean_abs_error_min"),
    )


def bias_regression(errors: DataFrame) -> DataFrame:
    """Per line, least squares of error on horizon with Spark's regression aggregates."""
    x, y = F.col("horizon_min").cast("double"), F.col("error_min")
    fit = errors.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("horizon_min").alias("_nx"),
        F.regr_intercept(y, x).alias("intercept_min"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_vy"),
    )
    return fit.where(F.col("_nx") >= 2).select(
        "line", "n", "intercept_min", "slope", F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2")
    )


def disruption_periods(actual: DataFrame, gap_min: int = NEW_PASSAGE_GAP_MIN) -> DataFrame:
    """Runs of polls where a stop kept announcing the same status notice instead of predictions."""
    rows = actual.where(
        ~F.col("next") & F.col("line").isNotNull() & F.col("stop").isNotNull() & F.col("direction").isin("A", "R")
    )
    states = rows.groupBy(*STOP_KEY, "stamp").agg(
        F.when(F.count_if(F.col("message").isNull()) > 0, F.lit(None).cast("string"))
        .otherwise(F.min("message")).alias("message"),
        (F.count_if(F.col("message").isNull()) > 0).alias("_pred"),
    )
    w = Window.partitionBy(*STOP_KEY).orderBy("stamp")
    # Notices are never empty text, so '' stands for a prediction state.
    state = F.when(F.col("_pred"), F.lit("")).otherwise(F.col("message"))
    starts = (
        F.lag(state).over(w).isNull()
        | (F.lag(state).over(w) != state)
        | (F.timestamp_diff("SECOND", F.lag("stamp").over(w), F.col("stamp")) > gap_min * 60)
    )
    runs = states.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        runs.where(~F.col("_pred"))
        .groupBy(*STOP_KEY, "_run", "message")
        .agg(F.min("stamp").alias("start_stamp"), F.max("stamp").alias("end_stamp"), F.count(F.lit(1)).alias("n_polls"))
        .select(*STOP_KEY, "start_stamp", "message", "end_stamp", "n_polls")
    )


def _bucket(ts, minutes: int):
    return F.floor(ntz_seconds(ts) / (minutes * 60)).cast("long")


def vehicle_legs(passages: DataFrame, order: DataFrame, window_min: int = LEG_WINDOW_MIN) -> DataFrame:
    """Link each passage to the earliest passage at the next stop 0 to ``window_min`` minutes later.

    An as-of style join: successors are keyed by a ``window_min`` time bucket and
    each passage probes its own bucket and the next one, then the exact window
    and the earliest candidate (a grouped min) decide.
    """
    positioned = passages.join(order, ["line", "direction", "stop"])
    src = positioned.select(
        "line", "direction", "stop", "passage", "observed_time",
        (F.col("position") + 1).alias("_to_pos"),
        F.explode(F.array(_bucket(F.col("observed_time"), window_min), _bucket(F.col("observed_time"), window_min) + 1)).alias("_b"),
    )
    dst = positioned.select(
        "line", "direction",
        F.col("position").alias("_to_pos"),
        F.col("stop").alias("to_stop"),
        F.col("passage").alias("to_passage"),
        F.col("observed_time").alias("_to_time"),
        _bucket(F.col("observed_time"), window_min).alias("_b"),
    )
    gap = F.timestamp_diff("SECOND", F.col("observed_time"), F.col("_to_time"))
    cands = src.join(dst, ["line", "direction", "_to_pos", "_b"]).where((gap >= 0) & (gap <= window_min * 60))
    best = cands.groupBy("line", "direction", "stop", "passage").agg(
        F.min(F.struct("_to_time", "to_passage", "to_stop", "observed_time")).alias("_s")
    )
    return best.select(
        "line", "direction", "stop", "passage",
        F.col("_s.to_stop").alias("to_stop"),
        F.col("_s.to_passage").alias("to_passage"),
        F.floor(F.timestamp_diff("SECOND", F.col("_s.observed_time"), F.col("_s._to_time")) / 60).cast("int").alias("travel_min"),
    )


def node(stop_col: str, passage_col: str):
    """A passage's node id within its line and direction: 'stop:passage'."""
    return F.concat_ws(":", F.col(stop_col).cast("string"), F.col(passage_col).cast("string"))


def run_calls(legs: DataFrame, order: DataFrame, passages: DataFrame) -> DataFrame:
    """Chain legs into runs, one row per run and passage: keep one incoming leg per passage, then follow the chains.

    Chains are resolved by pointer jumping (log of the run length in rounds),
    so a run along a long line needs a handful of distributed joins. A run is known by its first
    ``start_stop`` and ``start_passage``; ``place`` counts its passages from 0.
    """
    pos = order.select("line", "direction", "stop", "position")
    ranked = legs.join(pos, ["line", "direction", "stop"])
    keep = ranked.groupBy("line", "direction", "to_stop", "to_passage").agg(
        F.min(F.struct("travel_min", "position", "passage", "stop")).alias("_k")
    ).select(
        "line", "direction",
        F.col("_k.stop").alias("stop"), F.col("_k.passage").alias("passage"), "to_stop", "to_passage",
    )
    edges = keep.select(
        F.struct("line", "direction").alias("scope"),
        node("stop", "passage").alias("src"),
        node("to_stop", "to_passage").alias("dst"),
    )
    members = graph.chain_roots(edges, "scope")
    times = passages.select(
        F.struct("line", "direction").alias("scope"),
        node("stop", "passage").alias("node"),
        "stop", "passage", "observed_time",
    )
    start = F.split("root", ":")
    return members.join(times, ["scope", "node"]).select(
        "scope.line", "scope.direction", start[0].cast("int").alias("start_stop"), start[1].cast("int").alias("start_passage"),
        F.col("depth").alias("place"), "stop", "passage", "observed_time")


def vehicle_trajectories(calls: DataFrame) -> DataFrame:
    """Runs from their calls (see :func:`run_calls`): where and when each begins and ends."""
    runs = calls.groupBy("line", "direction", "start_stop", "start_passage").agg(
        F.min(F.struct("observed_time", "stop", "passage")).alias("_first"),
        F.max(F.struct("place", "observed_time", "stop", "passage")).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("n_stops"),
    )
    return runs.select(
        "line", "direction", "start_stop", "start_passage",
        F.col("_last.stop").alias("end_stop"),
        F.col("_last.passage").alias("end_passage"),
        "n_stops",
        F.col("_first.observed_time").alias("start_time"),
        F.col("_last.observed_time").alias("end_time"),
    )
