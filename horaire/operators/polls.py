"""Parsing of logged next-vehicle API polls into typed observations.

A poll line reads ``yyyy-MM-dd;HH:mm;<line>_<stop>_<stop>...;<msg> | <msg> | ...``
with two messages per named stop: the first vehicle, then the next one.

The whole parse is one narrow pipeline: filter -> generate -> project. It never
shuffles, never leaves the JVM, and scales linearly with the log: each task
parses its own split of lines. Every function takes the raw poll table (columns
``poll_id``, ``route_code``, ``received_at``, ``text``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaire.functions.text import digits_to_int, trim_edges

# Shape of a well-formed line: date digits, time digits, a key of digits and
# underscores, then any payload (';' included).
LINE_SHAPE = "^[0-9]++-[0-9]++-[0-9]++;[0-9]++:[0-9]++;[0-9_]*+;"

# Characters that may surround a message without being part of it.
_EDGE = r"[\x00-\x20]*+"
# Prefix shared by predictions and notices: quotes, 'null', 'null', direction.
_PREFIX = _EDGE + r'"*+null\s*+null\s*+([AR])\s*+'
# Prediction: arrival digits, then a signed wait or a phrase, then a unit made of spaces, m and n.
PREDICTION = "^" + _PREFIX + r"([0-9]+)\s*(-?[0-9]+|A l'arret|A l'approche)[\smn]*+" + _EDGE + r"\z"
AT_STOP_PHRASES = ("A l'arret", "A l'approche")

# Status texts the API announces instead of a prediction.
STATUSES = (
    "ARRET NON DESSERVI",
    "ARRET REPORTE",
    "BUS SUIVANT DEVIE",
    "DERNIER PASSAGE",
    "DEVIATION",
    "NON COMMENCE",
    "PAS DE SERVICE",
    "PERTURBATIONS",
    "PREMIER PASSAGE",
    "SERVICE",
    "SERVICE TERMINE",
)
NOTICE = "^" + _PREFIX + r"null\s*(" + "|".join(STATUSES) + r"|\.+|INFO INDISPO\s*\.+)" + _EDGE + r"\z"

TIMETABLE_COLUMNS = ("stamp", "line", "stop", "direction", "arrival_time", "delay", "message", "next")

KIND_PLACEHOLDER = "placeholder"
KIND_PREDICTION = "prediction"
KIND_NOTICE = "notice"
KIND_ERROR = "error"


def _minute_stamp(date_part: Column, time_part: Column) -> Column:
    """Date and time digits as a timestamp: read as text, which is much faster, unless a number has an unusual length."""
    d = F.split(date_part, "-")
    t = F.split(time_part, ":")
    return F.coalesce(
        F.concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz"),
        F.try_make_timestamp_ntz(
            d[0].try_cast("int"), d[1].try_cast("int"), d[2].try_cast("int"),
            t[0].try_cast("int"), t[1].try_cast("int"), F.lit(0),
        ),
    )


def classify_lines(poll_lines: DataFrame) -> DataFrame:
    """Every poll line with its verdict under the line rule.

    Adds ``stamp``, ``key``, ``payload`` (NULL unless kept) and ``reason``:
    NULL for a kept line, ``bad_shape`` when the text does not have the line's
    shape, ``bad_date`` when it does but its numbers form no valid date-time.
    One trailing carriage return is ignored. Each intermediate value is its
    own column, computed once per line.
    """
    text = F.col("text")
    body = F.when(text.endswith("\r"), F.expr("substring(text, 1, length(text) - 1)")).otherwise(text)
    df = poll_lines.withColumn("_parts", F.split(body, ";", 4))
    p = F.col("_parts")
    df = df.withColumn("_shaped", F.coalesce(text.rlike(LINE_SHAPE), F.lit(False)))
    df = df.withColumn("stamp", F.when(F.col("_shaped"), _minute_stamp(p[0], p[1])))
    ok = F.col("stamp").isNotNull()
    return df.withColumns(
        {
            "key": F.when(ok, p[2]),
            "payload": F.when(ok, p[3]),
            "reason": F.when(~F.col("_shaped"), F.lit("bad_shape")).when(~ok, F.lit("bad_date")),
        }
    ).drop("_parts", "_shaped")


def poll_records(poll_lines: DataFrame) -> DataFrame:
    """Well-formed poll lines split into poll_id, stamp, key and untrimmed payload."""
    return classify_lines(poll_lines).where(F.col("reason").isNull()).select("poll_id", "stamp", "key", "payload")


def quarantined_lines(poll_lines: DataFrame) -> DataFrame:
    """Poll lines failing the line rule, with the reason they were set aside."""
    return (
        classify_lines(poll_lines)
        .where(F.col("reason").isNotNull())
        .select("poll_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"), "text", "reason")
    )


def _key_parts(key: Column) -> Column:
    """Key split on '_' once trailing underscores are gone: [line, stop, stop, ...]."""
    return F.split(F.regexp_replace(key, "_+$", ""), "_", -1)


def _payload_tokens(payload: Column) -> Column:
    """Tokens of a payload: edge-trimmed, split on '|', trailing empty tokens dropped.

    An empty payload gives one empty token; a payload made only of '|' gives none.
    """
    trimmed = trim_edges(payload)
    stripped = F.rtrim(trimmed, F.lit("|"))
    return (
        F.when(trimmed == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\|", -1))
    )


def decode_tokens(items: DataFrame) -> DataFrame:
    """Adds ``_pred`` and ``_notice``, the groups of a ``token`` of that form, else NULL.

    ``_pred`` holds direction, arrival digits and wait, ``_notice`` direction and status. Each pattern runs
    once, as a full-match replacement that rewrites a matching token to its groups joined
    by '|' (a character no token holds, since the payload was split on it).
    """
    groups = lambda column: F.when(F.col(column).contains("|"), F.split(column, r"\|"))
    df = items.withColumn("_pred", F.regexp_replace("token", PREDICTION, "$1|$2|$3")).withColumn("_pred", groups("_pred"))
    df = df.withColumn("_notice", F.when(F.col("_pred").isNull(), F.regexp_replace("token", NOTICE, "$1|$2")))
    return df.withColumn("_notice", groups("_notice"))


def _decoded() -> Column:
    """Kind and typed fields of a message from the columns of :func:`decode_tokens`, as one struct."""
    pred, notice, named = F.col("_pred"), F.col("_notice"), F.col("_n") > 0
    digits, wait = pred[1], pred[2]
    # Twelve digits are read as text, which is much faster than making a time of five numbers.
    part = lambda start, length: F.substring(digits, start, length)
    minute = F.concat(part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit(" "), part(9, 2), F.lit(":"), part(11, 2))
    return F.struct(
        F.when(~named, F.lit(KIND_PLACEHOLDER))
        .when(pred.isNotNull(), F.lit(KIND_PREDICTION))
        .when(notice.isNotNull(), F.lit(KIND_NOTICE))
        .otherwise(F.lit(KIND_ERROR)).alias("kind"),
        F.when(named, F.coalesce(pred[0], notice[0], F.lit("error"))).alias("direction"),
        F.when(F.length(digits) == 12, minute.try_cast("timestamp_ntz")).alias("arrival_time"),
        F.when(wait.isin(*AT_STOP_PHRASES), F.lit(0)).otherwise(wait.try_cast("int")).alias("delay"),
        F.when(named & pred.isNull(), F.coalesce(notice[1], trim_edges("token"))).alias("message"),
        "token",
    )


def poll_items(poll_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per placeholder or per stop message of every well-formed line.

    Stop-less keys give one placeholder row; keys naming
    stops give one row per token kept, pairing token i with stop i div 2
    (surplus tokens and stops vanish). Columns: poll_id, stamp, ``keep``
    columns of the raw table, line, stop, stop_index, next and ``_dec``, the message as decoded. No
    shuffle; the key and payload are split once per line. Tokens are decoded
    as rows, not inside their array, where Spark would not compile the code.
    """
    # Rejected lines get no slots instead of being filtered out, and the generator
    # is an outer one: Spark would otherwise infer a size filter on the slot
    # array and push it below these projections, repeating the whole parse.
    recs = classify_lines(poll_lines)
    recs = recs.withColumn("_kparts", _key_parts(F.col("key")))
    recs = recs.withColumn("_n", F.size("_kparts") - 1)
    recs = recs.withColumn(
        "_tokens",
        F.when(F.col("reason").isNotNull(), F.array().cast("array<string>"))
        .when(F.col("_n") == 0, F.array(F.lit(None).cast("string")))
        .otherwise(F.slice(_payload_tokens(F.col("payload")), 1, F.greatest(F.col("_n"), F.lit(1)) * 2)),
    )
    tokens = recs.select("poll_id", "stamp", *keep, "_kparts", "_n", F.posexplode_outer("_tokens").alias("_i", "token"))
    decoded = decode_tokens(tokens.where(F.col("_i").isNotNull()))
    named, at = F.col("_n") > 0, F.shiftright("_i", 1)
    # The message is a generated field again, so that no later filter is pushed below the decoding and repeats it.
    # ``next`` is none: jobs that want first vehicles only leave the other half of the tokens undecoded.
    return decoded.select(
        "poll_id", "stamp", *keep,
        digits_to_int(F.col("_kparts")[0]).alias("line"),
        F.when(named, digits_to_int(F.get("_kparts", at + 1))).alias("stop"),
        F.when(named, at).alias("stop_index"),
        (F.col("_i") % 2 == 1).alias("next"),
        F.explode_outer(F.array(_decoded())).alias("_dec"),
    )


def decode_items(items: DataFrame) -> DataFrame:
    """Each item with its kind (placeholder, prediction, notice or unparsed) and typed fields.

    Adds kind, direction, arrival_time, delay and message, with the timetable's
    conventions: unparsed rows lose line and stop; placeholders keep only stamp,
    line and next.
    """
    kind = F.col("_dec.kind")
    return items.withColumns(
        {
            "line": F.when(kind != KIND_ERROR, F.col("line")),
            "stop": F.when(kind.isin(KIND_PREDICTION, KIND_NOTICE), F.col("stop")),
            **{c: F.col(f"_dec.{c}") for c in ("kind", "direction", "arrival_time", "delay", "message", "token")},
        }
    ).drop("_dec")


def poll_slots(poll_lines: DataFrame) -> DataFrame:
    """Each named stop paired with its message tokens (first vehicle, then next)."""
    return (
        poll_items(poll_lines)
        .where(F.col("_dec.kind") != KIND_PLACEHOLDER)
        .select("poll_id", "stamp", "line", "stop", "stop_index", "next", "_dec.token")
    )


def empty_polls(poll_lines: DataFrame) -> DataFrame:
    """One placeholder row per well-formed poll whose key names no stop."""
    recs = classify_lines(poll_lines).where(F.col("reason").isNull())
    parts = _key_parts(F.col("key"))
    return recs.where(F.size(parts) == 1).select("poll_id", "stamp", digits_to_int(parts[0]).alias("line"))


def decoded_items(poll_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All items of all well-formed lines, decoded (see :func:`decode_items`)."""
    return decode_items(poll_items(poll_lines, keep))


def arrival_predictions(poll_lines: DataFrame) -> DataFrame:
    """Prediction tokens decoded into direction, arrival time and wait in minutes."""
    return decoded_items(poll_lines).where(F.col("kind") == KIND_PREDICTION).select(
        "poll_id", "stamp", "line", "stop", "direction", "arrival_time", "delay", "next"
    )


def service_notices(poll_lines: DataFrame) -> DataFrame:
    """Status notice tokens decoded into direction and status text."""
    return decoded_items(poll_lines).where(F.col("kind") == KIND_NOTICE).select(
        "poll_id", "stamp", "line", "stop", "direction", "message", "next"
    )


def unparsed_messages(poll_lines: DataFrame) -> DataFrame:
    """Tokens that are neither predictions nor notices, kept as error rows."""
    return decoded_items(poll_lines).where(F.col("kind") == KIND_ERROR).select(
        "poll_id", "stamp", "direction", "message", "next"
    )


def actual_timetable(poll_lines: DataFrame, with_poll_id: bool = False) -> DataFrame:
    """The typed observation table: one row per placeholder or stop message.

    Columns stamp, line, stop, direction, arrival_time, delay, message, next
    (optionally preceded by poll_id). Repeated lines give their rows again.
    """
    cols = (("poll_id",) if with_poll_id else ()) + TIMETABLE_COLUMNS
    return decoded_items(poll_lines).select(*cols)


def line_item_counts(poll_lines: DataFrame) -> DataFrame:
    """Every poll line with the number of items it yields, by kind, without exploding it.

    Adds ``reason`` (see :func:`classify_lines`) and n_placeholders,
    n_predictions, n_notices, n_errors computed with array functions on the
    line's own tokens, so a report over these counts needs a single aggregate.
    """
    lines = classify_lines(poll_lines)
    kept = F.col("reason").isNull()
    parts = _key_parts(F.col("key"))
    n_stops = F.size(parts) - 1
    tokens = F.slice(_payload_tokens(F.col("payload")), 1, F.greatest(n_stops, F.lit(1)) * 2)
    trimmed = F.transform(tokens, lambda t: trim_edges(t))
    n_tokens = F.size(trimmed)
    n_pred = F.size(F.filter(trimmed, lambda t: t.rlike(PREDICTION)))
    n_notice = F.size(F.filter(trimmed, lambda t: ~t.rlike(PREDICTION) & t.rlike(NOTICE)))
    has_stops = kept & (n_stops > 0)
    return lines.withColumns(
        {
            "n_placeholders": F.when(kept & (n_stops == 0), 1).otherwise(0),
            "n_predictions": F.when(has_stops, n_pred).otherwise(0),
            "n_notices": F.when(has_stops, n_notice).otherwise(0),
            "n_errors": F.when(has_stops, n_tokens - n_pred - n_notice).otherwise(0),
        }
    )


def lines_possibly_for(poll_lines: DataFrame, line: int) -> DataFrame:
    """Lines that can hold stop messages of ``line``: a cheap necessary condition on the raw text.

    A kept line whose key starts with that line number (leading zeros allowed)
    and names a stop contains ';<zeros><line>_', so every other line can be
    skipped before the parse without changing any result about that line.
    """
    return poll_lines.where(F.col("text").rlike(f";0*{int(line)}_"))
