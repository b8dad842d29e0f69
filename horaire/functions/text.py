"""Column expressions for cleaning and parsing text.

Everything here returns a native Spark ``Column``: no Python runs per row, so
the expressions stay inside whole-stage code generation wherever they are used.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of whole values (\z, unlike $, doesn't pass over a final line break). Strict numbers: Spark's casts alone would also accept '1d', 'NaN' or '0x1'.
INT_SHAPE = r"^\s*[+-]?[0-9]+\s*\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_SHAPE = r"^[0-9]{8}\z"
SERVICE_TIME = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"

# One CSV field after its comma: a double-quoted run with doubled inner quotes, or anything up to the next comma.
CSV_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters U+0000 to U+0020, for trimming without a regular expression.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def trim_edges(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE))


def clean_int(c: Column | str) -> Column:
    """Edge-trimmed text as a base-10 int with optional sign, else NULL."""
    t = trim_edges(c)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def digits_to_int(c: Column | str) -> Column:
    """Decimal digits as int; NULL when empty or out of 32-bit range."""
    return col_of(c).try_cast("int")


def strict_int(c: Column | str, width: str = "int") -> Column:
    """Optional spaces, optional sign, ASCII digits within range, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INT_SHAPE), F.trim(c).try_cast(width))


def strict_double(c: Column | str) -> Column:
    """Decimal number written with '.', optional sign and exponent, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def compact_date(c: Column | str) -> Column:
    """Exactly eight digits yyyyMMdd forming a valid date, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyyMMdd"))


def service_time(c: Column | str) -> Column:
    """GTFS service time H:MM:SS or HH:MM:SS as 1970-01-01 plus that duration.

    Hours may pass 23 (a trip after midnight), so 25:10:00 gives 1970-01-02 01:10.
    """
    c = col_of(c)
    h = F.substring_index(c, ":", 1).try_cast("int")
    m = F.substring(c, -5, 2).try_cast("int")
    s = F.substring(c, -2, 2).try_cast("int")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(c.rlike(SERVICE_TIME), F.timestamp_add("SECOND", h * 3600 + m * 60 + s, epoch))


def ntz_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, col_of(ts))


def csv_fields(c: Column | str) -> Column:
    """Split one RFC 4180 line into its unquoted fields, as an array of strings.

    Without a double quote it is split at its commas, which is much faster. Otherwise the line gets a comma in
    front, so that every field, an empty first one too, follows one.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), col_of(c)), F.lit(CSV_FIELD), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(~col_of(c).contains('"'), F.split(c, ",", -1)).otherwise(quoted)


def _plain_letters() -> tuple[str, str]:
    """Letters that Unicode composes of one letter and marks, then all marks; and the plain letters."""
    accented, plain, marks = [], [], []
    for char in map(chr, range(0x80, min(sys.maxunicode, 0xFFFF) + 1)):
        if unicodedata.category(char) == "Mn":
            marks.append(char)
            continue
        base, *rest = unicodedata.normalize("NFD", char)
        if rest and all(unicodedata.category(r) == "Mn" for r in rest):
            accented.append(char)
            plain.append(base)
    return "".join(accented + marks), "".join(plain)


ACCENTED, PLAIN = _plain_letters()


def fold_name(c: Column | str) -> Column:
    """Upper-case a name and remove its diacritics, composed or not."""
    return F.translate(F.upper(col_of(c)), ACCENTED, PLAIN)


def name_words(c: Column | str) -> Column:
    """Distinct words of a folded name, split at every character that is not a letter or digit."""
    parts = F.split(fold_name(c), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda w: F.length(w) > 0))


def ntz_to_instant(ts: Column | str) -> Column:
    """A zone-less timestamp as the TIMESTAMP instant with the same UTC wall clock.

    Event-time operators (watermarks, windows) need TIMESTAMP; going through
    epoch microseconds keeps the conversion exact whatever the session zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col_of(ts)))


def instant_to_ntz(ts: Column | str) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=(F.unix_micros(col_of(ts)) / 1_000_000).cast("decimal(18,6)"))
