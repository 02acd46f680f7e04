"""Date and time expressions.

Every timestamp in the lake is a zoneless wall-clock time (``TIMESTAMP_NTZ``). Spark's text
parsers return zoned timestamps, whose value depends on the session time zone, so parsers here
read the text as if it carried a ``+0000`` offset and move the resulting instant onto the
zoneless epoch. The result is the written wall-clock time whatever the session's zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.functions.cleaning import strip_ws

# The export's native format: English month abbreviation, 12-hour clock with AM/PM.
EXPORT_FORMAT = "yyyy MMM dd hh:mm:ss a"

# Forms tried in order by ``parse_timestamp_any``: ISO first, then month-first slashes,
# then day-first slashes, then the export's own format.
TIMESTAMP_FORMATS = [
    "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]",
    "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]",
    "yyyy-MM-dd",
    "M/d/yyyy[ H:mm[:ss][.SSSSSSSSS]]",
    "d/M/yyyy[ H:mm[:ss][.SSSSSSSSS]]",
    EXPORT_FORMAT,
]

# Shape every text must have before a format in TIMESTAMP_FORMATS is tried. A failed parse
# costs an exception inside the JVM, so these cheap regular expressions keep each cell to the
# one or two formats that can fit it; a guard never rejects text its format could read.
_FORMAT_SHAPES = {
    "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]": r"^[+-]?[0-9]+-[0-9]+-[0-9]+ ",
    "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]": r"^[+-]?[0-9]+-[0-9]+-[0-9]+[Tt]",
    "yyyy-MM-dd": r"^[+-]?[0-9]+-[0-9]+-[0-9]+$",
    "M/d/yyyy[ H:mm[:ss][.SSSSSSSSS]]": r"^[0-9]+/[0-9]+/[+-]?[0-9]+",
    "d/M/yyyy[ H:mm[:ss][.SSSSSSSSS]]": r"^[0-9]+/[0-9]+/[+-]?[0-9]+",
    EXPORT_FORMAT: r"^[+-]?[0-9]+ [^ ]+ [0-9]+ ",
}

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_ntz(micros: Column) -> Column:
    """Zoneless timestamp ``micros`` microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def _wall_micros(text: Column, fmt: str) -> Column:
    """Microseconds of the written wall-clock time since the epoch, or NULL if ``fmt`` does not fit."""
    ts = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.unix_micros(ts)


def parse_wall_clock(c: Column | str, fmt: str) -> Column:
    """Read text in one datetime pattern as a zoneless timestamp; NULL when it does not fit."""
    return micros_to_ntz(_wall_micros(_c(c), fmt))


def parse_export_timestamp(c: Column | str) -> Column:
    """'2021 Mar 05 01:00:00 PM' -> 2021-03-05 13:00:00; other forms (Spanish months, ISO) -> NULL."""
    return parse_wall_clock(c, EXPORT_FORMAT)


def parse_timestamp_any(c: Column | str, formats: list[str] | None = None) -> Column:
    """Trim, then read by the first of ``formats`` that fits; keep whole seconds.

    The order is fixed, so the value of a cell never depends on its neighbours or on how the
    table is partitioned. Impossible dates ('31/02/2021') and blanks give NULL.
    """
    return parse_trimmed_timestamp(strip_ws(c), formats)


def parse_trimmed_timestamp(c: Column | str, formats: list[str] | None = None) -> Column:
    """``parse_timestamp_any`` of text without white space around it."""
    text = _c(c)
    tries = []
    for f in formats or TIMESTAMP_FORMATS:
        shape = _FORMAT_SHAPES.get(f)
        tries.append(_wall_micros(text, f) if shape is None else
                     F.when(text.rlike(shape), _wall_micros(text, f)))
    # Each use of a Column repeats its whole expression, so the parse is used once.
    seconds = F.unix_seconds(F.timestamp_micros(F.coalesce(*tries)))
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def truncate_to_hour(c: Column | str) -> Column:
    """Floor a zoneless timestamp to its hour, with no zone shift.

    Built from the timestamp's own calendar fields: ``date_trunc`` and timestamp arithmetic go
    through the session zone and would move wall-clock times that a daylight-saving switch skips.
    """
    ts = _c(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Legacy BIGINT milliseconds since 1970-01-01 00:00 wall clock -> zoneless timestamp."""
    return F.timestamp_add("MILLISECOND", _c(c), F.expr(_EPOCH_NTZ))


def parse_iso_hour(c: Column | str) -> Column:
    """The API's hour text 'yyyy-MM-ddTHH:mm' as a zoneless timestamp; NULL if not of that form."""
    text = _c(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"),
                  parse_wall_clock(text, "yyyy-MM-dd'T'HH:mm"))


# Labels for the two halves of a month, in the forms the reports use.
HALF_MONTH_EN = ("first_half", "second_half")
HALF_MONTH_ES = ("1ra_quincena", "2da_quincena")


def half_month_label(day: Column | str, labels: tuple[str, str] = HALF_MONTH_EN) -> Column:
    """First label when day <= 15, the second otherwise (a NULL day included)."""
    return F.when(_c(day) <= 15, F.lit(labels[0])).otherwise(F.lit(labels[1]))
