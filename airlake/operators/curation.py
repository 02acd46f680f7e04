"""One trustworthy measurements table from the export.

The export mixes number and date forms. Here each text is read by its own look, where the loader and the
typed projection each take one rule for all: a comma beside a point parts thousands, a lone comma is the
decimal mark. A line that doesn't say which station measured how much of what and when is set aside with
the reason. Lines exported more than once are stored once, with their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.cleaning import clean_string, strict_integer, strip_ws, without_markers
from airlake.functions.temporal import parse_timestamp_any
from airlake.schemas import MEASUREMENT_COLUMNS

MEASUREMENT = ["estacion_id", "msfl_code", "med_fecha_inicio", "med_fecha_final", "concentracion"]
# Spanish month names of the export that differ from the English ones.
SPANISH_MONTHS = {"Ene": "Jan", "Abr": "Apr", "Ago": "Aug", "Dic": "Dec"}
# How nearly all times of the export are written.
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_USUAL_TIME = rf"^[0-9]{{4}} ({'|'.join(_MONTHS)}) [0-9]{{2}} (0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} [AP]M\z"
_SPANISH_MONTH = rf"(?i)^[0-9]+ ({'|'.join(SPANISH_MONTHS)}) "


def read_number(c: Column | str) -> Column:
    """A number in plain digits, with an optional unit behind white space; NULL for other text.

    '1,591.66' -> 1591.66, '1,234,567' -> 1234567.0, '12,5' -> 12.5, '24.17 µg/m3' -> 24.17, 'ND' -> NULL.
    """
    digits = F.regexp_extract(clean_string(c), r"(?U)^\S+", 0)
    grouped = F.contains(digits, F.lit(".")) | (F.regexp_count(digits, F.lit(",")) > 1)
    plain = F.when(grouped, F.replace(digits, F.lit(","), F.lit(""))).otherwise(F.translate(digits, ",", "."))
    return F.when(plain.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), plain.try_cast("double"))


def english_months(text: Column | str) -> Column:
    """The text of a time with the export's Spanish month names in English."""
    text = english = F.col(text) if isinstance(text, str) else text
    for spanish, month in SPANISH_MONTHS.items():
        english = F.regexp_replace(english, rf"(?i) {spanish} ", f" {month} ")
    return F.when(text.rlike(_SPANISH_MONTH), english).otherwise(text)


def read_time(c: Column | str) -> Column:
    """A time in any form of the export, with English or Spanish months; NULL for other text."""
    return parse_timestamp_any(english_months(clean_string(c)))


def _read_usual_time(text: Column) -> Column:
    """A time that looks like ``_USUAL_TIME``, put in ISO form and cast: '2021 Mar 05 01:00:00 PM' -> 2021-03-05 13:00:00."""
    month = F.floor(F.instr(F.lit("".join(_MONTHS)), text.substr(6, 3)) / 3) + 1
    hour = text.substr(13, 2).cast("int") % 12 + F.when(text.substr(22, 1) == "P", 12).otherwise(0)
    return F.concat(text.substr(1, 4), F.lit("-"), month.cast("string"), F.lit("-"), text.substr(10, 2), F.lit(" "), hour.cast("string"),
                    text.substr(15, 6)).try_cast("timestamp_ntz")


def _usual_or_any(text: str, usual: str, read_usual: Callable[[Column], Column], read_any: Callable[[Column], Column]) -> Column:
    """``read_any`` of a trimmed text, or ``read_usual``, which gives the same and costs less, where the text looks like ``usual``.

    Spark evaluates a lambda apart from the code that it generates for a stage. Without the seldom forms that code
    stays short; the JVM never compiles methods above a certain size.
    """
    c = F.col(text)
    return F.coalesce(F.when(c.rlike(usual), read_usual(c)), F.get(F.transform(F.array(strip_ws(c)), read_any), F.lit(0)))


def checked_lines(raw: DataFrame) -> DataFrame:
    """Every line of the export as a measurement, with the reason why it is unusable, or NULL.

    The columns of ``MEASUREMENT``, then reason: the first that holds of no_station, no_pollutant, no_start,
    no_concentration and negative_concentration. ``line`` holds the texts of unusable lines.
    """
    read_texts = ["estacion_id", "med_concentracion_estandar", "med_fecha_inicio", "med_fecha_final"]
    station = _usual_or_any("estacion_id", r"^[0-9]{1,9}\z", lambda c: c.try_cast("int"), strict_integer)
    number = _usual_or_any("med_concentracion_estandar", r"^[0-9]+(\.[0-9]+)?\z", lambda c: c.try_cast("double"), read_number)
    times = [_usual_or_any(c, _USUAL_TIME, _read_usual_time, read_time).alias(c) for c in ("med_fecha_inicio", "med_fecha_final")]
    # The code is trimmed in a step of its own, since the next one uses it twice.
    code = F.when(F.col("msfl_code").rlike(r"^[!-~]+\z"), F.col("msfl_code")).otherwise(strip_ws("msfl_code"))
    trimmed = raw.select(*read_texts, code.alias("code"), F.struct(*MEASUREMENT_COLUMNS).alias("line"))
    read = trimmed.select(station.alias("estacion_id"), F.upper(without_markers("code")).alias("msfl_code"), *times, number.alias("concentracion"), "line")
    reason = (F.when(F.col("estacion_id").isNull(), "no_station").when(F.col("msfl_code").isNull(), "no_pollutant")
              .when(F.col("med_fecha_inicio").isNull(), "no_start").when(F.col("concentracion").isNull(), "no_concentration")
              .when(F.col("concentracion") < 0, "negative_concentration"))
    return read.withColumn("reason", reason).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def distinct_measurements(checked: DataFrame) -> DataFrame:
    """The usable lines, each distinct measurement once, with ``n_lines``, the lines it stands for.

    Lines are filtered by their count: a filter on the reason would move below the reading of texts and repeat it.
    """
    return checked.groupBy(*MEASUREMENT).agg(F.count_if(F.col("reason").isNull()).alias("n_lines")).filter("n_lines > 0")


def curated_measurements(raw: DataFrame) -> DataFrame:
    """The distinct usable measurements of the export, as later analyses read them."""
    return distinct_measurements(checked_lines(raw))


# ---------------------------------------------------------------- the same result in plain SQL

CLEAN_TEXT_SQL = "nullif(nullif(nullif(nullif(nullif(regexp_replace({x}, '^[\\s\\p{{Z}}\\x0B\\x85]+|[\\s\\p{{Z}}\\x0B\\x85]+$', '', 'g'), 'nan'), 'NaN'), 'None'), 'NULL'), '')"
_DIGITS = "regexp_extract(" + CLEAN_TEXT_SQL.format(x="med_concentracion_estandar") + ", '^[^\\s\\p{Z}\\x0B\\x85]+')"
_TIME = """date_trunc('second', try_strptime(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace({x}, ' ene ', ' Jan ', 'i'), ' abr ', ' Apr ', 'i'), ' ago ', ' Aug ', 'i'), ' dic ', ' Dec ', 'i'),
      ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M',
       '%m/%d/%Y', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y %b %d %I:%M:%S %p']))"""

CURATED_MEASUREMENTS_SQL = f"""
WITH texts AS (
  SELECT {CLEAN_TEXT_SQL.format(x='estacion_id')} AS station, upper({CLEAN_TEXT_SQL.format(x='msfl_code')}) AS msfl_code, {_DIGITS} AS digits,
         {CLEAN_TEXT_SQL.format(x='med_fecha_inicio')} AS inicio, {CLEAN_TEXT_SQL.format(x='med_fecha_final')} AS final
  FROM medicion_raw),
numbers AS (
  SELECT *, CASE WHEN contains(digits, '.') OR digits LIKE '%,%,%' THEN replace(digits, ',', '') ELSE replace(digits, ',', '.') END AS number FROM texts),
lines AS (
  SELECT CASE WHEN regexp_matches(station, '^[+-]?[0-9]+$') THEN TRY_CAST(station AS INTEGER) END AS estacion_id, msfl_code,
         {_TIME.format(x='inicio')} AS med_fecha_inicio, {_TIME.format(x='final')} AS med_fecha_final,
         CASE WHEN regexp_matches(number, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST(number AS DOUBLE) END AS concentracion
  FROM numbers)
SELECT estacion_id, msfl_code, med_fecha_inicio, med_fecha_final, concentracion, count(*) AS n_lines
FROM lines
WHERE estacion_id IS NOT NULL AND msfl_code IS NOT NULL AND med_fecha_inicio IS NOT NULL AND concentracion >= 0
GROUP BY ALL
"""
