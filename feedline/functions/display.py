"""Scalar column functions of the status board and topic naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline import topics

LINES = ("blue", "green", "red")  # board order of the three lines

# Display colour per line; anything else gets the fallback code, written as
# the board has always written it.
LINE_COLORS = {"blue": "#1E90FF", "red": "#DC143C", "green": "#32CD32"}
OTHER_COLOR = "0xFFFFFF"

EMPTY_SLOT = "---"
DEFAULT_TEMPERATURE = 70.0
DEFAULT_STATUS = "sunny"


def line_from_flags(red: Column, blue: Column, green: Column) -> Column:
    """One line from three flags: red before blue before green, else ''."""
    return (F.when(red, "red").when(blue, "blue").when(green, "green").otherwise(""))


def line_color_code(line: Column) -> Column:
    out = F.when(F.lit(False), F.lit(None))
    for name, code in LINE_COLORS.items():
        out = out.when(line == name, code)
    return out.otherwise(OTHER_COLOR)


def line_rank(line: Column) -> Column:
    """Board position of a line: 1 for blue, 2 for green, 3 for red, else null."""
    return F.array_position(F.array(*[F.lit(x) for x in LINES]), line).cast("int")


def station_slug(name: Column) -> Column:
    """Lower case; '/' to '_and_'; blanks and '-' to '_'; apostrophes dropped."""
    slug = F.replace(F.lower(name), F.lit("/"), F.lit("_and_"))
    slug = F.translate(slug, " -", "__")
    return F.replace(slug, F.lit("'"), F.lit(""))


def station_topic_name(name: Column, prefix: str = topics.PREFIX) -> Column:
    return F.concat(F.lit(prefix + "."), station_slug(name), F.lit(".arrivals.v1"))


def status_label(status: Column) -> Column:
    """``in_service`` shown as ``in service``."""
    return F.translate(status, "_", " ")


def display_default(value: Column) -> Column:
    return F.coalesce(value, F.lit(EMPTY_SLOT))


def weather_headline(temperature: Column, status: Column) -> Column:
    """``41° | Partly Cloudy``: temperature truncated toward zero, status title-cased.

    Underscores become blanks before capitalising, as ``initcap`` splits
    words only at blanks. A reading that is not a number shows as ``--``.
    """
    degrees = F.coalesce(temperature.try_cast("int").cast("string"), F.lit("--"))
    return F.concat(degrees, F.lit("° | "), F.initcap(F.translate(status, "_", " ")))
