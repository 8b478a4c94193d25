"""Raw lines of hour folders: events, and a quarantine for lines that aren't events.

Spark's JSON reader turns a broken line into an event of nulls, which then counts as one.
Here every line is read as text first. Lines in the collector's own form (the known
fields in their order, all text or null) are decoded by Spark's ``from_json``; only the others
go through the partner feed's line parser, which decides the same way for both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlens.functions.jsonline import parse_lines
from consentlens.session import materialize
from consentlens.sources.partner_feed import PARSED, as_events

_SCHEMA = "id string, datetime string, domain string, type string, user struct<country: string, id: string, token: string>"

# Text or null. Escaped surrogates are left to the line parser, which knows how to read lone ones.
_TEXT = r'(?:null|"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+")'


def _object(fields: dict[str, str]) -> str:
    """An object with these fields in this order, each of which may be missing."""
    return r"\{" + "".join(rf'(?:(?:(?<=\{{)|(?<!\{{),)"{name}":{value})?+' for name, value in fields.items()) + r"\}"


_USER = _object(dict.fromkeys(("country", "id", "token"), _TEXT))
_PLAIN = r"\A" + _object({**dict.fromkeys(("id", "datetime", "domain", "type"), _TEXT), "user": f"(?:null|{_USER})"}) + r"\z"


def is_plain_event(line: Column) -> Column:
    """True for lines in the collector's own form, for which ``from_json`` and the line parser agree."""
    return line.rlike(_PLAIN)


def read_hour_lines(spark: SparkSession, *roots: str) -> DataFrame:
    """All lines of ``<root>/datehour=.../`` as (line, datehour, source_file)."""
    # Only a line feed ends a line, so that a stray carriage return doesn't make two of one.
    read = lambda root: spark.read.schema("value string, datehour string").option("basePath", root).option("lineSep", "\n").text(root)
    lines = reduce(DataFrame.union, [read(root).select("value", "datehour", F.col("_metadata.file_path")) for root in roots])
    return lines.toDF("line", "datehour", "source_file")


def read_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events among the lines, and all other lines as (source_file, reason, line).

    Each line is in exactly one of them. Lines not in the collector's form are
    parsed once and stored; the bulk is only filtered.
    """
    plain = is_plain_event(F.col("line"))
    decoded = lines.where(plain).select(F.from_json("line", _SCHEMA).alias("event"), "datehour", "source_file")
    parsed = materialize(lines.where(~plain).select("line", "datehour", "source_file", parse_lines(F.col("line")).alias(PARSED)))
    events = decoded.select("event.*", "datehour", "source_file").unionByName(
        as_events(parsed.drop("line"), F.col("datehour")))
    reason = F.col(f"{PARSED}.reason")
    return events, parsed.where(reason.isNotNull()).select("source_file", reason.alias("reason"), "line")
