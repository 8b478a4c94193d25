"""Column expressions over raw consent events.

Event types are matched exactly: case and spaces matter, so ``PageView`` and
``pageview `` (trailing space) are unknown types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three event types the consent report knows.
PAGEVIEW = "pageview"
CONSENT_ASKED = "consent.asked"
CONSENT_GIVEN = "consent.given"
KNOWN_TYPES = (PAGEVIEW, CONSENT_ASKED, CONSENT_GIVEN)

# Event time as written by the collector, and the hour-folder label.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATEHOUR_FORMAT = "yyyy-MM-dd-HH"
_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_UUID_SHAPE = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_type(event_type: str, type_col: Column | str = "type") -> Column:
    """Exact, case-sensitive type test; null types give null (so aggregates skip them)."""
    return _col(type_col) == F.lit(event_type)


def type_flag(event_type: str, type_col: Column | str = "type") -> Column:
    """Exact type test that is false, never null, for a null type."""
    return _col(type_col).eqNullSafe(F.lit(event_type))


def is_known_type(type_col: Column | str = "type") -> Column:
    """True for the three known types; false (never null) otherwise."""
    return F.coalesce(_col(type_col).isin(*KNOWN_TYPES), F.lit(False))


def conditional_value(condition: Column, value: Column) -> Column:
    """``value`` where ``condition`` holds, null elsewhere, so that aggregates skip the row."""
    return F.when(condition, value)


def pageview_user_id(type_col: Column | str = "type", user_id: Column | str = "user.id") -> Column:
    """The visitor id of pageview events, null for every other event."""
    return conditional_value(is_type(PAGEVIEW, type_col), _col(user_id))


def is_valid_datetime(c: Column | str = "datetime") -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time."""
    text = _col(c)
    shaped = text.rlike(_DATETIME_SHAPE)
    return F.coalesce(
        shaped & F.try_to_timestamp(text, F.lit(DATETIME_FORMAT)).isNotNull(), F.lit(False)
    )


def parse_datetime(c: Column | str = "datetime") -> Column:
    """Event time as ``timestamp_ntz`` when valid, null otherwise (never an error)."""
    text = _col(c)
    return F.when(is_valid_datetime(text), F.to_timestamp_ntz(text, F.lit(DATETIME_FORMAT)))


def datehour_start(c: Column | str = "datehour") -> Column:
    """Start of an hour folder ``yyyy-MM-dd-HH`` as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(_col(c), F.lit(DATEHOUR_FORMAT))


def day_of_datehour(c: Column | str = "datehour") -> Column:
    """The ``yyyy-MM-dd`` day of an hour folder label."""
    return F.substring(_col(c), 1, 10)


def is_uuid(c: Column | str = "id") -> Column:
    """Lower-case hex UUID in 8-4-4-4-12 groups."""
    return _col(c).rlike(_UUID_SHAPE)


def normalize_domain(c: Column | str = "domain") -> Column:
    """Canonical host name: trim outer white space, drop a leading ``http://`` or
    ``https://`` and one trailing ``/``, then lower-case."""
    d = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    d = F.regexp_replace(d, r"^https?://", "")
    d = F.regexp_replace(d, r"/$", "")
    return F.lower(d)
