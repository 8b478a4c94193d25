"""Column expressions over the consent token carried in ``user.token``.

The token is JSON text such as
``{"vendors":{"enabled":[..],"disabled":[..]},"purposes":{"enabled":[..],"disabled":[..]}}``.
Everything here is a built-in Spark expression, so decoding runs inside
whole-stage code generation and never crosses into Python.

Decoding rules:

* keys match case-sensitively; unknown keys are ignored;
* a wrong-typed field becomes null while its siblings still decode;
* numeric list elements become their text, null elements stay null;
* a null/empty token, or one that is not a JSON object, decodes to null lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_LISTS = StructType(
    [
        StructField("enabled", ArrayType(StringType()), True),
        StructField("disabled", ArrayType(StringType()), True),
    ]
)

# The fixed shape of a decoded consent token.
TOKEN_SCHEMA = StructType(
    [
        StructField("vendors", _LISTS, True),
        StructField("purposes", _LISTS, True),
    ]
)

# Only the enabled purposes; used where nothing else of the token matters, so
# the parser skips the rest of the document instead of materialising it.
_ENABLED_PURPOSES_SCHEMA = StructType(
    [StructField("purposes", StructType([StructField("enabled", ArrayType(StringType()), True)]), True)]
)

TOKEN_COLUMN = "user.token"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _single_object(token: Column, schema: StructType) -> Column:
    """The token read as exactly one JSON object; null for anything else.

    ``from_json`` alone would ignore what follows the first object. As the only
    element of a list, with a field after it, the text must end where the object does.
    The field holds the text's own hash, so no text can bring the field itself.
    """
    mark = F.xxhash64(token)
    wrapped = F.from_json(
        F.concat(F.lit('{"t":['), token, F.lit('],"z":'), mark.cast("string"), F.lit("}")),
        StructType([StructField("t", ArrayType(schema)), StructField("z", LongType())]),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    whole = (wrapped.getField("z") == mark) & (F.size(wrapped.getField("t")) == 1)
    return F.when(whole, F.get(wrapped.getField("t"), 0))


def decode_token(token: Column | str = TOKEN_COLUMN) -> Column:
    """Decode token text into ``struct<vendors, purposes>`` of string lists."""
    return _single_object(_col(token), TOKEN_SCHEMA)


def enabled_purposes(token: Column | str = TOKEN_COLUMN) -> Column:
    """The ``purposes.enabled`` list of the token, decoded on its own."""
    return _single_object(_col(token), _ENABLED_PURPOSES_SCHEMA).getField("purposes").getField("enabled")


def list_length(values: Column) -> Column:
    """Number of elements of a list, null elements and repeats included; null for a null list.

    ``size`` of a null list is null with ANSI mode on and -1 with it off; both
    become null here, and the list expression is evaluated once.
    """
    return F.nullif(F.size(values), F.lit(-1))


def consent_from_enabled(enabled: Column) -> Column:
    """True when the enabled-purposes list has at least one element; never null.

    A null list has size null (ANSI) or -1, neither of which is positive.
    """
    return F.coalesce(F.size(enabled) > 0, F.lit(False))


def has_consent(token: Column | str = TOKEN_COLUMN) -> Column:
    """Consent predicate: the token enables at least one purpose.

    Vendors and the disabled lists do not matter, and a purpose listed both
    enabled and disabled still counts as enabled. Unreadable, missing or
    wrong-typed tokens give false (never null).
    """
    return consent_from_enabled(enabled_purposes(token))


def enabled_purpose_count(token: Column | str = TOKEN_COLUMN) -> Column:
    """Length of ``purposes.enabled``; null when that list is null, 0 when empty."""
    return list_length(enabled_purposes(token))


def is_json_object(text: Column, schema: StructType = _ENABLED_PURPOSES_SCHEMA) -> Column:
    """True when the text is one JSON object (outer white space allowed); never null.

    Beside a column decoded with the same ``schema``, the text isn't parsed a second time.
    """
    return _single_object(text, schema).isNotNull()


def non_null_count(values: Column) -> Column:
    """Number of non-null elements of a list, 0 for a null list."""
    return F.coalesce(list_length(F.array_compact(values)), F.lit(0))


def token_shape(user: Column | str = "user", decoded: Column | None = None, readable: Column | None = None) -> Column:
    """Classify the token of an event.

    ``missing``     user null, token null or only white space
    ``unreadable``  not one JSON object
    ``undecided``   no enabled and no disabled purposes
    ``granted``     enabled purposes only
    ``refused``     disabled purposes only
    ``partial``     both
    Counts ignore null list elements.

    Spark parses the token anew for nearly every mention of it here. For many rows, store the results of
    :func:`decode_token` and :func:`is_json_object` in columns first and pass these.
    """
    u = _col(user)
    token = u.getField("token")
    decoded = decode_token(token) if decoded is None else decoded
    readable = is_json_object(token) if readable is None else readable
    e = non_null_count(decoded.getField("purposes").getField("enabled"))
    d = non_null_count(decoded.getField("purposes").getField("disabled"))
    blank = F.trim(F.regexp_replace(token, r"\s", " ")) == ""
    return (
        F.when(u.isNull() | token.isNull() | blank, F.lit("missing"))
        .when(~readable, F.lit("unreadable"))
        .when((e == 0) & (d == 0), F.lit("undecided"))
        .when(d == 0, F.lit("granted"))
        .when(e == 0, F.lit("refused"))
        .otherwise(F.lit("partial"))
    )
