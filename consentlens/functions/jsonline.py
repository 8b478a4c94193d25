"""Parsing one raw JSON line of the partner feed (a per-row helper).

Values keep the text that the line has: Spark's JSON functions would turn the
number 1.50 into 1.5 and 1e400 into "Infinity". So this runs as an Arrow UDF. It only classifies and extracts; grouping, counting and writing
stay in Spark.

A line is read after removing one leading byte-order mark and outer white
space. It is accepted when it is one JSON object in which no two names, at
top level or inside an object-valued ``user``, are equal ignoring case.
Otherwise the reason is ``empty``, ``not_json``, ``not_object`` or
``ambiguous`` (first that applies).

Field values of accepted lines become text: strings unescaped, numbers as
written, booleans as ``true``/``false``, objects and arrays as compact JSON,
JSON null or a missing field as null.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

_BOM = "\ufeff"
_SPACE = " \t\n\r\f\v"
_SURROGATE = re.compile("[\ud800-\udfff]")
# Top-level event fields and the members of ``user`` that become columns.
EVENT_FIELDS = ("id", "datetime", "domain", "type")
USER_FIELDS = ("country", "id", "token")

PARSED_SCHEMA = StructType(
    [
        StructField("reason", StringType(), True),
        *[StructField(f, StringType(), True) for f in EVENT_FIELDS],
        *[StructField(f"user_{f}", StringType(), True) for f in USER_FIELDS],
        StructField("user_is_object", BooleanType(), True),
        StructField("name_fields", ArrayType(StringType()), True),
        StructField("name_spellings", ArrayType(StringType()), True),
        StructField("name_types", ArrayType(StringType()), True),
    ]
)


_FIELD_NAMES = [f.name for f in PARSED_SCHEMA.fields]
# Lines whose parse results are Python objects at the same time.
_AT_ONCE = 500


class _Number(str):
    """A JSON number kept as written."""


class _Object(list):
    """A JSON object as its ordered (name, value) pairs, repeats kept."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _load(text: str):
    return json.loads(
        text, object_pairs_hook=_Object, parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant
    )


def _clean(s: str) -> str:
    """Replace lone surrogates (from escapes such as ``\\ud800``) so the text is valid UTF-8."""
    if _SURROGATE.search(s):
        return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return s


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, _Number):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, _Object):
        return "object"
    return "array"


def _dump(v) -> str:
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, _Object):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v) + "}"
    return "[" + ",".join(_dump(x) for x in v) + "]"


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return _clean(str(v))
    return _clean(_dump(v))


def _ambiguous(pairs: _Object) -> bool:
    names = [k.lower() for k, _ in pairs]
    return len(set(names)) < len(names)


def parse_line(line: str | None) -> dict:
    """Classify one raw line and extract its event fields (see module docstring)."""
    out: dict = dict.fromkeys(_FIELD_NAMES)
    text = line or ""
    if text.startswith(_BOM):
        text = text[1:]
    text = text.strip(_SPACE)
    if not text:
        out["reason"] = "empty"
        return out
    try:
        doc = _load(text)
    except (ValueError, RecursionError):
        out["reason"] = "not_json"
        return out
    if not isinstance(doc, _Object):
        out["reason"] = "not_object"
        return out
    if _ambiguous(doc):
        out["reason"] = "ambiguous"
        return out
    top = {k.lower(): v for k, v in doc}
    user = top.get("user")
    user_is_object = isinstance(user, _Object)
    if user_is_object and _ambiguous(user):
        out["reason"] = "ambiguous"
        return out
    for f in EVENT_FIELDS:
        out[f] = _text(top.get(f))
    inner = {k.lower(): v for k, v in user} if user_is_object else {}
    for f in USER_FIELDS:
        out[f"user_{f}"] = _text(inner.get(f))
    out["user_is_object"] = user_is_object
    fields, spellings, types = [], [], []
    for k, v in doc:
        fields.append(_clean(k.lower()))
        spellings.append(_clean(k))
        types.append(_json_type(v))
    if user_is_object:
        for k, v in user:
            fields.append(_clean("user." + k.lower()))
            spellings.append(_clean(k))
            types.append(_json_type(v))
    out["name_fields"], out["name_spellings"], out["name_types"] = fields, spellings, types
    return out


# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.arrow_udf(PARSED_SCHEMA)
def parse_lines(lines: pa.Array) -> pa.Array:
    """Vectorised :func:`parse_line` over an Arrow batch of lines."""
    kind = to_arrow_type(PARSED_SCHEMA)
    parts = [pa.array([parse_line(x) for x in lines[i:i + _AT_ONCE].to_pylist()], kind) for i in range(0, len(lines), _AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
