"""Typed columns from a flat JSON payload.

Extraction is lenient and casting is strict:

* the payload is parsed once with ``from_json`` into a struct whose fields are
  all strings, so quoted numbers (``"12"``) survive, integers keep all 64 bits
  and keys match case-sensitively;
* a missing key, JSON null, an object or an array, or an unparsable payload
  gives NULL;
* a present scalar is then cast to the column type, and a value that does not
  cast fails the job with an error naming the column and the value.  This
  does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payload_schema(keys: Iterable[str]) -> T.StructType:
    """An all-string struct schema over the given top-level keys (first spelling kept)."""
    seen: list[str] = []
    for k in keys:
        if k not in seen:
            seen.append(k)
    return T.StructType([T.StructField(k, T.StringType()) for k in seen])


#: Key and value that close the list in which a payload is read.
_END = "\u241c end"


def only_value(text: Column, dtype: T.DataType) -> Column:
    """The JSON text as one value of ``dtype`` (a struct or map), NULL unless it is exactly one valid value.

    Spark's parser stops after the first value and lets single quotes pass.  So the text is read as
    the first element of an array whose second one is known: trailing text, a second value or an
    early closing bracket leave anything but those two.
    """
    listed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"{_END}"}}]')), T.ArrayType(dtype), {"allowSingleQuotes": "false"}
    )
    whole = F.transform(
        F.array(listed),
        lambda a: F.when((F.size(a) == 2) & F.get(a, F.lit(1)).getItem(_END).isNotNull(), F.get(a, F.lit(0))),
    )
    return F.get(whole, F.lit(0))


def parse_payload(payload: Column, keys: Iterable[str]) -> Column:
    """Parse the JSON text once into a struct of string fields, NULL unless it is one valid JSON value."""
    return only_value(payload, payload_schema([*keys, _END]))


def parse_object(payload: Column) -> Column:
    """The payload as a map of top-level keys to value text; NULL unless it is one valid JSON object."""
    return only_value(payload, T.MapType(T.StringType(), T.StringType()))


def is_json(payload: Column) -> Column:
    """Whether the text is exactly one valid JSON value of any kind."""
    listed = F.from_json(
        F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')), T.ArrayType(T.StringType()), {"allowSingleQuotes": "false"}
    )
    return F.coalesce((F.size(listed) == 2) & (F.get(listed, F.lit(1)) == _END), F.lit(False))


def _container_at(payload: Column, key: str) -> Column:
    """True when the payload's value at ``key`` is a JSON object or array."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(payload), f"$.{key}", "variant"))
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def scalar_text(parsed: Column, payload: Column, key: str) -> Column:
    """The key's value as text, or NULL for an object or array.

    ``from_json`` renders objects and arrays as JSON text in a string field, so
    only values that start with a bracket need the (rare, more costly) type test;
    a string such as ``"{x}"`` is kept.  The test sits in its own branch so
    that it is never evaluated, nor hoisted as a shared subexpression, for the
    common unbracketed value.
    """
    raw = parsed.getField(key)
    bracketed = raw.startswith("{") | raw.startswith("[")
    container = F.when(_container_at(payload, key), F.lit(None).cast("string")).otherwise(raw)
    return F.when(bracketed, container).otherwise(raw)


def strict_cast(text: Column, dtype: T.DataType, label: str) -> Column:
    """Cast text to ``dtype``; a non-NULL value that does not cast raises an error."""
    if isinstance(dtype, T.StringType):
        return text
    converted = text.try_cast(dtype)
    failure = F.raise_error(F.concat(F.lit(f"cannot cast {label} value to {dtype.simpleString()}: "), text))
    return F.when(text.isNotNull() & converted.isNull(), failure.cast(dtype)).otherwise(converted)
