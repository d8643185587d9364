"""Request bodies, classified as the API's JSON body parser would.

A body is parsed only when its content type, cut at the first ';' and
trimmed, is ``application/json`` (any case) and the body is non-empty.  Then a
body over the size limit is refused with 413, and text that is not one valid
JSON value, or whose top level is not an object or array, with 400.  Repeated
keys are accepted and trailing text is not, as in JavaScript's JSON.parse;
Spark's own JSON readers differ on both points, so validity is decided in an
Arrow-batched pandas UDF that only ever sees the bodies that need parsing.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.config import BODY_LIMIT_BYTES
from cadenza.functions.tokens import parse_json_text
from cadenza.functions.shipping import ship_by_value

ship_by_value(__name__)


def _json_top_level(text):
    if text is None:
        return None
    try:
        value = parse_json_text(text)
    except RecursionError:
        return _deep_json_top_level(text)
    except Exception:
        return "invalid"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "scalar"


_SPACE = r"[ \t\n\r]*"
_TOKEN = re.compile(_SPACE + r"""(?:(?P<mark>[][{},:])
    |(?P<string>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")
    |(?P<other>-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))"""
                    .replace("\n    ", "") + _SPACE)


def _deep_json_top_level(text: str) -> str:
    """The same for JSON nested deeper than Python's parser goes: one pass over
    the tokens with a stack of open brackets."""
    stack, expected, at = [], {"value"}, 0
    while at < len(text):
        token = _TOKEN.match(text, at)
        if token is None:
            return "invalid"
        at, mark = token.end(), token["mark"]
        if mark in ("[", "{"):
            if "value" not in expected:
                return "invalid"
            stack.append(mark)
            expected = {"value", "]"} if mark == "[" else {"key", "}"}
        elif mark is None:
            if "value" in expected:
                expected = {",", stack[-1] == "[" and "]" or "}"} if stack else set()
            elif "key" in expected and token["string"]:
                expected = {":"}
            else:
                return "invalid"
        elif mark not in expected:
            return "invalid"
        elif mark == ":":
            expected = {"value"}
        elif mark == ",":
            expected = {"value"} if stack[-1] == "[" else {"key"}
        else:
            stack.pop()
            expected = {",", stack[-1] == "[" and "]" or "}"} if stack else set()
    return "invalid" if expected else "array" if text.lstrip()[0] == "[" else "object"


@F.pandas_udf(T.StringType())
def json_top_level(bodies: pd.Series) -> pd.Series:
    """'object', 'array', 'scalar' or 'invalid' per body; NULL stays NULL."""
    return bodies.map(_json_top_level, na_action="ignore")


# Keeps a filter on the result from running the check a second time.
json_top_level = json_top_level.asNondeterministic()


def is_json_content(content_type: Column | str) -> Column:
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    media = F.regexp_replace(F.split_part(ct, F.lit(";"), F.lit(1)), r"^\s+|\s+$", "")
    return F.coalesce(F.lower(media) == "application/json", F.lit(False))


def parse_json_body(df: DataFrame, content_type: str = "content_type",
                     body: str = "body") -> DataFrame:
    """Add ``body_status`` (int), ``body_reason`` and ``body_bytes`` columns."""
    b = F.col(body)
    parsed = is_json_content(content_type) & b.isNotNull() & (b != "")
    too_large = F.octet_length(b) > BODY_LIMIT_BYTES
    out = df.withColumn("_body_kind", json_top_level(F.when(parsed & ~too_large, b)))
    good = F.col("_body_kind").isin("object", "array")
    status = F.when(~parsed, 200).when(too_large, 413).when(good, 200).otherwise(400)
    reason = (F.when(~parsed, "ok").when(too_large, "body_too_large")
              .when(good, "ok").otherwise("bad_json"))
    return (out.withColumn("body_status", status.cast("int"))
            .withColumn("body_reason", reason)
            .withColumn("body_bytes", F.octet_length(b).cast("long"))
            .drop("_body_kind"))
