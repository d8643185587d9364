"""Bearer tokens: extraction from the header, signature and time checks, claims.

Header parsing is a column expression.  Signature checking needs HMAC, which
Spark has no function for; computing it from nested ``sha2`` calls would print
the padded key in every query plan, so it runs in an Arrow-batched pandas UDF
whose closure holds the key.  Within a batch each distinct token is decoded
and verified once (a token is typically reused for hours); only the cheap
time checks run per request, against the request's own timestamp.
"""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.config import signing_key
from cadenza.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Signature algorithms accepted, with their hash functions.
ALGORITHMS = {"HS256": hashlib.sha256, "HS384": hashlib.sha384, "HS512": hashlib.sha512}

VERIFY_SCHEMA = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("alg", T.StringType()),
    T.StructField("failure", T.StringType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("role", T.StringType()),
])

_B64URL = re.compile(r"[A-Za-z0-9_-]*")
_INT64 = (-(1 << 63), (1 << 63) - 1)


def extract_bearer(header: Column | str) -> Column:
    """The token of an ``Authorization: Bearer <token>`` header, else NULL.

    The header must start with exactly 'Bearer ' (capital B, one space); the
    token is the second field when the header is split on single spaces, so
    two spaces give an empty token and trailing text after the token is
    ignored.
    """
    h = F.col(header) if isinstance(header, str) else header
    return F.when(h.startswith("Bearer "), F.split_part(h, F.lit(" "), F.lit(2)))


def _raise_constant(name):
    raise ValueError(f"not JSON: {name}")


def _parse_int(digits: str) -> int | float:
    # No id or time has so many digits; a float holds them, if only as infinity.
    return int(digits) if len(digits) < 300 else float(digits)


def parse_json_text(text: str):
    """Parse one JSON text as JavaScript's JSON.parse does (no NaN/Infinity)."""
    return json.loads(text, parse_constant=_raise_constant, parse_int=_parse_int)


def _decode_segment(seg: str):
    """JSON value of an unpadded base64url segment, or raise."""
    if not _B64URL.fullmatch(seg) or len(seg) % 4 == 1:
        raise ValueError("not base64url")
    raw = base64.urlsafe_b64decode(seg + "=" * (-len(seg) % 4))
    return parse_json_text(raw.decode("utf-8"))


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _inspect(token: str, key: bytes):
    """(alg, failure, exp, nbf, payload_id, role) of a token, time not checked.

    failure is 'format' or 'signature' or None; exp/nbf are floats, NaN when
    absent, or the string 'bad' when present but not a number.
    """
    parts = token.split(".")
    try:
        header = _decode_segment(parts[0])
    except Exception:
        return None, "format", None, None, None, None
    if not isinstance(header, dict):
        return None, "format", None, None, None, None
    alg = header.get("alg")
    alg = alg if isinstance(alg, str) else None
    if len(parts) != 3 or alg not in ALGORITHMS:
        return alg, "format", None, None, None, None
    try:
        payload = _decode_segment(parts[1])
    except Exception:
        return alg, "format", None, None, None, None
    if not isinstance(payload, dict):
        return alg, "format", None, None, None, None
    pid = payload.get("id")
    pid = pid if isinstance(pid, int) and not isinstance(pid, bool) \
        and _INT64[0] <= pid <= _INT64[1] else None
    role = payload.get("role")
    role = role if isinstance(role, str) else None
    digest = hmac.new(key, f"{parts[0]}.{parts[1]}".encode("ascii"), ALGORITHMS[alg]).digest()
    expected = base64.urlsafe_b64encode(digest).rstrip(b"=")
    if not hmac.compare_digest(expected, parts[2].encode("utf-8")):
        return alg, "signature", None, None, pid, role

    def bound(name):
        if name not in payload:
            return np.nan
        v = payload[name]
        return float(v) if _is_number(v) else "bad"
    return alg, None, bound("exp"), bound("nbf"), pid, role


def make_verifier(secret: str | bytes | None = None):
    """A pandas UDF ``(token string, epoch_seconds long) -> VERIFY_SCHEMA``.

    ``valid`` needs three segments, a JSON-object header with alg HS256/384/512,
    a JSON-object payload, a matching signature, ``exp > t`` and ``nbf <= t``
    where present.  ``failure`` is the first of 'format', 'signature',
    'expired', 'not_yet_valid' that applies.  NULL tokens give a NULL struct
    field set.  ``payload_id`` (JSON integer ``id``) and ``role`` (JSON string
    ``role``) are filled whenever the payload decodes.
    """
    key = signing_key(secret)

    @F.pandas_udf(VERIFY_SCHEMA)
    def verify_token(tokens: pd.Series, t: pd.Series) -> pd.DataFrame:
        n = len(tokens)
        seen: dict[str, tuple] = {}
        rows = []
        for tok in tokens:
            if tok is None or (isinstance(tok, float) and np.isnan(tok)):
                rows.append(None)
                continue
            info = seen.get(tok)
            if info is None:
                info = _inspect(tok, key)
                seen[tok] = info
            rows.append(info)
        valid = np.zeros(n, dtype=object)
        alg = np.empty(n, dtype=object)
        failure = np.empty(n, dtype=object)
        pid = np.empty(n, dtype=object)
        role = np.empty(n, dtype=object)
        tt = t.to_numpy()
        for i, info in enumerate(rows):
            if info is None:
                valid[i] = alg[i] = failure[i] = pid[i] = role[i] = None
                continue
            a, fail, exp, nbf, p, r = info
            if fail is None:
                now = tt[i]
                if exp == "bad" or (not (isinstance(exp, float) and np.isnan(exp))
                                    and not exp > now):
                    fail = "expired"
                elif nbf == "bad" or (not (isinstance(nbf, float) and np.isnan(nbf))
                                      and not nbf <= now):
                    fail = "not_yet_valid"
            valid[i], alg[i], failure[i], pid[i], role[i] = fail is None, a, fail, p, r
        return pd.DataFrame({"valid": valid, "alg": alg, "failure": failure,
                             "payload_id": pd.array(pid, dtype="Int64"), "role": role})

    # Keeps a filter on the result from running the check a second time.
    return verify_token.asNondeterministic()


def verify_tokens(df, token: Column | str, secret: str | bytes | None = None,
                  at: Column | str = "ts", out: str = "verification"):
    """Add ``out``, a VERIFY_SCHEMA struct checking ``token`` at time ``at``
    (a timestamp column; whole epoch seconds, rounded down, are compared)."""
    from cadenza.functions.dates import epoch_seconds
    tok = F.col(token) if isinstance(token, str) else token
    return df.withColumn(out, make_verifier(secret)(tok, epoch_seconds(at)))


def project_claims(df, verification: str = "verification"):
    """Add the principal of valid tokens: ``user_id`` (JSON integer ``id``) and
    ``role`` (JSON string ``role``); NULL when the token is not valid.  The
    users table is not consulted and missing claims are not errors."""
    valid = F.coalesce(F.col(f"{verification}.valid"), F.lit(False))
    return (df.withColumn("user_id", F.when(valid, F.col(f"{verification}.payload_id")))
              .withColumn("role", F.when(valid, F.col(f"{verification}.role"))))
