"""Token, body and role decisions on hand-made requests, and the audit against
an independent per-row implementation over the sf0.01 log."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import json

import pytest

from cadenza.plans import access
from cadenza.sources.tables import AcademyTables
from cadenza.specs import REQUESTS_SCHEMA, ROUTE_POLICY_SCHEMA

# Made-up signing key and tokens for these tests only.
KEY = b"test-only-key"
T0 = dt.datetime(2025, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
T0S = int(T0.timestamp())


def b64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).rstrip(b"=").decode()


def token(payload, alg="HS256", key=KEY, header=None, raw_payload=None):
    h = b64(json.dumps(header or {"alg": alg, "typ": "JWT"}).encode())
    p = b64(raw_payload if raw_payload is not None else json.dumps(payload).encode())
    fn = {"HS256": hashlib.sha256, "HS384": hashlib.sha384, "HS512": hashlib.sha512}.get(alg, hashlib.sha256)
    sig = b64(hmac.new(key, f"{h}.{p}".encode(), fn).digest())
    return f"{h}.{p}.{sig}"


GOOD = {"id": 7, "role": "maestro", "exp": T0S + 3600}
CASES = [
    # request_id, method, path, authorization, content_type, body, expected status, reason
    (1, "GET", "/p/teacher", "Bearer " + token(GOOD), None, None, 200, "allowed"),
    (2, "GET", "/p/teacher", "Bearer " + token(GOOD, "HS384"), None, None, 200, "allowed"),
    (3, "GET", "/p/teacher", "Bearer " + token(GOOD, "HS512"), None, None, 200, "allowed"),
    (4, "GET", "/p/teacher", "Bearer " + token(GOOD, key=b"other"), None, None, 401, "invalid_token"),
    (5, "GET", "/p/teacher", "Bearer " + token(GOOD)[:-2] + "xx", None, None, 401, "invalid_token"),
    (6, "GET", "/p/teacher", "Bearer " + token(GOOD, header={"alg": "none"}), None, None, 401, "invalid_token"),
    (7, "GET", "/p/teacher", "Bearer " + ".".join(token(GOOD).split(".")[:2]), None, None, 401, "invalid_token"),
    (8, "GET", "/p/teacher", "Bearer " + token({**GOOD, "exp": T0S}), None, None, 401, "invalid_token"),
    (9, "GET", "/p/teacher", "Bearer " + token({**GOOD, "nbf": T0S + 1}), None, None, 401, "invalid_token"),
    (10, "GET", "/p/teacher", "Bearer " + token({**GOOD, "nbf": T0S}), None, None, 200, "allowed"),
    (11, "GET", "/p/teacher", "Bearer  " + token(GOOD), None, None, 401, "invalid_token"),
    (12, "GET", "/p/teacher", "bearer " + token(GOOD), None, None, 401, "missing_token"),
    (13, "GET", "/p/teacher", "Basic dXNlcjpwdw==", None, None, 401, "missing_token"),
    (14, "GET", "/p/teacher", None, None, None, 401, "missing_token"),
    (15, "GET", "/p/teacher", "Bearer " + token(GOOD) + " trailing", None, None, 200, "allowed"),
    (16, "GET", "/p/teacher", "Bearer " + token({"role": "maestro"}), None, None, 200, "allowed"),
    (17, "GET", "/p/teacher", "Bearer " + token({**GOOD, "role": "Maestro"}), None, None, 403, "wrong_role"),
    (18, "GET", "/p/teacher", "Bearer " + token({**GOOD, "role": "admin"}), None, None, 403, "wrong_role"),
    (19, "GET", "/p/teacher", "Bearer " + token({**GOOD, "role": 3}), None, None, 403, "wrong_role"),
    (20, "GET", "/p/teacher", "Bearer " + token({"id": 7}), None, None, 403, "wrong_role"),
    (21, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", "{bad", 400, "bad_json"),
    (22, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", "5", 400, "bad_json"),
    (23, "POST", "/p/teacher", "Bearer " + token(GOOD), "Application/JSON; charset=utf-8", '{"a":1,"a":2}', 200, "allowed"),
    (24, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", '{"a":1} x', 400, "bad_json"),
    (25, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", "[1,2]", 200, "allowed"),
    (26, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", '"text"', 400, "bad_json"),
    (27, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", "x" * 102_401, 413, "body_too_large"),
    (28, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", "", 200, "allowed"),
    (29, "POST", "/p/teacher", "Bearer " + token(GOOD), "text/plain", "{bad", 200, "allowed"),
    (30, "POST", "/open", None, "application/json", "{bad", 400, "bad_json"),
    (31, "GET", "/open", "garbage", None, None, 200, "allowed"),
    (32, "get", "/p/teacher", None, None, None, 200, "allowed"),
    (33, "GET", "/p/teacher/", None, None, None, 200, "allowed"),
    (34, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", "NaN", 400, "bad_json"),
    (35, "POST", "/p/teacher", "Bearer " + token(GOOD), "application/json", " {} ", 200, "allowed"),
    (36, "GET", "/p/teacher", "Bearer " + token({**GOOD, "exp": "soon"}), None, None, 401, "invalid_token"),
    (37, "GET", "/p/teacher", "Bearer " + token(None, raw_payload=b"not json"), None, None, 401, "invalid_token"),
    (38, "GET", "/p/teacher", "Bearer ", None, None, 401, "invalid_token"),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(c[0], T0.replace(tzinfo=None), c[1], c[2], c[3], c[4], c[5]) for c in CASES]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


@pytest.fixture(scope="module")
def policy(spark):
    return spark.createDataFrame([("GET", "/p/teacher", "maestro"), ("POST", "/p/teacher", "maestro")],
                                 ROUTE_POLICY_SCHEMA)


def test_session_is_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_audit_decisions(log, policy):
    got = {r.request_id: (r.status, r.reason) for r in access.audit_access(log, policy, KEY).collect()}
    want = {c[0]: (c[6], c[7]) for c in CASES}
    assert got == want


def test_claims_only_when_checked(log, policy):
    rows = {r.request_id: r for r in access.audit_access(log, policy, KEY).collect()}
    assert (rows[1].user_id, rows[1].role, rows[1].required_role) == (7, "maestro", "maestro")
    assert rows[16].user_id is None and rows[16].role == "maestro"
    assert (rows[18].user_id, rows[18].role) == (7, "admin")
    assert rows[19].role is None
    assert rows[4].user_id is None and rows[21].user_id is None and rows[31].user_id is None


def test_bearer_extraction(log):
    got = {r.request_id: (r.token, r.reason) for r in access.bearer_tokens(log).collect()}
    assert got[11] == ("", None)
    assert got[12] == (None, "missing_token") and got[14] == (None, "missing_token")
    assert got[15][0] == token(GOOD)


def test_token_verification_failures(log):
    got = {r.request_id: (r.valid, r.alg, r.failure)
           for r in access.token_verification(log, KEY).collect()}
    assert got[1] == (True, "HS256", None)
    assert got[4] == (False, "HS256", "signature")
    assert got[6] == (False, "none", "format")
    assert got[7] == (False, "HS256", "format")
    assert got[8] == (False, "HS256", "expired")
    assert got[9] == (False, "HS256", "not_yet_valid")
    assert got[36][2] == "expired"
    assert got[37] == (False, "HS256", "format")
    assert 12 not in got and 14 not in got


def test_role_presets(log):
    rows = access.role_checks(log, KEY).where("request_id in (1, 18, 17, 4)").collect()
    passed = {(r.request_id, r.preset) for r in rows if r.passed}
    assert passed == {(1, "is_teacher"), (18, "is_admin")}
    assert len(rows) == 20


def test_body_status(log):
    got = {r.request_id: (r.status, r.reason, r.body_bytes)
           for r in access.request_body_status(log).collect()}
    assert got[14] == (200, "ok", None)
    assert got[27] == (413, "body_too_large", 102_401)
    assert got[23][:2] == (200, "ok") and got[24][:2] == (400, "bad_json")


# -- independent per-row implementation over the real log -------------------

def _decode(seg):
    import re
    if not re.fullmatch(r"[A-Za-z0-9_-]*", seg) or len(seg) % 4 == 1:
        raise ValueError
    return json.loads(base64.urlsafe_b64decode(seg + "=" * (-len(seg) % 4)).decode(),
                      parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def reference_decision(row, policy, key):
    ct = row["content_type"]
    body = row["body"]
    if ct is not None and ct.split(";")[0].strip().lower() == "application/json" and body:
        if len(body.encode()) > 102_400:
            return 413, "body_too_large", None, None
        try:
            v = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            if not isinstance(v, (dict, list)):
                return 400, "bad_json", None, None
        except Exception:
            return 400, "bad_json", None, None
    need = policy.get((row["method"], row["path"]))
    if need is None:
        return 200, "allowed", None, None
    h = row["authorization"]
    if h is None or not h.startswith("Bearer "):
        return 401, "missing_token", None, None
    tok = h.split(" ")[1]
    parts = tok.split(".")
    try:
        assert len(parts) == 3
        header, payload = _decode(parts[0]), _decode(parts[1])
        assert isinstance(header, dict) and isinstance(payload, dict)
        fn = {"HS256": hashlib.sha256, "HS384": hashlib.sha384, "HS512": hashlib.sha512}[header["alg"]]
        assert b64(hmac.new(key, f"{parts[0]}.{parts[1]}".encode(), fn).digest()) == parts[2]
        t = int(row["ts"].replace(tzinfo=dt.timezone.utc).timestamp() // 1)
        for k, ok in (("exp", lambda v: v > t), ("nbf", lambda v: v <= t)):
            if k in payload:
                v = payload[k]
                assert isinstance(v, (int, float)) and not isinstance(v, bool) and ok(v)
    except Exception:
        return 401, "invalid_token", None, None
    uid = payload.get("id")
    uid = uid if isinstance(uid, int) and not isinstance(uid, bool) else None
    role = payload.get("role")
    role = role if isinstance(role, str) else None
    if role != need:
        return 403, "wrong_role", uid, role
    return 200, "allowed", uid, role


def test_audit_matches_independent_implementation(spark, sf001):
    from cadenza.config import signing_key
    t = AcademyTables(spark, sf001)
    policy = {(r.method, r.path): r.required_role for r in t.route_policy.collect()}
    log = t.requests.toPandas()
    from collections import Counter
    want = Counter(
        (r["request_id"], *reference_decision(r, policy, signing_key()))
        for r in log.to_dict("records"))
    got = Counter((r.request_id, r.status, r.reason, r.user_id, r.role)
                  for r in access.audit_access(t.requests, t.route_policy).collect())
    assert got == want


def test_claims_of_valid_tokens_and_times_of_any_size(spark):
    """Every column of the claims, for made-up tokens with odd ids, roles and times."""
    far = '{"id": 7, "role": "maestro", "exp": ' + "9" * 400 + "}"
    early = far.replace("exp", "nbf")
    tokens = {1: token(GOOD), 2: token({"role": "admin"}), 3: token({"id": "7", "role": None}), 4: token({"id": 2 ** 63}),
              5: token({**GOOD, "exp": T0S}), 6: token(None, raw_payload=far.encode()),
              7: token(None, raw_payload=early.encode()), 8: token(GOOD, key=b"other")}
    rows = [(i, T0.replace(tzinfo=None), "GET", "/", f"Bearer {t}", None, None) for i, t in tokens.items()]
    log = spark.createDataFrame(rows, REQUESTS_SCHEMA)
    claims = access.token_claims(log, KEY)
    assert claims.columns == ["request_id", "user_id", "role"]
    assert sorted(map(tuple, claims.collect())) == [
        (1, 7, "maestro"), (2, None, "admin"), (3, None, None), (4, None, None), (6, 7, "maestro")]
    failures = {r["request_id"]: r["failure"] for r in access.token_verification(log, KEY).collect()}
    assert failures[6] is None and failures[7] == "not_yet_valid" and failures[5] == "expired"
