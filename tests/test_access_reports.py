"""Request-log reports against pandas computations over the audit decisions."""

from __future__ import annotations

import pandas as pd
import pytest

from cadenza.plans import access
from cadenza.sources.tables import AcademyTables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return AcademyTables(spark, sf001)


@pytest.fixture(scope="module")
def decided(tables):
    """Distinct requests with their decisions, as pandas."""
    d = access.decide(access.dedup_requests(tables.requests), tables.route_policy)
    pdf = d.select("request_id", "ts", "method", "path", "status", "reason", "user_id",
                   "role").toPandas()
    pdf["day"] = pdf["ts"].dt.floor("D").dt.date
    return pdf


def as_set(df, cols):
    return set(map(tuple, df[cols].itertuples(index=False, name=None)))


def test_outcomes_by_route_day(tables, decided):
    got = access.access_outcomes_by_route_day(tables.requests, tables.route_policy).toPandas()
    want = decided.groupby(["day", "method", "path", "status", "reason"]).size() \
                  .reset_index(name="requests")
    cols = ["day", "method", "path", "status", "reason", "requests"]
    assert as_set(got, cols) == as_set(want, cols)


def test_daily_active_users(tables, decided):
    ok = decided[(decided.status == 200) & decided.user_id.notna()]
    want = ok.groupby("day").agg(active_users=("user_id", "nunique"),
                                 requests=("request_id", "nunique")).reset_index()
    got = access.daily_active_users(tables.requests, tables.route_policy).toPandas()
    cols = ["day", "active_users", "requests"]
    assert as_set(got, cols) == as_set(want, cols)


def test_approx_daily_active_users_within_five_percent(tables, decided):
    ok = decided[(decided.status == 200) & decided.user_id.notna()]
    exact = ok.groupby("day").user_id.nunique().to_dict()
    exact[None] = ok.user_id.nunique()
    got = access.approx_daily_active_users(tables.requests, tables.route_policy).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert abs(r.users_estimate - exact[r.day]) <= 0.05 * exact[r.day]


def test_denied_users_hourly(tables, decided):
    d = decided[(decided.status == 403) & decided.user_id.notna()].copy()
    d["hour_start"] = d.ts.dt.floor("h")
    g = d.groupby(["user_id", "hour_start"]).agg(refused=("request_id", "nunique"),
                                                paths=("path", lambda s: tuple(sorted(set(s)))))
    want = g[g.refused >= 3].reset_index()
    got = access.denied_users_hourly(tables.requests, tables.route_policy).toPandas()
    got["paths"] = got["paths"].map(tuple)
    cols = ["user_id", "hour_start", "refused", "paths"]
    assert as_set(got, cols) == as_set(want, cols)


def brute_sessions(ok: pd.DataFrame, gap_s: int = 1800):
    out = set()
    for uid, g in ok.groupby("user_id"):
        ts = sorted(g.ts)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap_s:
                out.add((uid, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((uid, start, prev, n))
    return out


def test_user_sessions(tables, decided):
    ok = decided[(decided.status == 200) & decided.user_id.notna()]
    got = access.user_sessions(tables.requests, tables.route_policy).toPandas()
    cols = ["user_id", "session_start", "session_end", "requests"]
    assert as_set(got, cols) == brute_sessions(ok)


def test_sessions_on_made_up_gaps(spark):
    from cadenza.operators.sessions import sessionize
    import datetime as dt
    base = dt.datetime(2025, 1, 1)
    mins = [0, 10, 40, 40, 71, 200, 229, 259]  # 30-minute gaps exactly are not breaks
    df = spark.createDataFrame([(1, base + dt.timedelta(minutes=m)) for m in mins] +
                               [(2, base)], "u long, ts timestamp")
    got = {(r.u, r.session_start.minute + 60 * r.session_start.hour, r.events)
           for r in sessionize(df, "u", "ts").collect()}
    assert got == {(1, 0, 4), (1, 71, 1), (1, 200, 3), (2, 0, 1)}


def test_top_denied_routes(tables, decided):
    d = decided[decided.status.isin([401, 403])].copy()
    d["month"] = d.ts.dt.strftime("%Y-%m")
    c = d.groupby(["month", "method", "path"]).size().reset_index(name="refused")
    c = c.sort_values(["month", "refused", "method", "path"], ascending=[True, False, True, True])
    c["rank"] = c.groupby("month").cumcount() + 1
    want = c[c["rank"] <= 5]
    got = access.top_denied_routes(tables.requests, tables.route_policy).toPandas()
    cols = ["month", "rank", "method", "path", "refused"]
    assert as_set(got, cols) == as_set(want, cols)


def test_claim_reports(tables):
    users = tables.users.toPandas()
    roles = dict(tables.roles.toPandas()[["id", "role"]].itertuples(index=False, name=None))
    claims = access._valid_claims(tables.requests).toPandas()
    known = set(users.id.dropna())
    unknown = claims[claims.user_id.notna() & ~claims.user_id.isin(known)]
    want = unknown.groupby("user_id").agg(requests=("request_id", "nunique"),
                                          first_seen=("ts", "min"), last_seen=("ts", "max"))
    got = access.unknown_token_subjects(tables.requests, tables.users).toPandas()
    cols = ["user_id", "requests", "first_seen", "last_seen"]
    assert as_set(got, cols) == as_set(want.reset_index(), cols)

    stored = users.groupby("id").role_id.apply(
        lambda s: tuple(sorted({roles[r] for r in s.dropna() if r in roles})))
    c = claims[claims.user_id.isin(known) & claims.role.notna()]
    c = c[[role not in stored[uid] for uid, role in zip(c.user_id, c.role)]]
    want = c.groupby(["user_id", "role"]).agg(requests=("request_id", "nunique"),
                                               first_seen=("ts", "min"), last_seen=("ts", "max"))
    want = want.reset_index().rename(columns={"role": "claimed_role"})
    want["stored_roles"] = [stored[u] for u in want.user_id]
    got = access.role_claim_mismatch(tables.requests, tables.users, tables.roles).toPandas()
    got["stored_roles"] = got["stored_roles"].map(tuple)
    cols = ["user_id", "claimed_role", "stored_roles", "requests", "first_seen", "last_seen"]
    assert len(want) > 0
    assert as_set(got, cols) == as_set(want, cols)


def test_expired_token_usage_counts_only_time_failures(tables):
    got = access.expired_token_usage(tables.requests).toPandas()
    assert set(got.failure) <= {"expired", "not_yet_valid"}
    v = access.token_verification(access.dedup_requests(tables.requests)).toPandas()
    assert got.requests.sum() == v.failure.isin(["expired", "not_yet_valid"]).sum()
