"""Audit of the API request log against the body, token and role rules.

The API's middleware decides one request at a time: parse the JSON body, then
on protected routes require a bearer token, verify it, and compare its role
claim with the route's required role.  Here the same decision is made for a
whole log as one DataFrame job, and the reports below are built on it.

Every decision is a column expression except the token signature and JSON
validity checks (Arrow-batched pandas UDFs, see ``cadenza.functions``).  The
route policy is a small lookup table joined by broadcast after a size check.
Reports that count requests first drop redelivered log rows (rows sharing a
request id are identical), which also spares the UDFs repeated work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.config import ROLE_PRESETS
from cadenza.functions.bodies import parse_json_body
from cadenza.functions.dates import utc_day, utc_hour, utc_month_text
from cadenza.functions.tokens import extract_bearer, project_claims, verify_tokens
from cadenza.operators.ordering import prior_max
from cadenza.operators.sessions import sessionize
from cadenza.session import work_path
from cadenza.sources.tables import AcademyTables

AUDIT_COLUMNS = ["request_id", "user_id", "role", "required_role", "status", "reason"]


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (rows sharing an id are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def request_body_status(requests: DataFrame) -> DataFrame:
    """Status and reason the body parser gives each request, and the body size."""
    return parse_json_body(requests).select(
        "request_id", F.col("body_status").alias("status"),
        F.col("body_reason").alias("reason"), "body_bytes")


def bearer_tokens(requests: DataFrame) -> DataFrame:
    """The bearer token of each request, or reason 'missing_token'."""
    tok = extract_bearer("authorization")
    return requests.select("request_id", tok.alias("token"),
                           F.when(tok.isNull(), "missing_token").alias("reason"))


def _verified(requests: DataFrame, token_col, secret=None) -> DataFrame:
    return verify_tokens(requests, token_col, secret, "ts", out="_v")


def token_verification(requests: DataFrame, secret=None) -> DataFrame:
    """Signature and validity period of every request's bearer token."""
    with_tok = requests.withColumn("_token", extract_bearer("authorization")) \
                       .where(F.col("_token").isNotNull())
    v = _verified(with_tok, F.col("_token"), secret)
    return v.select("request_id", F.col("_v.valid").alias("valid"),
                    F.col("_v.alg").alias("alg"), F.col("_v.failure").alias("failure"))


def token_claims(requests: DataFrame, secret=None) -> DataFrame:
    """The principal (id, role) of every validly signed, current token."""
    with_tok = requests.withColumn("_token", extract_bearer("authorization")) \
                       .where(F.col("_token").isNotNull())
    v = _verified(with_tok, F.col("_token"), secret).where(F.col("_v.valid"))
    return project_claims(v, "_v").select("request_id", "user_id", "role")


def role_checks(requests: DataFrame, secret=None) -> DataFrame:
    """The five role presets evaluated against each request, as flags."""
    tok = extract_bearer("authorization")
    v = _verified(requests, tok, secret)
    claimed = F.when(F.coalesce(F.col("_v.valid"), F.lit(False)), F.col("_v.role"))
    presets = F.array(*[F.struct(F.lit(p).alias("preset"), F.lit(r).alias("required"))
                        for p, r in ROLE_PRESETS.items()])
    x = v.select("request_id", claimed.alias("_role"), F.explode(presets).alias("_p"))
    return x.select("request_id", F.col("_p.preset").alias("preset"),
                    F.coalesce(F.col("_role") == F.col("_p.required"), F.lit(False))
                    .alias("passed"))


def require_role(decided: DataFrame, role: str, as_filter: bool = False) -> DataFrame:
    """Apply one role check to rows carrying a verified ``role`` claim.

    Adds ``passed`` (the claim equals ``role`` exactly; no claim fails), or
    keeps only passing rows when ``as_filter``.
    """
    passed = F.coalesce(F.col("role") == F.lit(role), F.lit(False))
    return decided.where(passed) if as_filter else decided.withColumn("passed", passed)


def route_requirements(route_policy: DataFrame) -> DataFrame:
    """(method, path, required_role), one row per route."""
    return route_policy.dropDuplicates(["method", "path"]).select(
        "method", "path", "required_role")


def decide(requests: DataFrame, route_policy: DataFrame, secret=None) -> DataFrame:
    """Add the audit decision: required_role, status, reason, user_id, role.

    The first failing check wins: body, then (protected routes only) missing
    token, invalid token, wrong role.  Claims are reported only for requests
    whose token was checked and valid.  The token UDF receives only the tokens
    that the decision actually needs.
    """
    policy = route_requirements(route_policy)
    r = parse_json_body(requests.join(policy, ["method", "path"], "left"))
    protected = F.col("required_role").isNotNull()
    body_ok = F.col("body_status") == 200
    tok = extract_bearer("authorization")
    r = r.withColumn("_token", F.when(protected & body_ok, tok))
    r = _verified(r, F.col("_token"), secret)
    valid = F.coalesce(F.col("_v.valid"), F.lit(False))
    role_ok = F.coalesce(F.col("_v.role") == F.col("required_role"), F.lit(False))
    status = (F.when(~body_ok, F.col("body_status"))
              .when(~protected, 200)
              .when(F.col("_token").isNull(), 401)
              .when(~valid, 401)
              .when(~role_ok, 403)
              .otherwise(200))
    reason = (F.when(~body_ok, F.col("body_reason"))
              .when(~protected, "allowed")
              .when(F.col("_token").isNull(), "missing_token")
              .when(~valid, "invalid_token")
              .when(~role_ok, "wrong_role")
              .otherwise("allowed"))
    checked = protected & body_ok & valid
    return (r.withColumn("status", status.cast("int")).withColumn("reason", reason)
            .withColumn("user_id", F.when(checked, F.col("_v.payload_id")))
            .withColumn("role", F.when(checked, F.col("_v.role")))
            .drop("_token", "_v", "body_status", "body_reason", "body_bytes"))


def audit_access(requests: DataFrame, route_policy: DataFrame, secret=None) -> DataFrame:
    """The decision for every log row, repeats kept."""
    return decide(requests, route_policy, secret).select(*AUDIT_COLUMNS)


def write_audit(requests: DataFrame, route_policy: DataFrame, out: str,
                secret=None) -> None:
    """Write decisions as Parquet partitioned by request day (UTC).

    One job decides, shuffles and writes.  A day's rows are spread over one task in
    a hundred, by their request ids: so a busy day fits, and a day has few files.
    """
    d = decide(requests, route_policy, secret).withColumn("day", utc_day("ts"))
    n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("request_id"), F.lit(n // 100 + 1))
    (d.select(*AUDIT_COLUMNS, "day").repartition(n, "day", part)
     .write.mode("errorifexists").partitionBy("day").parquet(out))


def _decided_unique(requests: DataFrame, route_policy: DataFrame, secret=None) -> DataFrame:
    """The decision for each request, once.  Copies of a row are decided alike, so
    they are dropped afterwards: bodies and tokens are never shuffled."""
    d = decide(requests, route_policy, secret)
    return dedup_requests(d.select("request_id", "ts", "method", "path", "status", "reason", "user_id"))


def access_outcomes_by_route_day(requests: DataFrame, route_policy: DataFrame,
                                 secret=None) -> DataFrame:
    """Daily counts of audit outcomes per route (method, path, status, reason)
    over de-duplicated requests: the table behind an access dashboard."""
    d = _decided_unique(requests, route_policy, secret)
    return (d.groupBy(utc_day("ts").alias("day"), "method", "path", "status", "reason")
            .agg(F.count(F.lit(1)).alias("requests")))


def _valid_claims(requests: DataFrame, secret=None) -> DataFrame:
    v = _verified(requests, extract_bearer("authorization"), secret)
    return dedup_requests(v.where(F.coalesce(F.col("_v.valid"), F.lit(False))).select(
        "request_id", "ts", F.col("_v.payload_id").alias("user_id"),
        F.col("_v.role").alias("role")))


def role_claim_mismatch(requests: DataFrame, users: DataFrame, roles: DataFrame,
                        secret=None) -> DataFrame:
    """Principals whose token claims a role other than any role stored for them."""
    claims = (_valid_claims(requests, secret)
              .where(F.col("user_id").isNotNull() & F.col("role").isNotNull())
              .groupBy("user_id", F.col("role").alias("claimed_role"))
              .agg(F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_seen"),
                   F.max("ts").alias("last_seen")))
    r = roles.select(F.col("id").alias("role_id"), "role")
    stored = (users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id"), "role_id")
              .join(r, "role_id", "left")
              .groupBy("user_id").agg(F.sort_array(F.collect_set("role")).alias("stored_roles")))
    out = claims.join(stored, "user_id")
    return (out.where(~F.array_contains("stored_roles", F.col("claimed_role")))
            .select("user_id", "claimed_role", "stored_roles", "requests", "first_seen",
                    "last_seen"))


def unknown_token_subjects(requests: DataFrame, users: DataFrame, secret=None) -> DataFrame:
    """Validly signed tokens whose id claim names no user."""
    ids = users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())
    claims = (_valid_claims(requests, secret).where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_seen"),
                   F.max("ts").alias("last_seen")))
    return claims.join(ids.distinct(), "user_id", "left_anti")


def expired_token_usage(requests: DataFrame, secret=None) -> DataFrame:
    """Daily requests per user presenting a signed but expired or early token."""
    v = _verified(requests, extract_bearer("authorization"), secret)
    v = v.where(F.col("_v.failure").isin("expired", "not_yet_valid"))
    v = dedup_requests(v.select("request_id", "ts", F.col("_v.payload_id").alias("user_id"),
                                F.col("_v.failure").alias("failure")))
    return (v.groupBy(utc_day("ts").alias("day"), "user_id", "failure")
            .agg(F.count(F.lit(1)).alias("requests")))


def denied_users_hourly(requests: DataFrame, route_policy: DataFrame, secret=None,
                        threshold: int = 3) -> DataFrame:
    """Users refused with 403 at least ``threshold`` times within one clock hour."""
    d = _decided_unique(requests, route_policy, secret)
    d = d.where((F.col("status") == 403) & F.col("user_id").isNotNull())
    agg = d.groupBy("user_id", utc_hour("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("refused"), F.sort_array(F.collect_set("path")).alias("paths"))
    return agg.where(F.col("refused") >= threshold)


def _allowed_users(requests: DataFrame, route_policy: DataFrame, secret=None) -> DataFrame:
    d = _decided_unique(requests, route_policy, secret)
    return d.where((F.col("status") == 200) & F.col("user_id").isNotNull())


def user_sessions(requests: DataFrame, route_policy: DataFrame, secret=None,
                  gap_seconds: int = 1800) -> DataFrame:
    """Each user's allowed requests grouped into sessions split by 30 idle minutes."""
    s = sessionize(_allowed_users(requests, route_policy, secret), "user_id", "ts",
                   gap_seconds)
    return s.select("user_id", "session_start", "session_end",
                    F.col("events").alias("requests"))


def daily_active_users(requests: DataFrame, route_policy: DataFrame, secret=None) -> DataFrame:
    """Exact distinct users with an allowed request, per UTC day."""
    a = _allowed_users(requests, route_policy, secret)
    return a.groupBy(utc_day("ts").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("requests"))


def approx_daily_active_users(requests: DataFrame, route_policy: DataFrame, secret=None,
                              lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct active users per day, plus a NULL-day row for the log.

    One HyperLogLog sketch per day (about 0.4% relative standard error at the
    default size, exact for small counts); the whole-log estimate is the union
    of the daily sketches, so the log is scanned once.
    """
    a = _allowed_users(requests, route_policy, secret)
    daily = a.groupBy(utc_day("ts").alias("day")).agg(
        F.hll_sketch_agg(F.col("user_id"), lg_config_k).alias("_sketch"))
    per_day = daily.select("day", F.hll_sketch_estimate("_sketch").cast("double")
                           .alias("users_estimate"))
    whole = daily.agg(F.hll_union_agg("_sketch").alias("_all")).select(
        F.lit(None).cast("date").alias("day"),
        F.hll_sketch_estimate("_all").cast("double").alias("users_estimate"))
    return per_day.unionByName(whole)


def top_denied_routes(requests: DataFrame, route_policy: DataFrame, secret=None,
                      n: int = 5) -> DataFrame:
    """The ``n`` routes with the most refused (401 or 403) requests per month."""
    d = _decided_unique(requests, route_policy, secret)
    d = d.where(F.col("status").isin(401, 403))
    counts = d.groupBy(utc_month_text("ts").alias("month"), "method", "path").agg(
        F.count(F.lit(1)).alias("refused"))
    # One row per month and route: small, so a window per month is cheap.
    w = Window.partitionBy("month").orderBy(F.col("refused").desc(), "method", "path")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("month", "rank", "method", "path", "refused")


def late_arrivals(requests: DataFrame, tolerance_seconds: int = 600) -> DataFrame:
    """Requests logged after a request with a later timestamp, by over 10 minutes."""
    r = dedup_requests(requests).select("request_id", "ts",
                                        F.unix_micros("ts").alias("_us"))
    r = prior_max(r, "request_id", "_us", "_prior")
    late = (F.col("_prior") - F.col("_us")) / 1_000_000.0
    return (r.where(F.col("_prior") - F.col("_us") > tolerance_seconds * 1_000_000)
            .select("request_id", "ts", late.alias("lateness_seconds")))


# --------------------------------------------------------------------------
# jobs

def request_body_status_job(spark: SparkSession, root: str) -> DataFrame:
    return request_body_status(AcademyTables(spark, root).requests)


def bearer_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return bearer_tokens(AcademyTables(spark, root).requests)


def token_verification_job(spark: SparkSession, root: str) -> DataFrame:
    return token_verification(AcademyTables(spark, root).requests)


def token_claims_job(spark: SparkSession, root: str) -> DataFrame:
    return token_claims(AcademyTables(spark, root).requests)


def role_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return role_checks(AcademyTables(spark, root).requests)


def audit_access_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide every request, write the decisions partitioned by day, return them."""
    t = AcademyTables(spark, root)
    path = out or work_path(spark, "audit_access")
    write_audit(t.requests, t.route_policy, path)
    return spark.read.parquet(path).select(*AUDIT_COLUMNS)


def dedup_requests_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the de-duplicated log and return it."""
    t = AcademyTables(spark, root)
    path = out or work_path(spark, "dedup_requests")
    dedup_requests(t.requests).write.mode("errorifexists").parquet(path)
    return spark.read.schema(t.requests.schema).parquet(path)


def access_outcomes_by_route_day_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return access_outcomes_by_route_day(t.requests, t.route_policy)


def role_claim_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return role_claim_mismatch(t.requests, t.users, t.roles)


def unknown_token_subjects_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return unknown_token_subjects(t.requests, t.users)


def expired_token_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return expired_token_usage(AcademyTables(spark, root).requests)


def denied_users_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return denied_users_hourly(t.requests, t.route_policy)


def user_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return user_sessions(t.requests, t.route_policy)


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return daily_active_users(t.requests, t.route_policy)


def approx_daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return approx_daily_active_users(t.requests, t.route_policy)


def top_denied_routes_job(spark: SparkSession, root: str) -> DataFrame:
    t = AcademyTables(spark, root)
    return top_denied_routes(t.requests, t.route_policy)


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(AcademyTables(spark, root).requests)
