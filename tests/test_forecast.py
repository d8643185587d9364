"""The demand forecast against a brute-force least-squares fit and on a
held-out month."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cadenza.plans import enrolment
from cadenza.sources.tables import AcademyTables


def monthly_counts(sc: pd.DataFrame, course_ids) -> pd.DataFrame:
    e = sc.drop_duplicates()
    e = e[e.registered_at.notna() & e.course_id.isin(course_ids)].copy()
    e["month"] = pd.to_datetime(e.registered_at).dt.to_period("M")
    return e.groupby(["course_id", "month"]).size()


def brute_forecast(sc: pd.DataFrame, course_ids, months: int = 12) -> dict:
    counts = monthly_counts(sc, course_ids)
    last = pd.Period(enrolment.FORECAST_AS_OF, "M")
    xs = np.arange(-(months - 1), 1, dtype=float)
    out = {}
    for c in course_ids:
        ys = np.array([counts.get((c, last + int(x)), 0) for x in xs], dtype=float)
        slope, intercept = np.polyfit(xs, ys, 1)
        out[c] = round(max(intercept + slope, 0.0), 2)
    return out


def test_forecast_matches_least_squares(spark, sf001):
    t = AcademyTables(spark, sf001)
    sc = t.student_course.toPandas()
    ids = [r.id for r in t.course.select("id").collect()]
    want = brute_forecast(sc, ids)
    got = {r.course_id: r.forecast for r in
           enrolment.enrolment_demand_forecast(t.student_course, t.course).collect()}
    assert set(got) == set(want)
    assert all(abs(got[c] - want[c]) <= 0.011 for c in want)


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    t = AcademyTables(spark, sf001)
    ids = [r.id for r in t.course.select("id").collect()]
    counts = monthly_counts(t.student_course.toPandas(), ids)
    ours, repeated = [], []
    for month in pd.period_range("2025-03", "2025-12", freq="M"):
        as_of = (month - 1).end_time.date()
        for r in enrolment.enrolment_demand_forecast(t.student_course, t.course, as_of=as_of).collect():
            actual = counts.get((r.course_id, month), 0)
            ours.append(abs(r.forecast - actual))
            repeated.append(abs(counts.get((r.course_id, month - 1), 0) - actual))
    assert np.mean(ours) < np.mean(repeated)
