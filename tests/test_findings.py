"""Incidents, clean readings and label overlap against comparisons of all pairs."""

from __future__ import annotations

import math

from faultscope.operators import findings
from faultscope.plans import jobs
from faultscope.plans.storage import read_table


def test_findings_equal_all_pairs(spark, odd_dir):
    log = read_table(spark, odd_dir, "sensor_readings").where("signal IN ('temp_inlet', 'vibration_rms', 'power_kw')")
    found = jobs._both_periods(log).collect()
    assert len(found) > 10
    periods = spark.createDataFrame(found)
    spans = {}
    for p in found:
        spans.setdefault((p.algorithm, p.series_id, p.signal), []).append((p.timestamp_start, p.timestamp_end))

    def inside(algorithm, r):
        return any(s <= r.timestamp <= e for s, e in spans.get((algorithm, r.series_id, r.signal), []))

    rows = log.collect()
    want = {}
    for r in rows:
        if r.label is not None:
            for a in ("zscore", "iqr"):
                counts = want.setdefault((a, r.series_id, r.signal), [0, 0, 0, 0])
                kind = 0 if r.label == 1 else 2
                counts[kind] += 1
                counts[kind + 1] += inside(a, r)
    got = {tuple(r)[:3]: list(r)[3:] for r in findings.period_label_overlap(log, periods).collect()}
    assert got == want

    reasons = findings.removal_reasons(log, periods.where("algorithm = 'iqr'")).collect()
    assert len(reasons) == len(rows)
    for r in reasons:
        missing = r.value is None or not math.isfinite(r.value)
        assert r.reason == ("missing_value" if missing else "fault_period" if inside("iqr", r) else None)

    incidents = findings.asset_incidents(periods).collect()
    assert sum(i.n_periods for i in incidents) == len(found)
    for i in incidents:
        own = [p for p in found if p.series_id == i.series_id and i.incident_start <= p.timestamp_start and p.timestamp_end <= i.incident_end]
        assert (i.n_periods, i.signals, i.max_score) == (len(own), sorted({p.signal for p in own}), max(p.max_score for p in own))
        assert not any(j is not i and j.series_id == i.series_id and j.incident_start <= i.incident_end and i.incident_start <= j.incident_end for j in incidents)
