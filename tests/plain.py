"""Detectors and periods in plain Python, one signal at a time, to compare the jobs with."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from statistics import median

import pyarrow.parquet as pq

LOWEST = float("-inf")


def rows_of(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def by_key(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[n] for n in names)].append(row)
    return groups


def present(values):
    return sorted(v for v in values if v is not None and math.isfinite(v))


def quantile(ordered, p):
    at = p * (len(ordered) - 1)
    low = math.floor(at)
    high = min(low + 1, len(ordered) - 1)
    return ordered[low] + (at - low) * (ordered[high] - ordered[low])


def _scored(values, score):
    return [score(v) if v is not None and math.isfinite(v) else None for v in values]


def robust_z(values):
    known = present(values)
    if not known:
        return [None] * len(values)
    middle = median(known)
    spread = median(abs(v - middle) for v in known)
    if spread > 0:
        return _scored(values, lambda v: abs(0.6745 * (v - middle) / spread))
    return _scored(values, lambda v: abs(v - middle) / (abs(middle) or 1.0))


def fences(values, quartiles=None):
    known = present(values)
    if not known:
        return [None] * len(values)
    q1, q3 = quartiles or (quantile(known, 0.25), quantile(known, 0.75))
    iqr = q3 - q1
    return _scored(values, lambda v: max(q1 - 1.5 * iqr - v, v - q3 - 1.5 * iqr, 0.0) / (iqr or 1.0))


def merged(points, k=3, n=5, threshold=2.0):
    """Periods ``(start, end, n_points, mean_score, max_score)`` of ``(time, score)`` points."""
    ordered = sorted(points, key=lambda p: (p[0] is not None, p[0] or 0, LOWEST if p[1] is None else p[1]))
    hits = [s is not None and s >= threshold for _, s in ordered]
    found, run = [], []
    for i, (at, score) in enumerate([*ordered, (None, 0.0)]):
        near = sum(hits[max(0, i - n + 1) : i + n])
        if i < len(ordered) and (hits[i] or score is None) and near >= k:
            run += [(at, score)] if hits[i] else []
        elif run:
            times, scores = zip(*run)
            found.append((times[0], times[-1], len(run), sum(scores) / len(run), max(scores)))
            run = []
    return found
