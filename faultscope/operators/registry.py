"""Detectors by id: the built-ins and user-registered ones.

A detector takes readings and returns Scores (``series_id, signal, timestamp_start,
timestamp_end, score, is_anomaly``). Two forms can be registered:

* a **DataFrame function** ``readings -> scores``, run as one Spark plan (preferred);
* a **pandas function** ``pandas.DataFrame -> pandas.DataFrame``, called with batches of readings of
  bounded size and any keys. Each row also carries the statistics of its key's whole history
  (``n_values, mean, sd, vmin, vmax, med, mad``), which Spark computes, so no key is ever held whole.

Parameters given to :func:`run_detector` pass through to the detector; errors propagate.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Mapping, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.operators import detectors
from faultscope.operators.keys import join_on
from faultscope.plans.storage import stored
from faultscope.schemas import KEY, SCORE_COLUMNS, SCORES


@dataclass(frozen=True)
class Detector:
    fn: Callable
    in_batches: bool = False
    description: str = ""


def _forest(readings: DataFrame, **params) -> DataFrame:
    from faultscope.operators.forest import isolation_forest

    return isolation_forest(readings, **params)


_BUILTINS: dict[str, Detector] = {
    "zscore": Detector(detectors.zscore_modified, description="robust z-score (median, MAD)"),
    "iqr": Detector(detectors.iqr_fences, description="interquartile fences"),
    "isolation_forest": Detector(_forest, description="one-feature isolation forest per key"),
}
_USER: dict[str, Detector] = {}


def register_detector(
    detector_id: str, fn: Callable, in_batches: bool = False, description: str = ""
) -> None:
    """Register ``fn`` under ``detector_id``; built-in ids cannot be replaced."""
    if detector_id in _BUILTINS:
        raise ValueError(f"{detector_id!r} is a built-in detector")
    _USER[detector_id] = Detector(fn, in_batches, description)


def list_detectors() -> list[str]:
    return sorted(set(_BUILTINS) | set(_USER))


def get_detector(detector_id: str) -> Detector:
    try:
        return {**_BUILTINS, **_USER}[detector_id]
    except KeyError:
        raise KeyError(f"unknown detector {detector_id!r}; known: {list_detectors()}") from None


def _check_scores(scores: DataFrame, detector_id: str) -> DataFrame:
    missing = [c for c in SCORE_COLUMNS if c not in scores.columns]
    if missing:
        raise ValueError(f"detector {detector_id!r} returned no columns {missing}")
    return scores.select(
        "series_id",
        "signal",
        F.col("timestamp_start"),
        F.col("timestamp_end"),
        F.col("score").cast("double"),
        F.coalesce(F.col("is_anomaly").cast("boolean"), F.lit(False)).alias("is_anomaly"),
    )


def run_detector(detector_id: str, readings: DataFrame, **params) -> DataFrame:
    """Scores of ``readings`` from the detector registered as ``detector_id``."""
    det = get_detector(detector_id)
    if det.in_batches:
        fn = det.fn

        def score(batches):
            for batch in batches:
                yield fn(batch, **params)

        stats = join_on(detectors.moment_stats(readings), detectors.robust_stats(readings).drop("n_values"), KEY)
        out = join_on(readings, stats, KEY, "left").mapInPandas(score, SCORES)
    else:
        out = det.fn(readings, **params)
    return _check_scores(out, detector_id)


def multi_detector_scores(
    readings: DataFrame,
    algorithms: Iterable[str],
    params: Optional[Mapping[str, Mapping]] = None,
) -> DataFrame:
    """Run each listed detector, tag its rows with the id and stack them (repeats kept).

    An unknown id raises ``KeyError`` before anything runs.
    """
    algorithms = list(algorithms)
    if not algorithms:
        raise ValueError("no detector selected")
    for a in algorithms:
        get_detector(a)
    params = {a: dict((params or {}).get(a, {})) for a in algorithms}
    # Built-in detectors that look at the same values share one count of them.
    alike = [a for a in algorithms if a in _BUILTINS and not {"value", "keys", "approximate", "counts"} & set(params[a])]
    if len(alike) > 1:
        counts = stored(detectors.present_value_counts(readings), "value_counts")
        for a in alike:
            params[a]["counts"] = counts
    parts = [detectors.tag(run_detector(a, readings, **params[a]), a) for a in algorithms]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
