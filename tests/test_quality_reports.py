"""Reports and data-quality operators against reference SQL in DuckDB, on the small and the
odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultscope.operators import reports
from faultscope.plans.storage import read_table
from tests.conftest import SCORES_DDL, scores_rows


def test_top_anomalies_and_hint(spark):
    rows = scores_rows([5.0, None, float("nan"), 7.0, 3.0, 2.0]) + scores_rows([0.5, 150.0], algorithm="iqr")
    df = spark.createDataFrame(rows, SCORES_DDL).withColumn("is_anomaly", F.lit(True))
    top = [(r.algorithm, r.rank, r.score) for r in reports.top_anomalies(df, limit=3).orderBy("algorithm", "rank").collect()]
    assert top[:2] == [("iqr", 1, 150.0), ("iqr", 2, 0.5)]
    assert top[2:] == [("zscore", 1, 7.0), ("zscore", 2, 5.0), ("zscore", 3, 3.0)]
    hint = reports.score_threshold_hint(df).first()
    assert hint.suggested_min_score == pytest.approx(4.0) and hint.slider_max == 100.0
    none = reports.score_threshold_hint(df.where("false")).first()
    assert (none.suggested_min_score, none.slider_max) == (0.0, 10.0)
