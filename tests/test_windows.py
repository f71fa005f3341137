"""Exact quantiles and running counts of groups that are spread over tasks."""

from __future__ import annotations

import random

import numpy as np

from quarry.operators.models import gram_spectrum

QS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def test_gram_spectrum_matches_singular_values(spark):
    rows = np.random.default_rng(3).normal(size=(90, 5))
    df = spark.createDataFrame([([float(x) for x in row],) for row in rows], "v array<double>").repartition(7)
    assert np.allclose(gram_spectrum(df, "v", 5), np.linalg.svd(rows, compute_uv=False) ** 2)
