"""Tests that compare fitted ridge effects with the closed-form solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.operators.effects import fit_ridge_effects
from lapledger.runtime import iteration_store
from tests.support import rows_of, table


def test_highest_cardinality_factor_iterates_only_on_frequent_levels(
    spark, monkeypatch
):
    observations = [
        (i % 11, 100 + i % 13, 1000 + max(i // 3, 40), float(i * i % 17))
        for i in range(420)
    ]
    store, states = iteration_store(spark), []

    def store_spy(state):
        states.append(store(state))
        return states[-1]

    monkeypatch.setattr(
        "lapledger.operators.effects.iteration_store", lambda _: store_spy
    )
    df = table(spark, "a int, b int, c int, y double", observations)
    levels, counts, effects = zip(
        *rows_of(fit_ridge_effects(df, list(map(F.col, "abc")), F.col("y"), 10.0, 1e-4))
    )
    design = np.array(
        [[level in row[:3] for level in levels] for row in observations], float
    )
    targets = np.array([row[3] for row in observations])
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (targets - targets.mean()),
    )
    assert list(counts) == design.sum(axis=0).tolist() and effects == pytest.approx(
        expected, abs=1e-3
    )
    assert (len(levels), states[-1].count()) == (11 + 13 + 100, 11 + 13 + 1)
