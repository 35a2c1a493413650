"""Check the population stability index (PSI) against NumPy on more rows than a task processes in one batch."""

import numpy as np
import pytest

from payrank.operators import drift
from payrank.session import materialize
from tests.support import get_query_plan


def test_psi_matches_numpy_without_exploding_rows(spark, monkeypatch):
    feature_exprs = {
        "even": "sin(id)",
        "skewed": "exp(9 * cos(id))",
        "rising": "1e9 + id",
        "flag": "id % 2",
        "same": "1",
    }
    matrix_df = spark.range(0, 400_000, numPartitions=2).selectExpr(
        "if(id < 380000, 'train', 'test') AS split",
        "add_months(DATE '2025-10-01', int(id % 3)) AS mes",
        *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
    )
    plans = []
    monkeypatch.setattr(
        drift,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    psi_rows = drift.psi_by_month(
        matrix_df, list(feature_exprs), list(feature_exprs)
    ).collect()
    assert (
        len(psi_rows) == 15 and plans and not any("Generate" in plan for plan in plans)
    )

    matrix_pdf = matrix_df.toArrow().to_pandas()
    train_pdf = matrix_pdf[matrix_pdf.split == "train"]
    test_pdf = matrix_pdf[matrix_pdf.split == "test"]
    for row in psi_rows:
        edges = np.unique(
            np.sort(train_pdf[row.feature])[
                [k * len(train_pdf) // 10 - 1 for k in range(1, 10)]
            ]
        )
        baseline, current = (
            np.bincount(edges.searchsorted(pdf[row.feature]), minlength=len(edges) + 1)
            + 0.5
            for pdf in (train_pdf, test_pdf[test_pdf.mes == row.mes])
        )
        baseline = baseline / baseline.sum()
        current = current / current.sum()
        assert (row.n_rows, row.n_bins) == (
            (test_pdf.mes == row.mes).sum(),
            len(edges) + 1,
        )
        assert row.psi == pytest.approx(
            ((current - baseline) * np.log(current / baseline)).sum(), rel=1e-9
        )
