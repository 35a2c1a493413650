import numpy as np
import pandas as pd
import pytest

from payrank.operators.correlation import correlation_matrix
from payrank.operators.redundancy import FeatureMerger
from payrank.queries.encoding import redundant_feature_merge
from payrank.session import create_small_df
from tests.support import run_reference_sql


def test_correlation_uses_pairwise_complete_rows_and_is_null_for_constants(spark):
    df = spark.range(0, 30_000, numPartitions=7).selectExpr(
        "1e12 + sin(id) AS offset",
        "if(id % 3 = 0, NULL, sin(id) + cos(id * 7)) AS gappy",
        "0.1D AS constant",
        "if(id % 3 = 0, id, 0.1D) AS constant_beside_gappy",
        "if(id = 4, 1D, NULL) AS lone",
        "double(NULL) AS empty",
    )
    pdf = df.toPandas()
    correlations = {
        (a, b): (n_pairs, r)
        for a, b, n_pairs, r in correlation_matrix(df, df.columns).collect()
    }

    assert len(correlations) == 36
    assert correlations["offset", "gappy"] == correlations["gappy", "offset"]
    assert correlations["offset", "gappy"] == (
        20_000,
        pytest.approx((pdf["offset"] - 1e12).corr(pdf.gappy), abs=1e-7),
    )
    assert correlations["gappy", "gappy"] == (20_000, 1.0)
    assert (
        correlations["constant", "offset"]
        == correlations["constant", "constant"]
        == (30_000, None)
    )
    assert correlations["constant_beside_gappy", "gappy"] == (20_000, None)
    assert correlations["lone", "offset"] == (1, None)
    assert correlations["empty", "offset"] == (0, None)


def test_correlated_features_merge_with_aligned_signs_only_within_group(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 200))
    pdf = pd.DataFrame({"a": x, "b": 50 - 3 * x, "c": noise, "outsider": x})
    df = create_small_df(
        spark, pdf.values.tolist(), "a double, b double, c double, outsider double"
    )
    merger = FeatureMerger.fit(df, {"money": ["a", "b", "c"], "contact": ["outsider"]})
    reduced_pdf = merger.apply(df).toPandas()
    assert list(reduced_pdf) == ["c", "outsider", "money_1"]
    assert reduced_pdf.money_1.to_numpy() == pytest.approx((x - x.mean()) / x.std())


def test_weakly_correlated_features_are_not_merged(spark):
    df = spark.range(50).selectExpr("id", "sin(id) AS a", "cos(id) AS b")
    merger = FeatureMerger.fit(df, {"money": ["a", "b"]})
    assert merger.merged_values(merger.apply(df), keep=["id"]).collect() == []


def test_merged_panel_features_equal_mean_of_standardised_members(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    features_pdf = (
        run_reference_sql("feature_matrix", data_dir)
        .df()
        .set_index("row_id")
        .sort_index()
    )
    merged_pdf = (
        redundant_feature_merge(spark, data_dir).toPandas().sort_values("row_id")
    )
    assert {name.split("_")[0] for name in merged_pdf.feature} == {"contact", "money"}
    for members, group_pdf in merged_pdf.groupby("members"):
        members_pdf = features_pdf[members.split(",")]
        train_pdf = members_pdf[features_pdf.split == "train"]
        standardised_pdf = (members_pdf - train_pdf.mean()) / train_pdf.std(ddof=0)
        assert group_pdf.value.to_numpy() == pytest.approx(
            standardised_pdf.mean(axis=1).to_numpy()
        )
