import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from payrank.operators.encoding import OneHotEncoder, TargetEncoder
from payrank.operators.scaling import Scaler
from payrank.queries.encoding import standard_scale
from payrank.schema import MEASURES
from payrank.session import create_case_sensitive_session, create_small_df
from payrank.sources.outputs import Output
from tests import samples
from tests.support import column, get_query_plan, run_reference_sql, collect_tuples


def banks(spark, names):
    return create_small_df(spark, enumerate(names), "row_id int, banco string")


def test_one_hot_columns_depend_only_on_training_levels(spark):
    encoder = OneHotEncoder.fit(banks(spark, ["F", "M", "sin_info"]), ["banco"])
    encoded_df = OneHotEncoder({"banco": encoder.levels["banco"]}).apply(
        banks(spark, ["M", "new", None])
    )
    assert encoded_df.columns == ["row_id", "banco_M", "banco_sin_info"]
    assert sorted(collect_tuples(encoded_df)) == [(0, 1, 0), (1, 0, 0), (2, 0, 0)]


def test_levels_that_differ_only_in_case_can_be_stored(spark, out):
    encoder = OneHotEncoder({"banco": ["0", "A.B", "a.b", "a_b"]})
    stored_df = out.write(encoder.apply(banks(spark, ["A.B", "a.b", "a_b"])))
    assert [dummy.feature for dummy in encoder.dummies] == [
        "banco_A.B",
        "banco_a.b",
        "banco_a_b",
    ]
    assert sorted(collect_tuples(stored_df)) == [
        (0, 1, 0, 0),
        (1, 0, 1, 0),
        (2, 0, 0, 1),
    ]


def test_one_hot_output_preserves_exact_column_names(spark, out):
    session = create_case_sensitive_session(spark)
    levels = ["", "NO APLICA", "a.b`c", "no aplica"]
    output = Output(session, out.folder)
    OneHotEncoder({"banco": levels}).store(banks(session, levels), output)
    (part_file,) = Path(output.current().path).glob("part-*")
    assert pq.read_table(part_file).drop_columns("row_id").to_pydict() == {
        "banco_NO APLICA": [0, 1, 0, 0],
        "banco_a.b`c": [0, 0, 1, 0],
        "banco_no aplica": [0, 0, 0, 1],
    }
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_one_hot_encoder_supports_high_cardinality(spark):
    names = [f"{i:05d}" for i in range(10_050)]
    encoder = OneHotEncoder(
        {"banco": OneHotEncoder.fit(banks(spark, names), ["banco"]).levels["banco"]}
    )
    row = encoder.apply(banks(spark, names[-1:])).first()
    assert len(row) == len(names) and sum(row) == row["banco_10049"] == 1


def test_large_target_mapping_shuffles_only_rows_with_rare_values(spark, options):
    df = spark.range(3000).selectExpr(
        "id AS row_id",
        "if(id % 10 = 0, 'note ' || id, 'region ' || id % 3) AS departamento",
        "string(id % 7) AS banco",
        "string(id % 2) AS tipo_documento",
        "int(id % 4 = 0) AS pago",
    )
    encoder = TargetEncoder.fit(df.where("row_id < 2000"))
    with options(broadcastBytes=1000):
        encoded_df = encoder.apply(df)
    plan = get_query_plan(encoded_df)
    assert (
        len(re.findall(r"\) SortMergeJoin", plan)) == 1
        and len(re.findall(r"\) BroadcastHashJoin", plan)) == 6
    )
    assert sorted(collect_tuples(encoded_df)) == sorted(
        collect_tuples(encoder.apply(df))
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)\)",
        get_query_plan(encoded_df),
    )
    assert sorted(map(float, shuffle_row_counts)) == [200, 300]


def test_target_encoder_returns_smoothed_rates_after_save_and_load(spark, tmp_path):
    train_rows = (
        [("A", 1)] * 10 + [("A", 0)] * 10 + [("B", 0)] * 30 + [("C", None), ("A", 2)]
    )
    TargetEncoder.fit(
        create_small_df(spark, train_rows, "banco string, pago int"), ["banco"]
    ).save(spark, str(tmp_path))
    encoded_df = TargetEncoder.load(spark, str(tmp_path)).apply(
        banks(spark, ["A", "B", "C", "a"])
    )
    assert column(encoded_df, "banco") == pytest.approx(
        [0.35, 0.053788, 0.2, 0.2], abs=1e-6
    )


def test_scaler_uses_population_stddev(spark):
    df = create_small_df(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 3, "x double, fixed double"
    ).repartition(3)
    x_scale, constant_scale = Scaler.fit(df, df.columns).scales
    assert x_scale[1:] == pytest.approx((2.0, 1.0, False))
    assert constant_scale[1:] == (0.1, 1.0, True)


def test_standard_scale_uses_training_statistics(spark, tmp_path):
    data_dir = samples.write_tables(tmp_path)
    matrix_pdf = (
        run_reference_sql("feature_matrix", data_dir)
        .df()
        .set_index("row_id")
        .sort_index()
    )
    train_pdf = matrix_pdf[
        (matrix_pdf.split == "train") & matrix_pdf.pago.isin([0, 1])
    ][list(MEASURES)]
    scaled_pdf = (
        standard_scale(spark, data_dir).toPandas().set_index("row_id").sort_index()
    )
    assert list(scaled_pdf.split) == list(matrix_pdf.split)
    expected = (matrix_pdf[list(MEASURES)] - train_pdf.mean()) / train_pdf.std(ddof=0)
    assert scaled_pdf[list(MEASURES)].to_numpy() == pytest.approx(expected.to_numpy())
