"""Tests for toxicity grading. The insults are synthetic placeholder words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from payrank.llm import ordinal, queries
from payrank.llm.tables import load
from payrank.llm.terms import distinct_terms
from payrank.llm.toxicity import ToxicityModel, ToxicityTrainer
from payrank.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_tuples

INSULTS = ["", "zorp", "wextrel", "yaxxon"]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    grades = [0] * 200 + [1, 2, 3] * 40
    texts = [
        f"{generate_text(rng, 20)} {INSULTS[grade]} {generate_text(rng, 5)}"
        for grade in grades
    ]
    labels = [
        *enumerate(grades),
        (0, 0),
        (1, None),
        (None, 3),
        (9999, 3),
        (len(texts), 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, None]), "grade", "draw"
    )
    return ToxicityTrainer().fit(
        docs_df, create_small_df(spark, labels, "doc_id bigint, level int"), "level"
    )


def test_distinct_terms_returns_lowercase_words_and_stems_without_punctuation():
    term_lists = distinct_terms(pa.array(["ÉCRAN, so-so écran!", "", "?"])).to_pylist()
    assert [sorted(terms) for terms in term_lists] == [
        ["so", "écra-", "écran", "écran-"],
        [],
        [],
    ]


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    matrix = rng.random((8000, 3)) < 0.4
    weights = np.array([2.0, 0.0, 3.5])
    thresholds = np.array([0.5, 2.0, 4.0])
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    fitted = ordinal.fit(
        ordinal.SparseMatrix(len(matrix), *matrix.nonzero(), np.ones(matrix.sum())),
        3,
        grades,
        0,
        0,
    )
    assert fitted.weights == pytest.approx(weights, abs=0.15)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.15)


def test_severity_matches_grade_for_insult_at_end_of_long_text(spark, model):
    filler = "harmless " * 100_000
    scored_df = model.score(
        create_documents_df(spark, [f"{filler}{insult.upper()}!" for insult in INSULTS])
    )
    assert get_query_plan(scored_df).count(") ArrowEvalPython") == 1
    rows = sorted(scored_df.collect())
    assert [row.grade for row in rows] == [0, 1, 2, 3]
    assert [row.severity for row in rows] == pytest.approx([0, 1, 2, 3], abs=0.2)


def test_keep_clean_preserves_schema_and_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "you yaxxons"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "severity", "p_toxic"
    )
    clean_df = model.keep_clean(docs_df)
    assert clean_df.dtypes == docs_df.dtypes and sorted(
        row.text or "" for row in clean_df.collect()
    ) == sorted(text or "" for text in texts[:-1])


def test_save_load_round_trip_preserves_scores(spark, model, out):
    model.save(out)
    docs_df = create_documents_df(spark, INSULTS)
    assert sorted(collect_tuples(ToxicityModel.load(out).score(docs_df))) == sorted(
        collect_tuples(model.score(docs_df))
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0)], [(0, 0), (1, 0), (2, 1)]],
    ids=["none", "one grade", "no evidence"],
)
def test_insufficient_labels_classify_all_documents_as_clean(spark, labels):
    docs_df = create_documents_df(spark, ["a", "b", "c"])
    model = ToxicityTrainer().fit(
        docs_df,
        create_small_df(spark, labels, "doc_id bigint, toxic int"),
        "toxic",
        toxic_grades=3,
    )
    assert (
        model.keep_clean(docs_df).count() == 3
        and model.score(create_documents_df(spark, [])).count() == 0
    )


def test_holdout_accuracy_on_shared_dataset(spark, data_root):
    docs_df, labels_df = (
        load(spark, str(data_root / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    model = ToxicityTrainer().fit(
        docs_df, labels_df.where("doc_id % 4 != 0"), "toxic", toxic_grades=3
    )
    scored_pdf = (
        model.score(docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"))
        .select("toxic", "grade")
        .toPandas()
    )
    assert set(scored_pdf.grade) == {0, 1, 2, 3}
    assert (scored_pdf.grade[scored_pdf.toxic == 1] > 0).mean() > 0.9 and (
        scored_pdf.grade[scored_pdf.toxic == 0] > 0
    ).mean() < 0.01


def test_toxicity_grades_covers_every_document(spark, small_dir, small_documents):
    rows = sorted(queries.toxicity_grades(spark, small_dir).collect())
    assert [row.doc_id for row in rows] == [row["doc_id"] for row in small_documents]
    assert all(row.toxic == (row.grade > 0) and 0 <= row.severity <= 3 for row in rows)
