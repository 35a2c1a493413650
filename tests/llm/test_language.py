"""Tests for language identification. The syllable-based languages are synthetic."""

import random
import zlib

import numpy as np
import pytest

from payrank.llm import byte_cnn, queries
from payrank.llm.language import LanguageModel, fit_language_model
from payrank.llm.tables import load
from payrank.session import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_tuples

# The first two languages share an alphabet and differ only in character order.
SYLLABLES = {"ab": "abc def ghi", "ba": "cba fed ihg", "el": "αβ γδ εζ"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    languages = ["ab"] * 300 + ["ba"] * 40 + ["el"] * 5
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang, None)
        for n, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (None, None, "xx", None),
        (900, "123", "yy", None),
        (901, "abc", None, None),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_small_df(spark, rows + edge_case_rows, DOCUMENTS_SCHEMA), "draw"
        ),
        max_documents=200,
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_cnn.ByteCnn(
        [rng.normal(size=(w, 256, 2)) for w in (1, 3)],
        rng.normal(size=(4, 3)),
        np.zeros(3),
    )
    windows = rng.integers(0, 5, (6, 10)).astype(np.uint8)
    labels = rng.integers(0, 3, 6)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for params, gradient in zip(
        [*network.banks, network.weights, network.biases],
        network.gradients(windows, labels),
    ):
        perturbation = 1e-3 * rng.normal(size=params.shape)
        params += perturbation
        loss_plus = compute_loss()
        params -= 2 * perturbation
        loss_minus = compute_loss()
        params += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=0.02, abs=1e-6
        )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(1)
    texts = [generate_text(rng, 8, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        f"{generate_text(rng, 2000, SYLLABLES['ab'])} {'1234 ' * 50_000} {generate_text(rng, 20_000, SYLLABLES['ba'])}"
    )
    predictions = sorted(model.identify(create_documents_df(spark, texts)).collect())
    assert [row.lang_pred for row in predictions] == ["ab", "ba", "el", "ba"]
    assert predictions[3].score == pytest.approx(10 / 11, abs=0.03)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 34 €", "abc", "abc"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "lang_pred"
    )
    predictions_df = model.identify(docs)
    assert get_query_plan(predictions_df).count(") ArrowEvalPython") == 1
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letter else ["und"])
            and (0 < row.score <= 1) == has_letter
        )

    filtered_df = model.keep_identified(docs)
    assert (
        filtered_df.dtypes == docs.dtypes
        and filtered_df.where("text = 'abc'").count() == 2
    )
    assert filtered_df.where(r"text IS NULL OR text NOT RLIKE '\\pL'").count() == 0


def test_save_and_load_preserves_predictions(spark, model, out):
    model.save(out)
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    assert sorted(collect_tuples(LanguageModel.load(out).identify(docs))) == sorted(
        collect_tuples(model.identify(docs))
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(create_documents_df(spark, []))
    assert collect_tuples(
        untrained_model.identify(create_documents_df(spark, ["abc"])).select(
            "lang_pred", "score"
        )
    ) == [("und", 0.0)]
    assert untrained_model.identify(create_documents_df(spark, [])).count() == 0


def test_held_out_accuracy_on_shared_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.predicted_languages(spark, data_dir)
        .join(load(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
