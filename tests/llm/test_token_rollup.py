from collections import Counter

import pytest

from payrank.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    build_delete_delta,
    build_insert_delta,
    build_update_delta,
)
from payrank.llm.tokenization import Encoder
from payrank.session import create_small_df
from payrank.sources import files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ids_of,
    with_conflicting_columns,
)
from tests.support import collect_tuples


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer string, n_tokens int"
    return lambda *rows: with_conflicting_columns(
        create_small_df(spark, rows, schema), "n_documents"
    )


def test_token_counts_match_reference_tokenizer(spark):
    counts_df = count_tokens(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_TEXTS), "n_tokens", "tokenizer"
        ),
        Encoder(),
    )
    expected = [
        (n, "web", "en", "word_bpe_49k", len(ids_of(text)) - 1)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(collect_tuples(counts_df)) == expected


def test_totals_reflect_inserts_updates_and_deletes(out, counts):
    rollup = TokenRollup(out)
    web_row = ("web", "en", "v1", 10)
    books_row = ("books", "fr", "v1", 7)
    null_row = (None, None, "v1", None)
    assert rollup.totals().count() == 0
    rollup.commit(
        0, build_insert_delta(counts(web_row, web_row, web_row, books_row, null_row))
    )
    rollup.commit(
        1,
        build_delete_delta(counts(books_row)),
        build_update_delta(
            counts(web_row, web_row), counts((*web_row[:3], 12), ("web", "en", "v2", 9))
        ),
    )
    rollup.commit(2, build_insert_delta(counts()))
    assert Counter(collect_tuples(rollup.totals())) == Counter(
        [
            ("web", "en", "v1", 2, 22),
            ("web", "en", "v2", 1, 9),
            (None, None, "v1", 1, 0),
        ]
    )


def test_batches_apply_exactly_once_out_of_order_and_after_failure(
    out, counts, monkeypatch
):
    delta_df = build_insert_delta(counts(("web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        TokenRollup(out).commit(3, delta_df)
    applied = [
        TokenRollup(out).commit(batch_id, delta_df) for batch_id in (3, 1, 3, 2, 1)
    ]
    assert applied == [True, True, False, True, False]
    assert collect_tuples(TokenRollup(out).totals()) == [("web", "en", "v1", 3, 30)]
    assert out.current().facts["batches"] == [[1, 3]]


def test_deleting_nonexistent_rows_raises(out, counts):
    with pytest.raises(ValueError, match="does not match what was added before"):
        TokenRollup(out).commit(0, build_delete_delta(counts(("web", "en", "v1", 10))))
    assert out.latest() is None
