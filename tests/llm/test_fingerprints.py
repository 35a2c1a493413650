import random

import pytest
from pyspark.sql.functions import col

from payrank.llm.fingerprints import Sketcher, sketch_to_string, resemblance
from payrank.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def compare_sketches(spark, sketcher: Sketcher, pairs):
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    a, b = col("a"), col("b")
    return (
        pairs_df.select(
            sketcher.sketch("a").alias("a"), sketcher.sketch("b").alias("b")
        )
        .select(
            "*",
            resemblance(a, b).alias("resemblance"),
            sketcher.containment(a, b).alias("containment"),
            sketcher.merge(a, b).alias("merged"),
            (sketch_to_string(a) == sketch_to_string(b)).alias("is_same"),
        )
        .collect()
    )


def test_unsampled_sketches_give_exact_metrics(spark):
    rng = random.Random(0)
    pairs = [
        (
            generate_text(rng, rng.randint(1, 200), "a"),
            generate_text(rng, rng.randint(1, 200), "a"),
        )
        for _ in range(30)
    ]
    for texts, row in zip(
        pairs, compare_sketches(spark, Sketcher(scale=1, width=3), pairs), strict=True
    ):
        a, b = (get_shingles(text, 3) for text in texts)
        assert (len(row.a), len(row.merged)) == (len(a), len(a | b))
        assert (row.resemblance, row.containment) == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a))
        )


def test_containment_detects_short_text_in_much_longer_text(spark):
    rng = random.Random(1)
    excerpt = generate_text(rng, 600)
    unrelated = generate_text(rng, 600)
    long_text = generate_text(rng, 200_000)
    full, half, disjoint = compare_sketches(
        spark,
        Sketcher(),
        [
            (a, f"{long_text} {excerpt}")
            for a in (excerpt, f"{excerpt} {unrelated}", unrelated)
        ],
    )
    assert (full.containment, disjoint.containment) == (
        1,
        0,
    ) and half.containment == pytest.approx(0.5, abs=0.12)
    assert full.resemblance < 0.01 and len(full.b) == pytest.approx(
        200_600 / 8, rel=0.03
    )


def test_merged_sketches_match_full_text_sketch(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, length).split() for length in (6, 7, 8, 9, 10, 12, 500)]
    halves = [
        (" ".join(words[: len(words) // 2 + 2]), " ".join(words[len(words) // 2 - 2 :]))
        for words in texts
    ]
    rows = compare_sketches(
        spark, Sketcher(), halves + [(" ".join(words), "") for words in texts]
    )
    assert [row.merged for row in rows[: len(texts)]] == [
        row.a for row in rows[len(texts) :]
    ]


def test_equivalent_texts_match_and_distinct_short_texts_differ(spark):
    equivalent_pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " "),
        ("Two  WORDS", "two\nwords"),
    ]
    *matches, mismatch = compare_sketches(
        spark, Sketcher(scale=1000), [*equivalent_pairs, ("one", "two")]
    )
    assert (
        all(row.is_same and row.resemblance == 1 for row in matches)
        and matches[0].containment is None
    )
    assert (mismatch.is_same, mismatch.resemblance, mismatch.containment) == (
        False,
        0,
        None,
    )


def test_containment_in_pooled_corpus(spark):
    sketcher = Sketcher(scale=1, width=1)
    pool = sketcher.pool(create_documents_df(spark, ["a b", "b c", None]))
    docs = with_conflicting_columns(
        create_documents_df(spark, ["a c", "a c", "a x y z", None], [1, 1, 2, None]),
        "hash",
        "found",
    )
    assert dict(collect_tuples(sketcher.containment_in_pool(docs, pool))) == {
        1: 1.0,
        2: 0.25,
        None: None,
    }
    assert (
        sketcher.containment_in_pool(
            create_documents_df(spark, []),
            sketcher.pool(create_documents_df(spark, [])),
        ).count()
        == 0
    )
