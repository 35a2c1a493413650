import math

import numpy as np
import pytest

from payrank.llm import queries, statements
from payrank.llm.search import iter_candidate_pairs, quantize, top_inner_products
from payrank.session import create_small_df
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import collect_tuples


def create_vectors_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).repartition(3)


def search_by_brute_force(query_rows, corpus_rows, k):
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("k", "block_vectors"), [(5, 40), (30, 16), (500, 1000)])
def test_top_k_matches_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark, k, block_vectors
):
    rng = np.random.default_rng(0)
    random_vectors = (
        (rng.normal(size=(200, 6)) * rng.lognormal(1, 1, (200, 1))).astype(int).tolist()
    )
    rows = list(
        enumerate(
            [
                *random_vectors,
                *[[3, -1, 2, 0, 0, 1]] * 100,
                [0] * 6,
                [],
                [7],
                [1] * 9,
                [2**30, -(2**30)],
            ]
        )
    )
    rows += [rows[3], rows[250]]
    query_rows = rows[:305:9] + rows[300:305]
    invalid_rows = [(None, [1]), (900, None), (901, [1, None])]
    result_df = top_inner_products(
        create_vectors_df(spark, query_rows + query_rows[:1] + invalid_rows),
        with_conflicting_columns(
            create_vectors_df(spark, rows + invalid_rows), "score", "block", "length"
        ),
        k,
        block_vectors,
        block_queries=15,
    )
    assert sorted(collect_tuples(result_df)) == search_by_brute_force(
        query_rows, rows, k
    )


def test_bounds_prune_most_pairs_without_false_negatives():
    rng = np.random.default_rng(1)
    rotation, _ = np.linalg.qr(rng.normal(size=(32, 32)))
    vectors = (
        rng.normal(size=(3000, 32)) * 0.8 ** np.arange(32) * 100 @ rotation
    ).astype(int)
    scores = vectors[:50] @ vectors.T
    thresholds = np.sort(scores)[:, -10].astype(float)
    candidate_mask = np.zeros(scores.shape, bool)
    for rows, columns in iter_candidate_pairs(
        vectors[:50], vectors, thresholds, first_strip=20
    ):
        candidate_mask[rows, columns] = True
    assert (
        candidate_mask[scores >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.02
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = enumerate([[0.5, -0.01, 0.01], None, [None], [math.nan], [-math.inf], []])
    assert sorted(
        collect_tuples(
            quantize(
                create_small_df(spark, rows, "vec_id bigint, embedding array<float>")
            )
        )
    ) == [
        (0, [32, -1, 0]),
        (5, []),
    ]


@pytest.mark.parametrize(
    ("asked", "held"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_empty_input_or_only_self_match_returns_no_rows(spark, asked, held):
    assert (
        top_inner_products(
            create_vectors_df(spark, asked), create_vectors_df(spark, held), 3
        ).count()
        == 0
    )


def test_potential_score_overflow_raises(spark):
    with pytest.raises(OverflowError):
        top_inner_products(
            create_vectors_df(spark, [(1, [1])]),
            create_vectors_df(spark, [(2, [2**40])]),
            3,
        )


def test_search_matches_reference_sql_on_shared_dataset(spark, small_dir):
    result_df = queries.nearest_by_inner_product(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(collect_tuples(result_df)) == sorted(
        run_sql(statements.NEAREST_BY_INNER_PRODUCT, small_dir)
    )
