import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrank.llm import queries, statements
from payrank.llm.batches import Ragged
from payrank.llm.components import find_connected_components
from payrank.llm.jaccard_join import JaccardJoin
from payrank.llm.prefix_tree import PrefixTree
from payrank.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_sql,
    create_documents_df,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import collect_tuples

SETS = st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=25)


def meets_jaccard_threshold(a: set, b: set, threshold_pct: int) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b)


def cluster_by_brute_force(
    doc_ids, texts, width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and meets_jaccard_threshold(a, b, threshold_pct)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    components = {}
    for start in range(len(shingle_sets)):
        if start not in components:
            visited = [start]
            for node in visited:
                visited += set(neighbors[node]) - set(visited)
            components |= dict.fromkeys(
                visited, min({doc_ids[node] for node in visited} - {None}, default=None)
            )
    return [
        (doc_ids[node], len(shingle_sets[node]), components[node], len(neighbors[node]))
        for node in range(len(shingle_sets))
    ]


def make_duplicate_heavy_corpus() -> tuple[list, list]:
    """Return IDs and texts with exact and near duplicates, a similarity chain, a shared passage, edge cases and duplicate IDs."""
    rng = random.Random(0)

    def apply_random_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(
                ["", generate_text(rng, 1), generate_text(rng, 2)]
            )
        return " ".join(words)

    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain_words = generate_text(rng, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original, original.upper(), original.replace(" ", "\n ")] * 10,
        *(apply_random_edits(original, rng.randint(1, 4)) for _ in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)),
        *(f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(60)),
        *(generate_text(rng, rng.randint(1, 6), "a b") for _ in range(40)),
        *(apply_random_edits(text, 30) for text in [generate_text(rng, 20_000)] * 2),
    ]
    doc_ids = rng.sample(range(-100, 5000), len(texts))
    return [*doc_ids, doc_ids[25], doc_ids[3], doc_ids[60], None, None], [
        *texts,
        texts[25],
        texts[3],
        "same id",
        original,
        "no id",
    ]


@settings(deadline=None, max_examples=200)
@given(stored=SETS, probes=SETS, percent=st.sampled_from([1, 50, 80, 100]))
def test_prefix_tree_matches_brute_force(stored, probes, percent):
    def to_ragged(token_sets):
        return Ragged.of_rows(
            [np.array(sorted(tokens)) for tokens in token_sets], np.int64
        )

    tree = PrefixTree(to_ragged(stored))
    matches = tree.matches(to_ragged(probes), percent, np.full(len(probes), -1))
    actual = sorted(
        (tree.leaves[leaf], probe)
        for leaf, matched_probes in matches
        for probe in matched_probes
    )
    assert actual == [
        (i, j)
        for i, a in enumerate(stored)
        for j, b in enumerate(probes)
        if meets_jaccard_threshold(a, b, percent)
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 90, tile_weight=3000), JaccardJoin(5, 80, word_counters=1)],
    ids=str,
)
def test_components_and_degrees_match_brute_force(spark, at_scale, join):
    doc_ids, texts = make_duplicate_heavy_corpus()
    components_df = join.components(
        with_conflicting_columns(
            create_documents_df(spark, texts, doc_ids), "digest", "row", "component_id"
        )
    )
    assert Counter(collect_tuples(components_df)) == Counter(
        cluster_by_brute_force(doc_ids, texts, join.width, join.percent)
    )


def test_hub_based_deduplication_matches_brute_force(spark, at_scale):
    join, (_, texts) = JaccardJoin(tile_weight=3000), make_duplicate_heavy_corpus()
    expected = {
        component
        for _, _, component, _ in cluster_by_brute_force(
            range(len(texts)), texts, join.width, join.percent
        )
    }
    deduplicated_df = join.deduplicate(
        with_conflicting_columns(create_documents_df(spark, texts), "clan", "home")
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(expected)


def test_deduplication_scales_linearly_on_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_lanes = JaccardJoin._lanes
    monkeypatch.setattr(
        JaccardJoin,
        "_lanes",
        lambda self, pairs: pair_counts.append(pairs.count())
        or original_lanes(self, pairs),
    )
    words = generate_text(random.Random(0), 244).split()
    n_tiles = 100
    texts = [
        " ".join([*words[: n % 244], f"edit{n}", *words[n % 244 :]])
        for n in range(10 * n_tiles)
    ]
    deduplicated_df = JaccardJoin(tile_weight=5000).deduplicate(
        create_documents_df(spark, texts)
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert n_tiles / 2 < sum(pair_counts) < 5 * n_tiles


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    texts = [
        "a b c d e f g h i",
        "A b c d e f g h i j",
        "b c d e f g h x",
        "twice",
        "twice",
        "TWICE",
        "",
        "",
        None,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [5, 4, 3, 6, 6, None, 7, 7, 8]),
        "listed_id",
        "first",
        "count",
    )
    deduplicated_df = JaccardJoin(1, 90).deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 4, 6, 7, 7, 8]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().deduplicate(create_documents_df(spark, [])).count() == 0


def test_chain_and_star_components_resolve_to_min_node_id(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        collect_tuples(
            find_connected_components(
                create_small_df(spark, edges, "a bigint, b bigint")
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 140), 999], 100
    )


def test_long_chain_does_not_inflate_plan_size_estimate(spark):
    roots_df = find_connected_components(spark.range(2000).selectExpr("id", "id + 1"))
    assert dict(collect_tuples(roots_df)) == dict.fromkeys(range(1, 2001), 0)
    assert roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6


def test_components_match_reference_sql_on_shared_dataset(spark, small_dir):
    components_df = queries.near_duplicate_components(spark, small_dir)
    assert sorted(collect_tuples(components_df)) == sorted(
        run_sql(statements.NEAR_DUPLICATE_COMPONENTS, small_dir)
    )
