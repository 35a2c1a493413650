import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from payrank.llm import mixing, queries
from payrank.session import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan, collect_tuples


def make_skewed_rows() -> list[tuple]:
    """Build rows with dominant, zero-word and null sources, plus sources that hit the upsampling cap immediately or after redistribution."""
    rng = random.Random(0)
    doc_counts = {"Big": 3000, "a": 20, "b": 570, "c": 400, "é": 500, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-n, text, None, "c") for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    return [
        *rows,
        *edge_case_rows,
        (-50, " ", None, "blank"),
        (None, "no id", None, "c"),
        rows[0],
        (0, "same id", None, "Big"),
    ]


def build_mix_plan(docs):
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df))


def compute_water_filling_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: 1 + index % 3 for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        size_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * size_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    df = create_small_df(spark, make_skewed_rows(), DOCUMENTS_SCHEMA).repartition(3)
    return with_conflicting_columns(
        df, "size", "copies", "key", "row_hash", "planned_id"
    )


@pytest.fixture(scope="module")
def plan(docs):
    return build_mix_plan(docs)


def test_sampling_rates_and_copy_counts_meet_targets_within_tolerance(plan):
    source_sizes = Counter()
    plan_rows = plan.collect()
    for _, text, _, source in make_skewed_rows():
        source_sizes[source] += len(split_words(text))
    targets = compute_water_filling_targets(source_sizes)
    assert {
        source for source in source_sizes if targets[source] == 3 * source_sizes[source]
    } >= {"a", "blank"}

    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(
            row.rate * row.size * row.repeats for row in source_rows
        ) == pytest.approx(target, rel=1e-5)
        sampled_size = sum(row.copies * row.size * row.repeats for row in source_rows)
        assert abs(sampled_size - target) <= min(
            0.01 * target, max(row.size * row.repeats for row in source_rows) / 2
        )
    assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in plan_rows)
    assert all(row.copies == 0 for row in plan_rows if row.size == 0)


def test_uncapped_rates_are_exponential_in_size(plan):
    uncapped_pdf = plan.where("size > 0 AND rate < 3").toPandas()
    for _, log_rates_per_word in (
        np.log(uncapped_pdf.rate) / uncapped_pdf["size"]
    ).groupby(uncapped_pdf.source, dropna=False):
        assert list(log_rates_per_word) == pytest.approx(
            [log_rates_per_word.mean()] * len(log_rates_per_word)
        )


def test_apply_mix_replicates_rows_unchanged(docs, plan):
    mixed_df = mixing.apply_mix(docs, plan)
    expected = Counter()
    for plan_row in plan.collect():
        expected[plan_row.doc_id, plan_row.size] += plan_row.copies * plan_row.repeats
    assert mixed_df.columns == docs.columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == expected
    )


def test_mix_plan_is_independent_of_row_order_partitioning_and_broadcasts(
    spark, plan, at_scale
):
    rebuilt_plan = build_mix_plan(
        create_small_df(spark, make_skewed_rows()[::-1], DOCUMENTS_SCHEMA).repartition(
            5
        )
    )
    assert Counter(collect_tuples(rebuilt_plan.select(plan.columns))) == Counter(
        collect_tuples(plan)
    )


def test_unweighted_source_is_not_sampled_even_if_target_is_unreachable(spark):
    sizes_df = mixing.compute_document_sizes(
        create_small_df(
            spark, [(1, "a b", None, "x"), (2, "c d e f", None, "y")], DOCUMENTS_SCHEMA
        )
    )
    plan = mixing.plan_mix(
        sizes_df,
        create_small_df(
            spark, [("x", 1.0), ("z", 9.0)], "source string, weight double"
        ),
        5.0,
    )
    assert sorted(collect_tuples(plan.select("doc_id", "target", "copies"))) == [
        (1, 6.0, 3),
        (2, 0.0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_or_all_null_input_produces_empty_mix(spark, rows):
    docs = create_small_df(spark, rows, DOCUMENTS_SCHEMA)
    plan = build_mix_plan(docs)
    assert plan.count() == len(rows) and mixing.apply_mix(docs, plan).count() == 0


def test_source_mix_meets_targets_without_python_udfs_on_shared_dataset(
    spark, small_dir, small_documents, monkeypatch
):
    query_plans = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: query_plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    result_df = queries.source_mix(spark, small_dir)
    assert query_plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_query_plan(result_df) + "".join(query_plans),
    )

    mix_pdf = (
        result_df.toPandas()
        .sort_values("doc_id")
        .assign(source=[row["source"] for row in small_documents])
    )
    assert list(mix_pdf["size"]) == [
        len(split_words(row["text"])) for row in small_documents
    ]
    for source, target in compute_water_filling_targets(
        dict(mix_pdf.groupby("source")["size"].sum())
    ).items():
        source_pdf = mix_pdf[mix_pdf.source == source]
        assert (
            source_pdf.target.iloc[0] == pytest.approx(target)
            and abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2
        )
