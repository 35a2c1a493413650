"""Tests for the corpus pipeline. The injected duplicates and toxic text are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from payrank.llm.tables import load
from payrank.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, ids_of, with_conflicting_columns


@pytest.fixture
def stored(spark, out, small_dir):
    def run_stages(docs) -> dict:
        results = {}
        for name, stage in corpus_pipeline.PIPELINE_STAGES:
            docs = results[name] = (out / name).write(stage(spark, docs, small_dir))
        return results

    return run_stages


def test_each_stage_processes_previous_stage_output(
    spark, small_dir, small_documents, stored
):
    labels_df = load(spark, small_dir, "labels")
    clean_text, toxic_text = (
        max(
            (
                small_documents[row.doc_id]["text"]
                for row in labels_df.where(condition).collect()
            ),
            key=len,
        )
        for condition in ("toxic = 0 AND quality = 1", "toxic = 1")
    )
    injected_docs = [
        (-1, clean_text),
        (9001, clean_text),
        (9002, f"{clean_text} and more"),
        (9003, f"{toxic_text} indeed"),
        (9004, "12 34"),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *injected_docs,
            injected_docs[0],
            *enumerate(EDGE_CASE_TEXTS, 8000),
        ]
    ]
    base_df = load(spark, small_dir, "documents")
    docs = with_conflicting_columns(
        base_df.union(create_small_df(spark, rows, base_df.schema.toDDL())),
        "score",
        "size",
        "ids",
    )

    results = stored(docs)
    identified, non_toxic, deduplicated, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in results.values()
    )
    assert all(df.dtypes == docs.dtypes for df in list(results.values())[:-1])
    assert set(range(len(small_documents))) <= set(identified) and not {
        8000,
        8001,
        9004,
    } & set(identified)
    assert (
        9003 in identified and 9003 not in non_toxic and {9001, 9002} <= set(non_toxic)
    )
    assert deduplicated[-1] == 1 and not {9001, 9002} & set(deduplicated)
    assert set(mixed) < set(deduplicated) and max(mixed.values()) in (2, 3)

    token_counts = Counter()
    for row in results["source_mix"].collect():
        token_counts[row.doc_id] += len(ids_of(row.text))
    assert (
        dict(results["packing"].groupBy("doc_id").sum("length").collect())
        == token_counts
    )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for table in ("documents", "labels"):
        load(spark, small_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 0
