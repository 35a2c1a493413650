import math
import random
from collections import Counter

import pytest

from payrank.llm import queries
from payrank.llm.packing import (
    SequencePacker,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
)
from payrank.llm.tokenization import Encoder
from payrank.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_crc,
    create_documents_df,
    ids_of,
    pack_ids,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def count_sequences(packed_pdf, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    for _, pieces in (
        packed_pdf.fillna({"length": 0})
        .sort_values(["offset", "length"])
        .groupby("sequence_id")
    ):
        assert list(pieces.offset) == list(pieces.length.cumsum() - pieces.length)
        assert pieces.length.sum() <= capacity
    return packed_pdf.sequence_id.nunique()


def lengths(spark, values):
    return create_small_df(spark, [(value,) for value in values], "length bigint")


def test_best_fit_prefers_tightest_bin_over_first_bin():
    bins, offsets = pack_best_fit([5, 7, 3, 5], capacity=10)
    assert (list(bins), list(offsets)) == ([0, 1, 1, 0], [0, 0, 7, 5])


def test_underfilled_bins_merge_hierarchically_across_groups(spark):
    packed_pdf = (
        SequencePacker(capacity=100, group_items=8, fan_in=3)
        .pack(lengths(spark, [1] * 90))
        .toPandas()
    )
    assert len(packed_pdf) == 90 and count_sequences(packed_pdf, 100) == 1


def test_deep_merge_tree_gives_near_optimal_sequence_count(spark):
    rng = random.Random(0)
    piece_lengths = [min(512, int(rng.lognormvariate(4, 1)) + 1) for _ in range(3000)]
    packed_pdf = (
        SequencePacker(capacity=512, group_items=100, fan_in=4)
        .pack(lengths(spark, piece_lengths))
        .toPandas()
    )
    assert sorted(packed_pdf.length) == sorted(piece_lengths)
    assert count_sequences(packed_pdf, 512) <= 1.02 * sum(piece_lengths) / 512


def test_handles_edge_case_lengths_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        lengths(spark, [6] * 20 + [None, 0, 10]),
        "item",
        "_item",
        "bin",
        "group",
        "offset",
    )
    packed_pdf = (
        SequencePacker(capacity=10, group_items=4, fan_in=4).pack(df).toPandas()
    )
    assert list(packed_pdf.columns) == [
        "length",
        "item",
        "_item",
        "bin",
        "group",
        "sequence_id",
        "offset",
    ]
    assert len(packed_pdf) == 23 and count_sequences(packed_pdf, 10) == 21


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="1 lengths are not between 0 and 10"):
        SequencePacker(capacity=10).pack(lengths(spark, [3, 11]))


def test_sequences_preserve_all_tokens_of_edge_case_and_duplicate_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "again", "again"]
    doc_ids = [*range(len(texts) - 2), None, None]
    packed_df = SequencePacker(capacity=64).pack(
        tokenize_and_split(
            with_conflicting_columns(create_documents_df(spark, texts, doc_ids), "ids"),
            Encoder(),
            64,
        )
    )
    expected = [
        (doc_id, start // 64, start, pack_ids(tokens[start : start + 64]))
        for doc_id, tokens in zip(doc_ids, map(ids_of, texts), strict=True)
        for start in range(0, len(tokens), 64)
    ]
    assert Counter(
        collect_tuples(packed_df.select("doc_id", "piece", "start", "ids"))
    ) == Counter(expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)] == p.ids
        for p in packed_df.collect()
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        SequencePacker()
        .pack(tokenize_and_split(create_documents_df(spark, []), Encoder()))
        .count()
        == 0
    )


def test_packing_is_lossless_and_near_optimal_on_shared_dataset(
    spark, small_dir, small_documents
):
    packed_pdf = queries.packed_pieces(spark, small_dir).toPandas()
    expected = [
        (row["doc_id"], start, compute_crc(token_ids[start : start + 4096]))
        for row in small_documents
        for token_ids in [ids_of(row["text"])]
        for start in range(0, len(token_ids), 4096)
    ]
    assert (
        sorted(
            zip(packed_pdf.doc_id, packed_pdf.start, packed_pdf.ids_crc32, strict=True)
        )
        == expected
    )
    assert (
        count_sequences(packed_pdf, 4096)
        <= math.ceil(packed_pdf.length.sum() / 4096) + 1
    )
