"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

The totals are additive, so a batch of deltas can be applied without rescanning the corpus: an insert
adds a document's count, a delete subtracts it, and an update subtracts the old count and adds the new one.
A *count* is a row with source, lang, tokenizer and n_tokens. Null keys form their own group, a null
n_tokens is treated as 0, every row counts as one document (including duplicates), and other columns are ignored.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from payrank.llm.tokenization import Encoder
from payrank.session import materialize, create_small_df
from payrank.sources.outputs import Output

ROLLUP_KEYS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each document's doc_id, rollup keys and full-text token count (0 for null or empty text)."""
    tokenizer_col = lit(encoder.name).alias("tokenizer")
    return docs.select(
        "doc_id",
        "source",
        "lang",
        tokenizer_col,
        encoder.count("text").alias("n_tokens"),
    )


def build_insert_delta(counts: DataFrame) -> DataFrame:
    """Build the delta that adds these documents to the totals."""
    return _to_signed_delta(counts, 1)


def build_delete_delta(counts: DataFrame) -> DataFrame:
    """Build the delta that removes documents previously inserted with these counts."""
    return _to_signed_delta(counts, -1)


def build_update_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build the delta that replaces counts. A document's source, language or tokenizer version may also change."""
    return build_delete_delta(old_counts).union(build_insert_delta(new_counts))


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored in `output`. Assumes a single writer at a time."""

    output: Output

    def totals(self) -> DataFrame:
        """Return n_documents and n_tokens for each non-empty group, or no rows before the first commit."""
        return (
            self.output.read()
            if self.output.latest()
            else create_small_df(self.output.spark, [], _TOTALS_SCHEMA)
        )

    def commit(self, batch_id: int, *deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return False without writing if `batch_id` was already applied.

        The totals and applied batch ids are published atomically, so a job that fails at any point can
        safely retry the batch. Ids may arrive out of order. The entire batch is rejected if it would make
        a total negative or leave a group with tokens but no documents.
        """
        latest = self.output.latest()
        applied_ranges = latest.facts["batches"] if latest else []
        if any(first <= batch_id <= last for first, last in applied_ranges):
            return False

        sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
        totals = materialize(
            reduce(DataFrame.union, deltas, self.totals())
            .groupBy(*ROLLUP_KEYS)
            .agg(*sums)
        )
        invalid_row = totals.where(
            "n_documents < 0 OR n_tokens < 0 OR (n_documents = 0 AND n_tokens > 0)"
        ).first()
        if invalid_row:
            raise ValueError(
                f"batch {batch_id} does not match what was added before: it would leave {invalid_row}"
            )
        self.output.write(
            totals.where("n_documents > 0"),
            batches=_add_batch_id(applied_ranges, batch_id),
        )
        return True


def _to_signed_delta(counts: DataFrame, sign: int) -> DataFrame:
    key_exprs = (f"string({key}) AS {key}" for key in ROLLUP_KEYS)
    return counts.selectExpr(
        *key_exprs,
        f"{sign}L AS n_documents",
        f"{sign} * bigint(coalesce(n_tokens, 0)) AS n_tokens",
    )


def _add_batch_id(id_ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """Add an id to the inclusive [first, last] ranges, merging adjacent ranges to keep the list compact."""
    merged: list[list[int]] = []
    for first, last in sorted([*id_ranges, [batch_id, batch_id]]):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
