"""Helpers for building small test corpora with edge cases. All texts are synthetic."""

import os
import random
import re
import zlib
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from tokenizers import Tokenizer

from payrank.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "It's 12,5% o'clock... isn't it?'s 'S",
    "before<|endoftext|>after <|startoftext|>",
    "é ́e ΟΔΟΣ İstanbul STRAẞE ÀÉÎ, ÿ×÷ß! no\xa0break em\x85next\x1cfile\x00nul",
    "漢字かな交じり文 \U0001f600\U0001f600",
    "x" * 20_000,
]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba de fi go hu ka le mi no pu"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(spark, texts, doc_ids=None, n_partitions: int = 3):
    """Create a documents DataFrame from `texts`. IDs are sequential from 0 unless `doc_ids` is given."""
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in zip(doc_ids or range(len(texts)), texts, strict=True)
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)


def with_conflicting_columns(df, *column_names: str):
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def ids_of(text: str | None) -> list[int]:
    """Return the reference tokenizer's token IDs for `text`, followed by the EOS ID."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def pack_ids(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def compute_crc(token_ids) -> int:
    return zlib.crc32(pack_ids(token_ids))


def run_sql(statement: str, data_dir) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(statement).fetchall()
