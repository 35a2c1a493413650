"""Left joins to lookup tables of unknown size on potentially skewed join keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from payrank.functions.sql import quoted
from payrank.session import materialize, option, get_parallelism

_SALT = "_salt"
_FIELD_BYTES = 16
_BLOOM_BITS = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table against `spark.payrank.broadcastBytes`. Any arrays in it must hold numbers."""
    size_exprs = [f"{_FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size({quoted(name)}), 0)")
    size_bytes = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return size_bytes <= option(df.sparkSession, "broadcastBytes")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep the rows whose `join_key` may be in `keys_df`, without shuffling `df`.

    Uses a Bloom filter stored as a table of 64-bit words and sized by `spark.payrank.broadcastBytes`.
    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    n_words = max(1, option(df.sparkSession, "broadcastBytes") // (2 * _FIELD_BYTES))
    word_index = expr(f"pmod(xxhash64({join_key}), {n_words})")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(xxhash64({join_key}, {seed}) & 63))"
        for seed in range(_BLOOM_BITS)
    )
    bloom_df = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bitmask_sql}) AS _bits")
        )
    )
    return df.join(
        broadcast(bloom_df),
        (word_index == col("_word")) & expr(f"(_bits | {bitmask_sql}) = _bits"),
        "left_semi",
    )


def join_lookup_tables(
    df: DataFrame, lookups: Mapping[str, DataFrame], spread_by: str, small: bool
) -> DataFrame:
    """Left-join each table in `lookups`, which maps a join key column to a table with one row per key.

    Set `small` to broadcast tables that passed `fits_broadcast`. Otherwise `df` is salted by the
    high-cardinality column `spread_by`, and each lookup row is replicated only for the salts that occur
    with its key. This spreads hot keys across all tasks without needlessly replicating rare ones.
    """
    if small:
        for join_key, lookup_df in lookups.items():
            df = df.join(broadcast(lookup_df), join_key, "left")
        return df

    n_salts = 4 * get_parallelism(df.sparkSession)
    salted_df = joined_df = df.withColumn(
        _SALT, pmod(xxhash64(spread_by), lit(n_salts))
    )
    for join_key, lookup_df in lookups.items():
        salted_lookup_df = (
            salted_df.select(join_key, _SALT).distinct().join(lookup_df, join_key)
        )
        joined_df = joined_df.join(salted_lookup_df, [join_key, _SALT], "left")
    return joined_df.drop(_SALT)
