"""Allocation of a monthly budget of contact attempts to customers by payment probability."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from payrank.operators.lookup import fits_broadcast, join_lookup_tables
from payrank.operators.ordering import with_row_number
from payrank.schema import CUSTOMER, MONTH, PROBABILITY
from payrank.session import materialize

# Probabilities are scaled to integer millionths, so that quotients and remainders are exact.
_UNITS = 1_000_000


def apportion_attempts(customers_df: DataFrame, attempts_per_hundred: int) -> DataFrame:
    """Add an integer `attempts` column to a DataFrame with one row per month and customer.

    The monthly budget is `attempts_per_hundred` per 100 customers, allocated by the largest-remainder
    method: each customer gets the integer part of a quota proportional to their probability, and the
    remaining attempts go to the largest remainders. The budget is allocated exactly, and a higher
    probability never gets fewer attempts. If all of a month's probabilities are zero, nothing is allocated.
    """
    if attempts_per_hundred < 0:
        raise ValueError("the number of attempts cannot be negative")
    weight = expr(f"floor(least(greatest({PROBABILITY}, 0), 1) * {_UNITS})")
    weighted_df = materialize(customers_df.withColumn("_weight", weight))
    budgets_df = weighted_df.groupBy(MONTH).agg(
        expr(
            f"if(sum(_weight) > 0, count(*) * {attempts_per_hundred} DIV 100, 0) AS _budget"
        ),
        expr("greatest(sum(_weight), 1) AS _total"),
    )
    can_broadcast = fits_broadcast(budgets_df)
    quotas_df = materialize(
        join_lookup_tables(
            weighted_df, {MONTH: budgets_df}, CUSTOMER, can_broadcast
        ).withColumns(
            {
                "_whole": expr("_budget * _weight DIV _total"),
                "_rest": expr("_budget * _weight % _total"),
            }
        )
    )
    unallocated_df = quotas_df.groupBy(MONTH).agg(
        expr("max(_budget) - sum(_whole) AS _spare")
    )
    ranked_df = with_row_number(
        quotas_df, [MONTH], [-col("_rest"), -col(PROBABILITY), CUSTOMER], "_turn"
    )
    return join_lookup_tables(
        ranked_df, {MONTH: unallocated_df}, CUSTOMER, can_broadcast
    ).selectExpr(*customers_df.columns, "_whole + int(_turn <= _spare) AS attempts")
