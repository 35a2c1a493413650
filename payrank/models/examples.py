"""Helpers that prepare training data for the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payrank.functions.outcomes import is_labelled
from payrank.functions.sql import double_literal, to_double_array
from payrank.operators.oversampling import ClassCounts
from payrank.schema import LABEL

# MLlib input columns, prefixed with an underscore to avoid collisions with feature names.
VECTOR = "_features"
TARGET = "_label"
WEIGHT = "_weight"


def require_both_classes(counts: ClassCounts, dataset_name: str) -> ClassCounts:
    """Return `counts`, or raise ValueError if either class has no rows."""
    if 0 in counts:
        raise ValueError(
            f"{dataset_name} needs both classes, but has {counts.payers} payers and {counts.non_payers} non-payers"
        )
    return counts


def with_class_weights(
    train_df: DataFrame, weights: tuple[float, float], label_col: str = LABEL
) -> DataFrame:
    """Filter to labelled rows and add the TARGET and WEIGHT columns, given the weights of classes 0 and 1."""
    negative_weight, positive_weight = map(double_literal, weights)
    new_columns = {
        TARGET: expr(f"double({label_col})"),
        WEIGHT: expr(f"if({label_col} = 0, {negative_weight}, {positive_weight})"),
    }
    return train_df.where(is_labelled(label_col)).withColumns(new_columns)


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble `columns` into the MLlib vector column VECTOR."""
    return df.withColumn(VECTOR, array_to_vector(to_double_array(columns)))
