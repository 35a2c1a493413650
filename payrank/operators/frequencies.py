"""Profile a table in a single pass by computing value counts for every column and deriving reports from them.

The results match the reports in `profiling`, each of which scans the source table separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from payrank.functions.outcomes import outcome_count_aggs
from payrank.functions.sql import double_literal, quoted, sql_string_literal
from payrank.operators import profiling
from payrank.operators.profiling import QUARTILES, Quartiles
from payrank.operators.quantiles import compute_percentiles
from payrank.operators.reshaping import aggregate_per_column, rank_summary_rows
from payrank.schema import LABEL, classify_type
from payrank.session import create_small_df
from payrank.sources.outputs import Output

_EMPTY_STATS = Row(n_rows=0, n_distinct=0, null_count=0, mean=None)


@dataclass(frozen=True)
class Frequencies:
    """Row and outcome counts by column and value, with summary statistics per column.

    Integer types are stored in `whole`, other numeric types in `fraction`, and all other types as strings
    in `category`. Null counts as a distinct value.
    """

    schema: StructType
    counts: DataFrame
    totals: dict[str, Row]

    @classmethod
    def count(cls, df: DataFrame, output: Output) -> "Frequencies":
        """Compute value counts for `df`, which must include the label column, and write them to `output`."""
        stack_args = ", ".join(
            f"{sql_string_literal(field.name)}, {_typed_value_sql(field)}"
            for field in df.schema
        )
        stacked_df = df.selectExpr(
            LABEL,
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, whole, fraction, category)",
        )
        counts_df = output.write(
            stacked_df.groupBy(*stacked_df.columns[1:]).agg(*outcome_count_aggs())
        )
        totals_df = counts_df.groupBy("column_name").agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_distinct"),
            expr(
                "sum(if(coalesce(whole, fraction) IS NULL AND category IS NULL, n_rows, 0)) AS null_count"
            ),
            expr("sum(n_rows * coalesce(whole, fraction)) AS total"),
        )
        rows = totals_df.withColumn(
            "mean", expr("try_divide(total, n_rows - null_count)")
        ).collect()
        totals_by_column = {row.column_name: row for row in rows}
        return cls(
            df.schema,
            counts_df,
            {name: totals_by_column.get(name, _EMPTY_STATS) for name in df.columns},
        )

    @property
    def non_numeric(self) -> list[str]:
        """The non-numeric columns, whose values are counted as strings."""
        return [
            field.name
            for field in self.schema
            if classify_type(field.dataType) != "numeric"
        ]

    def outcomes(self, columns: Sequence[str]) -> DataFrame:
        """Return n_rows, labelled and payers for each value of the given non-numeric columns, including null."""
        return self.counts.where(col("column_name").isin(*columns)).drop(
            "whole", "fraction"
        )

    def value_counts(self) -> DataFrame:
        """Return the row count for each non-null value of the non-numeric columns."""
        return self.counts.where("category IS NOT NULL").select(
            "column_name", "category", "n_rows"
        )

    def shape(self, columns: Sequence[str]) -> DataFrame:
        """Return the position, data type and kind of each of `columns`, with the row and column counts."""
        rows = [
            (
                name,
                position,
                dtype.simpleString(),
                classify_type(dtype),
                self.totals[name].n_rows,
                len(columns),
            )
            for position, (name, dtype) in enumerate(
                ((name, self.schema[name].dataType) for name in columns), start=1
            )
        ]
        return self._table(
            rows,
            "position int, data_type string, kind string, n_rows bigint, n_columns int",
        )

    def nulls(self) -> DataFrame:
        """Return the null count per column, ranked in descending order."""
        rows = [
            (name, classify_type(self.schema[name].dataType), t.n_rows, t.null_count)
            for name, t in self.totals.items()
        ]
        summary_df = self._table(rows, "kind string, n_rows bigint, null_count bigint")
        return rank_summary_rows(
            summary_df, [desc("null_count"), "column_name"], "null_rank"
        )

    def duplicates(self) -> DataFrame:
        """Return distinct and duplicate counts per column, ranked by descending duplicate count."""
        rows = [
            (name, t.n_distinct, t.n_rows - t.n_distinct)
            for name, t in self.totals.items()
        ]
        summary_df = self._table(rows, "n_distinct bigint, duplicates bigint")
        return rank_summary_rows(
            summary_df, [desc("duplicates"), "column_name"], "duplicate_rank"
        )

    def quartiles(self, columns: Sequence[str]) -> Quartiles:
        """Compute the exact q1, median and q3 of each numeric column."""
        return compute_percentiles(
            self._numbers(columns), columns, list(QUARTILES.values()), weight="_rows"
        )

    def outliers(self, quartiles: Quartiles) -> DataFrame:
        """Report outliers based on the precomputed `quartiles`."""
        return profiling.outliers(
            self._numbers(list(quartiles)), quartiles, weight="_rows"
        )

    def describe_numbers(self, quartiles: Quartiles) -> DataFrame:
        """Return count, mean, sample standard deviation, min, quartiles and max for each column in `quartiles`."""

        def build_stat_exprs(name: str) -> dict[str, str]:
            totals = self.totals[name]
            column_sql = quoted(name)
            n_values = totals.n_rows - totals.null_count
            mean_sql = double_literal(totals.mean)
            return {
                "n_values": f"{n_values}L",
                "mean": mean_sql,
                "stddev": f"sqrt(try_divide(sum(_rows * pow({column_sql} - {mean_sql}, 2)), {n_values - 1}))",
                "min_value": f"min({column_sql})",
                **dict(
                    zip(QUARTILES, map(double_literal, quartiles[name]), strict=True)
                ),
                "max_value": f"max({column_sql})",
            }

        return aggregate_per_column(
            self._numbers(list(quartiles)), list(quartiles), build_stat_exprs
        )

    def _numbers(self, columns: Sequence[str]) -> DataFrame:
        """Return each distinct numeric value under its original column name, with its frequency in `_rows`."""
        value_exprs = (
            f"if(column_name = {sql_string_literal(c)}, coalesce(whole, fraction), NULL) AS {quoted(c)}"
            for c in columns
        )
        return self.counts.where(col("column_name").isin(*columns)).selectExpr(
            "n_rows AS _rows", *value_exprs
        )

    def _table(self, rows: list[tuple], stats_schema: str) -> DataFrame:
        return create_small_df(
            self.counts.sparkSession, rows, f"column_name string, {stats_schema}"
        )


def _typed_value_sql(field: StructField) -> str:
    """Build the `whole`, `fraction` and `category` SQL expressions for a column.

    Integers are cast to bigint so that long ids keep their precision. Non-finite numbers become null.
    """
    column_sql = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        return f"bigint({column_sql}), double(NULL), string(NULL)"
    if isinstance(field.dataType, NumericType):
        return f"bigint(NULL), if(abs(double({column_sql})) < double('Infinity'), double({column_sql}), NULL), string(NULL)"
    return f"bigint(NULL), double(NULL), string({column_sql})"
