"""Merge highly correlated features into composite features."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payrank.operators.correlation import find_collinear_pairs
from payrank.operators.scaling import Scale, Scaler
from payrank.session import run_concurrently, create_small_df

# Features are only merged within a family, so that merged features remain interpretable.
FEATURE_FAMILIES = {
    "contact": (
        "contacto_mes_actual",
        "contacto_mes_anterior",
        "contacto_ultimos_6meses",
        "duracion_llamadas_ultimos_6meses",
        "contacto_total",
        "contacto_total_lag1",
    ),
    "money": (
        "saldo_capital",
        "saldo_capital_lag1",
        "saldo_capital_lag2",
        "saldo_capital_lag3",
        "saldo_avg_3m",
        "cambio_saldo",
        "saldo_x_mora",
        "ratio_mora_saldo",
    ),
}


@dataclass(frozen=True)
class FeatureMerger:
    """Merges correlated features. `groups` maps each merged feature to its members' scales and signs."""

    groups: dict[str, list[tuple[Scale, int]]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        families: Mapping[str, Sequence[str]] = FEATURE_FAMILIES,
        threshold: float = 0.8,
    ) -> "FeatureMerger":
        """Group features connected by absolute correlations of at least `threshold`."""
        columns = [name for members in families.values() for name in members]
        collinear_pairs, scaler = run_concurrently(
            train_df.sparkSession,
            lambda: find_collinear_pairs(train_df, columns, threshold).collect(),
            lambda: Scaler.fit(train_df, columns),
        )
        scales = {scale.column: scale for scale in scaler.scales}
        groups = {}
        for family, members in families.items():
            for index, signs in enumerate(
                _find_connected_components(members, sorted(collinear_pairs)), start=1
            ):
                groups[f"{family}_{index}"] = [
                    (scales[name], sign) for name, sign in sorted(signs.items())
                ]
        return cls(groups)

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Replace each group's members with the mean of their standardised, sign-aligned values."""
        merged_exprs = {
            name: expr(
                f"({' + '.join(f'{sign} * {scale.sql()}' for scale, sign in members)}) / {len(members)}"
            )
            for name, members in self.groups.items()
        }
        source_cols = [
            scale.column for members in self.groups.values() for scale, _ in members
        ]
        return features_df.withColumns(merged_exprs).drop(*source_cols)

    def merged_values(self, merged_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot the merged features from `apply` to long format, so the schema does not depend on the data."""
        structs_sql = ", ".join(
            f"struct('{name}', '{','.join(scale.column for scale, _ in members)}', {name} AS value)"
            for name, members in self.groups.items()
        )
        struct_type = "struct<feature: string, members: string, value: double>"
        return merged_df.selectExpr(
            *keep, f"inline(CAST(array({structs_sql}) AS array<{struct_type}>))"
        )

    def recipe(self, spark: SparkSession) -> DataFrame:
        """Return each merged feature's source columns, signs and scaling parameters."""
        rows = [
            (name, scale.column, sign, scale.center, scale.spread)
            for name, members in self.groups.items()
            for scale, sign in members
        ]
        return create_small_df(
            spark,
            rows,
            "feature string, member string, sign int, center double, spread double",
        )


def _find_connected_components(
    nodes: Sequence[str], edges: Iterable[tuple[str, str, float]]
) -> list[dict[str, int]]:
    """Find connected components of two or more nodes, with each node's sign relative to the component's first."""
    adjacency = {node: [] for node in nodes}
    for a, b, correlation in edges:
        if a in adjacency and b in adjacency:
            sign = 1 if correlation > 0 else -1
            adjacency[a].append((b, sign))
            adjacency[b].append((a, sign))

    components = []
    for root in nodes:
        if not adjacency[root] or any(root in component for component in components):
            continue
        signs, stack = {root: 1}, [root]
        while stack:
            node = stack.pop()
            for neighbour, sign in adjacency[node]:
                if neighbour not in signs:
                    signs[neighbour] = signs[node] * sign
                    stack.append(neighbour)
        components.append(signs)
    return components
