"""Business-defined bands for bucketing balance, arrears and debt age."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from payrank.schema import ARREARS, BALANCE, DEBT_AGE


@dataclass(frozen=True)
class Bands:
    """Labelled buckets for a numeric column. Each band is a right-closed interval (lower, upper].

    MLlib's Bucketizer uses left-closed intervals, so it cannot express these.
    """

    name: str
    source: str
    edges: tuple[int, ...]
    labels: tuple[str, ...]
    includes_first_edge: bool = False

    def column(self) -> Column:
        """Return the band label for the source value, or null if it is below the first band."""
        lower_bound_op = "<" if self.includes_first_edge else "<="
        cases = [f"WHEN {self.source} {lower_bound_op} {self.edges[0]} THEN NULL"]
        cases += [
            f"WHEN {self.source} <= {upper} THEN '{label}'"
            for upper, label in zip(self.edges[1:], self.labels[:-1], strict=True)
        ]
        cases.append(
            f"WHEN {self.source} < double('Infinity') THEN '{self.labels[-1]}'"
        )
        return expr(f"CASE {' '.join(cases)} END")


# Lower edges and labels of the bands that collection teams report on.
BALANCE_BANDS = Bands(
    "saldo_capital_rango",
    BALANCE,
    edges=(0, 500_000, 2_000_000, 10_000_000),
    labels=("bajo", "medio", "alto", "muy_alto"),
)
ARREARS_BANDS = Bands(
    "dias_mora_categoria",
    ARREARS,
    edges=(-1, 0, 30, 90),
    labels=("al_dia", "mora_leve", "mora_grave", "critico"),
)
DEBT_AGE_BANDS = Bands(
    "antiguedad_deuda_rango",
    DEBT_AGE,
    edges=(0, 30, 90, 180, 365, 730, 1500),
    labels=("0-30d", "31-90d", "91-180d", "181-365d", "1-2a", "2-4a", "4a+"),
    includes_first_edge=True,
)
ALL_BANDS = (BALANCE_BANDS, ARREARS_BANDS, DEBT_AGE_BANDS)
