"""Training run configuration. The defaults are the values used in production."""

from dataclasses import dataclass
from datetime import date

AS_OF = date(2026, 1, 1)
TOP_PERCENT = 10


@dataclass(frozen=True)
class SplitCutoffs:
    """Inclusive end months of the training and validation splits, as YYYYMM. Later months form the test split."""

    train_end: int = 202509
    validation_end: int = 202510

    def __post_init__(self) -> None:
        for month in (self.train_end, self.validation_end):
            if not (100001 <= month <= 999912 and 1 <= month % 100 <= 12):
                raise ValueError(
                    f"a cut-off must be a month written YYYYMM, got {month}"
                )
        if self.validation_end < self.train_end:
            raise ValueError("validation cannot end before train does")


@dataclass(frozen=True)
class OversamplingSettings:
    """SMOTE settings: the target payer to non-payer `ratio` and the number of nearest `neighbours`."""

    ratio: float = 0.3
    neighbours: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.ratio <= 1:
            raise ValueError(
                f"the oversampling ratio must lie between 0 and 1, got {self.ratio}"
            )


@dataclass(frozen=True)
class ColumnRoles:
    """Settings for which panel columns are encoded or ignored by a model.

    Categorical columns are `one_hot` or `target_encoded`; use the latter for high-cardinality columns. Any
    non-standard numeric or text column not listed here becomes a numeric feature.
    """

    one_hot: tuple[str, ...] = ("genero", "rango_edad_probable")
    target_encoded: tuple[str, ...] = ("departamento", "banco", "tipo_documento")
    ignored: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        columns = (*self.one_hot, *self.target_encoded, *self.ignored)
        if len(set(columns)) < len(columns):
            raise ValueError(f"a column can have only one role, got {self}")


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for the logistic regression baseline. `c` is the inverse L2 regularisation strength.

    The `solvers` are tried in order until one converges: 'newton' within `newton_steps`, and 'lbfgs'
    within `max_iterations`. Convergence failures are logged, and the model records whether any solver converged.
    """

    c: float = 1.0
    max_iterations: int = 1000
    solvers: tuple[str, ...] = ("newton", "lbfgs")
    newton_steps: int = 30

    def __post_init__(self) -> None:
        if not self.solvers or not set(self.solvers) <= {"newton", "lbfgs"}:
            raise ValueError(
                f"the solvers are 'newton' and 'lbfgs', got {self.solvers}"
            )


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the final model. Boosting stops early after `patience` trees with no validation AUC gain."""

    max_trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    patience: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.max_trees, self.patience) < 1:
            raise ValueError(
                "boosting needs at least one tree and a patience of at least one"
            )


@dataclass(frozen=True)
class Settings:
    """Complete run configuration. Together with the input data, it determines the result.

    If `date_formats` is set (e.g. 'DD/MM/YYYY'), debt dates are parsed with those formats instead of year-first ones.
    """

    as_of: date = AS_OF
    cutoffs: SplitCutoffs = SplitCutoffs()
    oversampling: OversamplingSettings = OversamplingSettings()
    logistic: LogisticSettings = LogisticSettings()
    boosting: BoostingSettings = BoostingSettings()
    top_percent: int = TOP_PERCENT
    roles: ColumnRoles = ColumnRoles()
    date_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.top_percent <= 100:
            raise ValueError(
                f"the top share must lie between 0 and 100 percent, got {self.top_percent}"
            )
