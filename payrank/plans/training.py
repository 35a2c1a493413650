"""End-to-end training pipeline, from a raw panel or raw workbooks to a ranked worklist."""

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from payrank.functions.outcomes import is_labelled
from payrank.functions.sql import quoted
from payrank.models.boosting import BoostedModel
from payrank.models.bundle import ModelBundle
from payrank.models.linear import INTERCEPT, LinearModel
from payrank.operators.cleaning import clean_categories, with_month
from payrank.operators.curves import auc_by_model, roc_auc
from payrank.operators.debt_dates import parse_debt_dates
from payrank.operators.drift import psi_by_month
from payrank.operators.encoding import Encoders
from payrank.operators.features import build_features, get_extra_columns
from payrank.operators.oversampling import (
    ORIGIN_COLUMNS,
    ClassCounts,
    generate_synthetic_payers,
    union_synthetic_rows,
)
from payrank.operators.ranking import (
    LIFT_PERCENTS,
    POSITION,
    SEGMENT_METRIC_TYPES,
    describe_top,
    compute_lift_table,
    rank_worklist,
)
from payrank.operators.scaling import Scaler
from payrank.operators.splitting import (
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    filter_split,
    with_split,
)
from payrank.operators.thresholds import tune_threshold
from payrank.plans.evaluation import evaluate
from payrank.plans.exploration import explore
from payrank.plans.ingestion import ingest_workbooks
from payrank.schema import (
    CUSTOMER,
    LABEL,
    MONTH,
    PANEL_TYPES,
    PROBABILITY,
    ROW_ID,
    SPLIT,
    to_ddl,
    require_columns,
)
from payrank.session import run_concurrently, create_small_df
from payrank.settings import Settings
from payrank.sources import tables, workbooks, worklist_csv
from payrank.sources.outputs import Output

BASELINE_PROBABILITY = "probabilidad_base"
_ROW_COLUMNS = (ROW_ID, CUSTOMER, MONTH, LABEL)
_DERIVED_NAMES = (
    SPLIT,
    PROBABILITY,
    BASELINE_PROBABILITY,
    INTERCEPT,
    *ORIGIN_COLUMNS,
    *SEGMENT_METRIC_TYPES,
)


class TrainingRun:
    """A lazy, resumable training pipeline. Accessing a stage computes and publishes it and its dependencies.

    If the previous run in `out` had the same `input_token` and settings, this run resumes it and
    reuses its completed stages, so only the interrupted stage is recomputed. Without a token,
    nothing is reused.
    """

    def __init__(
        self,
        panel: DataFrame,
        out: Output,
        settings: Settings = Settings(),
        input_token: str | None = None,
    ):
        require_columns(panel, PANEL_TYPES, "the panel")
        self.panel = panel
        self.out = out
        self.settings = settings
        self.extra = get_extra_columns(panel, settings.roles, _DERIVED_NAMES)
        run_metadata = {"input": input_token, "settings": repr(settings)}
        if input_token is None or not (out / "run").was_published_with(**run_metadata):
            (out / "run").record(stamp=uuid.uuid4().hex, **run_metadata)
        self.stamp = (out / "run").current().facts["stamp"]

    def _is_done(self, stage: str) -> bool:
        return (self.out / stage).was_published_with(stamp=self.stamp)

    def _table(
        self,
        stage: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        if self._is_done(stage):
            return (self.out / stage).read()
        return (self.out / stage).write(build(), partition_by, stamp=self.stamp)

    def _model(
        self, stage: str, fit: Callable[[], LinearModel | BoostedModel]
    ) -> LinearModel | BoostedModel:
        if self._is_done(stage):
            return ModelBundle.load(self.out / stage).model
        return (
            ModelBundle(self.encoders, fit())
            .publish(self.out / stage, stamp=self.stamp)
            .model
        )

    @cached_property
    def _dated_panel(self) -> DataFrame:
        return parse_debt_dates(self.panel, self.settings.date_formats)

    def _train_part(self, panel: DataFrame) -> DataFrame:
        return with_month(panel).where(in_split(TRAIN, self.settings.cutoffs))

    def _build_features(self) -> DataFrame:
        return with_split(
            build_features(self._dated_panel, self.settings.as_of, self.extra),
            self.settings.cutoffs,
        )

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, partitioned by split. History features are computed over all months before splitting."""
        return self._table("features", self._build_features, [SPLIT])

    @cached_property
    def encoders(self) -> Encoders:
        """The encoders fitted on the training set, with the ordered feature names."""
        output = self.out / "encoders"
        if self._is_done("encoders"):
            return Encoders.load(output.spark, output.current().path)
        train_df = clean_categories(self._train_part(self.panel))
        encoders = Encoders.fit(train_df, roles=self.settings.roles, extra=self.extra)
        with output.publishing(stamp=self.stamp) as version:
            encoders.save(output.spark, version.path)
        return encoders

    def _features_beside_encoders(self) -> DataFrame:
        """Return `features` for a training job, concurrently fitting the encoders, which do not depend on it."""
        features_df, _ = run_concurrently(
            self.out.spark, lambda: self.features, lambda: self.encoders
        )
        return features_df

    def unstored_train(self) -> DataFrame:
        """Return the encoded training rows without writing them, for jobs that read them only once.

        No feature depends on later months, so those are filtered out before computing history features.
        """
        features_df, encoders = run_concurrently(
            self.out.spark,
            lambda: build_features(
                self._train_part(self._dated_panel), self.settings.as_of, self.extra
            ),
            lambda: self.encoders,
        )
        return encoders.apply(features_df)

    @cached_property
    def matrix(self) -> DataFrame:
        """The numeric feature matrix, partitioned by split. Reads the feature table only if already published."""

        def encode_features() -> DataFrame:
            features_df, encoders = run_concurrently(
                self.out.spark,
                lambda: (
                    self.features
                    if self._is_done("features")
                    else self._build_features()
                ),
                lambda: self.encoders,
            )
            return encoders.apply(features_df).selectExpr(
                *_ROW_COLUMNS, *map(quoted, encoders.columns), SPLIT
            )

        return self._table("matrix", encode_features, [SPLIT])

    @cached_property
    def train_counts(self) -> ClassCounts:
        """Training row counts per class before oversampling."""
        return ClassCounts.of(filter_split(self.matrix, TRAIN))

    @property
    def balanced_counts(self) -> ClassCounts:
        """Training row counts per class after oversampling."""
        return self.train_counts.oversampled(self.settings.oversampling.ratio)

    @cached_property
    def scaler(self) -> DataFrame:
        """Scaling parameters for each feature, fitted on the labelled training rows before oversampling."""

        def fit() -> DataFrame:
            train_df = (
                filter_split(self.matrix, TRAIN)
                if self._is_done("matrix")
                else self.unstored_train()
            )
            scaler = Scaler.fit(train_df.where(is_labelled()), self.encoders.columns)
            return scaler.table(self.out.spark, self.encoders.features)

        return self._table("scaler", fit)

    @cached_property
    def drift(self) -> DataFrame:
        """Population stability index (PSI) of each feature in each later month, relative to the training period."""
        return self._table(
            "drift",
            lambda: psi_by_month(
                self.matrix, self.encoders.columns, self.encoders.features
            ),
        )

    @cached_property
    def synthetic(self) -> DataFrame:
        """The synthetic payer rows generated by oversampling, with all feature columns."""

        def oversample() -> DataFrame:
            train_df = filter_split(self.matrix, TRAIN)
            settings = self.settings.oversampling
            return generate_synthetic_payers(
                train_df, self.encoders.columns, settings, self.train_counts
            )

        return self._table("synthetic", oversample)

    @cached_property
    def balanced(self) -> DataFrame:
        """The union of the labelled training rows and the synthetic payers, used to train both models."""
        return union_synthetic_rows(filter_split(self.matrix, TRAIN), self.synthetic)

    @cached_property
    def balanced_matrix(self) -> DataFrame:
        """The `balanced` training set, published for downstream tools."""
        return self._table("balanced_matrix", lambda: self.balanced)

    @cached_property
    def logistic(self) -> LinearModel:
        """The baseline model, saved with its encoders and scaling parameters."""

        def fit() -> LinearModel:
            train_df = self.balanced
            columns = self.encoders.columns
            return LinearModel.fit(
                train_df, columns, self.settings.logistic, counts=self.balanced_counts
            )

        return self._model("logistic", fit)

    @cached_property
    def boosted(self) -> BoostedModel:
        """The final model, saved with its encoders and the validation trace used to select the number of trees."""

        def fit() -> BoostedModel:
            validation_df = filter_split(self.matrix, VALIDATION)
            columns = self.encoders.columns
            return BoostedModel.fit(
                self.balanced,
                validation_df,
                columns,
                self.settings.boosting,
                self.balanced_counts,
            )

        return self._model("boosted", fit)

    @cached_property
    def boosting_trace(self) -> DataFrame:
        """Validation AUC per boosting iteration, with the best iteration flagged."""
        return self._table(
            "boosting_trace", lambda: self.boosted.trace_table(self.out.spark)
        )

    @cached_property
    def importance(self) -> DataFrame:
        """All features, ranked by their importance in the final model."""
        return self._table(
            "importance",
            lambda: self.boosted.importance(self.out.spark, self.encoders.features),
        )

    @cached_property
    def scores(self) -> DataFrame:
        """Both models' predicted probabilities for every validation and test row."""

        def score_holdout() -> DataFrame:
            # Materialise the shared inputs first, then fit both models concurrently to use idle cores.
            holdout_df = self.matrix.where(col(SPLIT) != TRAIN)
            _ = self.balanced
            logistic, boosted = run_concurrently(
                self.out.spark, lambda: self.logistic, lambda: self.boosted
            )
            scored_df = logistic.score(boosted.score(holdout_df), BASELINE_PROBABILITY)
            return scored_df.select(
                *_ROW_COLUMNS, BASELINE_PROBABILITY, PROBABILITY, SPLIT
            )

        return self._table("scores", score_holdout, [SPLIT])

    @cached_property
    def test_scores(self) -> DataFrame:
        """The final model's probability for every test row. Unlike `scores`, this does not require the baseline."""
        if self._is_done("scores"):
            return filter_split(self.scores, TEST).select(*_ROW_COLUMNS, PROBABILITY)
        return self._table(
            "test_scores",
            lambda: self.boosted.score(filter_split(self.matrix, TEST)).select(
                *_ROW_COLUMNS, PROBABILITY
            ),
        )

    @cached_property
    def top_segment(self) -> DataFrame:
        """The top-scoring test rows with all their features, plus the segment's size and payment rate."""
        test_df = filter_split(self._features_beside_encoders(), TEST).drop(SPLIT)
        return self._table(
            "top_segment",
            lambda: describe_top(self.test_scores, test_df, self.settings.top_percent),
        )

    @cached_property
    def feature_report(self) -> DataFrame:
        """One row per feature with its extra-column flag, training mean and importance, plus the model's test AUC."""

        def build_report() -> DataFrame:
            auc = roc_auc(self.test_scores, PROBABILITY).first().auc
            extra_flags = zip(
                self.encoders.features,
                (name in self.extra for name in self.encoders.sources),
                strict=True,
            )
            return (
                create_small_df(
                    self.out.spark, extra_flags, "feature string, is_extra boolean"
                )
                .join(
                    self.scaler.selectExpr("feature", "center AS train_mean"), "feature"
                )
                .join(self.importance.drop("in_top"), "feature")
                .withColumn("test_auc", lit(auc).cast("double"))
            )

        return self._table("feature_report", build_report)

    @cached_property
    def report(self) -> DataFrame:
        """A single-row metrics summary. Detailed test tables are published alongside it, under `test`."""
        return self._table("report", self._measure)

    @cached_property
    def _ranked(self) -> DataFrame:
        return self._table(
            "ranked", lambda: rank_worklist(self.test_scores, self.settings.top_percent)
        )

    @cached_property
    def worklist(self) -> DataFrame:
        """The test rows ranked by the final model, also exported as the CSV `worklist`."""
        if not self._is_done("worklist"):
            worklist_csv.export(
                self._ranked, self.out / "worklist", [POSITION], stamp=self.stamp
            )
        return self._ranked

    def finish(self) -> dict[str, DataFrame]:
        """Run the remaining stages, exporting the worklist only after all reports are published."""
        # The stages after scoring are chains of small jobs that would leave most cores idle if run sequentially.
        features_df = self._features_beside_encoders()
        _ = self.scores
        _ = self.test_scores
        stages = ("report", "boosting_trace", "importance", "top_segment")
        _, *report_dfs = run_concurrently(
            self.out.spark,
            lambda: self._ranked,
            *(partial(getattr, self, stage) for stage in stages),
        )
        return {
            "features": features_df,
            **dict(zip(stages, report_dfs, strict=True)),
            "worklist": self.worklist,
        }

    def _measure(self) -> DataFrame:
        validation_df = filter_split(self.scores, VALIDATION)
        test_df = filter_split(self.scores, TEST)
        counts = self.train_counts
        top_percent = self.settings.top_percent
        auc_rows, (tuned_threshold, tuned_f1), test_metrics, _ = run_concurrently(
            self.out.spark,
            lambda: auc_by_model(
                validation_df, [BASELINE_PROBABILITY, PROBABILITY]
            ).collect(),
            lambda: tune_threshold(validation_df, PROBABILITY),
            lambda: evaluate(
                test_df, PROBABILITY, self.out / "test", top_percent=top_percent
            ).first(),
            lambda: (self.out / "test" / "lift").write(
                compute_lift_table(
                    test_df, [PROBABILITY], sorted({*LIFT_PERCENTS, top_percent})
                )
            ),
        )
        model_aucs = {row.model_name: row.auc for row in auc_rows}
        summary = {
            "train_rows": sum(counts),
            "validation_rows": auc_rows[0].n_rows,
            "test_rows": test_metrics.n_rows,
            "train_payers": counts.payers,
            "test_payers": test_metrics.tp + test_metrics.fn,
            "balanced_payers": self.balanced_counts.payers,
            "logistic_auc": model_aucs[BASELINE_PROBABILITY],
            "boosted_auc": model_aucs[PROBABILITY],
            "tuned_threshold": tuned_threshold,
            "tuned_f1": tuned_f1,
            "test_auc": test_metrics.auc,
            "top_rows": test_metrics.tp + test_metrics.fp,
            "top_payers": test_metrics.tp,
            **{
                f"test_{name}": test_metrics[name]
                for name in ("precision", "recall", "f1", "accuracy")
            },
        }
        column_types = {
            name: "bigint" if name.endswith(("_rows", "_payers")) else "double"
            for name in summary
        }
        return create_small_df(self.out.spark, [summary.values()], to_ddl(column_types))


def panel_to_worklist(
    spark: SparkSession, panel_path: str, out_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train on a Parquet panel, publish models, reports and the worklist, and return the ranked rows."""
    panel = tables.read_validated(spark, panel_path, "debt_panel", wide=True)
    run = TrainingRun(
        panel, Output(spark, out_dir), settings, tables.fingerprint(spark, panel_path)
    )
    return run.finish()["worklist"]


def assess_columns(
    panel: DataFrame, out: Output, settings: Settings = Settings()
) -> DataFrame:
    """Profile a panel and any extra columns under `profile`, train on it, and return the feature report."""
    run = TrainingRun(panel, out, settings)
    run_concurrently(
        out.spark,
        lambda: run.boosted,
        lambda: explore(panel, out / "profile", settings.as_of),
    )
    return run.feature_report


def workbooks_to_worklist(
    files_df: DataFrame,
    out_dir: str,
    settings: Settings = Settings(),
    input_token: str | None = None,
) -> DataFrame:
    """Run the `panel_to_worklist` pipeline on rows from the accepted workbooks, keyed by file and sheet row."""
    out = Output(files_df.sparkSession, out_dir)
    token = input_token or str(uuid.uuid4())
    if not (out / "landed").was_published_with(stamp=token):
        ingest_workbooks(files_df, out, stamp=token)
    panel = (
        (out / "landed")
        .read()
        .withColumn(ROW_ID, struct(*workbooks.ROW_KEY))
        .drop(*workbooks.ROW_KEY)
    )
    ranked_df = TrainingRun(panel, out, settings, token).finish()["worklist"]
    return ranked_df.selectExpr(f"{ROW_ID}.*", f"* EXCEPT ({ROW_ID})")
