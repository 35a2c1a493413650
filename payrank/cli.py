"""Command-line interface. Run with `python -m payrank <job> ...` or through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payrank.functions.dates import first_day_of_next_month
from payrank.functions.numbers import is_finite
from payrank.models.bundle import ModelBundle, Scorer
from payrank.models.calibration import Calibration
from payrank.models.linear import LinearModel
from payrank.operators.debt_dates import parse_debt_dates
from payrank.operators.splitting import VALIDATION, in_split
from payrank.plans import (
    cycle,
    evaluation,
    exploration,
    forecasting,
    ingestion,
    preparation,
    scoring,
    training,
)
from payrank.plans.maintenance import PanelStore
from payrank.queries.catalog import get_all_queries
from payrank.schema import MONTH
from payrank.session import start_session
from payrank.settings import (
    AS_OF,
    TOP_PERCENT,
    BoostingSettings,
    SplitCutoffs,
    LogisticSettings,
    OversamplingSettings,
    ColumnRoles,
    Settings,
)
from payrank.sources import tables, workbooks
from payrank.sources.outputs import Output
from payrank.streaming import delivery
from payrank.streaming.customers import CustomerHistoryJob
from payrank.streaming.feed import (
    DailyQualityJob,
    PanelUpsertJob,
    PaymentRatesJob,
    ScoringJob,
)
from payrank.streaming.landing import WorkbookIngestionJob
from payrank.streaming.monitoring import ThresholdSweepJob

_STREAMING_JOBS = {
    "workbooks": (WorkbookIngestionJob, "panel_workbooks"),
    "panel": (PanelUpsertJob, "panel_feed"),
    "rates": (PaymentRatesJob, "panel_feed"),
    "quality": (DailyQualityJob, "panel_feed"),
    "history": (CustomerHistoryJob, "debt_panel"),
    "thresholds": (ThresholdSweepJob, "score_log"),
}

_OPTIONS = {
    "--panel": {
        "required": True,
        "help": "Parquet panel: row_id, the 18 panel columns and any others",
    },
    "--workbooks": {
        "required": True,
        "help": "folder of .xlsx files, or a .parquet table of workbooks",
    },
    "--export": {"required": True, "help": "Parquet table of all-text panel lines"},
    "--feed": {
        "required": True,
        "help": "Parquet table of messages that add or replace customer-months",
    },
    "--scores": {"required": True, "help": "Parquet score log"},
    "--score": {"default": "score_main", "help": "the score column"},
    "--model": {
        "required": True,
        "help": "a model folder of a training run, or a table of model terms",
    },
    "--model-name": {"help": "which model to take if --model is a table of terms"},
    "--month": {
        "required": True,
        "type": int,
        "metavar": "YYYYMM",
        "help": "the campaign month",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": AS_OF,
        "help": "the day that debt ages are measured on",
    },
    "--train-end": {
        "type": int,
        "default": SplitCutoffs.train_end,
        "metavar": "YYYYMM",
        "help": "last train month",
    },
    "--validation-end": {
        "type": int,
        "default": SplitCutoffs.validation_end,
        "metavar": "YYYYMM",
        "help": "last validation month; later months are test",
    },
    "--ratio": {
        "type": float,
        "default": OversamplingSettings.ratio,
        "help": "payers per non-payer after oversampling",
    },
    "--max-trees": {
        "type": int,
        "default": BoostingSettings.max_trees,
        "help": "most trees in the boosted model",
    },
    "--top-percent": {
        "type": int,
        "default": TOP_PERCENT,
        "help": "share of rows flagged as likely payers",
    },
    "--date-formats": {
        "nargs": "+",
        "default": (),
        "metavar": "FORMAT",
        "help": "how lenders write debt dates, such as DD/MM/YYYY, if not year first; each lender's is inferred",
    },
    "--one-hot": {
        "nargs": "*",
        "default": ColumnRoles.one_hot,
        "help": "categories that become 0/1 columns",
    },
    "--target-encode": {
        "nargs": "*",
        "default": ColumnRoles.target_encoded,
        "help": "categories that become payment rates",
    },
    "--ignore": {
        "nargs": "*",
        "default": (),
        "help": "further columns of the panel that must not become features",
    },
    "--solvers": {
        "nargs": "+",
        "default": LogisticSettings.solvers,
        "help": "newton or lbfgs, tried until one converges",
    },
    "--threshold": {
        "type": float,
        "help": "flag rows from this score instead of the top share",
    },
    "--attempts": {
        "type": int,
        "default": 50,
        "help": "contact attempts per hundred customers and month",
    },
    "--source": {"required": True, "help": "folder in which Parquet files arrive"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
    "--data": {
        "required": True,
        "help": "folder that holds the input tables as <table>.parquet",
    },
    "kind": {"choices": list(_STREAMING_JOBS)},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_DATE_OPTIONS = ("--as-of", "--date-formats")
_MODEL_OPTIONS = (
    "--one-hot",
    "--target-encode",
    "--ignore",
    "--ratio",
    "--solvers",
    "--max-trees",
)
_TRAINING_OPTIONS = (
    *_DATE_OPTIONS,
    "--train-end",
    "--validation-end",
    *_MODEL_OPTIONS,
    "--top-percent",
)


def _job(*options: str) -> Callable:
    """Register a `Jobs` method as a subcommand with the given options."""

    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Jobs:
    """CLI subcommands. Each returns a DataFrame to display on completion."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.out = Output(spark, args.out)

    @_job("--panel", *_TRAINING_OPTIONS)
    def train(self) -> DataFrame:
        """Train models on an ingested panel and write reports and a CSV worklist. Rerun to resume."""
        training.panel_to_worklist(
            self.spark, self.args.panel, self.args.out, self._settings()
        )
        return (self.out / "report").read()

    @_job("--workbooks", *_TRAINING_OPTIONS)
    def train_from_workbooks(self) -> DataFrame:
        """Run the training pipeline on XLSX workbooks."""
        fingerprint = tables.fingerprint(self.spark, self.args.workbooks)
        training.workbooks_to_worklist(
            self._workbooks(), self.args.out, self._settings(), fingerprint
        )
        return (self.out / "report").read()

    @_job("--panel", "--feed", "--month", *_TRAINING_OPTIONS)
    def monthly_cycle(self) -> DataFrame:
        """Train (skipped if the panel is unchanged), upsert a feed batch and publish the new month's ranking."""
        feed = tables.read_validated(self.spark, self.args.feed, "panel_feed")
        fingerprint = tables.fingerprint(self.spark, self.args.panel)
        return cycle.delivery_to_worklist(
            self._panel(),
            feed,
            self.args.month,
            self.out,
            self._settings(),
            fingerprint,
        )

    @_job("--panel", *_TRAINING_OPTIONS)
    def assess_columns(self) -> DataFrame:
        """Profile a panel with extra columns, train on it and report each feature's contribution."""
        return training.assess_columns(self._wide_panel(), self.out, self._settings())

    @_job("--panel", *_TRAINING_OPTIONS)
    def drift(self) -> DataFrame:
        """Measure each feature's monthly drift since the training period."""
        fingerprint = tables.fingerprint(self.spark, self.args.panel)
        return training.TrainingRun(
            self._wide_panel(), self.out, self._settings(), fingerprint
        ).drift

    @_job("--panel", "--as-of")
    def explore(self) -> DataFrame:
        """Profile every column of a raw panel."""
        return exploration.explore(self._wide_panel(), self.out, self.args.as_of)

    @_job("--workbooks")
    def land_workbooks(self) -> DataFrame:
        """Ingest workbooks into a single typed table and quarantine invalid ones."""
        ingestion.ingest_workbooks(self._workbooks(), self.out)
        return (self.out / "quarantine").read()

    @_job("--export")
    def land_text(self) -> DataFrame:
        """Parse an all-string export into typed columns and quarantine rows with unparseable cells."""
        ingestion.ingest_text_export(
            tables.read_validated(self.spark, self.args.export, "panel_text"), self.out
        )
        return (self.out / "bad_cells").read()

    @_job("--panel", *_DATE_OPTIONS)
    def clean(self) -> DataFrame:
        """Write the cleaned panel, sorted in customer history order."""
        return preparation.store_cleaned(
            self._panel(), self.out, self.args.as_of, self.args.date_formats
        )

    @_job("--panel", *_DATE_OPTIONS)
    def features(self) -> DataFrame:
        """Write the feature table, partitioned by month."""
        return preparation.store_features(
            self._dated_panel(), self.out, self.args.as_of
        )

    @_job("--panel", "--train-end", "--validation-end")
    def split(self) -> DataFrame:
        """Split the panel by month and write the train, validation and test sets."""
        return preparation.store_splits(self._panel(), self.out, self._cutoffs())

    @_job("--panel", "--feed")
    def merge(self) -> DataFrame:
        """Upsert a feed batch into the stored panel (seeded from --panel on the first run) and refresh its history."""
        store = PanelStore(self.out)
        store.seed(self._panel())
        return store.deliver(
            tables.read_validated(self.spark, self.args.feed, "panel_feed")
        )

    @_job("--panel", "--model", "--model-name", *_DATE_OPTIONS)
    def score(self) -> DataFrame:
        """Score an entire raw panel with a saved model."""
        return scoring.score_panel(
            self._dated_panel(), self._model(), self.out, self.args.as_of
        )

    @_job(
        "--panel", "--model", "--model-name", "--month", *_DATE_OPTIONS, "--top-percent"
    )
    def score_month(self) -> DataFrame:
        """Score one month with a saved model and publish its ranking."""
        args, panel = self.args, self._dated_panel()
        return scoring.score_month(
            panel, self._model(), args.month, self.out, args.as_of, args.top_percent
        )

    @_job("--panel", "--model", "--model-name", "--month", *_DATE_OPTIONS)
    def explain_month(self) -> DataFrame:
        """List the top positive and negative feature contributions to each score in a month, using a model terms table."""
        if self.args.model_name is None:
            raise ValueError(
                "reasons are read off a model's terms; pass a table of terms and --model-name"
            )
        return scoring.explain_month(
            self._dated_panel(),
            self._model(),
            self.args.month,
            self.out,
            self.args.as_of,
        )

    @_job("--panel", "--as-of", "--train-end", "--validation-end")
    def next_month(self) -> DataFrame:
        """Train a model to predict next-month payment and rank the latest customers."""
        return forecasting.predict_next_month(
            self._panel(), self.out, Settings(self.args.as_of, self._cutoffs())
        )

    @_job("--panel", "--as-of", "--train-end")
    def backtest(self) -> DataFrame:
        """Refit and evaluate the baseline model for each month after --train-end."""
        cutoffs = SplitCutoffs(self.args.train_end, self.args.train_end)
        return forecasting.backtest(
            self._panel(), self.out, Settings(self.args.as_of, cutoffs)
        )

    @_job("--scores", "--score", "--validation-end", "--threshold", "--top-percent")
    def evaluate(self) -> DataFrame:
        """Evaluate logged scores on the test months."""
        args = self.args
        return evaluation.evaluate(
            self._test_scores(), args.score, self.out, args.threshold, args.top_percent
        )

    @_job("--scores", "--score", "--validation-end", "--top-percent")
    def export(self) -> DataFrame:
        """Export the logged scores of the test months as a CSV worklist."""
        return scoring.export_predictions(
            self._test_scores(), self.args.score, self.out, self.args.top_percent
        )

    @_job("--scores", "--score", "--train-end", "--validation-end")
    def calibrate(self) -> DataFrame:
        """Fit a probability calibration on the validation months and apply it to the test months' logged scores."""
        validation_scores = self._scores().where(in_split(VALIDATION, self._cutoffs()))
        calibration = Calibration.fit(validation_scores, self.args.score).publish(
            self.out / "calibration"
        )
        test_scores = self._test_scores().where(is_finite(self.args.score))
        return (self.out / "calibrated").write(
            calibration.apply(test_scores, self.args.score)
        )

    @_job("--scores", "--score", "--top-percent")
    def rank_months(self) -> DataFrame:
        """Rank customers within each month by their logged scores."""
        return scoring.publish_monthly_rankings(
            self._scores(), self.args.score, self.out, self.args.top_percent
        )

    @_job("--scores", "--score", "--panel", "--attempts")
    def allocate(self) -> DataFrame:
        """Allocate each month's contact attempts across customers and campaigns."""
        scoring.plan_effort(
            self._scores(), self.args.score, self._panel(), self.out, self.args.attempts
        )
        return (self.out / "campaign_effort").read()

    @_job("kind", "--source", "--every")
    def stream(self) -> DataFrame:
        """Start or resume a streaming job."""
        job_cls, table_name = _STREAMING_JOBS[self.args.kind]
        return delivery.run(
            job_cls(self.out),
            tables.read_stream(self.spark, self.args.source, table_name),
            self.args.every,
        )

    @_job("--source", "--model", "--model-name", "--every")
    def stream_scores(self) -> DataFrame:
        """Score streaming feed messages with a model loaded from a model terms table."""
        if self.args.model_name is None:
            raise ValueError(
                "a single message has no history to build features on; pass terms and --model-name"
            )
        feed = tables.read_stream(self.spark, self.args.source, "panel_feed")
        return delivery.run(ScoringJob(self.out, self._model()), feed, self.args.every)

    @_job("name", "--data")
    def query(self) -> DataFrame:
        """Run a predefined query and write the result under the query's name."""
        return (self.out / self.args.name).write(
            get_all_queries()[self.args.name](self.spark, self.args.data)
        )

    def _panel(self) -> DataFrame:
        return tables.read_validated(self.spark, self.args.panel, "debt_panel")

    def _wide_panel(self) -> DataFrame:
        return tables.read_validated(
            self.spark, self.args.panel, "debt_panel", wide=True
        )

    def _dated_panel(self) -> DataFrame:
        return parse_debt_dates(self._wide_panel(), self.args.date_formats)

    def _scores(self) -> DataFrame:
        return tables.read_validated(self.spark, self.args.scores, "score_log")

    def _test_scores(self) -> DataFrame:
        return self._scores().where(
            f"{MONTH} >= DATE'{first_day_of_next_month(self.args.validation_end)}'"
        )

    def _workbooks(self) -> DataFrame:
        if self.args.workbooks.rstrip("/").endswith(".parquet"):
            return tables.read_validated(
                self.spark, self.args.workbooks, "panel_workbooks"
            )
        return workbooks.read_folder(self.spark, self.args.workbooks)

    def _model(self) -> Scorer:
        if self.args.model_name is None:
            return ModelBundle.load(Output(self.spark, self.args.model))
        terms = tables.read_validated(self.spark, self.args.model, "model_terms")
        model = LinearModel.from_table(terms, self.args.model_name)
        if not model.terms:
            raise ValueError(
                f"{self.args.model} has no terms for a model named {self.args.model_name!r}"
            )
        return model

    def _cutoffs(self) -> SplitCutoffs:
        return SplitCutoffs(self.args.train_end, self.args.validation_end)

    def _settings(self) -> Settings:
        return Settings(
            as_of=self.args.as_of,
            cutoffs=self._cutoffs(),
            oversampling=OversamplingSettings(ratio=self.args.ratio),
            boosting=BoostingSettings(max_trees=self.args.max_trees),
            logistic=LogisticSettings(solvers=tuple(self.args.solvers)),
            top_percent=self.args.top_percent,
            roles=ColumnRoles(
                *map(
                    tuple,
                    (self.args.one_hot, self.args.target_encode, self.args.ignore),
                )
            ),
            date_formats=tuple(self.args.date_formats),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "payrank", description="Rank accounts in collection by their chance of paying."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, method in vars(Jobs).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=method.__doc__,
                description=method.__doc__,
                formatter_class=argparse.ArgumentDefaultsHelpFormatter,
            )
            for option in method.options:
                subparser.add_argument(option, **_OPTIONS[option])
            subparser.add_argument("--out", required=True, help="output folder")
            subparser.set_defaults(job=method)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("payrank").setLevel(logging.INFO)
    args.job(Jobs(start_session(), args)).show()
