"""Predict next-month payments and backtest model stability on past months."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, isnotnull

from payrank.functions.dates import first_day_of_next_month
from payrank.functions.outcomes import is_labelled
from payrank.models.bundle import ModelBundle
from payrank.models.linear import LinearModel
from payrank.operators.curves import roc_auc
from payrank.operators.encoding import Encoders
from payrank.operators.features import build_features
from payrank.operators.keys import NEXT_LABEL, one_row_per_month, with_next_label
from payrank.operators.oversampling import ClassCounts
from payrank.operators.ranking import worklist_order
from payrank.operators.rates import compute_payment_rates
from payrank.operators.splitting import TEST, TRAIN, filter_split, with_split
from payrank.plans.preparation import store_features
from payrank.schema import CUSTOMER, LABEL, MONTH, PROBABILITY, ROW_ID, SPLIT
from payrank.session import run_concurrently, create_small_df
from payrank.settings import LogisticSettings, Settings
from payrank.sources import worklist_csv
from payrank.sources.outputs import Output

_BACKTEST_SCHEMA = "mes date, train_rows bigint, train_payers bigint, test_rows bigint, test_payers bigint, auc double"


def _fit_logistic(
    train_df: DataFrame,
    settings: LogisticSettings,
    label_col: str = LABEL,
    counts: ClassCounts | None = None,
) -> ModelBundle:
    encoders = Encoders.fit(train_df, label_col)
    return ModelBundle(
        encoders,
        LinearModel.fit(
            encoders.apply(train_df), encoders.columns, settings, label_col, counts
        ),
    )


def predict_next_month(
    panel: DataFrame, out: Output, settings: Settings = Settings()
) -> DataFrame:
    """Train a model to predict payment in the following month, and score the test months.

    Publishes `model`, `scores` and a `worklist` of the latest month's customers, ranked by descending score.
    """
    features_df = build_features(panel, settings.as_of).where(isnotnull(CUSTOMER))
    monthly_df = with_split(
        with_next_label(one_row_per_month(features_df)), settings.cutoffs
    )
    published_df = (out / "features").write(monthly_df, partition_by=[SPLIT])

    train_df = filter_split(published_df, TRAIN).where(is_labelled(NEXT_LABEL))
    bundle = _fit_logistic(train_df, settings.logistic, NEXT_LABEL).publish(
        out / "model"
    )
    predictions_df = bundle.score(filter_split(published_df, TEST)).select(
        ROW_ID,
        CUSTOMER,
        MONTH,
        add_months(MONTH, 1).alias("target_month"),
        NEXT_LABEL,
        PROBABILITY,
    )
    scores_df = (out / "scores").write(predictions_df)

    latest_month_df = scores_df.where(
        col(MONTH) == scores_df.agg(F.max(MONTH)).first()[0]
    )
    worklist_csv.export(
        latest_month_df,
        out / "worklist",
        worklist_order(),
        [CUSTOMER, "target_month", PROBABILITY],
    )
    return scores_df


def backtest(
    panel: DataFrame, out: Output, settings: Settings = Settings()
) -> DataFrame:
    """For each month after the training period, refit the baseline on all earlier months and compute its AUC.

    A row's features never depend on later months, so every refit reuses the same feature table.
    """
    features_df = store_features(panel, out, settings.as_of)
    monthly_counts = (
        compute_payment_rates(features_df, [MONTH]).where("labelled > 0").collect()
    )

    def backtest_month(month: date, test_rows: int, test_payers: int) -> tuple:
        prior_months = [row for row in monthly_counts if row[MONTH] < month]
        train_rows = sum(m.labelled for m in prior_months)
        train_payers = sum(m.payers for m in prior_months)
        auc = None
        if 0 < train_payers < train_rows and 0 < test_payers < test_rows:
            counts = ClassCounts(train_rows - train_payers, train_payers)
            bundle = _fit_logistic(
                features_df.where(col(MONTH) < month), settings.logistic, counts=counts
            )
            scored_df = bundle.score(features_df.where(col(MONTH) == month)).select(
                ROW_ID, LABEL, PROBABILITY
            )
            auc = (
                roc_auc(
                    (out / "scores" / f"{month:%Y%m}").write(scored_df), PROBABILITY
                )
                .first()
                .auc
            )
        return month, train_rows, train_payers, test_rows, test_payers, auc

    start_month = first_day_of_next_month(settings.cutoffs.train_end)
    jobs = [
        partial(backtest_month, m[MONTH], m.labelled, m.payers)
        for m in monthly_counts
        if m[MONTH] >= start_month
    ]
    results_df = create_small_df(
        out.spark, sorted(run_concurrently(out.spark, *jobs)), _BACKTEST_SCHEMA
    )
    return (out / "backtest").write(results_df)
