"""Feature preprocessing queries: encoding, scaling, redundant features and class balancing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from payrank.functions.outcomes import is_labelled
from payrank.functions.sql import quoted
from payrank.operators import correlation, encoding, oversampling
from payrank.operators.cleaning import clean, fill_missing_categories, with_month
from payrank.operators.encoding import (
    TARGET_ENCODED_COLUMNS,
    Encoders,
    OneHotEncoder,
    TargetEncoder,
)
from payrank.operators.features import build_features, fill_missing_measures, with_bands
from payrank.operators.redundancy import FeatureMerger
from payrank.operators.scaling import Scaler
from payrank.operators.splitting import TRAIN, in_split, filter_split, with_split
from payrank.queries.inputs import create_temp_output, fresh_run, panel
from payrank.schema import ARREARS, BALANCE, LABEL, MEASURES, ROW_ID, SPLIT
from payrank.session import create_case_sensitive_session

# An approximate neighbour is at most twice as far away as the exact one, and is usually the same point.
NEIGHBOUR_SLACK = 1.0


def _load_filled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_categories(with_month(panel(spark, data_dir)))


def _concat_dummies(encoder: OneHotEncoder) -> Column:
    return expr(
        f"concat({', '.join(f'string({quoted(d.column)})' for d in encoder.dummies)}) AS dummies"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode and write gender, age band and the business bands, returning the dummies as a bit string."""
    spark = create_case_sensitive_session(spark)
    df = with_bands(clean(panel(spark, data_dir)))
    output = create_temp_output(spark)
    encoder = OneHotEncoder.fit(df.where(in_split(TRAIN)))
    with (output / "levels").publishing() as version:
        encoder.save(spark, version.path)
    encoded_df = encoder.store(
        with_split(df).select(ROW_ID, SPLIT, *encoder.levels), output / "one_hot"
    )
    return encoded_df.select(ROW_ID, SPLIT, _concat_dummies(encoder))


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category levels that appear in the validation or test split but not in the training split."""
    return encoding.find_unseen_levels(
        with_split(_load_filled_categories(spark, data_dir)),
        ["rango_edad_probable", *TARGET_ENCODED_COLUMNS],
    )


def target_encode_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the target encoder, returning smoothed training payment rates by region, lender and document type."""
    with (create_temp_output(spark) / "target_encoder").publishing() as version:
        TargetEncoder.fit(
            _load_filled_categories(spark, data_dir).where(in_split(TRAIN))
        ).save(spark, version.path)
    return TargetEncoder.load(spark, version.path).mapping


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode region, lender and document type in all splits, using rates fitted on the training split."""
    df = _load_filled_categories(spark, data_dir)
    encoder = TargetEncoder.fit(df.where(in_split(TRAIN)))
    return encoder.apply(with_split(df)).select(ROW_ID, SPLIT, *TARGET_ENCODED_COLUMNS)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric feature matrix for all three splits, with the dummies concatenated into a bit string."""
    run = fresh_run(spark, data_dir)
    return run.matrix.select(
        ROW_ID,
        SPLIT,
        LABEL,
        *run.encoders.continuous,
        _concat_dummies(run.encoders.one_hot),
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved scaler parameters (centre and scale) for each model feature."""
    return fresh_run(spark, data_dir).scaler


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the nine measures in all splits, using a scaler fitted on the labelled training rows."""
    df = fill_missing_measures(with_month(panel(spark, data_dir)))
    scaler = Scaler.fit(df.where(in_split(TRAIN) & is_labelled()), MEASURES)
    return scaler.apply(with_split(df)).select(ROW_ID, SPLIT, *MEASURES)


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collinear pairs of model features in the training split."""
    train_df = _load_filled_categories(spark, data_dir).where(in_split(TRAIN))
    encoders = Encoders(OneHotEncoder({}), TargetEncoder.fit(train_df))
    return correlation.find_collinear_pairs(
        encoders.apply(build_features(train_df)), encoders.continuous
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training split and each later month."""
    return fresh_run(spark, data_dir).drift


def redundant_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge correlated contact or monetary features and return the merged values for each row."""
    run = fresh_run(spark, data_dir)
    merger = FeatureMerger.fit(filter_split(run.matrix, TRAIN))
    (run.out / "merge_recipe").write(merger.recipe(spark))
    reduced_df = (run.out / "reduced_matrix").write(
        merger.apply(run.matrix), partition_by=[SPLIT]
    )
    return merger.merged_values(reduced_df, keep=[ROW_ID, SPLIT, LABEL])


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each payer's five exact nearest neighbours among the payers in the training split."""
    run = fresh_run(spark, data_dir)
    return oversampling.find_payer_neighbours(
        run.unstored_train(), run.encoders.columns
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each payer's five approximate nearest neighbours among the training payers, searching fewer cells."""
    run = fresh_run(spark, data_dir)
    return oversampling.find_payer_neighbours(
        run.unstored_train(), run.encoders.columns, slack=NEIGHBOUR_SLACK
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin columns and five features of the synthetic payers in the saved balanced training set."""
    synthetic_df = fresh_run(spark, data_dir).balanced_matrix.where(
        isnotnull(oversampling.SAMPLE_NO)
    )
    feature_columns = (BALANCE, ARREARS, "saldo_x_mora", "contacto_total", "banco")
    return synthetic_df.select(*oversampling.ORIGIN_COLUMNS, *feature_columns, LABEL)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training class counts before and after oversampling, and each model's class weights."""
    return oversampling.class_balance(
        with_month(panel(spark, data_dir)).where(in_split(TRAIN))
    )
