"""Histogram-based gradient boosting on pre-binned rows, with early stopping on validation AUC.

MLlib's boosting supports neither AUC-based patience nor warm starts, and its decision trees recount, resample
and rebin all rows on every fit. Instead, each round here grows a tree from histograms, fitted to the Newton step
of the logistic loss (Friedman, Hastie and Tibshirani, 2000), and the retained trees are assembled into an MLlib model.
Each tree is fitted once, and none are fitted past the stopping point.
"""

import json
import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from payrank.models.binning import Bins, Block
from payrank.models.examples import VECTOR, require_both_classes, with_feature_vector
from payrank.models.trees import Rule, Tree, advance, fit_tree
from payrank.models.validation import compute_staged_auc, sample_for_range_bounds
from payrank.models.workers import without_pauses
from payrank.operators.oversampling import ClassCounts
from payrank.schema import PROBABILITY
from payrank.session import new_scratch_path, create_small_df
from payrank.settings import BoostingSettings
from payrank.sources import files

log = logging.getLogger(__name__)

# Re-caching the rows costs more than adding the last few trees to their log-odds on every pass.
_TREES_PER_CACHE = 4
# Recompute the log-odds from the materialized rows after this many cached copies, to bound the RDD lineage.
_MAX_LINEAGE = 40
_TRACE_SCHEMA = "round_no int, validation_rows bigint, validation_auc double, rounds_since_best int, is_best boolean"
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


class ValidationStep(NamedTuple):
    """Validation metrics for the first `round_no` trees."""

    round_no: int
    validation_rows: int
    validation_auc: float
    rounds_since_best: int


@dataclass(frozen=True)
class BoostedModel:
    """A boosted tree ensemble, its input feature columns, and the validation history used for early stopping."""

    ensemble: GBTClassificationModel
    columns: list[str]
    trace: list[ValidationStep]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        val_df: DataFrame,
        columns: Sequence[str],
        settings: BoostingSettings = BoostingSettings(),
        counts: ClassCounts | None = None,
    ) -> "BoostedModel":
        """Fit on unscaled features, with balanced class weights for payers and non-payers.

        Pass `counts` if the class counts of `train_df` have already been computed.
        """
        n_val_rows = sum(
            require_both_classes(
                ClassCounts.of(val_df), "early stopping on the validation set"
            )
        )
        counts = require_both_classes(
            counts or ClassCounts.of(train_df), "the train set"
        )
        bins = Bins.fit(train_df, columns, sum(counts))
        tree_iter = _grow_trees(
            bins.apply(train_df, columns, sum(counts)), bins, settings, counts
        )

        trees, rules, auc_history, trace = [], [], [], []
        with closing(tree_iter), closing(
            _ScoredRows(bins.apply(val_df, columns, n_val_rows))
        ) as val_cache:
            sample = sample_for_range_bounds(val_cache.stored, n_val_rows)
            # Training cannot stop early until patience runs out, so fit the trees up to then and evaluate them in one pass.
            while n_new_trees := _trees_due(trace, settings):
                trees += islice(tree_iter, n_new_trees)
                new_rules = [
                    tree.rule(bins, settings.learning_rate)
                    for tree in trees[-n_new_trees:]
                ]
                auc_history += compute_staged_auc(
                    val_cache.after(rules), sample, new_rules
                )
                val_cache.drop_earlier()
                rules, sample, trace = (
                    rules + new_rules,
                    advance(new_rules, sample),
                    apply_early_stopping(auc_history, settings.patience),
                )
                log.info(
                    "validation AUC is %.4f after %d trees",
                    trace[-1].validation_auc,
                    len(trees),
                )

        best = _get_best_step(trace)
        log.info(
            "keeping %d of %d trees, with validation AUC %.4f",
            best.round_no,
            len(trees),
            best.validation_auc,
        )
        # MLlib's classifier interprets the sum of its trees as half the log-odds.
        ensemble = _build_gbt_model(
            train_df.sparkSession,
            trees[: best.round_no],
            bins,
            settings.learning_rate / 2,
        )
        return cls(ensemble, list(columns), trace)

    @property
    def best(self) -> ValidationStep:
        """The step with the best validation AUC, at which the ensemble was truncated."""
        return _get_best_step(self.trace)

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add each row's probability of payment."""
        model = self.ensemble.setFeaturesCol(VECTOR).setProbabilityCol("_chances")
        scored_df = (
            model.setRawPredictionCol("")
            .setPredictionCol("")
            .transform(with_feature_vector(df, self.columns))
        )
        return scored_df.withColumn(output_col, vector_to_array("_chances")[1]).drop(
            VECTOR, "_chances"
        )

    def trace_table(self, spark: SparkSession) -> DataFrame:
        """Return the validation AUC for each boosting round, up to the stopping point."""
        return create_small_df(
            spark, [(*step, step == self.best) for step in self.trace], _TRACE_SCHEMA
        )

    def importance(
        self, spark: SparkSession, features: Sequence[str], top: int = 20
    ) -> DataFrame:
        """Rank features by their normalized split gain in the ensemble."""
        importances = dict(
            enumerate(self.ensemble.featureImportances.toArray().tolist())
        )
        ranked = sorted(
            ((name, importances.get(i, 0.0)) for i, name in enumerate(features)),
            key=lambda f: (-f[1], f[0]),
        )
        rows = [
            (*entry, rank, rank <= top) for rank, entry in enumerate(ranked, start=1)
        ]
        return create_small_df(
            spark,
            rows,
            "feature string, importance double, importance_rank int, in_top boolean",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.ensemble.save(f"{folder}/trees")
        metadata = {
            "best": self.best._asdict(),
            "columns": self.columns,
            "trace": self.trace,
        }
        files.write_json(spark, f"{folder}/boosting.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        metadata = files.read_json(spark, f"{folder}/boosting.json")
        trace = [ValidationStep(*step) for step in metadata["trace"]]
        return cls(
            GBTClassificationModel.load(f"{folder}/trees"), metadata["columns"], trace
        )


def apply_early_stopping(
    auc_history: Iterable[tuple[int, float]], patience: int
) -> list[ValidationStep]:
    """Build a trace from per-round (validation rows, AUC), stopping after `patience` rounds without strict improvement."""
    trace = []
    best_auc = -math.inf
    rounds_since_best = 0
    for round_no, (n_rows, auc) in enumerate(auc_history, start=1):
        best_auc, rounds_since_best = (
            (auc, 0) if auc > best_auc else (best_auc, rounds_since_best + 1)
        )
        trace.append(ValidationStep(round_no, n_rows, auc, rounds_since_best))
        if rounds_since_best == patience:
            break
    return trace


def _get_best_step(trace: Sequence[ValidationStep]) -> ValidationStep:
    return trace[-1 - trace[-1].rounds_since_best]


def _trees_due(trace: Sequence[ValidationStep], settings: BoostingSettings) -> int:
    rounds_since_best = trace[-1].rounds_since_best if trace else 0
    return min(settings.patience - rounds_since_best, settings.max_trees - len(trace))


class _ScoredRows:
    """Materialized rows, plus cached copies whose log-odds are updated incrementally as trees are added."""

    def __init__(self, stored: RDD[Block]):
        self.stored = stored
        self.held = []
        self.n_copies = 0
        self.n_trees = 0

    def after(self, rules: list[Rule]) -> RDD[Block]:
        """Return a cached RDD with all `rules` applied. It is computed lazily, usually from the previous copy."""
        reset_lineage = self.n_copies % _MAX_LINEAGE == 0
        source_rdd, pending_rules = (
            (self.stored, list(rules))
            if reset_lineage
            else (self.held[-1], rules[self.n_trees :])
        )
        updated_rdd = source_rdd.mapPartitions(without_pauses).map(
            partial(advance, pending_rules)
        )
        self.held.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self.n_copies, self.n_trees = self.n_copies + 1, len(rules)
        return self.held[-1]

    def drop_earlier(self) -> None:
        """Unpersist all but the latest copy. Call this after the latest copy has been computed."""
        while len(self.held) > 1:
            self.held.pop(0).unpersist()

    def close(self) -> None:
        for rdd in self.held:
            rdd.unpersist()


def _grow_trees(
    stored: RDD[Block], bins: Bins, settings: BoostingSettings, counts: ClassCounts
) -> Iterator[Tree]:
    """Lazily fit and yield trees indefinitely, caching the rows with updated log-odds every few rounds."""
    rules = []
    with closing(_ScoredRows(stored)) as cache:
        for round_no in count():
            if round_no % _TREES_PER_CACHE == 0:
                rdd = cache.after(rules)
            tree = fit_tree(
                rdd,
                rules[cache.n_trees :],
                bins,
                settings,
                counts,
                (settings.seed % 2**64, round_no),
            )
            cache.drop_earlier()
            rules.append(tree.rule(bins, settings.learning_rate))
            yield tree


def _build_gbt_model(
    spark: SparkSession, trees: Sequence[Tree], bins: Bins, weight: float
) -> GBTClassificationModel:
    """Build an equally weighted MLlib ensemble via its persistence format, the only public way to import trees."""

    def build_metadata(model_class: str, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{model_class}",
            "uid": "boosted",
            "sparkVersion": spark.version,
        }
        params = {
            "timestamp": 0,
            "paramMap": {},
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(header | params | sizes)

    folder = new_scratch_path(spark)
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        numFeatures=len(bins.edges),
        numTrees=len(trees),
    )
    tree_metadata = [
        (tree_id, build_metadata("regression.DecisionTreeRegressionModel"), weight)
        for tree_id in range(len(trees))
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree, bins)
    ]
    create_small_df(spark, [(model_metadata,)], "value string").write.text(
        f"{folder}/metadata"
    )
    create_small_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    create_small_df(spark, nodes, _SAVED_NODES_SCHEMA).write.parquet(f"{folder}/data")
    return GBTClassificationModel.load(folder)


def _to_mllib_nodes(tree: Tree, bins: Bins) -> Iterator[tuple]:
    """Yield MLlib node records. Row counts and impurities are 0, as neither scoring nor feature importance uses them."""
    splits = {
        split.node: (2 * split_idx + 1, split)
        for split_idx, split in enumerate(tree.splits)
    }
    for node, (total, step) in enumerate(zip(tree.sums, tree.steps, strict=True)):
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node in splits:
            left, (_, feature, edge_idx, gain) = splits[node]
            split_fields = (
                gain / total.imag,
                left,
                left + 1,
                (feature, [float(bins.edges[feature][edge_idx])], -1),
            )
        yield node, step, 0.0, [
            total.imag,
            total.real,
            total.real * step,
        ], 0, *split_fields
