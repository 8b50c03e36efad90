"""Train, apply and persist classifiers. A model is a ``PipelineModel`` of encoder stages followed by a classifier."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    Classifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import LABEL, WEIGHT
from loanlab.frames import create_small_dataframe
from loanlab.operators.encoding import FEATURES, Encoder, input_columns, encode_label
from loanlab.operators.metrics import PROBABILITY_THRESHOLD
from loanlab.operators.sampling import (
    ClassCounts,
    replicate_with_copy_number,
    row_weight,
)
from loanlab.parallel import run_concurrently
from loanlab.sources.scratch import checkpoint, materialize, scratch_scope
from loanlab.sources.storage import VersionedFolder

MODEL_SEED = 7

_MAX_ROWS_PER_TASK = 500_000
# Up to this depth, caching node IDs saves too little time to justify the memory cost.
_SHALLOW_DEPTH = 5

# Declares the number of classes so that Spark ML does not need an extra pass to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def random_forest(
    num_trees: int = 100, max_depth: int = 5, max_bins: int = 32
) -> RandomForestClassifier:
    """Create a seeded random forest. Deep forests cache node IDs to avoid traversing from the root at every level."""
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=MODEL_SEED
    )
    return (
        forest.setCacheNodeIds(True).setCheckpointInterval(-1)
        if max_depth > _SHALLOW_DEPTH
        else forest
    )


def linear_svm(max_iter: int = 10, reg_param: float = 0.1) -> LinearSVC:
    """Create a linear support vector classifier, which outputs a margin rather than a probability."""
    return LinearSVC(maxIter=max_iter, regParam=reg_param)


def logistic_regression(max_iter: int = 100) -> LogisticRegression:
    """Create an unregularised logistic regression."""
    return LogisticRegression(maxIter=max_iter)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data, checkpointed so that losing an executor does not recompute the upstream sampling.

    Weighted rows are replicated so that a random forest's bootstrap samples each copy independently. The bootstrap also
    depends on row position, so rows are partitioned and sorted by content and copy number. This spreads heavily
    replicated rows across all tasks and makes training independent of input order and cluster configuration.
    """

    vectors: DataFrame
    encoder: Encoder
    counts: ClassCounts

    @classmethod
    def of(
        cls, df: DataFrame, encoder: Encoder, extra_cols: Sequence[str] = ()
    ) -> "TrainingSet":
        """Build from complete, optionally weighted rows, retaining ``extra_cols``. Raises if a class is missing."""
        weight = F.sum(row_weight(df)).alias(WEIGHT)
        weighted_df = materialize(
            df.groupBy(*encoder.spec.columns, LABEL, *extra_cols).agg(weight)
        )
        counts = ClassCounts.of(weighted_df)
        counts.require_both()
        replicated_df = replicate_with_copy_number(weighted_df)
        partitioned_df = replicated_df.repartition(
            _num_training_partitions(counts.total), *replicated_df.columns
        ).sortWithinPartitions(*replicated_df.columns)
        label = encode_label().alias("label", metadata=_BINARY_LABEL_METADATA)
        return cls(
            checkpoint(
                encoder.pipeline.transform(partitioned_df).select(
                    FEATURES, label, *extra_cols
                )
            ),
            encoder,
            counts,
        )

    def fit(self, classifier: Classifier) -> PipelineModel:
        """Train a classifier and return a pipeline of the encoder stages followed by the fitted model."""
        return PipelineModel(
            [*self.encoder.pipeline.stages, classifier.fit(self.vectors)]
        )


def _num_training_partitions(num_rows: int) -> int:
    """Choose a partition count. Square-root scaling balances rows per task against fixed per-task aggregation cost."""
    return max(
        math.isqrt(num_rows // 1000) + 1, math.ceil(num_rows / _MAX_ROWS_PER_TASK)
    )


def fit_models(
    spark: SparkSession,
    training_sets: Mapping[str, TrainingSet],
    classifier_factory: Callable[[], Classifier],
) -> dict[str, PipelineModel]:
    """Train a new classifier on each training set, in batches capped at the row count of the largest set.

    Each fit caches its input and scans it repeatedly. Concurrent fits that overflow the cache keep evicting each other
    to disk, so batches run sequentially and only smaller sets train concurrently. Batching does not affect the results.
    """
    row_counts = {
        name: training_set.counts.total for name, training_set in training_sets.items()
    }
    batches, models = [[]], {}
    for name in sorted(row_counts, key=row_counts.get):
        if sum(row_counts[other] for other in batches[-1]) + row_counts[name] > max(
            row_counts.values()
        ):
            batches.append([])
        batches[-1].append(name)
    for batch in batches:
        models.update(
            zip(
                batch,
                run_concurrently(
                    spark,
                    lambda name: training_sets[name].fit(classifier_factory()),
                    batch,
                ),
            )
        )
    return {name: models[name] for name in training_sets}


def outputs_probability(model: PipelineModel) -> bool:
    """Return whether the model's score is a probability rather than a margin."""
    return model.stages[-1].hasParam("probabilityCol")


def decision_threshold(model: PipelineModel) -> float:
    """Return the score above which the model predicts a default."""
    return PROBABILITY_THRESHOLD if outputs_probability(model) else 0.0


def add_score(
    model: PipelineModel, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the default probability, or the margin if the model has no probabilities. Higher is riskier."""
    if missing_cols := [
        name for name in input_columns(model) if name not in df.columns
    ]:
        raise ValueError(
            f"the model needs {', '.join(missing_cols)}, which these rows lack; train it on other features"
        )
    class_scores = F.col(
        "probability" if outputs_probability(model) else "rawPrediction"
    )
    return model.transform(df).select(
        *df.columns, vector_to_array(class_scores)[1].alias(output_col)
    )


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add the 0/1 ``label``, the score and the 0/1 ``prediction`` to labelled rows."""
    scored_df = add_score(model, df.select("*", encode_label()), output_col)
    return scored_df.withColumn(
        "prediction", (F.col(output_col) > decision_threshold(model)).cast("double")
    )


def feature_importances(
    spark: SparkSession, forest: PipelineModel, encoder: Encoder
) -> DataFrame:
    """Return the impurity-based importance of each feature vector slot, with its feature name and category."""
    importances = forest.stages[-1].featureImportances.toArray().tolist()
    rows = [
        (slot, *names, importance)
        for slot, (names, importance) in enumerate(
            zip(encoder.slots(), importances, strict=True)
        )
    ]
    return create_small_dataframe(
        spark, rows, "slot int, feature_name string, category string, importance double"
    )


class ModelStore:
    """Versioned storage for a model or encoder. Saves are atomic, so a partially written model is never loaded."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.current() is not None

    def save(self, model: PipelineModel, fingerprint: str = "") -> None:
        """Save a model with the ``fingerprint`` of its training inputs."""
        version = self._folder.next_version()
        model.save(self._folder.folder(version))
        self._folder.commit(version, fingerprint)

    def load_or_train(
        self, train_fn: Callable[[], PipelineModel], fingerprint: str | None = None
    ) -> PipelineModel:
        """Load the model, training and saving it first if it is missing or a given ``fingerprint`` does not match."""
        version = self._folder.current()
        if version is None or fingerprint not in (None, self._folder.note(version)):
            with scratch_scope():
                self.save(train_fn(), fingerprint or "")
        return self.load()

    def load(self) -> PipelineModel:
        version = self._folder.current()
        if version is None:
            raise FileNotFoundError(f"no finished model at {self._folder.path}")
        return PipelineModel.load(self._folder.folder(version))
