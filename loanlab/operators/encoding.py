"""Encode loans and applicants as feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.columns import (
    AGENCY,
    CATEGORICAL_FEATURES,
    DEFAULTED,
    LABEL,
    NUMERIC_FEATURES,
)
from loanlab.frames import melt
from loanlab.functions.fields import all_not_null

FEATURES = "features"

# Categories of any type are compared as strings. The prefix allows empty strings, which Spark ML would reject.
_PREFIX = "="


@dataclass(frozen=True)
class FeatureSpec:
    """Feature vector layout: unscaled numeric features, followed by a one-hot vector per categorical feature.

    With ``unseen_slot``, each one-hot vector ends with an extra slot for null and unseen values. Otherwise, those
    values are encoded as all zeros.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    unseen_slot: bool

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


LOAN_FEATURES = FeatureSpec(
    NUMERIC_FEATURES, (*CATEGORICAL_FEATURES, AGENCY), unseen_slot=False
)
# Agency is excluded because an applicant's loan has not been sold to one yet.
APPLICANT_FEATURES = FeatureSpec(
    NUMERIC_FEATURES, CATEGORICAL_FEATURES, unseen_slot=True
)


def encode_label(label_col: str = LABEL) -> Column:
    """Return a ``label`` column that encodes Y as 1 and N as 0, regardless of class frequency."""
    return (F.col(label_col) == DEFAULTED).cast("double").alias("label")


def melt_categories(
    df: DataFrame, spec: FeatureSpec, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Unpivot categorical features to one row per input row and ``feature_name``, with ``category`` as a string."""
    string_exprs = {name: F.col(name).cast("string") for name in spec.categorical}
    return melt(df, keep, string_exprs, "feature_name", "category")


def build_category_index(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count and index each feature's categories in one pass, by descending frequency with ties broken by code point.

    The window sorts only the aggregated category counts, not the input rows.
    """
    categories = melt_categories(df, spec).dropna()
    counts = categories.groupBy("feature_name", "category").agg(
        F.count("*").alias("loan_rows")
    )
    frequency_window = Window.partitionBy("feature_name").orderBy(
        F.desc("loan_rows"), "category"
    )
    return counts.withColumn(
        "category_index", F.row_number().over(frequency_window) - 1
    )


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder. ``pipeline`` uses only standard Spark ML stages, so it loads without this library."""

    spec: FeatureSpec
    pipeline: PipelineModel

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> "Encoder":
        """Fit the encoder on ``df``, ordering categories as in :func:`build_category_index`. Labels are not used."""
        text_cols = _suffixed_names(spec.categorical, "text")
        index_cols = _suffixed_names(spec.categorical, "index")
        cast_exprs = (
            f"concat('{_PREFIX}', string({name})) AS {text_col}"
            for name, text_col in zip(spec.categorical, text_cols)
        )
        cast_stage = SQLTransformer(
            statement=f"SELECT *, {', '.join(cast_exprs)} FROM __THIS__"
        )
        indexer = StringIndexer(
            inputCols=text_cols, outputCols=index_cols, handleInvalid="keep"
        ).fit(cast_stage.transform(df))

        # Skip features whose one-hot vector would be empty: they add nothing, and Spark ML rejects them.
        encodable_cols = [
            name
            for name, categories in zip(spec.categorical, indexer.labelsArray)
            if categories or spec.unseen_slot
        ]
        one_hot_cols = _suffixed_names(encodable_cols, "block")
        # The indexer assigns unseen values the last index, so dropLast removes the unseen slot.
        one_hot = OneHotEncoder(
            inputCols=_suffixed_names(encodable_cols, "index"),
            outputCols=one_hot_cols,
            dropLast=not spec.unseen_slot,
        )
        assembler = VectorAssembler(
            inputCols=[*spec.numeric, *one_hot_cols],
            outputCol=FEATURES,
            handleInvalid="keep",
        )
        return cls(
            spec,
            Pipeline(
                stages=[
                    cast_stage,
                    indexer,
                    *([one_hot] if one_hot_cols else []),
                    assembler,
                ]
            ).fit(df),
        )

    def slots(self) -> list[tuple[str, str | None]]:
        """Return the (feature, category) pair for each position in the feature vector."""
        slots = [(name, None) for name in self.spec.numeric]
        for name, categories in zip(
            self.spec.categorical, self.pipeline.stages[1].labelsArray
        ):
            slots += [(name, category.removeprefix(_PREFIX)) for category in categories]
            slots += [(name, None)] * self.spec.unseen_slot
        return slots


def encode(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``features`` as an array of doubles; null if any numeric feature is null."""
    numeric_cols = [
        name for name in pipeline.stages[-1].getInputCols() if name in df.columns
    ]
    features = F.when(all_not_null(numeric_cols), vector_to_array(F.col(FEATURES)))
    return pipeline.transform(df).select(*df.columns, features.alias(FEATURES))


def input_columns(pipeline: PipelineModel) -> list[str]:
    """Return the input feature columns of an encoder pipeline, or of a model pipeline that starts with one."""
    (assembler,) = (
        stage for stage in pipeline.stages if isinstance(stage, VectorAssembler)
    )
    categorical = [
        name.removesuffix("_text") for name in pipeline.stages[1].getInputCols()
    ]
    return [
        name
        for name in assembler.getInputCols()
        if name not in _suffixed_names(categorical, "block")
    ] + categorical


def _suffixed_names(features: Sequence[str], suffix: str) -> list[str]:
    return [f"{name}_{suffix}" for name in features]
