"""Jobs that balance, split and encode the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import DEFAULTED, NON_DEFAULTED, LABEL, LOAN_KEY, NUMERIC_FEATURES
from loanlab.frames import create_small_dataframe
from loanlab.operators import sampling
from loanlab.operators.encoding import (
    APPLICANT_FEATURES,
    FEATURES,
    LOAN_FEATURES,
    Encoder,
    build_category_index,
    encode,
    encode_label,
)
from loanlab.operators.harmonize import convert_numbers
from loanlab.operators.models import ModelStore
from loanlab.plans.training_table import complete_loans
from loanlab.sources.storage import Outputs
from loanlab.sources.tables import read_table, read_training_loans


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaulted and non-defaulted loans and compute the sampling rates that would balance the classes."""
    counts = sampling.ClassCounts.of(complete_loans(spark, data_dir))
    class_stats = [
        (DEFAULTED, counts.defaulted, (1.0, counts.upsample_rate())),
        (NON_DEFAULTED, counts.healthy, (counts.downsample_rate(), 1.0)),
    ]
    rows = [
        (
            label,
            count,
            count / counts.total,
            *(rates if counts.has_both else (None, None)),
        )
        for label, count, rates in class_stats
        if count
    ]
    schema = f"{LABEL} string, loan_rows bigint, share double, downsample_rate double, upsample_rate double"
    return create_small_dataframe(spark, rows, schema)


def downsample_non_defaults(
    spark: SparkSession, data_dir: str, seed: int = sampling.BALANCE_SEED
) -> DataFrame:
    """Balance the training table by keeping every default and sampling about 1.2 non-defaults per default."""
    return sampling.replicate_by_weight(
        sampling.downsample(complete_loans(spark, data_dir), seed=seed)
    )


def upsample_defaults(
    spark: SparkSession, data_dir: str, seed: int = sampling.BALANCE_SEED
) -> DataFrame:
    """Balance the training table by sampling defaults with replacement to match the number of non-defaults."""
    return sampling.replicate_by_weight(
        sampling.upsample(complete_loans(spark, data_dir), seed=seed)
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SPLIT_SEED
) -> DataFrame:
    """Split loans 70/30 into training and test sets, and assign each training loan to one of five validation folds."""
    split_df = read_training_loans(spark, data_dir).select(
        *LOAN_KEY, LABEL, sampling.assign_split(seed=seed).alias("split")
    )
    return split_df.withColumn(
        "fold",
        F.when(F.col("split") == sampling.TRAIN, sampling.assign_fold(seed=seed)),
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of every categorical feature, most frequent value first."""
    return build_category_index(complete_loans(spark, data_dir), LOAN_FEATURES)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every complete training row as a feature vector with a 0/1 label."""
    loans_df = complete_loans(spark, data_dir)
    return encode(Encoder.fit(loans_df, LOAN_FEATURES).pipeline, loans_df).select(
        *LOAN_KEY, encode_label(), FEATURES
    )


def encode_with_saved_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the applicant encoder on the training table, save it, then reload it to encode the applicant records."""
    store = ModelStore(spark, Outputs(spark, output_dir).path("encoder"))
    store.save(
        Encoder.fit(complete_loans(spark, data_dir), APPLICANT_FEATURES).pipeline
    )
    applicants_df = convert_numbers(
        read_table(spark, data_dir, "applicant_records"), NUMERIC_FEATURES
    )
    return encode(store.load(), applicants_df).select("applicant_id", FEATURES)
