"""Default rates by feature, geography, seller and loan age."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.columns import AGENCY, DEFAULTED, LABEL, LOAN_KEY, VINTAGE
from loanlab.frames import melt
from loanlab.functions.numbers import finite_or_null, to_double
from loanlab.operators.domains import REGION, STATE, add_region
from loanlab.operators.history import get_loan_terms
from loanlab.operators.labels import (
    filter_default_rows,
    filter_with_loan_id,
    label_records,
    loan_ages,
)
from loanlab.operators.ordering import rank_descending
from loanlab.sources.scratch import materialize


def _is_default() -> Column:
    return F.col(LABEL) == DEFAULTED


def _rate_columns(loan_count: Column, default_count: Column) -> list[Column]:
    return [
        loan_count.alias("loans"),
        default_count.alias("defaults"),
        F.try_divide(default_count, loan_count).alias("default_rate"),
    ]


def _rate_aggs_from_rows() -> list[Column]:
    return _rate_columns(F.count("*"), F.count_if(_is_default()))


def _sum_or_zero(col_name: str) -> Column:
    return F.coalesce(F.sum(col_name), F.lit(0))


def _rate_aggs_from_subtotals() -> list[Column]:
    return _rate_columns(_sum_or_zero("loans"), _sum_or_zero("defaults"))


def default_rates(labeled_df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute ``loans``, ``defaults`` and ``default_rate`` for each group of labelled rows."""
    return labeled_df.groupBy(*group_cols).agg(*_rate_aggs_from_rows())


def default_rates_by_equal_width_bins(
    labeled_df: DataFrame, features: Sequence[str], bins: int
) -> DataFrame:
    """Compute default rates in bins 1 to ``bins`` between each feature's min and max. Bin 0 holds missing values."""
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    melted_df = melt(
        labeled_df,
        [LABEL],
        {name: finite_or_null(name) for name in features},
        "feature_name",
        "value",
    )
    bounds_df = melted_df.groupBy("feature_name").agg(
        F.min("value").alias("least"), F.max("value").alias("greatest")
    )
    value = F.col("value")
    lower_bound = F.col("least")
    upper_bound = F.col("greatest")
    bin_index = (
        F.when(value.isNull(), 0)
        .when(lower_bound == upper_bound, 1)
        .otherwise(
            1
            + F.least(
                F.floor(bins * (value - lower_bound) / (upper_bound - lower_bound)),
                F.lit(bins - 1),
            )
        )
    )
    # Broadcast the bounds, which have only one row per feature.
    return (
        melted_df.join(F.broadcast(bounds_df), "feature_name")
        .groupBy("feature_name", bin_index.cast("int").alias("bin"))
        .agg(
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *_rate_aggs_from_rows(),
        )
    )


def score_ltv_grid(labeled_df: DataFrame, score_step: int, ltv_step: int) -> DataFrame:
    """Compute default rates by credit score band and loan-to-value (LTV) band. Null bands mark marginal totals.

    Scores are rounded down to their band and LTVs up, so that an LTV of exactly 80 is grouped with the uninsured loans.
    """
    band_rates_df = default_rates(
        labeled_df.dropna(subset=["credit_score", "original_ltv"]),
        (F.floor(F.col("credit_score") / score_step) * score_step).alias("score_band"),
        (F.ceil(F.col("original_ltv") / ltv_step) * ltv_step).alias("ltv_band"),
    )
    return band_rates_df.cube("score_band", "ltv_band").agg(
        *_rate_aggs_from_subtotals()
    )


def default_rates_by_region(
    labeled_df: DataFrame, state_codes_df: DataFrame
) -> DataFrame:
    """Compute default rates by count and principal per state, region and overall. Unmatched states are ``unknown``."""
    principal = F.coalesce("original_upb", F.lit(0))
    state_totals_df = labeled_df.groupBy(STATE).agg(
        *_rate_aggs_from_rows(),
        F.sum(principal).alias("principal"),
        F.sum(F.when(_is_default(), principal).otherwise(0)).alias(
            "defaulted_principal"
        ),
    )
    has_region = F.col(REGION).isNotNull()
    with_region_df = add_region(state_totals_df, state_codes_df).withColumns(
        {
            name: F.when(has_region, F.col(name)).otherwise("unknown")
            for name in (REGION, STATE)
        }
    )
    agg_exprs = [
        *_rate_aggs_from_subtotals(),
        _sum_or_zero("principal").alias("principal"),
        F.try_divide(F.sum("defaulted_principal"), F.sum("principal")).alias(
            "principal_default_rate"
        ),
    ]
    # A rollup returns no grand total for empty input, so compute the total separately.
    subtotals_df = with_region_df.groupingSets(
        [[REGION, STATE], [REGION]], REGION, STATE
    ).agg(*agg_exprs)
    rollup_df = subtotals_df.unionByName(
        with_region_df.agg(*agg_exprs), allowMissingColumns=True
    )
    level = (
        F.when(F.col(REGION).isNull(), "total")
        .when(F.col(STATE).isNull(), "region")
        .otherwise("state")
    )
    return rollup_df.select(level.alias("level"), "*")


def default_rates_by_seller(
    records_df: DataFrame, defaults_df: DataFrame, min_loans: int
) -> DataFrame:
    """Compute default rates over each seller's distinct loans, and rank named sellers with at least ``min_loans``."""
    seller_loans_df = (
        filter_with_loan_id(records_df).select("seller_name", *LOAN_KEY).distinct()
    )
    seller_rates_df = materialize(
        default_rates(label_records(seller_loans_df, defaults_df), "seller_name")
    )
    is_rankable = F.col("seller_name").isNotNull() & (F.col("loans") >= min_loans)
    ranked_df = rank_descending(
        seller_rates_df.withColumn("risk", F.when(is_rankable, F.col("default_rate"))),
        "risk",
        "risk_rank",
    )
    return ranked_df.select(*seller_rates_df.columns, F.col("risk_rank").cast("int"))


def vintage_curves(
    records_df: DataFrame, performance_df: DataFrame, ages: Sequence[int]
) -> DataFrame:
    """Compute the cumulative default rate per agency and vintage at each loan age in months."""
    loans_df = get_loan_terms(records_df).filter(F.col(VINTAGE).isNotNull())
    defaults_df = (
        filter_default_rows(performance_df)
        .groupBy(*LOAN_KEY)
        .agg(F.min(to_double("loan_age")).alias("default_age"))
    )
    points = [
        F.struct(
            F.lit(age).alias("age_months"),
            F.count("*").alias("loans"),
            F.count_if(F.col("default_age") <= age).alias("defaults"),
        )
        for age in ages
    ]
    curves_df = (
        loans_df.join(defaults_df, list(LOAN_KEY), "left")
        .groupBy(AGENCY, VINTAGE)
        .agg(F.array(*points).alias("points"))
    )
    return curves_df.select(AGENCY, VINTAGE, F.inline("points")).withColumn(
        "cumulative_default_rate", F.try_divide("defaults", "loans")
    )


def default_incidence(performance_df: DataFrame, max_age: int) -> DataFrame:
    """Compute the Aalen-Johansen estimate of cumulative default probability by loan age, per agency.

    A loan is at risk until it defaults, closes for another reason, or is censored at the end of its history. The result
    has one row for each age up to ``max_age`` at which one of these occurs.
    """
    exit_age = F.least("first_default_age", "closing_age", "last_age")
    is_defaulted = F.col("first_default_age").eqNullSafe(exit_age)
    is_closed = F.col("closing_age").eqNullSafe(exit_age) & ~is_defaulted
    # Clamp all later exits to a single age, so each agency's window holds at most ``max_age + 2`` rows.
    clamped_age = (
        F.least(F.greatest(exit_age, F.lit(0)), F.lit(max_age + 1))
        .cast("int")
        .alias("age_months")
    )
    exits_df = (
        loan_ages(performance_df)
        .filter(F.col("last_age").isNotNull())
        .groupBy(AGENCY, clamped_age)
        .agg(
            F.count("*").alias("exits"),
            F.count_if(is_defaulted).alias("defaults"),
            F.count_if(is_closed).alias("closings"),
        )
    )

    age_window = Window.partitionBy(AGENCY).orderBy("age_months")
    at_risk = F.sum("exits").over(
        age_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    conditional_survival = 1 - (F.col("defaults") + F.col("closings")) / F.col(
        "at_risk"
    )
    prior_survival = F.coalesce(
        F.product(conditional_survival).over(
            age_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(1.0),
    )
    return (
        exits_df.select(
            AGENCY, "age_months", at_risk.alias("at_risk"), "defaults", "closings"
        )
        .withColumn(
            "default_probability", prior_survival * F.col("defaults") / F.col("at_risk")
        )
        .withColumn(
            "default_probability", F.sum("default_probability").over(age_window)
        )
        .filter(F.col("age_months") <= max_age)
    )
