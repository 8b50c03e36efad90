"""Monthly time series operators for loan performance data.

Every operator here starts with an aggregate whose state is bounded by the number of months, so duplicates are combined
before the shuffle and a loan's cost per task is bounded by its distinct months, regardless of its raw row count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.columns import AGENCY, DEFAULTED, NON_DEFAULTED, LOAN_ID, LOAN_KEY, VINTAGE
from loanlab.frames import first_match, alias_columns
from loanlab.functions.months import first_day_of_month, year_of
from loanlab.functions.numbers import to_bigint, to_double
from loanlab.operators.labels import (
    ZERO_BALANCE_CODE,
    CURRENT_RULE,
    PAID_OFF,
    REPOSSESSED,
    STATUS,
    DefaultRule,
    filter_default_rows,
    filter_with_loan_id,
    months_delinquent,
)
from loanlab.sources.layouts import per_agency

MONTH = "month"

# Monthly loan states in ascending precedence. If a month's rows conflict, the state listed later is used.
STATES = ("unknown", "current", "late_30", "late_60", "closed", "default")
OPEN_STATES = ("current", "late_30", "late_60")

_STATE_BITS = 3

_LATE = DefaultRule(months=1, statuses=(REPOSSESSED,))
_SERIOUSLY_LATE = DefaultRule(statuses=(REPOSSESSED,))


def get_loan_terms(records: DataFrame) -> DataFrame:
    """Return one row per loan with its earliest origination year, maximum ``principal`` and maximum ``note_rate``."""
    year = per_agency(
        lambda agency: agency.first_payment_format.year("first_payment_date")
    )
    return (
        filter_with_loan_id(records)
        .groupBy(*LOAN_KEY)
        .agg(
            F.min(year).alias(VINTAGE),
            F.max(to_double("original_upb")).alias("principal"),
            F.max(to_double("original_interest_rate")).alias("note_rate"),
        )
    )


def has_valid_period() -> Column:
    """Check whether ``report_period`` is a valid month in the agency's format. Null input returns null."""
    return per_agency(lambda agency: agency.period_format.matches("report_period"))


def report_month() -> Column:
    """Parse ``report_period`` into a month number, or null if it is invalid."""
    return per_agency(lambda agency: agency.period_format.month_number("report_period"))


def filter_dated_rows(performance: DataFrame) -> DataFrame:
    """Keep rows with a loan ID and a valid period, and add the month number as ``month``."""
    return (
        filter_with_loan_id(performance)
        .filter(has_valid_period())
        .withColumn(MONTH, report_month())
    )


def filter_undated_rows(performance: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_dated_rows`, with a ``reason`` column."""
    reason = (
        F.when(F.col(LOAN_ID).isNull(), "no_loan_id")
        .when(has_valid_period(), None)
        .otherwise("bad_period")
    )
    return performance.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _aggregate_by_loan_period(
    performance: DataFrame, period: Column | str = MONTH, **agg_exprs: Column
) -> DataFrame:
    return (
        filter_dated_rows(performance)
        .groupBy(LOAN_ID, AGENCY, period)
        .agg(*alias_columns(agg_exprs))
    )


def _pivot_months(
    performance: DataFrame, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Pivot to one row per loan and ``year``, with a column for the maximum of each of ``value_exprs`` in each month.

    The loan key accounts for most of a monthly row's size. Agency files store a loan's months contiguously, so after
    pivoting the key is shuffled only about once per loan and year.
    """
    agg_exprs = {
        f"{name}_{index}": F.max(F.when(F.col(MONTH) % 12 == index, F.col(name)))
        for name in value_exprs
        for index in range(12)
    }
    return _aggregate_by_loan_period(
        performance.withColumns(value_exprs),
        year_of(F.col(MONTH)).alias("year"),
        **agg_exprs,
    )


def _unpivot_months(pivoted: DataFrame, *value_cols: str) -> DataFrame:
    """Unpivot :func:`_pivot_months` output to one row per loan and month, dropping rows whose values are all null.

    Unlike ``DataFrame.unpivot``, ``stack`` preserves the partitioning of ``pivoted``.
    """
    stack_args = []
    for index in range(12):
        stack_args += [
            F.col("year") * 12 + index,
            *(f"{name}_{index}" for name in value_cols),
        ]
    return pivoted.select(
        *LOAN_KEY, F.stack(F.lit(12), *stack_args).alias(MONTH, *value_cols)
    ).dropna(how="all", subset=value_cols)


def _monthly_state_transitions(performance: DataFrame, state: Column) -> DataFrame:
    """Return each loan's reported months with their maximum ``state`` (0 to 7), ``next_month`` and ``next_state``.

    Month and state are bit-packed into one int, and each loan's distinct values are collected and sorted. This shuffles
    a short array per loan once, whereas a monthly aggregate followed by a window shuffles a row per month twice.
    """
    packed_states = F.sort_array(F.collect_set(F.shiftleft(MONTH, _STATE_BITS) + state))
    loans = (
        filter_dated_rows(performance)
        .groupBy(LOAN_ID, AGENCY)
        .agg(packed_states.alias("marks"))
    )

    def unpack_month(packed: Column) -> Column:
        return F.shiftright(packed, _STATE_BITS)

    def is_last_of_month(packed: Column, index: Column) -> Column:
        return ~unpack_month(packed).eqNullSafe(unpack_month(F.get("marks", index + 1)))

    deduplicated = loans.withColumn("marks", F.filter("marks", is_last_of_month))
    pairs = F.arrays_zip(
        F.col("marks").alias("this"), F.slice("marks", 2, F.size("marks")).alias("next")
    )
    current_packed = F.col("this")
    next_packed = F.col("next")
    return deduplicated.select(*LOAN_KEY, F.inline_outer(pairs)).select(
        *LOAN_KEY,
        unpack_month(current_packed).alias(MONTH),
        (current_packed % 2**_STATE_BITS).alias("state"),
        unpack_month(next_packed).alias("next_month"),
        (next_packed % 2**_STATE_BITS).alias("next_state"),
    )


def aggregate_loan_months(performance: DataFrame) -> DataFrame:
    """Aggregate to one typed row per loan and month, resolving conflicting values by taking the maximum."""
    agg_exprs = {
        "source_rows": F.count("*"),
        "delinquency_months": F.max(to_bigint(STATUS)),
        "balance": F.max(to_double("cur_actual_upb")),
        "interest_rate": F.max(to_double("cur_interest_rate")),
        ZERO_BALANCE_CODE: F.max(ZERO_BALANCE_CODE),
        "in_default": F.max(CURRENT_RULE.matches()),
    }
    loan_months = _aggregate_by_loan_period(performance, **agg_exprs)
    return loan_months.select(
        *LOAN_KEY, first_day_of_month(F.col(MONTH)).alias("report_month"), *agg_exprs
    )


def portfolio_by_month(performance: DataFrame) -> DataFrame:
    """Aggregate loan count, balance, loans in default, first-time defaults and payoffs per agency and month."""
    value_exprs = {
        "balance": to_double("cur_actual_upb"),
        "in_default": CURRENT_RULE.matches(),
        "paid_off": F.col(ZERO_BALANCE_CODE) == PAID_OFF,
    }
    loan_months = _unpivot_months(_pivot_months(performance, value_exprs), *value_exprs)
    totals = loan_months.groupBy(AGENCY, MONTH).agg(
        F.count("*").alias("loans"),
        F.coalesce(F.sum("balance"), F.lit(0.0)).alias("balance"),
        F.count_if("in_default").alias("loans_in_default"),
        F.count_if("paid_off").alias("paid_off"),
    )
    # Compute first defaults from the small set of default rows to avoid a second shuffle of the full history.
    first_defaults = (
        filter_dated_rows(filter_default_rows(performance))
        .groupBy(*LOAN_KEY)
        .agg(F.min(MONTH).alias(MONTH))
    )
    return totals.join(
        first_defaults.groupBy(AGENCY, MONTH).count(), [AGENCY, MONTH], "left"
    ).select(
        AGENCY,
        first_day_of_month(F.col(MONTH)).alias("report_month"),
        "loans",
        "balance",
        "loans_in_default",
        F.coalesce("count", F.lit(0)).alias("new_defaults"),
        "paid_off",
        F.try_divide("loans_in_default", "loans").alias("default_share"),
    )


def compute_warning_signals(performance: DataFrame) -> DataFrame:
    """Compute trailing-year payment signals and a next-year label for each month before first default or closing.

    The signals use no future data. ``default_next_12m`` is null for open loans with under 12 months of follow-up.
    """
    still_open, closed, in_default = range(3)
    state = (
        F.when(CURRENT_RULE.matches(), in_default)
        .when(F.col(ZERO_BALANCE_CODE).isNull(), still_open)
        .otherwise(closed)
    )
    value_exprs = {
        "delinquency_months": to_bigint(STATUS),
        "balance": to_double("cur_actual_upb"),
        "state": state,
    }
    # Without an explicit count, Spark would coalesce partitions by their pivoted size, so tasks would sort more rows.
    num_partitions = int(
        performance.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    loan_months = _unpivot_months(
        _pivot_months(performance, value_exprs).repartition(num_partitions, LOAN_ID),
        *value_exprs,
    )
    month = F.col(MONTH)
    is_late = F.col("delinquency_months") >= 1
    cumulative_window = Window.partitionBy(LOAN_ID, AGENCY).orderBy(MONTH)
    trailing_12m_window = cumulative_window.rangeBetween(-11, 0)
    lifetime_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    signals = {
        "reported_months": F.count("*").over(trailing_12m_window).cast("int"),
        "late_months": F.count_if(is_late).over(trailing_12m_window).cast("int"),
        "worst_delinquency": F.max("delinquency_months").over(trailing_12m_window),
        "months_since_late": month
        - F.max(F.when(is_late, month)).over(cumulative_window),
    }
    months_to_event = {
        "to_default": F.min(F.when(F.col("state") == in_default, month)).over(
            lifetime_window
        )
        - month,
        "to_closing": F.min(F.when(F.col("state") == closed, month)).over(
            lifetime_window
        )
        - month,
        "to_last_report": F.max(month).over(lifetime_window) - month,
    }
    to_default, to_closing, to_last_report = map(F.col, months_to_event)
    label = F.when(to_default <= 12, DEFAULTED).when(
        (to_closing <= 12) | (to_last_report >= 12), NON_DEFAULTED
    )
    active_months = loan_months.withColumns(signals | months_to_event).filter(
        F.least(to_default, to_closing, F.lit(1)) > 0
    )
    return active_months.select(
        *LOAN_KEY,
        first_day_of_month(month).alias("report_month"),
        "delinquency_months",
        "balance",
        *signals,
        label.alias("default_next_12m"),
    )


def count_modification_outcomes(performance: DataFrame) -> DataFrame:
    """Count modified loans by 12-month outcome, per agency and year of first modification.

    Each loan gets the first matching outcome: ``redefaulted``, ``closed``, ``survived`` or, if too recent, ``pending``.
    """
    month = F.col(MONTH)
    modified_month = F.col("modified")
    agg_exprs = {
        "modified": F.min(F.when(F.col("modification") == "Y", month)),
        "defaults": F.collect_set(F.when(CURRENT_RULE.matches(), month)),
        "closings": F.collect_set(F.when(F.col(ZERO_BALANCE_CODE).isNotNull(), month)),
        "last": F.max(month),
    }
    loans = (
        filter_dated_rows(performance)
        .groupBy(LOAN_ID, AGENCY)
        .agg(*alias_columns(agg_exprs))
        .filter(modified_month.isNotNull())
    )
    outcomes = {
        "redefaulted": F.exists(
            "defaults",
            lambda event_month: (event_month - modified_month).between(1, 12),
        ),
        "closed": F.exists(
            "closings",
            lambda event_month: (event_month - modified_month).between(0, 12),
        ),
        "survived": F.col("last") - modified_month >= 12,
        "pending": F.lit(True),
    }
    counts = {"modified_loans": F.count("*")} | {
        name: F.count_if(F.col("outcome") == name) for name in outcomes
    }
    return (
        loans.withColumn("outcome", first_match(outcomes))
        .groupBy(AGENCY, year_of(modified_month).alias("modification_year"))
        .agg(*alias_columns(counts))
        .withColumn("redefault_rate", F.col("redefaulted") / F.col("modified_loans"))
    )


def find_reporting_gaps(performance: DataFrame) -> DataFrame:
    """Return one row per range of missing months between two reported months of a loan."""
    gap_start = F.col(MONTH) + 1
    gap_end = F.col("next_month") - 1
    return (
        _monthly_state_transitions(performance, F.lit(0))
        .filter(gap_start <= gap_end)
        .select(
            *LOAN_KEY,
            first_day_of_month(gap_start).alias("gap_start"),
            first_day_of_month(gap_end).alias("gap_end"),
            (gap_end - gap_start + 1).alias("missing_months"),
        )
    )


def find_delinquency_spells(performance: DataFrame) -> DataFrame:
    """Return one row per run of consecutive delinquent months, flagging if it became serious or cured the next month."""
    other, current, late, seriously_late = range(4)
    state = (
        F.when(_SERIOUSLY_LATE.matches(), seriously_late)
        .when(_LATE.matches(), late)
        .when(months_delinquent() == 0, current)
        .otherwise(other)
    )
    late_months = _monthly_state_transitions(performance, state).filter(
        F.col("state") >= late
    )
    # Gaps and islands: month minus row number is constant across consecutive months, so it identifies the spell.
    spell_id = F.col(MONTH) - F.row_number().over(
        Window.partitionBy(LOAN_ID, AGENCY).orderBy(MONTH)
    )
    is_cured = (F.col("next_month") == F.col(MONTH) + 1) & (
        F.col("next_state") == current
    )
    return (
        late_months.withColumn("run", spell_id)
        .groupBy(*LOAN_KEY, "run")
        .agg(
            first_day_of_month(F.min(MONTH)).alias("start_month"),
            first_day_of_month(F.max(MONTH)).alias("end_month"),
            F.count("*").cast("int").alias("months"),
            (F.max("state") == seriously_late).alias("serious"),
            (F.count_if(is_cured) > 0).alias("cured"),
        )
        .drop("run")
    )


def transitions(performance: DataFrame) -> DataFrame:
    """Count ``from_state`` to ``to_state`` transitions between consecutive months, per agency and ``report_year``."""
    state = (
        F.when(CURRENT_RULE.matches(), STATES.index("default"))
        .when(F.col(ZERO_BALANCE_CODE).isNotNull(), STATES.index("closed"))
        .when(months_delinquent() >= 2, STATES.index("late_60"))
        .when(months_delinquent() >= 1, STATES.index("late_30"))
        .when(months_delinquent().isNotNull(), STATES.index("current"))
        .otherwise(STATES.index("unknown"))
    )
    transition_counts = (
        _monthly_state_transitions(performance, state)
        .filter(F.col("next_month") == F.col(MONTH) + 1)
        .groupBy(
            AGENCY, year_of(F.col(MONTH)).alias("report_year"), "state", "next_state"
        )
        .count()
    )
    state_names = F.lit(list(STATES))
    return transition_counts.select(
        AGENCY,
        "report_year",
        state_names[F.col("state")].alias("from_state"),
        state_names[F.col("next_state")].alias("to_state"),
        F.col("count").alias("transitions"),
    )


def roll_rates(transition_counts: DataFrame) -> DataFrame:
    """Add ``roll_rate`` to :func:`transitions` output: each row's share of the transitions from the same state."""
    from_state_window = Window.partitionBy(AGENCY, "report_year", "from_state")
    return transition_counts.withColumn(
        "roll_rate", F.col("transitions") / F.sum("transitions").over(from_state_window)
    )


def project_defaults(
    transition_counts: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Project the default probability within each horizon, using each agency's :func:`transitions` as a Markov chain.

    Default, closed and states with no observed outgoing transitions are absorbing. Transitions to or from the unknown
    state are ignored.
    """

    def estimate_probability(start: str, end: str) -> Column:
        outgoing_count = F.when(F.col("from_state") == start, F.col("transitions"))
        return F.coalesce(
            F.sum(F.when(F.col("to_state") == end, outgoing_count))
            / F.sum(outgoing_count),
            F.lit(0.0),
        )

    def advance_one_month(default_probs: Column, _month: Column) -> Column:
        """Extend the horizon by a month: a loan either defaults directly or moves to an open state and defaults later."""
        return map_open_states(
            lambda start: F.col(start)["default"]
            + sum(F.col(start)[via] * default_probs[via] for via in OPEN_STATES)
        )

    def map_open_states(build_expr: Callable[[str], Column]) -> Column:
        return F.struct(
            *alias_columns({state: build_expr(state) for state in OPEN_STATES})
        )

    known_transitions = transition_counts.filter(
        (F.col("from_state") != "unknown") & (F.col("to_state") != "unknown")
    )
    end_states = (*OPEN_STATES, "default")
    transition_matrix = known_transitions.groupBy(AGENCY).agg(
        *alias_columns(
            {
                start: F.struct(
                    *alias_columns(
                        {end: estimate_probability(start, end) for end in end_states}
                    )
                )
                for start in OPEN_STATES
            }
        )
    )
    default_probs = F.aggregate(
        F.sequence(F.lit(1), "horizon_months"),
        map_open_states(lambda _: F.lit(0.0)),
        advance_one_month,
    )
    projections = transition_matrix.withColumn(
        "horizon_months", F.explode(F.lit(list(horizons)))
    ).withColumn("risk", default_probs)
    return (
        projections.select(AGENCY, "horizon_months", "risk.*")
        .unpivot(
            [AGENCY, "horizon_months"],
            list(OPEN_STATES),
            "start_state",
            "default_probability",
        )
        .select(AGENCY, "start_state", "horizon_months", "default_probability")
    )
