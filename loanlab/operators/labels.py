"""Default definitions and loan labeling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.columns import AGENCY, DEFAULTED, NON_DEFAULTED, LABEL, LOAN_ID, LOAN_KEY
from loanlab.frames import alias_columns
from loanlab.functions.numbers import to_bigint, to_double
from loanlab.operators.joins import lookup_join

STATUS = "cur_delinquency"
ZERO_BALANCE_CODE = "zero_balance_code"

REPOSSESSED = "R"
PAID_OFF = "01"
# Zero balance codes of loans that ended in a sale of the property or the note.
LIQUIDATION_CODES = ("02", "03", "09", "15")


def months_delinquent() -> Column:
    """Parse the delinquency status as a number; null for non-numeric codes. Skips parsing for the common case ``0``."""
    return F.when(F.col(STATUS) == "0", 0.0).otherwise(to_double(STATUS))


@dataclass(frozen=True)
class DefaultRule:
    """Default criteria for a monthly row: at least ``months`` delinquent, or a listed status or closing code."""

    months: int = 3
    statuses: tuple[str, ...] = ()
    closing_codes: tuple[str, ...] = ()

    def matches(self) -> Column:
        """Return a non-null default flag. Null and unparseable fields match no condition."""
        is_default = (
            (months_delinquent() >= self.months)
            | F.col(STATUS).isin(*self.statuses)
            | F.col(ZERO_BALANCE_CODE).isin(*self.closing_codes)
        )
        return F.coalesce(is_default, F.lit(False))


CURRENT_RULE = DefaultRule(
    statuses=(REPOSSESSED,), closing_codes=(*LIQUIDATION_CODES, "16")
)
OLDER_RULE = DefaultRule(statuses=(REPOSSESSED,), closing_codes=LIQUIDATION_CODES)
RULES = {
    "delinquency_only": DefaultRule(),
    "older": OLDER_RULE,
    "current": CURRENT_RULE,
}


def filter_with_loan_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null loan ID."""
    return df.filter(F.col(LOAN_ID).isNotNull())


def filter_default_rows(
    performance: DataFrame, rule: DefaultRule = CURRENT_RULE
) -> DataFrame:
    """Keep monthly rows that have a loan ID and are in default under ``rule``."""
    return filter_with_loan_id(performance).filter(rule.matches())


def get_defaulted_loan_keys(
    performance: DataFrame,
    rule: DefaultRule = CURRENT_RULE,
    keys: Sequence[str] = LOAN_KEY,
) -> DataFrame:
    """Return the distinct keys of loans that ever defaulted, including those that later cured."""
    return filter_default_rows(performance, rule).select(*keys).distinct()


def label_records(
    records: DataFrame, defaulted_keys: DataFrame, label_col: str = LABEL
) -> DataFrame:
    """Label each loan record Y if its key is in ``defaulted_keys``, otherwise N."""
    labeled = lookup_join(
        records,
        defaulted_keys.withColumn(label_col, F.lit(DEFAULTED)),
        defaulted_keys.columns,
    )
    return labeled.fillna({label_col: NON_DEFAULTED})


def label_with_orphans(
    records: DataFrame, defaulted_keys: DataFrame, label_col: str = LABEL
) -> DataFrame:
    """Apply :func:`label_records` and add a row with only the key and a Y label for each defaulted loan with no record.

    This is a full outer join, written as two left joins because Spark can neither broadcast a full outer join nor split
    its skewed keys. The second is not an anti join, which Spark would push into ``defaulted_keys``, computing it twice.
    """
    keys = defaulted_keys.columns
    record_keys = records.select(*keys).distinct().withColumn("recorded", F.lit(True))
    unmatched_keys = defaulted_keys.join(record_keys, keys, "left").filter(
        F.col("recorded").isNull()
    )
    orphans = unmatched_keys.select(*keys, F.lit(DEFAULTED).alias(label_col))
    return label_records(records, defaulted_keys, label_col).unionByName(
        orphans, allowMissingColumns=True
    )


def filter_active_non_defaulted(
    records: DataFrame, performance: DataFrame
) -> DataFrame:
    """Keep records of loans that have neither defaulted nor closed, including loans with no performance history."""
    defaulted_or_closed = filter_with_loan_id(performance).filter(
        CURRENT_RULE.matches() | F.col(ZERO_BALANCE_CODE).isNotNull()
    )
    return lookup_join(
        records, defaulted_or_closed.select(*LOAN_KEY).distinct(), LOAN_KEY, "anti"
    )


def compare_default_rules(
    performance: DataFrame, rules: Mapping[str, DefaultRule]
) -> DataFrame:
    """Compute loan count, default count and default rate per agency and rule in a single pass over the history."""
    default_flags = alias_columns(
        {name: F.max(rule.matches()) for name, rule in rules.items()}
    )
    loans = filter_with_loan_id(performance).groupBy(*LOAN_KEY).agg(*default_flags)
    totals = loans.groupBy(AGENCY).agg(
        F.count("*").alias("loans"),
        *alias_columns({name: F.count_if(name) for name in rules}),
    )
    return totals.unpivot(
        [AGENCY, "loans"], list(rules), "rule_name", "defaults"
    ).select(
        AGENCY,
        "rule_name",
        "loans",
        "defaults",
        F.try_divide("defaults", "loans").alias("default_rate"),
    )


def loan_ages(performance: DataFrame) -> DataFrame:
    """Return each loan's ``first_default_age``, ``last_age`` and ``closing_age`` in months, and a ``closed`` flag."""
    age = to_bigint("loan_age")
    is_closed = F.col(ZERO_BALANCE_CODE).isNotNull()
    return (
        filter_with_loan_id(performance)
        .groupBy(*LOAN_KEY)
        .agg(
            F.min(F.when(CURRENT_RULE.matches(), age)).alias("first_default_age"),
            F.max(age).alias("last_age"),
            F.min(F.when(is_closed, age)).alias("closing_age"),
            F.max(is_closed).alias("closed"),
        )
    )


def label_within_horizon(performance: DataFrame, months: int) -> DataFrame:
    """Label whether each loan defaulted in its first ``months``; null if censored (still open, horizon not reached)."""
    is_fully_observed = (F.col("last_age") >= months) | F.col("closed")
    label = F.when(F.col("first_default_age") <= months, DEFAULTED).when(
        is_fully_observed, NON_DEFAULTED
    )
    return loan_ages(performance).select(
        *LOAN_KEY, "first_default_age", "last_age", label.alias(f"default_{months}m")
    )
