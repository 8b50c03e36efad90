"""Credit loss calculations: reported loss, loss severity and expected loss."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.columns import AGENCY, LOAN_ID, LOAN_KEY, VINTAGE
from loanlab.frames import alias_columns
from loanlab.functions.months import first_day_of_month, latest_value
from loanlab.functions.numbers import to_double
from loanlab.operators.book import LoanBook
from loanlab.operators.domains import STATE
from loanlab.operators.harmonize import add_agency_column
from loanlab.operators.history import (
    MONTH,
    filter_dated_rows,
    get_loan_terms,
    report_month,
)
from loanlab.operators.labels import (
    ZERO_BALANCE_CODE,
    LIQUIDATION_CODES,
    filter_with_loan_id,
)
from loanlab.sources.layouts import FANNIE, FREDDIE, Agency
from loanlab.sources.scratch import materialize

# Code Freddie reports instead of an amount when the sale proceeds covered the full debt.
_COVERED_PROCEEDS_CODE = "C"


def reported_loss_by_vintage(records: DataFrame, performance: DataFrame) -> DataFrame:
    """Sum Freddie's reported losses per origination year. The source data stores losses as negative amounts."""
    settled = filter_with_loan_id(performance).filter(F.col("actual_loss").isNotNull())
    losses = settled.groupBy(LOAN_ID).agg(
        (-F.min(to_double("actual_loss"))).alias("loss")
    )
    vintage_totals = (
        get_loan_terms(add_agency_column(records, FREDDIE))
        .join(losses, LOAN_ID, "left")
        .groupBy(VINTAGE)
        .agg(
            F.count("*").alias("loans"),
            F.count("loss").alias("settled_loans"),
            F.coalesce(F.sum("principal"), F.lit(0.0)).alias("principal"),
            F.coalesce(F.sum("loss"), F.lit(0.0)).alias("net_loss"),
        )
    )
    return vintage_totals.withColumn("loss_rate", F.try_divide("net_loss", "principal"))


def _sum_fields(*fields: str) -> Column:
    return reduce(add, (F.coalesce(to_double(name), F.lit(0.0)) for name in fields))


def _fannie_amounts() -> dict[str, Column]:
    return {
        "last_paid_month": FANNIE.period_format.month_number(
            "last_paid_installment_date"
        ),
        "costs": _sum_fields(
            "foreclosure_costs",
            "property_preservation_repair_costs",
            "asset_recovery_costs",
            "miscellaneous_expenses",
            "associated_taxes",
        ),
        "insurance_proceeds": _sum_fields("credit_enhancement_proceeds"),
        "other_proceeds": _sum_fields(
            "repurchase_make_whole_proceeds", "other_foreclousure_proceeds"
        ),
        "reported_loss": F.lit(None).cast("double"),
    }


def _freddie_amounts() -> dict[str, Column]:
    """Normalize Freddie's amounts. Its costs are negative, and ``expenses`` already totals the itemized costs."""
    itemized_costs = _sum_fields(
        "legal_costs", "maintain_costs", "tax_insurance", "miscellaneous_expenses"
    )
    return {
        "last_paid_month": FREDDIE.period_format.month_number("ddlpi"),
        "costs": 0.0 - F.coalesce(to_double("expenses"), itemized_costs),
        "insurance_proceeds": _sum_fields("mi_recoveries"),
        "other_proceeds": _sum_fields("non_mi_recoveries"),
        "reported_loss": 0.0 - to_double("actual_loss"),
    }


def _latest_liquidations(book: LoanBook) -> DataFrame:
    """Return each liquidated loan's latest settlement in a common schema, preferring those with known sale proceeds."""

    def get_settlements(agency: Agency, amounts: dict[str, Column]) -> DataFrame:
        proceeds = to_double("net_sale_proceeds")
        common_fields = {
            "priced": proceeds.isNotNull(),
            MONTH: report_month(),
            ZERO_BALANCE_CODE: F.col(ZERO_BALANCE_CODE),
            "sale_proceeds": proceeds,
            "covered": F.col("net_sale_proceeds").eqNullSafe(_COVERED_PROCEEDS_CODE),
            "rate": to_double("cur_interest_rate"),
        }
        performance = filter_with_loan_id(
            add_agency_column(book.table(agency.performance), agency)
        )
        liquidations = performance.filter(
            F.col(ZERO_BALANCE_CODE).isin(*LIQUIDATION_CODES)
        )
        return liquidations.select(
            *LOAN_KEY,
            F.struct(*alias_columns(common_fields | amounts)).alias("settlement"),
        )

    settlements = get_settlements(FANNIE, _fannie_amounts()).unionByName(
        get_settlements(FREDDIE, _freddie_amounts())
    )
    return (
        settlements.groupBy(*LOAN_KEY)
        .agg(F.max("settlement").alias("settlement"))
        .select(*LOAN_KEY, "settlement.*")
    )


def _latest_positive_balances(performance: DataFrame) -> DataFrame:
    """Return each loan's latest positive balance. Freddie's closing row always reports zero, so it cannot be used."""
    cents = F.rint(to_double("cur_actual_upb") * 100).try_cast("bigint")
    balances = filter_with_loan_id(performance).withColumn("cents", cents)
    latest_cents = latest_value(
        F.col("cents"), F.when(F.col("cents") > 0, report_month())
    )
    return balances.groupBy(*LOAN_KEY).agg((latest_cents / 100).alias("last_balance"))


def loss_severity(book: LoanBook) -> DataFrame:
    """Compute the net loss and severity of each liquidated loan, using the same formula for both agencies.

    ``net_loss`` is ``exposure + lost_interest + costs`` minus sale, insurance and other proceeds, and ``loss_severity``
    is ``net_loss / exposure``; gains are negative. Both are null if the sale proceeds are unknown, and 0 if the
    proceeds are reported as covering the debt. Exposure is the latest positive balance, falling back to the original
    principal. Lost interest accrues at the loan's rate from the last paid month to liquidation, and is 0 if either is
    unknown. ``reported_loss`` is the agency's own figure, where available.
    """
    keys = list(LOAN_KEY)
    # Few loans are liquidated. Materialize them so Spark knows their size and can broadcast the keys if they fit.
    liquidated = materialize(_latest_liquidations(book))
    performance, records = (
        df.join(liquidated, keys, "semi") for df in (book.performance, book.records)
    )
    loans = liquidated.join(_latest_positive_balances(performance), keys, "left").join(
        get_loan_terms(records), keys, "left"
    )
    exposure = F.coalesce("last_balance", "principal")
    unpaid_months = F.greatest(F.col(MONTH) - F.col("last_paid_month"), F.lit(0))
    lost_interest = (
        exposure * F.coalesce("rate", "note_rate", F.lit(0.0)) / 1200 * unpaid_months
    )
    proceeds = (
        F.col("sale_proceeds") + F.col("insurance_proceeds") + F.col("other_proceeds")
    )
    net_loss = F.when(F.col("covered"), 0.0).otherwise(
        exposure + lost_interest + F.col("costs") - proceeds
    )
    return loans.select(
        *LOAN_KEY,
        VINTAGE,
        first_day_of_month(F.col(MONTH)).alias("liquidation_month"),
        ZERO_BALANCE_CODE,
        exposure.alias("exposure"),
        lost_interest.alias("lost_interest"),
        "costs",
        "sale_proceeds",
        "insurance_proceeds",
        "other_proceeds",
        net_loss.alias("net_loss"),
        F.try_divide(net_loss, exposure).alias("loss_severity"),
        "reported_loss",
    )


def expected_losses(loans: DataFrame, book: LoanBook) -> DataFrame:
    """Compute expected loss (default probability * loss severity * balance) per agency and state.

    ``loans`` has one row per loan with its state, ``original_upb`` and ``probability``. Each loan uses its latest
    non-negative reported balance, falling back to its original principal. The probability is weighted by balance.
    Severity is computed over all of the agency's liquidations with a known loss, and is null if there are none.
    """
    monthly_balances = filter_dated_rows(book.performance).select(
        *LOAN_KEY, MONTH, to_double("cur_actual_upb").alias("balance")
    )
    latest_balance = F.max(F.struct(MONTH, "balance"))["balance"].alias("balance")
    balances = (
        monthly_balances.filter(F.col("balance") >= 0)
        .groupBy(*LOAN_KEY)
        .agg(latest_balance)
    )

    balance = F.coalesce("balance", F.greatest("original_upb", F.lit(0)).cast("double"))
    probability = F.coalesce(
        F.try_divide(F.sum(balance * F.col("probability")), F.sum(balance)), F.lit(0.0)
    )
    state_totals = (
        loans.join(balances, list(LOAN_KEY), "left")
        .groupBy(AGENCY, STATE)
        .agg(
            F.count("*").alias("loans"),
            F.sum(balance).alias("balance"),
            probability.alias("default_probability"),
        )
    )
    settled = loss_severity(book).filter(F.col("net_loss").isNotNull())
    severities = settled.groupBy(AGENCY).agg(
        F.try_divide(F.sum("net_loss"), F.sum("exposure")).alias("severity")
    )
    expected_loss = F.col("default_probability") * F.col("severity") * F.col("balance")
    return state_totals.join(severities, AGENCY, "left").withColumn(
        "expected_loss", expected_loss
    )
