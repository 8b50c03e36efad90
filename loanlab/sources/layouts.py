"""File layouts for the two agencies and the training export."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlab.columns import AGENCY, LOAN_ID
from loanlab.functions.fields import csv_fields, csv_width, pipe_fields, pipe_width
from loanlab.functions.months import MonthFormat


@dataclass(frozen=True)
class Layout:
    """The positional schema of a headerless delimited file."""

    name: str
    glob: str
    fields: tuple[str, ...]
    split: Callable[[Column], Column] = pipe_fields
    width: Callable[[Column], Column] = pipe_width

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns: the loan ID, plus the reporting period for monthly layouts."""
        return tuple(name for name in (LOAN_ID, "report_period") if name in self.fields)


@dataclass(frozen=True)
class Agency:
    """A publisher of loan records and monthly performance data."""

    name: str
    loans: Layout
    performance: Layout
    first_payment_format: MonthFormat
    period_format: MonthFormat


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# The glob pattern and field names of each layout. Fields are listed in file order.
FANNIE_ACQUISITION = Layout(
    "fannie_acquisition",
    "fannie/Acquisition*.txt",
    _split_names("""
        loan_seq_no channel seller_name original_interest_rate original_upb original_loan_term origination_date
        first_payment_date original_ltv original_cltv number_of_borrowers original_dti credit_score
        first_time_homebuyer_flag loan_purpose property_type number_of_units occupancy_status property_state
        postal_code mip product_type co_borrower_credit_score mortgage_insurance_type relocation_mortgage_indicator
    """),
)
FANNIE_PERFORMANCE = Layout(
    "fannie_performance",
    "fannie/Performance*.txt",
    _split_names("""
        loan_seq_no report_period servicer_name cur_interest_rate cur_actual_upb loan_age mon_to_maturity
        adjusted_mon_to_maturity maturity_date msa cur_delinquency modification zero_balance_code zero_balance_date
        last_paid_installment_date foreclosure_date disposition_date foreclosure_costs
        property_preservation_repair_costs asset_recovery_costs miscellaneous_expenses associated_taxes
        net_sale_proceeds credit_enhancement_proceeds repurchase_make_whole_proceeds other_foreclousure_proceeds
        non_interest_bearing_upb principal_forgiveness_amount repurchase_make_whole_proceeds_flag
        foreclousure_principle_write_off_amount servicing_activity_indicator
    """),
)
FREDDIE_ORIGINATION = Layout(
    "freddie_origination",
    "freddie/historical_data1_Q*.txt",
    _split_names("""
        credit_score first_payment_date first_time_homebuyer_flag maturity_date msa mip number_of_units
        occupancy_status original_cltv original_dti original_upb original_ltv original_interest_rate channel
        prepayment_penalty_flag product_type property_state property_type postal_code loan_seq_no loan_purpose
        original_loan_term number_of_borrowers seller_name servicer_name super_conforming_flag
    """),
)
FREDDIE_PERFORMANCE = Layout(
    "freddie_performance",
    "freddie/historical_data1_time_Q*.txt",
    _split_names("""
        loan_seq_no report_period cur_actual_upb cur_delinquency loan_age mon_to_maturity repurchase modification
        zero_balance_code zero_balance_date cur_interest_rate cur_deferred_upb ddlpi mi_recoveries net_sale_proceeds
        non_mi_recoveries expenses legal_costs maintain_costs tax_insurance miscellaneous_expenses actual_loss
        modification_cost step_modification deferred_payment_modification estimated_ltv
    """),
)
TRAINING_EXPORT = Layout(
    "training_export",
    "training/*.csv",
    _split_names("""
        loan_purpose channel original_ltv occupancy_status original_dti original_upb number_of_borrowers
        first_time_homebuyer_flag originate_year mip property_state number_of_units agency_name
        original_interest_rate credit_score property_type default_flag
    """),
    split=csv_fields,
    width=csv_width,
)

# Applicant files have a header row, so their columns are resolved by name rather than by position.
APPLICANT_GLOB = "applicants/*.csv"
APPLICANT_COLUMNS = _split_names("""
    first_name last_name loan_purpose channel original_ltv occupancy_status original_dti original_upb
    number_of_borrowers first_time_homebuyer_flag mip property_state number_of_units original_interest_rate
    credit_score property_type
""")

# Input fields of the application form.
FORM_FIELDS = _split_names("""
    first_name last_name credit_score interest_rate ltv dti upb mip number_of_units number_of_borrowers
    property_state property_type occupancy_status first_buyer
""")

FANNIE = Agency(
    "fannie",
    FANNIE_ACQUISITION,
    FANNIE_PERFORMANCE,
    MonthFormat("MM/yyyy"),
    MonthFormat("MM/01/yyyy"),
)
FREDDIE = Agency(
    "freddie",
    FREDDIE_ORIGINATION,
    FREDDIE_PERFORMANCE,
    MonthFormat("yyyyMM"),
    MonthFormat("yyyyMM"),
)
AGENCIES = (FANNIE, FREDDIE)
AGENCY_LAYOUTS = (
    FANNIE_ACQUISITION,
    FANNIE_PERFORMANCE,
    FREDDIE_ORIGINATION,
    FREDDIE_PERFORMANCE,
)


def per_agency(build_expr: Callable[[Agency], Column]) -> Column:
    """Return a column that evaluates the expression for each row's agency.

    On a union of agency-tagged tables, Spark constant-folds the condition, so each scan evaluates only its own branch.
    """
    return F.when(F.col(AGENCY) == FANNIE.name, build_expr(FANNIE)).when(
        F.col(AGENCY) == FREDDIE.name, build_expr(FREDDIE)
    )
