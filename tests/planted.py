"""Small synthetic loan tables with a known default model, for testing jobs that have no SQL equivalent."""

import math
import random

from loanlab.columns import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from loanlab.sources.layouts import TRAINING_EXPORT

STATES = ("CA", "NY", "TX", "WY")

# Each override is merged into a base loan to produce an edge-case row.
EDGE_CASE_OVERRIDES = (
    {},
    {"credit_score": None},
    {"credit_score": 1},
    {"original_interest_rate": math.nan},
    {"original_interest_rate": math.inf},
    {"property_state": "ca "},
    {"property_type": ""},
    {"channel": None},
    {LABEL: "y"},
)


def generate_synthetic_loans(count):
    """Yield loans whose default risk falls steeply with credit score, rises with LTV, and ignores other features."""
    rng = random.Random(11)
    for index in range(count):
        score = rng.randrange(560, 830)
        ltv = rng.randrange(40, 98)
        log_odds = -2.5 - (score - 700) / 55 + (ltv - 70) / 22
        yield {
            "agency_name": rng.choice(["fannie", "freddie"]),
            "loan_seq_no": f"L{index}",
            "originate_year": rng.randrange(2006, 2012),
            "original_dti": rng.randrange(10, 60),
            "credit_score": score,
            "original_upb": rng.randrange(50, 500) * 1000,
            "mip": rng.choice([0, 12, 25]),
            "number_of_units": rng.choice([1, 1, 2]),
            "original_ltv": ltv,
            "original_interest_rate": rng.randrange(24, 64) / 8,
            "loan_purpose": rng.choice("PCR"),
            "number_of_borrowers": rng.choice([1, 2]),
            "channel": rng.choice("RBC"),
            "occupancy_status": rng.choice("PIS"),
            "first_time_homebuyer_flag": rng.choice("YN"),
            "property_state": rng.choice(STATES[:-1]),
            "property_type": rng.choice(["SF", "CO"]),
            LABEL: "Y" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "N",
        }


def text(value):
    return None if value is None else str(value)


def export_line(loan):
    return ",".join(
        text(loan.get(name, loan[LABEL])) or "" for name in TRAINING_EXPORT.fields
    )


def agency_tables(loans, agency, first_payment_format):
    """Build an agency's loan records and one monthly performance row per loan.

    Defaulted loans are marked delinquent, and about a third of all loans are closed with a zero balance code.
    """
    loan_records, performance_rows = [], []
    for loan in loans:
        if loan["agency_name"] == agency:
            record = {
                name: text(loan[name])
                for name in ("loan_seq_no", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
            }
            loan_records.append(
                record
                | {
                    "first_payment_date": first_payment_format.format(
                        loan["originate_year"]
                    )
                }
            )
            delinquency = "3" if loan[LABEL] == "Y" else "0"
            zero_balance_code = "01" if loan["mip"] == 12 else None
            performance_rows.append(
                {
                    "loan_seq_no": loan["loan_seq_no"],
                    "cur_delinquency": delinquency,
                    "zero_balance_code": zero_balance_code,
                }
            )
    return loan_records, performance_rows
