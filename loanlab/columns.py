"""Column names shared across the library's tables."""

AGENCY = "agency_name"
LOAN_ID = "loan_seq_no"
LOAN_KEY = (AGENCY, LOAN_ID)
VINTAGE = "originate_year"

LABEL = "serious_delinquency"
EXPORT_LABEL = "default_flag"
DEFAULTED = "Y"
NON_DEFAULTED = "N"

MODEL_NAME = "model_name"

# Frequency weight: the number of records each row represents.
WEIGHT = "weight"

INTEREST_RATE = "original_interest_rate"

# Model inputs in feature vector order. The interest rate is a double; the other numeric features are ints.
NUMERIC_FEATURES = (
    "original_dti",
    "credit_score",
    "original_upb",
    "mip",
    "number_of_units",
    "original_ltv",
    INTEREST_RATE,
)
CATEGORICAL_FEATURES = (
    "loan_purpose",
    "number_of_borrowers",
    "channel",
    "occupancy_status",
    "first_time_homebuyer_flag",
    "property_state",
    "property_type",
)

# Numeric fields of a loan record.
LOAN_NUMERIC_COLUMNS = (
    *NUMERIC_FEATURES,
    "number_of_borrowers",
    "original_cltv",
    "original_loan_term",
)

# Fields that both agencies report but no model uses.
DESCRIPTIVE_COLUMNS = (
    "original_cltv",
    "original_loan_term",
    "product_type",
    "postal_code",
    "seller_name",
    "first_payment_date",
)

MODEL_COLUMNS = (*LOAN_KEY, VINTAGE, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
TRAINING_COLUMNS = (*MODEL_COLUMNS, LABEL)
