"""Valid ranges and codes for each feature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE = "property_state"
REGION = "region_name"

# Inclusive (min, max) bounds.
VALID_RANGES = {
    "credit_score": (301, 850),
    "original_ltv": (6, 105),
    "original_dti": (0, 65),
    "mip": (0, 55),
    "number_of_units": (1, 4),
    "number_of_borrowers": (1, 2),
}
# Valid codes, which must match exactly.
VALID_CODES = {
    "property_type": ("SF", "CO", "CP", "MH", "PU"),
    "occupancy_status": ("P", "I", "S"),
    "first_time_homebuyer_flag": ("Y", "N"),
}
# The agencies report a rounded principal. Applicant amounts do not have to be rounded.
ROUNDING = {"original_upb": 1000}
RESTRICTED_COLUMNS = (*VALID_RANGES, *ROUNDING, *VALID_CODES, STATE)


def add_region(df: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add each row's region, or null for an unlisted state. The lookup is broadcast as it has only about 50 rows."""
    return df.join(F.broadcast(state_codes), STATE, "left").select(*df.columns, REGION)


def in_domain(column: str, value: Column) -> Column:
    """Check whether ``value`` is valid for ``column``; never true for null. States require :func:`add_region` first."""
    if column in VALID_RANGES:
        return value.between(*VALID_RANGES[column])
    if column in VALID_CODES:
        return value.isin(*VALID_CODES[column])
    return (F.col(REGION) if column == STATE else value).isNotNull()
