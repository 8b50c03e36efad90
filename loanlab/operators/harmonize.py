"""Standardise codes and data types across both agencies' loan records."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.columns import AGENCY, LOAN_ID, LOAN_NUMERIC_COLUMNS, VINTAGE
from loanlab.functions.numbers import to_double, to_int
from loanlab.sources.layouts import FANNIE, FREDDIE, Agency

UNKNOWN = "U"
BORROWERS = "number_of_borrowers"

# Freddie's sentinel values for unknown codes and unknown numbers.
UNKNOWN_CODES = ("9", "99")
UNKNOWN_NUMBERS = ("999", "9999", "000")

# Exact-match replacements, as {column: {old value: new value}}.
Replacements = Mapping[str, Mapping[str, str | None]]

_CODE_SENTINELS = dict.fromkeys(UNKNOWN_CODES, UNKNOWN)
_NUMBER_SENTINELS = dict.fromkeys(UNKNOWN_NUMBERS)

# Replaces sentinels in every column, so a valid loan-to-value ratio of 99 is also lost.
SENTINELS_EVERYWHERE: Replacements = {
    **dict.fromkeys(FREDDIE.loans.fields, _CODE_SENTINELS | _NUMBER_SENTINELS),
    BORROWERS: dict.fromkeys((*UNKNOWN_CODES, UNKNOWN), "1") | _NUMBER_SENTINELS,
}

# Replaces sentinels only in columns where they cannot be valid values.
SENTINELS_BY_COLUMN: Replacements = {
    "credit_score": dict.fromkeys(UNKNOWN_CODES + UNKNOWN_NUMBERS),
    **dict.fromkeys(
        ("original_dti", "original_ltv", "original_cltv"), {"999": None, "9999": None}
    ),
    "mip": {"000": None, "999": None},
    "number_of_units": dict.fromkeys(UNKNOWN_CODES),
    BORROWERS: dict.fromkeys(UNKNOWN_CODES, "1"),
    **dict.fromkeys(
        (
            "first_time_homebuyer_flag",
            "occupancy_status",
            "loan_purpose",
            "property_type",
            "channel",
        ),
        _CODE_SENTINELS,
    ),
}

# Fannie has no channel code for an unspecified third party (T), and does not zero-pad the borrower count.
_FREDDIE_CODES: Replacements = {
    "channel": {"T": UNKNOWN},
    BORROWERS: {"01": "1", "02": "2"},
}


def add_agency_column(df: DataFrame, agency: Agency) -> DataFrame:
    """Add the agency name as the first column."""
    return df.select(F.lit(agency.name).alias(AGENCY), "*")


def add_vintage(records: DataFrame, agency: Agency) -> DataFrame:
    """Add the origination year, derived from the first payment date because it is the only date both agencies report."""
    return records.withColumn(
        VINTAGE, agency.first_payment_format.year("first_payment_date")
    )


def _replacement_expr(name: str, mapping: Mapping[str, str | None]) -> Column:
    """Build a CASE WHEN expression with one condition per replacement value, each matched against the original string.

    With 26 columns, generated code size matters because the JVM does not JIT-compile very long methods.
    ``find_in_set`` generates less code than ``isin``, and chained ``DataFrame.replace`` calls would generate far more.
    """
    result = F.col(name)
    for new_value in dict.fromkeys(mapping.values()):
        old_values = [
            old_value for old_value, target in mapping.items() if target == new_value
        ]
        if any("," in old_value for old_value in old_values):
            raise ValueError(
                f"values to replace in {name} must not hold a comma: {old_values}"
            )
        result = F.when(
            F.find_in_set(name, F.lit(",".join(old_values))) > 0, new_value
        ).otherwise(result)
    return result


def replace_values(records: DataFrame, *replacements: Replacements) -> DataFrame:
    """Apply per-column replacements, each matched exactly against the full original value."""
    merged = defaultdict(dict)
    for by_column in replacements:
        for name, mapping in by_column.items():
            merged[name].update(mapping)
    return records.withColumns(
        {
            name: _replacement_expr(name, merged[name])
            for name in records.columns
            if name in merged
        }
    )


def recode_fannie(records: DataFrame) -> DataFrame:
    """Standardise Fannie codes, leaving numbers as strings. The borrower count becomes 1, or 2 for "two or more"."""
    borrowers = F.when(to_double(BORROWERS) >= 2, "2").otherwise("1")
    return add_agency_column(
        add_vintage(records, FANNIE).withColumn(BORROWERS, borrowers), FANNIE
    )


def recode_freddie(
    records: DataFrame, sentinels: Replacements = SENTINELS_EVERYWHERE
) -> DataFrame:
    """Standardise Freddie codes, leaving numbers as strings. Loan purpose N (no-cash-out refinance) becomes R."""
    recoded = replace_values(add_vintage(records, FREDDIE), sentinels, _FREDDIE_CODES)
    return add_agency_column(
        recoded.withColumn(
            "loan_purpose", F.replace("loan_purpose", F.lit("N"), F.lit("R"))
        ),
        FREDDIE,
    )


def parse_numeric_column(name: str) -> Column:
    """Parse a string column as a double if it is an interest rate, otherwise as an int."""
    return to_double(name) if name.endswith("interest_rate") else to_int(name)


def convert_numbers(
    df: DataFrame, columns: Sequence[str] = LOAN_NUMERIC_COLUMNS
) -> DataFrame:
    """Cast string columns to numeric types. Values that are not plain decimals become null."""
    return df.withColumns({name: parse_numeric_column(name) for name in columns})


def add_id_vintage(records: DataFrame) -> DataFrame:
    """Add the year and quarter parsed from a Freddie ID, e.g. 07 and Q2 from ``F107Q2000314``; null for other IDs."""
    is_freddie_id = F.col(LOAN_ID).rlike(r"\A[A-Z][0-9]{3}Q[1-4]")
    return records.withColumns(
        {
            "origination_year": F.when(is_freddie_id, F.substring(LOAN_ID, 3, 2)),
            "origination_q": F.when(is_freddie_id, F.substring(LOAN_ID, 5, 2)),
        }
    )


def replace_spaces(df: DataFrame) -> DataFrame:
    """Replace spaces with underscores in the values of all string columns."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.replace(name, F.lit(" "), F.lit("_")) for name in string_cols}
    )
