"""Expressions for parsing and working with calendar months.

Months are represented as a *month number*, ``12 * year + month - 1``, so consecutive months differ by one.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MonthFormat:
    """A fixed-width month format, such as ``MM/yyyy``. Only exact matches are valid."""

    template: str

    def matches(self, text: Column | str) -> Column:
        """Check whether the text is a valid month in this format. Returns null for null input."""
        pattern = self.template.replace("yyyy", "[0-9]{4}").replace(
            "MM", "(?:0[1-9]|1[0-2])"
        )
        return F.rlike(text, F.lit(rf"\A{pattern}\z"))

    def year(self, text: Column | str) -> Column:
        """Extract the year, or return null if the text is not a valid month."""
        return F.when(self.matches(text), self._part(text, "yyyy"))

    def month_number(self, text: Column | str) -> Column:
        """Parse the month number, or return null if the text is not a valid month."""
        return F.when(
            self.matches(text),
            self._part(text, "yyyy") * 12 + self._part(text, "MM") - 1,
        )

    def _part(self, text: Column | str, specifier: str) -> Column:
        return F.substring(
            text, self.template.index(specifier) + 1, len(specifier)
        ).try_cast("int")


def year_of(month_number: Column) -> Column:
    """Return the calendar year of a month number."""
    return F.floor(month_number / 12).cast("int")


def first_day_of_month(month_number: Column) -> Column:
    """Convert a month number to the date of the month's first day."""
    return F.make_date(year_of(month_number), month_number % 12 + 1, F.lit(1))


def latest_value(value: Column, month_number: Column) -> Column:
    """Aggregate to the maximum bigint ``value`` in the latest month, or null if that month has only nulls.

    ``max(struct(month, value))`` is equivalent but forces a sort aggregate. Packing both into one decimal allows a
    hash aggregate.
    """
    multiplier = F.lit(Decimal(2**65))
    return F.max_by(
        value, month_number * multiplier + F.coalesce(value, F.lit(Decimal(-(2**64))))
    )
