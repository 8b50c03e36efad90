"""Unified access to the raw tables of both agencies."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanlab.frames import union_common_columns
from loanlab.operators.harmonize import (
    SENTINELS_EVERYWHERE,
    Replacements,
    convert_numbers,
    recode_fannie,
    recode_freddie,
    add_agency_column,
)
from loanlab.sources.layouts import AGENCIES, FANNIE, FREDDIE, Layout
from loanlab.sources.tables import read_table


@dataclass(frozen=True)
class LoanBook:
    """The four agency tables. ``table`` returns the raw DataFrame for a layout, regardless of the data source."""

    table: Callable[[Layout], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LoanBook":
        """Create a loan book backed by the agency tables in ``data_dir``."""
        return cls(lambda layout: read_table(spark, data_dir, layout.name))

    @cached_property
    def records(self) -> DataFrame:
        """Raw loan records of both agencies, tagged by agency and unioned on their common columns."""
        return union_common_columns(
            add_agency_column(self.table(agency.loans), agency) for agency in AGENCIES
        )

    @cached_property
    def performance(self) -> DataFrame:
        """Raw monthly performance rows of both agencies, tagged by agency and unioned on their common columns."""
        return union_common_columns(
            add_agency_column(self.table(agency.performance), agency)
            for agency in AGENCIES
        )

    def recoded_records(
        self, sentinels: Replacements = SENTINELS_EVERYWHERE
    ) -> DataFrame:
        """Return loan records with standardised codes, leaving numeric columns as strings."""
        fannie = self.table(FANNIE.loans)
        freddie = self.table(FREDDIE.loans)
        return union_common_columns(
            [recode_fannie(fannie), recode_freddie(freddie, sentinels)]
        )

    def harmonized_records(
        self, sentinels: Replacements = SENTINELS_EVERYWHERE
    ) -> DataFrame:
        """Return loan records with standardised codes and data types."""
        return convert_numbers(self.recoded_records(sentinels))
