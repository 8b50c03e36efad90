"""Generic DataFrame reshaping helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns, in any order."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_common_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames on their common columns, using the first DataFrame's column order."""
    dfs = list(dfs)
    common_cols = [
        name for name in dfs[0].columns if all(name in df.columns for df in dfs)
    ]
    return union_all(df.select(*common_cols) for df in dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the key of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    exprs: Mapping[str, Column],
    var_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``exprs`` to long format, with each entry's key in ``var_col`` and its value in ``value_col``."""
    wide_df = df.select(*id_cols, F.struct(*alias_columns(exprs)).alias("melted"))
    return wide_df.unpivot(
        list(id_cols),
        [F.col("melted")[key].alias(key) for key in exprs],
        var_col,
        value_col,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few summary rows. Using Arrow embeds them in the plan, so reads launch no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
