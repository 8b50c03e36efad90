import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlab.frames import create_small_dataframe, union_common_columns
from loanlab.functions.fields import (
    csv_fields,
    csv_width,
    is_blank,
    pipe_fields,
    pipe_width,
)
from loanlab.functions.months import MonthFormat, first_day_of_month, latest_value
from loanlab.functions.numbers import to_bigint, to_double, to_int
from tests.support import settings, to_sorted_tuples


def apply(spark, texts, *functions):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return [
        tuple(row)
        for row in df.select(
            *(function(F.col("text")) for function in functions)
        ).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_casts_accept_only_plain_decimals(spark, ansi):
    valid_cases = {
        "79.9": (79, 79.9),
        "-1.9": (-1, -1.9),
        " +705 ": (705, 705.0),
        "0" * 400 + "3": (3, 3.0),
        "2147483647.9": (2147483647, 2147483647.9),
        "2147483648": (None, 2147483648.0),
        "1" + "0" * 308: (None, 1e308),
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "185,000",
        "2e5",
        "NaN",
        "Infinity",
        "1d",
        "5.",
        ".5",
        "7\n",
        "\t7",
        "７",
        "9" * 400,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, valid_cases, to_int, to_double) == list(
            valid_cases.values()
        )
        assert set(apply(spark, invalid_inputs, to_int, to_bigint, to_double)) == {
            (None, None, None)
        }


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,20}(\.[0-9]{1,25})?", fullmatch=True), min_size=20
    )
)
def test_truncation_is_exact(spark, texts):
    integers = [int(Decimal(text)) for text in texts]
    assert apply(spark, texts, to_bigint) == [
        (value if -(2**63) <= value < 2**63 else None,) for value in integers
    ]


@pytest.mark.parametrize(
    "template, valid, invalid",
    [
        (
            "MM/yyyy",
            "03/2005",
            ["3/2005", "13/2005", "00/2005", "03/2005 ", "03/2005\n", "200503"],
        ),
        ("MM/01/yyyy", "03/01/2005", ["03/02/2005", "2005-03-01", "03/01/05"]),
        ("yyyyMM", "200503", ["200513", "20053", "2005031", "unknown", ""]),
    ],
)
def test_month_parsing_requires_exact_format(spark, template, valid, invalid):
    month_format = MonthFormat(template)
    results = apply(
        spark,
        [valid, None, *invalid],
        month_format.year,
        lambda text: first_day_of_month(month_format.month_number(text)),
    )
    assert results[0] == (2005, date(2005, 3, 1))
    assert set(results[1:]) == {(None, None)}


def test_latest_value_returns_max_of_most_recent_month(spark):
    rows = [
        *[
            ("tie", 1, 9),
            ("tie", 2, 3),
            ("tie", 2, 4),
            ("tie", 2, None),
            ("tie", None, 8),
        ],
        *[("unreadable", 1, 2**63 - 1), ("unreadable", 2, None)],
        *[("extreme", 1, 2**63 - 1), ("extreme", 2, -(2**63)), ("extreme", 2, None)],
        ("undated", None, 5),
    ]
    grouped = create_small_dataframe(
        spark, rows, "loan string, month int, value bigint"
    ).groupBy("loan")
    result = dict(grouped.agg(latest_value(F.col("value"), F.col("month"))).collect())
    assert result == {
        "tie": 4,
        "unreadable": None,
        "extreme": -(2**63),
        "undated": None,
    }


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é|', max_size=6), min_size=2, max_size=5), min_size=20
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply(spark, buffer.getvalue().splitlines(), csv_fields, csv_width) == [
        (r, len(r)) for r in records
    ]


def test_csv_fields_handles_unbalanced_quotes_and_large_fields(spark):
    lines = ['a"b,"open,c', '"' + 'x"",' * 100_000 + '",end']
    assert apply(spark, lines, csv_fields) == [
        (['a"b', '"open', "c"],),
        (['x",' * 100_000, "end"],),
    ]


def test_pipe_fields_splits_on_every_delimiter(spark):
    assert apply(spark, ['|"é|b"||', " "], pipe_fields, pipe_width) == [
        (["", '"é', 'b"', "", ""], 5),
        ([" "], 1),
    ]


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert (
        apply(spark, [None, "", "  ", "\t", " "], is_blank)
        == [(True,)] * 3 + [(False,)] * 2
    )


def test_union_keeps_duplicates_and_only_common_columns(spark):
    left_df = create_small_dataframe(
        spark, [(1, "x", 2)], "a int, only_here string, b int"
    )
    right_df = create_small_dataframe(
        spark, [(2, 1, "y")], "b int, a int, only_there string"
    )
    union_df = union_common_columns([left_df, right_df])
    assert (union_df.columns, to_sorted_tuples(union_df)) == (
        ["a", "b"],
        [(1, 2), (1, 2)],
    )
