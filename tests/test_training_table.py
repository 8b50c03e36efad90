"""Tests for harmonising, labelling and cleaning loans, with manually computed expected results."""

from collections import Counter

import pytest

from loanlab.frames import create_small_dataframe
from loanlab.operators import labels
from loanlab.plans import ingest, labeling, records, training_table
from loanlab.sources.tables import read_training_loans
from tests.support import add_rows, assert_same_rows, to_sorted_tuples

SHARED_FIELDS = {
    "credit_score": "700",
    "original_dti": "30",
    "original_upb": "100000",
    "original_ltv": "80",
    "original_interest_rate": "5.5",
    "number_of_units": "1",
    "loan_purpose": "P",
    "channel": "R",
    "occupancy_status": "P",
    "first_time_homebuyer_flag": "N",
    "property_state": "CA",
    "property_type": "SF",
}


def make_fannie_loan(loan_id, **overrides):
    return (
        SHARED_FIELDS
        | {"loan_seq_no": loan_id, "first_payment_date": "01/2005"}
        | overrides
    )


def make_freddie_loan(loan_id, **overrides):
    return (
        SHARED_FIELDS
        | {
            "loan_seq_no": loan_id,
            "first_payment_date": "200509",
            "number_of_borrowers": "01",
        }
        | overrides
    )


def make_performance_row(loan_id, delinquency_status, zero_balance_code=None):
    return {
        "loan_seq_no": loan_id,
        "cur_delinquency": delinquency_status,
        "zero_balance_code": zero_balance_code,
    }


def write_loan_book(
    data_dir,
    fannie_loans=(),
    fannie_performance=(),
    freddie_loans=(),
    freddie_performance=(),
):
    return add_rows(
        data_dir,
        fannie_acquisition=fannie_loans,
        fannie_performance=fannie_performance,
        freddie_origination=freddie_loans,
        freddie_performance=freddie_performance,
    )


def test_default_rules(spark):
    # (delinquency status, zero balance code) -> expected matches for the delinquency-only, legacy and current rules.
    cases = {
        **dict.fromkeys(
            [("3", None), ("03", None), (" 4.0", "01"), ("10", None)],
            (True, True, True),
        ),
        **dict.fromkeys(
            [("R", None), ("0", "02"), ("X", "03"), (None, "09"), ("1", "15")],
            (False, True, True),
        ),
        ("0", "16"): (False, False, True),
        **dict.fromkeys(
            [("2.9", "2"), ("r", "03 "), ("XX", "06"), (None, None), ("0", "01")],
            (False, False, False),
        ),
    }
    performance_df = create_small_dataframe(
        spark, list(cases), "cur_delinquency string, zero_balance_code string"
    )
    rule_matches = performance_df.select(
        *(rule.matches() for rule in labels.RULES.values())
    ).collect()
    assert [tuple(row) for row in rule_matches] == list(cases.values())


def test_fannie_borrower_count_is_normalized_to_one_or_two(spark, tmp_path):
    loans = [
        make_fannie_loan(str(i), number_of_borrowers=raw_count)
        for i, raw_count in enumerate(["1", "3", None, "x", "1.9", "2.0"])
    ]
    harmonized_df = records.harmonize_fannie(
        spark, write_loan_book(tmp_path, loans)
    ).orderBy("loan_seq_no")
    assert [row.number_of_borrowers for row in harmonized_df.collect()] == [
        1,
        2,
        1,
        1,
        1,
        2,
    ]


def test_freddie_sentinels_are_replaced_globally_or_by_column(spark, tmp_path):
    loans = [
        make_freddie_loan(
            "a",
            original_ltv="99",
            mip="9",
            channel="T",
            loan_purpose="N",
            number_of_borrowers="99",
        ),
        make_freddie_loan(
            "b",
            original_ltv="999",
            mip="000",
            channel="9",
            loan_purpose="9",
            number_of_borrowers="03",
        ),
        make_freddie_loan(
            "c",
            original_ltv=" 99",
            mip="0",
            channel="t",
            loan_purpose="n",
            number_of_borrowers=None,
        ),
    ]
    data_dir = write_loan_book(tmp_path, freddie_loans=loans)
    columns = [
        "loan_seq_no",
        "original_ltv",
        "mip",
        "channel",
        "loan_purpose",
        "number_of_borrowers",
    ]
    common_expected_rows = [
        ("b", None, None, "U", "U", 3),
        ("c", 99, 0, "t", "n", None),
    ]
    global_df = records.harmonize_freddie(spark, data_dir)
    by_column_df = records.harmonize_freddie_by_column(spark, data_dir)
    assert to_sorted_tuples(global_df.select(columns)) == [
        ("a", None, None, "U", "R", 1),
        *common_expected_rows,
    ]
    assert to_sorted_tuples(by_column_df.select(columns)) == [
        ("a", 99, 9, "U", "R", 1),
        *common_expected_rows,
    ]


def test_labeling_matches_within_agency_and_keeps_orphan_defaults(spark, tmp_path):
    data_dir = write_loan_book(
        tmp_path,
        [
            make_fannie_loan("cured"),
            make_fannie_loan("cured"),
            make_fannie_loan("no history"),
            make_fannie_loan(None),
        ],
        [
            make_performance_row("cured", "3"),
            make_performance_row("cured", "0"),
            make_performance_row("orphan", "R"),
            make_performance_row("clean orphan", "0"),
            make_performance_row(None, "9"),
        ],
        [make_freddie_loan("cured")],
    )
    labeled_df = labeling.labeled_loans(spark, data_dir)
    assert to_sorted_tuples(
        labeled_df.select(
            "agency_name", "loan_seq_no", "originate_year", "serious_delinquency"
        )
    ) == [
        ("fannie", None, 2005, "N"),
        ("fannie", "cured", 2005, "Y"),
        ("fannie", "cured", 2005, "Y"),
        ("fannie", "no history", 2005, "N"),
        ("fannie", "orphan", None, "Y"),
        ("freddie", "cured", 2005, "N"),
    ]


def test_build_computes_median_before_dropping_incomplete_rows_and_is_idempotent(
    spark, tmp_path
):
    data_dir = write_loan_book(
        tmp_path,
        [
            make_fannie_loan("a", credit_score="600", original_dti=None),
            make_fannie_loan("b", credit_score="720"),
            make_fannie_loan("c", mip="25"),
        ],
        freddie_loans=[
            make_freddie_loan("d", credit_score="800"),
            make_freddie_loan("e", credit_score="9999"),
        ],
    )
    output_dir = str(tmp_path / "out")
    training_table.build_training_table(spark, data_dir, output_dir)
    training_table.build_training_table(spark, data_dir, output_dir)
    stored_df = read_training_loans(spark, output_dir).select(
        "loan_seq_no", "credit_score", "mip"
    )
    assert to_sorted_tuples(stored_df) == [
        ("b", 720, 0),
        ("c", 700, 25),
        ("d", 800, 0),
        ("e", 700, 0),
    ]


def test_credit_scores_are_not_imputed_when_all_are_missing(spark, tmp_path):
    imputed_df = records.impute_credit_scores(
        spark, write_loan_book(tmp_path, [make_fannie_loan("a", credit_score="n/a")])
    )
    assert to_sorted_tuples(imputed_df) == [("fannie", "a", None, False, 0)]


def test_csv_export_upsamples_by_legacy_rule_and_round_trips(spark, tmp_path):
    performing_loans = [
        make_fannie_loan(f"n{i}", property_state=' "C,A" ', original_ltv="79.9")
        for i in range(11)
    ]
    data_dir = write_loan_book(
        tmp_path,
        [make_fannie_loan("shared id"), make_fannie_loan("code 16"), *performing_loans],
        [
            make_performance_row("code 16", "0", "16"),
            make_performance_row("orphan", "3"),
        ],
        [make_freddie_loan("shared id", number_of_borrowers="02", mip="000")],
        [make_performance_row("shared id", "R")],
    )
    output_dir = str(tmp_path / "out")
    exported_df = training_table.export_upsampled_training_csv(
        spark, data_dir, output_dir
    )

    defaults_df = exported_df.filter("default_flag = 'Y'").select(
        "loan_seq_no", "agency_name", "number_of_borrowers", "mip"
    )
    assert Counter(to_sorted_tuples(defaults_df)) == {
        ("shared id", "fannie", "1", "0"): 4,
        ("shared id", "freddie", "2", "0"): 4,
        ("orphan", None, None, "0"): 4,
    }
    assert exported_df.filter("default_flag = 'N'").count() == 12
    expected_df = exported_df.select(
        [exported_df[name].cast("string") for name in exported_df.columns[1:]]
    )
    assert_same_rows(ingest.read_training_csv(spark, output_dir), expected_df)
    with pytest.raises(FileExistsError):
        training_table.export_upsampled_training_csv(spark, data_dir, output_dir)


def test_options_change_which_loans_are_complete(spark, tmp_path):
    descriptive_fields = {
        name: "1"
        for name in (
            "original_cltv",
            "original_loan_term",
            "product_type",
            "postal_code",
        )
    }
    loans = [
        make_freddie_loan(
            "real 99", original_ltv="99", seller_name="A", **descriptive_fields
        ),
        make_freddie_loan("no seller", **descriptive_fields),
    ]
    data_dir = write_loan_book(tmp_path, freddie_loans=loans)

    def get_complete_loan_ids(**options):
        return [
            row.loan_seq_no
            for row in training_table.build_training_table(
                spark, data_dir, **options
            ).collect()
        ]

    assert get_complete_loan_ids() == ["no seller"]
    assert get_complete_loan_ids(
        sentinels_by_column=True, descriptive_columns=True
    ) == ["real 99"]
