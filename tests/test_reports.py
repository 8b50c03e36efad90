"""Test reports against hand-computed cases: boundaries, ties, nulls and empty tables. All data is synthetic."""

import math
from datetime import date

import pytest

from loanlab.columns import LABEL
from loanlab.frames import create_small_dataframe
from loanlab.operators.book import LoanBook
from loanlab.operators.losses import expected_losses
from loanlab.plans import (
    default_rates,
    evaluation,
    labeling,
    portfolio,
    quality,
    records,
    training_table,
)
from loanlab.sources.tables import SCHEMAS
from tests.support import add_rows, assert_same_rows

STATES = [
    {"property_state": code, "region_name": region}
    for code, region in (("CA", "W"), ("WA", "W"), ("NY", "E"))
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, with all other tables empty."""
    return lambda job, **tables: job(
        spark, add_rows(tmp_path, **dict.fromkeys(SCHEMAS, []) | tables)
    )


def make_rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def assert_rows(actual, *expected):
    assert_same_rows(actual, [dict(enumerate(row)) for row in expected])


def months(loan_id, **fields_by_offset):
    """Build Freddie performance rows for one loan.

    ``m3="0 01"`` means delinquency status 0 and zero balance code 01 three months after January 2010.
    """
    return [
        dict(
            zip(
                ("cur_delinquency", "zero_balance_code"),
                fields.replace("modified", "").split(),
            )
        )
        | {
            "loan_seq_no": loan_id,
            "loan_age": str(offset),
            "report_period": f"{2010 + offset // 12}{offset % 12 + 1:02d}",
        }
        | {"modification": "Y" if "modified" in fields else "N"}
        for offset, fields in (
            (int(name[1:]), fields) for name, fields in fields_by_offset.items()
        )
    ]


def test_drift_assigns_boundary_values_to_lower_bin_and_deduplicates_requests(run):
    training = make_rows("credit_score", *zip(range(1, 11)), (None,))
    forms = make_rows(
        "request_id credit_score",
        (1, "1"),
        (1, "1"),
        (2, "1.9"),
        (3, "2"),
        (4, "99"),
        (5, "2e1"),
    )
    drift = run(quality.applicant_drift, training_loans=training, applicant_forms=forms)
    shares = [(count + 0.5) / 9 for count in (2, 1, 0, 0, 0, 0, 0, 0, 0, 1)]
    psi = sum((share - 0.1) * math.log(share / 0.1) for share in shares)
    assert_rows(
        drift.filter("feature_name IN ('credit_score', 'mip')"),
        ("credit_score", 10, 4, psi),
        ("mip", 0, 0, None),
    )


def test_default_incidence_treats_payoffs_as_competing_risk_and_censors_active_loans(
    run,
):
    history = [
        *months("early", m1="3", m2="0 03"),
        *months("young", m1="0"),
        *months("paid", m2="0 01"),
        *months("late", m3="R"),
        *months("old", m4="0"),
    ]
    assert_rows(
        run(default_rates.default_incidence_by_age, freddie_performance=history).drop(
            "agency_name"
        ),
        (1, 5, 1, 0, 1 / 5),
        (2, 3, 0, 1, 1 / 5),
        (3, 2, 1, 0, 1 / 5 + 4 / 5 * 2 / 3 * 1 / 2),
        (4, 1, 0, 0, 7 / 15),
    )


SCORES = make_rows(
    "model_name score label",
    ("m", 0.9, 0),
    ("m", 0.9, 1),
    ("m", math.nan, 1),
    ("m", 0.5, None),
    ("none", 1, 0),
)
SCORES += make_rows("model_name score label", *[("m", 0.5, 0)] * 5, ("m", 0.2, 1))


def test_min_cost_cutoff_prefers_highest_on_ties_and_allows_no_rejections(run):
    assert_rows(
        run(evaluation.cheapest_score_cutoffs, model_scores=SCORES)
        .filter("model_name = 'm'")
        .drop("model_name"),
        (1, None, 0, 0, 2),
        (5, 0.9, 1, 1, 6),
        (10, 0.2, 2, 6, 6),
        (20, 0.2, 2, 6, 6),
    )


def test_tied_scores_share_a_decile(run):
    assert_rows(
        run(evaluation.score_decile_lift, model_scores=SCORES),
        ("m", 1, 2, 1, 0.9, 0.5, 2.0, 0.5),
        ("m", 3, 5, 0, 0.5, 0.0, 0.0, 0.5),
        ("m", 9, 1, 1, 0.2, 1.0, 4.0, 1.0),
        ("none", 1, 1, 0, 1.0, 0.0, None, None),
    )


def test_monthly_portfolio_deduplicates_loans_and_counts_new_defaults_once(run):
    history = make_rows(
        "loan_seq_no report_period cur_actual_upb cur_delinquency zero_balance_code",
        ("a", "201001", "9", "0"),
        ("a", "201001", "10", "3"),
        ("b", "201001", "5.5", "2.9"),
        ("a", "201002", "n/a", "R"),
        ("b", "201002", None, "0", "01"),
        (None, "201002", "7", "3"),
        ("c", "201013", "7", "3"),
    )
    assert_rows(
        run(portfolio.monthly_portfolio, freddie_performance=history),
        ("freddie", date(2010, 1, 1), 2, 15.5, 1, 1, 0, 0.5),
        ("freddie", date(2010, 2, 1), 2, 0.0, 1, 0, 1, 0.5),
    )


def test_monthly_portfolio_counts_months_with_null_fields_but_not_unreported_months(
    run,
):
    history = make_rows(
        "loan_seq_no report_period cur_actual_upb cur_delinquency zero_balance_code",
        ("a", "201010"),
        ("a", "201012", "9", "3"),
        ("a", "201101", "8", "4"),
        ("a", "201101", "0", "0", "01"),
        ("", "201101", "-5", "0"),
        ("", "999912", "1", "XX", "06"),
        (None, "201011", "7", "0"),
        ("b", None, "7", "0"),
    )
    same_id_rows = make_rows(
        "loan_seq_no report_period cur_actual_upb cur_delinquency",
        ("a", "01/01/2011", "2", "3"),
    )
    assert_rows(
        run(
            portfolio.monthly_portfolio,
            freddie_performance=history * 2,
            fannie_performance=same_id_rows,
        ),
        ("freddie", date(2010, 10, 1), 1, 0.0, 0, 0, 0, 0.0),
        ("freddie", date(2010, 12, 1), 1, 9.0, 1, 1, 0, 1.0),
        ("freddie", date(2011, 1, 1), 2, 3.0, 1, 0, 1, 0.5),
        ("freddie", date(9999, 12, 1), 1, 1.0, 0, 0, 0, 0.0),
        ("fannie", date(2011, 1, 1), 1, 2.0, 1, 1, 0, 1.0),
    )


def test_vintage_curves_include_boundary_age_and_loans_without_history(run):
    loans = make_rows(
        "loan_seq_no first_payment_date",
        *zip("abc", ["200501"] * 3),
        ("a", "200701"),
        ("d", "2005"),
    )
    history = months("a", m12="3", m40="3") + months("b", m13="3") + months("d", m1="3")
    curves = run(
        default_rates.vintage_default_curves,
        freddie_origination=loans,
        freddie_performance=history,
    )
    assert_rows(
        curves.drop("agency_name"),
        (2005, 12, 3, 1, 1 / 3),
        *[(2005, age, 3, 2, 2 / 3) for age in range(24, 121, 12)],
    )


def test_reported_losses_use_minimum_value_and_include_gains(run):
    terms = [
        ("a", "200501", "90"),
        ("a", "200601", "100"),
        ("b", "200501", "100"),
        ("c", None, None),
    ]
    loans = make_rows("loan_seq_no first_payment_date original_upb", *terms)
    losses = make_rows(
        "loan_seq_no actual_loss",
        ("a", "-9"),
        ("a", "-30"),
        ("b", "10"),
        ("c", "?"),
        ("orphan", "-99"),
    )
    assert_rows(
        run(
            portfolio.freddie_loss_by_vintage,
            freddie_origination=loans,
            freddie_performance=losses,
        ),
        (2005, 2, 2, 200.0, 20.0, 0.1),
        (None, 1, 0, 0.0, 0.0, None),
    )


def test_key_audit_lists_only_loans_with_violations(run):
    audit = run(
        quality.loan_key_audit,
        fannie_acquisition=make_rows(
            "loan_seq_no channel",
            *zip(["fine", "new", "both", "copy", "copy", None]),
            ("copy", "R"),
        ),
        fannie_performance=make_rows(
            "loan_seq_no", *zip(["fine", "both", "copy", "fine ", "fine ", None])
        ),
        freddie_performance=make_rows("loan_seq_no", ("both",)),
    )
    assert_rows(
        audit,
        ("fannie", "new", 1, 1, 0, False),
        ("fannie", "copy", 3, 2, 1, False),
        ("fannie", "fine ", 0, 0, 2, False),
        ("fannie", "both", 1, 1, 1, True),
        ("freddie", "both", 0, 0, 1, True),
    )


def test_only_freddie_has_sentinels_and_only_ints_are_truncated(run):
    values = [None, "99", "000", "1,0", "3000000000", "7.5", "7.0", " 9 "]
    loans = make_rows("original_dti original_interest_rate", *zip(values, values))
    audit = run(
        quality.number_conversion_audit,
        fannie_acquisition=loans,
        freddie_origination=loans,
    )
    assert_rows(
        audit.filter("null_rows < 8"),
        ("fannie", "original_dti", 1, 0, 0, 2, 1, 4),
        ("fannie", "original_interest_rate", 1, 0, 0, 1, 0, 6),
        ("freddie", "original_dti", 1, 1, 1, 2, 1, 2),
        ("freddie", "original_interest_rate", 1, 1, 1, 1, 0, 4),
    )


def test_recoding_audit_counts_changes_to_and_from_null(run):
    audit = run(
        quality.recoding_audit,
        fannie_acquisition=make_rows("number_of_borrowers", *zip(["2", "3", None])),
        freddie_origination=make_rows(
            "channel mip loan_purpose", ("T", "000", "N"), ("T", "25", "P")
        ),
    )
    assert_rows(
        audit,
        ("fannie", "number_of_borrowers", "3", "2", 1),
        ("fannie", "number_of_borrowers", None, "1", 1),
        ("freddie", "channel", "T", "U", 2),
        ("freddie", "mip", "000", None, 1),
        ("freddie", "loan_purpose", "N", "R", 1),
    )


def test_domain_bounds_are_inclusive_and_upb_must_be_multiple_of_1000(run):
    values = [
        (301, 1000, "CA"),
        (850, -2000, "ca"),
        (851, 1500, "ca"),
        (300, 1500, None),
        (None, 0, "NY"),
    ]
    loans = make_rows("credit_score original_upb property_state", *values)
    violations = run(
        quality.training_domain_violations, training_loans=loans, state_codes=STATES
    ).drop("agency_name")
    assert violations.count() == 11
    assert_rows(
        violations.filter("null_rows < 5"),
        ("credit_score", 5, 1, 2, 2),
        ("original_upb", 5, 0, 2, 1),
        ("property_state", 5, 1, 2, 1),
    )


def test_bins_include_lower_bound_and_last_bin_includes_upper_bound(run):
    rates = [
        (0.0, "Y"),
        (0.99, "y"),
        (1.0, "N"),
        (9.0, "N"),
        (10.0, "Y"),
        (math.inf, "Y"),
        (None, "N"),
    ]
    loans = [
        loan | {"mip": 25}
        for loan in make_rows(f"original_interest_rate {LABEL}", *rates)
    ]
    bins = run(default_rates.default_rate_by_numeric_bin, training_loans=loans)
    assert_rows(
        bins.filter("feature_name = 'mip'"), ("mip", 1, 25.0, 25.0, 7, 3, 3 / 7)
    )
    assert_rows(
        bins.filter("feature_name = 'original_interest_rate'").drop("feature_name"),
        (0, None, None, 2, 1, 0.5),
        (1, 0.0, 0.99, 2, 1, 0.5),
        (2, 1.0, 1.0, 1, 0, 0.0),
        (10, 9.0, 10.0, 2, 1, 0.5),
    )


def test_region_rollup_groups_unmatched_states_as_unknown(run):
    loans = make_rows(
        f"property_state original_upb {LABEL}",
        ("CA", 30, "Y"),
        ("WA", 10, "N"),
        ("ca", None, "Y"),
        (None, None, "N"),
    )
    assert_rows(
        run(
            default_rates.default_rate_by_region,
            training_loans=loans,
            state_codes=STATES,
        ),
        ("state", "W", "CA", 1, 1, 1.0, 30, 1.0),
        ("state", "W", "WA", 1, 0, 0.0, 10, 0.0),
        ("state", "unknown", "unknown", 2, 1, 0.5, 0, None),
        ("region", "W", None, 2, 1, 0.5, 40, 0.75),
        ("region", "unknown", None, 2, 1, 0.5, 0, None),
        ("total", None, None, 4, 2, 0.5, 40, 0.75),
    )


def test_grid_rounds_credit_score_down_and_ltv_up(run):
    loans = make_rows(
        f"credit_score original_ltv {LABEL}",
        (700, 80, "Y"),
        (719, 81, "N"),
        (-1, 71, "N"),
        (None, 80, "Y"),
    )
    assert_rows(
        run(default_rates.default_rate_score_ltv_grid, training_loans=loans).drop(
            "default_rate"
        ),
        *[(700, 80, 1, 1), (700, 90, 1, 0), (-20, 80, 1, 0)],
        *[
            (700, None, 2, 1),
            (-20, None, 1, 0),
            (None, 80, 2, 1),
            (None, 90, 1, 0),
            (None, None, 3, 1),
        ],
    )


def test_horizon_includes_last_month_and_leaves_censored_loans_unlabeled(run):
    history = [
        *months("edge", m24="3"),
        *months("after", m25="3"),
        *months("seen", m24="0"),
        *months("paid", m5="0 01"),
        *months("young", m23="2"),
    ]
    assert_rows(
        run(labeling.default_within_horizon, freddie_performance=history).drop(
            "agency_name"
        ),
        *[("edge", 24, 24, "Y"), ("after", 25, 25, "N")],
        *[("seen", None, 24, "N"), ("paid", None, 5, "N"), ("young", None, 23, None)],
    )


def test_preview_orders_by_code_point_with_null_first_and_nan_last(run):
    ordered = [
        ("B", 1.0),
        ("a", None),
        ("a", 2.0),
        ("a", 2.0),
        ("a", math.nan),
        *zip("bcdefg", [0.0] * 6),
    ]
    preview = run(
        training_table.preview_training_rows,
        training_loans=make_rows("loan_seq_no original_interest_rate", *ordered[::-1]),
    )
    expected = [(position, *row) for position, row in enumerate(ordered[:10], 1)]
    assert_rows(
        preview.select("position", "loan_seq_no", "original_interest_rate"), *expected
    )


def test_vintage_is_parsed_only_from_well_formed_ids(run):
    invalid_ids = ["f107Q2000314", " F107Q2", "F107Q5", "F10７Q2", None]
    vintages = run(
        records.loan_id_vintage,
        freddie_origination=make_rows(
            "loan_seq_no", *zip(["F107Q2000314", "A999Q4", *invalid_ids])
        ),
    )
    assert_rows(
        vintages,
        ("F107Q2000314", "07", "Q2"),
        ("A999Q4", "99", "Q4"),
        *[(id_, None, None) for id_ in invalid_ids],
    )


def test_only_ascii_spaces_are_replaced_with_underscores(run):
    loans = make_rows("loan_seq_no seller_name", *[(" 1", "A  B\t C ")] * 2)
    replaced = run(records.underscore_spaces, fannie_acquisition=loans)
    assert_rows(
        replaced.select("loan_seq_no", "seller_name", "channel"),
        *[("_1", "A__B\t C_", None)] * 2,
    )


def test_null_profile_treats_blanks_as_non_null_and_has_no_rate_for_empty_tables(run):
    profile = run(
        quality.null_profile,
        fannie_acquisition=make_rows("mip", *zip([None, "", " ", "999"])),
    )
    assert profile.count() == 108
    assert_rows(
        profile.filter("column_name = 'mip'"),
        ("fannie_acquisition", "mip", 4, 1, 0.25),
        ("freddie_origination", "mip", 0, 0, None),
    )


def test_modification_outcome_uses_first_matching_rule(run):
    history = [
        *months("again", m0="3 modified", m1="0 modified", m5="0 01", m12="3"),
        *months("closed", m1="3 09 modified"),
        *months("survived", m0="3", m2="3 modified", m15="3 03"),
        *months("pending", m11="0 modified", m22="0 modified"),
        *months("never", m0="0", m1="3"),
    ]
    assert_rows(
        run(portfolio.modification_outcomes, freddie_performance=history),
        ("freddie", 2010, 4, 1, 1, 1, 1, 0.25),
    )


def test_warning_signals_use_12_month_lookback_and_label_horizon(run):
    history = months("a", m0="2", m1="1", m11="X", m12="0", m13="3", m14="0")
    history += months("b", m0="0", m1="0 01") + months("c", m0="0")
    assert_rows(
        run(portfolio.early_warning_signals, freddie_performance=history * 2).drop(
            "agency_name", "balance"
        ),
        ("a", date(2010, 1, 1), 2, 1, 1, 2, 0, "N"),
        ("a", date(2010, 2, 1), 1, 2, 2, 2, 0, "Y"),
        ("a", date(2010, 12, 1), None, 3, 2, 2, 10, "Y"),
        ("a", date(2011, 1, 1), 0, 3, 1, 1, 11, "Y"),
        ("b", date(2010, 1, 1), 0, 1, 0, 0, None, "N"),
        ("c", date(2010, 1, 1), 0, 1, 0, 0, None, None),
    )


def test_warning_signals_keep_months_with_null_fields_and_merge_conflicting_rows(run):
    history = make_rows(
        "loan_seq_no report_period cur_actual_upb cur_delinquency zero_balance_code",
        ("a", "201012"),
        ("a", "201101", "9", "2"),
        ("a", "201101", "10", "1"),
        ("a", "201102", "0", "0", "01"),
        ("a", "201102", "8", "3"),
        ("", "000101", "-5", "-1"),
        ("", "999912", "n/a", "XX"),
        (None, "201101", "7", "0"),
        ("b", None, "7", "0"),
        ("b", "201113", "7", "0"),
    )
    same_id_rows = make_rows(
        "loan_seq_no report_period cur_actual_upb", ("a", "01/01/2011", "3")
    )
    assert_rows(
        run(
            portfolio.early_warning_signals,
            freddie_performance=history * 2,
            fannie_performance=same_id_rows,
        ),
        ("freddie", "a", date(2010, 12, 1), None, None, 1, 0, None, None, "Y"),
        ("freddie", "a", date(2011, 1, 1), 2, 10.0, 2, 1, 2, 0, "Y"),
        ("freddie", "", date(1, 1, 1), -1, -5.0, 1, 0, -1, None, "N"),
        ("freddie", "", date(9999, 12, 1), None, None, 1, 0, None, None, None),
        ("fannie", "a", date(2011, 1, 1), None, 3.0, 1, 0, None, None, None),
    )


def test_expected_loss_weights_probabilities_by_latest_non_negative_balance(spark, run):
    history = make_rows(
        "loan_seq_no report_period cur_actual_upb zero_balance_code net_sale_proceeds",
        ("a", "201001", "500"),
        ("a", "201002", "300"),
        ("a", "201002", "200"),
        ("a", "201003", "-1"),
        ("c", "201001", "0"),
        ("sold", "201001", "100", "09", "60"),
        ("covered", "201001", "100", "09", "C"),
        ("unknown", "201001", "900", "09"),
    )
    loans = [
        ("freddie", "a", "CA", 900, 0.1),
        ("freddie", "b", "CA", 100, 0.5),
        ("freddie", "c", "NY", 70, 0.9),
        ("fannie", "a", "CA", -5, 0.9),
    ]
    schema = "agency_name string, loan_seq_no string, property_state string, original_upb int, probability double"
    assert_rows(
        expected_losses(
            create_small_dataframe(spark, loans, schema),
            run(LoanBook.read, freddie_performance=history),
        ),
        ("freddie", "CA", 2, 400.0, 0.2, 0.2, 16.0),
        ("freddie", "NY", 1, 0.0, 0.0, 0.2, 0.0),
        ("fannie", "CA", 1, 0.0, 0.0, None, None),
    )


def test_region_rollup_returns_total_row_for_empty_input(run):
    assert_rows(
        run(default_rates.default_rate_by_region),
        ("total", None, None, 0, 0, None, 0, None),
    )


@pytest.mark.parametrize(
    "job",
    [
        default_rates.default_incidence_by_age,
        default_rates.default_rate_by_numeric_bin,
        default_rates.default_rate_score_ltv_grid,
        default_rates.vintage_default_curves,
        evaluation.cheapest_score_cutoffs,
        evaluation.score_decile_lift,
        portfolio.early_warning_signals,
        portfolio.modification_outcomes,
        portfolio.monthly_portfolio,
        training_table.preview_training_rows,
    ],
)
def test_empty_tables_produce_empty_reports(run, job):
    assert run(job).collect() == []
