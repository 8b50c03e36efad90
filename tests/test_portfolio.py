"""Test loan histories, losses and approximate aggregates against hand-computed and brute-force results."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from loanlab.operators.history import STATES
from loanlab.plans import portfolio, quality
from loanlab.statements import build_statement
from tests.support import add_rows, to_dicts, run_sql, to_sorted_tuples


def write_loan_history(data_dir, *statuses):
    """Write the monthly history of one Freddie loan, starting in November 2004.

    Each entry in ``statuses`` holds one month's space-separated statuses. An empty string skips that month.
    """
    rows = [
        {
            "loan_seq_no": "a",
            "report_period": f"{2004 + n // 12}{n % 12 + 1:02d}",
            "cur_delinquency": status,
        }
        for n, month_statuses in enumerate(statuses, start=10)
        for status in month_statuses.split()
    ]
    return add_rows(data_dir, fannie_performance=[], freddie_performance=rows)


def test_delinquency_spells_end_at_gaps_and_cure_only_if_next_month_is_current(
    spark, tmp_path
):
    data_dir = write_loan_history(
        tmp_path, "1", "2 0", "R", "X 0", "1", "", "", "0", "1", "X", "1"
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(portfolio.delinquency_spells(spark, data_dir))
    ] == [
        (date(2004, 11, 1), date(2005, 1, 1), 3, True, True),
        (date(2005, 3, 1), date(2005, 3, 1), 1, False, False),
        (date(2005, 7, 1), date(2005, 7, 1), 1, False, False),
        (date(2005, 9, 1), date(2005, 9, 1), 1, False, False),
    ]
    gaps = portfolio.reporting_gaps(spark, data_dir)
    assert to_sorted_tuples(gaps) == [
        ("freddie", "a", date(2005, 4, 1), date(2005, 5, 1), 2)
    ]


def test_projections_match_transition_matrix_powers(spark, any_data):
    counts = defaultdict(lambda: np.zeros((len(STATES), len(STATES))))
    for agency, _, from_state, to_state in to_sorted_tuples(
        run_sql(any_data, build_statement("monthly_moves"))
    ):
        if from_state not in ("default", "closed", "unknown") and to_state != "unknown":
            counts[agency][STATES.index(from_state), STATES.index(to_state)] += 1

    rows = portfolio.projected_default_probability(spark, any_data).collect()
    assert len(rows) == 2 * 3 * 4
    for agency, from_state, months, probability in rows:
        transitions = counts[agency] + np.diag(counts[agency].sum(axis=1) == 0)
        n_step_matrix = np.linalg.matrix_power(
            transitions / transitions.sum(axis=1, keepdims=True), months
        )
        assert probability == pytest.approx(
            n_step_matrix[STATES.index(from_state), STATES.index("default")]
        )


def test_state_without_outgoing_transitions_has_zero_default_probability(
    spark, tmp_path
):
    data_dir = write_loan_history(tmp_path, "0", "0", "3", "X", "1", "X")
    projected = portfolio.projected_default_probability(
        spark, data_dir, horizon_months=[2]
    )
    assert to_sorted_tuples(projected.drop("agency_name")) == [
        ("current", 2, 0.75),
        ("late_30", 2, 0),
        ("late_60", 2, 0),
    ]


def test_liquidation_loss_is_consistent_across_agencies(spark, tmp_path):
    liquidation = {
        "loan_seq_no": "same",
        "zero_balance_code": "09",
        "cur_interest_rate": "6",
        "net_sale_proceeds": "60000",
    }
    fannie = liquidation | {
        "report_period": "11/01/2010",
        "last_paid_installment_date": "01/01/2010",
        "cur_actual_upb": "100000.00",
        "foreclosure_costs": "3000",
        "associated_taxes": "1000",
        "credit_enhancement_proceeds": "20000",
        "other_foreclousure_proceeds": "500",
    }
    freddie = liquidation | {
        "report_period": "201011",
        "ddlpi": "201001",
        "cur_actual_upb": "0.00",
        "expenses": "-4000",
        "legal_costs": "-4000",
        "mi_recoveries": "20000",
        "non_mi_recoveries": "500",
        "actual_loss": "-28000",
    }
    balances = [
        ("201009", "101000"),
        ("201010", "100000"),
        ("201010", "99999.99"),
        ("201010", "n/a"),
        ("bad", "5"),
    ]
    data_dir = add_rows(
        tmp_path,
        fannie_acquisition=[],
        freddie_origination=[{"loan_seq_no": "covered", "original_upb": "50000"}],
        fannie_performance=[
            fannie,
            fannie,
            fannie | {"loan_seq_no": "paid off", "zero_balance_code": "01"},
        ],
        freddie_performance=[
            *(
                {"loan_seq_no": "same", "report_period": period, "cur_actual_upb": upb}
                for period, upb in balances
            ),
            freddie,
            freddie | {"report_period": "201012", "net_sale_proceeds": None},
            freddie
            | {"loan_seq_no": "covered", "net_sale_proceeds": "C", "actual_loss": None},
            freddie
            | {"loan_seq_no": "unknown", "net_sale_proceeds": "U", "actual_loss": None},
        ],
    )
    losses = portfolio.harmonized_loss_severity(spark, data_dir)
    columns = [
        "agency_name",
        "loan_seq_no",
        "exposure",
        "net_loss",
        "loss_severity",
        "reported_loss",
    ]
    assert to_sorted_tuples(losses.select(columns)) == [
        ("fannie", "same", 100_000, 28_500, 0.285, None),
        ("freddie", "covered", 50_000, 0, 0, None),
        ("freddie", "same", 100_000, 28_500, 0.285, 28_000),
        ("freddie", "unknown", None, None, None, None),
    ]


def test_computed_losses_correlate_with_reported_losses(spark, small_data):
    assert (
        portfolio.harmonized_loss_severity(spark, small_data)
        .dropna()
        .corr("net_loss", "reported_loss")
        > 0.98
    )


def test_every_liquidated_loan_has_one_loss_row(spark, any_data):
    liquidated_sql = f"""
        SELECT DISTINCT agency_name, loan_seq_no FROM ({build_statement("monthly_rows")})
        WHERE loan_seq_no IS NOT NULL AND zero_balance_code IN ('02', '03', '09', '15')
    """
    losses = portfolio.harmonized_loss_severity(spark, any_data).toArrow()
    assert to_sorted_tuples(
        losses.select(["agency_name", "loan_seq_no"])
    ) == to_sorted_tuples(run_sql(any_data, liquidated_sql))


def assert_is_quantile(estimate, values, quantile, relative_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - relative_error) * len(values) - 1
    )


def test_approx_medians_are_within_error_bounds(spark, any_data):
    records = to_dicts(run_sql(any_data, build_statement("impute_credit_scores")))
    scores = [row["credit_score"] for row in records if not row["score_imputed"]]
    rows = quality.approx_median_credit_score(spark, any_data).collect()
    assert [row[:2] for row in rows] == [
        (250, len(scores)),
        (10, len(scores)),
        (1, len(scores)),
    ]
    for row in rows:
        assert_is_quantile(row.median_score, scores, 0.5, row.error_per_mille / 1000)


def test_approx_feature_quantiles_are_within_error_bounds(spark, any_data):
    groups = defaultdict(list)
    for label, feature, value in to_sorted_tuples(
        run_sql(any_data, build_statement("numeric_cells")).drop_null()
    ):
        groups[label, feature].append(value)
    rows = quality.approx_feature_quantiles(spark, any_data).collect()
    assert len(rows) == 7 * len(groups)
    for label, feature, percentile, count, estimate in rows:
        assert count == len(groups[label, feature])
        assert_is_quantile(estimate, groups[label, feature], percentile / 100, 0.001)


def test_approx_servicer_portfolio_is_within_error_bounds(spark, any_data):
    groups = defaultdict(list)
    for row in to_dicts(run_sql(any_data, build_statement("monthly_rows"))):
        if row["agency_name"] == "fannie" and row["report_month"]:
            groups[row["servicer_name"], row["report_month"].year].append(row)
    estimates = portfolio.approx_servicer_portfolio(spark, any_data).collect()
    assert len(estimates) == len(groups)
    for servicer, year, report_rows, approx_loans, median, p95 in estimates:
        rows = groups[servicer, year]
        exact_loans = len({row["loan_seq_no"] for row in rows} - {None})
        balances = [row["balance"] for row in rows if row["balance"] is not None]
        assert report_rows == len(rows)
        assert abs(approx_loans - exact_loans) <= 0.05 * exact_loans + 2
        if balances:
            assert_is_quantile(median, balances, 0.5, 0.01)
            assert_is_quantile(p95, balances, 0.95, 0.01)
        else:
            assert (median, p95) == (None, None)


def test_approx_aggregates_handle_null_and_malformed_values(spark, tmp_path):
    base_row = {
        "report_period": "01/01/2010",
        "loan_seq_no": "a",
        "cur_actual_upb": "5",
    }
    data_dir = add_rows(
        tmp_path,
        fannie_performance=[
            *[
                base_row,
                base_row,
                base_row | {"cur_actual_upb": " 9 "},
                base_row | {"report_period": "13/01/2010"},
            ],
            base_row
            | {
                "servicer_name": "empty",
                "loan_seq_no": None,
                "cur_actual_upb": "1,000",
            },
        ],
        fannie_acquisition=[{"credit_score": text} for text in ("700.9", "n/a", None)],
        freddie_origination=[{"credit_score": "9999"}],
        training_loans=[
            {"serious_delinquency": "y", "original_interest_rate": rate}
            for rate in (4.5, np.nan, np.inf)
        ],
    )
    portfolios = portfolio.approx_servicer_portfolio(spark, data_dir)
    assert to_sorted_tuples(portfolios) == [
        (None, 2010, 3, 1, 5, 9),
        ("empty", 2010, 1, 0, None, None),
    ]
    assert {
        row[1:]
        for row in to_sorted_tuples(quality.approx_median_credit_score(spark, data_dir))
    } == {(1, 700)}
    percentiles = quality.approx_feature_quantiles(spark, data_dir).drop("percentile")
    assert (
        to_sorted_tuples(percentiles) == [("y", "original_interest_rate", 1, 4.5)] * 7
    )
