-- The delivered lines of one layout that have its width, with their origin.
-- uses: pipe_lines
SELECT
    f[1] AS loan_seq_no, f[2] AS report_period, f[3] AS cur_actual_upb, f[4] AS cur_delinquency, f[5] AS loan_age,
    f[6] AS mon_to_maturity, f[7] AS repurchase, f[8] AS modification, f[9] AS zero_balance_code,
    f[10] AS zero_balance_date, f[11] AS cur_interest_rate, f[12] AS cur_deferred_upb, f[13] AS ddlpi,
    f[14] AS mi_recoveries, f[15] AS net_sale_proceeds, f[16] AS non_mi_recoveries, f[17] AS expenses,
    f[18] AS legal_costs, f[19] AS maintain_costs, f[20] AS tax_insurance, f[21] AS miscellaneous_expenses,
    f[22] AS actual_loss, f[23] AS modification_cost, f[24] AS step_modification,
    f[25] AS deferred_payment_modification, f[26] AS estimated_ltv,
    delivered_at, file_path, line_no
FROM pipe_lines
WHERE layout = 'freddie_performance' AND len(f) = width
