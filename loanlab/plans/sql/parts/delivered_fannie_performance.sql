-- The delivered lines of one layout that have its width, with their origin.
-- uses: pipe_lines
SELECT
    f[1] AS loan_seq_no, f[2] AS report_period, f[3] AS servicer_name, f[4] AS cur_interest_rate,
    f[5] AS cur_actual_upb, f[6] AS loan_age, f[7] AS mon_to_maturity, f[8] AS adjusted_mon_to_maturity,
    f[9] AS maturity_date, f[10] AS msa, f[11] AS cur_delinquency, f[12] AS modification,
    f[13] AS zero_balance_code, f[14] AS zero_balance_date, f[15] AS last_paid_installment_date,
    f[16] AS foreclosure_date, f[17] AS disposition_date, f[18] AS foreclosure_costs,
    f[19] AS property_preservation_repair_costs, f[20] AS asset_recovery_costs, f[21] AS miscellaneous_expenses,
    f[22] AS associated_taxes, f[23] AS net_sale_proceeds, f[24] AS credit_enhancement_proceeds,
    f[25] AS repurchase_make_whole_proceeds, f[26] AS other_foreclousure_proceeds,
    f[27] AS non_interest_bearing_upb, f[28] AS principal_forgiveness_amount,
    f[29] AS repurchase_make_whole_proceeds_flag, f[30] AS foreclousure_principle_write_off_amount,
    f[31] AS servicing_activity_indicator,
    delivered_at, file_path, line_no
FROM pipe_lines
WHERE layout = 'fannie_performance' AND len(f) = width
