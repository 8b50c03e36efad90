-- uses: loan_vintages, monthly_rows
SELECT
    originate_year,
    count(*) AS loans,
    count(lost) AS settled_loans,
    coalesce(sum(lent), 0) AS principal,
    coalesce(sum(lost), 0) AS net_loss,
    net_loss / nullif(principal, 0) AS loss_rate
FROM loan_vintages
LEFT JOIN (SELECT agency_name, loan_seq_no, -min(loss) AS lost FROM monthly_rows GROUP BY ALL)
    USING (agency_name, loan_seq_no)
WHERE agency_name = 'freddie'
GROUP BY originate_year
