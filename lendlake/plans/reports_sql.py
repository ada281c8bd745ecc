"""Reference SQL (DuckDB dialect, raw tables as views under their names) for the portfolio reports."""

from lendlake.plans.mart_sql import ANALYTICS_MART_SQL

_MART = f"WITH mart AS ({ANALYTICS_MART_SQL})"
_APP = """app AS (SELECT SK_ID_CURR, TARGET, (CASE WHEN lower(CAST(AMT_INCOME_TOTAL AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_INCOME_TOTAL END) AS income,
                 (CASE WHEN lower(CAST(AMT_CREDIT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT END) AS credit, (CASE WHEN lower(CAST(AMT_ANNUITY AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_ANNUITY END) AS annuity,
                 NAME_EDUCATION_TYPE, ORGANIZATION_TYPE, NAME_CONTRACT_TYPE FROM application_train)"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH {_APP}
SELECT count(*) AS total_applicants, count(*) FILTER (WHERE TARGET = 1) AS total_defaults,
       CAST(round(CAST(CAST((100.0 * avg(TARGET)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct, CAST(round(CAST(CAST((avg(income)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_annual_income,
       CAST(round(CAST(CAST((avg(credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_credit_amount
FROM app
"""

INCOME_STATISTICS_SQL = f"""
WITH {_APP}
SELECT CAST(round(CAST(CAST((avg(income)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_annual_income, CAST(round(CAST(CAST((min(income)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS min_income,
       CAST(round(CAST(CAST((max(income)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS max_income, count(*) AS total_applicants
FROM app
"""

CREDIT_STATISTICS_SQL = f"""
WITH {_APP}
SELECT CAST(round(CAST(CAST((avg(credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_credit_amount, CAST(round(CAST(CAST((min(credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS min_credit,
       CAST(round(CAST(CAST((max(credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS max_credit, count(*) AS total_applicants
FROM app
"""

OUTCOME_SPLIT_SQL = """
SELECT CASE WHEN TARGET = 1 THEN 'Default' ELSE 'Non-default' END AS label, count(*) AS applicant_count,
       CAST(round(CAST(CAST((100.0 * count(*) / (SELECT count(*) FROM application_train)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct
FROM application_train WHERE TARGET IN (0, 1) GROUP BY TARGET
ORDER BY TARGET
"""

INCOME_THRESHOLD_REPORT_SQL = f"""
WITH {_APP}
SELECT count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(TARGET)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_credit
FROM app WHERE income > 200000
"""

DEFAULT_RATE_BY_EDUCATION_SQL = f"""
WITH {_APP}
SELECT NAME_EDUCATION_TYPE AS name_education_type, count(*) AS applicant_count,
       CAST(round(CAST(CAST((100.0 * avg(TARGET)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct, CAST(round(CAST(CAST((avg(credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_credit_amount,
       CAST(round(CAST(CAST((avg(income)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_income
FROM app WHERE income > 200000 GROUP BY NAME_EDUCATION_TYPE
ORDER BY default_rate_pct DESC, name_education_type
"""

DEFAULT_RATE_BY_INCOME_TIER_SQL = f"""
WITH {_APP}
SELECT CASE WHEN income < 100000 THEN '1. Low Income (< 100k)'
            WHEN income BETWEEN 100000 AND 200000 THEN '2. Middle Income (100k - 200k)'
            WHEN income BETWEEN 200001 AND 350000 THEN '3. Upper Middle (200k - 350k)'
            ELSE '4. High Income (> 350k)' END AS income_tier,
       count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(TARGET)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(CAST(round(CAST(CAST((credit / nullif(income, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE))) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_credit_to_income
FROM app GROUP BY 1
ORDER BY income_tier
"""

DEFAULT_RATE_BY_LEVERAGE_SQL = f"""
WITH {_APP}, r AS (SELECT *, CAST(round(CAST(CAST((credit / nullif(income, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS r FROM app)
SELECT CASE WHEN r < 2.0 THEN 'Low Leverage (<2x)' WHEN r BETWEEN 2.0 AND 4.0 THEN 'Moderate Leverage (2x-4x)'
            ELSE 'High Leverage (>4x)' END AS leverage_bracket,
       count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(TARGET)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(annuity)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_monthly_annuity
FROM r WHERE r IS NOT NULL GROUP BY 1
ORDER BY leverage_bracket
"""

TOP_SECTORS_BY_DEFAULT_RATE_SQL = f"""
WITH {_APP}, g AS (
  SELECT ORGANIZATION_TYPE AS organization_type, count(*) AS applicant_count,
         CAST(round(CAST(CAST((100.0 * avg(TARGET)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct, CAST(round(CAST(CAST((avg(income)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_income
  FROM app WHERE ORGANIZATION_TYPE IS NOT NULL AND ORGANIZATION_TYPE <> 'XNA'
  GROUP BY ORGANIZATION_TYPE HAVING count(*) >= 15)
SELECT CAST(row_number() OVER (ORDER BY default_rate_pct DESC, organization_type) AS INTEGER) AS rank, *
FROM g ORDER BY default_rate_pct DESC, organization_type LIMIT 10
"""

DEFAULT_RATE_BY_REFUSAL_HISTORY_SQL = f"""
{_MART}
SELECT CASE WHEN prev_app_count = 0 THEN 'No Prior Applications'
            WHEN prev_refusal_rate > 0.5 THEN 'High Prior Refusals (>50%)'
            WHEN prev_refusal_rate > 0 THEN 'Some Prior Refusals (1-50%)'
            ELSE 'Clean Prior Approval History' END AS refusal_history_group,
       count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(target)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(amt_credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_credit
FROM mart GROUP BY 1
ORDER BY default_rate_pct DESC, refusal_history_group
"""

DEFAULT_RATE_BY_DELINQUENCY_TIER_SQL = f"""
{_MART}
SELECT CASE WHEN late_payment_ratio = 0 THEN '0% Late Payments'
            WHEN late_payment_ratio <= 0.15 THEN '1% - 15% Late Payments'
            ELSE 'Over 15% Late Payments' END AS delinquency_tier,
       count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(target)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(bureau_total_debt)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_bureau_debt
FROM mart GROUP BY 1
ORDER BY delinquency_tier
"""

COMBINED_REFUSAL_LATE_PROFILE_SQL = f"""
{_MART}
SELECT CASE WHEN prev_refusal_rate > 0.3 AND late_payment_ratio > 0.1 THEN 'High Refusal & High Late Payments'
            WHEN prev_refusal_rate > 0 OR late_payment_ratio > 0 THEN 'Moderate Risk History'
            ELSE 'Clean Prior History' END AS combined_risk_profile,
       count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(target)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(amt_income_total)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_income
FROM mart GROUP BY 1
ORDER BY default_rate_pct DESC, combined_risk_profile
"""

BUREAU_PRIOR_HISTORY_PROFILE_SQL = f"""
{_MART}
SELECT CASE WHEN bureau_credit_count > 0 AND prev_app_count > 0 THEN 'Both Bureau & Prior App History'
            WHEN bureau_credit_count > 0 THEN 'Bureau History Only'
            WHEN prev_app_count > 0 THEN 'Prior App History Only'
            ELSE 'No Prior Credit History' END AS credit_history_profile,
       count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(target)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(amt_credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_credit
FROM mart GROUP BY 1
ORDER BY default_rate_pct DESC, credit_history_profile
"""

BUREAU_HISTORY_COVERAGE_SQL = f"""
{_MART}
SELECT count(*) FILTER (WHERE bureau_credit_count > 0) AS with_bureau_history,
       count(*) FILTER (WHERE NOT bureau_credit_count > 0) AS no_bureau_history, count(*) AS total_applicants,
       CAST(round(CAST(CAST((100.0 * (count(*) FILTER (WHERE bureau_credit_count > 0)) / count(*)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_with_bureau
FROM mart
"""

DEBT_EXPOSURE_TIERS_SQL = f"""
{_MART}
SELECT CASE WHEN bureau_total_debt > amt_credit THEN 'Bureau Debt > Loan Amount'
            WHEN bureau_total_debt > 0 THEN 'Bureau Debt <= Loan Amount'
            ELSE 'Zero Bureau Debt' END AS debt_exposure_tier,
       count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(target)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(bureau_total_debt)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_bureau_debt, CAST(round(CAST(CAST((avg(amt_credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_loan_amount
FROM mart GROUP BY 1
ORDER BY default_rate_pct DESC, debt_exposure_tier
"""

PAYMENT_BEHAVIOUR_BY_OUTCOME_SQL = f"""
{_MART}
SELECT CASE WHEN target = 1 THEN 'Defaulters (Target = 1)' ELSE 'Non-Defaulters (Target = 0)' END AS applicant_group,
       count(*) AS applicant_count, CAST(round(CAST(CAST((avg(total_payment_amount)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_total_paid,
       CAST(round(CAST(CAST((100.0 * avg(late_payment_ratio)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_late_payment_pct
FROM mart GROUP BY 1
ORDER BY CASE WHEN applicant_group LIKE 'Defaulters%' THEN 0 ELSE 1 END
"""

INCOME_AND_REFUSAL_FILTER_SQL = f"""
{_MART}
SELECT count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(target)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(amt_credit)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_credit
FROM mart WHERE amt_income_total > 200000 AND prev_refusal_rate > 0.3
"""

CONTRACT_TYPE_BUREAU_DEBT_SQL = f"""
{_MART}
SELECT name_contract_type, count(*) AS count, CAST(round(CAST(CAST((avg(bureau_total_debt)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_debt
FROM mart GROUP BY name_contract_type
ORDER BY name_contract_type
"""

THREE_TABLE_AVERAGES_SQL = f"""
{_MART}
SELECT count(*) AS total_count, CAST(round(CAST(CAST((100.0 * avg(target)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct,
       CAST(round(CAST(CAST((avg(bureau_total_debt)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_bureau_debt, CAST(round(CAST(CAST((avg(prev_refusal_rate)) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS avg_refusal_rate
FROM mart
"""

REFUSAL_STATUS_AND_LATE_BY_TARGET_SQL = f"""
{_MART}
SELECT 'refusal_status' AS measure, CASE WHEN prev_refusal_rate > 0 THEN 'Has Refusals' ELSE 'No Refusals' END AS "group",
       count(*) AS cnt, CAST(round(CAST(CAST((100.0 * avg(target)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS value
FROM mart GROUP BY 2
UNION ALL
SELECT 'late_by_target', CAST(target AS VARCHAR), count(*), CAST(round(CAST(CAST((100.0 * avg(late_payment_ratio)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)
FROM mart GROUP BY 2
"""

_LABELLED = "labelled AS (SELECT SK_ID_CURR, TARGET FROM application_train)"

DEFAULT_RATE_BY_POS_DPD_GROUP_SQL = f"""
WITH {_LABELLED},
per AS (SELECT SK_ID_CURR, (count(*) FILTER (WHERE SK_DPD > 0)) / count(*) AS r FROM pos_cash_balance GROUP BY 1),
j AS (SELECT r, TARGET FROM per JOIN labelled USING (SK_ID_CURR))
SELECT CASE WHEN r > -0.001 AND r <= 0 THEN 'No DPD' WHEN r > 0 AND r <= 0.05 THEN 'Low DPD'
            WHEN r > 0.05 AND r <= 0.20 THEN 'Moderate DPD' WHEN r > 0.20 AND r <= 1.0 THEN 'High DPD' END AS dpd_group,
       count(*) AS applicant_count, avg(TARGET) AS default_rate
FROM j GROUP BY 1 HAVING dpd_group IS NOT NULL
ORDER BY CASE dpd_group WHEN 'No DPD' THEN 0 WHEN 'Low DPD' THEN 1 WHEN 'Moderate DPD' THEN 2 ELSE 3 END
"""

DEFAULT_RATE_BY_CARD_DPD_GROUP_SQL = DEFAULT_RATE_BY_POS_DPD_GROUP_SQL.replace("pos_cash_balance", "credit_card_balance")

DEFAULT_RATE_BY_CARD_UTILISATION_SQL = f"""
WITH {_LABELLED},
per AS (SELECT SK_ID_CURR,
               avg(CASE WHEN AMT_CREDIT_LIMIT_ACTUAL > 0
                        THEN (CASE WHEN lower(CAST(AMT_BALANCE AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_BALANCE END) / AMT_CREDIT_LIMIT_ACTUAL END) AS u
        FROM credit_card_balance GROUP BY 1),
j AS (SELECT u, TARGET FROM per JOIN labelled USING (SK_ID_CURR) WHERE u IS NOT NULL)
SELECT CASE WHEN u <= 0 THEN 'No utilization' WHEN u <= 0.30 THEN 'Low' WHEN u <= 0.60 THEN 'Moderate'
            WHEN u <= 0.90 THEN 'High' ELSE 'Very High' END AS utilization_group,
       count(*) AS applicant_count, avg(TARGET) AS default_rate
FROM j GROUP BY 1
ORDER BY CASE utilization_group WHEN 'No utilization' THEN 0 WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 ELSE 4 END
"""

DEFAULT_RATE_BY_PAYMENT_RATIO_GROUP_SQL = f"""
WITH {_LABELLED},
per AS (SELECT SK_ID_CURR, coalesce(sum((CASE WHEN lower(CAST(AMT_PAYMENT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_PAYMENT END)), 0) AS paid,
               sum((CASE WHEN lower(CAST(AMT_INSTALMENT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_INSTALMENT END)) AS due
        FROM installments_payments GROUP BY 1),
j AS (SELECT CASE WHEN due > 0 THEN paid / due END AS r, TARGET FROM per JOIN labelled USING (SK_ID_CURR))
SELECT CASE WHEN r <= 0.8 THEN 'Low payment' WHEN r <= 0.95 THEN 'Near full payment' WHEN r <= 1.0 THEN 'Full payment'
            ELSE 'Overpayment' END AS payment_group,
       count(*) AS applicant_count, avg(TARGET) AS default_rate
FROM j WHERE r IS NOT NULL GROUP BY 1
ORDER BY CASE payment_group WHEN 'Low payment' THEN 0 WHEN 'Near full payment' THEN 1 WHEN 'Full payment' THEN 2 ELSE 3 END
"""

DEFAULT_RATE_BY_LATE_GROUP_SQL = f"""
WITH {_LABELLED},
per AS (SELECT SK_ID_CURR, (count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0)) / count(*) AS r
        FROM installments_payments GROUP BY 1),
j AS (SELECT r, TARGET FROM per JOIN labelled USING (SK_ID_CURR))
SELECT CASE WHEN r > -0.001 AND r <= 0 THEN 'No late payments' WHEN r > 0 AND r <= 0.05 THEN 'Low'
            WHEN r > 0.05 AND r <= 0.20 THEN 'Moderate' WHEN r > 0.20 AND r <= 1.0 THEN 'High' END AS late_group,
       count(*) AS applicant_count, avg(TARGET) AS default_rate
FROM j GROUP BY 1 HAVING late_group IS NOT NULL
ORDER BY CASE late_group WHEN 'No late payments' THEN 0 WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 ELSE 3 END
"""

DEFAULT_RATE_BY_ANY_LATE_PAYMENT_SQL = f"""
WITH {_LABELLED},
per AS (SELECT SK_ID_CURR, CAST(bool_or(coalesce(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0, false)) AS INTEGER) AS f
        FROM installments_payments GROUP BY 1)
SELECT f AS has_late_payment, count(*) AS applicant_count, avg(TARGET) AS default_rate
FROM per JOIN labelled USING (SK_ID_CURR) GROUP BY 1
ORDER BY has_late_payment
"""

DEFAULT_RATE_BY_ANY_DPD_SQL = f"""
WITH {_LABELLED},
pos AS (SELECT SK_ID_CURR, CAST(bool_or(coalesce(SK_DPD > 0, false)) AS INTEGER) AS f FROM pos_cash_balance GROUP BY 1),
card AS (SELECT SK_ID_CURR, CAST(bool_or(coalesce(SK_DPD > 0, false)) AS INTEGER) AS f FROM credit_card_balance GROUP BY 1)
SELECT 'pos' AS source, f AS has_any_dpd, count(*) AS applicant_count, avg(TARGET) AS default_rate
FROM pos JOIN labelled USING (SK_ID_CURR) GROUP BY f
UNION ALL
SELECT 'card', f, count(*), avg(TARGET) FROM card JOIN labelled USING (SK_ID_CURR) GROUP BY f
"""

DEFAULT_RATE_BY_PRIOR_STATUS_SQL = f"""
WITH {_LABELLED}
SELECT NAME_CONTRACT_STATUS AS name_contract_status, count(*) AS row_count,
       CAST(round(CAST(CAST((100.0 * avg(TARGET)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS default_rate_pct
FROM previous_application p JOIN labelled USING (SK_ID_CURR) GROUP BY 1
ORDER BY default_rate_pct DESC, name_contract_status
"""

DEFAULT_RATE_BY_BUREAU_STATUS_SQL = f"""
WITH {_LABELLED}
SELECT CREDIT_ACTIVE AS credit_active, count(*) AS line_count, count(TARGET) AS labelled_count,
       avg(TARGET) AS default_rate
FROM bureau b LEFT JOIN labelled USING (SK_ID_CURR) GROUP BY 1
ORDER BY default_rate DESC NULLS LAST, credit_active
"""

DEFAULT_RATE_BY_BUREAU_OVERDUE_SQL = f"""
WITH {_LABELLED},
j AS (SELECT CAST(coalesce(CREDIT_DAY_OVERDUE > 0, false) AS INTEGER) AS d,
             CAST(coalesce((CASE WHEN lower(CAST(AMT_CREDIT_SUM_OVERDUE AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) > 0, false) AS INTEGER) AS a, TARGET
      FROM bureau JOIN labelled USING (SK_ID_CURR))
SELECT 'has_overdue_days' AS flag, d AS value, count(*) AS line_count, avg(TARGET) AS default_rate FROM j GROUP BY d
UNION ALL
SELECT 'has_overdue_amount', a, count(*), avg(TARGET) FROM j GROUP BY a
"""
