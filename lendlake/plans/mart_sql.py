"""Reference SQL (DuckDB dialect, raw tables as views under their names) for the analytics mart."""

from lendlake.plans.history_sql import BUREAU_BALANCE_BY_APPLICANT_SQL

ANALYTICS_MART_SQL = """
WITH a AS (
  SELECT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN,
         (CASE WHEN lower(CAST(AMT_INCOME_TOTAL AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_INCOME_TOTAL END) AS income, (CASE WHEN lower(CAST(AMT_CREDIT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT END) AS credit,
         (CASE WHEN lower(CAST(AMT_ANNUITY AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_ANNUITY END) AS annuity, (CASE WHEN lower(CAST(AMT_GOODS_PRICE AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_GOODS_PRICE END) AS goods,
         NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, DAYS_EMPLOYED,
         OCCUPATION_TYPE, ORGANIZATION_TYPE,
         (CASE WHEN lower(CAST(EXT_SOURCE_1 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_1 END) AS e1, (CASE WHEN lower(CAST(EXT_SOURCE_2 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_2 END) AS e2,
         (CASE WHEN lower(CAST(EXT_SOURCE_3 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_3 END) AS e3
  FROM application_train),
b AS (SELECT SK_ID_CURR, count(*) AS n, CAST(CAST(round(CAST(CAST((coalesce(sum(CAST((CASE WHEN lower(CAST(AMT_CREDIT_SUM_DEBT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS DECIMAL(38,6))), 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS DOUBLE) AS debt
      FROM bureau GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, count(*) AS n,
             CAST(round(CAST(CAST(((count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) / count(*)) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS rate
      FROM previous_application GROUP BY SK_ID_CURR),
i AS (SELECT SK_ID_CURR, CAST(CAST(round(CAST(CAST((coalesce(sum(CAST((CASE WHEN lower(CAST(AMT_PAYMENT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_PAYMENT END) AS DECIMAL(38,6))), 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS DOUBLE) AS paid,
             CAST(round(CAST(CAST(((count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0)) / count(*)) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS late
      FROM installments_payments GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR AS sk_id_curr, TARGET AS target, NAME_CONTRACT_TYPE AS name_contract_type,
       CODE_GENDER AS code_gender, FLAG_OWN_CAR AS flag_own_car, FLAG_OWN_REALTY AS flag_own_realty,
       CNT_CHILDREN AS cnt_children, income AS amt_income_total, credit AS amt_credit, annuity AS amt_annuity,
       goods AS amt_goods_price, NAME_INCOME_TYPE AS name_income_type, NAME_EDUCATION_TYPE AS name_education_type,
       NAME_FAMILY_STATUS AS name_family_status, NAME_HOUSING_TYPE AS name_housing_type,
       CAST(round(CAST(CAST((-DAYS_BIRTH / 365.25) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS age_years,
       CAST(round(CAST(CAST((-nullif(DAYS_EMPLOYED, 365243) / 365.25) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS employment_years,
       OCCUPATION_TYPE AS occupation_type, ORGANIZATION_TYPE AS organization_type,
       e1 AS ext_source_1, e2 AS ext_source_2, e3 AS ext_source_3,
       CAST(round(CAST(CAST((credit / nullif(income, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS credit_income_ratio,
       CAST(round(CAST(CAST((annuity / nullif(income, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS annuity_income_ratio,
       CAST(round(CAST(CAST((credit / nullif(goods, 0)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS credit_goods_ratio,
       CAST(coalesce(b.n, 0) AS INTEGER) AS bureau_credit_count, coalesce(b.debt, 0.0) AS bureau_total_debt,
       CAST(coalesce(p.n, 0) AS INTEGER) AS prev_app_count, coalesce(p.rate, 0.0) AS prev_refusal_rate,
       coalesce(i.paid, 0.0) AS total_payment_amount, coalesce(i.late, 0.0) AS late_payment_ratio
FROM a LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR
       LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
       LEFT JOIN i ON a.SK_ID_CURR = i.SK_ID_CURR
"""

APPLICATION_DERIVED_FEATURES_SQL = """
WITH a AS (
  SELECT SK_ID_CURR, (CASE WHEN lower(CAST(AMT_INCOME_TOTAL AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_INCOME_TOTAL END) AS income, (CASE WHEN lower(CAST(AMT_CREDIT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT END) AS credit,
         (CASE WHEN lower(CAST(AMT_ANNUITY AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_ANNUITY END) AS annuity, (CASE WHEN lower(CAST(AMT_GOODS_PRICE AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_GOODS_PRICE END) AS goods,
         DAYS_BIRTH, DAYS_EMPLOYED, (CASE WHEN lower(CAST(CNT_FAM_MEMBERS AS VARCHAR)) = 'nan' THEN NULL ELSE CNT_FAM_MEMBERS END) AS fam, CNT_CHILDREN,
         coalesce(FLAG_DOCUMENT_2, 0) + coalesce(FLAG_DOCUMENT_3, 0) + coalesce(FLAG_DOCUMENT_4, 0)
         + coalesce(FLAG_DOCUMENT_5, 0) + coalesce(FLAG_DOCUMENT_6, 0) + coalesce(FLAG_DOCUMENT_7, 0)
         + coalesce(FLAG_DOCUMENT_8, 0) + coalesce(FLAG_DOCUMENT_9, 0) + coalesce(FLAG_DOCUMENT_10, 0)
         + coalesce(FLAG_DOCUMENT_11, 0) + coalesce(FLAG_DOCUMENT_12, 0) + coalesce(FLAG_DOCUMENT_13, 0)
         + coalesce(FLAG_DOCUMENT_14, 0) + coalesce(FLAG_DOCUMENT_15, 0) + coalesce(FLAG_DOCUMENT_16, 0)
         + coalesce(FLAG_DOCUMENT_17, 0) + coalesce(FLAG_DOCUMENT_18, 0) + coalesce(FLAG_DOCUMENT_19, 0)
         + coalesce(FLAG_DOCUMENT_20, 0) + coalesce(FLAG_DOCUMENT_21, 0) AS docs
  FROM application_train)
SELECT SK_ID_CURR AS sk_id_curr,
       credit / nullif(income, 0) AS credit_income_ratio, annuity / nullif(income, 0) AS annuity_income_ratio,
       goods / nullif(income, 0) AS goods_income_ratio, annuity / nullif(credit, 0) AS annuity_credit_ratio,
       credit / nullif(goods, 0) AS credit_goods_ratio, -DAYS_BIRTH / 365.25 AS age_years,
       -nullif(DAYS_EMPLOYED, 365243) / 365.25 AS employment_years,
       income / nullif(fam, 0) AS income_per_family_member, income / nullif(CNT_CHILDREN + 1, 0) AS income_per_child,
       CAST(docs AS INTEGER) AS documents_provided,
       CAST(SK_ID_CURR IN (SELECT SK_ID_CURR FROM bureau) AS INTEGER) AS has_bureau_history,
       CAST(SK_ID_CURR IN (SELECT SK_ID_CURR FROM previous_application) AS INTEGER) AS has_previous_application,
       CAST(SK_ID_CURR IN (SELECT SK_ID_CURR FROM pos_cash_balance) AS INTEGER) AS has_pos_history,
       CAST(SK_ID_CURR IN (SELECT SK_ID_CURR FROM credit_card_balance) AS INTEGER) AS has_cc_history,
       CAST(SK_ID_CURR IN (SELECT SK_ID_CURR FROM installments_payments) AS INTEGER) AS has_installment_history
FROM a
"""

DELINQUENCY_MART_SQL = f"""
WITH months AS ({BUREAU_BALANCE_BY_APPLICANT_SQL}),
pos AS (SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS contracts, round((count(*) FILTER (WHERE SK_DPD > 0)) / count(*), 4) AS late
        FROM pos_cash_balance GROUP BY SK_ID_CURR),
card AS (SELECT SK_ID_CURR, SK_ID_PREV, SK_DPD, AMT_CREDIT_LIMIT_ACTUAL AS credit_limit,
                CASE WHEN lower(CAST(AMT_BALANCE AS VARCHAR)) <> 'nan' THEN AMT_BALANCE END AS balance,
                CASE WHEN lower(CAST(AMT_PAYMENT_CURRENT AS VARCHAR)) <> 'nan' THEN AMT_PAYMENT_CURRENT END AS payment
         FROM credit_card_balance),
cards AS (SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS contracts, round((count(*) FILTER (WHERE SK_DPD > 0)) / count(*), 4) AS late,
                 round(avg(balance / credit_limit) FILTER (WHERE credit_limit > 0), 4) AS utilization,
                 CAST(round(sum(CAST(payment AS DECIMAL(38, 6))), 2) AS DOUBLE) AS payment
          FROM card GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR AS sk_id_curr, coalesce(months.total_overdue_months, 0) AS bureau_total_overdue_months,
       coalesce(pos.contracts, 0) AS pos_contract_count, coalesce(pos.late, 0) AS pos_dpd_ratio,
       coalesce(cards.contracts, 0) AS cc_contract_count, coalesce(cards.utilization, 0) AS cc_avg_utilization,
       coalesce(cards.payment, 0) AS cc_total_payment, coalesce(cards.late, 0) AS cc_dpd_ratio
FROM application_train a LEFT JOIN months ON months.sk_id_curr = a.SK_ID_CURR LEFT JOIN pos ON pos.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN cards ON cards.SK_ID_CURR = a.SK_ID_CURR
"""
