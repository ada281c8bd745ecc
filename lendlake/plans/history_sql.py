"""Reference SQL (DuckDB dialect, raw tables as views under their names) for the history summaries.

Each constant states in plain SQL what the matching function of `history` returns; the tests
run both and compare.  NaN is turned into NULL by its text form ('nan'), which also catches NaN
read from Parquet; values are rounded on their shortest decimal form, half away from zero.
"""

BUREAU_SUMMARY_SQL = """
WITH b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, DAYS_CREDIT, CREDIT_DAY_OVERDUE, CNT_CREDIT_PROLONG,
         (CASE WHEN lower(CAST(AMT_CREDIT_SUM AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT_SUM END) AS credit, (CASE WHEN lower(CAST(AMT_CREDIT_SUM_DEBT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS debt,
         (CASE WHEN lower(CAST(AMT_CREDIT_SUM_LIMIT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END) AS lim, (CASE WHEN lower(CAST(AMT_CREDIT_SUM_OVERDUE AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) AS overdue
  FROM bureau)
SELECT SK_ID_CURR AS sk_id_curr,
       count(SK_ID_BUREAU) AS credit_count,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS active_count,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS closed_count,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Sold') AS sold_count,
       avg(DAYS_CREDIT) AS avg_days_credit, min(DAYS_CREDIT) AS min_days_credit,
       coalesce(sum(credit), 0) AS total_credit, avg(credit) AS avg_credit, max(credit) AS max_credit,
       coalesce(sum(debt), 0) AS total_debt, avg(debt) AS avg_debt,
       coalesce(sum(lim), 0) AS total_limit, avg(lim) AS avg_limit,
       coalesce(sum(overdue), 0) AS total_overdue, max(overdue) AS max_overdue,
       count(*) FILTER (WHERE overdue > 0) AS overdue_count,
       max(CREDIT_DAY_OVERDUE) AS days_overdue_max,
       CAST(coalesce(sum(CNT_CREDIT_PROLONG), 0) AS BIGINT) AS total_prolong, max(CNT_CREDIT_PROLONG) AS max_prolong
FROM b GROUP BY SK_ID_CURR
"""

BUREAU_BALANCE_BY_LINE_SQL = """
SELECT bb.SK_ID_BUREAU AS sk_id_bureau,
       count(MONTHS_BALANCE) AS month_count,
       count(*) FILTER (WHERE STATUS IN ('1','2','3','4','5')) AS overdue_months,
       count(*) FILTER (WHERE STATUS IN ('3','4','5')) AS severe_months,
       count(*) FILTER (WHERE STATUS IN ('0','C')) AS normal_months,
       min(MONTHS_BALANCE) AS oldest_month, max(MONTHS_BALANCE) AS latest_month,
       (count(*) FILTER (WHERE STATUS IN ('1','2','3','4','5'))) / nullif(count(MONTHS_BALANCE), 0) AS overdue_ratio,
       (count(*) FILTER (WHERE STATUS IN ('3','4','5'))) / nullif(count(MONTHS_BALANCE), 0) AS severe_ratio
FROM bureau_balance bb
WHERE bb.SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau)
GROUP BY bb.SK_ID_BUREAU
"""

BUREAU_BALANCE_BY_APPLICANT_SQL = f"""
WITH line AS ({BUREAU_BALANCE_BY_LINE_SQL}),
link AS (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau)
SELECT link.SK_ID_CURR AS sk_id_curr,
       CAST(sum(month_count) AS BIGINT) AS total_months,
       CAST(sum(overdue_months) AS BIGINT) AS total_overdue_months,
       CAST(sum(severe_months) AS BIGINT) AS total_severe_months,
       avg(overdue_ratio) AS avg_overdue_ratio, max(overdue_ratio) AS max_overdue_ratio,
       avg(severe_ratio) AS avg_severe_ratio
FROM line JOIN link ON line.sk_id_bureau = link.SK_ID_BUREAU
GROUP BY link.SK_ID_CURR
"""

PREVIOUS_APPLICATION_SUMMARY_SQL = """
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS,
         (CASE WHEN lower(CAST(AMT_APPLICATION AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_APPLICATION END) AS app, (CASE WHEN lower(CAST(AMT_CREDIT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT END) AS credit,
         (CASE WHEN lower(CAST(AMT_ANNUITY AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_ANNUITY END) AS annuity, (CASE WHEN lower(CAST(AMT_DOWN_PAYMENT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_DOWN_PAYMENT END) AS down
  FROM previous_application)
SELECT SK_ID_CURR AS sk_id_curr,
       count(SK_ID_PREV) AS app_count,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approved_count,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS refused_count,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Canceled') AS cancelled_count,
       avg(app) AS avg_application, avg(credit) AS avg_credit, coalesce(sum(credit), 0) AS total_credit,
       max(credit) AS max_credit, avg(annuity) AS avg_annuity, avg(down) AS avg_down_payment,
       avg(credit / nullif(app, 0)) AS avg_credit_application_ratio,
       count(*) FILTER (WHERE down > 0) AS down_payment_count,
       (count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved')) / nullif(count(SK_ID_PREV), 0) AS approval_rate,
       (count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')) / nullif(count(SK_ID_PREV), 0) AS refusal_rate
FROM p GROUP BY SK_ID_CURR
"""

POS_CASH_SUMMARY_SQL = """
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF,
         (CASE WHEN lower(CAST(CNT_INSTALMENT AS VARCHAR)) = 'nan' THEN NULL ELSE CNT_INSTALMENT END) AS inst, (CASE WHEN lower(CAST(CNT_INSTALMENT_FUTURE AS VARCHAR)) = 'nan' THEN NULL ELSE CNT_INSTALMENT_FUTURE END) AS fut
  FROM pos_cash_balance)
SELECT SK_ID_CURR AS sk_id_curr,
       count(DISTINCT SK_ID_PREV) AS contract_count, count(MONTHS_BALANCE) AS month_count,
       avg(SK_DPD) AS avg_dpd, max(SK_DPD) AS max_dpd, count(*) FILTER (WHERE SK_DPD > 0) AS dpd_months,
       avg(SK_DPD_DEF) AS avg_dpd_def, max(SK_DPD_DEF) AS max_dpd_def,
       count(*) FILTER (WHERE SK_DPD_DEF > 0) AS dpd_def_months,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active') AS active_count,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Completed') AS completed_count,
       avg(inst) AS avg_installments, avg(fut) AS avg_future_installments, min(fut) AS min_future_installments,
       (count(*) FILTER (WHERE SK_DPD > 0)) / nullif(count(MONTHS_BALANCE), 0) AS dpd_ratio,
       (count(*) FILTER (WHERE SK_DPD_DEF > 0)) / nullif(count(MONTHS_BALANCE), 0) AS dpd_def_ratio,
       (count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Active')) / nullif(count(MONTHS_BALANCE), 0) AS active_ratio
FROM p GROUP BY SK_ID_CURR
"""

CREDIT_CARD_SUMMARY_SQL = """
WITH c AS (
  SELECT SK_ID_CURR, SK_ID_PREV, SK_DPD, SK_DPD_DEF,
         (CASE WHEN lower(CAST(AMT_BALANCE AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_BALANCE END) AS bal, (CASE WHEN lower(CAST(AMT_CREDIT_LIMIT_ACTUAL AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL END) AS lim,
         (CASE WHEN lower(CAST(AMT_DRAWINGS_CURRENT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_DRAWINGS_CURRENT END) AS draw, (CASE WHEN lower(CAST(AMT_PAYMENT_CURRENT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_PAYMENT_CURRENT END) AS pay,
         (CASE WHEN lower(CAST(AMT_INST_MIN_REGULARITY AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_INST_MIN_REGULARITY END) AS minpay,
         (CASE WHEN lower(CAST(CNT_DRAWINGS_CURRENT AS VARCHAR)) = 'nan' THEN NULL ELSE CNT_DRAWINGS_CURRENT END) AS ndraw,
         (CASE WHEN lower(CAST(CNT_INSTALMENT_MATURE_CUM AS VARCHAR)) = 'nan' THEN NULL ELSE CNT_INSTALMENT_MATURE_CUM END) AS mature
  FROM credit_card_balance),
u AS (SELECT *, CASE WHEN lim > 0 THEN bal / lim END AS util FROM c),
a AS (
  SELECT SK_ID_CURR AS sk_id_curr,
         count(DISTINCT SK_ID_PREV) AS contract_count, count(*) AS month_count,
         avg(bal) AS avg_balance, max(bal) AS max_balance, avg(lim) AS avg_limit, max(lim) AS max_limit,
         avg(util) AS avg_utilisation, max(util) AS max_utilisation,
         coalesce(sum(draw), 0) AS total_drawings, avg(draw) AS avg_drawings,
         coalesce(sum(ndraw), 0) AS total_drawing_count,
         coalesce(sum(pay), 0) AS total_payment, avg(pay) AS avg_payment, count(pay) AS payment_months,
         avg(minpay) AS avg_min_payment, max(mature) AS max_mature,
         avg(SK_DPD) AS avg_dpd, max(SK_DPD) AS max_dpd, count(*) FILTER (WHERE SK_DPD > 0) AS dpd_months,
         avg(SK_DPD_DEF) AS avg_dpd_def, max(SK_DPD_DEF) AS max_dpd_def,
         count(*) FILTER (WHERE SK_DPD_DEF > 0) AS dpd_def_months
  FROM u GROUP BY SK_ID_CURR)
SELECT *, dpd_months / nullif(month_count, 0) AS dpd_ratio, dpd_def_months / nullif(month_count, 0) AS dpd_def_ratio,
       payment_months / nullif(month_count, 0) AS payment_month_ratio,
       total_payment / nullif(avg_min_payment, 0) AS payment_to_min_ratio
FROM a
"""

INSTALMENT_SUMMARY_SQL = """
WITH i AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
         (CASE WHEN lower(CAST(DAYS_ENTRY_PAYMENT AS VARCHAR)) = 'nan' THEN NULL ELSE DAYS_ENTRY_PAYMENT END) - (CASE WHEN lower(CAST(DAYS_INSTALMENT AS VARCHAR)) = 'nan' THEN NULL ELSE DAYS_INSTALMENT END) AS delay,
         (CASE WHEN lower(CAST(AMT_INSTALMENT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_INSTALMENT END) AS inst, (CASE WHEN lower(CAST(AMT_PAYMENT AS VARCHAR)) = 'nan' THEN NULL ELSE AMT_PAYMENT END) AS pay
  FROM installments_payments),
r AS (
  SELECT *, CASE WHEN delay > 0 THEN 1 ELSE 0 END AS late,
         CASE WHEN inst > 0 THEN pay / inst END AS ratio,
         CASE WHEN pay IS NULL OR inst IS NULL THEN NULL WHEN pay < inst THEN 1 ELSE 0 END AS under
  FROM i)
SELECT SK_ID_CURR AS sk_id_curr,
       count(SK_ID_PREV) AS instalment_count, avg(delay) AS avg_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 0) AS late_count, count(*) FILTER (WHERE under = 1) AS underpaid_count,
       avg(ratio) AS avg_payment_ratio, coalesce(sum(inst), 0) AS total_instalment,
       coalesce(sum(pay), 0) AS total_payment, avg(inst) AS avg_instalment, avg(pay) AS avg_payment,
       avg(late) AS late_ratio, avg(under) AS underpaid_ratio,
       CASE WHEN coalesce(sum(inst), 0) > 0 THEN coalesce(sum(pay), 0) / sum(inst) END AS overall_payment_ratio
FROM r GROUP BY SK_ID_CURR
"""

BUREAU_ROLL_RATES_SQL = """
WITH months AS (SELECT SK_ID_BUREAU AS line, MONTHS_BALANCE AS m, max(strpos('XC012345', STATUS)) AS at FROM bureau_balance
                WHERE STATUS IN ('X', 'C', '0', '1', '2', '3', '4', '5') GROUP BY ALL),
counts AS (SELECT substr('XC012345', a.at, 1) AS from_status, substr('XC012345', b.at, 1) AS to_status, count(*) AS transitions
           FROM months a JOIN months b ON a.line = b.line AND b.m = a.m + 1 GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS roll_rate FROM counts
"""
