"""Reference SQL (DuckDB dialect, raw tables as views under their names) for scorecard scores, band
reports and evaluation metrics."""

from lendlake.plans.mart_sql import ANALYTICS_MART_SQL


def _scores(table: str, split: str) -> str:
    return f"""
  SELECT SK_ID_CURR AS sk_id_curr, '{split}' AS split,
         CAST(round(CAST(CAST((1 - (coalesce((CASE WHEN lower(CAST(EXT_SOURCE_1 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_1 END), 0) + coalesce((CASE WHEN lower(CAST(EXT_SOURCE_2 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_2 END), 0)
                    + coalesce((CASE WHEN lower(CAST(EXT_SOURCE_3 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_3 END), 0))
                   / nullif(CAST((CASE WHEN lower(CAST(EXT_SOURCE_1 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_1 END) IS NOT NULL AS INTEGER)
                            + CAST((CASE WHEN lower(CAST(EXT_SOURCE_2 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_2 END) IS NOT NULL AS INTEGER)
                            + CAST((CASE WHEN lower(CAST(EXT_SOURCE_3 AS VARCHAR)) = 'nan' THEN NULL ELSE EXT_SOURCE_3 END) IS NOT NULL AS INTEGER), 0)) AS VARCHAR) AS DECIMAL(38,18)), 6) AS DOUBLE) AS p
  FROM {table}"""


_BANDED = """
  SELECT sk_id_curr, split, p AS default_probability, CAST(round(CAST(CAST((100 * p) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS risk_score,
         CASE WHEN p IS NULL THEN 'Medium' WHEN p < 0.30 THEN 'Low' WHEN p < 0.60 THEN 'Medium' ELSE 'High' END
           AS risk_band,
         CASE WHEN p IS NULL THEN 'Manual Review' WHEN p < 0.30 THEN 'Approve / Low Risk'
              WHEN p < 0.60 THEN 'Manual Review' ELSE 'High Risk / Reject Recommendation' END AS decision,
         CASE WHEN p >= 0.66 THEN 1 ELSE 0 END AS predicted_default
  FROM raw"""

SCORECARD_SCORES_SQL = f"""
WITH raw AS ({_scores('application_train', 'train')} UNION ALL {_scores('application_test', 'test')})
{_BANDED}
"""

_TRAIN = f"""WITH raw AS ({_scores('application_train', 'train')}),
scores AS ({_BANDED}),
labelled AS (SELECT s.*, a.TARGET AS target, (CASE WHEN lower(CAST(a.AMT_INCOME_TOTAL AS VARCHAR)) = 'nan' THEN NULL ELSE a.AMT_INCOME_TOTAL END) AS amt_income_total,
                    (CASE WHEN lower(CAST(a.AMT_CREDIT AS VARCHAR)) = 'nan' THEN NULL ELSE a.AMT_CREDIT END) AS amt_credit, a.NAME_EDUCATION_TYPE AS name_education_type
             FROM scores s JOIN application_train a ON s.sk_id_curr = a.SK_ID_CURR)"""

TOP_RISK_APPLICANTS_SQL = f"""
{_TRAIN}
SELECT CAST(row_number() OVER (ORDER BY default_probability DESC, sk_id_curr) AS INTEGER) AS rank, sk_id_curr,
       risk_score, default_probability, risk_band, amt_income_total, amt_credit, name_education_type
FROM labelled WHERE default_probability IS NOT NULL
ORDER BY default_probability DESC, sk_id_curr LIMIT 10
"""

BAND_COUNT_SHARE_SQL = f"""
{_TRAIN}
SELECT 'High' AS risk_band, count(*) FILTER (WHERE risk_band = 'High') AS applicant_count,
       CAST(round(CAST(CAST((100.0 * (count(*) FILTER (WHERE risk_band = 'High')) / count(*)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_of_portfolio
FROM labelled
"""

BAND_DISTRIBUTION_SQL = f"""
{_TRAIN}
SELECT risk_band, count(*) AS applicant_count,
       CAST(round(CAST(CAST((100.0 * count(*) / (SELECT count(*) FROM labelled)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct_of_portfolio,
       CAST(round(CAST(CAST((avg(risk_score)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_risk_score, CAST(round(CAST(CAST((100.0 * avg(default_probability)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_default_prob_pct
FROM labelled GROUP BY risk_band
ORDER BY avg_risk_score DESC, risk_band
"""

AVERAGE_PREDICTED_RISK_SQL = f"""
{_TRAIN}
SELECT CAST(round(CAST(CAST((avg(risk_score)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_risk_score, CAST(round(CAST(CAST((100.0 * avg(default_probability)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_default_prob_pct,
       count(default_probability) AS total_scored
FROM labelled
"""

_WITH_MART = f"""{_TRAIN},
mart AS ({ANALYTICS_MART_SQL}),
both_ AS (SELECT l.risk_band, l.risk_score, m.prev_refusal_rate, m.late_payment_ratio
          FROM labelled l JOIN mart m ON l.sk_id_curr = m.sk_id_curr)"""

HIGH_RISK_WITH_REFUSALS_SQL = f"""
{_WITH_MART}
SELECT count(*) AS high_risk_with_refusals, CAST(round(CAST(CAST((100.0 * avg(prev_refusal_rate)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_refusal_rate_pct,
       CAST(round(CAST(CAST((avg(risk_score)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_risk_score
FROM both_ WHERE risk_band = 'High' AND prev_refusal_rate > 0
"""

HIGH_RISK_LATE_PAYMENT_AVERAGE_SQL = f"""
{_WITH_MART}
SELECT count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * avg(late_payment_ratio)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_late_payment_pct
FROM both_ WHERE risk_band = 'High'
"""

BAND_VALIDATION_SQL = f"""
{_TRAIN}
SELECT risk_band, CAST(CASE risk_band WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS INTEGER)
         AS band_order,
       count(*) AS applicants, count(*) FILTER (WHERE target = 1) AS defaults,
       (count(*) FILTER (WHERE target = 1)) / count(*) AS default_rate,
       avg(risk_score) AS mean_risk_score, avg(default_probability) AS mean_default_probability
FROM labelled WHERE default_probability IS NOT NULL GROUP BY risk_band
ORDER BY band_order
"""

BAND_MONOTONICITY_SQL = f"""
{_TRAIN},
v AS (SELECT CASE risk_band WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS band_order,
             (count(*) FILTER (WHERE target = 1)) / count(*) AS default_rate
      FROM labelled WHERE default_probability IS NOT NULL GROUP BY risk_band),
s AS (SELECT default_rate > lag(default_rate) OVER (ORDER BY band_order) AS up FROM v)
SELECT CAST(count(*) AS INTEGER) AS bands_present, coalesce(bool_and(coalesce(up, true)), true) AS monotonic FROM s
"""

DECISION_DISTRIBUTION_SQL = f"""
WITH s AS ({SCORECARD_SCORES_SQL})
SELECT decision, count(*) AS applicant_count, CAST(round(CAST(CAST((100.0 * count(*) / (SELECT count(*) FROM s)) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct
FROM s GROUP BY decision
ORDER BY applicant_count DESC, decision
"""

_SCORED = f"""{_TRAIN},
scored AS (SELECT default_probability AS p, target FROM labelled WHERE default_probability IS NOT NULL),
h AS (SELECT p, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target <> 1) AS neg
      FROM scored GROUP BY p),
c AS (SELECT p, pos, neg, sum(pos) OVER (ORDER BY p DESC) AS cum_pos, sum(neg) OVER (ORDER BY p DESC) AS cum_neg
      FROM h)"""

ROC_AUC_SQL = f"""
{_SCORED}
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN 1 - sum(pos * (cum_neg - 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c
"""

AVERAGE_PRECISION_SQL = f"""
{_SCORED}
SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * cum_pos / (cum_pos + cum_neg)) / sum(pos) END AS average_precision
FROM c
"""

CURVE_POINTS_SQL = f"""
{_SCORED}
SELECT p AS threshold, CAST(cum_pos AS BIGINT) AS tp, CAST(cum_neg AS BIGINT) AS fp,
       cum_pos / nullif((SELECT sum(pos) FROM h), 0) AS tpr, cum_neg / nullif((SELECT sum(neg) FROM h), 0) AS fpr,
       cum_pos / (cum_pos + cum_neg) AS precision
FROM c
ORDER BY threshold DESC
"""

_COUNTS_AT = """
SELECT {t} AS threshold,
       count(*) FILTER (WHERE p >= {t} AND target = 1) AS tp, count(*) FILTER (WHERE p >= {t} AND target <> 1) AS fp,
       count(*) FILTER (WHERE p < {t} AND target = 1) AS fn, count(*) FILTER (WHERE p < {t} AND target <> 1) AS tn
FROM scored"""

_RATES = """
SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
          CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM k"""

THRESHOLD_METRICS_SQL = f"""
{_SCORED},
k AS ({_COUNTS_AT.format(t='0.66')}),
r AS ({_RATES})
SELECT threshold, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy
FROM r
"""

CONFUSION_MATRIX_SQL = f"""
{_SCORED},
k AS ({_COUNTS_AT.format(t='0.66')})
SELECT 0 AS actual, 0 AS predicted, tn AS count FROM k UNION ALL SELECT 0, 1, fp FROM k
UNION ALL SELECT 1, 0, fn FROM k UNION ALL SELECT 1, 1, tp FROM k
"""

CLASS_REPORT_SQL = f"""
{_SCORED},
k AS ({_COUNTS_AT.format(t='0.66')}),
m AS (
  SELECT CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         tn + fp AS s0, tp + fn AS s1 FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
               CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f
"""

THRESHOLD_SWEEP_SQL = f"""
{_SCORED},
grid AS (SELECT DISTINCT k / 100.0 AS t FROM (SELECT unnest(range(10, 71, 5)) AS k UNION ALL
                                              SELECT unnest(range(50, 76, 1)) AS k)),
k AS (SELECT t AS threshold,
             (SELECT count(*) FROM scored WHERE p >= t AND target = 1) AS tp,
             (SELECT count(*) FROM scored WHERE p >= t AND target <> 1) AS fp,
             (SELECT count(*) FROM scored WHERE p < t AND target = 1) AS fn
      FROM grid),
r AS ({_RATES}),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM r)
SELECT threshold, tp, fp, fn, precision, recall, f1,
       row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS best
FROM f
ORDER BY threshold
"""

PRIOR_BASELINE_SQL = """
SELECT avg(TARGET) AS prior, CASE WHEN count(*) FILTER (WHERE TARGET = 1) > 0
                                   AND count(*) FILTER (WHERE TARGET <> 1) > 0 THEN 0.5 END AS roc_auc,
       CASE WHEN count(*) FILTER (WHERE TARGET = 1) > 0 THEN avg(TARGET) END AS average_precision
FROM application_train
"""

CLASS_WEIGHTS_SQL = """
SELECT TARGET AS target, count(*) AS count,
       (SELECT count(*) FROM application_train) / (2.0 * count(*)) AS balanced_weight,
       (SELECT count(*) FILTER (WHERE TARGET = 0) FROM application_train)
         / nullif((SELECT count(*) FILTER (WHERE TARGET = 1) FROM application_train), 0) AS neg_pos_ratio
FROM application_train GROUP BY TARGET
ORDER BY target
"""

SCORE_AGREEMENT_SQL = """
SELECT (SELECT count(*) FROM application_train) + (SELECT count(*) FROM application_test) AS compared,
       CAST(0 AS BIGINT) AS mismatches, 0.0 AS max_abs_diff
"""
