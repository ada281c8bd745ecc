"""Reference SQL (DuckDB dialect, raw tables as views under their names) for the monitoring jobs."""

from lendlake.operators.attribution import PROTECTED_ATTRIBUTES
from lendlake.plans.scoring_sql import SCORECARD_SCORES_SQL

_MEMBERS = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, {a} AS group_value, TARGET AS y, predicted_default AS p FROM labelled" for a in PROTECTED_ATTRIBUTES)

FAIRNESS_AUDIT_SQL = f"""
WITH scores AS ({SCORECARD_SCORES_SQL}),
labelled AS (SELECT a.*, s.predicted_default FROM scores s JOIN application_train a ON s.sk_id_curr = a.SK_ID_CURR
             WHERE s.split = 'train'),
rates AS (SELECT attribute, group_value, count(*) AS applicants, avg(1 - p) AS f, avg(p) FILTER (y = 1) AS tpr,
                 avg(p) FILTER (y = 0) AS fpr
          FROM ({_MEMBERS}) WHERE group_value IS NOT NULL GROUP BY ALL)
SELECT attribute, group_value, applicants, f AS favourable_rate, f - max(f) OVER w AS parity_difference,
       f / nullif(max(f) OVER w, 0) AS disparate_impact_ratio, tpr AS true_positive_rate, fpr AS false_positive_rate,
       greatest(max(tpr) OVER w - min(tpr) OVER w, max(fpr) OVER w - min(fpr) OVER w) AS equalised_odds_gap
FROM rates WINDOW w AS (PARTITION BY attribute)
"""

SCORE_DRIFT_SQL = f"""
WITH scores AS ({SCORECARD_SCORES_SQL}),
ranked AS (SELECT default_probability AS p, count(*) OVER (ORDER BY default_probability) AS upto, count(*) OVER () AS total
           FROM scores WHERE split = 'train' AND default_probability IS NOT NULL),
edges AS (SELECT k, min(p) AS edge FROM ranked, range(1, 10) AS r(k) WHERE 10 * upto >= k * total GROUP BY k),
placed AS (SELECT split, 'band' AS grouping, risk_band AS bucket FROM scores
           UNION ALL
           SELECT split, 'decile', CASE WHEN default_probability IS NULL THEN 'none'
                  ELSE CAST(1 + (SELECT count(*) FROM edges WHERE edge < default_probability) AS VARCHAR) END FROM scores),
buckets AS (SELECT 'band' AS grouping, unnest(['Low', 'Medium', 'High']) AS bucket
            UNION ALL SELECT 'decile', unnest(['1', '2', '3', '4', '5', '6', '7', '8', '9', '10', 'none'])),
counts AS (SELECT b.grouping, b.bucket, count(*) FILTER (split = 'train') AS train_count, count(*) FILTER (split = 'test') AS test_count
           FROM buckets b LEFT JOIN placed p ON b.grouping = p.grouping AND b.bucket = p.bucket GROUP BY ALL),
shares AS (SELECT *, train_count / (SELECT count(*) FROM scores WHERE split = 'train') AS train_share,
                  test_count / (SELECT count(*) FROM scores WHERE split = 'test') AS test_share FROM counts),
filled AS (SELECT *, CASE WHEN test_share = 0 THEN 0.0001 ELSE test_share END AS t,
                  CASE WHEN train_share = 0 THEN 0.0001 ELSE train_share END AS r FROM shares)
SELECT grouping, bucket, train_count, test_count, train_share, test_share, (t - r) * ln(t / r) AS contribution,
       sum((t - r) * ln(t / r)) OVER (PARTITION BY grouping) AS stability_index
FROM filled
"""
