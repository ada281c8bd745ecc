"""Reference SQL (DuckDB dialect, raw tables as views under their names) for the scorecard explanations."""


def _nan(col: str) -> str:
    return f"(CASE WHEN lower(CAST({col} AS VARCHAR)) = 'nan' THEN NULL ELSE {col} END)"


LINEAR_ATTRIBUTIONS_SQL = f"""
WITH a AS (
  SELECT SK_ID_CURR AS sk_id_curr, {_nan('EXT_SOURCE_2')} AS e2, {_nan('EXT_SOURCE_3')} AS e3,
         {_nan('AMT_CREDIT')} / nullif({_nan('AMT_INCOME_TOTAL')}, 0) AS r,
         CASE WHEN CODE_GENDER = 'M' THEN 1.0 ELSE 0.0 END AS g, CASE WHEN FLAG_OWN_CAR = 'Y' THEN 1.0 ELSE 0.0 END AS c
  FROM application_train),
m AS (SELECT avg(e2) AS m2, avg(e3) AS m3, avg(r) AS mr, avg(g) AS mg, avg(c) AS mc FROM a),
f AS (SELECT sk_id_curr, coalesce(e2, m2) AS e2, coalesce(e3, m3) AS e3, coalesce(r, mr) AS r, g, c,
             m2, m3, mr, mg, mc,
             1.5 + (-3.0) * m2 + (-2.5) * m3 + 0.08 * mr + 0.3 * mg + (-0.1) * mc AS base_value
      FROM a, m)
SELECT sk_id_curr, 'EXT_SOURCE_2' AS feature, e2 AS value, -3.0 * (e2 - m2) AS contribution, base_value FROM f
UNION ALL SELECT sk_id_curr, 'EXT_SOURCE_3', e3, -2.5 * (e3 - m3), base_value FROM f
UNION ALL SELECT sk_id_curr, 'CREDIT_INCOME_RATIO', r, 0.08 * (r - mr), base_value FROM f
UNION ALL SELECT sk_id_curr, 'CODE_GENDER_M', g, 0.3 * (g - mg), base_value FROM f
UNION ALL SELECT sk_id_curr, 'FLAG_OWN_CAR_Y', c, -0.1 * (c - mc), base_value FROM f
"""

GLOBAL_IMPORTANCE_SQL = f"""
WITH a AS ({LINEAR_ATTRIBUTIONS_SQL}),
g AS (SELECT feature, avg(abs(contribution)) AS mean_abs_contribution FROM a GROUP BY feature)
SELECT feature, mean_abs_contribution,
       CAST(row_number() OVER (ORDER BY mean_abs_contribution DESC, feature) AS INTEGER) AS rank
FROM g
"""

_RANKED = f"""
WITH a AS ({LINEAR_ATTRIBUTIONS_SQL}),
kept AS (SELECT * FROM a WHERE feature NOT IN ('CODE_GENDER', 'NAME_FAMILY_STATUS', 'NAME_EDUCATION_TYPE',
                                               'FLAG_OWN_CAR', 'FLAG_OWN_REALTY')
         AND NOT (feature LIKE 'CODE\\_GENDER\\_%' ESCAPE '\\' OR feature LIKE 'NAME\\_FAMILY\\_STATUS\\_%' ESCAPE '\\'
                  OR feature LIKE 'NAME\\_EDUCATION\\_TYPE\\_%' ESCAPE '\\' OR feature LIKE 'FLAG\\_OWN\\_CAR\\_%' ESCAPE '\\'
                  OR feature LIKE 'FLAG\\_OWN\\_REALTY\\_%' ESCAPE '\\')),
sized AS (SELECT *, abs(contribution) / greatest(0.01, max(abs(contribution)) OVER (PARTITION BY sk_id_curr))
                 AS relative_size,
                 CASE WHEN contribution > 0 THEN 'increasing' WHEN contribution < 0 THEN 'reducing' END AS direction
          FROM kept),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sk_id_curr, direction
                                        ORDER BY CASE WHEN direction = 'increasing' THEN -contribution
                                                      ELSE contribution END, feature) AS rank
           FROM sized WHERE direction IS NOT NULL)"""

TOP_CONTRIBUTORS_SQL = f"""
{_RANKED}
SELECT sk_id_curr, direction, CAST(rank AS INTEGER) AS rank, feature, contribution, relative_size
FROM ranked WHERE rank <= 3
"""

EXPLANATION_ROWS_SQL = f"""
{_RANKED},
top AS (SELECT * FROM ranked WHERE rank <= 3)
SELECT a.SK_ID_CURR AS sk_id_curr,
       coalesce(list({{'feature': feature,
                       'contribution': CAST(round(CAST(CAST(contribution AS VARCHAR) AS DECIMAL(38,18)), 6) AS DOUBLE)}}
                     ORDER BY rank) FILTER (WHERE direction = 'increasing'), []) AS increasing,
       coalesce(list({{'feature': feature,
                       'contribution': CAST(round(CAST(CAST(contribution AS VARCHAR) AS DECIMAL(38,18)), 6) AS DOUBLE)}}
                     ORDER BY rank) FILTER (WHERE direction = 'reducing'), []) AS reducing
FROM application_train a LEFT JOIN top ON a.SK_ID_CURR = top.sk_id_curr
GROUP BY a.SK_ID_CURR
"""
