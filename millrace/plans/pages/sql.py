"""DuckDB reference SQL for the page queries that do not train a model."""

from millrace.plans.pages.features import NUMERIC_COLUMNS
from millrace.plans.sql import number_sql


def _unquoted_number_sql(column: str) -> str:
    return number_sql(f"""replace({column}, '"', '')""")


_CLEAN_CTE = f"""
WITH clean AS (
    SELECT urlid, {", ".join(f"coalesce({_unquoted_number_sql(name)}, 0) AS {name}" for name in NUMERIC_COLUMNS)},
           coalesce(label = 1, false)::INTEGER AS label, coalesce(replace(alchemy_category, '"', ''), '?') AS category
    FROM page_features
)"""

_CURVE_CTE = f"""
WITH scored AS (
    SELECT * FROM (SELECT urlid, label, {_unquoted_number_sql("alchemy_category_score")} AS score FROM page_features)
    WHERE score NOTNULL AND label IN (0, 1)
), curve AS (
    SELECT DISTINCT score AS threshold,
           sum(label) OVER (ORDER BY score DESC)::BIGINT AS tp, sum(1 - label) OVER (ORDER BY score DESC)::BIGINT AS fp,
           tp / nullif(sum(label) OVER (), 0) AS tpr, fp / nullif(sum(1 - label) OVER (), 0) AS fpr,
           tp / (tp + fp) AS prec, 2 * tp / (tp + fp + sum(label) OVER ()) AS f1
    FROM scored
)"""

PAGE_FEATURE_CLEAN = f"{_CLEAN_CTE} SELECT * EXCLUDE (category) FROM clean"

PAGE_FEATURE_STATS = f"""{_CLEAN_CTE}
SELECT feature, avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value,
       coalesce(var_samp(v), 0) AS variance_value, count(*) FILTER (v <> 0) AS n_nonzero
FROM clean UNPIVOT (v FOR feature IN ({", ".join(NUMERIC_COLUMNS)})) GROUP BY feature"""

PAGE_CATEGORY_FEATURES = f"""{_CLEAN_CTE}, vectors AS (
    SELECT urlid, list_transform(names, lambda name: (name = category)::DOUBLE) || [{", ".join(NUMERIC_COLUMNS)}] AS v
    FROM clean, (SELECT list(DISTINCT category ORDER BY category) AS names FROM clean)
), cells AS (
    SELECT urlid, (generate_subscripts(v, 1) - 1)::INTEGER AS feature_index, unnest(v) AS raw_value FROM vectors
)
SELECT *, coalesce((raw_value - avg(raw_value) OVER w) / nullif(stddev_samp(raw_value) OVER w, 0), 0) AS scaled_value
FROM cells WINDOW w AS (PARTITION BY feature_index)"""

CATEGORY_FREQUENCY_INDEX = f"""{_CLEAN_CTE}
SELECT urlid, category, (dense_rank() OVER (ORDER BY n DESC, category) - 1)::INTEGER AS category_index
FROM (SELECT urlid, category, count(*) OVER (PARTITION BY category) AS n FROM clean)"""

PAGE_BAYES_SMOOTHING_SWEEP = f"""{_CLEAN_CTE}, settings AS (
    SELECT unnest([0.001, 0.01, 0.1, 1, 10]::DOUBLE[]) AS smoothing
), ranked AS (
    SELECT smoothing, sum(label) AS n1, sum(1 - label) AS n0, (n1 + smoothing) / (n0 + smoothing) AS score
    FROM clean, settings GROUP BY smoothing, category
)
SELECT smoothing, sum(a.n1 * b.n0 * (sign(a.score - b.score) + 1) / 2) / nullif(sum(a.n1 * b.n0), 0) AS area_roc
FROM settings LEFT JOIN ranked a USING (smoothing) LEFT JOIN ranked b USING (smoothing) GROUP BY smoothing"""

SCORE_METRICS = f"""{_CURVE_CTE}, strips AS (
    SELECT (fpr - lag(fpr, 1, 0) OVER w) * (tpr + lag(tpr, 1, 0) OVER w) / 2 AS under_roc,
           (tpr - lag(tpr, 1, 0) OVER w) * (prec + lag(prec, 1, prec) OVER w) / 2 + 0 * fpr AS under_pr
    FROM curve WINDOW w AS (ORDER BY threshold DESC)
)
SELECT * FROM (SELECT count(*) AS n_pages, avg(((score > 0.5) = (label = 1))::INTEGER) AS accuracy FROM scored),
              (SELECT sum(under_roc) AS area_roc, sum(under_pr) AS area_pr FROM strips)"""

ROC_CURVE = f"{_CURVE_CTE} SELECT threshold, tp AS true_positives, fp AS false_positives, tpr, fpr FROM curve"

PRECISION_RECALL_CURVE = (
    f'{_CURVE_CTE} SELECT threshold, prec AS "precision", tpr AS recall, f1 FROM curve'
)

BEST_F1_THRESHOLD = f"""{_CURVE_CTE}
SELECT urlid, label, (score >= threshold)::INTEGER AS prediction, threshold, f1
FROM scored, (SELECT threshold, f1 FROM curve ORDER BY f1 DESC, threshold DESC LIMIT 1)"""
