"""DuckDB SQL for the bagging samples, scores and ROC curves of logistic ensembles."""

from wardlight.plans.intake_sql import PARSED_SPARSE_LINES
from wardlight.plans.mortality_sql import uniform_draw_sql

BAGGED_LINES = f"""
SELECT * FROM (
    SELECT CAST(unnest(range(1, 6)) AS INT) AS model_id, line_id,
           trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS line
    FROM svm_lines WHERE split = 'training')
WHERE line <> '' AND {uniform_draw_sql("line_id", "model_id")} < 0.4"""

_MEMBER_SCORES = f"""
SELECT line_id, split, label, model_no, 1 / (1 + exp(-coalesce(list_sum(list_transform(
           indices, lambda idx, place: feature_values[place] * weights[idx::BIGINT + 1]
       )), 0))) AS probability
FROM ({PARSED_SPARSE_LINES}) JOIN model_weights ON model = 'logistic' WHERE status = 'ok'"""

FIRST_MEMBER_SCORES = f"""
SELECT line_id, label, probability, CAST(probability > 0.5 AS INT) AS prediction
FROM ({_MEMBER_SCORES}) WHERE model_no = 1"""

ENSEMBLE_SCORES = f"""
SELECT line_id, label, avg(probability) AS probability,
       CAST(avg(probability) > 0.5 AS INT) AS prediction
FROM ({_MEMBER_SCORES}) GROUP BY line_id, label"""

ENSEMBLE_ROC_CURVE = f"""
WITH scores AS (
    SELECT label, round(avg(probability), 9) AS threshold
    FROM ({_MEMBER_SCORES}) WHERE split = 'testing' GROUP BY line_id, label
), curve AS (
    SELECT row_number() OVER falling AS point, threshold,
           sum(sum(1 - label)) OVER falling / nullif(sum(sum(1 - label)) OVER (), 0) AS fpr,
           sum(sum(label)) OVER falling / nullif(sum(sum(label)) OVER (), 0) AS tpr
    FROM scores GROUP BY threshold WINDOW falling AS (ORDER BY threshold DESC)
), trapezoids AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS area
    FROM curve WINDOW along AS (ORDER BY point)
)
SELECT point, threshold, fpr, tpr, sum(area) OVER () AS auc FROM trapezoids"""


def _mean_rank_sql(score_col: str) -> str:
    return f"""rank() OVER (PARTITION BY split, model_no ORDER BY {score_col})
           + (count(*) OVER (PARTITION BY split, model_no, {score_col}) - 1) / 2"""


def _rank_sum_auc_sql(rank_col: str) -> str:
    return f"""(sum({rank_col} * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0)"""


AUC_BY_ENSEMBLE_SIZE = f"""
WITH scores AS (
    SELECT split, model_no, label, round(probability, 9) AS own,
           round(avg(probability) OVER (PARTITION BY line_id ORDER BY model_no), 9) AS joint
    FROM ({_MEMBER_SCORES})
), ranks AS (
    SELECT *, {_mean_rank_sql("own")} AS own_rank, {_mean_rank_sql("joint")} AS joint_rank FROM scores
)
SELECT split, model_no,
       CAST(sum(label) AS BIGINT) AS n_positive, CAST(sum(1 - label) AS BIGINT) AS n_negative,
       {_rank_sum_auc_sql("own_rank")} AS member_auc, {_rank_sum_auc_sql("joint_rank")} AS ensemble_auc
FROM ranks GROUP BY split, model_no"""

DELIVERY_RISKS = """
WITH indexed AS (
    SELECT *, max(event_date) OVER (PARTITION BY patient_id) AS index_date
    FROM clinical_events WHERE patient_id IS NOT NULL
), counts AS (
    SELECT patient_id, index_date, event_id, count(*) AS n FROM indexed
    WHERE event_id IS NOT NULL AND value IS NOT NULL AND index_date - event_date BETWEEN 0 AND 2000
    GROUP BY ALL
), members AS (
    SELECT unnest(range(1, max(len(weights)) + 1)) AS member FROM mortality_model
), sums AS (
    SELECT patient_id, index_date, member, count(max_count) AS known, count(*) AS counted,
           coalesce(sum(weights[member] * n / max_count), 0) AS z
    FROM counts LEFT JOIN mortality_model USING (event_id), members GROUP BY ALL
)
SELECT patient_id, index_date, CAST(known AS INT) AS n_features,
       CAST(counted - known AS INT) AS n_unknown,
       avg(1 / (1 + exp(least(-z, 700)))) AS probability
FROM sums GROUP BY ALL"""
