"""DuckDB SQL for the feed-forward EEG classifier and its reports."""

from wardlight.plans.intake_sql import COMPLETE_SIGNALS


def _dense_layer_sql(layer_name: str, input_sql: str, min_activation: str) -> str:
    return f"""
SELECT window_id, split, label, model_no,
       list(greatest(bias + list_dot_product(weights, units), {min_activation}) ORDER BY unit) AS units
FROM ({input_sql}) JOIN (
    SELECT model_no, unit, bias, [coalesce(w, 0) FOR w IN weights] AS weights
    FROM model_weights WHERE model = 'mlp' AND layer = '{layer_name}'
) USING (model_no)
GROUP BY window_id, split, label, model_no"""


def _forward_pass_sql(epochs_expr: str) -> str:
    samples_sql = f"""
SELECT window_id, split, label, CAST(flat AS DOUBLE[]) AS units,
       unnest((SELECT {epochs_expr} FROM model_weights WHERE model = 'mlp')) AS model_no
FROM ({COMPLETE_SIGNALS})"""
    hidden_sql = _dense_layer_sql(
        "dense2", _dense_layer_sql("dense1", samples_sql, "0"), "0"
    )
    return f"""
SELECT *, CAST(list_position(units, list_max(units)) - 1 AS INT) AS prediction,
       list_max(units) + ln(list_sum([exp(u - list_max(units)) FOR u IN units])) AS log_total
FROM ({_dense_layer_sql("output", hidden_sql, "'-inf'::DOUBLE")})"""


_FINAL_EPOCH_OUTPUTS = _forward_pass_sql("[max(model_no)]")

FEED_FORWARD_SCORES = f"""
SELECT window_id, prediction, [exp(u - log_total) FOR u IN units] AS probabilities
FROM ({_FINAL_EPOCH_OUTPUTS})"""

TEST_CONFUSION = f"""
WITH cells AS (
    SELECT CAST(range // 5 AS INT) AS label, CAST(range % 5 AS INT) AS prediction,
           ['Seizure', 'TumorArea', 'HealthyArea', 'EyesClosed', 'EyesOpen'] AS names
    FROM range(25))
SELECT label, prediction, names[label + 1] AS label_name, names[prediction + 1] AS prediction_name,
       count(window_id) AS n_windows,
       n_windows / greatest(sum(n_windows) OVER (PARTITION BY label), 1) AS rate
FROM cells LEFT JOIN (FROM ({_FINAL_EPOCH_OUTPUTS}) WHERE split = 'test') USING (label, prediction)
GROUP BY label, prediction, names"""

LEARNING_CURVE = f"""
WITH metrics AS (
    SELECT model_no AS epoch, split, count(*) AS n_windows,
           100 * count(*) FILTER (prediction = label) / count(*) AS accuracy_pct,
           avg(log_total - units[label + 1]) AS loss
    FROM ({_forward_pass_sql("list(DISTINCT model_no)")})
    WHERE split IN ('train', 'validation') AND label IS NOT NULL GROUP BY ALL)
SELECT *, epoch IS NOT DISTINCT FROM (
           SELECT first(epoch ORDER BY accuracy_pct DESC, epoch)
           FROM metrics WHERE split = 'validation') AS is_best
FROM metrics"""
