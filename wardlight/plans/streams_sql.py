"""DuckDB SQL for the expected contents of the streaming tables after all input is processed."""

from wardlight.plans.intake_sql import GRAPH_RECORDS
from wardlight.plans.seizures_sql import FEED_FORWARD_SCORES

LATEST_LABS = f"""
SELECT patient_id, concept AS test_name, record_time, lab_value
FROM ({GRAPH_RECORDS}) WHERE kind = 'lab'
QUALIFY row_number() OVER (
    PARTITION BY patient_id, concept ORDER BY record_time DESC NULLS LAST, lab_value DESC) = 1"""

SEIZURE_SCORES = f"""
SELECT window_id, probabilities[1] AS seizure_probability, prediction = 0 AS is_seizure
FROM ({FEED_FORWARD_SCORES})"""
