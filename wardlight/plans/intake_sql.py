"""DuckDB SQL for the typed input tables. The other jobs' queries build on these."""

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)"
)


def _parse_timestamp_sql(column: str) -> str:
    offset = f"rpad(replace({column}[21:], ':', ''), 4, '0')"
    offset_minutes = (
        f"TRY_CAST({offset}[1:2] AS INT) * 60 + TRY_CAST({offset}[3:4] AS INT)"
    )
    return f"""CASE WHEN regexp_full_match({column}, '{_TIMESTAMP_PATTERN}')
        THEN TRY_CAST({column}[1:19] AS TIMESTAMP)
             - to_minutes(if({column}[20] = '-', -1, 1) * ({offset_minutes})) END"""


CLEAN_CODE_LISTS = """
SELECT list_name, lower(trim(entry, ' ')) AS entry, count(*) AS n_lines
FROM code_lists WHERE trim(entry, ' ') <> '' GROUP BY 1, 2"""

_SAMPLE_COLUMNS = ", ".join(f"x{position}" for position in range(1, 179))

COMPLETE_SIGNALS = f"""
SELECT window_id, split, CASE WHEN y BETWEEN 1 AND 5 THEN y - 1 END AS label,
       CAST([{_SAMPLE_COLUMNS}] AS FLOAT[]) AS flat
FROM eeg_windows WHERE COLUMNS('^x[0-9]+$') IS NOT NULL"""

SIGNAL_LAYOUTS = f"""
SELECT *, [flat] AS channel_first, list_transform(flat, lambda x: [x]) AS time_major
FROM ({COMPLETE_SIGNALS}) WHERE label IS NOT NULL"""

PARSED_SPARSE_LINES = rf"""
WITH tokenised AS (
    SELECT line_id, split, regexp_extract_all(coalesce(line, ''), '[^ \t\r\n]+') AS tokens
    FROM svm_lines
), parsed AS (
    SELECT *,
           [TRY_CAST(split_part(t, ':', 1) AS INT) FOR t IN tokens[2:]] AS idx,
           [TRY_CAST(split_part(t, ':', 2) AS DOUBLE) FOR t IN tokens[2:]] AS vals
    FROM tokenised
), judged AS (
    SELECT *, len(tokens) > 0 AND tokens[1] IN ('0', '1')
           AND len([t FOR t IN tokens[2:] IF NOT regexp_full_match(t, '\d+:{_NUMBER_PATTERN}')]) = 0
           AND list_count(idx) = len(idx)
           AND len([i FOR i IN range(1, len(idx)) IF idx[i] >= idx[i + 1]]) = 0
           AND len([v FOR v IN vals IF isfinite(v)]) = len(vals) AS ok
    FROM parsed
)
SELECT line_id, split,
       CASE WHEN len(tokens) = 0 THEN 'blank' WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
       CASE WHEN ok THEN TRY_CAST(tokens[1] AS INT) END AS label,
       CASE WHEN ok THEN idx END AS indices,
       CASE WHEN ok THEN vals END AS feature_values
FROM judged"""

MEDICATION_FACTS = f"""
SELECT member_id AS patient_id, {_parse_timestamp_sql("order_date")} AS ts, lower(drug_name) AS medicine
FROM medication_orders WHERE member_id IS NOT NULL AND drug_name IS NOT NULL"""

LAB_FACTS = f"""
SELECT member_id AS patient_id, {_parse_timestamp_sql("date_resulted")} AS ts, lower(result_name) AS test_name,
       TRY_CAST(digits AS DOUBLE) AS value
FROM (SELECT *, trim(replace(numeric_result, ',', ''), ' ') AS digits FROM lab_results)
WHERE member_id IS NOT NULL AND result_name IS NOT NULL
  AND regexp_full_match(digits, '{_NUMBER_PATTERN}') AND isfinite(TRY_CAST(digits AS DOUBLE))"""

VISITS = f"""
SELECT DISTINCT encounter_id, member_id AS patient_id, {_parse_timestamp_sql("encounter_datetime")} AS ts
FROM encounters WHERE member_id IS NOT NULL"""

DIAGNOSIS_FACTS = f"""
SELECT patient_id, encounter_id, ts, code, seq_num
FROM encounter_dx JOIN ({VISITS}) USING (encounter_id) WHERE code IS NOT NULL"""

GRAPH_RECORDS = f"""
SELECT patient_id, kind, concept, CAST(epoch(ts) AS BIGINT) AS record_time, lab_value, seq_num
FROM (
    SELECT member_id AS patient_id, 'lab' AS kind, result_name AS concept,
           {_parse_timestamp_sql("date_resulted")} AS ts, numeric_result AS lab_value, NULL::INT AS seq_num
    FROM lab_results WHERE numeric_result <> ''
    UNION ALL
    SELECT member_id, 'medication', drug_name, {_parse_timestamp_sql("order_date")}, NULL, NULL
    FROM medication_orders
    UNION ALL
    SELECT patient_id, 'diagnosis', code, ts, NULL, seq_num FROM ({DIAGNOSIS_FACTS}))
WHERE concept IS NOT NULL AND patient_id IN (SELECT subject_id FROM patients)"""

DIAGNOSIS_CATEGORIES = """
SELECT encounter_id, code, seq_num, if(code LIKE 'E%', code[1:4], code[1:3]) AS category
FROM encounter_dx"""
