"""Input table schemas. Codes are always strings, to preserve zeros as in `0389` and `250.00`."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SAMPLE_COLUMNS = tuple(f"x{position}" for position in range(1, 179))

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "clinical_events": _schema(
        patient_id=_ID,
        event_id=_TEXT,
        event_description=_TEXT,
        event_date=_DATE,
        value=_DOUBLE,
    ),
    "mortality": _schema(patient_id=_ID, death_date=_DATE, label=_INT),
    "encounters": _schema(encounter_id=_ID, member_id=_ID, encounter_datetime=_TEXT),
    "encounter_dx": _schema(encounter_id=_ID, code=_TEXT, seq_num=_INT),
    "lab_results": _schema(
        member_id=_ID, date_resulted=_TEXT, result_name=_TEXT, numeric_result=_TEXT
    ),
    "medication_orders": _schema(member_id=_ID, order_date=_TEXT, drug_name=_TEXT),
    "patients": _schema(subject_id=_ID, sex=_TEXT, dob=_TEXT, dod=_TEXT),
    "outcomes": _schema(subject_id=_ID, split=_TEXT, mortality=_INT),
    "svm_lines": _schema(line_id=_ID, split=_TEXT, line=_TEXT),
    "eeg_windows": _schema(
        window_id=_ID, split=_TEXT, **dict.fromkeys(SAMPLE_COLUMNS, _INT), y=_INT
    ),
    "patient_vectors": _schema(patient_id=_ID, coords=ArrayType(_DOUBLE)),
    "similarity_pairs": _schema(src=_ID, dst=_ID, similarity=_DOUBLE),
    "mortality_model": _schema(
        event_id=_TEXT, max_count=_ID, weights=ArrayType(_DOUBLE)
    ),
    "code_lists": _schema(list_name=_TEXT, entry=_TEXT),
    "model_weights": _schema(
        model=_TEXT,
        model_no=_INT,
        layer=_TEXT,
        unit=_INT,
        code=_TEXT,
        bias=_DOUBLE,
        weights=ArrayType(_DOUBLE),
    ),
}
