"""Criteria for rule-based phenotyping, with a preset for type 2 diabetes."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.support.sizing import ConfigurableLimit, collect_bounded

MAX_LIST_ENTRIES = ConfigurableLimit("spark.wardlight.maxCriteriaEntries", 100_000)


@dataclass(frozen=True)
class LabRule:
    """Flags a `test` result as abnormal if it exceeds `threshold`, or equals it if `inclusive`."""

    test: str
    threshold: float
    inclusive: bool = True


@dataclass(frozen=True)
class Criteria:
    """Codes, medications and labs that distinguish a condition (`t2`) from a similar one (`t1`).

    Matching ignores case and leading or trailing spaces. A control must have a normal result for a
    test whose name contains `screening_test`, and none of the related codes or prefixes.
    """

    t1_dx: Sequence[str]
    t2_dx: Sequence[str]
    related_dx: Sequence[str]
    related_prefixes: Sequence[str]
    t1_med: Sequence[str]
    t2_med: Sequence[str]
    screening_test: str
    lab_rules: Sequence[LabRule]

    def with_code_lists(self, code_lists_df: DataFrame) -> "Criteria":
        """Return a copy with the five code lists loaded from a (`list_name`, `entry`) table."""
        entries_by_list = {
            name: [] for name in ("t1_dx", "t2_dx", "related_dx", "t1_med", "t2_med")
        }
        entries_df = code_lists_df.filter(
            F.col("list_name").isin(*entries_by_list)
        ).dropna()
        for row in collect_bounded(
            entries_df, MAX_LIST_ENTRIES, "criteria entries"
        ).to_pylist():
            entries_by_list[row["list_name"]].append(row["entry"])
        return replace(self, **entries_by_list)


# ICD-9 codes, medication names and lab thresholds that define type 2 diabetes cases and controls.
TYPE_2_DIABETES = Criteria(
    t1_dx=(
        "250.01",
        "250.03",
        "250.11",
        "250.13",
        "250.21",
        "250.23",
        "250.31",
        "250.33",
        "250.41",
        "250.43",
        "250.51",
        "250.53",
        "250.61",
        "250.63",
        "250.71",
        "250.73",
        "250.81",
        "250.83",
        "250.91",
        "250.93",
    ),
    t2_dx=(
        "250.00",
        "250.02",
        "250.2",
        "250.22",
        "250.3",
        "250.32",
        "250.4",
        "250.42",
        "250.5",
        "250.52",
        "250.6",
        "250.62",
        "250.7",
        "250.72",
        "250.8",
        "250.82",
        "250.9",
        "250.92",
    ),
    related_dx=(
        "256.4",
        "277.7",
        "648.0",
        "648.00",
        "648.01",
        "648.02",
        "648.03",
        "648.04",
        "648.81",
        "648.82",
        "648.83",
        "648.84",
        "790.2",
        "790.21",
        "790.22",
        "790.29",
        "791.5",
        "V77.1",
    ),
    related_prefixes=("250.",),
    t1_med=(
        "insulin aspart",
        "insulin detemir",
        "insulin glargine",
        "insulin lente",
        "insulin nph",
        "insulin reg",
        "insulin,ultralente",
        "lantus",
    ),
    t2_med=(
        "acarbose",
        "acetohexamide",
        "actos",
        "amaryl",
        "avandia",
        "chlorpropamide",
        "diabanase",
        "diabeta",
        "diabetamide",
        "diabinase",
        "diabinese",
        "exenatide",
        "glimepiride",
        "glipizide",
        "glucatrol",
        "glucotrol",
        "glucotrol xl",
        "glyburide",
        "glynase",
        "metformin",
        "micronase",
        "miglitol",
        "nateglinide",
        "pioglitazone",
        "prandin",
        "repaglinide",
        "rosiglitazone",
        "sitagliptin",
        "tolazamide",
        "tolbutamide",
        "troglitazone",
    ),
    screening_test="glucose",
    lab_rules=(
        LabRule("hba1c", 6.0),
        LabRule("hemoglobin a1c", 6.0),
        LabRule("fasting glucose", 110.0),
        LabRule("fasting blood glucose", 110.0),
        LabRule("fasting plasma glucose", 110.0),
        LabRule("glucose", 110.0, inclusive=False),
        LabRule("glucose, serum", 110.0, inclusive=False),
    ),
)
