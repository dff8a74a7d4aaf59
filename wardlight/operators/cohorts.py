"""Set operations on patient cohorts, using a single aggregation for any number of sets."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_patient_universe(cohorts: Mapping[str, DataFrame]) -> DataFrame:
    """Return every patient in any cohort, with one membership flag per key of `cohorts`."""
    members_df = reduce(
        DataFrame.union,
        [
            df.filter("patient_id IS NOT NULL").select(
                "patient_id", F.lit(i).alias("source")
            )
            for i, df in enumerate(cohorts.values())
        ],
    )
    flags = [F.max(F.col("source") == i).alias(name) for i, name in enumerate(cohorts)]
    return members_df.groupBy("patient_id").agg(*flags)


def select_cohort(
    all_of: Sequence[DataFrame] = (),
    any_of: Sequence[DataFrame] = (),
    none_of: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return patients in every `all_of` table, at least one `any_of` table and no `none_of` table.

    An empty group applies no filter. Null ids are ignored for both inclusion and exclusion.
    """
    if not all_of and not any_of:
        raise ValueError(
            "a cohort needs at least one all_of or any_of set to draw from"
        )
    required_dfs = [*all_of, _union_patient_ids(any_of)] if any_of else all_of
    cohorts = {f"required_{i}": df for i, df in enumerate(required_dfs)}
    is_eligible = reduce(and_, map(F.col, cohorts))
    if none_of:
        cohorts["excluded"] = _union_patient_ids(none_of)
        is_eligible = is_eligible & ~F.col("excluded")
    return build_patient_universe(cohorts).filter(is_eligible).select("patient_id")


def _union_patient_ids(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [df.select("patient_id") for df in dfs])
