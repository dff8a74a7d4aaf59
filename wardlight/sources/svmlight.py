"""Read and write labelled sparse samples in SVMlight format: `label idx:value idx:value ...`.

Spark's libsvm reader is not used because indices are zero-based by default, which it rejects, and a
malformed line must not fail the load. Lines are parsed with Arrow string kernels, which are several
times faster than Spark's regular expressions.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.parsing import DECIMAL_NUMBER
from wardlight.functions.text import WHITE_SPACE
from wardlight.support.files import exists

SPLITS = ("training", "testing")
COPIES_PER_TASK = 100_000

_LINE_PATTERN = rf"^[01](?:[{WHITE_SPACE}]+\d+:{DECIMAL_NUMBER})*$"


def read_sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `training` and `testing` splits in `folder` as `line_id`, `split` and `line`.

    Each split may be a file or a directory of part files, and one may be missing. `line_id` hashes
    the split, the text and the occurrence number among duplicate lines. Sampling keyed on it does
    not depend on line order or file partitioning, and duplicates are sampled independently.
    """
    split_dfs = [
        spark.read.text(f"{folder}/{split}").select(
            F.lit(split).alias("split"), "value"
        )
        for split in SPLITS
        if exists(spark, f"{folder}/{split}")
    ]
    if not split_dfs:
        raise FileNotFoundError(f"{folder} holds neither of {' and '.join(SPLITS)}")
    counts = reduce(DataFrame.union, split_dfs).groupBy("split", "value").count()
    chunks = counts.selectExpr(
        "*", f"explode(sequence(1L, count, {COPIES_PER_TASK}L)) AS first"
    )
    # Repartition the extra chunks of very frequent lines to avoid skew; first chunks stay in place.
    balanced = chunks.filter("first = 1").union(
        chunks.filter("first > 1").repartition("value", "first")
    )
    copies = balanced.selectExpr(
        "*",
        f"explode(sequence(first, least(count, first + {COPIES_PER_TASK - 1}))) AS copy",
    )
    return copies.selectExpr(
        "xxhash64(split, value, copy) AS line_id", "split", "value AS line"
    )


def parse_svmlight(lines: DataFrame, index_base: int = 0) -> DataFrame:
    """Replace `line` with `status`, `label`, zero-based `indices` and `feature_values`.

    The status is 'blank' for a line without tokens. It is 'ok' for a label of 0 or 1 followed by
    pairs with strictly ascending 32-bit indices and finite values, and 'malformed' otherwise. The
    other three columns are null unless the status is 'ok'.
    """

    @F.arrow_udf(
        "status string, label int, indices array<int>, feature_values array<double>"
    )
    def parse(text: pa.Array) -> pa.Array:
        return parse_lines(text, index_base)

    # The generator blocks predicate pushdown, which would otherwise parse each line twice.
    return lines.select("*", F.inline(F.array(parse("line")))).drop("line")


def valid_samples(lines: DataFrame, index_base: int = 0) -> DataFrame:
    """Parse SVMlight lines, dropping blank and malformed ones."""
    return parse_svmlight(lines, index_base).filter("status = 'ok'").drop("status")


def svmlight_line(index_base: int = 0) -> Column:
    """Format `label`, `indices` and `feature_values` as an SVMlight line, to six decimal places."""
    pairs = F.zip_with(
        "indices",
        "feature_values",
        lambda idx, value: F.format_string("%d:%.6f", idx + index_base, value),
    )
    return F.concat_ws(" ", F.col("label").cast("string"), pairs)


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite `path` with the `line` column as plain text."""
    lines.select("line").write.mode("overwrite").text(path)


def write_svmlight(samples: DataFrame, path: str, index_base: int = 0) -> None:
    """Write labelled vectors without their IDs. Use `index_base=1` for other libsvm readers."""
    write_lines(samples.select(svmlight_line(index_base).alias("line")), path)


def parse_lines(lines: pa.Array, index_base: int = 0) -> pa.StructArray:
    """Parse one Arrow batch of lines into the fields described in `parse_svmlight`."""
    text = pc.ascii_trim(lines.fill_null(""), WHITE_SPACE)
    well_formed = pc.match_substring_regex(text, _LINE_PATTERN)
    tokens = pc.ascii_split_whitespace(pc.if_else(well_formed, text, "0"))
    pairs = pc.list_slice(tokens, 1)
    numbers = (
        pc.split_pattern(pairs.flatten(), ":").flatten().cast(pa.float64()).to_numpy()
    )
    indices = numbers[::2] - index_base
    values = numbers[1::2]

    row_indices = pairs.value_parent_indices().to_numpy()
    is_valid_pair = (indices >= 0) & (indices < 2**31) & np.isfinite(values)
    is_valid_pair[1:] &= (indices[1:] > indices[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    is_invalid = ~well_formed.to_numpy(zero_copy_only=False)
    is_invalid[row_indices[~is_valid_pair]] = True

    def to_list_array(elements: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            pairs.offsets, elements, mask=pa.array(is_invalid)
        )

    fields = {
        "status": pc.if_else(
            pc.equal(text, ""), "blank", pc.if_else(is_invalid, "malformed", "ok")
        ),
        "label": pc.if_else(
            is_invalid, None, pc.list_element(tokens, 0).cast(pa.int32())
        ),
        "indices": to_list_array(np.where(is_valid_pair, indices, 0).astype(np.int32)),
        "feature_values": to_list_array(values),
    }
    return pa.StructArray.from_arrays(fields.values(), fields)
