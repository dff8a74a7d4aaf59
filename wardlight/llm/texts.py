"""What counts as a text and as a word, for column expressions and for Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Every run of white space except a lone space, which needs no replacing.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_or_empty(text: Column | str) -> Column:
    """The text, with null as the empty text and bytes that are not UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def collapse_spaces(text: Column | str) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text_or_empty(text), _IRREGULAR_SPACE, " ")


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to `limit` at most; a larger item is on its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        reach = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slices of whole texts that bound the working memory of a step."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 1, max_bytes
    )
