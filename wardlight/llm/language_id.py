"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that also occur in a language's training text.
With c phrases against n training bytes, c * log n estimates the text's code length under that
language. The log n factor corrects for unequal amounts of training text, and the language with the
lowest normalised phrase count is predicted. Matching is case-insensitive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.llm.suffix_automaton import SuffixAutomaton, Windows
from wardlight.llm.texts import text_or_empty, text_slices
from wardlight.support.sizing import collect_bounded

UNDETERMINED = "und"

# Phrases never cross a window boundary, which adds at most one phrase per window for any language.
WINDOW_BYTES = 1024
SLICE_BYTES = 8 * 1024 * 1024
ROWS_PER_STRATUM = 8

_LETTER = r"\p{L}"
_AUTOMATON_SCHEMA = "lang string, n_bytes long, transitions binary"


@dataclass(frozen=True)
class LanguageModel:
    """Languages sorted by name, each with its sample size in bytes and automaton transitions."""

    languages: list[str]
    sample_sizes: list[int]
    transitions: list[bytes]


def train_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 512,
    excerpt_chars: int = 4096,
    sample_chars: int = 131_072,
    max_languages: int = 200,
) -> LanguageModel:
    """Build one suffix automaton per language in parallel, from a bounded sample.

    Each language's texts are hashed into strata, and the rows with the smallest hashes are taken
    from each stratum, up to `sample_rows` in total. Each task thus shuffles only its top-ranked
    rows, and a group of duplicates fills at most one stratum. Up to `excerpt_chars` are taken from
    the middle of each sampled text, and `sample_chars` is split evenly among the distinct excerpts.
    Rows with no label or no letters are ignored. The model uses at most 36 bytes per sampled byte.
    Raises an error if there are more than `max_languages` labels.
    """
    text = text_or_empty(text_col)
    start = (
        F.greatest(F.lit(0), F.floor((F.length(text) - excerpt_chars) / 2)).cast("int")
        + 1
    )
    excerpts_df = labelled_df.filter(
        F.col(lang_col).isNotNull() & text.rlike(_LETTER)
    ).select(
        F.col(lang_col).cast("string").alias("lang"),
        F.xxhash64(text).alias("draw"),
        F.substring(text, start, excerpt_chars).alias("excerpt"),
    )

    def build_automaton(sample: pa.Table) -> pa.Table:
        texts = sorted(set(pc.utf8_lower(sample["excerpt"]).to_pylist()))
        max_chars = max(1, sample_chars // len(texts))
        joined = " ".join(
            text[max(0, len(text) - max_chars) // 2 :][:max_chars] for text in texts
        ).encode()
        transitions = np.stack(SuffixAutomaton.of(joined)).tobytes()
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "n_bytes": [len(joined)],
                "transitions": [transitions],
            }
        )

    stratum_size = min(ROWS_PER_STRATUM, sample_rows)
    stratum_window = Window.partitionBy(
        "lang", F.pmod("draw", F.lit(sample_rows // stratum_size))
    )
    ranked_df = excerpts_df.withColumn(
        "place", F.row_number().over(stratum_window.orderBy("draw"))
    )
    sample_df = ranked_df.filter(F.col("place") <= stratum_size)
    automata_df = sample_df.groupBy("lang").applyInArrow(
        build_automaton, _AUTOMATON_SCHEMA
    )
    table = collect_bounded(automata_df, max_languages, "languages").sort_by("lang")
    return LanguageModel(*table.to_pydict().values())


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, computed from the text alone without a shuffle.

    The score is the predicted language's softmax probability over the negated normalised phrase
    counts. Ties are broken by language name. Texts that are null or have no letters get `und` with
    score 0, as do all texts if the model has no languages.
    """
    prediction = _predict_language(docs.sparkSession, model, text_col)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Drop documents that are `und` or score below `min_score`, leaving the rest unchanged."""
    prediction = _predict_language(docs.sparkSession, model, text_col)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    broadcast_transitions = spark.sparkContext.broadcast(model.transitions)
    labels = pa.array([*model.languages, UNDETERMINED])
    phrase_bits = np.log2(np.add(model.sample_sizes, 1))
    phrase_weights = (phrase_bits / phrase_bits.max())[:, None]

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = [
            SuffixAutomaton(*np.frombuffer(serialized, np.int32).reshape(3, -1))
            for serialized in broadcast_transitions.value
        ]
        for texts in batches:
            for chunk in text_slices(texts, SLICE_BYTES):
                lowercased = pc.utf8_lower(texts[chunk]).cast(pa.binary()).to_pylist()
                windows = Windows.cut(lowercased, WINDOW_BYTES)
                costs = phrase_weights * [
                    automaton.count_phrases(windows) for automaton in automata
                ]
                min_cost = costs.min(axis=0)
                label_idx = np.where(min_cost > 0, costs.argmin(axis=0), len(automata))
                score = (min_cost > 0) / np.exp(min_cost - costs).sum(axis=0)
                yield pa.StructArray.from_arrays(
                    [labels.take(label_idx), score], ["lang", "score"]
                )

    text = text_or_empty(text_col)
    return predict(F.when(text.rlike(_LETTER), text).otherwise(""))
