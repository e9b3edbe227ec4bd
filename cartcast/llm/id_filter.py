"""A Bloom filter on document ids, used to filter out most rows at scan time before a shuffle."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.tasks import Columns, unique_column_name, with_computed_columns

# One 64-bit word per four ids gives a false positive rate of about 1%.
_IDS_PER_WORD = 4

# The filter is broadcast, so it is capped at 64 MB. Further ids only raise the false positive rate.
MAX_FILTER_WORDS = 2**23

# Offsets into an id's hash that select the three bits to set within a word.
_HASH_SHIFTS = (46, 52, 58)


def build_id_bloom_filter(ids: DataFrame) -> Callable[[DataFrame, bool], DataFrame]:
    """Return a function that keeps rows whose ``doc_id`` may be in ``ids``, or the remaining rows if
    passed False. Null is treated as a regular id, and rows with the same id get the same result.
    """
    n_words = min(ids.count() // _IDS_PER_WORD + 1, MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _HASH_SHIFTS
    )
    nonzero_words = (
        ids.select(F.xxhash64("doc_id").alias("hash"))
        .groupBy(F.pmod("hash", F.lit(n_words)).alias("word"))
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = ids.sparkSession.sparkContext.broadcast(words)

    def might_contain(hashes: pa.Array) -> Columns:
        hash_values = hashes.flatten().to_numpy()
        masks = np.bitwise_or.reduce(
            [1 << (hash_values >> shift & 63) for shift in _HASH_SHIFTS]
        )
        return [broadcast_words.value[hash_values % n_words] & masks == masks]

    def apply_filter(df: DataFrame, keep_matches: bool) -> DataFrame:
        match_col = unique_column_name(df, "passes")
        flagged = with_computed_columns(
            df, F.array(F.xxhash64("doc_id")), might_contain, f"{match_col} boolean"
        )
        return flagged.filter(F.col(match_col) == keep_matches).drop(match_col)

    return apply_filter
