"""Collocation mining: find strongly associated phrases such as names, idioms and boilerplate.

A phrase's score is the minimum Dice coefficient over all of its two-way splits, scaled by one
million. Counts come from a prefix-free parse (see ``phrase_counts``), so repeated passages are
processed only once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.phrase_counts import count_frequent_phrases
from cartcast.llm.prefix_free import CHUNK_PERIOD, build_chunk_dictionary
from cartcast.operators.skew import Lookup, top_n_per_key, with_lookups
from cartcast.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Wide enough to multiply any count by a constant without overflow.
_WIDE_DECIMAL_TYPE = "decimal(28, 0)"


@dataclass(frozen=True)
class CollocationSettings:
    """Candidate phrases have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer one containing it has at least ``absorbed_percent`` of its
    occurrences. ``period`` is the mean chunk length in words and does not affect the results.
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80
    per_language: int = 2_000
    period: int = CHUNK_PERIOD

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.per_language, self.period) < 1
        ):
            raise ValueError(
                "A phrase has two words or more, and counts and limits are positive"
            )


def find_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top collocations per language: ``lang, rank, phrase, count, head_count,
    tail_count, language_words, score``. Head and tail come from the first lowest-scoring split.

    Phrases are ranked by score, then count, then UTF-8 byte order. They never span punctuation or
    lines, and occurrences may overlap. A null ``lang`` is treated as ``und``. Null or empty texts
    are skipped, very long texts are processed in windows without truncation, and duplicate rows are
    each counted. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    dictionary = build_chunk_dictionary(texts, settings.max_words - 1, settings.period)
    counts = materialize(
        count_frequent_phrases(dictionary, settings.max_words, settings.min_count)
    )
    candidates = materialize(
        _drop_subsumed_phrases(counts.filter("n_words >= 2"), settings.absorbed_percent)
    )
    rank_order = [F.desc("score"), F.desc("count"), "phrase"]
    scored = _with_weakest_split(candidates, counts)
    ranked = top_n_per_key(scored, ["lang"], rank_order, settings.per_language, "rank")
    totals = counts.filter("n_words = 0").selectExpr("lang", "count AS language_words")
    return ranked.join(totals, "lang").select(
        "lang",
        "rank",
        "phrase",
        "count",
        "head_count",
        "tail_count",
        "language_words",
        "score",
    )


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. Counts never increase as a phrase grows, so only
    one-word extensions need checking."""
    subphrase_expr = (
        "explode(transform(array(less, -less), n -> substring_index(phrase, ' ', n)))"
    )
    extensions = (
        candidates.filter("n_words > 2")
        .withColumn("less", F.col("n_words") - 1)
        .selectExpr("lang", "count", f"{subphrase_expr} AS part")
        .groupBy("lang", F.col("part").alias("phrase"))
        .agg(F.max("count").alias("extended"))
    )
    is_subsumed = 100 * F.col("extended").cast(
        _WIDE_DECIMAL_TYPE
    ) >= threshold_percent * F.col("count").cast(_WIDE_DECIMAL_TYPE)
    return (
        candidates.join(extensions, ["lang", "phrase"], "left")
        .filter(F.isnull("extended") | ~is_subsumed)
        .drop("extended")
    )


def _with_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each phrase by its minimum-Dice split. Common words begin or end many phrases and skew
    the join keys, so the lookups are salted."""
    splits = candidates.withColumn(
        "cut", F.expr("explode(sequence(1, n_words - 1))")
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - n_words) AS tail",
    )
    lookups = (
        Lookup(
            counts.selectExpr("lang", f"phrase AS {side}", f"count AS {side}_count"),
            ("lang", side),
        )
        for side in ("head", "tail")
    )
    dice_expr = f"2000000 * cast(count AS {_WIDE_DECIMAL_TYPE}) div (cast(head_count AS {_WIDE_DECIMAL_TYPE}) + tail_count)"
    return (
        with_lookups(splits, *lookups)
        .groupBy("lang", "phrase", "count")
        .agg(
            F.expr(
                f"min(struct({dice_expr} AS score, cut, head_count, tail_count)) AS weakest"
            )
        )
        .select("lang", "phrase", "count", "weakest.*")
    )
