"""Builders for small test corpora. All languages, words and texts are synthetic."""

import random
import tracemalloc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

# The consonants and vowels of each synthetic language.
ALPHABETS = {
    "north": ("ktprsv", "aäo"),
    "south": ("mnlbdg", "eiu"),
    "east": ("жкмнст", "аои"),
    "west": ("zxqwjf", "yü"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "one",
    "1234 5678 !!",
    "nul\x00byte and\x0bvertical\x0cfeeds\u00a0no\u2028break",
    "naïve İstanbul ΣΟΦΟΣ 日本語 🙂🙂 e\u0301",
    "it's   <|endoftext|> we'll\n\n\nsee,  e.g.\r\n",
    "a" * 5_000,
    "to and fro " * 20_000,
]


def words(lang: str, count: int, seed: object) -> list[str]:
    """Sample words from a language's vocabulary with a Zipf-like frequency distribution."""
    vocab_rng, (consonants, vowels) = random.Random(lang), ALPHABETS[lang]
    syllables = [consonant + vowel for consonant in consonants for vowel in vowels]
    vocabulary = [
        "".join(vocab_rng.choices(syllables, k=1 + rank % 4)) for rank in range(400)
    ]
    return random.Random(str(seed)).choices(
        vocabulary, [1 / (n + 5) for n in range(400)], k=count
    )


def prose(lang: str, count: int, seed: object) -> str:
    """Generate text with one twelve-word sentence per line."""
    sampled_words = words(lang, count, seed)
    return "\n".join(
        f"{' '.join(sampled_words[n : n + 12]).capitalize()}."
        for n in range(0, count, 12)
    )


def make_junk_text(lang: str, count: int, seed: int) -> str:
    """Generate low-quality text: uppercase exclamations for even seeds, symbol-heavy for odd."""
    corrupt_word = (
        (lambda word: f"{word} ##") if seed % 2 else (lambda word: f"{word.upper()}!")
    )
    return " ".join(map(corrupt_word, words(lang, count, seed)))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    return docs.withColumns({name: F.lit("mine") for name in column_names.split()})


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
