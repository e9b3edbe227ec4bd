"""Rule-based quality filtering on text statistics: two fixed base rules, then learnt rules."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import first_true_name, alias_columns
from cartcast.llm.decision_lists import DecisionList, learn_decision_list
from cartcast.llm.labelled import sample_labelled_docs
from cartcast.llm.text_statistics import with_statistics

# Documents matching any of these predicates are always rejected, regardless of the labels.
BASE_RULES = ("n_words < 20", "100 * n_repeat_words > 30 * n_words")

# Features available to learnt rules, as (numerator, denominator) columns of ``with_statistics``.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
}


@dataclass(frozen=True)
class RuleSettings:
    """Rule learning settings. Training uses at most ``max_rows`` labelled documents.

    A rule must reach ``min_precision`` on the documents it rejects, and must correctly reject at
    least a ``min_support`` fraction of the training documents (and no fewer than two).
    """

    max_rows: int = 20_000
    min_precision: float = 0.9
    min_support: float = 0.001


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    settings: RuleSettings = RuleSettings(),
) -> DecisionList:
    """Learn a decision list that rejects documents whose ``label_col`` in ``labels`` is 0.

    See ``sample_labelled_docs`` for null and duplicate handling; tied labels count as good. Good
    documents that fail a base rule are excluded from training, as they are rejected anyway. The
    list is empty unless both good and bad documents are present.
    """
    sample_df = with_statistics(
        sample_labelled_docs(docs, labels, label_col, settings.max_rows)
    )
    training_df = sample_df.filter(
        (F.col("label") < 0.5) | _first_failed_base_rule().isNull()
    )
    table = (
        training_df.select("doc_id", "label", *alias_columns(_ratio_columns()))
        .toArrow()
        .sort_by("doc_id")
    )
    return learn_decision_list(
        {name: table[name].to_numpy() for name in RATIOS},
        table["label"].to_numpy() < 0.5,
        settings.min_precision,
        max(2, ceil(settings.min_support * len(table))),
    )


def with_quality_verdict(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``with_statistics`` counts, ``base_failed``, ``rejected_by`` (the first matching base
    or learnt rule, as a string) and ``kept`` (true if no rule matches).

    The result depends only on each row's full, untruncated text, so duplicate rows get the same
    result. Null or empty texts fail the minimum word count. Existing columns with these names are
    replaced, and empty input gives empty output.
    """
    rejected_by = F.coalesce(
        _first_failed_base_rule(), rules.first_match(_ratio_columns())
    )
    return with_statistics(docs).withColumns(
        {
            "base_failed": _first_failed_base_rule().isNotNull(),
            "rejected_by": rejected_by,
            "kept": rejected_by.isNull(),
        }
    )


def _first_failed_base_rule() -> Column:
    return first_true_name({rule: F.expr(rule) for rule in BASE_RULES})


def _ratio_columns() -> dict[str, Column]:
    min_denom = F.lit(1)
    return {
        name: F.col(numer) / F.greatest(denom, min_denom)
        for name, (numer, denom) in RATIOS.items()
    }
