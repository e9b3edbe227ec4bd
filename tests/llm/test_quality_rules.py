"""Tests for text statistics and the decision lists learned from them."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm.decision_lists import DecisionList, grow_rule, learn_decision_list
from cartcast.llm.quality_rules import (
    BASE_RULES,
    learn_quality_rules,
    with_quality_verdict,
)
from cartcast.llm.text_statistics import COUNT_COLUMNS, with_statistics
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_junk_text,
    prose,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        *(
            len(re.findall(pattern, text))
            for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]", "!")
        ),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                n + k
                for n, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(8)
            }
        ),
        sum(prev == word for prev, word in itertools.pairwise(words)),
    )


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_statistics_match_reference_counts(spark):
    eight_gram = make_numbered_words(0, 8)
    texts = [*EDGE_CASE_TEXTS, eight_gram, eight_gram, f"{eight_gram} x {eight_gram}"]
    texts += ["a\n\n \na\na \na\r\na", "<b> 5% & $ | *#"]
    texts += [
        make_junk_text("east", 40, 1),
        make_junk_text("north", 40, 2),
        prose("south", 50, 3) * 2,
    ]
    actual = collect_by_key(
        with_statistics(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == {n: reference_counts(text or "") for n, text in enumerate(texts)}


def test_base_rule_thresholds_are_exclusive(spark):
    repeat_template = f"{make_numbered_words(0, 15)} {{}} {make_numbered_words(0, 15)}"
    expected_rules = {
        None: BASE_RULES[0],
        "": BASE_RULES[0],
        make_numbered_words(0, 19): BASE_RULES[0],
        make_numbered_words(0, 20): None,
        repeat_template.format(make_numbered_words(100, 70)): None,
        repeat_template.format(make_numbered_words(100, 69)): BASE_RULES[1],
    }
    docs = with_conflicting_columns(
        documents(spark, list(expected_rules)), "kept n_words base_failed rejected_by"
    )
    result_df = with_quality_verdict(docs, DecisionList())
    assert collect_by_key(result_df, "text", "rejected_by", "base_failed", "kept") == {
        text: (rule, rule is not None, rule is None)
        for text, rule in expected_rules.items()
    }


def test_sequential_covering_recovers_conjunction_despite_label_noise(spark):
    rng = np.random.default_rng(1)

    def make_samples(count):
        probabilities = {"a": 0.2, "b": 0.2, "c": 0.1, "d": 0.5}
        high = {name: rng.random(count) < p for name, p in probabilities.items()}
        statistics = {
            name: 10 * is_high + rng.random(count) for name, is_high in high.items()
        }
        return statistics, high["a"] & high["b"] | high["c"]

    statistics, labels = make_samples(3_000)
    decision_list = learn_decision_list(
        statistics, labels ^ (rng.random(3_000) < 0.02), 0.9, 10
    )
    statistics_per_rule = [
        {condition.statistic for condition in rule.conditions}
        for rule in decision_list.rules
    ]
    assert statistics_per_rule == [{"c"}, {"a", "b"}]

    held_out, held_out_labels = make_samples(500)
    df = make_df(
        spark, list(zip(*held_out.values())), "a double, b double, c double, d double"
    )
    matches = collect_rows(
        df.select(decision_list.first_match({name: F.col(name) for name in held_out}))
    )
    first_rule, second_rule = map(str, decision_list.rules)
    expected = np.where(
        held_out["c"] > 5, first_rule, np.where(held_out_labels, second_rule, None)
    )
    assert [match for (match,) in matches] == list(expected)


@pytest.mark.parametrize("edge", [0.1, 0.5, 0.9])
def test_recovers_exact_threshold_across_value_range(edge):
    values = np.random.default_rng(1).random(20_000)
    (rule,) = learn_decision_list({"x": values}, values > edge, 0.9, 20).rules
    assert rule.conditions == (("x", True, pytest.approx(edge, abs=0.001)),)


def test_rule_length_and_count_are_not_capped():
    combinations = np.repeat(list(itertools.product([0.0, 1.0], repeat=6)), 9, axis=0)
    (rule,) = learn_decision_list(
        dict(zip("abcdef", combinations.T)), combinations.all(axis=1), 0.9, 2
    ).rules
    flags = np.vstack(6 * [np.eye(40)] + [np.zeros((200, 40))])
    statistics = {f"flag {n}": values for n, values in enumerate(flags.T)}
    rules = learn_decision_list(statistics, flags.any(axis=1), 0.9, 2).rules
    assert (len(rule.conditions), len(rules)) == (6, 40)


@pytest.mark.parametrize("seed", range(3))
def test_each_grow_rule_step_matches_exhaustive_search(seed):
    def foil_gain(covered):
        n_positives = labels[covered].sum()
        return n_positives and n_positives * np.log2(
            labels[covered].mean() / labels[remaining].mean()
        )

    rng = np.random.default_rng(seed)
    statistics = {name: rng.integers(12, size=150).astype(float) for name in "abc"}
    labels = statistics["a"] - statistics["b"] + rng.normal(size=150) > 3
    remaining, conditions = np.ones(150, bool), grow_rule(statistics, labels)
    for condition in conditions:
        splits = [
            values > threshold
            for values in statistics.values()
            for threshold in range(12)
        ]
        best_gain = max(
            foil_gain(remaining & mask) for split in splits for mask in (split, ~split)
        )
        assert foil_gain(remaining & condition.holds(statistics)) == pytest.approx(
            best_gain
        )
        remaining &= condition.holds(statistics)
    assert len(conditions) > 1 and labels[remaining].all()


def test_learned_rules_reject_held_out_junk_and_keep_clean_texts(spark):
    texts = [
        (prose if n % 3 else make_junk_text)("north", 30 + n, n) for n in range(180)
    ]
    docs = with_conflicting_columns(documents(spark, texts), "label quality")
    labels = make_df(
        spark, [(n, int(n % 3 > 0)) for n in range(120)], "doc_id long, quality int"
    )
    rules = learn_quality_rules(docs, labels, "quality")
    assert collect_by_key(with_quality_verdict(docs, rules), "doc_id", "kept") == {
        n: n % 3 > 0 for n in range(180)
    }
    assert with_quality_verdict(docs.limit(0), rules).isEmpty()


@pytest.mark.parametrize("label", [None, 0, 1])
def test_constant_labels_produce_no_rules(spark, label):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *(prose("south", 40, n) for n in range(9))]
    )
    labels = docs.select("doc_id", F.lit(label).cast("int").alias("quality"))
    assert learn_quality_rules(docs, labels, "quality") == DecisionList()
