"""Test the quality metrics against a pure Python reference, and each threshold at its boundary."""

import random
import re
from collections import Counter

from querytoll.llm.quality import Threshold, apply_quality_rules
from querytoll.llm.queries import quality_verdicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs,
    get_physical_plan,
    random_words,
)

GOOD_WORDS = [
    word for pair in zip(random_words(1, 50), ["the", "Und"] * 25) for word in pair
]


def brute_force(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map("".join(words).count, "#*$%&|<>"))
    n_letterless = sum(not any(map(str.isalpha, word)) for word in words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        n_letterless,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A",
        "#",
        "1",
        "😀",
        "é",
        "\n",
        "\n",
        "\r",
        "\v",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randint(0, 50))) for _ in range(400)),
    ]
    result = apply_quality_rules(make_docs(spark, texts))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_letterless_words",
    )
    assert collect_by_id(result, *columns) == list(map(brute_force, texts))


def test_rules_fail_independently_and_boundary_values_pass(spark):
    def make_lines(words_per_line, template="{}"):
        return "\n".join(
            template.format(" ".join(GOOD_WORDS[start : start + words_per_line]))
            for start in range(0, 100, words_per_line)
        )

    expected_failures = {
        " ".join(GOOD_WORDS[:50]): [],
        " ".join(GOOD_WORDS[:49]): ["length"],
        " ".join(GOOD_WORDS[:75] + GOOD_WORDS[:25]): [],
        " ".join(GOOD_WORDS[:74] + GOOD_WORDS[:25]): ["repetition"],
        " ".join(GOOD_WORDS + ["x" * 2000]): ["word_length"],
        " ".join(GOOD_WORDS) + "#" * 10: [],
        " ".join(GOOD_WORDS) + "#" * 11: ["symbols"],
        " ".join(GOOD_WORDS + [str(1000 + i) for i in range(50)]): ["letters"],
        " ".join(random_words(2, 60)): ["stop_words"],
        make_lines(20) + "\nagain" * 4: ["duplicate_lines"],
        make_lines(2): ["line_length"],
        make_lines(10, " - {}"): ["bullet_lines"],
        make_lines(10, "x {}… "): ["ellipsis_lines"],
    }
    result = apply_quality_rules(make_docs(spark, expected_failures))
    assert collect_by_id(result, "failed_rules", "kept") == [
        (failed, not failed) for failed in expected_failures.values()
    ]


def test_accepts_custom_thresholds(spark):
    docs = make_docs(spark, ["ÄH b", "c d", None])
    thresholds = [Threshold("fillers", "n_stop_words", "n_words", most=0.4)]
    assert collect_by_id(
        apply_quality_rules(docs, thresholds, stop_words=["äh"]), "kept"
    ) == [False, True, True]
    assert collect_by_id(apply_quality_rules(docs, []), "kept") == [True] * 3


def test_quality_filter_evaluates_once_without_shuffle_or_python_udf(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    plan = get_physical_plan(apply_quality_rules(docs).where("kept"))
    assert plan.count("sort_array") == 1
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    result = quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert (
        result.where("n_words >= 50")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        >= 0.98
    )
