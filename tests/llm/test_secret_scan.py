"""Compare the indexed secret scan with a brute-force regex scan. All credentials are fake test data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from querytoll.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from querytoll.llm.trigrams import (
    MATCH_ALL,
    build_index,
    build_postings,
    search_index,
    trigram_query,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs,
    get_physical_plan,
)

HEX_STRING = "0123456789abcdef" * 2
SECRET_EXAMPLES = {
    "assign": "API_KEY' : 'made-up",
    "access": "AKIA" + "X" * 16,
    "hex": HEX_STRING[:24],
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "Bearer " + "x" * 20,
    "url_password": "db://ann:madeup@host",
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nxxxx\n-----END MADE UP PRIVATE KEY-----",
}
REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", ".", "é", r"\b", "(?=a)", "(?!b)"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "{}{}", "({}|{})", "({})?", "({})+", "({})*", "({}){{2,9}}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


def holds(query, text):
    return (all if query.needs_all else any)(
        t in text if isinstance(t, str) else holds(t, text) for t in query.terms
    )


def collect_secret_spans(scanned_df):
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in collect_by_id(scanned_df, "secrets")
    ]


def brute_force(text, rules=RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(deadline=None, database=None, max_examples=300)
@given(REGEX_STRATEGY, st.randoms(use_true_random=True))
def test_trigram_query_has_no_false_negatives(pattern, rng):
    query = trigram_query(pattern)
    for _ in range(100):
        text = "".join(rng.choices(["a", "B", "b", "abc", "cab", "é", " "], k=4))
        assert holds(query, text.lower()) or not re.search(pattern, text)


def test_trigram_query_requires_mandatory_regex_literals():
    query = trigram_query(r"(?i)(passwd|api_?key)\s*=\w+END")
    assert all(
        holds(query, text) for text in ("passwd end", "apikey end", "api_key end")
    )
    assert not any(holds(query, text) for text in ("passwd", "pass end", "api key end"))
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["abc|x", "(abc)*", r"\p{L}abc", "[a[bc]]def", "(?iu)sss", r"ab\vcd"]
)
def test_regex_without_required_trigram_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_each_rule_detects_its_secret_kind(spark):
    scanned_df = find_secrets(
        make_docs(spark, [f"😀é {example} ." for example in SECRET_EXAMPLES.values()])
    )
    assert [
        [kind for kind, _, _ in spans] for spans in collect_secret_spans(scanned_df)
    ] == [[rule.kind] for rule in RULES]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))


def test_spans_match_full_scan(wide_spark):
    rng = random.Random(1)
    fragments = [
        *SECRET_EXAMPLES.values(),
        "token",
        "Secret",
        "=",
        ":",
        " ",
        " ",
        '"',
        "abcde",
        "AKIA",
        "é",
        "😀",
        "\n",
        HEX_STRING[:12],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    texts += ["x" * prefix_length + "token=abcdef" for prefix_length in range(500, 520)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefg",
        f"{HEX_STRING} é " * 700,
        f"{LONG_TEXT} passwd=abcdef",
    ]
    assert collect_secret_spans(find_secrets(make_docs(wide_spark, texts))) == list(
        map(brute_force, texts)
    )


def test_stored_index_supports_new_rules_and_limits_scan_to_candidates(spark, tmp_path):
    docs_df = make_docs(spark, ["pin 1234", "PIN", "no digits", "pin 5678"])
    rules = [SecretRule("pin", r"pin \d+")]
    build_index(docs_df.where("doc_id < 3")).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert collect_secret_spans(find_secrets(docs_df, rules, index_df)) == [
        [("pin", 0, 8)],
        [],
        [],
        [],
    ]
    assert (
        search_index(
            build_postings(docs_df), {"pin": trigram_query(rules[0].pattern)}
        ).count()
        == 2
    )


def test_masking_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [
        f'é😀 token = "{HEX_STRING}" and {SECRET_EXAMPLES["access"]}.',
        HEX_STRING,
        SECRET_EXAMPLES["url_password"],
        "token = short",
        None,
    ]
    masked = collect_by_id(
        mask_secrets(find_secrets(make_docs(spark, texts)), "#"), "text"
    )
    assert masked == [
        'é😀 token = "#" and #.',
        "#",
        "db://ann:#@host",
        "token = short",
        None,
    ]
    assert not any(brute_force(text, BASE_RULES) for text in masked)


def test_masking_matches_sequential_reference(spark):
    def mask_sequentially(text, secrets):
        result, position = "", 0
        for start, end in sorted(
            (span["secret_start"], span["end"]) for span in secrets
        ):
            result += text[position:start] + "#" if start >= position else ""
            position = max(position, end)
        return result + text[position:]

    rng = random.Random(2)
    fragments = [
        *SECRET_EXAMPLES.values(),
        "token=",
        " ",
        "é",
        "😀",
        "\ufeff",
        "\0",
        HEX_STRING[:12],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    scanned_df = find_secrets(make_docs(spark, texts))
    assert collect_by_id(mask_secrets(scanned_df, "#"), "text") == list(
        map(mask_sequentially, texts, collect_by_id(scanned_df, "secrets"))
    )


def test_large_credential_dump_is_fully_masked(spark):
    dump = "".join(f"é user token=madeup{i}\n" for i in range(60_000))
    assert collect_by_id(
        mask_secrets(find_secrets(make_docs(spark, [dump])), "#"), "text"
    ) == ["é user token=#\n" * 60_000]
