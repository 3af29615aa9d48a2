"""Test indexed secret scans against a brute-force regex scan. All credentials are fake."""

import random
import re

import pytest

from swellframe.llm.secret_scan import (
    DEFAULT_RULES,
    Rule,
    find_secrets,
    build_trigram_index,
)
from swellframe.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from tests.llm.corpus import create_df, generate_text, same, collect_sorted_tuples


def contains_trigram(term, text):
    if isinstance(term, Query):
        return (all if term.needs_all else any)(
            contains_trigram(subterm, text) for subterm in term.terms
        )
    return term.to_bytes(3) in text.encode().lower()


def find_secrets_brute_force(text, rules):
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df):
    return [
        (doc_id, list(map(tuple, spans))) for doc_id, spans in collect_sorted_tuples(df)
    ]


@pytest.mark.parametrize(
    ("pattern", "passes", "fails"),
    [
        ("api_?key", "my APIKEY", "api key"),
        ("abc.*(def|xyz)", "xyz abc", "abc de xy"),
        ("gh[po]_", "gho_", "ghx_"),
        ("(?:ab){2,}", "abab", "abba"),
        ("é!", "é!", "è!"),
    ],
)
def test_trigram_queries_are_selective(pattern, passes, fails):
    query = build_trigram_query(pattern)
    assert contains_trigram(query, passes) and not contains_trigram(query, fails)


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{16,}", "abc|d", "(abc)?", "(abc)*", "a.c", "[^a]bc"]
)
def test_patterns_without_required_trigrams_yield_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_queries_have_no_false_negatives():
    rng = random.Random(1)

    def generate_pattern(depth):
        atoms = [
            *"aabbcC.",
            "abc",
            "[ab]",
            "[^a]",
            "[a-c]",
            r"\b",
            "(?=a)",
            "(?i:B)",
            r"\w",
        ]
        if depth:
            left = generate_pattern(depth - 1)
            right = generate_pattern(depth - 1)
            atoms += [f"(?:{left}|{right})", f"({left})"] * 3
        quantifiers = (
            [""] * 8 + ["?", "{2}", "{0}", "{1,2}", "{4}"] + ["+", "*"] * (not depth)
        )
        return "".join(
            f"(?:{rng.choice(atoms)}){rng.choice(quantifiers)}"
            for _ in range(rng.randint(1, 4))
        )

    texts = ["".join(rng.choices("aabbcCB ", k=10)) for _ in range(150)]
    for pattern in (generate_pattern(1) for _ in range(1_000)):
        query, search = (
            build_trigram_query(pattern),
            re.compile(pattern, re.ASCII).search,
        )
        assert all(
            contains_trigram(query, text) for text in texts if search(text)
        ), pattern


def test_default_rules_handle_edge_case_rows(spark):
    rows = [
        (1, f'😀 Token = "{"ab12" * 8}" and AKIA{"X7" * 7}, but AKIA{"X" * 13}'),
        (
            2,
            "password: token = swallowedbythefirst API_KEY':'abcdefghijkl secret=abcdefghijk",
        ),
        (
            3,
            f"ghp_{'Z' * 36} https://me:madeup@example.com -----BEGIN EC PRIVATE KEY-----",
        ),
        (4, f"{generate_text(1, 300_000)} passwd={'x' * 12}"),
        *[(5, None), (6, ""), (None, "f" * 16), (None, "f" * 15)],
        *[(7, "tok"), (8, "en=abcdefghijkl")],
    ]
    rows.append(rows[0])
    actual = collect_spans(find_secrets(create_df(spark, rows)))
    same(
        actual,
        [
            (doc_id, find_secrets_brute_force(text, DEFAULT_RULES))
            for doc_id, text in rows
        ],
    )
    assert actual[0] == (1, [("assign", 2, 43), ("hex", 11, 43), ("access", 49, 67)])
    assert actual[2] == (2, [("assign", 38, 60)])


def test_persisted_index_supports_new_rules_and_prunes_scan(spark, tmp_path):
    rows = [(n, generate_text(n, 30)) for n in range(200)]
    rules = [
        Rule("word", r"\bgh[i-k]\w+"),
        Rule("either", "ghi|jkl.*mn"),
        Rule("unindexed", "w.w"),
    ]
    build_trigram_index(create_df(spark, rows)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    result_df = find_secrets(create_df(spark, rows), rules, index=index_df)
    same(
        collect_spans(result_df),
        [(doc_id, find_secrets_brute_force(text, rules)) for doc_id, text in rows],
    )
    empty_index_result_df = find_secrets(
        create_df(spark, rows), rules, index=index_df.limit(0)
    )
    same(
        collect_spans(empty_index_result_df),
        [(doc_id, find_secrets_brute_force(text, rules[2:])) for doc_id, text in rows],
    )
    same(
        collect_spans(find_secrets(create_df(spark, rows), rules[2:])),
        collect_spans(empty_index_result_df),
    )
