"""Test tree-reduction BPE encoding against encoding each text without chunking."""

import random

import numpy as np
import pytest
import regex
import tiktoken

from swellframe.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from tests.llm.corpus import create_df, generate_text, collect_sorted_tuples

FRAGMENTS = [
    *"'''   \n\n\tstdrelva10!.-é中文😀  \x1c",
    "'ll",
    "the",
    "ing",
    "aaaa",
    "====",
    "000",
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranks(request):
    return Tokenizer.load(request.param).ranks


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_reference_bpe(ranks, text):
    for piece in regex.findall(SPLIT_PATTERN, text):
        parts = [bytes([byte]) for byte in piece.encode()]
        while pairs := [
            (ranks[merged], i)
            for i in range(1, len(parts))
            if (merged := parts[i - 1] + parts[i]) in ranks
        ]:
            _, i = min(pairs)
            parts[i - 1 : i + 1] = [parts[i - 1] + parts[i]]
        yield from (ranks[part] for part in parts)


@pytest.mark.parametrize("leaf_size", [1, 3, 16])
def test_chunk_boundaries_do_not_affect_encoding(ranks, leaf_size):
    tokenizer = Tokenizer(ranks, leaf_size)
    tiktoken_encode = build_tiktoken_encoder(ranks)
    rng = random.Random(leaf_size)
    for _ in range(1_000):
        alphabet = rng.sample(FRAGMENTS, rng.choice([1, 2, 4, 20]))
        text = "".join(rng.choices(alphabet, k=rng.randrange(50)))
        token_ids = tokenizer.encode(text)
        assert token_ids == tiktoken_encode(text), repr(text)
        assert tokenizer.decode(np.array(token_ids, int)) == text.encode()


def test_encoding_matches_reference_bpe(ranks):
    text = f"It's  {generate_text(1, 50)}\n\n{generate_text(2, 30).replace(' ', '')} naïve 1234567 !!! "
    assert Tokenizer(ranks, 8).encode(text) == list(encode_reference_bpe(ranks, text))


@pytest.mark.parametrize("ending", ["", "x", " x", "\t'll"])
def test_long_whitespace_runs_are_encoded_as_one_piece(ranks, ending):
    text = "a" + "\n" * 50_001 + ending + "\n" * 30_002 + ending
    assert Tokenizer(ranks).encode(text) == build_tiktoken_encoder(ranks)(text)


def test_encodes_millions_of_blank_lines():
    tokenizer = Tokenizer.load()
    double_newline_id, newline_id, letter_id = (
        tokenizer.ranks[token] for token in (b"\n\n", b"\n", b"x")
    )
    assert tokenizer.encode("\n" * 2_000_001 + "x") == [
        double_newline_id
    ] * 1_000_000 + [newline_id, letter_id]


def test_edge_case_rows_round_trip(spark):
    tokenizer = Tokenizer.load()
    tiktoken_encode = build_tiktoken_encoder(tokenizer.ranks)
    rows = [(1, None), (2, ""), (None, "<|endoftext|>"), (3, "twice"), (3, "twice")]
    rows += [
        (4, generate_text(1, 100_000)),
        (5, "a" * 30_001),
        (6, " " * 20_000 + "x"),
        (7, "文" * 9_000),
    ]
    encoded_df = encode_texts(create_df(spark, rows), tokenizer)
    actual = (
        decode_tokens(encoded_df, tokenizer)
        .select("doc_id", "token_ids", "decoded")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (n, tiktoken_encode(t or ""), (t or "").encode()) for n, t in rows
    ]


def test_decoding_handles_null_and_invalid_token_ids(spark):
    rows = [(1, None), (2, [64, 99_999]), (3, [64, None]), (4, [-1]), (5, [64, 127])]
    tokens_df = create_df(spark, rows, "doc_id long, ids array<int>")
    decoded = collect_sorted_tuples(
        decode_tokens(tokens_df, Tokenizer.load(), "ids"), "doc_id", "decoded"
    )
    assert [row[1] for row in decoded] == [b"", None, None, None, b"a\xc3"]
