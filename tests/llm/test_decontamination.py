"""Test the containment search against a brute-force comparison of documents and benchmark items."""

import random

import pytest

from swellframe.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    generate_text,
    same,
    collect_sorted_tuples,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def find_contamination_brute_force(docs, items, percent):
    def get_shingles(text, width):
        tokens = (text or "").lower().split()
        return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}

    for width in range(1, 6):
        shingled_items = [
            (n, get_shingles(t, width))
            for n, t in set(items)
            if min(len(t.split()), 5) == width
        ]
        for doc_id, text in set(docs):
            doc_shingles = get_shingles(text, width)
            for item_id, item_shingles in shingled_items:
                if 100 * len(item_shingles & doc_shingles) >= percent * len(
                    item_shingles
                ):
                    yield doc_id, item_id, len(item_shingles), len(
                        item_shingles & doc_shingles
                    )


@pytest.mark.parametrize("percent", [80, 50])
def test_contamination_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([1, 3, 5, 6, 9, 14, 20, 37, 70, 150])
    ]
    items += [
        items[5],
        (None, generate_text(50, 12)),
        (20, ""),
        (21, " \n"),
        (22, "la " * 30),
    ]
    docs = [
        (
            n,
            f"{generate_text(-n, 40)}\n{apply_random_edits(rng.choice(items)[1].split(), n % 4, rng).upper()} z",
        )
        for n in range(100, 400)
    ]
    docs += [docs[0], (None, items[7][1]), (1, None), (2, ""), (3, "la la la la la")]
    docs.append((4, f"{generate_text(999, 200_000)} {items[5][1]}"))
    matches_df = find_contamination(
        create_df(spark, docs),
        create_df(spark, [*items, (23, None)], ITEM_SCHEMA),
        percent=percent,
    )
    expected = list(find_contamination_brute_force(docs, items, percent))
    assert len(expected) > 80 and (4, 5, 10, 10) in expected
    same(collect_sorted_tuples(matches_df.drop("containment")), expected)


def test_threshold_is_inclusive_and_clean_rows_are_unchanged(spark):
    item_words = words(1, 14)
    rows = [(1, " ".join(item_words[:12])), (2, " ".join(item_words[:11])), (3, None)]
    docs_df = create_df(
        spark,
        [
            *rows,
            (None, " ".join(item_words)),
            (None, "clean"),
            (1, "same id, but clean"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(0, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    same(
        collect_sorted_tuples(clean_df, "doc_id", "text"),
        [*rows[1:], (None, "clean"), (1, "same id, but clean")],
    )


def test_empty_benchmark_yields_no_contamination(spark):
    assert (
        find_contamination(
            create_df(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 0
    )
