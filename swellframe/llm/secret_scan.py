"""Scan text for credentials using a trigram inverted index.

Each rule's regex is converted to a Boolean trigram query. The query is evaluated against the
posting lists to select candidate documents, and the regex runs only on those candidates. Rules
with no required trigram run on every document.
"""

import operator
import re
from collections.abc import Collection, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from swellframe.llm.batches import run_starts, iter_slices, utf8_bytes, sanitize_text
from swellframe.llm.tables import broadcast_if_small, stored
from swellframe.llm.trigram_query import MATCH_ALL, Query, build_trigram_query


class Rule(NamedTuple):
    """A rule that flags ``pattern`` matches whose ``group`` has at least ``min_length`` characters.

    Character classes such as ``\\w`` and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, AWS access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the documented formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN (?:RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def build_trigram_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    only: Collection[int] | None = None,
) -> DataFrame:
    """Build a ``(trigram, postings)`` inverted index, limited to the trigrams in ``only`` if given.

    Each slice of a few megabytes of text is indexed separately, which avoids a shuffle and keeps
    posting lists short even for the most frequent trigrams. A posting is a hash of a document's ID
    and text. A full index can be persisted and reused with any rules over the same rows.
    """
    keyed_docs = _with_posting_key(docs, id_col, text_col).select("posting", "text")
    return keyed_docs.mapInArrow(
        partial(_index_slices, only), "trigram int, postings array<long>"
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id`` and secret ``spans`` (kind, start, end).

    Each rule finds the leftmost non-overlapping matches, then drops those that are too short.
    Offsets are in code points, with an exclusive end. Spans are sorted by start offset, then by
    rule order. If no prebuilt ``index`` is given, only the trigrams used by the rules are indexed.

    Null text is treated as empty and has no spans. IDs may be null or duplicated, and each duplicate
    row gets its own result. Other columns are ignored, and empty input returns no rows.
    """
    queries = dict(enumerate(build_trigram_query(rule.pattern) for rule in rules))
    indexed = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in indexed.values()))
    )
    if index is None:
        index = build_trigram_index(docs, id_col, text_col, only=query_trigrams)
    candidate_rules = F.array(
        *(
            F.when(_contains_trigram(query), rule_id)
            for rule_id, query in indexed.items()
        )
    )
    candidates = (
        index.where(F.col("trigram").isin(query_trigrams))
        .select("trigram", F.explode("postings").alias("posting"))
        .groupBy("posting")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select(
            "posting",
            F.array_compact(candidate_rules).cast("array<int>").alias("rules"),
        )
        .where(F.size("rules") > 0)
    )
    candidates = broadcast_if_small(stored(candidates, "candidates"))
    rows = (
        _with_posting_key(docs, id_col, text_col)
        .join(candidates, "posting", "left")
        .drop("posting")
    )
    schema = StructType([rows.schema["doc_id"]]).add(
        "spans", from_arrow_type(_SPANS_TYPE)
    )
    return rows.mapInArrow(
        partial(_verify_candidates, rules, sorted(queries.keys() - indexed)), schema
    )


def _with_posting_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    # Queries have no negation, so a posting hash collision can only add candidates.
    rows = docs.select(
        docs[id_col].alias("doc_id"), sanitize_text(docs[text_col]).alias("text")
    )
    return rows.withColumn("posting", F.xxhash64("doc_id", "text"))


def _contains_trigram(term: Query | int) -> Column:
    if isinstance(term, Query):
        return reduce(
            operator.and_ if term.needs_all else operator.or_,
            map(_contains_trigram, term.terms),
        )
    return F.array_contains("trigrams", term)


def _index_slices(
    only: Collection[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trigram_mask = np.full(2**24, only is None)
    trigram_mask[list(only or ())] = True
    for batch in batches:
        remaining_postings = batch["posting"].to_numpy()
        for texts in iter_slices([batch["text"]]):
            postings, remaining_postings = np.split(remaining_postings, [len(texts)])
            data, offsets = utf8_bytes(pc.ascii_lower(texts))
            data = data.astype(np.int32)
            trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            positions = np.flatnonzero(trigram_mask[trigrams])
            text_indices = np.searchsorted(offsets, positions, "right") - 1
            pairs = trigrams[positions].astype(np.int64) << 32 | text_indices
            pairs = np.sort(pairs[positions + 3 <= offsets[text_indices + 1]])
            pairs = pairs[run_starts(pairs)]
            starts = run_starts(pairs >> 32)
            posting_lists = pa.ListArray.from_arrays(
                [*starts, len(pairs)], postings[pairs & 0xFFFFFFFF]
            )
            yield pa.record_batch(
                {
                    "trigram": (pairs[starts] >> 32).astype(np.int32),
                    "postings": posting_lists,
                }
            )


def _verify_candidates(
    rules: Sequence[Rule], unindexed: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_spans(
        text: str, candidate_rules: list[int] | None
    ) -> list[tuple[str, int, int]]:
        matches = sorted(
            (match.start(), rule_id, match.end())
            for rule_id in unindexed + (candidate_rules or [])
            for match in patterns[rule_id].finditer(text)
            if len(match[rules[rule_id].group] or "") >= rules[rule_id].min_length
        )
        return [(rules[rule_id].kind, start, end) for start, rule_id, end in matches]

    for batch in batches:
        rows = zip(batch["text"], batch["rules"], strict=True)
        spans = [
            find_spans(text.as_py(), candidate_rules.as_py())
            for text, candidate_rules in rows
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
        )
