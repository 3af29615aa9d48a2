"""Count the tokens of a corpus and encode texts as token ids.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended.

Each text is tokenized only once. Every slice of texts dictionary-encodes its tokens as slice-local
*codes*, then looks up their global ids in the vocabulary, a distributed table. A token that is too
rare to be part of a frequent n-gram has id 0.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.llm.batches import (
    TokenizedTexts,
    offsets_to_group_ids,
    mix64,
    split_words,
    utf8_bytes,
    with_computed_columns,
)
from swellframe.llm.packets import (
    KEYED_PACKET_SCHEMA,
    lookup_join,
    attach_to_first_row,
    pack,
    pack_numbers,
    to_structured_array,
    unpack_keys,
    unpack_numbers,
)
from swellframe.llm.tables import stored_meanwhile

END_TOKEN = ""
ID_DTYPE = np.dtype("<u4")

_CODE_COUNT_DTYPE = np.dtype([("code", "i4"), ("times", "i4")])
_ENTRY_DTYPE = np.dtype([("id", ID_DTYPE), ("count", "i8")])
_CODE_MAPPING_DTYPE = np.dtype([("code", "i4"), *_ENTRY_DTYPE.descr])

_TOKENIZED_COLUMN_TYPES = {
    "slice": "binary",
    "start": "long",
    "n_tokens": "long",
    "codes": "binary",
    "known": "binary",
    "asked": f"array<struct<{KEYED_PACKET_SCHEMA}>>",
}


def tokenize_texts(
    texts: DataFrame, n_buckets: int, alphabet: pa.Table | None = None
) -> DataFrame:
    """Replace ``text`` with token codes. Slice ids are random, so materialize the rows before use.

    ``alphabet`` holds preloaded vocabulary rows, whose tokens skip the distributed lookup.
    """
    tokenize = partial(_tokenize_slice, n_buckets, alphabet)
    return with_computed_columns(
        texts, texts["text"], tokenize, _TOKENIZED_COLUMN_TYPES
    ).drop("text")


def count_tokens(split: DataFrame, n_buckets: int, min_count: int) -> DataFrame:
    """Build a vocabulary (``token``, ``id``, ``count``) of texts tokenized without ``alphabet``."""

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pre-aggregation limits skew: even a hot token arrives once per slice and is stored once.
        tokens = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        for packets in batches:
            encoded = pa.concat_arrays([tokens, unpack_keys(packets["keys"]).flatten()])
            encoded = encoded.dictionary_encode()
            partial_counts = np.append(
                counts, unpack_numbers(packets["numbers"], _CODE_COUNT_DTYPE)["times"]
            )
            counts = np.bincount(encoded.indices.to_numpy(), partial_counts).astype(
                np.int64
            )
            tokens = encoded.dictionary
            bucket = packets["bucket"][0].as_py()
        is_frequent = counts >= min_count
        ids = (np.cumsum(is_frequent) * n_buckets - bucket) * is_frequent
        if ids.max() > np.iinfo(ID_DTYPE).max:
            raise OverflowError("too many frequent tokens for ids of 32 bits")
        yield pa.record_batch({"token": tokens, "id": ids, "count": counts})

    buckets = split.select(F.inline("asked")).groupBy("bucket")
    return buckets.applyInArrow(count_bucket, "token string, id long, count long")


@contextmanager
def encoding(
    split: DataFrame, vocabulary: DataFrame, n_buckets: int
) -> Iterator[DataFrame]:
    """Replace token codes with vocabulary ids. Materialize the result before the context exits.

    Yields:
        The texts' passthrough columns; ``n_tokens``; ``n_known``, the in-vocabulary token count;
        ``log_counts``, the sum of log10(count + 1) over the tokens; and ``ids``, packed with a
        leading 0 that prevents n-grams from crossing text boundaries.
    """
    entries = vocabulary.mapInArrow(
        partial(_pack_entries, n_buckets), KEYED_PACKET_SCHEMA
    )
    lookup_results = lookup_join(
        split.select("slice", F.inline("asked")), entries, _match_entries
    )
    # Materialize the lookup so its shuffle data is released before the codes are shuffled.
    with stored_meanwhile(lookup_results, "meanings") as code_mappings:
        yield _map_codes_to_ids(split, code_mappings)


def _map_codes_to_ids(split: DataFrame, code_mappings: DataFrame) -> DataFrame:
    passthrough_columns = [
        name for name in split.columns if name not in _TOKENIZED_COLUMN_TYPES
    ] + ["n_tokens"]
    added_columns = {
        "n_known": F.lit(0).cast("long"),
        "log_counts": F.lit(0.0),
        "ids": F.lit(b""),
    }
    schema = (
        split.select(*passthrough_columns)
        .withColumns(added_columns)
        .schema.toNullable()
    )

    def encode_slice(texts: pa.Table, lookup_results: pa.Table) -> pa.Table:
        texts = texts.sort_by("start")
        codes = _from_byte_planes(texts["codes"][0].as_py())
        starts = texts["start"].to_numpy()
        mappings = pa.concat_arrays(
            [*texts["known"].chunks, *lookup_results["numbers"].chunks]
        )
        mappings = unpack_numbers(mappings, _CODE_MAPPING_DTYPE)
        ids, counts = (
            np.zeros(codes.max() + 1, dtype) for dtype in (ID_DTYPE, np.int64)
        )
        ids[mappings["code"]], counts[mappings["code"]] = (
            mappings["id"],
            mappings["count"],
        )
        columns = (
            np.add.reduceat((counts > 0)[codes], starts, dtype=np.int64),
            np.add.reduceat(np.log10(counts + 1)[codes], starts),
            pack_numbers(
                np.insert(ids[codes], starts, 0), starts + np.arange(len(starts))
            ),
        )
        return pa.table(
            [*texts.select(passthrough_columns).columns, *columns], schema.names
        )

    texts_by_slice = split.drop("asked").groupBy("slice")
    mappings_by_slice = code_mappings.selectExpr("slice AS asker", "numbers").groupBy(
        "asker"
    )
    return texts_by_slice.cogroup(mappings_by_slice).applyInArrow(encode_slice, schema)


def _split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split texts into ASCII-lower-cased words and append ``END_TOKEN`` to each text."""
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]).cast(
            pa.string()
        ),
        np.insert(codes, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _tokenize_slice(
    n_buckets: int, alphabet: pa.Table | None, texts: pa.Array
) -> list[pa.Array]:
    """Tokenize a slice. Its first row holds the codes, resolved mappings and lookup requests."""
    tokens, codes, offsets = _split_tokens(texts)
    code_counts = to_structured_array(
        _CODE_COUNT_DTYPE, np.arange(len(tokens)), np.bincount(codes)
    )
    resolved_mappings = np.zeros(0, _CODE_MAPPING_DTYPE)
    if alphabet is not None:
        entry_indices = pc.index_in(tokens, alphabet["token"]).fill_null(-1).to_numpy()
        hits = np.flatnonzero(entry_indices >= 0)
        entries = (
            alphabet[name].to_numpy()[entry_indices[hits]]
            for name in _ENTRY_DTYPE.names
        )
        resolved_mappings = to_structured_array(_CODE_MAPPING_DTYPE, hits, *entries)
        tokens = tokens.filter(entry_indices < 0)
        code_counts = code_counts[entry_indices < 0]
    padding = [b""] * (len(texts) - 1)
    return [
        pa.repeat(uuid.uuid4().bytes, len(texts)),
        pa.array(offsets[:-1]),
        pa.array(np.diff(offsets)),
        pa.array([_to_byte_planes(codes), *padding]),
        pa.array([resolved_mappings.tobytes(), *padding]),
        attach_to_first_row(
            pack(_hash_tokens(tokens), code_counts, n_buckets, tokens), len(texts)
        ),
    ]


def _to_byte_planes(codes: np.ndarray) -> bytes:
    """Group the codes' bytes by position (byte shuffle) so unused high bytes compress well."""
    return codes.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    code_bytes = np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
    return code_bytes.view(np.int32).ravel().astype(np.intp)


def _pack_entries(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = to_structured_array(
            _ENTRY_DTYPE, *(batch[name].to_numpy() for name in _ENTRY_DTYPE.names)
        )
        yield pack(_hash_tokens(batch["token"]), entries, n_buckets, batch["token"])


def _match_entries(
    asked: pa.RecordBatch, entries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    tokens = unpack_keys(asked["keys"])
    entry_indices = pc.index_in(
        tokens.flatten(), unpack_keys(entries["keys"]).flatten()
    )
    entry_indices = entry_indices.fill_null(-1).to_numpy()
    hits = np.flatnonzero(entry_indices >= 0)
    matches = unpack_numbers(entries["numbers"], _ENTRY_DTYPE).take(entry_indices[hits])
    codes = unpack_numbers(asked["numbers"], _CODE_COUNT_DTYPE)["code"][hits]
    packet_indices = offsets_to_group_ids(tokens.offsets.to_numpy())[hits]
    return (
        to_structured_array(
            _CODE_MAPPING_DTYPE, codes, matches["id"], matches["count"]
        ),
        packet_indices,
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash tokens for bucketing, using a position-weighted sum of their bytes."""
    data, offsets = utf8_bytes(tokens)
    sizes = np.diff(offsets)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64(np.arange(sizes.max(initial=0)))[positions] * data, out=prefix_sums[1:]
    )
    return mix64(np.diff(prefix_sums[offsets]))
