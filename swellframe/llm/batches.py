"""Working on batches of texts inside a task, in slices of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """The words of several texts: text i is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def sanitize_text(text: Column) -> Column:
    """A text as tasks receive it: empty for null, with invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    types: Mapping[str, str],
) -> DataFrame:
    """Add the columns ``types``, which ``compute`` derives from slices of ``source``.

    Only ``source`` leaves the JVM. An input column with the name of a result is replaced.
    """
    names = list(types)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in iter_slices(batches):
            yield pa.StructArray.from_arrays(compute(values), names)

    schema = ", ".join(f"{name} {kind}" for name, kind in types.items())
    # Marked thus, the function is not copied into a later filter and so run twice.
    function = F.arrow_udf(evaluate, schema).asNondeterministic()
    holder = f"results_{uuid.uuid4().hex}"
    computed = rows.withColumn(holder, function(source))
    return computed.withColumns({name: F.col(holder)[name] for name in names}).drop(
        holder
    )


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Cut batches of strings or lists, between rows, into slices of about ``SLICE_BYTES``."""
    for values in batches:
        if pa.types.is_list(values.type):
            sizes = (
                pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
                * 8
            )
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        starts = run_starts(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
        for start, end in pairwise([*starts, len(values)]):
            yield values.slice(start, end - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space, and number the distinct words."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return TokenizedTexts(coded.dictionary, coded.indices.to_numpy(), offsets)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets at which they meet."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive groups of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the group that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_first_in_group(offsets: np.ndarray) -> np.ndarray:
    """Whether each element is the first of its group."""
    first = np.zeros(offsets[-1] + 1, bool)
    first[offsets] = True
    return first[:-1]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums over consecutive groups along the last axis; an empty group sums to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1))
    filled = np.flatnonzero(np.diff(offsets))
    sums[..., filled] = np.add.reduceat(
        values, offsets[filled], axis=-1, dtype=np.float64
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which runs of equal values begin."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that looks random; the constants are SplitMix64's."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
