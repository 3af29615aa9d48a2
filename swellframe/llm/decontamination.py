"""Find short test items inside long documents by size-partitioned MinHash containment search.

Jaccard similarity is unsuitable because an item is a tiny part of the document that contains it.
The metric is *containment*: the fraction of the item's distinct word shingles in the document.

1. Items are partitioned by size, in powers of two. An item's MinHash signature is its k smallest
   shingle hashes, where k is one more than the number of missing shingles allowed at its
   partition's upper size bound.
2. A document's sketch holds its hashes up to the largest signature value of the partitions whose
   items it is long enough to contain. The sketch grows with the document, so recall does not drop
   with document length as it does with fixed-size signatures.
3. A pair is a candidate if the number of signature values missing from the sketch is within the
   item's limit on missing shingles. A contained item always passes, so there are no false negatives.
4. Candidates are verified on the shingles themselves, not their hashes.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from swellframe.llm.tables import broadcast_if_small, row_key, stored


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Return (document, item) pairs that share at least ``percent`` % of the item's shingles.

    Texts are lower-cased, split on ASCII whitespace and never truncated. An item with fewer than
    ``width`` words must occur as a contiguous phrase. Null, empty or blank text matches nothing,
    and an empty table on either side returns no rows. Ids may be null or duplicated; rows with the
    same id and text count once. Other columns are ignored.

    Returns:
        ``doc_id``, ``item_id``, ``n_shingles`` of the item, ``n_shared`` and ``containment``.
    """
    matches = _find_matches(
        _with_row_key(docs, id_col, text_col),
        _with_row_key(items, item_id_col, item_text_col),
        width,
        percent,
    )
    return matches.select(
        F.col("doc.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        F.col("size").cast("long").alias("n_shingles"),
        "n_shared",
        (F.col("n_shared") / F.col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns."""
    matches = _find_matches(
        _with_row_key(docs, id_col, text_col),
        _with_row_key(items, item_id_col, item_text_col),
        width,
        percent,
    )
    contaminated = broadcast_if_small(
        stored(matches.select("doc").distinct(), "contaminated")
    )
    return docs.join(
        contaminated,
        row_key(docs[id_col], docs[text_col]) == contaminated["doc"],
        "left_anti",
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, width: int, percent: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    index = stored(_build_item_index(items, width, percent), "items")
    # Safe to collect: one row per power of two and shingle width, so a few dozen at most.
    partitions = (
        index.groupBy("width", "size_bound")
        .agg(
            F.min("needed").alias("needed"),
            F.max(F.array_max("signature")).alias("cutoff"),
        )
        .collect()
    )
    candidates = stored(_find_candidates(docs, index, partitions), "candidates")
    return _verify_candidates(docs, index, candidates, partitions)


def _with_row_key(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    key = row_key(df[id_col], df[text_col])
    return df.select(key.alias("key"), df[text_col].alias("text"))


def _tokenize() -> Column:
    return F.array_remove(F.split(F.lower("text"), r"[\x20\x09-\x0D]"), "").alias(
        "words"
    )


def _build_item_index(items: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each item's shingles, size partition and MinHash signature."""

    def max_missing(size: Column) -> Column:
        return F.floor(size.cast("long") * (100 - percent) / 100).cast("int")

    tokenized = items.distinct().select(F.col("key").alias("item"), _tokenize())
    shingles = F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("width") + 1),
        lambda start: F.slice("words", start, F.col("width")),
    )
    hashes = F.sort_array(
        F.array_distinct(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    )
    return (
        tokenized.filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
        .withColumn("shingles", F.array_distinct(shingles))
        .withColumn("size", F.size("shingles"))
        .withColumn("needed", F.col("size") - max_missing(F.col("size")))
        .withColumn("size_bound", F.pow(2.0, F.ceil(F.log2("size"))).cast("long"))
        .withColumn(
            "signature", F.slice(hashes, 1, max_missing(F.col("size_bound")) + 1)
        )
        .withColumn("quorum", F.size("signature") - max_missing(F.col("size")))
        .drop("words")
    )


def _explode_shingles(docs: DataFrame, partitions: Sequence[Row]) -> DataFrame:
    """Return one row per document shingle, with the hash ``cutoff`` of the document's sketch."""
    widths = F.lit(sorted({partition.width for partition in partitions})).cast(
        "array<int>"
    )
    n_shingles = F.size("words") - F.col("width") + 1
    cutoffs = [
        F.when(
            (F.col("width") == partition.width) & (n_shingles >= partition.needed),
            partition.cutoff,
        )
        for partition in partitions
    ]
    return (
        docs.select(F.col("key").alias("doc"), _tokenize())
        .withColumn("width", F.explode(widths))
        .withColumn("cutoff", F.array_max(F.array(*cutoffs).cast("array<long>")))
        .withColumn(
            "start", F.explode(F.when(n_shingles > 0, F.sequence(F.lit(1), n_shingles)))
        )
        .withColumn("shingle", F.slice("words", F.col("start"), F.col("width")))
        .select("doc", "cutoff", "shingle", F.xxhash64("shingle").alias("hash"))
    )


def _find_candidates(
    docs: DataFrame, index: DataFrame, partitions: Sequence[Row]
) -> DataFrame:
    sketches = _explode_shingles(docs, partitions).filter(
        F.col("hash") <= F.col("cutoff")
    )
    signatures = index.select("item", "quorum", F.explode("signature").alias("hash"))
    return (
        sketches.join(broadcast_if_small(signatures), "hash")
        .groupBy("doc", "item", "quorum")
        .agg(F.count_distinct("hash").alias("agreeing"))
        .filter(F.col("agreeing") >= F.col("quorum"))
        .select("doc", "item")
    )


def _verify_candidates(
    docs: DataFrame, index: DataFrame, candidates: DataFrame, partitions: Sequence[Row]
) -> DataFrame:
    candidate_keys = broadcast_if_small(candidates.select(F.col("doc").alias("key")))
    item_shingles = index.select(
        "item", "size", "needed", F.explode("shingles").alias("shingle")
    )
    item_hashes = broadcast_if_small(
        item_shingles.select(F.xxhash64("shingle").alias("hash"))
    )
    doc_shingles = _explode_shingles(
        docs.join(candidate_keys, "key", "left_semi"), partitions
    )
    return (
        candidates.join(item_shingles, "item")
        .join(
            doc_shingles.join(item_hashes, "hash", "left_semi"),
            ["doc", "shingle"],
            "left_semi",
        )
        .groupBy("doc", "item", "size", "needed")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= F.col("needed"))
    )
