"""Incremental exact deduplication of a folder of documents, using stateful streaming.

State is stored in RocksDB and never expires. For each digest it holds the id and position of the
first row seen. The position (``place``: file and row number) is used to look up the text again.
A later row with the same digest is a *candidate*, and is marked as a duplicate only after both
texts are read back and compared byte for byte. As a result, text never enters the state store,
only candidate texts are shuffled, and a hash collision cannot merge different documents.

Each row's result is appended to a ledger, from which the canonical rows are selected. Only
built-in DataFrame functions are used; no Python runs on the executors.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from swellframe.llm.tables import broadcast_if_small, salted_join, stored
from swellframe.session import session_settings
from swellframe.sources.files import Folder
from swellframe.sources.scratch import create_scratch_folder

_STATE_STORE_SETTINGS = {
    f"spark.sql.streaming.stateStore.{name}": value
    for name, value in {
        "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Share one memory limit across an executor's partitions, and disable disk preallocation.
        "rocksdb.boundedMemoryUsage": "true",
        "rocksdb.maxMemoryUsageMB": "256",
        "rocksdb.allowFAllocate": "false",
        # The job ends when it has caught up, so a store need not stay open after its batch.
        "unloadOnCommit": "true",
    }.items()
}

_SUCCESS_MARKER_SETTINGS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest in lower-case hexadecimal."""
    return F.sha2(content, 256)


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet files at ``source``, with its state and ledger in ``folder``.

    Texts are duplicates if they are identical after ``normalise``. The canonical row of each group
    is the one with the most code points, with ties broken by the smallest id.

    Null text is treated as empty, and texts are never truncated. Null ids sort last in ties.
    Identical rows have distinct positions, so all are reported and only one is kept. Only the id
    and text columns are read. An empty source returns no rows.

    Attributes:
        files_per_batch: Maximum files per micro-batch. By default one batch takes all new files,
            because every batch rereads the files its candidates refer to. Setting a limit commits
            progress more often.
    """

    spark: SparkSession
    source: str
    folder: str
    id_col: str = "doc_id"
    text_col: str = "text"
    files_per_batch: int | None = None
    normalise: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, and report on all rows so far.

        Returns:
            One row per source row: ``doc_id``; ``keep_id``, the id of the canonical row;
            ``group_size``; ``kept``; ``digest``; ``first_id``, the id under which the digest was
            first seen, which never changes; and ``place``.
        """
        id_field = self.spark.read.parquet(self.source).select(self.id_col).schema[0]
        schema = StructType([id_field]).add(self.text_col, StringType())
        writer = (
            self._with_state(self._arrivals(schema))
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch, batch_id: self._record(batch, f"batch-{batch_id}", schema)
            )
            .option("checkpointLocation", f"{self.folder}/state")
            .trigger(availableNow=True)
        )
        with session_settings(self.spark, _STATE_STORE_SETTINGS):
            query = writer.start()
        query.awaitTermination()
        return _select_canonical_rows(self._ledger())

    def _ledger(self) -> DataFrame:
        ledger = Folder(self.spark, f"{self.folder}/ledger")
        batch_paths = {name: self._finished_write(name) for name in ledger.names()}
        if uncommitted := [name for name, path in batch_paths.items() if path is None]:
            raise RuntimeError(
                f"{ledger.path} has entries without a finished write: {uncommitted}"
            )
        return self.spark.read.parquet(*batch_paths.values())

    def _finished_write(self, batch_name: str) -> str | None:
        """Return the path of the batch's committed write attempt, if any."""
        attempts = Folder(self.spark, f"{self.folder}/ledger/{batch_name}")
        committed = (
            name for name in attempts.names() if attempts.has(f"{name}/_SUCCESS")
        )
        return next((f"{attempts.path}/{name}" for name in committed), None)

    def _text(self) -> Column:
        return F.coalesce(self.text_col, F.lit(""))

    def _arrivals(self, schema: StructType) -> DataFrame:
        # By default, Spark ignores files over a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        parent, slash, name = self.source.rstrip("/").rpartition("/")
        docs = reader.parquet(f"{parent}{slash}{{{name}}}")
        row_metadata = F.struct(
            F.col(self.id_col).alias("id"),
            _row_position(docs).alias("place"),
            F.length(self._text()).alias("n_chars"),
        )
        digest = self.digest(self.normalise(self._text()))
        return docs.select(digest.alias("digest"), row_metadata.alias("row"))

    @staticmethod
    def _with_state(stream: DataFrame) -> DataFrame:
        """Union each batch's rows with the first-seen rows stored in state for their digests."""
        # Both branches reuse this shuffle of narrow rows, so each text is hashed only once.
        stream = stream.repartition("row")
        timestamped_row = F.struct(F.current_timestamp().alias("batch_time"), "row")
        by_digest = stream.select("digest", timestamped_row.alias("seen")).groupBy(
            "digest"
        )
        return stream.unionByName(
            by_digest.agg(F.min("seen")["row"].alias("first")), allowMissingColumns=True
        )

    def _record(self, batch: DataFrame, batch_name: str, schema: StructType) -> None:
        # Consuming the batch commits the state, so a replayed batch must be consumed as well.
        batch = stored(batch, "digests")
        if self._finished_write(batch_name):
            return
        new_rows = batch.filter(F.col("first").isNull()).select("digest", "row.*")
        first_seen = batch.filter(F.col("first").isNotNull()).select(
            "digest",
            F.col("first.id").alias("first_id"),
            F.col("first.place").alias("first_place"),
        )
        entries = stored(
            salted_join(new_rows, first_seen, "digest", "place"), "sightings"
        )
        candidates = entries.filter(F.col("place") != F.col("first_place"))
        collisions = self._collisions(candidates.select("place", "first_place"), schema)
        # Write each attempt to its own folder, so a retry need not clean up partial output.
        attempt_path = f"{self.folder}/ledger/{batch_name}/{uuid.uuid4().hex}"
        entries.join(collisions, "place", "left").write.options(
            **_SUCCESS_MARKER_SETTINGS
        ).parquet(attempt_path)

    def _collisions(self, candidates: DataFrame, schema: StructType) -> DataFrame:
        """Return the position and normalised bytes of candidates that differ from the first row."""
        positions = candidates.select(
            F.explode(F.array("place", "first_place")).alias("place")
        ).distinct()
        positions = stored(positions, "places")
        files = [
            unquote(file)
            for (file,) in positions.select("place.file").distinct().collect()
        ]
        docs = candidates.sparkSession.read.schema(schema).parquet(*files)
        position_hashes = broadcast_if_small(
            positions.select(F.xxhash64("place").alias("place_hash"))
        )
        texts = docs.select(
            _row_position(docs).alias("place"), self._text().alias("text")
        )
        matched_texts = texts.join(
            position_hashes, F.xxhash64("place") == F.col("place_hash"), "left_semi"
        )
        content = self.normalise(F.col("text")).cast("binary").alias("content")
        contents = stored(matched_texts.select("place", content), "contents")
        return (
            salted_join(
                candidates,
                contents.toDF("first_place", "first_content"),
                "first_place",
                "place",
            )
            .join(contents, "place")
            .filter(F.col("content") != F.col("first_content"))
            .select("place", F.col("content").alias("colliding_content"))
        )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate documents using the rules of ``DedupStream``, preserving all columns.

    The rows are first staged in the shared checkpoint folder to give each one a unique position.
    """
    spark = docs.sparkSession
    folder = create_scratch_folder(spark, "dedup")
    docs.write.parquet(f"{folder}/docs", compression="zstd")
    report = DedupStream(spark, f"{folder}/docs", folder, id_col, text_col).catch_up()
    duplicates = stored(report.filter(~F.col("kept")).select("place"), "copies")
    staged = spark.read.schema(docs.schema).parquet(f"{folder}/docs")
    with_position = staged.select(
        F.struct("*").alias("doc"), _row_position(staged).alias("place")
    )
    return with_position.join(
        broadcast_if_small(duplicates, 200_000), "place", "left_anti"
    ).select("doc.*")


def _row_position(scan: DataFrame) -> Column:
    metadata = scan.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _select_canonical_rows(ledger: DataFrame) -> DataFrame:
    """Select each duplicate group's canonical row and annotate every row with the result."""
    members = ledger.withColumn("class", F.struct("first_place", "colliding_content"))
    sort_key = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id", "place")
    groups = members.groupBy("class").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    duplicate_groups = groups.filter(F.col("group_size") > 1)
    is_unique = F.col("group_size").isNull()
    return salted_join(members, duplicate_groups, "class", "place", "left").select(
        F.col("id").alias("doc_id"),
        F.when(is_unique, F.col("id")).otherwise(F.col("keeper.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("place") == F.col("keeper.place"))).alias("kept"),
        "digest",
        "first_id",
        "place",
    )
