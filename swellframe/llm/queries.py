"""Queries that run the corpus operators on the tables in a data directory.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Queries that train a model select a holdout set
by a checksum of the document ID and flag those rows so that accuracy can be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellframe.llm.bpe import Tokenizer, round_trip
from swellframe.llm.captures import build_page_inventory, build_page_records
from swellframe.llm.decontamination import find_contamination
from swellframe.llm.exact_dedup import DedupStream
from swellframe.llm.html_text import extract_main_text
from swellframe.llm.jaccard_join import find_similar_components
from swellframe.llm.language_id import fit_language_tagger, identify_language
from swellframe.llm.quality import fit_quality_model, score_quality
from swellframe.llm.secret_scan import BASE_RULES, find_secrets
from swellframe.llm.suffix_tree import fit_suffix_tree, score_texts
from swellframe.llm.warc import read_warc, write_warc
from swellframe.sources.inputs import input_path
from swellframe.sources.scratch import create_scratch_folder

MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(input_path(data_dir, table))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    stream = DedupStream(
        spark, input_path(data_dir, "documents"), create_scratch_folder(spark, "dedup")
    )
    digest = F.col("digest").alias("text_sha256")
    return stream.catch_up().select("doc_id", "keep_id", "group_size", "kept", digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return a per-page inventory."""
    pages = read_table(spark, data_dir, "pages")
    archive_path = f"{create_scratch_folder(spark, 'warc')}/archive"
    write_warc(build_page_records(pages), archive_path)
    id_type = pages.schema["page_id"].dataType
    id_casts = {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    return build_page_inventory(read_warc(spark, archive_path)).withColumns(id_casts)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items with at least 80% of their five-word shingles present."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree fitted on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(2, of=7)
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = F.lit(tree.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return round_trip(
        read_table(spark, data_dir, "documents"), Tokenizer.load()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(2, of=4)
    tagger = fit_language_tagger(docs.filter(~is_held_out))
    return identify_language(docs, tagger).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", is_held_out, "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% Jaccard threshold on five-word shingles."""
    return find_similar_components(read_table(spark, data_dir, "documents"))


def _is_held_out(fold: int, of: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null ID are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
