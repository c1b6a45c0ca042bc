"""Queries that run the corpus operators on the full tables in a folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    length,
    lower,
    lpad,
    size,
    when,
    zeroifnull,
)

from latchwork.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    quality,
    simhash,
    toxicity,
    warc,
)
from latchwork.llm.corpus import is_held_out, read_table
from latchwork.sources.scratch import materialize, new_scratch_path


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC files in scratch space and return each page's record metadata."""
    path = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, folder, "pages"), path, datetime.now(UTC))
    records = warc.read_warc(spark, path).select(
        col("headers")[warc.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
    )
    return warc.resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
        "target_uri",
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Index all embeddings and find the top `k` neighbours, excluding self, of each id divisible by `query_every`."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, k
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, folder, "documents")
    scored = language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the license notices in each document."""
    return licenses.summarise_licenses(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding held-out documents from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.where(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and removed line count."""
    docs = line_dedup.dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return docs.select("doc_id", "text", size("removed_lines").alias("n_removed_lines"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus at its original size to reduce source imbalance, with one row per document occurrence."""
    mixture = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixture.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the item with the highest overlap."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.withColumn("n_tiles", zeroifnull(array_size("tiles"))).drop("tiles")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding held-out documents from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, labels.where(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
