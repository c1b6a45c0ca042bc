"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output and the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from latchwork.llm.corpus import is_held_out, read_table, configure_text_session
from latchwork.llm.decontamination import drop_contaminated
from latchwork.llm.line_dedup import dedup_lines
from latchwork.llm.mixing import mix_sources
from latchwork.llm.quality import drop_low_quality, fit_quality_model
from latchwork.llm.simhash import drop_near_duplicates
from latchwork.sources.scratch import discard, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled corpus. Null and empty texts are dropped."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return drop_low_quality(
        docs, fit_quality_model(read_table(spark, sf_dir, "documents"), train_labels)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars` for modified documents.

    Documents containing only duplicate lines are dropped. Those already null or blank pass through unchanged.
    """
    configure_text_session(spark)
    deduped = dedup_lines(
        docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("others"))
    )
    is_changed = size("removed_lines") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("others.n_chars"))
    row = col("others").withField("text", col("text")).withField("n_chars", n_chars)
    filtered = deduped.where(~is_changed | col("text").rlike(r"\S")).select(
        row.alias("row")
    )
    return filtered.select(*(col("row")[name].alias(name) for name in docs.columns))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest id from each SimHash cluster."""
    configure_text_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or excerpt, including fragments left by line deduplication.

    Null and empty texts are retained.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    originals = read_table(spark, sf_dir, "documents")
    return drop_contaminated(docs, benchmark, originals=originals)


def mix_to_even_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and downsample large ones, preserving total size. Documents with no words are dropped."""
    configure_text_session(spark)
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_even_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        if previous_docs is not raw_docs:
            discard(previous_docs)
    return docs
