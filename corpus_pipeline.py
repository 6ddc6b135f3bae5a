"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input
columns, and each result is materialized in the shared scratch directory before the next stage runs.
Extra columns may have any name, texts may have any length, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from revloom.llm import settings
from revloom.llm.batches import limit_arrow_batch_size
from revloom.llm.documents import ROW_COLUMN, wrap_rows, unwrap_rows
from revloom.llm.mixing import apply_mixture, plan_mixture
from revloom.llm.packing import chunk_documents, pack_chunks
from revloom.llm.personal_data import redact_personal_data
from revloom.llm.quality_classifier import score_documents, train_classifier
from revloom.llm.simhash import drop_near_duplicates
from revloom.llm.tables import read_table
from revloom.llm.text_features import text_features
from revloom.llm.tokens import Vocabulary
from revloom.sources.scratch import snapshot_result
from revloom.sources.tables import ensure_min_parallelism


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and trusted labels, then drop low-scoring rows.

    Null text is scored as an empty string. If no document is trusted, all documents are kept.
    """
    limit_arrow_batch_size(spark)
    trusted_ids = settings.get_trusted_ids(read_table(spark, sf_dir, "labels"))
    train_df = docs.filter(~settings.is_held_out())
    features_df = train_df.select("doc_id", text_features("text").alias("features"))
    classifier = train_classifier(features_df.join(trusted_ids, "doc_id", "left"))
    scored_df = score_documents(wrap_rows(docs, text=col("text")), classifier)
    return unwrap_rows(scored_df.filter(col("score") >= settings.MIN_QUALITY_SCORE))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each near-duplicate group.

    Null and blank texts form one group, duplicate rows are kept once, and null IDs sort last.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``.

    All rows are kept, including duplicates. Rows with null text or no detected PII are unchanged.
    """
    redacted_df = redact_personal_data(
        wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_changed = col("text") != col(ROW_COLUMN)["text"]
    n_chars = when(is_changed, length("text")).otherwise(col(ROW_COLUMN)["n_chars"])
    return unwrap_rows(redacted_df, n_chars=n_chars, text=col("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target weights. Copies keep their ``doc_id``.

    A null language or source is treated as ``''``, and null text has zero tokens. Within a language
    and source, rows with the same ID (including null) are sampled as a unit.
    """
    limit_arrow_batch_size(spark)
    key_cols = {name: col(name) for name in ("doc_id", "lang", "source")}
    wrapped_df = wrap_rows(docs, domain=settings.source_domain(), **key_cols)
    counts_df = wrapped_df.withColumn(
        "n_tokens", Vocabulary(spark).count(col(ROW_COLUMN)["text"])
    )
    return unwrap_rows(
        apply_mixture(wrapped_df, plan_mixture(counts_df, settings.MIXTURE_CONFIG))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum and sequence position.

    Null or empty text yields only the end-of-text token. Duplicate rows and rows with null IDs get
    their own chunks.
    """
    limit_arrow_batch_size(spark)
    packed_df = pack_chunks(chunk_documents(docs, Vocabulary(spark)))
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "ids"
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``PIPELINE_STAGES`` on the ``documents`` table in a data directory.

    After each stage's result is written, the previous one is deleted, so only the latest scratch
    table of this run remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for name, stage in PIPELINE_STAGES:
        snapshot = snapshot_result(
            spark, partial(stage, spark, ensure_min_parallelism(docs), sf_dir), name
        )
        if previous_snapshot is not None:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
