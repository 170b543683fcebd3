"""Queries that run the corpus operators with production settings on the tables in a data directory.

Every query takes ``(spark, data_dir)``, reads its whole table and returns one row per document, vector,
page or chunk.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    credentials,
    embedding_dedup,
    lm_scoring,
    mixing,
    packing,
    quality_rules,
    simhash,
    warc,
)
from salesmart.llm.compression_quality import CompressionClassifier
from salesmart.llm.documents import in_fold
from salesmart.llm.subwords import SubwordEncoder
from salesmart.llm.toxicity import ToxicityClassifier
from salesmart.operators.lookup import Lookup
from salesmart.scratch import new_scratch_path, materialize_to_parquet

DECISION_THRESHOLD = 0.3
MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
MIN_COSINE_SIMILARITY = 0.98
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds of labels."""
    return _classify_documents(
        spark, data_dir, CompressionClassifier, "quality", in_fold(5, 0)
    )


def deobfuscated_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one of four folds of labels."""
    return _classify_documents(
        spark, data_dir, ToxicityClassifier, "toxic", in_fold(4, 2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def linked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong credential match counts by kind, a digest of those spans, and all spans."""
    findings = credentials.find_secrets(read_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(
        serialize_spans(F.filter("spans", lambda span: span.strong)), 256
    ).alias("base_sha256")
    counts = (count_spans(rule.kind) for rule in credentials.STRONG_RULES)
    return findings.select(
        "doc_id", *counts, digest, serialize_spans(F.col("spans")).alias("spans")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, along with the audited search recall."""
    return embedding_dedup.find_near_duplicates_with_audit(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC and summarize each capture. Revisits use the original response's payload."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    page_id = F.when(
        F.col("record_type") == "metadata",
        warc.metadata_field(F.col("payload"), "page-id"),
    )
    header_columns = "record_id", "record_type", "concurrent_to", "refers_to"
    records = warc.read_records(spark, archive_dir)
    record_summaries = records.select(
        *header_columns,
        "payload_bytes",
        "payload_digest",
        page_id.cast("long").alias("page_id"),
    )
    page = (
        F.col("response")
        .withField("page_id", F.get("metadata.page_id", 0))
        .alias("page")
    )
    pages = materialize_to_parquet(
        warc.assemble_captures(record_summaries).select(page).select("page.*")
    )
    responses = pages.filter(F.col("record_type") == "response")
    originals = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = pages.filter(F.col("record_type") == "revisit")
    revisits = revisits.select(
        "page_id", "record_type", F.col("refers_to").alias("record_id")
    )
    output_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    resolved_revisits = (
        Lookup(originals, "record_id").attach(revisits).select(*output_columns)
    )
    return resolved_revisits.union(
        responses.withColumn("refers_to", F.lit(None)).select(*output_columns)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def perplexity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and perplexity metrics, and whether it passes the quality rules."""
    return quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under word and attention models, holding out one of seven folds."""
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), in_fold(7, 2), SubwordEncoder()
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    return build_packed_chunks(read_table(spark, data_dir, "documents")).drop("ids")


def build_packed_chunks(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each chunk's position, token ids and token id checksum."""
    chunks = packing.pack_documents(
        docs, SubwordEncoder(), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    classifier_cls: type,
    label_column: str,
    is_held_out: Column,
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return (
        classifier_cls.fit(docs, train_labels)
        .score(docs)
        .select("doc_id", is_held_out.alias("held_out"), "score", predicted)
    )
