"""Column expressions and joins shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import broadcast_if_small
from salesmart.scratch import materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Characters that are common in markup and tables, and rare in prose.
MARKUP_SYMBOLS = "#*$%&|<>"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and materialize the result so that task retries cannot change the ids."""
    return materialize_to_parquet(df.withColumn("row", F.monotonically_increasing_id()))


def document_join_key(*content_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same ``doc_id`` by a hash of ``content_columns``."""
    return F.struct("doc_id", F.xxhash64(*content_columns).alias("content"))


def wrap_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a ``document`` struct, with ``key`` as ``doc_id``, to avoid column name collisions in joins."""
    return docs.select(key.alias("doc_id"), F.struct("*").alias("document"))


def select_one_row_per_key(documents: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Join ``wrap_documents`` output to a materialized table with one row per selected key and its count in ``rows``.

    ``key_counts`` grows with the corpus, so it uses a shuffle hash join and is never broadcast in full. Only keys
    with multiple rows, usually none, are deduplicated. All other documents are shuffled once and not sorted.
    """
    unique_docs = documents.join(
        key_counts.filter("rows = 1").hint("shuffle_hash"), "doc_id"
    )
    duplicate_docs = documents.join(
        broadcast_if_small(key_counts.filter("rows > 1")), "doc_id"
    )
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["doc_id"]))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` documents per label by id hash, returning ``draw``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, null ids and documents with
    conflicting labels are ignored. If an id has multiple texts, the lexicographically greatest is used.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    mean_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    candidates = mean_labels.select(
        "doc_id", "label", F.xxhash64("doc_id").alias("draw")
    )
    negative, positive = (
        candidates.filter(F.col("label") == label).orderBy("draw").limit(max_per_label)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(negative.union(positive)), "doc_id"
    )
    return sampled_docs.groupBy("draw", F.col("label").cast("int").alias("label")).agg(
        F.max("text").alias("text")
    )
