"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame operations.

Each source contributes all its documents once per full epoch that fits within its target. The remainder
is filled by weighted sampling without replacement: documents are sorted by exponential random keys
divided by their quality, and selected until their cumulative size reaches the remaining target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.draws import KeyedRandom
from salesmart.llm.documents import (
    MARKUP_SYMBOLS,
    WORD_PATTERN,
    document_join_key,
    select_one_row_per_key,
    materialize_with_row_ids,
    sanitized_text,
    wrap_documents,
)
from salesmart.operators.lookup import Lookup
from salesmart.operators.ordering import (
    RunningTotal,
    nulls_last,
    with_row_number,
    with_running_totals,
)
from salesmart.scratch import materialize_to_parquet

MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights, defaulting to 0 for unlisted sources; a sequence is cycled over the
    sources in code point order, nulls last. The mix targets ``share`` times the corpus word count. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many times each row of ``docs`` (``doc_id``, ``source``, ``text``) appears in the mix.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the sampled word count
    (``taken``), ``copies``, ``source`` and ``quality``. A source misses its target by at most half a document.
    ``quality`` defaults to a score favoring lexical diversity and little markup; null, NaN and values below
    ``MIN_QUALITY`` are set to that minimum. Null is treated as a regular source, documents without words are
    never sampled, and duplicate rows and null ids each get their own output row. Results are deterministic
    regardless of partitioning.
    """
    doc_stats = materialize_with_row_ids(_compute_size_and_quality(docs, quality))
    sampling_key = -F.log(
        KeyedRandom(config.seed, ("doc_id",)).fraction("mix")
    ) / F.col("quality")
    running_totals = [RunningTotal("reached", F.col("size"))]
    ordered = with_running_totals(
        doc_stats.withColumn("key", sampling_key),
        running_totals,
        ["key", "size", "row"],
        ["source"],
    )
    targets = compute_source_targets(doc_stats, config).select(
        F.struct("source").alias("group"), "source_size", "target"
    )
    with_targets = Lookup(materialize_to_parquet(targets), "group").attach(
        ordered.withColumn("group", F.struct("source"))
    )
    full_epochs = F.floor(F.try_divide("target", "source_size"))
    in_last_epoch = F.col("reached") - F.col("size") / 2 <= F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = F.when(
        F.col("size") > 0, full_epochs + in_last_epoch.cast("int")
    ).otherwise(0)
    sampled_words = (copies * F.col("size")).alias("taken")
    return with_targets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
        "quality",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the sampled rows of ``docs`` unchanged, each repeated according to the mix plan."""
    join_key = document_join_key("text", "source")
    plan = plan_mix(docs.withColumn("doc_id", join_key), config, quality)
    copies = plan.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    sampled = select_one_row_per_key(
        wrap_documents(docs, join_key),
        materialize_to_parquet(copies.filter(F.col("copies") > 0)),
    )
    return sampled.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "document.*"
    )


def compute_source_targets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` from rows with ``source`` and ``size``.

    This is water-filling: sources hit their caps in order of cap-to-weight ratio. Capping any prefix of that
    order and allocating the remainder by weight never overestimates the words per unit of weight, and the
    correct prefix gives the exact value. Taking the maximum over all prefixes therefore avoids iteration.
    """
    sources = materialize_to_parquet(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted = materialize_to_parquet(_with_source_weights(sources, config.weights))
    corpus_size, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_epochs
    running_totals = [RunningTotal("ceilings", cap), RunningTotal("weights", weight)]
    prefix_sums = with_running_totals(
        weighted.filter(weight > 0), running_totals, [cap / weight, "source"]
    )
    remaining_words = config.share * (corpus_size or 0) - (F.col("ceilings") - cap)
    remaining_weight = (total_weight or 0.0) - (F.col("weights") - weight)
    words_per_weight = (
        prefix_sums.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    return weighted.select(
        "source",
        "source_size",
        F.least(cap.cast("double"), weight * words_per_weight).alias("target"),
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = F.create_map(
            *(
                F.lit(item)
                for pair in weights.items()
                if pair[0] is not None
                for item in pair
            )
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col("source")
        )
        weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", F.greatest(weight, F.lit(0.0)))
    numbered = with_row_number(sources, "place", nulls_last("source"), after=-1)
    weight_array = F.lit([max(float(weight), 0.0) for weight in weights])
    return numbered.withColumn(
        "weight", F.get(weight_array, (F.col("place") % len(weights)).cast("int"))
    ).drop("place")


def _compute_size_and_quality(docs: DataFrame, quality: Column | None) -> DataFrame:
    words = F.regexp_extract_all(sanitized_text(), F.lit(WORD_PATTERN), 0)
    tokenized = docs.select(
        "doc_id",
        "source",
        sanitized_text(),
        words.alias("words"),
        F.lit(quality).alias("given"),
    )
    raw_quality = (
        _prose_quality(F.col("text"), F.col("words"))
        if quality is None
        else F.col("given").cast("double")
    )
    clamped_quality = F.greatest(F.nanvl(raw_quality, F.lit(0.0)), F.lit(MIN_QUALITY))
    return tokenized.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("size"),
        clamped_quality.alias("quality"),
    )


def _prose_quality(text: Column, words: Column) -> Column:
    """Score text as 1 for clean prose, penalizing markup and fewer distinct words than Heaps' law predicts."""
    diversity = F.least(
        F.size(F.array_distinct(words)) / F.pow(F.size(words) + 1, 0.85), F.lit(1.0)
    )
    markup_ratio = F.regexp_count(text, F.lit(f"[{MARKUP_SYMBOLS}]+")) / (
        F.size(words) + 1
    )
    return diversity * diversity / (1 + 20 * markup_ratio)
