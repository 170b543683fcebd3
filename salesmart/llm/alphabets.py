"""First-pass filter that checks whether each text uses the typical alphabet of its language.

A language's alphabet is the set of bytes that occur in at least half of its texts. Using document frequency means
that junk text cannot add symbols by repeating them. Blank texts are not counted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import (
    Columns,
    map_partitions,
    map_column_slices,
    slice_batches,
    sum_by_key,
)


class Alphabets(NamedTuple):
    """Per-language alphabets (``usual``) and maximum out-of-alphabet bytes per 1,000 bytes of text (``limits``)."""

    usual: dict[int, bytes]
    limits: dict[int, float]

    @classmethod
    def fit(
        cls, texts: DataFrame, iqr_multiplier: float, min_margin_percent: int
    ) -> "Alphabets":
        """Fit alphabets and limits on all (``language``, ``text``) rows.

        Each limit is the language's median rate plus the larger of ``iqr_multiplier`` * IQR and ``min_margin_percent``.
        """
        votes = map_partitions(
            texts, _count_byte_votes, "language long, byte long, lead long"
        ).groupBy("language", "byte")
        common_bytes = (
            votes.agg(F.sum("lead").alias("lead"))
            .filter("lead >= 0")
            .groupBy("language")
        )
        alphabets = {
            language: bytes(values)
            for language, values in common_bytes.agg(F.collect_list("byte")).collect()
        }
        rates = map_column_slices(
            texts,
            lambda batch: [_compute_unusual_byte_rates(batch, alphabets)],
            "share long",
        )
        histogram = (
            rates.groupBy("language", "share")
            .count()
            .filter(F.col("share").isNotNull())
        )
        q1, median, q3 = (
            F.percentile("share", quantile, F.col("count"))
            for quantile in (0.25, 0.5, 0.75)
        )
        limit = median + F.greatest(
            iqr_multiplier * (q3 - q1), F.lit(10 * min_margin_percent)
        )
        return cls(alphabets, dict(histogram.groupBy("language").agg(limit).collect()))

    def admit(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask of the texts that are blank or within their language's limit."""
        pairs = zip(
            batch["language"].to_pylist(),
            _compute_unusual_byte_rates(batch, self.usual),
            strict=True,
        )
        return np.array(
            [rate is None or rate <= self.limits[language] for language, rate in pairs],
            bool,
        )


def _count_byte_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """For each language and byte, count the non-blank texts that contain the byte minus those that do not."""

    def generate_vote_tables() -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                encoded = (
                    batch["text"]
                    .filter(languages == language)
                    .cast(pa.binary())
                    .to_pylist()
                )
                texts = [text for text in encoded if text.strip()]
                doc_freq = np.zeros(256, np.int64)
                for text in texts:
                    doc_freq += (
                        np.bincount(np.frombuffer(text, np.uint8), minlength=256) > 0
                    )
                vote_margin = 2 * doc_freq - len(texts)
                yield pa.table(
                    {
                        "language": np.full(256, language),
                        "byte": np.arange(256),
                        "lead": vote_margin,
                    }
                )

    return sum_by_key(generate_vote_tables(), keys=["language", "byte"])


def _compute_unusual_byte_rates(
    batch: pa.RecordBatch, alphabets: dict[int, bytes]
) -> list[int | None]:
    pairs = zip(
        batch["language"].to_pylist(),
        batch["text"].cast(pa.binary()).to_pylist(),
        strict=True,
    )
    return [
        (
            1000 * len(text.translate(None, alphabets.get(language, b""))) // len(text)
            if text.strip()
            else None
        )
        for language, text in pairs
    ]
