"""A quality classifier based on two Zstandard dictionaries, one trained on good text and one on bad.

A text compresses better with the dictionary of the class it resembles. Texts are compressed in short passages,
since back-references within a long text soon outweigh the dictionary. Platt scaling, fitted on held-out
examples, converts the difference in compressed size per input byte into a probability. The mean of the two
sizes is a second feature, because the dictionary has little effect on repetitive text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import Columns, map_column_slices
from salesmart.llm.calibration import calibrate, predict_probability
from salesmart.llm.documents import sample_labelled_examples, sanitized_text
from salesmart.scratch import materialize_to_parquet

EXAMPLES_PER_LABEL = 4000
DICTIONARY_BYTES = 32 << 10
PASSAGE_BYTES = 512
COMPRESSION_LEVEL = 3

_SIZE_FEATURES_SCHEMA = "difference double, mean double"


@dataclass(frozen=True)
class CompressionClassifier:
    """The two dictionaries, and the weights that map compressed sizes to the log-odds of good quality."""

    bad: bytes
    good: bytes
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_per_label: int = EXAMPLES_PER_LABEL
    ) -> "CompressionClassifier":
        """Train on up to ``max_per_label`` documents per ``label`` (1 is good), from ``sample_labelled_examples``.

        Half of the examples each contribute one passage to their label's dictionary; the rest are held out for
        calibration. If either label has no examples, scores depend only on the class prior.
        """
        examples = materialize_to_parquet(
            sample_labelled_examples(docs, labels, max_per_label)
        )
        is_holdout = F.pmod("draw", F.lit(2)) == 0
        start = (
            F.pmod("draw", F.greatest(F.octet_length("text") - PASSAGE_BYTES, F.lit(1)))
            + 1
        )
        passage = F.substring(
            F.col("text").cast("binary"), start.cast("int"), PASSAGE_BYTES
        )
        passages = sorted(
            examples.filter(~is_holdout).select("draw", "label", passage).collect()
        )
        bad_passages, good_passages = (
            [
                bytes(text)
                for _, label, text in passages
                if label == target_label and text
            ]
            for target_label in (0, 1)
        )
        dictionaries = (
            (_build_dictionary(bad_passages), _build_dictionary(good_passages))
            if bad_passages and good_passages
            else (b"", b"")
        )
        holdout_df = examples.filter(is_holdout).select("label", "text")
        features_df = map_column_slices(
            holdout_df,
            lambda batch: list(_compute_size_features(batch["text"], *dictionaries).T),
            _SIZE_FEATURES_SCHEMA,
        )
        calibration_data = np.array(sorted(features_df.collect()), float).reshape(-1, 3)
        return cls(
            *dictionaries,
            calibrate(calibration_data[:, 1:], calibration_data[:, 0], labels)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, compressed size ``difference`` and quality ``score`` for each row of ``docs``.

        The difference is a percentage of the text size, and is 0 for null or empty text.
        Duplicate rows and null ids are scored like any other row.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            features = _compute_size_features(batch["text"], self.bad, self.good)
            return [features[:, 0], predict_probability(features, self.calibration)]

        return map_column_slices(
            docs.select("doc_id", sanitized_text()),
            score_batch,
            "difference double, score double",
        )


def _compute_size_features(
    texts: pa.Array, bad_dictionary: bytes, good_dictionary: bytes
) -> np.ndarray:
    """Return the difference and mean of the two compressed sizes, in percent of text size, excluding frame overhead."""
    compressors = (
        _create_compressor(bad_dictionary).compress,
        _create_compressor(good_dictionary).compress,
    )
    size_percentages = []
    frame_overhead = len(compressors[0](b""))
    for text in texts.cast(pa.binary()).to_pylist():
        passages = [
            text[start : start + PASSAGE_BYTES]
            for start in range(0, len(text), PASSAGE_BYTES)
        ]
        compressed_sizes = (
            sum(len(compress(passage)) - frame_overhead for passage in passages)
            for compress in compressors
        )
        size_percentages.append(
            [100 * size / max(len(text), 1) for size in compressed_sizes]
        )
    return np.reshape(size_percentages, (-1, 2)) @ [[1, 0.5], [-1, 0.5]]


def _build_dictionary(passages: list[bytes]) -> bytes:
    """Train a dictionary, or concatenate the passages if they already fit, since Zstandard rejects so small a sample."""
    if sum(map(len, passages)) <= DICTIONARY_BYTES // 2:
        return b"".join(passages)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, passages, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    )
