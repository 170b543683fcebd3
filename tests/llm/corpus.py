"""Small test corpora. All text, including junk and credentials, is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.documents import WORD_PATTERN
from salesmart.scratch import create_inline_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "size",
    "kept",
    "key",
    "label",
    "count",
    "copies",
    "document",
    "fingerprint",
    "spans",
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "on", "dri", "pe", "gan", "is")
_WORDS = [
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 3)) for n in range(600)
]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate text from a synthetic vocabulary with Zipf-like word frequencies."""
    return " ".join(
        random.Random(seed).choices(
            _WORDS, [1 / (rank + 3) for rank in range(len(_WORDS))], k=num_words
        )
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  Words ",
    "non breaking spaces and ÉCOLE İ 😀 \x00 \x1c\x85",
    "line\n\nline\n \nline\r\n \n#*$%&|<>",
    "x" * 5000,
    generate_text(1, 30_000),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "xx",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def generate_edge_case_documents() -> list[tuple]:
    """Generate typical documents plus edge-case texts, nulls in every column, a duplicate row and an id with two texts."""
    rows = [
        document(doc_id, generate_text(doc_id), source=f"s{doc_id % 3}")
        for doc_id in range(10, 40)
    ]
    rows += [document(100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        rows[0],
        document(11, generate_text(7)),
        document(None, generate_text(8), None, None),
        (None,) * 5,
    ]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to test for column name collisions."""
    df = create_inline_table(spark, rows, schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. ``edges`` are pairs of row indices."""
    parents = list(range(len(ids)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in edges:
        parents[find_root(src)] = find_root(dst)
    id_roots_desc = sorted(
        ((id, find_root(node)) for node, id in enumerate(ids) if id is not None),
        reverse=True,
    )
    min_id_by_root = {root: id for id, root in id_roots_desc}
    return [min_id_by_root.get(find_root(node)) for node in range(len(ids))]
