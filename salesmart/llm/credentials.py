"""Detection and masking of secrets, including multi-part credentials.

Strong matches are always reported. A weak match, such as a user name, a short password or a host,
is inconclusive on its own and is reported only if a complementary part occurs in the same scope.
A scope is a block of text delimited by blank lines. Texts are scanned once, and only candidate
positions enter the join that links the parts.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import Columns, map_column_slices
from salesmart.llm.documents import materialize_with_row_ids, sanitized_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MASK = "[REDACTED]"


class DetectionRule(NamedTuple):
    """A regex whose only capture group is the sensitive value.

    The value must have a minimum length of ``least`` and match every pattern in ``needs``.
    """

    kind: str
    role: str
    pattern: str
    least: int = 1
    needs: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_USER_FIELDS = (
    r"user(?:_?name)?|login|client_?id|access_?key(?:_?id)?|account_?(?:name|s?id)"
)

STRONG_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        least=12,
    ),
    DetectionRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,})"),
    DetectionRule("hex", SECRET, r"([0-9a-f]{16,})"),
)
WEAK_RULES = (
    DetectionRule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:{_USER_FIELDS}){_ASSIGNMENT_PATTERN}([A-Za-z0-9@_.-]+)",
        least=3,
    ),
    DetectionRule("account", IDENTIFIER, r"\b((?:ASIA|AIDA|AROA)[A-Z0-9]{16})\b"),
    DetectionRule("account", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@"),
    DetectionRule("password", SECRET, r"://[^\s:/@]+:([^\s/@]+)@"),
    DetectionRule(
        "password",
        SECRET,
        rf"""(?i)(?:password|passwd|pwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([^\s"',;\[]+)""",
        least=4,
    ),
    DetectionRule(
        "opaque",
        SECRET,
        r"([A-Za-z0-9+/_-]{24,}=?=?)",
        needs=("[a-z]", "[A-Z]", "[0-9]"),
    ),
    DetectionRule("endpoint", ENDPOINT, r"""\b([a-z][a-z0-9+]{1,15}://[^\s"'<>]+)"""),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}([a-z0-9-]+\.[a-z0-9.-]+(?::[0-9]+)?)",
    ),
    DetectionRule(
        "endpoint", ENDPOINT, r"\b((?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5})\b"
    ),
)
RULES = STRONG_RULES + WEAK_RULES

_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
_SPAN_SCHEMA = "start int, rule int, end int, value_start int, kind string, role string, strong boolean, scope int"


class _Span(NamedTuple):
    start: int
    rule: int
    end: int
    value_start: int
    kind: str
    role: str
    strong: bool
    scope: int


def find_secrets(docs: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Return the ``doc_id`` and secret ``spans`` for each row of ``docs``, with spans ordered by start and rule.

    A span has a ``kind``, a ``role``, a ``strong`` flag, and the code point offsets ``start``, ``value_start`` and
    ``end`` (exclusive). Parts can be linked anywhere in their scope, even when nested, but a value is never
    linked to itself. If set, ``max_gap`` limits the number of characters between linked parts.
    Null and empty texts have no spans. Duplicate rows and rows with null ids are preserved.
    """
    scanned_df = materialize_with_row_ids(
        _scan_documents(docs.select("doc_id", sanitized_text()))
    )
    return _link_candidates(scanned_df, max_gap).select("doc_id", "spans")


def mask_secrets(
    docs: DataFrame, max_gap: int | None = None, mask: str = MASK
) -> DataFrame:
    """Return all rows and columns of ``docs``, with each detected value in ``text`` replaced by ``mask``.

    Overlapping values share one mask and null text stays null. Only rows with candidates are materialized and
    shuffled; a second scan passes the others through unchanged.
    """
    scanned_df = _scan_documents(
        docs.select(F.struct("*").alias("document"), sanitized_text())
    )
    linked_df = _link_candidates(
        materialize_with_row_ids(scanned_df.filter(F.size("candidates") > 0)), max_gap
    )

    def mask_batch(part: pa.RecordBatch) -> Columns:
        pairs = zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True)
        return [["".join(_masked_parts(text, spans, mask)) for text, spans in pairs]]

    texts_df = linked_df.select(
        "document", "spans", F.make_valid_utf8("document.text").alias("text")
    )
    masked_df = map_column_slices(texts_df, mask_batch, "masked string").select(
        F.col("document").withField("text", F.col("masked"))
    )
    return (
        scanned_df.filter(F.size("candidates") == 0)
        .select("document")
        .union(masked_df)
        .select("document.*")
    )


def _scan_documents(df: DataFrame) -> DataFrame:
    return map_column_slices(
        df, _scan_batch, f"candidates array<struct<{_SPAN_SCHEMA}>>"
    )


def _scan_batch(part: pa.RecordBatch) -> Columns:
    """Find each text's candidate spans. Arrow's fast regex engine prefilters the rules to rerun for offsets."""
    texts = part["text"]
    rule_matches = np.array(
        [pc.match_substring_regex(texts, rule.pattern) for rule in RULES]
    )
    candidates = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(rule_matches.any(axis=0)):
        candidates[row] = list(
            _find_candidate_spans(
                texts[row].as_py(), np.flatnonzero(rule_matches[:, row]).tolist()
            )
        )
    return [candidates]


def _find_candidate_spans(text: str, rule_indices: list[int]) -> Iterator[_Span]:
    """Yield spans covering the full match for strong rules and only the captured value for weak rules.

    Skip weak spans that are fully covered by strong spans or by earlier spans with the same role.
    """
    scope_starts = [match.end() for match in _BLANK_LINE.finditer(text)]
    covered = {
        role: np.zeros(len(text), bool) for role in (IDENTIFIER, SECRET, ENDPOINT)
    }
    for rule_index in rule_indices:
        rule, is_strong = RULES[rule_index], rule_index < len(STRONG_RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(0 if is_strong else 1)
            is_valid = len(match[1]) >= rule.least and all(
                re.search(pattern, match[1]) for pattern in rule.needs
            )
            if is_valid and (is_strong or not covered[rule.role][start:end].all()):
                for role in covered if is_strong else [rule.role]:
                    covered[role][start:end] = True
                scope = bisect_right(scope_starts, start)
                yield _Span(
                    start,
                    rule_index,
                    end,
                    match.start(1),
                    rule.kind,
                    rule.role,
                    is_strong,
                    scope,
                )


def _link_candidates(scanned_df: DataFrame, max_gap: int | None) -> DataFrame:
    """Add a ``spans`` column with all strong candidates and the weak ones that have a complementary part.

    The range join uses position bins with few candidates each, so its cost stays linear even for a text full of
    keys. Without ``max_gap``, each scope is one bin holding only the first and last part per role and strength.
    A secret complements identifiers and endpoints; a strong identifier also complements an endpoint.
    """
    parts_df = scanned_df.select("row", F.explode("candidates").alias("part"))
    part, partner = F.col("part"), F.col("partner")
    weak_df = parts_df.filter(~part.strong).select("row", "part.scope", "part")
    if max_gap is None:
        role_groups = parts_df.groupBy("row", "part.scope", "part.role", "part.strong")
        outermost_df = role_groups.agg(
            F.array(F.min("part"), F.max("part")).alias("parts")
        )
        pairs_df = weak_df.join(
            outermost_df.select("row", "scope", F.explode("parts").alias("partner")),
            ["row", "scope"],
        )
    else:
        binned_weak_df = weak_df.select(
            "*", _explode_range_bins(max_gap, part.start - max_gap, part.end + max_gap)
        )
        partners_df = parts_df.select(
            "row",
            "part.scope",
            _explode_range_bins(max_gap, part.start, part.end),
            part.alias("partner"),
        )
        gap = F.greatest(partner.start - part.end, part.start - partner.end)
        pairs_df = binned_weak_df.join(partners_df, ["row", "scope", "stretch"]).filter(
            gap <= max_gap
        )
    is_complementary = (part.role != partner.role) & (
        (part.role == SECRET) | (partner.role == SECRET) | partner.strong
    )
    links_df = pairs_df.filter(
        is_complementary & ((part.start != partner.start) | (part.end != partner.end))
    )
    confirmed_df = links_df.groupBy("row").agg(F.collect_set("part").alias("confirmed"))
    spans = F.concat(
        F.filter("candidates", lambda span: span.strong),
        F.coalesce("confirmed", F.array()),
    )
    return scanned_df.join(confirmed_df, "row", "left").withColumn(
        "spans", F.sort_array(spans)
    )


def _explode_range_bins(max_gap: int, start: Column, end: Column) -> Column:
    return F.explode(
        F.sequence(F.floor(start / (max_gap + 1)), F.floor(end / (max_gap + 1)))
    ).alias("stretch")


def _masked_parts(text: str, spans: list[dict], mask: str) -> Iterator[str]:
    cursor = 0
    for start, end in sorted((span["value_start"], span["end"]) for span in spans):
        if start >= cursor:
            yield text[cursor:start] + mask
        cursor = max(cursor, end)
    yield text[cursor:]
