"""Test secret detection against a regex reference implementation. All keys, passwords and hosts are fake."""

import hashlib
import itertools
import random
import re

import pytest

from salesmart.llm import credentials, queries
from salesmart.llm.credentials import find_secrets, mask_secrets
from tests.helpers import rows_of
from tests.llm.corpus import document, sort_rows, generate_edge_case_documents, table

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "madeUp/Secret0" * 3
BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
FRAGMENTS = (
    "ToKen",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n\n",
    "😀",
    "AKIA",
    "0123456",
    "abcdef01",
    "user=amy",
)


def generate_random_texts(count, fragments=FRAGMENTS):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=60)) for _ in range(count)]


def test_strong_matches_agree_with_reference_regex_scan(spark, tmp_path):
    rows = [
        *generate_edge_case_documents(),
        *itertools.starmap(document, enumerate(generate_random_texts(400), 1000)),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for id, text, *_ in rows:
        matches = [
            [
                (m.start(), rule_index, kind, m.end())
                for m in re.finditer(pattern, text or "")
                if len(m[group]) >= min_length
            ]
            for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        ]
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for start, _, kind, end in sorted(itertools.chain(*matches))
        )
        expected.append(
            (id, *map(len, matches), hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert rows_of(
        queries.linked_credentials(spark, str(tmp_path)).drop("spans")
    ) == sort_rows(expected)


def test_masks_weak_matches_only_with_a_complementary_match_in_scope(spark):
    config_lines = "retries: 3\n" * 500
    redactions = {
        f"😀 {FAKE_ACCESS_KEY_ID} and {FAKE_SECRET}": "😀 [REDACTED] and [REDACTED]",
        "user: amy\npwd: hunter2": "user: [REDACTED]\npwd: [REDACTED]",
        "host=db.example.test password=tiger": "host=[REDACTED] password=[REDACTED]",
        "see pg://amy:hunter2@db.example.test": "see [REDACTED]",
        f'token = "{"0f" * 20}" alone': 'token = "[REDACTED]" alone',
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET}": f"[REDACTED]{' ' * 200}[REDACTED]",
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET}": f"[REDACTED]{' ' * 201}[REDACTED]",
        f"user: amy\n{config_lines}pwd: hunter2": f"user: [REDACTED]\n{config_lines}pwd: [REDACTED]",
        f"https://a.test/{FAKE_SECRET}": "[REDACTED]",
    }
    unchanged = [
        FAKE_SECRET,
        "user: amy\n\npwd: hunter2",
        "user=amy at https://a.test",
        f"login={'madeUp00' * 4}",
    ]
    expected = redactions | {text: text for text in unchanged}
    docs = table(spark, itertools.starmap(document, enumerate(expected)))
    assert rows_of(mask_secrets(docs), "doc_id", "text") == list(
        enumerate(expected.values())
    )


@pytest.mark.parametrize("reach", [0, 17, None])
def test_interval_join_matches_brute_force(spark, reach):
    texts = generate_random_texts(
        60,
        [
            f"{FAKE_SECRET},",
            "user=amy;",
            "pwd=tiger;",
            " 192.0.2.1:80 ",
            FAKE_ACCESS_KEY_ID,
            "\n\n",
            " " * 9,
        ],
    )
    texts.append(f"https://a.test/{'x.' * 40}?key={FAKE_SECRET}&{'y.' * 40}")
    expected = []
    for id, text in enumerate(texts):
        spans = sorted(
            credentials._find_candidate_spans(text, range(len(credentials.RULES)))
        )
        for span in spans:
            in_scope = (s for s in spans if s.scope == span.scope)
            nearby = (
                s
                for s in in_scope
                if reach is None or max(s.start - span.end, span.start - s.end) <= reach
            )
            if span.strong or any(
                s.role != span.role and (s.strong or "secret" in (s.role, span.role))
                for s in nearby
            ):
                expected.append((id, *span))
    actual = find_secrets(
        table(spark, itertools.starmap(document, enumerate(texts))), reach
    )
    assert rows_of(actual.selectExpr("doc_id", "inline(spans)")) == expected


@pytest.mark.parametrize("rows", [[], generate_edge_case_documents()])
def test_documents_without_secrets_are_unchanged(spark, rows):
    docs = table(spark, rows)
    assert rows_of(mask_secrets(docs)) == rows_of(docs)
    assert rows_of(find_secrets(docs)) == sort_rows((row[0], []) for row in rows)
