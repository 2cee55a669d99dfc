"""Test secret detection against Python reference regexes. All credentials here are fake test data."""

import random
import re

from pyspark.sql import functions as F

from smeltery.llm.credentials import (
    PATTERNS,
    _find_candidates,
    _matches_any,
    redact_secrets,
    with_secrets,
)
from tests.llm.made_up import documents, with_edge_case_rows
from tests.support import assert_rows, by_key, get_physical_plan, records, rows

ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
SECRET_ACCESS_KEY = "MadeUp/Key+" * 3 + "MadeUpX"
HEX_TOKEN = "0123456789abcdef" * 2
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_reference_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (regex, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_are_leftmost_matches_meeting_min_length(large):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_Key",
        "passwd",
        "ſecret",
        *"=:' ",
        "\n\n",
        "é\U0001f600",
        "abc",
        ACCESS_KEY_ID[:12],
        HEX_TOKEN[:12],
    ]
    data = with_edge_case_rows(
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    )
    data.append((999, f"\U0001f600 token={HEX_TOKEN}\n" * 20_000))
    scanned = with_secrets(documents(large, data))
    actual = records(scanned)
    assert len(actual) == len(data) and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(scanned)
    )
    for row in actual:
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] in REFERENCE_PATTERNS
        ]
        assert spans == find_reference_spans(row["text"])


def test_low_confidence_candidates_require_nearby_complementary_match(spark):
    expected = {
        "user=ana and pwd=x1": ["ana", "x1"],
        "user=ana on host=db.example.test": [],
        "pwd=x1 or pin=1234": [],
        f"checksum {SECRET_ACCESS_KEY}": [],
        f"{ACCESS_KEY_ID} {SECRET_ACCESS_KEY}": [ACCESS_KEY_ID, SECRET_ACCESS_KEY],
        "sql://ana:x1@db.example.test:5432/shop": ["ana", "x1", "db.example.test:5432"],
        "see https://www.example.test/page": [],
        "login: ana, password: long-enough": ["ana", "long-enough"],
        "user=ana\n \npwd=x1": [],
        "[one]\nuser=ana\n[two]\npwd=x1\nserver=db": ["x1", "db"],
        "user=ana" + " " * 196 + "pwd=x1": ["ana", "x1"],
        "user=ana" + " " * 197 + "pwd=x1": [],
        f"https://{HEX_TOKEN}.example.test": [HEX_TOKEN],
    }
    spans_by_text = by_key(
        with_secrets(documents(spark, enumerate(expected))), "text", "secrets"
    )
    assert {
        text: [text[span["start"] : span["end"]] for span in spans]
        for text, spans in spans_by_text.items()
    } == expected
    assert [
        span["partners"]
        for span in spans_by_text["sql://ana:x1@db.example.test:5432/shop"]
    ] == [[10], [6, 13], [10]]


def test_redaction_masks_each_span_once_and_preserves_other_data(spark):
    redactions = {
        f'\U0001f600 token = "{HEX_TOKEN}"\ufeff é {ACCESS_KEY_ID}\ufeff.': '\U0001f600 token = "[SECRET]"\ufeff é [SECRET]\ufeff.',
        f"secret:x{HEX_TOKEN}-{HEX_TOKEN}y z": "secret:[SECRET] z",
        HEX_TOKEN: "[SECRET]",
        "only user=ana": "only user=ana",
        f"{HEX_TOKEN} é " * 20_000: "[SECRET] é " * 20_000,
    }
    data = with_edge_case_rows(redactions) + [(None, HEX_TOKEN)]
    docs = documents(spark, data).withColumn("n_chars", F.length("text"))
    expected = documents(
        spark, [(doc_id, redactions.get(text, text)) for doc_id, text in data]
    )
    assert rows(redact_secrets(docs)) == rows(
        expected.withColumn("n_chars", F.length("text"))
    )


def test_redact_secrets_handles_empty_input(spark):
    assert_rows(redact_secrets(documents(spark, [])), [])


def test_candidate_search_skips_texts_that_cannot_contain_secrets(spark):
    data = with_edge_case_rows(
        ["user=ana at https://db.example.test", "user=ana and pwd=x1"]
    ) + [(None, HEX_TOKEN), (None, HEX_TOKEN)]
    candidates = _find_candidates(documents(spark, data))
    assert_rows(
        candidates.select("key.doc_id", "kind"),
        [(1, "account"), (1, "phrase"), (None, "hex")],
    )


def test_prefilters_have_no_false_negatives(spark):
    names = "password PASSWD mySecret token api_key apikey pass Passphrase pwd pin spin user username login".split()
    names += "client_id clientid host hostname server endpoint note".split()
    separators = ["=", ":", '":', "' = '", " " * 50 + ":", "\t=", "\n="]
    tokens = [
        (token * 2)[:length]
        for token in (HEX_TOKEN, SECRET_ACCESS_KEY)
        for length in (23, 24, 25, 39, 40, 41)
    ]
    candidates = [
        *(f"{name}{separator}x1" for name in names for separator in separators),
        *tokens,
        ACCESS_KEY_ID,
        "sql://ana:x1@db",
    ]
    affixes = ["", " ", "\n", "=", "x", "é\U0001f600", " " + "x" * 23 + " "]
    texts = [
        prefix + candidate + suffix
        for candidate in candidates
        for prefix in affixes
        for suffix in affixes
    ]
    docs = documents(
        spark, with_edge_case_rows([*texts, "word, " * 200_000 + SECRET_ACCESS_KEY])
    )
    # Add deliberately corrupted copies of the texts, prefixed with an invalid UTF-8 byte.
    docs = docs.union(
        docs.withColumn("text", F.concat(F.lit(b"\xf0").cast("string"), "text"))
    )
    reference_regexes = {pattern.kind: pattern.regex for pattern in PATTERNS}
    reference_regexes["key"] = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
    for pattern in PATTERNS:
        match_flags = docs.select(
            _matches_any(pattern).alias("guarded"),
            F.col("text").rlike(reference_regexes[pattern.kind]),
        )
        assert set(rows(match_flags)) == {
            (True, True),
            (False, False),
            (None, None),
        }, pattern.kind
