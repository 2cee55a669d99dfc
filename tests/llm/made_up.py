"""Synthetic test documents: random text and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

SYLLABLES = "ka lo mi ne su ta ri vo pe du ché ßa".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï Ⱥ İ \U0001f600\xa0\x00 \ufeffx",
    "x" * 50_000,
    "A a  A\na A a",
]
CLASHING_COLUMNS = "key row size group score start end kind rank original piece length pattern point _salt a.b".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions applied."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[index], generate_text(rng, 1)]]
        )
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to the given and edge-case texts, then append a duplicate row, a duplicate id and a null id."""
    indexed_rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *indexed_rows,
        indexed_rows[0],
        (1, "another text under a taken id"),
        (None, "a text without an id"),
    ]


def documents(spark: SparkSession, data: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with those the operators use."""
    docs = frame(spark, "doc_id bigint, text string", data)
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component, given ``edges`` as pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
