"""Check that the documentation is in sync with the code."""

import re
from pathlib import Path

from smeltery import commands
from smeltery.catalog import discover_queries, get_docstring_summary
from tests.support import assert_rows, frame

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_all_queries_and_commands_are_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    summaries = dict(
        re.findall(r"^\| \[`(\w+)`\]\S+ \| (.+) \|$", query_docs, re.MULTILINE)
    )
    assert summaries == {
        name: get_docstring_summary(query) for name, query in discover_queries().items()
    }
    assert all(
        f"`{command.__name__.replace('_', '-')}`" in README
        for command in commands.ALL_COMMANDS
    )


def test_readme_example_runs(spark, tmp_path):
    data = [
        (1, "Faro", 80, "2026-01-01"),
        (1, "Faro", 90, "2026-02-01"),
        (None, "Porto", 10, None),
    ]
    schema = "store_id bigint, city string, area int, edited_at timestamp"
    frame(spark, schema, data).createOrReplaceTempView("raw_stores")
    namespace = {"spark": spark, "lake": tmp_path}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert_rows(namespace["stores"].current().select("store_id", "area"), [(1, 90)])
