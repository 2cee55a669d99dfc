"""Test the predefined queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from smeltery.llm import queries, sql
from smeltery.llm.corpus import load
from smeltery.operators.sizing import materialize
from tests.llm.made_up import documents, with_edge_case_rows
from tests.llm.test_credentials import ACCESS_KEY_ID, HEX_TOKEN, find_reference_spans
from tests.support import assert_rows, assert_same_table, by_key, records, rows, run_sql


def test_near_duplicate_groups(spark, sample_dir):
    groups = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_table(groups, run_sql(sample_dir, sql.NEAR_DUPLICATE_GROUPS))


def test_class_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    scores = records(queries.class_model_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1)
        for row in scores
    )
    assert {row["train_tokens"] for row in scores} == {
        sum(row["n_tokens"] for row in scores if not row["held_out"])
    }
    assert (
        sum(row["score"] - row["base_score"] for row in scores if row["held_out"]) > 0
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    true_labels = dict(zip(labels["doc_id"], labels[label]))
    held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels]
    # Flip the held-out labels so that a classifier trained on them would fail.
    labels.loc[held_out, label] = 1 - labels.loc[held_out, label]
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    predicted = by_key(
        query(spark, str(tmp_path)).filter("held_out"), "doc_id", "predicted"
    )
    label_pairs = [
        (true_labels[doc_id], predicted[doc_id])
        for doc_id in true_labels
        if doc_id in predicted
    ]
    assert len(label_pairs) == sum(held_out) and sum(
        y_true == y_pred for y_true, y_pred in label_pairs
    ) >= 0.93 * len(label_pairs)
    assert all(
        label_pairs.count((y_true, y_true)) >= label_pairs.count((y_true, 1 - y_true))
        for y_true in (0, 1)
    )


def test_benchmark_leaks_reports_all_verbatim_matches(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    assert_same_table(
        queries.benchmark_leaks(spark, sample_dir)
        .select("doc_id", "item_id")
        .toArrow(),
        expected,
    )


def test_secret_spans(spark, sample_dir):
    texts = by_key(load(spark, sample_dir, "documents"), "doc_id", "text")
    for row in records(queries.secret_spans(spark, sample_dir)):
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(
                texts.pop(row["doc_id"]), group=0
            )
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == "".join(spans).count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert set(spans) <= set(row["spans"].split(","))
    assert not texts


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    expected = {
        "\U0001f600 Password = 'made-up-1'": "assign:2:23",
        f"token={HEX_TOKEN}": "assign:0:38,hex:6:38",
        f"{ACCESS_KEY_ID}TOKEN:abcdef": "access:0:25,assign:20:32",
        "user=ana secret=abcdef": "account:5:8,assign:9:22",
        "token=short": "",
        None: "",
    }
    pq.write_table(
        pa.table({"doc_id": range(len(expected)), "text": list(expected)}),
        tmp_path / "documents.parquet",
    )
    actual = sorted(
        records(queries.secret_spans(spark, str(tmp_path))),
        key=lambda row: row["doc_id"],
    )
    assert [row["spans"] for row in actual] == list(expected.values())
    base_spans = [spans.removeprefix("account:5:8,") for spans in expected.values()]
    assert [row["base_sha256"] for row in actual] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir):
    high_quality_sql = "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 3000"
    contaminated_predicate = "EXISTS (FROM benchmark b WHERE contains(g.text, b.text))"
    clean_predicate = (
        f"NOT regexp_matches(g.text, '[:=0-9]') AND NOT {contaminated_predicate}"
    )
    texts = run_sql(
        sample_dir,
        f"SELECT * FROM ({high_quality_sql}) g WHERE {clean_predicate} ORDER BY md5(text)",
    )[0].to_pylist()
    benchmark_text = load(spark, sample_dir, "benchmark").first()["text"]
    # The low-quality text and the password are synthetic.
    injected_texts = {
        100: texts[0],
        101: " | ".join(texts[1].split()),
        102: texts[0] + " The end.",
        103: f"{texts[2]} {benchmark_text.upper()}",
        104: texts[3] + " password=made-up-1",
    }
    docs = documents(
        spark, [*injected_texts.items(), *with_edge_case_rows(texts[4:6])]
    ).withColumn("n_chars", F.length("text"))
    input_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        remaining_texts = by_key(docs.filter("doc_id >= 100"), "doc_id", "text")
        dropped_ids.append(set(injected_texts) - set(remaining_texts))
        assert docs.dtypes == input_dtypes
    assert dropped_ids == [{101}, {101, 102}, {101, 102, 103}, {101, 102, 103}]
    assert remaining_texts == {100: texts[0], 104: texts[3] + " password=[SECRET]"}
    assert rows(docs.filter("doc_id IN (0, 2, 3)"), "doc_id") == {
        (0,): 1,
        (2,): 1,
        (3,): 1,
    }
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert rows(packed.filter("piece = 0"), "doc_id") == rows(docs, "doc_id")


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
