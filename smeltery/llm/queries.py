"""Predefined queries, each applying one operator with its default settings to the tables in a directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.class_lm import ClassModel
from smeltery.llm.corpus import fold_id, load, select_texts
from smeltery.llm.credentials import PATTERNS, with_secrets
from smeltery.llm.decontamination import find_benchmark_matches
from smeltery.llm.jaccard_join import find_similar_groups
from smeltery.llm.packing import pack
from smeltery.llm.quality import fit_quality
from smeltery.llm.scoring import text_score
from smeltery.llm.tokens import tokenize_to_pieces
from smeltery.llm.toxicity import fit_toxicity
from smeltery.llm.vector_dedup import find_near_duplicate_vectors

CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a class trigram model fit on the training folds."""
    docs = load(spark, data_dir, "documents")
    is_held_out = fold_id() == LANGUAGE_MODEL_TEST_FOLD
    scores = ClassModel.fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate benchmark items that occur in documents with at most 20% of their words edited."""
    return find_benchmark_matches(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (5-word shingles, Jaccard similarity of at least 0.8)."""
    return find_similar_groups(load(spark, data_dir, "documents")).drop("text_hash")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the strong-pattern matches.

    Strong patterns need no corroborating match. Their spans cover the full match, so an assignment
    starts at its name rather than its value.
    """
    strong_kinds = [pattern.kind for pattern in PATTERNS if not pattern.weak]
    kind_order = F.lit([pattern.kind for pattern in PATTERNS])

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        start = F.when(span["kind"].isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        rank = F.array_position(kind_order, span["kind"])
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_sortable_span))
        formatted = F.transform(
            sorted_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return with_secrets(select_texts(load(spark, data_dir, "documents"))).select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_secrets(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a recurrent network trained on the labels of the training folds."""
    docs = load(spark, data_dir, "documents")
    return _predict_labels(
        docs,
        text_score(fit_toxicity(docs, _load_training_labels(spark, data_dir))),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its nearest labelled neighbours in the training folds."""
    return _predict_labels(
        load(spark, data_dir, "documents"),
        predict_quality(spark, data_dir),
        QUALITY_THRESHOLD,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near duplicates and group (same label, cosine similarity of at least 0.93)."""
    return find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in training sequences of 4,096 tokens."""
    return packing_manifest(load(spark, data_dir, "documents"))


def predict_quality(spark: SparkSession, data_dir: str) -> Column:
    """Fit a quality classifier on the labelled documents in ``data_dir`` and return a column that scores ``text``."""
    return text_score(
        fit_quality(
            load(spark, data_dir, "documents"), _load_training_labels(spark, data_dir)
        )
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with a checksum in place of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_to_pieces(docs, tokenizer_path, end_id=END_OF_DOCUMENT)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").filter(fold_id() != CLASSIFIER_TEST_FOLD)


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id",
        (fold_id() == CLASSIFIER_TEST_FOLD).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
