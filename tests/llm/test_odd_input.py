"""Every text operator and pipeline stage on empty tables, NULLs, repeated rows, very long texts and clashing names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starflow.llm import decontamination, fertility, html_text, language, line_dedup, ngram_join, packing, shards, token_counts, toxicity

CLASHING = "item_id long, score string, shard string, _row long, key string, lines string, component string, sequence_id long, n long, size long, _id long, _at long, _deleted string, _entropy string, row string, m long, deleted string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"
LONG = "A rather long text, with words and lines.\n" * 20_000
EXTRA = (1, "a", "b", 2, "c", "d", "e", 3, 4, 5, 6, 7, "f", "g", "h", 8, "i")
ROWS = [
    (1, "The first text of the table.", "en", "s", 28, *EXTRA),
    (1, "The first text of the table.", "en", "s", 28, *EXTRA),
    (1, "Another text under the same id.", None, None, None, *[None] * 17),
    (2, None, "en", "s", 0, *EXTRA),
    (None, "A text without an id.", "en", "s", 21, *EXTRA),
    (None, None, None, None, None, *[None] * 17),
    (3, "", "en", "s", 0, *EXTRA),
    (4, " \n\t\n", "en", "s", 4, *EXTRA),
    (5, "?! 123", "de", "s", 6, *EXTRA),
    (6, LONG, "en", "s", len(LONG), *EXTRA),
    (7, LONG, "en", "s", len(LONG), *EXTRA),
]


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "language": lambda df, folder: language.with_language(df, language.language_samples(df)),
    "links": lambda df, folder: ngram_join.linked_documents(df),
    "tokens": lambda df, folder: token_counts.token_counts(df, model("piece_bpe_32k.model"), f"{folder}/cache"),
    "lines": lambda df, folder: line_dedup.without_repeated_lines(df),
    "html": lambda df, folder: df.withColumn("text", html_text.main_text(F.col("text"))),
    "packing": lambda df, folder: packing.packed(df, {"n_chars": 100, "n": 9}, "n_chars"),
    "quality": lambda df, folder: fertility.with_quality(df, model("piece_bpe_32k.model")),
    "shards": lambda df, folder: shards.sharded(df, 3),
    "toxicity": lambda df, folder: toxicity.with_toxicity(df, toxicity.train(toxicity.labelled_sample(df, df.withColumn("toxic", F.col("doc_id") % 2)))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_keep_every_odd_row(spark, scratch_dir, name):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = OPERATORS[name](df, scratch_dir)
    assert len(got.columns) == len(set(got.columns))
    assert sorted(str(r.doc_id) for r in got.collect()) == sorted(str(r[0]) for r in ROWS)
    assert OPERATORS[name](df.limit(0), scratch_dir).count() == 0


def test_defined_results_of_odd_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    languages = language.with_language(df, language.language_samples(df)).where("text is null or doc_id in (3, 4, 5)")
    assert {(r.lang_pred, r.score) for r in languages.collect()} == {("und", 0.0)}
    links = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.linked_documents(df).collect()}
    assert {(2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 1, 5), (None, 0, None)} <= links and {c for i, _, c in links if i in (6, 7)} == {6}


def test_leaks_in_odd_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    items = spark.createDataFrame([(1, "a text without  an ID."), (1, "a text without  an ID."), (2, None), (None, "The first text of the table.")], "item_id long, text string")
    got = {tuple(r) for r in decontamination.contaminated(df, items).collect()}
    assert got == {(1, None, 0)}
    assert decontamination.contaminated(df.limit(0), items).count() == decontamination.contaminated(df, items.limit(0)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, scratch_dir, name, stage):
    spark.createDataFrame([(1, "nothing that any text of the table holds")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    df = spark.createDataFrame(ROWS, SCHEMA)
    for docs in (df, df.limit(0)):
        got = stage(spark, docs, scratch_dir)
        assert name == "packing" or got.columns == df.columns
        rows = got.collect()
        assert bool(rows) == (docs is df)
