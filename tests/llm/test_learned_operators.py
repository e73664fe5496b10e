"""Operators that learn from labelled rows: accuracy on held-out rows of the given tables."""

from __future__ import annotations

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from starflow.llm import fertility, queries, toxicity
from tests.conftest import data_root


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = queries.table(spark, folder, "documents").select("doc_id", "lang", "text")
    rows = queries.document_languages(spark, folder).join(labels, "doc_id").where("held_out and lang is not null").collect()
    judged = [r for r in rows if r.lang_pred != "und"]
    assert len(judged) > 200 and sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = queries.table(spark, folder, "labels").where("toxic is not null")
    rows = queries.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.toxic == 1 and r.predicted == 1 for r in rows)
    assert hits >= 0.75 * sum(r.toxic for r in rows) and hits >= 0.75 * sum(r.predicted for r in rows)


def test_quality_rules_keep_good_documents_and_reject_marked_ones(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rated = queries.document_quality(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id").where("not base_failed")
    kept = {r.quality: r.kept for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.5


def test_toxicity_withstands_wrong_labels_and_spelled_out_insults():
    rng = random.Random(17)
    plain = [f"{a}{b}{c}" for a in ("ha", "lo", "mi", "tu") for b in ("ren", "dis", "pol", "gam") for c in ("a", "or", "ing")]
    insults = ["blorvex", "quazzit"]  # made up for the test
    texts = [[*rng.choices(plain, k=30), *([rng.choice(insults)] if i % 4 == 0 else [])] for i in range(600)]
    toxic = [int(i % 4 == 0 and i % 40 > 0) for i in range(600)]  # a tenth of the insulting texts is labelled clean
    model = toxicity.train(pd.DataFrame({"label": toxic, "text": [" ".join(rng.sample(words, len(words))) for words in texts]}))
    judged = ["haren blorvex", "Haren b l o r v e x lodisor", "mipola qua-zzit", " ".join(plain), "a b c", ""]
    assert (toxicity.probability(toxicity.margins(judged, model.weights), model) >= 0.5).tolist() == [True] * 3 + [False] * 3


def test_copies_of_a_text_do_not_narrow_the_quality_bands(spark):
    docs = queries.table(spark, os.path.join(data_root(), "sf0.01"), "documents").where("lang = 'es' and text is not null").select("doc_id", "lang", "text")
    copied = docs.orderBy("doc_id").limit(1)
    copies = copied.crossJoin(spark.range(400)).drop("id")
    kept = lambda df: {r.doc_id for r in fertility.with_quality(df, queries.tokenizer("piece_bpe_32k.model")).where("kept").collect()}
    once = kept(docs)
    assert len(once) > 50 and kept(docs.union(copies)) == once
