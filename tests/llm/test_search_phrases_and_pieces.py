"""Ranked search, phrase mining and piece encoding against plain versions, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import struct
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from starflow.llm import collocations, piece_encoding, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOC = "doc_id long, text string, lang string, item_id string, score string, rank string, w1 string, n string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "a", "b", "c", "d", "e") for row in rows], DOC).repartition(5)


def made_up_texts(seed: int, n: int, vocabulary: int = 60) -> list[str]:
    rng = random.Random(seed)
    names = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(vocabulary)]
    texts = []
    for _ in range(n):
        words = [names[min(int(rng.expovariate(0.1)), vocabulary - 1)] for _ in range(rng.randrange(50))]
        for at in range(0, len(words) - 3, 9):
            words[at : at + 3] = rng.choice([["red", "Blue", "green"], ["red", "blue"], ["one", "two", "three"], ["x", "x", "x"]])
        texts.append("".join(word + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t"]) for word in words))
    return texts


# -- ranked search -------------------------------------------------------------------------


def searched(docs, items, top):
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text, _ in docs if i is not None]
    held = [(i, terms, terms.total()) for i, terms in held if terms]
    total, frequency = sum(n for *_, n in held), Counter(term for _, terms, _ in held for term in terms)
    out = []
    for item, query in {item for item in items if item[1] is not None}:
        found = []
        for i, terms, n in held:
            m = 25 + 75 * n * len(held) // total
            found.append((-sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                for t in TERM.findall(query.translate(LOWER)) if t in terms
            ), i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in found if x[0] < 0)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("pass_chars, block_bytes", [(10**6, 10**6), (700, 1)])
def test_search_matches_every_document_scored_alone(spark, monkeypatch, pass_chars, block_bytes):
    monkeypatch.setattr(ranked_search, "PASS_CHARS", pass_chars)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    docs = [(i, text, "en") for i, text in enumerate(made_up_texts(1, 150))]
    docs += [(900, None, "en"), (901, "", None), (902, " ?!", "en"), (None, "red blue", "en"), (903, docs[3][1], "en"), (904, "red " * 30_000, "en")]
    items = list(enumerate(made_up_texts(2, 30))) + [(50, None), (51, "?"), (52, "nowhere"), (53, "red red BLUE"), (53, "red red BLUE"), (None, "red")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.ranked_search(documents(spark, docs), frame, top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == searched(docs, items, 7)


def test_search_without_documents_or_items_finds_nothing(spark):
    docs, items = documents(spark, [(1, "red", "en")]), spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


def test_shared_sums_save_additions_and_keep_every_term():
    rng = random.Random(5)
    common = [list(range(10 * k, 10 * k + 6)) for k in range(5)]
    queries = [[*rng.choice(common), *rng.choice(common), *(rng.randrange(100, 900) for _ in range(4))] for _ in range(80)]
    graph = ranked_search.shared_sums(queries)
    parts = [Counter([int(term)]) for term in graph.terms]
    for a, b in graph.sums:
        parts.append(parts[a] + parts[b])
    assert [sum((parts[node] for node in nodes), Counter()) for nodes in graph.queries] == [Counter(query) for query in queries]
    assert len(graph.sums) + sum(map(len, graph.queries)) < 0.6 * sum(map(len, queries))


# -- phrases -------------------------------------------------------------------------------


def phrases(docs, top, least, covered):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        held = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        gone = {part for phrase, a in held.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * a >= covered * count[part]}
        scored = []
        for phrase, a in held.items():
            score, k = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            if phrase not in gone:
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top, pass_pairs", [(2000, 10**6), (3, 10**6), (25, 5), (1, 10**6)])
def test_phrases_match_counts_of_all_phrases(spark, monkeypatch, top, pass_pairs):
    monkeypatch.setattr(collocations, "PASS_PAIRS", pass_pairs)
    docs = [(i, text, ("en", "de", None)[i % 7 % 3]) for i, text in enumerate(made_up_texts(3, 400))]
    docs += [(1, None, "fr"), (2, "", "en"), (None, "one two three " * 40, "it"), (3, "a b. " * 12, "it"), (3, "a b. " * 12, "it")]
    got = collocations.collocations(documents(spark, docs), top=top)
    assert sorted(map(tuple, got.collect())) == phrases(docs, top, 10, 50)


def test_no_phrases_without_repetition_or_rows(spark):
    docs = documents(spark, [(1, "one two three", "en")])
    assert collocations.collocations(docs).count() == collocations.collocations(docs.limit(0)).count() == 0


# -- pieces --------------------------------------------------------------------------------


def odd_texts() -> list[str]:
    rng = random.Random(4)
    parts = ["in", "er", "the", "an", "on", "s", "t", " ", "  ", "tion", "ing", "\n", "▁", "é", "漢字", "\x00", "😀", "1", "<s>", "ab"]
    texts = ["", " ", "    x", "<unk></s><0x41>", " " * 3000, "ab" * 2000, "a" * 999, "﷽ ﬁ", "\t\tif  x:\r\n"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(1500)]
    return texts + ["".join(chr(rng.randrange(1, 0x3000)) for _ in range(3000))]


def test_pieces_equal_the_library(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [None, *odd_texts()]
    docs = documents(spark, [(i, text, "en") for i, text in enumerate(texts)]).withColumn("ids", piece_encoding.encoded(F.col("text"), model_file))
    rows = docs.select("doc_id", "ids", piece_encoding.decoded(F.col("ids"), model_file).alias("decoded")).collect()
    both = docs.select("doc_id", piece_encoding.encoded_and_decoded(F.col("text"), model_file).alias("both")).select("doc_id", "both.*")
    assert sorted(both.collect()) == sorted(rows) and len(rows) == len(texts)
    for i, coded, decoded in rows:
        ids = library.encode(texts[i] or "", add_bos=True, add_eos=True)
        assert bytes(coded) == struct.pack(f"<{len(ids)}I", *ids), texts[i]
        assert decoded == library.decode(ids)


def test_any_ids_decode_as_in_the_library():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=model_file), piece_encoding.piece_model(model_file)
    rng = random.Random(6)
    for most in (300, 32_000):
        for _ in range(1500):
            ids = [rng.randrange(most) for _ in range(rng.randrange(1, 12))]
            assert model.decode(struct.pack(f"<{len(ids)}I", *ids)) == library.decode(ids)
