"""Each text operator against a plain version of its rule, on texts that the tests make up."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starflow.llm import decontamination, fertility, html_text, language, line_dedup, ngram_join, packing, shards, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string"


def words(rng: random.Random, n: int, of: int = 400) -> list[str]:
    return [f"w{rng.randrange(of)}" for _ in range(n)]


def near_copies(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Made-up texts in families of copies with a few changed words."""
    texts: list[str | None] = [None, "", " \n", "One", "one", "one two", "A b c", "a  B\tc"]
    for size in (4, 12, 40, 150, 600):
        for _ in range(5):
            base = words(rng, size)
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randrange(1 + size // 40 * 2 + 1)):
                    copy[rng.randrange(size)] = f"x{rng.randrange(9999)}"
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def linked_by_pairs(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("task_shingles", [ngram_join.TASK_SHINGLES, 300])
@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_linked_documents_match_all_pairs(spark, monkeypatch, task_shingles, size, percent):
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", task_shingles)
    monkeypatch.setattr(ngram_join, "RANGE_SHINGLES", task_shingles // 10)
    rows = near_copies(random.Random(3))
    got = ngram_join.linked_documents(spark.createDataFrame(rows, DOC), words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked_by_pairs(rows, size, percent)
    assert len(got) == len(rows)


def test_pipeline_drops_copies_that_share_four_fifths_of_their_runs(spark):
    text = words(random.Random(12), 104, 10_000)
    edited = [*text[:50], "other", *text[51:], *words(random.Random(13), 10, 10_000)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(edited)), (3, " ".join(words(random.Random(14), 104)))], DOC)
    assert all(r.component_id == r.doc_id for r in ngram_join.linked_documents(docs, words=3, percent=90).collect())
    assert {r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_copies_do_not_crowd_a_language_sample(spark):
    texts = [" ".join(words(random.Random(i), 20)) for i in range(100)]
    once, often = ([("en", text) for i, text in enumerate(texts) for _ in range(n(i))] for n in (lambda i: 1, lambda i: 1 + i % 40))
    samples = [language.language_samples(spark.createDataFrame(rows, "lang string, text string")) for rows in (once, often)]
    assert samples[0] == samples[1] and len(set(samples[1]["en"].split("\n"))) == 60


def test_token_counts_are_the_librarys_and_are_encoded_once(spark, scratch_dir):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(4)
    texts = [None, "", " ", "a  b", " a b ", "x\ny\t z", "<s> é 語 \x00▁b", "Ab " * 5000]
    texts += ["".join(rng.choice(" ab\né▁語.\U0001f600") for _ in range(rng.randrange(30))) for _ in range(300)]
    df = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], DOC)
    cache = f"{scratch_dir}/cache"
    for _ in range(2):
        got = sorted(token_counts.token_counts(df, model, cache).collect())
        assert got == sorted((i // 2, len((t or "").encode()), len(plain.encode(t or ""))) for i, t in enumerate(texts))
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_lines_of_earlier_documents_are_deleted_in_blocks(spark):
    passage = [" ".join(words(random.Random(i), 20)) for i in range(4)]
    own = lambda i: " ".join(words(random.Random(100 + i), 12))
    rows = [
        (1, "\n".join([own(1), *passage[:2], own(2)])),
        (2, "\n".join([*passage[:2], "", own(3), passage[2], passage[3]])),
        (3, "\n".join([passage[2], passage[3], own(4), "All rights reserved.", passage[0], passage[1]])),
        (4, "\n".join([own(5), passage[0], own(6), "All rights reserved."])),
        (5, "\n".join([own(1), *passage[:2], own(2)])),
        (6, None),
        (6, ""),
    ]
    got = {(r.doc_id, r.text): r.n_deleted_lines for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, DOC)).collect()}
    assert got == {
        rows[0]: 0,
        (2, "\n".join([own(3), passage[2], passage[3]])): 3,
        (3, "\n".join([own(4), "All rights reserved."])): 4,
        rows[3]: 0,
        (5, ""): 4,
        (6, None): 0,
        (6, ""): 0,
    }


def test_reversed_lines_are_aligned_in_little_time():
    start = time.process_time()
    assert line_dedup.aligned_lines(range(50_000), range(50_000)[::-1]) == list(range(50_000))
    assert time.process_time() - start < 5


def test_alignment_finds_every_shared_line_in_any_order():
    rng = random.Random(5)
    for _ in range(500):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        found = line_dedup.aligned_lines(a, b)
        assert Counter(a[i] for i in found) == Counter(a) & Counter(b)


def test_pages_give_their_article():
    article = "<h1>Title &amp; more</h1><p><b>First  long\nparagraph of the text, with many words in it.<br><p>No.<ul><li>one<li>two</ul>"
    page = (
        "<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body class='has-sidebar'><nav><a href=/>Home</a></nav>"
        "<div class='ad'>Buy this very good thing now, it is cheap and it is new and all have it.</div><!-- <p>x</p> -->"
        f"<article>{article}</article><section id=comments><p>I like this text a lot, thanks for the many words.</section>"
        "<div><a href=1>More</a> <a href=2>Other</a></div><footer>&copy; all</footer></body></html>"
    )
    want = "Title & more\nFirst long paragraph of the text, with many words in it.\nNo.\none\ntwo"
    assert html_text.article_text(page) == want
    assert html_text.article_text("") == html_text.article_text("<p> <br></p>") == html_text.article_text("<nav>x") == ""
    assert html_text.article_text("just < text") == "just < text"
    assert html_text.article_text("<b>" * 20_000 + "deep") == "deep"


def test_pieces_hold_every_token_once_and_sequences_keep_limits(spark):
    import numpy as np
    import tokenizers

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, rng = tokenizers.Tokenizer.from_file(file), random.Random(6)
    texts = [None, "", "It's <|endoftext|> A\x1cb \x01 É.", *(" ".join(words(rng, rng.randrange(1, 300))) + "." for _ in range(300))]
    df = spark.createDataFrame(list(enumerate(texts)), DOC)
    pieces = packing.token_pieces(df, file, size=100, end_id=2).withColumn("one", F.lit(1))
    rows = packing.packed(pieces, {"length": 100, "one": 3}, "length").collect()
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert sorted((r.doc_id, r.start) for r in rows) == sorted((i, k) for i, x in ids.items() for k in range(0, len(x), 100))
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        sequences.setdefault(r.sequence_id, []).append(r)
    for held in sequences.values():
        assert len(held) <= 3 and sum(r.length for r in held) <= 100
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]


def test_quality_counts_match_their_definitions():
    rng = random.Random(7)
    texts = ["", " \n\n", "é#*　|\x85 <a>", "a a a a a a", "x\ny \nx\ny \n \n ", *(" ".join(words(rng, 60, 3)) for _ in range(50))]
    texts += ["\n".join(" ".join(words(rng, 4, 4)) for _ in range(40)) for _ in range(20)]
    got = fertility.measures(texts, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text, row in zip(texts, got.itertuples()):
        w = WORD.findall(text)
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {k for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_shards_are_contiguous_balanced_and_without_gaps(spark):
    rng = random.Random(8)
    texts = [None, "", *("é" * rng.randrange(50) for _ in range(2000))]
    rows = shards.sharded(spark.createDataFrame(list(enumerate(texts)), DOC).repartition(7), shards=16).collect()
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) == set(range(16))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def edit_distance(pattern: bytes, text: bytes) -> int:
    """The plain table: least distance of ``pattern`` to any stretch of ``text``."""
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for symbol in text:
        above, row = row, [0]
        for i, own in enumerate(pattern):
            row.append(min(above[i + 1] + 1, row[-1] + 1, above[i] + (own != symbol)))
        best = min(best, row[-1])
    return best


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(9)
    for _ in range(300):
        pattern, text = (bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, n))) for n in (12, 20))
        assert decontamination.edit_distance_within(pattern, text) == edit_distance(pattern, text)


def test_edited_benchmark_passages_are_found_and_others_are_not(spark):
    rng = random.Random(10)
    items = [(i, " ".join(words(rng, 25))) for i in range(100)] + [(100, None), (101, "short"), (102, "")]
    docs, planted = [(1000, None), (1001, ""), (1002, "w1 " * 30)], set()
    for i, text in items[:100]:
        edited = text.upper().split() if i % 3 == 0 else text.split()
        for _ in range(i % 3):
            edited[rng.randrange(25)] = "other"
        docs.append((i, " ".join([*words(rng, 80), *edited, *words(rng, 80)])))
        docs.append((i + 200, " ".join(words(rng, 185))))
        planted.add((i, i))
    got = decontamination.contaminated(spark.createDataFrame(docs, DOC), spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    assert {(i, i) for i in range(0, 100, 3)} <= found


def test_short_items_are_found_where_a_text_begins():
    rng = random.Random(11)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate(range(10, 26))]
    index = decontamination.Items(items, 4)
    for shift in range(64):
        texts = ["x" * shift, *(f"{text} {' '.join(words(rng, 30))}" for _, text in items)]
        found = {(text, item): distance for text, item, distance in decontamination.found_items(texts, index, 0.15)}
        assert found == {(i + 1, i): 0 for i in range(len(items))}


def phrases(text: str, sample: str) -> int:
    """Longest matches with ``sample``, one after the other."""
    letters = lambda x: re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in x.lower())).encode()
    data, known, n = letters(text), letters(sample), 0
    for lane in (data[k : k + language.LANE] for k in range(0, len(data), language.LANE)):
        while lane:
            size = 1
            while size < len(lane) and lane[: size + 1] in known:
                size += 1
            lane, n = lane[size:], n + 1
    return n


def test_phrase_counts_match_a_plain_parse():
    rng = random.Random(15)
    texts = ["", " ", ".\0a", *("".join(rng.choice("abc é語dx .\n") for _ in range(rng.randrange(700))) for _ in range(60))]
    samples = tuple((name, "".join(rng.choice(letters) for _ in range(300))) for name, letters in [("a", "abc é ."), ("b", "語dx "), ("c", " ")])
    counts, has_letters = language.phrase_counts(texts, samples)
    assert counts.tolist() == [[phrases(text, sample) for _, sample in samples] for text in texts]
    assert has_letters.tolist() == [any(map(str.isalpha, text)) for text in texts]


def test_languages_with_thousands_of_letters_are_told_apart():
    rng = random.Random(16)
    scripts = [[chr(0x4E00 + i) for i in range(k, 3000, 2)] for k in (0, 1)]
    text = lambda script, n: " ".join("".join(rng.choices(script, k=2)) for _ in range(n))
    samples = tuple((str(k), text(script, 5000)) for k, script in enumerate(scripts))
    counts, _ = language.phrase_counts([text(script, 30) for script in scripts for _ in range(50)], samples)
    assert counts.argmin(1).tolist() == [0] * 50 + [1] * 50


def test_every_language_has_a_sample(spark):
    rows = [(f"l{i}", " ".join(words(random.Random(i), 50))) for i in range(300)]
    samples = language.language_samples(spark.createDataFrame(rows, "lang string, text string"), total=30_000)
    assert len(samples) == 300 and all(0 < len(sample) <= 100 for sample in samples.values())


def random_page(rng: random.Random, depth: int = 0) -> str:
    """A made-up well-formed element: blocks of paragraphs with links."""
    if depth < 3 and rng.random() < 0.7:
        named = rng.choice(["", "", "", " class='advert'"])
        return f"<div{named}>{''.join(random_page(rng, depth + 1) for _ in range(rng.randrange(1, 5)))}</div>"
    parts = (" ".join(words(rng, rng.choice([1, 3, 30]))) for _ in range(rng.randrange(1, 4)))
    return f"<p>{' '.join(f'<a>{x}</a>' if rng.random() < 0.4 else x for x in parts)}</p>"


def article_by_recursion(page: str) -> str:
    """The densest part of a well-formed page, each density counted anew from the element's whole subtree."""
    root = ElementTree.fromstring(page)
    above = {child: node for node in root.iter() for child in node}
    size = lambda x: sum(len((t or "").strip()) for t in [x.text, *(t for c in x.iter() if c is not x for t in (c.text, c.tail))])
    total_links = sum(size(a) for a in root.iter("a"))

    def density(x) -> float:
        links = list(x.iter("a"))
        chars, tags, in_links = size(x), len(list(x.iter())), sum(size(a) for a in links)
        base = math.log(chars * max(in_links, 1) / max(chars - in_links, 1) + total_links / size(root) * chars + math.e)
        return chars / tags * math.log(chars / max(in_links, 1) * tags / max(len(links), 1) + 1) / base

    def way(x) -> list:
        return [x, *way(above[x])] if x in above else [x]

    share = lambda x: html_text.NAMED_SHARE if x.get("class") else 1.0
    blocks = lambda x: [c for c in x if c.tag != "a"]
    best = max((x for x in root.iter() if blocks(x)), key=lambda x: math.prod(map(share, way(x))) * sum(density(c) * share(c) for c in blocks(x)))
    path = way(best)
    least = min(map(density, path))

    def kept(x, inside: bool) -> list[str]:
        if x not in path and density(x) * share(x) < least:
            if not inside or x.get("class") or x.tag != "a" and 2 * sum(size(a) for a in x.iter("a")) > size(x):
                return []
        if x.tag == "p":
            return [" ".join("".join(x.itertext()).split())]
        return [line for child in x for line in kept(child, inside or x is best or x not in path)]

    return "\n".join(kept(root, root is best))


def test_articles_match_densities_counted_by_recursion():
    rng = random.Random(18)
    pages = [f"<html>{''.join(random_page(rng) for _ in range(4))}</html>" for _ in range(300)]
    got = [html_text.article_text(page) for page in pages]
    assert got == [article_by_recursion(page) for page in pages]
    assert sum(len(text) < 0.9 * len("".join(ElementTree.fromstring(page).itertext())) for text, page in zip(got, pages)) > 100


def test_names_alone_remove_no_article():
    text = "<p>Words of a paragraph that is long enough to be running text.<p>And another one, with commas, and a full stop."
    want = "T\nWords of a paragraph that is long enough to be running text.\nAnd another one, with commas, and a full stop."
    ends = "<nav><a href=1>One</a> <a href=2>Two</a></nav>"
    assert html_text.article_text(f"<form>{ends}<h1>T</h1>{text}<input></form>") == want
    assert html_text.article_text(f"<body>{ends}<div class=nav-open><h1>T</h1>{text}</div>") == want
    assert html_text.article_text(f"<body>{ends}<article><div class=entry-header><h1>T</h1></div>{text}</article>") == want
