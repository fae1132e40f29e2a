"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from trailscope.llm import (
    decontamination, language_model, mixing, near_duplicates, page_text, quality, repeated_passages, toxicity, vector_search, warc)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, score double, word string"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, null, empty, very short and very long ones."""
    draw = random.Random(1)
    new = lambda n: [draw.choice("Ab bc cde é d. of the ka ra mi tu so").lower() + str(draw.randrange(40)) for _ in range(n)]
    base, shared = new(300), new(80)
    out = [None, "", "  \n", "One", "one two", "ONE", " ".join(base), " ".join(base)]
    for edits in (1, 2, 4, 9, 30):
        copy = list(base)
        for _ in range(edits):
            copy[draw.randrange(len(copy))] = "changed"
        out.append(" ".join(copy))
    out += [" ".join(new(40) + shared + new(30)) for _ in range(4)] + [" ".join(new(20000))] + [" ".join(new(60)) for _ in range(5)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, [None, "a", "b"][i % 3], 0.5, "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, texts, n, percent):
    sets = {i: {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if (w := words(t)) else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.near_duplicates(documents, n, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_members_that_are_unlike_their_hub_still_find_each_other(spark):
    """Made-up texts: many share a passage; two kinds of them also have copies with changes, around one hub."""
    draw = random.Random(9)
    new = lambda n: [f"{draw.choice('abcdefgh')}{draw.randrange(5000)}" for _ in range(n)]
    passage, rows = new(60), []
    for kind in range(12):
        body = new(60)
        for copy in range(1 + kind % 4):
            changed = list(body)
            for _ in range(copy):
                changed[draw.randrange(60)] = "changed"
            rows.append((len(rows), kind, " ".join(passage + changed)))
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, _, text in rows if (w := text.split())}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, kind int, text string"), 5, 80).collect()
    assert {row.doc_id: row.component_id for row in found} == group and len(set(group.values())) < len(group)


def test_near_duplicates_of_no_rows(documents):
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_repeated_passages_cover_shared_words(documents, texts):
    seen, expected = {}, collections.defaultdict(set)
    for i in sorted(texts):
        w = words(texts[i])
        for k in range(len(w) - 49):
            first = seen.setdefault(tuple(w[k:k + 50]), i)
            if first != i:
                expected[i].update(range(k, k + 50))
    got = collections.defaultdict(set)
    for row in repeated_passages.repeated_passages(documents).collect():
        got[row.doc_id].update(range(row.start, row.start + row.words))
    assert got == expected
    left = {row.doc_id: row.text for row in repeated_passages.cut_repeated(documents).collect()}
    for i, text in texts.items():
        rest = [w for k, w in enumerate(words(text)) if k not in expected[i]]
        assert words(left[i]) == rest if i in left else not rest
    assert left[0] is None and left[2] == texts[2]


def test_passages_are_found_behind_an_earlier_part_of_them(spark):
    """Made-up texts: the first document has 49 words of each passage of 55, the others all of it."""
    draw = random.Random(7)
    new = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passages = [new(55) for _ in range(30)]
    rows = [(i, " ".join(w for p in passages for w in new(9) + (p if i else p[:49])), "a", 0.5, "x") for i in range(4)]
    left = {row.doc_id: len(words(row.text)) for row in repeated_passages.cut_repeated(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == {0: 30 * 58, 1: 30 * 64, 2: 30 * 9, 3: 30 * 9}


def test_contamination_equals_search_by_words(spark, documents, texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = {"q1": " ".join(texts[6].split()[50:75]), "q2": "one, TWO", "q3": None, "q4": "...", "q5": " ".join(texts[20].split()[:10])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = collections.defaultdict(set)
    for item, text in items.items():
        w = words(text, pattern)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k:k + 10])].add(item)
    expected = {}
    for i, text in texts.items():
        w, hit, found = words(text, pattern), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= ids
        expected[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    got = {row[0]: tuple(row)[1:] for row in decontamination.contamination_report(documents, benchmark).collect()}
    assert got == expected
    in_passes = decontamination.contamination(documents, benchmark, pass_bytes=100)
    assert {row.doc_id: len(row["items"]) for row in in_passes.collect()} == {i: e[2] for i, e in expected.items()}
    clean = decontamination.decontaminate(documents, benchmark)
    assert clean.columns == documents.columns
    assert {row.doc_id for row in clean.collect()} == {i for i, e in expected.items() if not e[4]}


def test_mix_meets_its_targets(documents, texts):
    rows = mixing.words_taken(documents).collect()
    assert {row.doc_id: row["size"] for row in rows} == {i: len(words(t)) for i, t in texts.items()}
    assert all(row.taken <= 2 * row["size"] for row in rows)
    for source in range(3):
        of = [row for row in rows if row.doc_id % 3 == source]
        assert abs(sum(row.taken for row in of) - of[0].target) <= mixing.BLOCK_WORDS
    assert mixing.words_taken(documents.limit(0)).count() == 0


@pytest.mark.parametrize("segment_bytes", [1 << 16, 500])
def test_archived_pages_read_back(spark, tmp_path, segment_bytes):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 200
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (0, "u", long + "x")]
    path = str(tmp_path / "archives")
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(rows, path, segment_bytes)
    got = {row.page_id: row for row in warc.read_payloads(warc.reassemble(warc.read_records(spark, path))).collect()}
    for page_id, _, html in pages:
        row, payload = got[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if page_id == 2 else ("response", None))
        assert page_id == 2 or bytes(row.payload) == payload


def test_missing_segment_is_an_error(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(1, "u", "x" * 3000)], "page_id long, url string, html string"), path, 500)
    with pytest.raises(Exception, match="incomplete segments"):
        warc.reassemble(warc.read_records(spark, path).where("segment is null or segment <> 3")).collect()


def test_vector_search_equals_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=8).round(2).tolist() for i in range(300)} | {i: [0.5] * 8 for i in range(300, 420)}
    odd = [(1000, None), (1001, [None] * 8), (1002, [math.nan] * 8), (1003, [math.inf] * 8)]
    data = vector_search.whole_vectors(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(data.where("vec_id % 20 = 0"), data, 5).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    expected = {}
    for q in range(0, 420, 20):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, k): (i, -score) for k, (score, i) in enumerate(ranked[:5], 1)}
    assert got == expected
    assert vector_search.top_k(data.limit(0), data.limit(0), 5).count() == 0


def test_main_text_of_made_up_pages(spark):
    page = ('<!DOCTYPE html><title>t</title><script>"</p>"</script><nav><li>menu</nav><div class="ad">Buy</div><article><h1>Head &amp; line</h1>'
            "<p>One<br>two <i>three</i>\n x<p>Next<div class=share>Share</div><section id=comments><p>c</section></article><footer>f</footer>")
    assert page_text.main_text(page) == "Head & line\nOne two three x\nNext"
    assert page_text.main_text(None) == "" and page_text.main_text("a < b") == "a < b"
    # The same line on every page of a site is its template, though no markup says so.
    pages = [(i, f"http://h/{i}", f"<div><b>Our site</b></div><p>Story {i}</p>") for i in range(9)] + [(9, None, None)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(9)} | {9: ""}


def test_main_text_keeps_what_only_sounds_like_a_part():
    page = "<div class='content has-sidebar'><article><h2 id=search>A</h2><h2 id='related-work'>B</h2><section id='search-algorithms'>C</section></article></div>"
    assert page_text.main_text(page) == "A\nB\nC"
    assert page_text.main_text("<div class=widget>x<article>Story</article></div>") == "Story"
    assert page_text.main_text("<main>Story</main><div class=related><article>Teaser</article></div>") == "Story"


def test_notices_repeated_inside_articles_are_cut(spark):
    pages = [(i, f"http://h/{i}", f"<article><div>Read our terms</div><p>Story {i}</p></article>") for i in range(9)]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(9)}


def test_headings_repeated_inside_articles_are_kept(spark):
    pages = [(i, f"http://h/{i}", f"<h2>Our site</h2><article><h2>Method</h2><p>Story {i}</p><div>Read our terms</div></article>") for i in range(9)]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Method\nStory {i}" for i in range(9)}


def test_byte_probabilities_sum_to_one():
    draw = np.random.default_rng(0)
    context = np.unique(draw.integers(0, 3, (300, language_model.DEPTH)) @ (1 << 8 * np.arange(language_model.DEPTH)))
    code = (context[:, None] * 256 + np.arange(256)).ravel()
    counts = draw.integers(0, 9, len(code)) * (draw.random(len(code)) < 0.01)
    nodes = [np.concatenate(x) for x in zip(*(nodes for _, _, nodes in language_model.branches(code, counts)))]
    decision, number = np.unique(nodes[0], return_inverse=True)
    upper = language_model.top(decision, *(np.bincount(number, x) for x in nodes[1:]))
    total = (10.0 ** language_model.byte_logs(code, counts, upper).reshape(-1, 256)).sum(axis=1)
    assert np.abs(total - 1).max() < 1e-5


def test_likelihood_learns_from_six_bytes_back(spark):
    """Made-up texts: the digit after five dashes is that before them."""
    from pyspark.sql import functions as F

    draw = random.Random(8)
    rows = [(i, "".join(f"{d}-----{d}" for d in draw.choices("0123456789", k=200))) for i in range(20)]
    got = language_model.likelihood(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 15).collect()
    # A free digit costs 3.3 bits in 7 bytes; one that is not foreseen would cost as much again.
    assert len(got) == 20 and all(row.bits_per_byte < 0.7 for row in got)


def test_likelihood_counts_tokens(documents, texts):
    from pyspark.sql import functions as F

    got = {row.doc_id: row for row in language_model.likelihood(documents, F.col("doc_id") % 2 == 0).collect()}
    counts = collections.Counter(w for i, t in texts.items() if i % 2 == 0 for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in texts.items():
        tokens = [*words(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_every_row_gets_one_likelihood(spark):
    """Made-up texts: rows that repeat a doc_id, have none, or have no text."""
    from pyspark.sql import functions as F

    rows = [(1, "a b"), (1, "a b"), (1, "a c d"), (None, "a b"), (None, "a b"), (None, None), (2, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.likelihood(documents, F.lit(True)).collect()
    assert sorted((row.doc_id or 0, row.n_tokens) for row in got) == [(0, 1), (0, 3), (0, 3), (1, 3), (1, 3), (1, 4), (2, 1)]
    assert language_model.likelihood(documents.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("scores, label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_classifiers_tell_held_out_texts_apart(spark, scores, label):
    """Made-up texts: those of label 1 hold one of two words, spelt with a letter put in now and then."""
    draw = random.Random(5)
    rows, labels = [(1000, None), (1001, "")], []
    for i in range(300):
        text = [draw.choice(["tree", "river", "stone", "cloud", "lamp"]) for _ in range(50)]
        if i % 3 == 0:
            for _ in range(1 if label == "toxic" else 25):
                text[draw.randrange(50)] = draw.choice(["blockhead", "blockxhead", "nitwit"]) if label == "toxic" else "!!"
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, f"doc_id long, {label} int")
    got = {row.doc_id: row for row in scores(documents, known).collect()}
    assert len(got) == 302 and all(0 <= row.score <= 1 for row in got.values())
    held_out = [i for i, _ in labels if got[i].held_out]
    assert sum(got[i].predicted == (i % 3 == 0) for i in held_out) >= 0.95 * len(held_out)
    assert scores(documents, known.limit(0)).count() == 302


def test_items_with_unicode_spaces_are_found(spark):
    """Made-up texts: a no-break and an ideographic space are parts of words."""
    item = "one two three\u00a0four five six seven\u3000eight nine ten eleven twelve thirteen"
    documents = spark.createDataFrame([(1, f"Before {item} after"), (2, item.replace("\u00a0", " "))], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", item), ("none", "...")], "item_id string, text string")
    assert [row.doc_id for row in decontamination.decontaminate(documents, benchmark).collect()] == [2]
