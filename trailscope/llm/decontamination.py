"""Benchmark decontamination with one Aho-Corasick automaton.

Every run of ten words of every test item (or the whole item, if shorter) is a
pattern.  All patterns go into one automaton, so each document is read once,
however many items there are.  Documents are scanned in normalised form; the
words that are hit are mapped back to byte ranges of the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.llm import tokens

#: Bytes of benchmark text in one automaton (some 100 MB of memory); more are scanned in further passes.
PASS_BYTES = 1 << 18

_NORMAL = bytes(32 if tokens.PUNCTUATION[byte] else byte for byte in tokens.LOWER.tolist())

HIT = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))
SCHEMA = ("doc_id long, text string, n_words long, hit array<struct<first:long,last:long,start:long,end:long>>, "
          "items array<string>")


def normalised(text: str | None) -> str:
    """The words of a text between single blanks, with a blank at both ends; one blank if it has none."""
    words = (text or "").encode().translate(_NORMAL).split()
    return (b" " + b" ".join(words) + b" ").decode() if words else " "


def windows(text: str | None, size: int) -> set[str]:
    """Patterns of an item: its runs of ``size`` words, or all its words if they are fewer."""
    plain = normalised(text).strip(" ")
    words = plain.split(" ")  # only at blanks: other Unicode spaces are parts of words, as in documents
    return {" " + " ".join(words[i:i + size]) + " " for i in range(max(1, len(words) - size + 1))} if plain else set()


def build_automaton(items: Iterable[tuple[object, str | None]], size: int) -> ahocorasick.Automaton:
    """An automaton whose matches give the number of words in the pattern and the items that hold it."""
    found: dict[str, set[str]] = {}
    for item_id, text in items:
        for window in windows(text, size):
            found.setdefault(window, set()).add(str(item_id))
    automaton = ahocorasick.Automaton()
    for window, ids in found.items():
        automaton.add_word(window, (window.count(" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def matches(text: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, tuple[int, set[str]]]]:
    """Where patterns end in a normalised text, each with its number of words and its items."""
    return automaton.iter(text) if len(automaton) else iter(())


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set[str]]:
    """Occurrences in a normalised text, as numbers of their first and last word, and the items found."""
    ends, lengths, items = [], [], set()
    for end, (length, ids) in matches(text, automaton):
        ends.append(end)
        lengths.append(length)
        items |= ids
    if not ends:
        return [], items
    blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    after = np.searchsorted(blanks, ends)  # words before the blank that ends the match
    return list(zip((after - lengths).tolist(), (after - 1).tolist())), items


def united(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges [first, last] in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def located(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges with their place in the original text, in bytes of UTF-8."""
    if not ranges:
        return []
    words = tokens.split(pa.array([text]), tokens.PUNCTUATION)
    return [{"first": a, "last": b, "start": int(words.start[a]), "end": int(words.end[b])} for a, b in ranges]


def _portions(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in portions of about ``pass_bytes`` of text, at least one."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = volume // pass_bytes + 1
    for number in range(passes):
        portion = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        yield [tuple(row) for row in portion.collect()]


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Find runs of ``size`` words of benchmark items in whole documents.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of 0-9, a-z and non-ASCII
    characters after lower-casing A-Z.  Null texts have no words, and items
    without words have no patterns.

    Returns one row per document: ``doc_id``, ``text``, ``n_words``, ``hit`` (ranges of
    words inside an occurrence: numbers of the first and last word from 0, and
    their byte range in the text) and ``items`` (ids of the items found, as
    text, in order).

    Items are collected in portions of about ``pass_bytes`` of text, each the
    automaton of one pass, so that a benchmark of any size fits.
    """
    found = documents.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:long,last:long,start:long,end:long>>").alias("hit"),
        F.array().cast("array<string>").alias("items"))
    for items in _portions(benchmark, pass_bytes):

        def run(batches: Iterable[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(items, size)
            for piece in tokens.blocks(batches, "text", 1 << 22):
                counts, hits, ids = [], [], []
                for text, hit, known in zip(*(piece.column(c).to_pylist() for c in ("text", "hit", "items"))):
                    plain = normalised(text)
                    ranges, new = scan(plain, automaton)
                    counts.append(max(0, plain.count(" ") - 1))
                    hits.append(located(text, united(ranges + [(x["first"], x["last"]) for x in hit])))
                    ids.append(sorted(new.union(known)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("text"), pa.array(counts, pa.int64()),
                     pa.array(hits, HIT), pa.array(ids, pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "hit", "items"])

        found = found.mapInArrow(run, SCHEMA)
    return found


def decontaminate(documents: DataFrame, benchmark: DataFrame, size: int = 10,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Drop documents that hold a run of ``size`` words of a benchmark item; rows and columns else stay as they are."""
    for items in _portions(benchmark, pass_bytes):

        def run(batches: Iterable[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(items, size)
            for piece in tokens.blocks(batches, "text", 1 << 22):
                yield piece.filter(pa.array([next(matches(normalised(text), automaton), None) is None
                                             for text in piece.column("text").to_pylist()], pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found with a digest of their ids, and whether it is contaminated."""
    n_hit = F.aggregate("hit", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"] + 1)
    return contamination(documents, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
