"""Passages that repeat across documents, by a sparse suffix array.

Only suffixes that start at minimisers are kept: places whose next words have the
smallest hash for ROOM places around, so that equal passages keep equal places.
Suffixes that agree on their next SUFFIX words are neighbours in sorted order.  Two
equal runs of ROOM + SUFFIX - 1 words always share a place; that is the shortest
passage reported.  So only the runs around such neighbours are looked at, and each is
matched with the first document that has all of it.  Matches that continue one
another are joined, and extended to the left and right word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailscope.llm import tokens
from trailscope.llm.storage import Workspace, free_name, stored

ROOM = 16
SUFFIX = 35
SHORTEST = ROOM + SUFFIX - 1

RUNS = "array<struct<first_doc:long,shift:long,start:long,end:long,left:array<int>,right:array<int>>>"


def run_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each on: the sum of their hashes times powers of an odd number, moved to power 0."""
    power = np.cumprod(np.full(len(h) + 1, 0x9E3779B97F4A7C15, np.uint64))
    back = np.cumprod(np.full(len(h) + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * power[:-1])])
    return (total[size:] - total[:-size]) * back[:len(h) - size + 1]


def minimisers(row: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of SHORTEST words in one text, and its place with the smallest hash; of equal ones, the last.

    ``row`` is the text of each word, ``gram`` the hash of the SUFFIX words from each on.
    """
    place = np.flatnonzero(row[:len(gram)] == row[SUFFIX - 1:])
    if len(place) < ROOM:
        return place[:0], place[:0]
    rank = tokens.mix(gram[place] ^ np.uint64(0x2545F4914F6CDD1D))
    least = ROOM - 1 - np.lib.stride_tricks.sliding_window_view(rank, ROOM)[:, ::-1].argmin(axis=1)
    inside = np.flatnonzero(row[place[:len(least)]] == row[place[ROOM - 1:]])
    return place[inside], place[inside + least[inside]]


def suffixes(documents: DataFrame) -> DataFrame:
    """(doc_id, at, suffix): the kept places of each text, by word number, and a hash of the SUFFIX words from there."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            words = tokens.split(batch.column("text"), tokens.BLANK)
            first, h = words.first(), words.hashes()
            if len(h) < SHORTEST:
                continue
            gram = run_hashes(h, SUFFIX)
            kept = np.unique(minimisers(words.row, gram)[1])
            doc_id = batch.column("doc_id").take(pa.array(words.row[kept]))
            yield pa.RecordBatch.from_arrays(
                [doc_id, pa.array(kept - first[words.row[kept]]), pa.array(tokens.mix(gram[kept]).view(np.int64))], ["doc_id", "at", "suffix"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, at long, suffix long")


def whole_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, at, run): every run of SHORTEST words that was kept by one of its text's ``places``, and its hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            words = tokens.split(batch.column("text"), tokens.BLANK)
            first, h, places = words.first(), words.hashes(), batch.column("places")
            if len(h) < SHORTEST:
                continue
            wanted = np.zeros(len(h), bool)
            wanted[first[pc.list_parent_indices(places).to_numpy()] + pc.list_flatten(places).to_numpy()] = True
            start, kept = minimisers(words.row, run_hashes(h, SUFFIX))
            start = start[wanted[kept]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(words.row[start])), pa.array(start - first[words.row[start]]),
                 pa.array(tokens.mix(run_hashes(h, SHORTEST)[start]).view(np.int64))], ["doc_id", "at", "run"])

    return documents.mapInArrow(run, "doc_id long, at long, run long")


def first_places(places: DataFrame, key: str, name: str, work: Workspace) -> DataFrame:
    """(key, first): the first place of every key that several documents have.

    Written, so that a join with it deals both sides out anew and can split a key that very many documents have.
    """
    return work.stored(places.groupBy(key).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id <> last").select(key, "first"), name)


def joined(row: np.ndarray, first_doc: np.ndarray, shift: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """(row, first_doc, shift, start, end) of runs made of matches with the same document at the same shift that overlap or touch."""
    order = np.lexsort((at, shift, first_doc, row))
    row, first_doc, shift, at = (x[order] for x in (row, first_doc, shift, at))
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(row) != 0) | (np.diff(first_doc) != 0) | (np.diff(shift) != 0) | (np.diff(at) > SHORTEST)
    start, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    return [row[start], first_doc[start], shift[start], at[start], at[last] + SHORTEST]


def short_hashes(texts: pa.Array) -> tuple[tokens.Words, np.ndarray]:
    words = tokens.split(texts, tokens.BLANK)
    return words, (words.hashes() >> np.uint64(33)).astype(np.int32)


def extended(run: dict, h: np.ndarray) -> tuple[int, int]:
    """The run with the words before and after it that are equal in both documents; ``h`` are this one's words."""
    start, end = run["start"], run["end"]
    for other in reversed(run["left"]):
        if start == 0 or h[start - 1] != other:
            break
        start -= 1
    for other in run["right"]:
        if end == len(h) or h[end] != other:
            break
        end += 1
    return start, end


def _with_runs(documents: DataFrame, name: str = "_runs") -> DataFrame:
    """``documents`` with the new column ``name``: their matches with earlier documents and the words around these there; null if none."""
    named = documents.select("doc_id", "text").where("doc_id is not null")
    work = Workspace(documents.sparkSession, "repeated-passages")
    places = work.stored(suffixes(named), "suffixes")
    shared = places.join(first_places(places, "suffix", "first-suffixes", work), "suffix").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    # The first document with a suffix may share too few words around it, so whole runs are matched, each with its own first.
    whole = work.stored(whole_runs(named.join(shared, "doc_id")), "whole-runs")
    matches = whole.join(first_places(whole, "run", "first-runs", work), "run").where("doc_id <> first.doc_id").select(
        "doc_id", F.struct(F.col("first.doc_id").alias("first_doc"), (F.col("first.at") - F.col("at")).alias("shift"), "at").alias("match"))

    def join_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("matches")
            match = pc.list_flatten(found)
            row, *runs = joined(pc.list_parent_indices(found).to_numpy(), *(pc.struct_field(match, c).to_numpy() for c in ("first_doc", "shift", "at")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *map(pa.array, runs)],
                                             ["doc_id", "first_doc", "shift", "start", "end"])

    # A document's matches are no more than its words.
    runs = stored(matches.groupBy("doc_id").agg(F.collect_list("match").alias("matches")).mapInArrow(
        join_matches, "doc_id long, first_doc long, shift long, start long, end long"), "runs")
    work.remove()

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            words, h = short_hashes(batch.column("text"))
            edge, rows = words.first(), []
            for number, (doc_id, places) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("places").to_pylist())):
                own = h[edge[number]:edge[number + 1]]
                rows += [(doc_id, at, own[max(0, at - SHORTEST):at], own[at:at + SHORTEST]) for at in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                ["first_doc", "place", "before", "after"])

    ends = runs.select("first_doc", F.explode(F.array(F.col("start") + F.col("shift"), F.col("end") + F.col("shift"))).alias("place"))
    wanted = ends.distinct().groupBy("first_doc").agg(F.collect_list("place").alias("places"))
    around = stored(documents.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("first_doc")).select("doc_id", "text", "places")
                    .mapInArrow(look_up, "first_doc long, place long, before array<int>, after array<int>"), "surroundings")
    left = around.select("first_doc", (F.col("place")).alias("left_place"), F.col("before").alias("left"))
    right = around.select("first_doc", (F.col("place")).alias("right_place"), F.col("after").alias("right"))
    known = (runs.withColumn("left_place", F.col("start") + F.col("shift")).withColumn("right_place", F.col("end") + F.col("shift"))
             .join(left, ["first_doc", "left_place"]).join(right, ["first_doc", "right_place"]))
    per_document = known.groupBy("doc_id").agg(
        F.collect_list(F.struct("first_doc", "shift", "start", "end", "left", "right")).cast(RUNS).alias(name))
    return documents.join(per_document, "doc_id", "left").select(*documents.columns, name)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every passage of SHORTEST or more words that occurs in an earlier document as well.

    ``documents`` needs ``doc_id`` (long, unique) and ``text``; other columns are ignored.  Words
    are runs of non-blank bytes after lower-casing A-Z.  Null and short texts have no passages.

    Returns ``doc_id``, ``first_doc_id`` (the smallest doc_id that has some SHORTEST words of the passage), ``start``
    and ``words`` (number of its first word in the document, from 0, and its length).
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            words, h = short_hashes(batch.column("text"))
            edge, rows = words.first(), set()
            for number, (doc_id, runs) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("_runs").to_pylist())):
                for found in runs:
                    start, end = extended(found, h[edge[number]:edge[number + 1]])
                    if end - start >= SHORTEST:
                        rows.add((doc_id, found["first_doc"], start, end - start))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*sorted(rows))], ["doc_id", "first_doc_id", "start", "words"])

    return _with_runs(documents.select("doc_id", "text")).where("_runs is not null").mapInArrow(
        run, "doc_id long, first_doc_id long, start long, words long")


def cut_repeated(documents: DataFrame) -> DataFrame:
    """``documents`` without the passages that an earlier document has; those left without words are dropped.

    ``n_chars``, if there is such a column, is brought up to date.  Other documents and columns stay as they are.
    """
    schema = StructType([*documents.schema.fields])
    name = free_name(documents, "_runs")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            words, h = short_hashes(batch.column("text"))
            edge, texts = words.first(), batch.column("text").to_pylist()
            keep = np.ones(batch.num_rows, bool)
            for number, runs in enumerate(batch.column(name).to_pylist()):
                if not runs:
                    continue
                a, b = edge[number], edge[number + 1]
                gone = np.zeros(b - a, bool)
                for found in runs:
                    start, end = extended(found, h[a:b])
                    gone[start:end] |= end - start >= SHORTEST
                if gone.any():
                    raw, keep[number] = texts[number].encode(), not gone.all()
                    # Cut from the start of each passage to the start of the next word kept.
                    place = words.start[a:b] - words.text_start[number]
                    marks = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    at, parts = 0, []
                    for start, end in marks.reshape(-1, 2):
                        parts.append(raw[at:place[start]])
                        at = place[end] if end < len(place) else len(raw)
                    texts[number] = b"".join([*parts, raw[at:]]).decode()
            changed = {"text": pa.array(texts, pa.string()), "n_chars": pa.array([None if t is None else len(t) for t in texts], pa.int64())}
            columns = [changed[f.name] if f.name == "text" or f.name == "n_chars" and f.dataType.typeName() == "long"
                       else batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, schema.names).filter(pa.array(keep))

    return _with_runs(documents, name).mapInArrow(run, schema)
