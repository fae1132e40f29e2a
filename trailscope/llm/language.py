"""Language of a text by cross-parsing: how few phrases of each language it takes to write it.

A suffix automaton accepts exactly the pieces of the text that it was built from.
Reading a new text with the automaton of a language's labelled text gives the
longest piece that this language has at each point; where it ends, a new phrase
begins.  The more letters of labelled text there are, the longer the phrases, so a
phrase counts with the logarithm of that number: what it costs to point at it.
The language that needs the fewest such bits wins.

The automata are small, of one bounded sample for each language, and are read in
step for all texts of a batch and all languages at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailscope.llm import tokens

#: Labelled text that a language is learned from: passages of PASSAGE characters, from up to DOCUMENTS documents,
#: with SAMPLE bytes in all; with many languages less, so that all together have SAMPLES.
PASSAGE = 200
DOCUMENTS = 200
SAMPLE = 1 << 15
SAMPLES = 1 << 18
#: Texts are read in pieces of so many bytes, each from a phrase's beginning.
PIECE = 512
#: Between two passages; no text has it.
JOINT = "\n"
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """Words of letters in lower case, one space around each; null if there is no letter."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))
    return F.when(text.rlike(r"\p{L}"), words)


def labelled_passages(documents: DataFrame, use: Column) -> dict[str, str]:
    """A sample of each language's text, the same each time: the passages of some documents that come first by hash.

    At most SAMPLES bytes reach the driver, if no language is left with less than a passage.
    """
    known = documents.where(use & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    # Ids are chosen first, so that no texts are sorted.
    chosen = known.select("lang", "doc_id").withColumn("rank", F.row_number().over(draw)).where(F.col("rank") <= DOCUMENTS)
    languages = chosen.select("lang").distinct().count()
    passages = max(1, min(SAMPLE, SAMPLES // max(1, languages)) // PASSAGE)
    text = letters(F.col("text"))
    # At most DOCUMENTS ids for each language are broadcast.
    pieces = known.join(F.broadcast(chosen.select("lang", "doc_id").distinct()), ["lang", "doc_id"]).select(
        "lang", "doc_id", F.posexplode(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PASSAGE}}}"), F.lit(0))).alias("at", "passage"))
    mixed = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "at"), "passage")
    rows = (pieces.withColumn("rank", F.row_number().over(mixed)).where(F.col("rank") <= passages)
            .groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("passage")), JOINT).alias("text")).collect())
    return {row["lang"]: row["text"] for row in rows}


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of each state; from state 0, exactly the pieces of ``data`` can be read."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for byte in data:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and byte not in moves[state]:
            moves[state][byte] = new
            state = link[state]
        if state >= 0:
            target = moves[state][byte]
            if length[target] > length[state] + 1:  # split off the shorter pieces that end there
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(byte) == target:
                    moves[state][byte] = copy
                    state = link[state]
                link[target] = target = copy
            link[new] = target
        last = new
    return moves


@dataclass
class Automata:
    """The automata of all languages in one table: ``table[state * kinds + kind[byte]]`` is the next state, or 0.

    State 0 stands for a dead end, the languages' first states are in ``start``.  A phrase costs ``cost`` bits.
    """

    names: list[str]
    start: np.ndarray
    kind: np.ndarray
    kinds: int
    table: np.ndarray
    cost: np.ndarray


def build(samples: dict[str, str]) -> Automata:
    """The automata of each language's sample."""
    names = sorted(samples)
    data = [samples[name].encode() for name in names]
    used = np.zeros(256, bool)
    used[list(reduce(set.union, map(set, data), set()))] = True
    used[ord(JOINT)] = False
    kind = np.where(used, np.cumsum(used), 0).astype(np.int32)  # 0: in no sample
    kinds = int(used.sum()) + 1
    automata = [suffix_automaton(part) for part in data]
    start = np.cumsum([1, *map(len, automata)])[:-1].astype(np.int32)
    table = np.zeros((1 + sum(map(len, automata)), kinds), np.int32)
    for first, moves in zip(start, automata):
        for state, row in enumerate(moves, int(first)):
            table[state, kind[list(row)]] = [first + target for target in row.values()]
    table[:, 0] = 0
    return Automata(names, start, kind, kinds, table.ravel(), np.log2([len(part) + 1 for part in data]))


def phrases(known: Automata, texts: pa.Array) -> np.ndarray:
    """Phrases that each text (one or more letters) takes in each language."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = known.kind[np.frombuffer(texts.buffers()[2], np.uint8)]
    pieces = -(-np.diff(offsets) // PIECE)
    row = np.repeat(np.arange(len(texts)), pieces)
    begin = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
    size = np.minimum(offsets[row + 1] - begin, PIECE)
    order = np.argsort(-size, kind="stable")
    begin, size, row = begin[order], size[order], row[order]
    count = np.zeros((len(known.names), len(row)), np.int32)
    state = np.zeros((len(known.names), len(row)), np.int32)
    reading = np.searchsorted(-size, -np.arange(PIECE), side="left")  # pieces longer than each step
    for step in range(int(size[0]) if len(size) else 0):
        n = reading[step]
        kind = data[begin[:n] + step]
        after = known.table[state[:, :n] * known.kinds + kind]
        # A phrase ends, and this byte begins another; if the language lacks the byte, it is one of its own.
        language, piece = np.nonzero(after == 0)
        count[language, piece] += 1
        after[language, piece] = known.table[known.start[language] * known.kinds + kind[piece]]
        state[:, :n] = after
    total = np.zeros((len(texts), len(known.names)))
    np.add.at(total, row, count.T)
    return total


def languages(documents: DataFrame, use: Column | None = None) -> DataFrame:
    """Predict the language of every text.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  Only rows for which ``use``
    holds, and which have a language and a letter, are learned from.  Returns ``doc_id``, ``lang_pred`` (one of the
    languages learned; ``und`` if the text is null or has no letter, or nothing was learned) and ``score``
    from 0 to 1: the share of bits that the language saves against the next best, 0 for ``und`` and 1 if
    there is no other.  Equal languages are decided by name.  Each row gives one row.
    """
    spark = documents.sparkSession
    samples = labelled_passages(documents, F.lit(True) if use is None else F.coalesce(use, F.lit(False)))
    model = spark.sparkContext.broadcast(vars(build(samples)) if samples else None)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value and Automata(**model.value)
        for batch in tokens.blocks(batches, "text", 1 << 20):
            best, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            some = np.flatnonzero(batch.column("text").is_valid().to_numpy(zero_copy_only=False))
            if known and len(some):
                bits = phrases(known, batch.column("text").take(pa.array(some))) * known.cost
                winner = bits.argmin(axis=1)
                least = bits[np.arange(len(some)), winner]
                bits[np.arange(len(some)), winner] = np.inf
                best[some] = np.array(known.names, object)[winner]
                score[some] = 1 - least / bits.min(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", letters(F.col("text")).alias("text")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
