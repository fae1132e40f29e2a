"""Toxicity by a support vector machine on a gap-weighted subsequence kernel.

Words are compared by the three-letter subsequences they share.  Letters may lie
apart, at a lower weight, so an insult is still found with a letter put in or
left out.  Signs inside a word and blanks between single letters are ignored, and
digits read as the letters they stand for.  The machine works on the kernel
against a few landmark words (the Nystroem method), which the labels single out.

A document is compared with a landmark by its most similar word and by how many
similar words it has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from trailscope.llm import tokens, training
from trailscope.llm.storage import free_name

#: Documents of each label to fit on, and landmark words.
SAMPLE = 2000
LANDMARKS = 96
#: Cost of an error against the size of the weights.
COST = 3.0
#: Distances between the letters of a subsequence, with its weight.
GAPS = ((1, 1, 1.0), (1, 2, 0.5), (2, 1, 0.5), (2, 2, 0.25))
#: Similarities below this count as none; the kernel is the similarity to the power SHARP.
LEAST = 0.7
SHARP = 4
EDGE = 1

_READ = np.zeros(256, np.uint8)
_READ[128:] = np.arange(128, 256)
_READ[97:123] = np.arange(97, 123)
_READ[np.frombuffer(b"0134578@$", np.uint8)] = np.frombuffer(b"oieastbas", np.uint8)


def letters(words: tokens.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words with a mark at both ends, where each word starts, and its text.

    Single letters in a row are one word.
    """
    length = words.end - words.start
    byte = np.arange(int(length.sum())) + np.repeat(words.start - np.cumsum(length) + length, length)
    code = _READ[words.data[byte]]
    word = np.repeat(np.arange(len(length)), length)[code > 0]
    code = code[code > 0]
    count = np.bincount(word, minlength=len(length))
    some = np.flatnonzero(count)
    row, count = words.row[some], count[some]
    joined = np.zeros(len(some), bool)
    joined[1:] = (count[1:] == 1) & (count[:-1] == 1) & (row[1:] == row[:-1])
    count = np.add.reduceat(count, np.flatnonzero(~joined)) if len(count) else count
    row = row[~joined]
    start = np.cumsum(count + 2) - count - 2
    out = np.full(int((count + 2).sum()), EDGE, np.uint8)
    out[np.arange(len(code)) + np.repeat(2 * np.arange(len(count)) + 1, count)] = code
    return out, start, row


def distinct(code: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words among those of ``letters``, in the same form, and the number of each word among them."""
    if not len(start):
        return code, start, start
    size = np.diff(np.append(start, len(code)))
    within = np.arange(len(code)) - np.repeat(start, size)
    power = np.cumprod(np.full(int(size.max()), 0x9E3779B97F4A7C15, np.uint64))
    _, first, number = np.unique(tokens.mix(np.add.reduceat(power[within] * code, start)), return_index=True, return_inverse=True)
    size = size[first]
    begin = np.cumsum(size) - size
    return code[np.arange(int(size.sum())) + np.repeat(start[first] - begin, size)], begin, number


def subsequences(code: np.ndarray, start: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each distance pattern: the word of every subsequence, its number, and the pattern's weight."""
    word = np.repeat(np.arange(len(start), dtype=np.int32), np.diff(np.append(start, len(code))))
    wide = code.astype(np.int32)
    for a, b, weight in GAPS:
        n = len(code) - a - b
        if n > 0:
            same = np.flatnonzero(word[:n] == word[a + b:])
            yield word[same], (wide[same] << 16) + (wide[same + a] << 8) + wide[same + a + b], weight


def lengths(start: np.ndarray, total: int) -> np.ndarray:
    """Norm of each word in the space of subsequences."""
    size = np.diff(np.append(start, total))
    return np.sqrt(np.maximum(sum(w * w * np.maximum(size - a - b, 0) for a, b, w in GAPS), 1e-9))


@dataclass
class Kernel:
    """Similarity of words to landmark words.

    ``number`` holds the subsequences of the landmarks, ``share`` each landmark's part in
    them.  ``factor`` sends these numbers to different places of a table of 2^22.
    """

    number: np.ndarray
    share: np.ndarray
    factor: int

    @classmethod
    def of(cls, landmarks: list[str]) -> Kernel:
        code, start, _ = letters(tokens.split(pa.array(landmarks, pa.string()), tokens.BLANK))
        norm = lengths(start, len(code))
        found = [(w, n, np.full(len(w), g)) for w, n, g in subsequences(code, start)] or [(np.zeros(0, np.int64),) * 3]
        word, number, weight = map(np.concatenate, zip(*found))
        number, feature = np.unique(number, return_inverse=True)
        share = np.zeros((len(number), len(start)), np.float32)
        np.add.at(share, (feature, word), weight / norm[word])
        factor = next(f for f in range(0x9E3779B1, 1 << 40, 2) if len(np.unique(cls.place(number, f))) == len(number))
        return cls(number, share, factor)

    @staticmethod
    def place(number: np.ndarray, factor: int) -> np.ndarray:
        return (number.astype(np.uint32) * np.uint32(factor & 0xFFFFFFFF)) >> np.uint32(10)

    def table(self) -> np.ndarray:
        table = np.full(1 << 22, -1, np.int16)
        table[self.place(self.number, self.factor)] = np.arange(len(self.number))
        return table

    def similar(self, code: np.ndarray, start: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that may be similar to a landmark, and their kernel against each.

        A word's similarity is at most its norm over the landmarks' subsequences, as
        a share of its whole norm; words below LEAST by this bound are left out.
        """
        norm, held = lengths(start, len(code)), np.zeros(len(start))
        hits = []
        for word, number, weight in subsequences(code, start):
            feature = table[self.place(number, self.factor)]
            some = np.flatnonzero(feature >= 0)
            some = some[self.number[feature[some]] == number[some]]
            hits.append((word[some], feature[some], np.full(len(some), weight, np.float32)))
            held += np.bincount(word[some], minlength=len(start)) * weight * weight
        near = np.sqrt(held) >= LEAST * norm
        if not near.any():
            return np.zeros(0, np.int64), np.zeros((0, self.share.shape[1]), np.float32)
        word, feature, weight = (np.concatenate(parts) for parts in zip(*hits))
        keep = near[word]
        order = np.argsort(word[keep], kind="stable")
        word, feature, weight = (x[keep][order] for x in (word, feature, weight))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        total = np.add.reduceat(self.share[feature] * weight[:, None], first, axis=0) / norm[word[first]][:, None]
        return word[first], np.where(total < LEAST, 0, np.minimum(total, 1)) ** SHARP


def pooled(row: np.ndarray, kernel: np.ndarray, texts: int) -> np.ndarray:
    """Each text's kernel with the landmarks: that of its most similar word, and how much all its words have of it.

    ``row`` is the text of each row of ``kernel``, in order.
    """
    out = np.zeros((texts, 2 * kernel.shape[1]), np.float32)
    if len(row):
        first = np.flatnonzero(np.diff(row, prepend=-1))
        out[row[first]] = np.hstack([np.maximum.reduceat(kernel, first), np.log1p(np.add.reduceat(kernel, first))])
    return out


@dataclass
class Model:
    """A fitted machine: landmarks, their weights, and the line from score to log odds."""

    kernel: Kernel
    weight: np.ndarray
    offset: float
    line: tuple[float, float]

    def probability(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        """How likely each text is toxic; each of its distinct words counts once."""
        code, start, row = letters(tokens.split(texts, tokens.BLANK))
        code, start, number = distinct(code, start)
        word, kernel = self.kernel.similar(code, start, table)
        place = np.full(len(start), -1)
        place[word] = np.arange(len(word))
        near = place[number] >= 0
        pair = np.unique(row[near] * max(1, len(word)) + place[number[near]])
        row, at = np.divmod(pair, max(1, len(word)))
        return self.of_features(pooled(row, kernel[at], len(texts)))

    def of_features(self, features: np.ndarray) -> np.ndarray:
        odds = self.line[0] * (features @ self.weight + self.offset) + self.line[1]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _words_of(sample: DataFrame) -> list[tuple[int, float, list[str]]]:
    """(label, weight, distinct words) of each sampled document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                code, start, _ = letters(tokens.split(pa.array([text.as_py()], pa.string()), tokens.BLANK))
                marks = code.tobytes().decode("utf-8", "replace")
                found.append(sorted({word for word in marks.split(chr(EDGE)) if word}))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), batch.column("weight"),
                                              pa.array(found, pa.list_(pa.string()))], ["doc_id", "label", "weight", "words"])

    rows = sample.select("doc_id", "text", "label", "weight").mapInArrow(
        run, "doc_id long, label int, weight double, words array<string>").collect()
    return [(row.label, row.weight, row.words) for row in sorted(rows, key=lambda row: row.doc_id)]


def _similar_words(kernel: Kernel, table: np.ndarray, words: list[str]) -> Iterator[tuple[str, np.ndarray]]:
    """Those of the words that may be similar to a landmark, with their kernel against each."""
    for at in range(0, len(words), 1 << 14):
        code, start, row = letters(tokens.split(pa.array(words[at:at + (1 << 14)]), tokens.BLANK))
        word, similar = kernel.similar(code, start, table)
        yield from zip((words[at + i] for i in row[word]), similar)


def fit(documents: DataFrame, labels: DataFrame, use: Column, sample: int = SAMPLE) -> Model:
    """Fit on up to ``sample`` toxic and as many clean labelled documents for which ``use`` holds."""
    rows = _words_of(training.labelled_sample(documents, labels, "toxic", use, sample))
    toxic, clean = Counter(), Counter()
    for label, _, words in rows:
        (toxic if label else clean).update(words)
    n_toxic = max(1, sum(label for label, _, _ in rows))
    n_clean = max(1, len(rows) - n_toxic)

    def tells(word: str) -> float:
        """Log likelihood ratio of toxic and clean documents holding the word at different rates; 0 if clean ones hold it more."""
        a, b = toxic[word], clean[word]
        share = n_toxic / (n_toxic + n_clean)
        if a <= share * (a + b):
            return 0.0
        return 2 * (a * np.log(a / (share * (a + b))) + (b * np.log(b / ((1 - share) * (a + b))) if b else 0))

    telling = {word: tells(word) for word, count in toxic.items() if count > 1}
    ordered = sorted(telling, key=lambda word: (-telling[word], word))
    landmarks = ordered[:LANDMARKS] if len({label for label, _, _ in rows}) == 2 else []
    if not landmarks:
        return Model(Kernel.of([]), np.zeros(0), 0.0, (0.0, float(np.log((n_toxic + 1) / (n_clean + 1)))))
    kernel = Kernel.of(landmarks)
    table = kernel.table()
    near = dict(_similar_words(kernel, table, sorted(toxic.keys() | clean.keys())))
    close = [[near[word] for word in words if word in near] for _, _, words in rows]
    features = pooled(np.repeat(np.arange(len(rows)), [len(c) for c in close]),
                      np.array([k for c in close for k in c], np.float32).reshape(-1, len(landmarks)), len(rows))
    label, stands_for = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    # Nystroem: coordinates in which inner products give the kernel between landmarks.
    own = np.array([near[word] for word in landmarks], float)
    value, vector = np.linalg.eigh((own + own.T) / 2)
    root = vector / np.sqrt(np.maximum(value, 1e-3))
    root = np.kron(np.eye(2), root)
    weight, offset = training.linear_machine(features @ root, 2 * label - 1, np.ones(len(rows)), COST)
    weight = root @ weight
    return Model(kernel, weight, offset, training.calibrate(features @ weight + offset, label, stands_for))


def score_documents(documents: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """All columns of ``documents`` and the new one ``name``, from 0 to 1; null and empty texts have that of unlike words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.kernel.table()
        for batch in tokens.blocks(batches, "text"):
            scores = model.probability(batch.column("text"), table).astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return documents.mapInArrow(run, StructType([*documents.schema.fields]).add(name, DoubleType()))


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document; fitted on labelled ones for which crc32(doc_id) mod 4 is not 2, the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_documents(documents.select("doc_id", "text"), fit(documents, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that are less likely toxic than ``threshold``, as they are; all, if the labels tell no words apart."""
    columns, model = documents.columns, fit(documents, labels, F.lit(True))
    if not len(model.weight):
        return documents
    score = free_name(documents, "toxicity")
    return score_documents(documents, model, score).where(F.col(score) < threshold).select(*columns)
