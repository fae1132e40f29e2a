"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage of the whole text is encoded,
gated attention (Ilse et al., 2018) weighs the passages, and the weighted mean of
their codes is scored.  Only documents have labels; which passages matter is learned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailscope.llm import tokens, training

#: Documents of each label to fit on.
SAMPLE = 1000
#: Words in a passage.
PASSAGE = 64
#: Width of a passage's code, steps of the fit, and its step size.
CODE = 16
STEPS = 200
RATE = 0.03

#: Groups of characters whose shares describe a passage; letters of either case and all others are groups too.
GROUPS = ("0123456789", " \t", "\n\r", ".", ",", "!?", "|", "*#$%&@^~", "<>{}[]\\/=+_", "\"'`()-:;")
PAIRS = 64


def _groups() -> np.ndarray:
    group = np.full(256, len(GROUPS), np.int64)
    group[65:91], group[97:123], group[128:] = len(GROUPS) + 1, len(GROUPS) + 2, len(GROUPS) + 3
    for number, signs in enumerate(GROUPS):
        group[np.frombuffer(signs.encode(), np.uint8)] = number
    return group


GROUP = _groups()
KINDS = len(GROUPS) + 4
WIDTH = KINDS + PAIRS + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What describes each passage, and its text; a text without words has one passage of zeros.

    A passage is described by the shares of character groups and of (hashed) pairs
    of letters, by the shares of words that repeat the word before and the one
    before that, and by the mean and the spread of its words' lengths.
    """
    words = tokens.split(texts, tokens.BLANK)
    first = words.first()
    count = np.diff(first)
    number = np.maximum(1, -(-count // PASSAGE))
    begin = np.cumsum(number) - number
    text = np.repeat(np.arange(words.texts), number)
    total = len(text)
    of_word = begin[words.row] + (np.arange(len(words.row)) - first[words.row]) // PASSAGE
    # A passage runs from its first word to that of the next one.
    opens = np.flatnonzero(np.diff(of_word, prepend=-1))
    out = np.zeros((total, WIDTH))
    if not len(opens):
        return out, text
    size = np.diff(np.append(words.start[opens], len(words.raw)))
    of_byte = np.repeat(of_word[opens], size)
    raw, data = words.raw[words.start[opens[0]]:], words.data[words.start[opens[0]]:].astype(np.int64)
    out[:, :KINDS] = np.bincount(of_byte * KINDS + GROUP[raw], minlength=total * KINDS).reshape(total, KINDS)
    pair = (data[:-1] * 31 + data[1:] * 7) % PAIRS
    out[:, KINDS:KINDS + PAIRS] = np.bincount(of_byte[:-1] * PAIRS + pair, minlength=total * PAIRS).reshape(total, PAIRS)
    out[:, :KINDS + PAIRS] /= np.maximum(out[:, :KINDS].sum(axis=1, keepdims=True), 1)
    held = np.maximum(np.bincount(of_word, minlength=total), 1)
    h, length = words.hashes(), np.log1p(words.end - words.start)
    for back in (1, 2):
        again = np.zeros(len(h))
        again[back:] = (h[back:] == h[:-back]) & (words.row[back:] == words.row[:-back])
        out[:, KINDS + PAIRS + back - 1] = np.bincount(of_word, again, total) / held
    mean = np.bincount(of_word, length, total) / held
    out[:, -2], out[:, -1] = mean, np.sqrt(np.maximum(np.bincount(of_word, length**2, total) / held - mean**2, 0))
    return out, text


@dataclass
class Model:
    """Centre and scale of the descriptions, the weights of the network, and the line from score to log odds."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    line: tuple[float, float] = (1.0, 0.0)

    def forward(self, x: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``x`` in the order of their texts; ``score`` has a row per text."""
        w, first = self.weights, np.flatnonzero(np.diff(text, prepend=-1))
        bag = np.cumsum(np.diff(text, prepend=text[:1]) > 0)
        code = np.tanh(x @ w["encode"] + w["encode_0"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-code @ w["gate"]))
        pull = (view * gate) @ w["pull"]
        power = np.exp(pull - np.maximum.reduceat(pull, first)[bag])
        share = power / np.add.reduceat(power, first)[bag]
        pooled = np.add.reduceat(share[:, None] * code, first)
        return {"bag": bag, "code": code, "view": view, "gate": gate, "share": share, "pooled": pooled,
                "score": pooled @ w["score"] + w["score_0"]}

    def gradient(self, x: np.ndarray, layer: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
        """Of the loss by the weights, from its derivative by each text's score."""
        w, bag, share, code, view, gate = self.weights, *(layer[k] for k in ("bag", "share", "code", "view", "gate"))
        to_pooled = error[:, None] * w["score"]
        along = (to_pooled[bag] * (code - layer["pooled"][bag])).sum(axis=1) * share  # by the pull of each passage
        to_view, to_gate = (along[:, None] * w["pull"] * other for other in (gate * (1 - view**2), view * gate * (1 - gate)))
        to_code = (share[:, None] * to_pooled[bag] + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - code**2)
        return {"encode": x.T @ to_code, "encode_0": to_code.sum(axis=0), "view": code.T @ to_view, "gate": code.T @ to_gate,
                "pull": (view * gate).T @ along, "score": layer["pooled"].T @ error, "score_0": error.sum()}

    def probability(self, texts: pa.Array) -> np.ndarray:
        x, text = passages(texts)
        odds = self.line[0] * self.forward((x - self.centre) / self.scale, text)["score"] + self.line[1]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(x: np.ndarray, text: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Model:
    """Fit by Adam on all passages at once; ``label`` and ``weight`` have a value per text, and both labels count alike."""
    draw = np.random.default_rng(0)
    shapes = {"encode": (x.shape[1], CODE), "encode_0": (CODE,), "view": (CODE, CODE), "gate": (CODE, CODE), "pull": (CODE,),
              "score": (CODE,), "score_0": ()}
    model = Model(x.mean(axis=0), x.std(axis=0) + 1e-3,
                  {name: draw.normal(0, shape[0] ** -0.5 if shape else 0, shape) for name, shape in shapes.items()})
    x = (x - model.centre) / model.scale
    even = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum()))
    mean, square = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        layer = model.forward(x, text)
        error = even * (1 / (1 + np.exp(-np.clip(layer["score"], -30, 30))) - label)
        for name, slope in model.gradient(x, layer, error).items():
            slope = slope + 1e-4 * model.weights[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            model.weights[name] = model.weights[name] - RATE * (mean[name] / (1 - 0.9**step)) / (
                np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    model.line = training.calibrate(model.forward(x, text)["score"], label, weight)
    return model


def fit(documents: DataFrame, labels: DataFrame, use: Column, sample: int = SAMPLE) -> Model:
    """Fit on up to ``sample`` good and as many bad labelled documents for which ``use`` holds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            x, text = passages(batch.column("text"))
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)) * WIDTH
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "label", "weight")),
                 pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(x.astype(np.float32).ravel()))],
                ["doc_id", "label", "weight", "x"])

    rows = training.labelled_sample(documents, labels, "quality", use, sample).select("doc_id", "text", "label", "weight").mapInArrow(
        run, "doc_id long, label int, weight double, x array<float>").toArrow().sort_by("doc_id").combine_chunks()
    if not rows.num_rows:
        return train(np.zeros((1, WIDTH)), np.zeros(1, int), np.ones(1), np.ones(1))
    x = rows["x"].combine_chunks()
    number = x.value_lengths().to_numpy() // WIDTH
    return train(x.flatten().to_numpy().reshape(-1, WIDTH).astype(float), np.repeat(np.arange(len(number)), number),
                 rows["label"].to_numpy(), rows["weight"].to_numpy())


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """How likely each document is good: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold``).

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (1 or 0, others
    are ignored).  Documents for which crc32(doc_id) mod 5 is 0 are held out from the
    fit.  Null and empty texts are scored as a passage without characters.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(documents, labels, ~held_out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.probability(batch.column("text")))], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
