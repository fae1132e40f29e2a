"""Likelihood of texts under a context-tree weighting model of their bytes.

A byte is coded as eight binary decisions.  For each decision and each context of
up to DEPTH preceding bytes, the Krichevsky-Trofimov estimate predicts the next
bit from the counts seen there.  Context-tree weighting mixes the estimates of
all depths, each by how well it coded the training texts, which gives the code
length of every byte.

The tree is sparse and lies in a table: only contexts that occur have counts.  It is
dealt out by the nearest NEAR bytes, so that each task has whole branches; only the
top, of bounded size, is known to all.  Texts are scored in blocks, and each block
gets the code lengths of just the contexts that occur in it, and the counts of just its
words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailscope.llm import tokens
from trailscope.llm.storage import stored

DEPTH = 6
#: Depth from which branches of the tree are dealt out to tasks.
NEAR = 3
#: Bytes of text in a block that is scored at once, about.
SCORED_BYTES = 1 << 25
BLOCK_BYTES = 1 << 22


def coded(words: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """Context and byte of every byte of each text and of the zero that ends it, as one number; and where texts start.

    The nearest byte of the context comes first in the number.  A text starts in a context of zeros.
    """
    start = words.text_start + np.arange(words.texts + 1)
    data = np.zeros(start[-1] + DEPTH, np.int64)
    byte = np.ones(start[-1], bool)
    byte[start[1:] - 1] = False
    data[DEPTH:][byte] = words.data
    code, place = np.zeros(start[-1], np.int64), np.arange(start[-1]) - np.repeat(start[:-1], np.diff(start))
    for back in range(1, DEPTH + 1):
        code = code << 8 | np.where(place >= back, data[DEPTH - back:len(data) - back], 0)
    return code << 8 | data[DEPTH:], start[:-1]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from x + 8 on."""
    y = x + 8
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6) * (x + 7)
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


#: The function at k + 1/2 and k + 1 for the small counts k, which most contexts have.
HALVES, WHOLES = log_gamma(np.arange(4096) + 0.5), log_gamma(np.arange(4096) + 1.0)


def own_code(zero: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the counted bits under the estimate of their context alone, and its chance of a 1."""
    total = zero + one
    small = [np.minimum(x, len(HALVES) - 1).astype(np.int64) for x in (zero, one, total)]
    log = HALVES[small[0]] + HALVES[small[1]] - WHOLES[small[2]]
    large = np.flatnonzero(total >= len(HALVES))
    log[large] = log_gamma(zero[large] + 0.5) + log_gamma(one[large] + 0.5) - log_gamma(total[large] + 1.0)
    return log - np.log(np.pi), (one + 0.5) / (total + 1.0)


def branches(code: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
    """Weigh whole branches of the tree, for each of the eight decisions of a byte.

    ``code`` are distinct numbers as ``coded`` gives them, ``n`` how often each was seen.  Gives the decision of
    each code (context of depth NEAR - 1, then the bits before), its chance of a 1 from depth NEAR on, and
    for all nodes of depth NEAR: decision, zeros, ones and weighted log probability.
    """
    sorted_ = []
    for depth in range(DEPTH, NEAR - 1, -1):
        part = code >> 8 * (DEPTH - depth + 1) << 8 | code & 255
        order = np.argsort(part, kind="stable")
        sorted_.append((order, part[order]))
    above = code >> 8 * (DEPTH - NEAR + 2) << 8
    for level in range(8):
        bit = code >> 7 - level & 1
        decision = above | 1 << level | (code & 255) >> 8 - level
        chance = weighted = below = None
        for order, part in sorted_:
            node = np.empty(len(code), np.int64)
            node[order] = np.cumsum(np.diff(part >> 8 - level, prepend=-1) != 0) - 1
            one, total = np.bincount(node, n * bit), np.bincount(node, n)
            own, estimate = own_code(total - one, one)
            if below is None:
                weighted, chance = own, estimate[node]
            else:
                parent = np.empty(len(weighted), np.int64)
                parent[below] = node
                weighted = np.logaddexp(own, np.bincount(parent, weighted, len(own))) - np.log(2)
                share = np.exp(own - np.log(2) - weighted)  # of this depth against all longer contexts
                chance = (share * estimate)[node] + (1 - share)[node] * chance
            below = node
        of_node = np.empty(len(weighted), np.int64)
        of_node[below] = decision
        yield decision, chance, (of_node, total - one, one, weighted)


def top(decision: np.ndarray, zero: np.ndarray, one: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree above depth NEAR: for each decision, in order, a and b that make its chance of a 1 a + b * (that from depth NEAR on)."""
    order = np.argsort(decision)
    decision, zero, one, longer = (x[order] for x in (decision, zero, one, longer))
    node, depths = np.arange(len(decision)), []
    for depth in range(NEAR - 1, -1, -1):
        own, estimate = own_code(zero, one)
        weighted = np.logaddexp(own, longer) - np.log(2)
        depths.append((node, np.exp(own - np.log(2) - weighted), estimate))
        if depth:
            key = decision >> 8 * (NEAR - depth) + 8 << 8 | decision & 255
            node = np.unique(key, return_inverse=True)[1]
            parent = np.empty(len(own), np.int64)
            parent[depths[-1][0]] = node
            zero, one, longer = (np.bincount(parent, x) for x in (zero, one, weighted))
    a, b = np.zeros(len(decision)), np.ones(len(decision))
    for node, share, estimate in reversed(depths):
        a, b = a + b * (share * estimate)[node], b * (1 - share)[node]
    return decision, a, b


def byte_logs(code: np.ndarray, n: np.ndarray, upper: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of each code's byte in its context."""
    out = np.zeros(len(code))
    for level, (decision, chance, _) in enumerate(branches(code, n)):
        at = np.searchsorted(upper[0], decision)
        chance = upper[1][at] + upper[2][at] * chance
        out += np.log10(np.where(code >> 7 - level & 1, chance, 1 - chance))
    return out


def summed(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order with the sums of their counts."""
    order = np.argsort(code, kind="stable")
    code = code[order]
    first = np.flatnonzero(np.diff(code, prepend=-1))
    return code[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key; ``keys`` are in order.  Wanted keys are put in order first, which spares the cache."""
    order = np.argsort(wanted)
    out = np.empty(len(wanted), values.dtype)
    out[order] = values[np.searchsorted(keys, wanted[order])]
    return out


def _word_codes(words: tokens.Words) -> np.ndarray:
    """A number from 0 on for each word."""
    return (words.hashes() >> np.uint64(1)).view(np.int64)


def _dealt(batches: Iterable[pa.RecordBatch], word: bool) -> tuple[list[tuple[int, np.ndarray]], np.ndarray, np.ndarray]:
    """What was dealt to a task of words or else of contexts: the codes of each block, and all distinct ones with their counts."""
    parts = [(block, np.cumsum(tokens.unpacked(code, size, np.int64)), tokens.unpacked(n, size, np.int32)) for batch in batches
             for kind, block, size, code, n in zip(*(batch.column(c).to_pylist() for c in ("word", "block", "size", "code", "n"))) if kind == word]
    none = np.zeros(0, np.int64)
    code, n = summed(np.concatenate([none, *(p[1] for p in parts)]), np.concatenate([none, *(p[2] for p in parts)]))
    return [p[:2] for p in parts], code, n


def likelihood(documents: DataFrame, use: Column) -> DataFrame:
    """Score whole texts by a context-tree model and, to compare, by word frequencies; both learn from rows where ``use`` holds.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored, and a
    null text is empty.  Every row is scored once, also those that repeat a doc_id or
    have none.  A-Z are lower-cased.  Tokens are the words (runs of
    non-blank bytes) and one end per text.

    Returns per row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (sum of log10((c + 0.5) / (N + 0.5 (V + 1))) for
    tokens that occur c times among N training tokens, V of them distinct),
    ``score`` (log10 probability of the text and its end under the model) and
    ``bits_per_byte``, its code length.
    """
    learn = F.coalesce(use, F.lit(False))
    volume, ends = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(learn)).first()
    blocks = max(6, volume // SCORED_BYTES + 1)
    buckets = 2 * blocks
    # Rows without an id are dealt by their text.
    texts = documents.select("doc_id", "text", learn.alias("learn"), F.pmod(
        F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks)).cast("int").alias("block"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, bool], list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in tokens.blocks(batches, "text", BLOCK_BYTES):
            words = tokens.split(batch.column("text"), tokens.BLANK)
            code, start = coded(words)
            learn, block = batch.column("learn").to_numpy(zero_copy_only=False).astype(np.int32), batch.column("block").to_numpy()
            for word, codes, row in ((False, code, np.repeat(np.arange(len(start)), np.diff(start, append=len(code)))), (True, _word_codes(words), words.row)):
                for number in np.unique(block).tolist():
                    mine = (block == number)[row]
                    found.setdefault((number, word), []).append(summed(codes[mine], learn[row[mine]]))
        for (number, word), parts in found.items():
            code, n = summed(*(np.concatenate(x) for x in zip(*parts)))
            branch = code if word else code >> 8 * (DEPTH - NEAR + 1)
            bucket = (tokens.mix(branch.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(edge)).tolist():
                part = order[edge[k]:edge[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([word]), pa.array([number], pa.int32()), pa.array([len(part)], pa.int32()),
                     pa.array([tokens.packed(np.diff(code[part], prepend=0))], pa.binary()),
                     pa.array([tokens.packed(n[part].astype(np.int32))], pa.binary())], ["bucket", "word", "block", "size", "code", "n"])

    dealt = stored(texts.repartitionById(blocks, "block").mapInArrow(
        count, "bucket int, word boolean, block int, size int, code binary, n binary"), "context-counts").repartitionById(buckets, "bucket")

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        n = _dealt(batches, True)[2]
        vocabulary = tuple(np.array([x]) for x in (-1, np.count_nonzero(n), n.sum(), 0))
        _, code, n = _dealt(batches, False)
        for nodes in (vocabulary, *(nodes for _, _, nodes in (branches(code, n) if len(code) else ()))):
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(t)) for x, t in zip(nodes, (np.int64, float, float, float))],
                                             ["decision", "zero", "one", "longer"])

    # At most 255 decisions in each context of NEAR - 1 bytes, however many texts there are; and -1 for the distinct words and all words.
    rows = dealt.mapInArrow(weigh, "decision long, zero double, one double, longer double").groupBy("decision").agg(
        *(F.sum(c).alias(c) for c in ("zero", "one", "longer"))).toArrow()
    decision, *sums = (rows[c].to_numpy() for c in ("decision", "zero", "one", "longer"))
    of_tree = decision >= 0
    distinct, total = (int(x[~of_tree].sum()) + add for x, add in zip(sums, (ends > 0, ends)))
    upper = documents.sparkSession.sparkContext.broadcast(top(decision[of_tree], *(x[of_tree] for x in sums)))
    end_log, all_log = float(np.log10(ends + 0.5)), float(np.log10(total + 0.5 * (distinct + 1)))

    def give(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        for word in (False, True):
            parts, code, value = _dealt(batches, word)
            if not word and len(code):
                value = byte_logs(code, value, upper.value).astype(np.float32)
            for block, mine in parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([word]), pa.array([block], pa.int32()), pa.array([len(mine)], pa.int32()),
                     pa.array([tokens.packed(np.diff(mine, prepend=0))], pa.binary()),
                     pa.array([tokens.packed(value[np.searchsorted(code, mine)].astype(np.int64 if word else np.float32))], pa.binary())],
                    ["word", "block", "size", "code", "value"])

    def known(parts: list[tuple[bool, np.ndarray, np.ndarray]], word: bool) -> tuple[np.ndarray, np.ndarray]:
        mine = [part[1:] for part in parts if part[0] == word] or [(np.zeros(0, np.int64), np.zeros(0))]
        code, value = (np.concatenate(x) for x in zip(*mine))
        order = np.argsort(code)
        return code[order], value[order]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, tables = None, [], None
        for batch in tokens.blocks(batches, "text", BLOCK_BYTES // 4):
            number = batch.column("block").to_numpy()
            for a, b in zip(edges := [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)], edges[1:]):
                if number[a] != block:
                    block, parts, tables = number[a], [], None
                piece = batch.slice(a, b - a)
                given = piece.filter(piece.column("code").is_valid())
                parts += [(word, np.cumsum(tokens.unpacked(c, size, np.int64)), tokens.unpacked(x, size, np.int64 if word else np.float32))
                          for word, size, c, x in zip(*(given.column(name).to_pylist() for name in ("word", "size", "code", "value")))]
                piece = piece.filter(piece.column("code").is_null())
                if not piece.num_rows:
                    continue
                if tables is None:  # what the block was given all comes before its texts
                    tables, parts = (known(parts, False), known(parts, True)), []
                words = tokens.split(piece.column("text"), tokens.BLANK)
                code, start = coded(words)
                score = np.add.reduceat(looked_up(*tables[0], code).astype(float), start)
                n = looked_up(*tables[1], _word_codes(words))
                n_tokens = np.bincount(words.row, minlength=words.texts) + 1
                base = np.bincount(words.row, np.log10(n + 0.5), words.texts) + end_log - n_tokens * all_log
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(n_tokens), pa.array(np.bincount(words.row[n > 0], minlength=words.texts) + (ends > 0)),
                     pa.array(np.full(words.texts, total)), pa.array(base), pa.array(score),
                     pa.array(-score / np.log10(2) / np.diff(start, append=len(code)))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    given = dealt.mapInArrow(give, "word boolean, block int, size int, code binary, value binary")
    both = given.unionByName(texts.select("block", "doc_id", "text"), allowMissingColumns=True)
    return both.repartitionById(blocks, "block").sortWithinPartitions("block", F.col("code").isNull()).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def likelihood_report(documents: DataFrame) -> DataFrame:
    """``likelihood`` with the documents for which crc32(doc_id) mod 5 is 1 held out from training; those without a doc_id are not."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = likelihood(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *(c for c in scored.columns if c != "doc_id"))
