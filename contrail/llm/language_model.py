"""A hashed maximum-entropy language model, to tell ordinary text from odd text.

A word's chance is that of its class, times that of its slot within the class,
times its share of the slot.  Classes and slots are hashes of the word, so the
model has the same size for any vocabulary.  Both softmaxes add up weights of
features of the words before: the last word, and the one before it with any
word between.  Features are hashed as well.  With all weights at zero the
model gives every word its smoothed share of the corpus.

Weights are learned in rounds over all of the training text.  In a round every
task starts from the same weights and takes gradient steps on its own pieces.
What the tasks have changed is then averaged, each weight by how often a task
has seen its feature, so a feature that few tasks meet is learned all the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.pieces import distinct_words, found_lines, hashed, in_pieces, met_words, numbers_of, with_found, words_of
from contrail.llm.text import mixed_bits

#: Rows of weights that are averaged together, and tasks that are averaged first.
BLOCK, GROUP = 1024, 1024
_LAST, _SKIP, _CLASS = np.random.default_rng(3).integers(0, 1 << 63, 3, np.uint64) * np.uint64(2) + np.uint64(1)
#: Features of each softmax; slots go by the last word alone.
USED = ([0, 1], [0])
CHANGES = "layer int, block int, task int, seen binary, power binary, change binary"


@dataclass(frozen=True)
class Settings:
    """``width`` classes with as many slots each; ``1 << bits`` rows of weights for each softmax, with 16 bits at most."""

    width: int = 32
    bits: int = 15
    rounds: int = 2
    rate: float = 0.6
    batch: int = 4096


@dataclass
class Weights:
    """Weights and gradient power by softmax and hashed feature; the log share of each class and slot."""

    table: np.ndarray
    power: np.ndarray
    classes: np.ndarray
    slots: np.ndarray


def _features(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of the word before each word of a text, and of the one before that."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last, second = (np.where(place >= k, np.roll(words, k), 1).view(np.uint64) for k in (1, 2))
    return np.stack([last * _LAST, second * _SKIP])


def _rows(features: np.ndarray, layer: int, classes: np.ndarray, bits: int) -> np.ndarray:
    """The row of weights of each feature; those of the slots depend on the class."""
    keys = features[USED[layer]]
    if layer:
        keys = keys + (classes.astype(np.uint64) + np.uint64(1)) * _CLASS
    return (mixed_bits(keys) >> np.uint64(64 - bits)).astype(np.int64)


def _odds(weights: Weights, layer: int, rows: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odds of every class, or of every slot in the given classes, and their sum."""
    table = weights.table[layer]
    logits = table.take(rows[0], axis=0)
    for more in rows[1:]:
        logits += table.take(more, axis=0)
    logits += weights.slots.take(classes, axis=0) if layer else weights.classes
    np.exp(np.minimum(logits, 80, out=logits), out=logits)
    return logits, logits @ np.ones(logits.shape[1], np.float32)


def _learn(weights: Weights, seen: np.ndarray, layer: int, rows: np.ndarray, classes: np.ndarray, wanted: np.ndarray, rate: float) -> None:
    """One gradient step; features that have moved much move less."""
    error, total = _odds(weights, layer, rows, classes)
    error /= total[:, None]
    error[np.arange(len(wanted)), wanted] -= 1
    order = np.argsort(rows.ravel().astype(np.uint16), kind="stable")
    by_row = rows.ravel()[order]
    heads = np.flatnonzero(np.diff(by_row, prepend=-1))
    row, n = by_row[heads], np.diff(heads, append=len(by_row))
    slope = error.take(order[heads] % len(wanted), axis=0)
    if (often := n > 1).any():  # most features of a batch occur once and need no sum
        first = np.cumsum(n[often]) - n[often]
        slope[often] = np.add.reduceat(error.take(order[np.repeat(often, n)] % len(wanted), axis=0), first, axis=0)
    power = weights.power[layer][row] + np.einsum("ij,ij->i", slope, slope)
    slope *= (-rate / np.sqrt(power))[:, None]
    weights.power[layer][row] = power
    weights.table[layer][row] += slope
    seen[layer][row] += n


def _targets(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Class and slot of hashed words."""
    return np.divmod(hashes % (width * width), width)


def _trainer(shared, settings: Settings):
    """What a task's pieces change in the shared weights."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start: Weights = shared.value
        own = Weights(start.table.copy(), start.power.copy(), start.classes, start.slots)
        seen = np.zeros(own.power.shape, np.float32)
        for batch in batches:
            for rows, lengths, numbers, words in zip(*(batch[c] for c in ("rows", "lengths", "numbers", "words"))):
                lengths, words = numbers_of(lengths), hashed(words_of(words))[numbers_of(numbers)]
                learned = np.repeat(~np.array(rows.values.field("held_out").to_pylist(), bool), lengths)
                features, (classes, slots) = _features(words, lengths), _targets(words, settings.width)
                order = np.random.default_rng(len(words)).permutation(np.flatnonzero(learned))
                for k in range(0, len(order), settings.batch):
                    at = order[k : k + settings.batch]
                    for layer, wanted in enumerate((classes, slots)):
                        found = _rows(features[:, at], layer, classes[at], settings.bits)
                        _learn(own, seen, layer, found, classes[at], wanted[at], settings.rate)
        change = (own.table - start.table).astype(np.float16)
        for layer in (0, 1):
            for k in range(0, seen.shape[1], BLOCK):
                part = slice(k, k + BLOCK)
                if seen[layer][part].any():
                    packed = [pa.array([x[layer][part].tobytes()]) for x in (seen, own.power, change)]
                    keys = [pa.array([v], pa.int32()) for v in (layer, k // BLOCK, TaskContext.get().partitionId())]
                    yield pa.record_batch([*keys, *packed], ["layer", "block", "task", "seen", "power", "change"])

    return train


def _averaged(table: pa.Table) -> pa.Table:
    """The mean change of a block of weights, by how often each task has seen their features."""
    total = power = change = 0.0
    for own, own_power, own_change in zip(*(table[c] for c in ("seen", "power", "change"))):
        seen = np.frombuffer(own.as_py(), np.float32).astype(np.float64)
        total = total + seen
        power = power + seen * np.frombuffer(own_power.as_py(), np.float32)
        change = change + seen[:, None] * np.frombuffer(own_change.as_py(), np.float16).reshape(len(seen), -1)
    n = np.maximum(total, 1)
    packed = [total.astype(np.float32), (power / n).astype(np.float32), (change / n[:, None]).astype(np.float16)]
    columns = [table[c].slice(0, 1) for c in ("layer", "block", "task")]
    return pa.table([*columns, *(pa.array([x.tobytes()]) for x in packed)], ["layer", "block", "task", "seen", "power", "change"])


def _fit(pieces: DataFrame, mass: np.ndarray, settings: Settings) -> Weights:
    """Learn from the pieces' texts that are not held out; ``mass`` has each slot's share of the corpus."""
    width, rows = settings.width, 1 << settings.bits
    slots = mass.reshape(width, width)
    start = [np.log(x).astype(np.float32) for x in (slots.sum(axis=1), slots / slots.sum(axis=1, keepdims=True))]
    weights = Weights(np.zeros((2, rows, width), np.float32), np.full((2, rows), 1e-6, np.float32), *start)
    context = pieces.sparkSession.sparkContext
    for k in range(settings.rounds):
        shared = context.broadcast(weights)
        changes = pieces.where(F.col("piece") % settings.rounds == k).mapInArrow(_trainer(shared, settings), CHANGES)
        for group in (F.floor(F.col("task") / GROUP).cast("int"), F.lit(0)):
            changes = changes.withColumn("task", group).groupBy("layer", "block", "task").applyInArrow(_averaged, CHANGES)
        for r in changes.collect():
            part = slice(r.block * BLOCK, (r.block + 1) * BLOCK)
            seen = np.frombuffer(r.seen, np.float32) > 0
            weights.table[r.layer][part] += np.frombuffer(r.change, np.float16).reshape(-1, width)
            weights.power[r.layer][part][seen] = np.frombuffer(r.power, np.float32)[seen]
        shared.unpersist()
    return weights


def _slot_counts(width: int):
    """How many words of a part training has seen in each slot, and how often."""

    def count(table: pa.Table) -> pa.Table:
        words, n, _ = distinct_words(table)
        slots, size = hashed(words)[n > 0] % (width * width), width * width
        often = np.bincount(slots, n[n > 0], size).astype(np.int64)
        return pa.table([np.arange(size), np.bincount(slots, minlength=size), often], ["slot", "words", "n"])

    return count


SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _scorer(shared, total: int, known: int, settings: Settings):
    """The log10 chance of every text of a piece, by the corpus's shares alone and by the model."""
    weights_of_all = total + 0.5 * (known + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights: Weights = shared.value
        for batch in batches:
            for rows, lengths, numbers, words, found in zip(*(batch[c] for c in ("rows", "lengths", "numbers", "words", "found"))):
                lengths, numbers = numbers_of(lengths), numbers_of(numbers)
                hashes = hashed(words_of(words))
                count = np.array(list(map(int, found_lines(found, len(hashes)))))
                share = np.log((count + 0.5) / weights_of_all)
                # A word that training has not seen is one of the unseen, which share the first slot.
                classes, slots = (np.where(count > 0, x, 0) for x in _targets(hashes, settings.width))
                rest = share - weights.classes[classes] - weights.slots[classes, slots]
                features, chance = _features(hashes[numbers], lengths), np.empty(len(numbers))
                for k in range(0, len(numbers), settings.batch):
                    at = numbers[k : k + settings.batch]
                    chance[k : k + settings.batch] = rest[at]
                    for layer, wanted in enumerate((classes[at], slots[at])):
                        used = _rows(features[:, k : k + settings.batch], layer, classes[at], settings.bits)
                        odds, all_odds = _odds(weights, layer, used, classes[at])
                        chance[k : k + settings.batch] += np.log(odds[np.arange(len(at)), wanted] / all_odds)
                first = np.cumsum(lengths) - lengths
                sums = [np.add.reduceat(x, first) for x in ((count > 0)[numbers].astype(np.int64), share[numbers], chance)]
                ids, held_out = (rows.values.field(c) for c in ("doc_id", "held_out"))
                columns = [ids, held_out, lengths, sums[0], np.full(len(ids), total), sums[1] / np.log(10), sums[2] / np.log(10)]
                yield pa.record_batch(columns, [field.split()[0] for field in SCORED.split(", ")])

    return score


def score_texts(documents: DataFrame, held_out: str, settings: Settings = Settings()) -> DataFrame:
    """Log10 chances of all texts, learned from those for which the SQL condition ``held_out`` does not hold.

    Words are lower-cased (A-Z only) and parted by white space; an end follows
    each text and counts as a word.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (words that training has seen), ``train_tokens``,
    ``base_score`` (by how often training has seen each word, plus a half) and
    ``score`` (by the model).

    One row per input row; repeated rows count again.  A null text is empty and
    has its end alone.  Where the condition is null, a text is learned from.
    Without any text to learn from, every word has the same chance.  Other
    columns are ignored.
    """
    flagged = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), "text")
    pieces, spark = in_pieces(flagged, ["doc_id", "held_out"], ends=True), documents.sparkSession
    met = met_words(pieces, but="held_out").checkpoint()
    counts = met.groupBy("part").applyInArrow(_slot_counts(settings.width), "slot long, words long, n long")
    counts = counts.groupBy("slot").agg(F.sum("words").alias("words"), F.sum("n").alias("n")).collect()
    total, known = sum(r.n for r in counts), sum(r.words for r in counts)
    mass = np.full(settings.width**2, 1e-30)
    for r in counts:
        mass[r.slot] += (r.n + 0.5 * r.words) / (total + 0.5 * (known + 1))
    mass[0] += 0.5 / (total + 0.5 * (known + 1))  # of the unseen
    shared = spark.sparkContext.broadcast(_fit(pieces, mass, settings))
    told = with_found(pieces, met, lambda words, n: [b"%d" % k for k in n.tolist()])
    return told.mapInArrow(_scorer(shared, total, known, settings), SCORED)
