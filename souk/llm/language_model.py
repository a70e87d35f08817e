"""Scoring texts by a hashed maximum-entropy language model.

Every word belongs to a class: each of the most frequent words is one of its own,
the others share classes by their last letters. The probability of a word is that
of its class after the words before it, a softmax over hashed features, times that
of the word within its class, from its count. One more class says that the word
before is repeated. Features are the last word, the word before it, both together,
and the classes of the last three words.

The weights are learned by gradient updates: in each round, every task goes over
its texts from the same weights, and the changes are averaged per feature. Word
counts stay a distributed table of any size; only the most frequent words travel
with the weights, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.words import mix, word_spans
from souk.session import stored

#: Classes: the repeated word, frequent words, and endings; and rows of the weight table.
FREQUENT, ENDINGS, BUCKETS = 15, 16, 1 << 15
CLASSES = 1 + FREQUENT + ENDINGS
#: Words whose counts travel with the weights.
HEAD_WORDS = 65_536
#: Training words per task and round, and tokens per gradient step.
TASK_WORDS, STEP = 2_000_000, 32_768
#: The least probability of a class is this share of an even one.
FLOOR = 1e-4
#: Stands for the end of a text, and for what is before its start.
END = np.uint64(1)
_SLICES = 32


@dataclass
class Tokens:
    """The words of several texts, each text followed by ``END``."""

    words: np.ndarray
    ending: np.ndarray
    place: np.ndarray
    ends: np.ndarray

    def back(self, steps: int, values: np.ndarray, outside: int) -> np.ndarray:
        """What stands ``steps`` tokens before each; ``outside`` before the start of its text."""
        out = np.full(len(values), outside, values.dtype)
        out[steps:] = np.where(self.place[steps:] >= steps, values[:-steps], outside)
        return out

    def repeats(self) -> np.ndarray:
        """Whether each token repeats the word before it."""
        return (self.place > 0) & (self.words == self.back(1, self.words, END))


def read_tokens(texts: pd.Series, chunk: int = 1 << 20) -> Iterator[Tokens]:
    """The texts' tokens in groups of about ``chunk`` bytes; a null text has its ``END`` only."""
    group, size = [], 0
    for at, text in enumerate(texts, 1):
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= chunk or at == len(texts):
            yield _tokens(group)
            group, size = [], 0


def _tokens(group: list[bytes]) -> Tokens:
    raw = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
    found, starts, ends = word_spans(raw)
    held = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in group)])))
    at = np.arange(len(found)) + np.repeat(np.arange(len(group)), held)
    words, ending = np.full(len(found) + len(group), END), np.zeros(len(found) + len(group), np.uint64)
    words[at] = np.where(found == END, END + np.uint64(1), found)
    before = np.where(ends - starts > 1, raw[ends - 2] if len(ends) else 0, 0)
    # A-Z and a-z differ in one bit, which is left out.
    letters = np.stack([before, raw[ends - 1]]).astype(np.uint64) & np.uint64(0xDF)
    ending[at] = mix(letters[0] << np.uint64(8) | letters[1]) % np.uint64(ENDINGS)
    last = np.cumsum(held + 1) - 1
    return Tokens(words, ending.astype(np.int8), np.arange(len(words)) - np.repeat(last - held, held + 1), last)


@dataclass
class Head:
    """The most frequent words by hash, with their counts; the first ``FREQUENT`` by count have a class each."""

    words: np.ndarray
    counts: np.ndarray
    own_class: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's place, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def classes(self, tokens: Tokens, at: np.ndarray) -> np.ndarray:
        own = np.append(self.own_class, 0)[at]
        return np.where(own > 0, own, 1 + FREQUENT + tokens.ending)


def features(tokens: Tokens, classes: np.ndarray) -> np.ndarray:
    """The rows of the weight table that speak for each token."""
    last, second = (tokens.back(steps, tokens.words, END) for steps in (1, 2))
    kinds = sum(tokens.back(steps, classes, 0).astype(np.uint64) << np.uint64(8 * steps) for steps in (1, 2, 3))
    keys = [last, second, last * np.uint64(31) + second, kinds]
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.stack([mix(key + np.uint64(0x9E3779B97F4A7C15 * (i + 1) % 2**64)) >> shift for i, key in enumerate(keys)]).astype(np.int32)


@dataclass
class Weights:
    """A row of class weights per bucket, the squares of their past gradients, and each class's own weight."""

    table: np.ndarray
    squares: np.ndarray
    bias: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """The probability of each class per token; ``rows`` has a line per feature."""
        scores = self.table[rows[0]]
        for row in rows[1:]:
            scores += self.table[row]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (1 - FLOOR) / scores.sum(axis=1, keepdims=True)
        scores += FLOOR / CLASSES
        return scores

    def step(self, rows: np.ndarray, outcome: np.ndarray, rate: float) -> None:
        """One gradient update from some tokens and their classes."""
        wrong = self.chances(rows)
        wrong[np.arange(len(outcome)), outcome] -= 1
        touched, where = np.unique(rows, return_inverse=True)
        where = where.reshape(rows.shape)
        gradient = np.stack([sum(np.bincount(at, column, len(touched)) for at in where)
                             for column in np.ascontiguousarray(wrong.T)], axis=1)
        self.squares[touched] += (gradient**2).mean(axis=1)
        self.table[touched] -= rate * gradient / np.sqrt(self.squares[touched, None])


@dataclass
class LanguageModel:
    """``counts`` (``word``, ``n``) of all training words, their total and number, and what every task needs."""

    counts: DataFrame
    tokens: int
    words: int
    sent: Broadcast


def _known_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``word``, ``ending`` and ``n`` of all tokens in the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tokens in read_tokens(batch["text"], 1 << 22):
                words, first, n = np.unique(tokens.words, return_index=True, return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "ending": tokens.ending[first], "n": n})

    return docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word long, ending byte, n long").groupBy(
        "word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _learned(docs: DataFrame, text_col: str, head: Head, weights: Weights, tasks: int, rate: float) -> Weights:
    """The weights after one round over ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast((head, weights))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, old = sent.value
        new = Weights(old.table.copy(), old.squares.copy(), old.bias)
        held, size = [], 0
        for batch in batches:
            for tokens in read_tokens(batch["text"]):
                classes = head.classes(tokens, head.find(tokens.words))
                outcome = np.where(tokens.repeats(), 0, classes)
                held.append((features(tokens, classes), outcome))
                size += len(outcome)
                if size >= STEP:
                    rows, outcome = np.concatenate([x for x, _ in held], axis=1), np.concatenate([x for _, x in held])
                    for at in range(0, size, STEP):
                        new.step(rows[:, at:at + STEP], outcome[at:at + STEP], rate)
                    held, size = [], 0
        if size:
            new.step(np.concatenate([x for x, _ in held], axis=1), np.concatenate([x for _, x in held]), rate)
        grown = new.squares - old.squares
        change = np.hstack([new.table - old.table, grown[:, None], (grown > 0)[:, None]]).astype(np.float32)
        yield pd.DataFrame({"part": range(_SLICES), "change": [x.tobytes() for x in np.split(change, _SLICES)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, change in zip(batch["part"], batch["change"], strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(change, np.float32)
        yield pd.DataFrame({"part": list(total), "change": [x.astype(np.float32).tobytes() for x in total.values()]})

    schema = "part int, change binary"
    changes = docs.select(F.col(text_col).alias("text")).coalesce(tasks).mapInPandas(learn, schema).repartition(
        min(tasks, _SLICES), "part").mapInPandas(add, schema).orderBy("part").collect()
    sent.destroy()
    if not changes:
        return weights
    change = np.frombuffer(b"".join(row["change"] for row in changes), np.float32).reshape(BUCKETS, -1)
    change = change[:, :-1] / np.maximum(change[:, -1:], 1)
    return Weights(weights.table + change[:, :-1], weights.squares + change[:, -1], weights.bias)


def fit_language_model(docs: DataFrame, rounds: int = 3, rate: float = 0.1,
                       text_col: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``: every token is counted and takes part in one gradient update.
    Each round goes over its own part of the texts, and together they go over all.

    Words are separated by ASCII blanks and compared with A-Z lower-cased; a null text is an empty one.
    """
    counts = stored(_known_words(docs, text_col), "word-counts")
    by_ending = np.zeros((2, ENDINGS))
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        by_ending[:, row["ending"]] = row["n"], row["words"]
    total, words = map(int, by_ending.sum(axis=1))

    top = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toPandas()
    frequent = top[:FREQUENT]
    np.subtract.at(by_ending, (slice(None), frequent["ending"].to_numpy(int)), np.stack([frequent["n"], np.ones(len(frequent))]))
    ranks = np.where(np.arange(len(top)) < FREQUENT, np.arange(1, len(top) + 1), 0)
    order = np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))
    head = Head(top["word"].to_numpy(np.int64).view(np.uint64)[order], top["n"].to_numpy(np.int64)[order], ranks[order])

    sizes = np.zeros(CLASSES)
    sizes[0], sizes[1:1 + len(frequent)], sizes[1 + FREQUENT:] = total / 100, frequent["n"], by_ending[0]
    weights = Weights(np.zeros((BUCKETS, CLASSES), np.float32), np.full(BUCKETS, 1e-6, np.float32),
                      np.log((sizes + 1) / (total + CLASSES)).astype(np.float32))
    tasks = max(1, total // rounds // TASK_WORDS)
    for turn in range(rounds if total else 0):
        part = docs.where(F.pmod(F.xxhash64(text_col), F.lit(rounds)) == turn)
        weights = _learned(part, text_col, head, weights, tasks, rate)
    # Within a class, a word has its count plus one, and all unknown words together have one.
    room = np.ones(CLASSES)
    room[1 + FREQUENT:] = by_ending.sum(axis=0) + 1
    return LanguageModel(counts.select("word", "n"), total, words, docs.sparkSession.sparkContext.broadcast((head, weights, np.log10(room))))


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens`` (with the end of the text), ``n_known`` (those that the
    model was trained on), ``base_score`` (the log10 probability by word counts alone, one added to each)
    and ``score`` (that by the model).

    A null text is scored as an empty one. Each row is scored by itself, also when rows or ids repeat or an
    id is null. Other columns are ignored.
    """
    sent, base_room = model.sent, np.log10(model.tokens + model.words + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, weights, room = sent.value
        for batch in batches:
            at = 0
            for tokens in read_tokens(batch["text"]):
                found = head.find(tokens.words)
                classes = head.classes(tokens, found)
                # Of words that are not at hand, the count is joined later.
                count = np.log10(np.append(head.counts, 0)[found] + 1)
                within = np.where(classes <= FREQUENT, 0, count - room[classes])
                repeats = tokens.repeats()
                rows, log = features(tokens, classes), np.empty(len(found))
                for first in range(0, len(found), STEP):
                    some = slice(first, first + STEP)
                    chances = weights.chances(rows[:, some])
                    own = chances[np.arange(len(chances)), classes[some]]
                    # A repeated word can come from its class as well, which is not counted if it is not at hand.
                    both = chances[:, 0] + own * (found[some] >= 0) * 10.0**within[some]
                    log[some] = np.log10(np.where(repeats[some], both, own))
                log += np.where(repeats, 0, within)

                texts = len(tokens.ends)
                owner = np.repeat(np.arange(texts), np.diff(tokens.ends, prepend=-1))
                rare = np.flatnonzero(found < 0)
                order = rare[np.lexsort((tokens.words[rare], owner[rare]))]
                starts = np.flatnonzero((np.diff(tokens.words[order], prepend=0) != 0) | (np.diff(owner[order], prepend=-1) != 0))
                cuts = np.searchsorted(owner[order[starts]], np.arange(1, texts))
                fresh = np.add.reduceat((~repeats[order]).astype(np.int64), starts) if len(starts) else starts
                yield pd.DataFrame({
                    **{c: batch[c].iloc[at:at + texts].to_numpy() for c in ("row", "id")},
                    "n_tokens": np.bincount(owner), "n_known": np.bincount(owner, found >= 0).astype(int),
                    "base_score": np.bincount(owner, count - base_room), "score": np.bincount(owner, log),
                    "words": np.split(tokens.words[order[starts]].view(np.int64), cuts),
                    "times": np.split(np.diff(np.append(starts, len(order))), cuts), "fresh": np.split(fresh, cuts)})
                at += texts

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string").alias("id"),
                           F.col(text_col).alias("text"))
    sums = ("n_tokens", "n_known", "base_score", "score")
    scored = stored(numbered.mapInPandas(
        score, "row long, id string, n_tokens long, n_known long, base_score double, score double, "
        "words array<long>, times array<long>, fresh array<long>"), "text-scores")
    # No word in this join has more than one in HEAD_WORDS of the training tokens.
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times", "fresh")).alias("held")).select(
        "row", "held.*").withColumnRenamed("words", "word").join(model.counts, "word")
    seen = F.log10(F.col("n") + 1)
    more = rare.select("row", F.lit(None).cast("string").alias("id"), F.lit(0).cast("long").alias("n_tokens"),
                       F.col("times").alias("n_known"), (F.col("times") * seen).alias("base_score"),
                       (F.col("fresh") * seen).alias("score"))
    return scored.select("row", "id", *sums).union(more).groupBy("row").agg(
        F.max("id").cast(docs.schema[id_col].dataType).alias(id_col), *[F.sum(c).alias(c) for c in sums]).drop("row")
