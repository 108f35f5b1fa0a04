"""Log-bilinear language model over words, trained on the whole corpus.

Every word that occurs often enough has vectors of its own; the bound grows with the square root of
the corpus, so the vocabulary grows as well. The end of a text and all rarer words together are two
more entries of the vocabulary. An entry follows two others with a probability that grows with the
product of its vector and a linear prediction from theirs. Probabilities are normalised in two steps,
the class of the entry and the entry within its class, so a word costs about the square root of the
vocabulary and not all of it. A rare word also pays for its share of the rare words, by its count.

Vectors are fitted by noise-contrastive estimation. Each task trains a copy of them on all its texts,
and the copies are averaged, each entry by how often a task has seen it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import saved
from shoplens.llm.texts import flat_utf8, word_hashes
from shoplens.sources.tables import read_table

#: Words whose counts every task knows, at most, unless more have vectors; the counts of others are joined.
KNOWN_WORDS = 500_000
#: Occurrences that a word with its own vectors has at least: so many, and this share of the square root of all tokens.
LEAST_COUNT = 5
ROOT_SHARE = 1 / 50
VECTOR = 24
NOISE = 10
RATE = 0.05
#: Tokens between two updates of the vectors, at least.
BATCH = 1024
#: Tokens whose probabilities are computed together.
SCORED = 32_768
#: Entries in one row of a trained copy.
BLOCK = 64


@dataclass(frozen=True)
class WordModel:
    """Vectors of a vocabulary whose entries are numbered by class. `first` and `second` predict from
    the two entries before. `target` and `bias` belong to all entries and then to all classes; `chance` is their log
    frequency within the class and among the classes. Class k has the entries `starts[k]` to `starts[k + 1]`."""

    starts: np.ndarray
    chance: np.ndarray
    first: np.ndarray
    second: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def choices(self, entries: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """The choices that lead to `entries`, which are in ascending order: their rows, the rows of `target`
        to choose from, and the chosen ones. The first choice is the class of every entry."""
        size, classes = self.starts[-1], len(self.starts) - 1
        yield slice(0, len(entries)), slice(size, size + classes), np.searchsorted(self.starts, entries, "right") - 1
        cuts = np.searchsorted(entries, self.starts)
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.starts) > 1)):
            rows = slice(cuts[k], cuts[k + 1])
            yield rows, slice(self.starts[k], self.starts[k + 1]), entries[rows] - self.starts[k]

    def logs(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """log10 probability of each entry c after a and b."""
        found = np.empty(len(c))
        for begin in range(0, len(c), SCORED):
            order = begin + np.argsort(c[begin : begin + SCORED], kind="stable")
            predicted = self.first.take(a[order], 0) + self.second.take(b[order], 0)
            total = np.zeros(len(order))
            for rows, among, chosen in self.choices(c[order]):
                scores = predicted[rows] @ self.target[among].T
                scores += self.bias[among] + self.chance[among]
                scores -= scores.max(1, keepdims=True)
                total[rows] += scores[np.arange(len(chosen)), chosen]
                total[rows] -= np.log(np.exp(scores, out=scores).sum(1))
            found[order] = total / np.log(10)
        return found


def new_model(counts: np.ndarray, seed: int = 1) -> tuple[WordModel, np.ndarray]:
    """An untrained model, which gives every entry its frequency, and the number of each entry in it.

    Classes hold equal sums of the roots of the counts: frequent entries are in small classes."""
    order = np.argsort(-counts, kind="stable")
    n = counts[order] + 0.5
    until = np.cumsum(np.sqrt(n))
    classes = max(1, round(0.6 * sqrt(len(n))))
    starts = np.unique(((until - np.sqrt(n)) / until[-1] * classes).astype(int), return_index=True)[1]
    of_class = np.add.reduceat(n, starts)
    starts = np.append(starts, len(n))
    chance = np.log(np.concatenate([n / np.repeat(of_class, np.diff(starts)), of_class / n.sum()]))
    draw = np.random.default_rng(seed)
    first, second, target = (draw.normal(0, 0.1, (len(k), VECTOR)).astype(np.float32) for k in (n, n, chance))
    number = np.empty(len(n), np.int64)
    number[order] = np.arange(len(n))
    return WordModel(starts, chance.astype(np.float32), first, second, target, np.zeros(len(chance), np.float32)), number


class Trainer:
    """A copy of a model that learns from batches of three entries in a row. `seen` counts the
    entries and classes that were learned."""

    def __init__(self, model: WordModel, seed: int):
        weights = [w.copy() for w in (model.first, model.second, model.target, model.bias)]
        self.model = WordModel(model.starts, model.chance, *weights)
        self.weights, self.squares = weights, [np.ones_like(w) for w in weights]
        self.seen = np.zeros(len(model.target), np.int64)
        self.draw = np.random.default_rng(seed)
        self.batch = max(BATCH, len(model.first))
        self.until = np.cumsum(np.exp(model.chance, dtype=np.float64))

    def learn(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> None:
        for begin in range(0, len(c), self.batch):
            order = begin + np.argsort(c[begin : begin + self.batch], kind="stable")
            self._update(a[order], b[order], c[order])

    def _update(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> None:
        first, second, target, bias = self.weights
        predicted = first.take(a, 0) + second.take(b, 0)
        into = np.zeros_like(predicted)
        slopes, bias_slopes = np.zeros_like(target), np.zeros_like(bias)
        for rows, among, chosen in self.model.choices(c):
            # An entry is told from NOISE draws by frequency; all rows of one choice share them.
            low = self.until[among.start - 1] if among.start else 0.0
            drawn = low + self.draw.random(NOISE) * (self.until[among.stop - 1] - low)
            noise = np.clip(np.searchsorted(self.until, drawn, "right"), among.start, among.stop - 1)
            own, right = predicted[rows], target[among].take(chosen, 0)
            error = -_sigmoid(log(NOISE) - np.einsum("ij,ij->i", own, right) - bias[among][chosen])
            wrong = _sigmoid(own @ target[noise].T + bias[noise] - log(NOISE))
            into[rows] += error[:, None] * right + wrong @ target[noise]
            size = among.stop - among.start
            slopes[among] += _sums(chosen, error[:, None] * own, size)
            bias_slopes[among] += np.bincount(chosen, error, size)
            np.add.at(slopes, noise, wrong.T @ own)
            np.add.at(bias_slopes, noise, wrong.sum(0))
            self.seen[among] += np.bincount(chosen, minlength=size)
        found = [_sums(a, into, len(first)), _sums(b, into, len(second)), slopes, bias_slopes]
        for weight, square, slope in zip(self.weights, self.squares, found, strict=True):
            square += slope**2
            weight -= RATE * slope / np.sqrt(square)


def _sums(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that belong to each of `size` places."""
    cells = (at[:, None] * VECTOR + np.arange(VECTOR)).reshape(-1)
    return np.bincount(cells, rows.reshape(-1), size * VECTOR).reshape(size, VECTOR).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def count_words(texts: DataFrame) -> DataFrame:
    """`word` (its hash) and how often it occurs, `n`, over all rows of the one text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(word_hashes(*flat_utf8(batch.column(0)))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def known_words(counts: DataFrame, frequent: float) -> pd.DataFrame:
    """The most frequent words with their counts, in the order of their hashes: all words above a
    count that at most KNOWN_WORDS words reach, and all that occur `frequent` times. Steps of the count are a
    tenth of it at least."""
    step = F.floor(F.log("n") / np.log(1.1)).alias("step")
    steps = counts.groupBy(step).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).toPandas()
    steps = steps.sort_values("step", ascending=False)
    kept = steps[steps["words"].cumsum() <= KNOWN_WORDS]
    least = int(kept["least"].min()) if len(kept) else 2**62
    return counts.where(F.col("n") >= min(least, frequent)).toPandas().sort_values("word", ignore_index=True)


def entries_of(
    words: np.ndarray, firsts: np.ndarray, top: np.ndarray, number: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's entry after those of the two tokens before it, ends of texts included, and the text that
    the token belongs to. `number` has the entries of the words `top`, of all other words and of an end."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    found = np.full(len(words) + 3 * (len(firsts) - 1), number[-1])
    place = np.minimum(np.searchsorted(top, words), max(len(top) - 1, 0))
    found[np.arange(len(words)) + 3 * text + 2] = np.where(top[place] == words, number[place], number[-2]) if len(top) else number[-2]
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts) + 1)
    here = np.arange(len(text)) + 2 * (text + 1)
    return found[here - 2], found[here - 1], found[here], text


def fit_model(texts: DataFrame, model: WordModel, top: np.ndarray, number: np.ndarray) -> WordModel:
    """`model` trained on every token of the one text column, by one task per core."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((model, top, number))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, top, number = shared.value
        trainer = Trainer(model, TaskContext.get().partitionId())
        for batch in batches:
            trainer.learn(*entries_of(*word_hashes(*flat_utf8(batch.column(0))), top, number)[:3])
        size, seen = len(model.first), trainer.seen
        first, second, target, bias = trainer.weights
        into = np.zeros((len(target), 2 * VECTOR), np.float32)
        into[:size] = np.hstack([first, second])
        rows = np.hstack([into, target, bias[:, None], np.ones_like(bias)[:, None]]) * seen[:, None]
        for begin in range(0, len(rows) if seen.any() else 0, BLOCK):
            yield pa.RecordBatch.from_pydict({"block": [begin], "sums": [rows[begin : begin + BLOCK].reshape(-1).astype(np.float64)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"][:1], "sums": [np.sum(np.stack(rows["sums"].to_list()), axis=0)]})

    schema = "block long, sums array<double>"
    copies = texts.coalesce(context.defaultParallelism).mapInArrow(train, schema)
    found = copies.groupBy("block").applyInPandas(add, schema).toPandas()
    first, second, target, bias = (w.copy() for w in (model.first, model.second, model.target, model.bias))
    for begin, sums in zip(found["block"], found["sums"], strict=True):
        sums = np.reshape(sums, (-1, 3 * VECTOR + 2))
        at = begin + np.flatnonzero(sums[:, -1])
        means = sums[at - begin] / sums[at - begin, -1:]
        target[at], bias[at] = means[:, 2 * VECTOR : -2], means[:, -2]
        entry = at < len(first)
        first[at[entry]], second[at[entry]] = means[entry, :VECTOR], means[entry, VECTOR : 2 * VECTOR]
    return WordModel(model.starts, model.chance, first, second, target, bias)


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """`docs` without the text as a struct `row` with `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (smoothed unigram) and `score` (the model), both log10 probabilities of the text.

    Training reads the rows where `learn` holds. Tokens are words, A-Z in lower case, and one end per
    text; a null text has only the end. Without training rows every token has the same chance."""
    texts = docs.where(learn).select(text)
    counts = saved(count_words(texts))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    ends = texts.count()
    tokens, kinds = total["n"] + ends, total["v"] + (ends > 0)
    frequent = max(LEAST_COUNT, ROOT_SHARE * sqrt(tokens))
    known = known_words(counts, frequent)
    words, n = known["word"].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.int64)
    order = np.argsort(words)
    words, n = words[order], n[order]
    best = np.flatnonzero(n >= frequent)
    top, others = words[best], total["n"] - int(n[best].sum())
    model, number = new_model(np.append(n[best], [others, ends]))
    model = fit_model(texts, model, top, number)
    room = log10(tokens + 0.1 * (kinds + 1))
    other_room = log10(others + 0.1 * (total["v"] - len(best) + 1))
    shared = docs.sparkSession.sparkContext.broadcast((words, n, top, number, model))

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base: double, score: double, rare: array<long>>")
    def score(column: pa.Array) -> pa.Array:
        words, n, top, number, model = shared.value
        own, firsts = word_hashes(*flat_utf8(column))
        size = len(column)
        *tokens, text_of = entries_of(own, firsts, top, number)
        own_score = np.bincount(text_of, model.logs(*tokens), size)
        owner = np.repeat(np.arange(size), np.diff(firsts))
        place = np.minimum(np.searchsorted(words, own), max(len(words) - 1, 0))
        is_known = words[place] == own if len(words) else np.zeros(len(own), bool)
        logs = np.log10(n[place[is_known]] + 0.1)
        base = np.bincount(owner[is_known], logs, size) + log10(ends + 0.1)
        common = n[place[is_known]] >= frequent
        own_score += np.bincount(owner[is_known][~common], logs[~common], size)
        rare_words = np.diff(firsts) - np.bincount(owner[is_known][common], minlength=size)
        rare = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *np.bincount(owner[~is_known], minlength=size)]), pa.int32()), pa.array(own[~is_known].view(np.int64))
        )
        length = np.diff(firsts) + 1
        columns = [length, np.bincount(owner[is_known], minlength=size) + (ends > 0), base - length * room, own_score - rare_words * other_room]
        return pa.StructArray.from_arrays([*map(pa.array, columns), rare], names=["n_tokens", "n_known", "base", "score", "rare"])

    kept = F.struct(*[F.col(c) for c in docs.columns if c != text])
    scored = saved(docs.select(kept.alias("row"), F.monotonically_increasing_id().alias("place"), score(text).alias("s")))
    rare = scored.select("place", F.explode("s.rare").alias("word")).join(counts, "word", "left").groupBy("place")
    rare = rare.agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("logs"), F.count("n").alias("seen"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "place", "left").select(
        "row", "s.n_tokens", (F.col("s.n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("s.base") + logs).alias("base_score"), (F.col("s.score") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under the model and under word frequencies alone. A tenth of
    the documents, chosen by id, and those without id are held out of training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    documents = documents.withColumn("held_out", held_out)
    scored = score_texts(documents, ~F.col("held_out"))
    return scored.select("row.doc_id", "row.held_out", *scored.columns[1:])
