"""Language-model scores of documents by masked pseudo-likelihood.

A small network predicts every word from the two words before and the two after it; the sum of the
log-probabilities scores the document. The network predicts the class of a word, a hash of it; counts
of all words of the corpus say how likely the word is within its class.
The network is trained on the whole corpus: every task trains on words of its own documents, and the
parameters of all tasks are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchurn.llm.hashing import word_hashes
from funnelchurn.llm.scratch import Scratch

#: Class 0 stands for what lies beyond a text's ends.
CLASSES = 256
HIDDEN = 32
#: Classes are predicted in two steps, first one of 16 groups and then one of its 16 classes. The
#: probabilities of all classes add up to 1, at an eighth of the work.
_GROUP = 16
_SIDE = 2
_CONTEXT = np.array([o for o in range(-_SIDE, _SIDE + 1) if o])
_STEP = 4096
#: Occurrences that each class sets aside for a word that the corpus doesn't have.
_UNSEEN = 0.5


def _softmax(z: np.ndarray) -> np.ndarray:
    """Turn rows of logits into probabilities, in place."""
    np.exp(z, out=z)
    z /= z @ np.ones((z.shape[1], 1), np.float32)
    return z


def _sums_by_row(near: np.ndarray, back: np.ndarray, size: int) -> np.ndarray:
    """Add up for each of ``size`` rows the values of ``back`` at whose places it stands in ``near``.

    Small products with 0/1 matrices of 32 columns each do this faster than adding row by row.
    """
    order = np.argsort(near.astype(np.uint16), kind="stable")
    near = near[order]
    values = back.take(order // len(_CONTEXT), axis=0)
    chosen = np.zeros((len(near), 32), np.float32)
    chosen[np.arange(len(near)), near % 32] = 1
    out = np.zeros((size, back.shape[1]), np.float32)
    ends = np.searchsorted(near, np.arange(0, size + 1, 32)).tolist()
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        np.matmul(chosen[a:b].T, values[a:b], out=out[32 * i:32 * i + 32])
    return out


class WindowNetwork:
    """p(word | neighbours) = p(group | hidden) p(class | group, hidden), both by softmax.

    hidden = tanh(sum of neighbours' vectors + shift)
    """

    shapes = ((len(_CONTEXT) * CLASSES, HIDDEN), (HIDDEN,),
              (HIDDEN, CLASSES // _GROUP), (CLASSES // _GROUP,),
              (CLASSES // _GROUP, HIDDEN, _GROUP), (CLASSES // _GROUP, _GROUP))

    def __init__(self, flat: np.ndarray):
        ends = np.cumsum([int(np.prod(s)) for s in self.shapes])
        self.flat = flat.astype(np.float32)
        self.inputs, self.shift, self.groups, self.group_bias, self.members, self.member_bias = (
            part.reshape(shape) for part, shape in zip(np.split(self.flat, ends[:-1]), self.shapes))

    @classmethod
    def new(cls, seed: int = 0) -> WindowNetwork:
        size = sum(int(np.prod(s)) for s in cls.shapes)
        return cls(np.random.default_rng(seed).standard_normal(size) * 0.05)

    def _forward(self, padded: np.ndarray, at: np.ndarray):
        """For places ordered by group: neighbours' rows, hidden values, stretches of equal group,
        and the probabilities of all groups and of the own group's classes."""
        near = padded[at[:, None] + _CONTEXT] + np.arange(len(_CONTEXT)) * CLASSES
        hidden = self.inputs.take(near[:, 0], axis=0)
        for i in range(1, len(_CONTEXT)):
            hidden += self.inputs.take(near[:, i], axis=0)
        hidden += self.shift
        np.tanh(hidden, out=hidden)
        group = padded[at] // _GROUP
        ends = np.searchsorted(group, np.arange(CLASSES // _GROUP + 1)).tolist()
        stretches = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        z = self.member_bias[group]
        for g, rows in stretches:
            z[rows] += hidden[rows] @ self.members[g]
        return near, hidden, stretches, _softmax(hidden @ self.groups + self.group_bias), _softmax(z)

    def log_probabilities(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For the words at the given places of a class sequence with margins."""
        out = np.empty(len(at), np.float32)
        for i in range(0, len(at), _STEP):
            part = at[i:i + _STEP]
            order = np.argsort(padded[part].astype(np.uint8), kind="stable")
            own, row = padded[part[order]], np.arange(len(part))
            *_, group, member = self._forward(padded, part[order])
            out[i + order] = np.log(group[row, own // _GROUP]) + np.log(member[row, own % _GROUP])
        return out

    def train(self, padded: np.ndarray, at: np.ndarray, memory: list[np.ndarray], rate: float
              ) -> None:
        """One step of gradient descent with a rate of its own for each parameter (Adagrad)."""
        at = at[np.argsort(padded[at].astype(np.uint8), kind="stable")]
        own, row = padded[at], np.arange(len(at))
        near, hidden, stretches, group, member = self._forward(padded, at)
        group[row, own // _GROUP] -= 1
        member[row, own % _GROUP] -= 1
        group /= len(at)
        member /= len(at)
        back = group @ self.groups.T
        members, member_bias = np.zeros_like(self.members), np.zeros_like(self.member_bias)
        for g, rows in stretches:
            back[rows] += member[rows] @ self.members[g].T
            members[g] = hidden[rows].T @ member[rows]
            member_bias[g] = np.ones(rows.stop - rows.start, np.float32) @ member[rows]
        back *= 1 - hidden ** 2
        inputs = _sums_by_row(near.ravel(), back, len(self.inputs))
        gradients = (inputs, back.sum(axis=0), hidden.T @ group, group.sum(axis=0), members,
                     member_bias)
        parameters = (self.inputs, self.shift, self.groups, self.group_bias, self.members,
                      self.member_bias)
        for p, g, m in zip(parameters, gradients, memory):
            m += g * g
            p -= rate * g / (np.sqrt(m) + 1e-6)


@dataclass
class LanguageModel:
    """p(word | neighbours) = p(class | neighbours) p(word | class)."""

    network: WindowNetwork
    words: DataFrame  # word (its fingerprint), class, n (occurrences in the corpus)


def _classes(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(CLASSES - 1)).astype(np.int64) + 1


def word_classes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all words, with margins between texts; places of the words; words by text; the
    words' fingerprints."""
    words = [word_hashes(text or "") for text in texts]
    sizes, every = np.array([len(w) for w in words], np.int64), np.concatenate(words)
    at = np.arange(len(every)) + _SIDE * (1 + np.repeat(np.arange(len(words)), sizes))
    padded = np.zeros(len(every) + _SIDE * (len(words) + 1), np.int64)
    padded[at] = _classes(every)
    return padded, at, sizes, every


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (fingerprint), ``class`` and ``n`` for each distinct word of the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                words, n = np.unique(np.concatenate(
                    [word_hashes(t or "") for t in
                     batch.column("text").slice(start, 2000).to_pylist()]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(_classes(words)), pa.array(n)],
                    ["word", "class", "n"])

    return docs.select("text").mapInArrow(run, "word long, class long, n long").groupBy(
        "word", "class").agg(F.sum("n").alias("n"))


def _trainer(flat: np.ndarray, round_: int, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, used = WindowNetwork(flat), 0
        memory = [np.zeros(s, np.float32) for s in net.shapes]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                padded, at, *_ = word_classes(
                    batch.column("text").slice(start, 500).to_pylist())
                at = np.random.default_rng([round_, len(at)]).permutation(at)
                for i in range(0, len(at), 1024):
                    net.train(padded, at[i:i + 1024], memory, rate)
                used += len(at)
        if used:
            yield pa.RecordBatch.from_arrays(
                [pa.array([used], pa.int64()), pa.array([net.flat], pa.list_(pa.float32()))],
                ["used", "flat"])
    return run


def _fit(docs: DataFrame, rounds: int, rate: float) -> WindowNetwork:
    """Train on every word of every text in each round.

    What the tasks send is one set of parameters each, summed up by Spark with the number of words as
    weight. A corpus without words leaves the network as it began.
    """
    net = WindowNetwork.new()
    for round_ in range(rounds):
        trained = docs.select("text").mapInArrow(
            _trainer(net.flat, round_, rate), "used long, flat array<float>")
        mean = trained.select("used", F.posexplode("flat").alias("place", "value")).groupBy(
            "place").agg((F.sum(F.col("value") * F.col("used")) / F.sum("used")).alias("value"))
        rows = mean.toPandas()
        if len(rows):
            net = WindowNetwork(rows.sort_values("place")["value"].to_numpy())
    return net


def train_network(docs: DataFrame, rounds: int = 2, rate: float = 0.05) -> LanguageModel:
    """A network trained on the texts of ``docs``, with the counts of their words."""
    return LanguageModel(_fit(docs, rounds, rate), Scratch(docs.sparkSession).table(
        count_words(docs), "words"))


def score_documents(docs: DataFrame, model: LanguageModel, frequent: int = 1 << 18) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (sum over all words) and ``mean_log_likelihood``.

    A word that the model's corpus doesn't have counts as half an occurrence in its class. Words with
    more than one in ``frequent`` of all occurrences, which are fewer than ``frequent``, are looked up
    in a table that every task has; the others are joined.

    Null and wordless texts have a sum of 0 and a null mean. Repeated rows get equal scores; other
    columns are ignored; an empty table gives no rows.
    """
    rows, scratch = docs.select("doc_id", "text"), Scratch(docs.sparkSession)
    sizes = np.full(CLASSES, _UNSEEN)
    for row in model.words.groupBy("class").agg(F.sum("n").alias("n")).collect():
        sizes[row["class"]] += row["n"]
    least = int((sizes - _UNSEEN).sum()) // frequent
    common = model.words.where(F.col("n") > least).select("word", "n").toArrow().sort_by("word")
    shared = docs.sparkSession.sparkContext.broadcast((
        model.network.flat, np.log(sizes), common["word"].to_numpy(),
        np.log(common["n"].to_numpy())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, log_sizes, known, log_counts = shared.value
        own = WindowNetwork(flat)
        known, log_counts = np.append(known, 0), np.append(log_counts, 0.0)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                padded, at, sizes, words = word_classes(part.column("text").to_pylist())
                words = words.view(np.int64)
                place = np.searchsorted(known[:-1], words)
                rare = (known[place] != words) | (place == len(known) - 1)
                logs = own.log_probabilities(padded, at) - log_sizes[padded[at]] + np.where(
                    rare, 0.0, log_counts[place])
                total = np.concatenate([[0.0], np.cumsum(logs)])
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], np.cumsum(rare)])[np.concatenate([[0], ends])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes),
                     pa.array(total[ends] - total[ends - sizes]),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words[rare]))],
                    ["doc_id", "n_words", "known", "rare"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = scratch.table(rows.mapInArrow(
        run, f"doc_id {id_type}, n_words long, known double, rare array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "scored")
    others = model.words.where(F.col("n") <= least).select("word", "n")
    joined = scored.select("row", F.explode("rare").alias("word")).join(others, "word", "left") \
        .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(_UNSEEN)))).alias("joined"))
    return scored.drop("rare").join(joined, "row", "left").select(
        "doc_id", "n_words", (F.col("known") + F.coalesce("joined", F.lit(0.0))).alias(
            "log_likelihood")).withColumn(
        "mean_log_likelihood", F.expr("try_divide(log_likelihood, n_words)"))
