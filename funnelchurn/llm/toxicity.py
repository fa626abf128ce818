"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model has a short vector for each, and the product of two terms'
vectors is the weight of their meeting in one text. So an insult can count for more beside the name
of a group than by itself. Terms are the words of a text and the beginnings of longer words, which
catch inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchurn.llm.hashing import span_hashes, word_spans
from funnelchurn.llm.scratch import Scratch

_BUCKETS = 1 << 18
#: Bytes of a word's beginning.
_STEM = 5


def hashed_terms(text: str) -> np.ndarray:
    """Distinct buckets of a text's words and their beginnings."""
    x = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = word_spans(x, letters=True)
    if not len(starts):
        return np.empty(0, np.int32)
    stems = span_hashes(x, starts, np.minimum(ends, starts + _STEM)) ^ np.uint64(1)
    both = np.concatenate([span_hashes(x, starts, ends), stems[ends - starts > _STEM]])
    return np.unique((both >> np.uint64(46)).astype(np.int32))


@dataclass
class FactorizationMachine:
    """Log-odds of the label: bias + weights of terms + products of their vectors."""

    terms: np.ndarray  # buckets that the model knows, ascending
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """Probability of the label for a text whose known terms have the positions ``found``."""
        v = self.vectors[found]
        pairs = 0.5 * float((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        z = self.bias + float(self.weights[found].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def fit(terms: np.ndarray, x: np.ndarray, y: np.ndarray, factors: int = 8, steps: int = 400,
        rate: float = 0.05, shrink: float = 1e-4, seed: int = 0) -> FactorizationMachine:
    """Fit by full gradient steps (Adam) on a 0/1 matrix ``x`` with a column for each term."""
    rng = np.random.default_rng(seed)
    x, y = x.astype(np.float32), y.astype(np.float32)
    p = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
         (rng.standard_normal((x.shape[1], factors)) * 0.01).astype(np.float32)]
    first, second = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, steps + 1):
        s = x @ p[2]
        z = p[0] + x @ p[1] + 0.5 * ((s ** 2).sum(axis=1) - x @ (p[2] ** 2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - y) / max(len(y), 1)
        gradients = [error.sum(keepdims=True), x.T @ error + shrink * p[1],
                     x.T @ (error[:, None] * s) - (x.T @ error)[:, None] * p[2] + shrink * p[2]]
        for a, g, m, v in zip(p, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            a -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(p[0][0]), p[1], p[2])


def _deviation(toxic: np.ndarray, n: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """How far ``toxic`` of ``n`` texts lie from the expected share, in standard deviations.

    Taken from the likelihoods, so that it also holds for terms that few texts have.
    """
    share = np.clip(share, 1e-3, 1 - 1e-3)
    part = np.clip(toxic / np.maximum(n, 1), 1e-6, 1 - 1e-6)
    return np.sqrt(np.maximum(2 * (toxic * np.log(part / share) + (n - toxic) * np.log(
        (1 - part) / (1 - share))), 0))


@dataclass
class LabelledTerms:
    """Which texts have which terms: one entry for each text and term, ordered by term."""

    labels: np.ndarray
    text: np.ndarray
    ends: np.ndarray  # of each term's entries

    def matrix(self, terms: np.ndarray) -> np.ndarray:
        """0/1 matrix of all texts with a column for each of the terms, given by position."""
        x = np.zeros((len(self.labels), len(terms)), np.float32)
        for column, term in enumerate(terms):
            x[self.text[self.ends[term - 1] if term else 0:self.ends[term]], column] = 1
        return x


def telling_pairs(found: LabelledTerms, share: np.ndarray, certainty: float,
                  block: int = 1024) -> np.ndarray:
    """For each term, how far its most telling meeting with another term goes beyond both.

    ``share`` is the toxic share of the texts with each term. A meeting tells something if its own
    share lies outside of both terms' shares. Terms without a meeting above ``certainty`` get 0.
    """
    best, toxic = np.zeros(len(share)), found.labels == 1
    for i in range(0, len(share), block):
        left = found.matrix(np.arange(i, min(i + block, len(share))))
        a = share[i:i + block, None]
        for j in range(i, len(share), block):
            right = left if i == j else found.matrix(np.arange(j, min(j + block, len(share))))
            b = share[None, j:j + block]
            n, bad = left.T @ right, left[toxic].T @ right[toxic]
            near = np.clip(bad / np.maximum(n, 1), np.minimum(a, b), np.maximum(a, b))
            far = _deviation(bad, n, near)
            for at, most in ((i, far.max(axis=1)), (j, far.max(axis=0))):
                best[at:at + block] = np.maximum(best[at:at + block], most)
    return np.where(best > certainty, best, 0)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.array(
                    [hashed_terms(t or "") for t in rows.column("text").to_pylist()],
                    pa.list_(pa.int32()))], ["label", "terms"])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, known_terms: int = 4096,
                   certainty: float = 4.0, pair_certainty: float = 6.5, pair_texts: int = 100
                   ) -> FactorizationMachine:
    """Learn from ``labels(doc_id, label)`` (1 toxic, 0 not) and the texts of ``docs``.

    At most ``sample`` labelled rows are used, half of them toxic where there are enough, chosen by a
    hash of their ids. A term enters the model if its texts are toxic more or less often than others by
    ``certainty`` standard deviations, or if its meeting with another term differs from what either
    shows alone by ``pair_certainty`` (there are far more pairs than terms, so chance goes further).
    Meetings are counted among the former and all terms that at least ``pair_texts`` of the sample's
    texts have. The ``known_terms`` surest terms enter at most. Null labels are left out; without any
    labels the model scores every text alike.
    """
    scratch = Scratch(docs.sparkSession)
    usable = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    picked = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(sample // 2) for value in (0, 1)]
    chosen = scratch.table(picked[0].union(picked[1]), "chosen")
    found = scratch.table(docs.select("doc_id", "text").join(chosen, "doc_id").select(
        "label", "text").mapInArrow(_terms, "label int, terms array<int>"), "terms")
    share = found.agg(F.avg("label")).first()[0] or 0.0
    counts = found.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("label").alias("bad")).toArrow().sort_by("term")
    term, n, bad = (counts[c].to_numpy() for c in ("term", "n", "bad"))  # _BUCKETS rows at most
    alone = _deviation(bad, n, share)
    candidate = (alone > certainty) | (n >= pair_texts)
    term, n, bad, alone = (a[candidate] for a in (term, n, bad, alone))
    wanted = np.zeros(_BUCKETS, bool)
    wanted[term] = True

    def among_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.array(t, np.int32) for t in batch.column("terms").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([t[wanted[t]] for t in lists],
                                                 pa.list_(pa.int32()))], ["label", "terms"])

    texts = found.mapInArrow(among_wanted, "label int, terms array<int>").toArrow()
    scratch.drop("chosen", "terms")
    sizes = np.array([len(t) for t in texts["terms"]], np.int64)
    order = np.argsort(pc.list_flatten(texts["terms"]).to_numpy(), kind="stable")
    incidence = LabelledTerms(texts["label"].to_numpy(), np.repeat(
        np.arange(len(sizes), dtype=np.int32), sizes)[order], np.cumsum(n))
    sure = np.maximum(np.where(alone > certainty, alone, 0),
                      telling_pairs(incidence, bad / n, pair_certainty))
    kept = np.sort(np.lexsort((term, -sure))[:min(known_terms, np.count_nonzero(sure))])
    return fit(term[kept], incidence.matrix(kept), incidence.labels)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each row of ``docs``.

    Only the text is looked at. Null and empty texts get the score of a text without known terms;
    repeated rows get equal scores; other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        place = np.full(_BUCKETS, -1, np.int32)
        place[own.terms] = np.arange(len(own.terms))
        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                found = place[hashed_terms(text or "")]
                scores.append(own.score(found[found >= 0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, score double")
