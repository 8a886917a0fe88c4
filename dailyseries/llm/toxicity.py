"""Toxicity scores from weak supervision.

Many weak voters (word lists, patterns, and words or word beginnings found in
labelled texts) look at a bounded sample of labelled documents, whose given label is one
more voter. A generative label model estimates how accurate each voter is and which
voters repeat each other, and gives every sampled document a probability of being toxic. A linear classifier
trained on those probabilities then scores whole texts in one pass.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import read

# Common insults and abuse, by language and kind.
LEXICONS = {
    "en_stupid": "idiot idiots moron morons stupid dumb imbecile dimwit fool foolish brainless halfwit dunce",
    "en_worthless": "worthless useless pathetic loser losers failure trash garbage rubbish scum filth vermin",
    "en_contempt": "disgusting clown clowns ugly repulsive revolting creep freak pig swine rat coward liar",
    "en_vulgar": "shit bullshit fuck fucking fucker bitch bastard asshole crap damn dick prick",
    "en_threat": "kill die hang strangle choke suffer burn",
    "fr": "idiot idiote imbécile stupide crétin débile minable nul ordure salaud salope connard merde dégoûtant",
    "de": "idiot dumm dummkopf blöd trottel versager abschaum müll arschloch scheiße widerlich wertlos drecksau",
    "es": "idiota imbécil estúpido estúpida tonto basura escoria inútil patético asqueroso mierda cabrón perdedor",
}
PATTERNS = {
    "addressed": re.compile(r"\b(?:you|tu|du|vous|eres)\W+(?:\w+\W+){0,3}(?:idiot|moron|loser|fool|trash|scum)"),
    "shouting": re.compile(r"!{2,}"),
    "masked": re.compile(r"\b[a-z]+[*@#$]{2,}[a-z]*\b"),
}
WORD = re.compile(r"\w+")
BEGINNINGS = (3, 5, 7)  # letters of a word's beginning that count as a feature
TOGETHER = 0.5  # correlation within the classes from which voters share a vote
CACHE = 300_000  # words whose features a task remembers


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its beginnings."""
    found = [zlib.crc32(b"=" + word.encode("utf-8", "replace"))]
    return found + [zlib.crc32(word[:n].encode("utf-8", "replace")) for n in BEGINNINGS if len(word) > n]


def fixed_votes(text: str, words: Counter) -> list[int]:
    """Hits of each word list, then of each pattern."""
    lists = [sum(words[w] for w in group.split()) for group in LEXICONS.values()]
    return lists + [sum(1 for _ in p.finditer(text)) for p in PATTERNS.values()]


def percent(hits: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """Hits per hundred words, at most one: repeating a word adds little."""
    return np.minimum(100 * hits / np.maximum(words, 1), 1)


@dataclass
class Model:
    """Weights over hits per hundred words: of the fixed voters, then of the found features."""

    columns: dict[int, int]
    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of toxicity of each text; null and empty texts get the bias alone."""
        cache: dict[str, list[int]] = {}
        fixed = len(LEXICONS) + len(PATTERNS)
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            text = (text or "").lower()
            words = Counter(WORD.findall(text))
            hits = np.zeros(len(self.weights))
            hits[:fixed] = fixed_votes(text, words)
            for word, count in words.items():
                at = cache.get(word)
                if at is None:
                    if len(cache) >= CACHE:
                        cache.clear()
                    at = cache[word] = [self.columns[f] for f in features(word) if f in self.columns]
                for column in at:
                    hits[column] += count
            z = self.bias + float(percent(hits, words.total()) @ self.weights)
            out[i] = 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))
        return out


def label_model(votes: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Probability that each row is positive, from 0/1 votes none of which is the truth.

    Expectation-maximisation: how often each voter fires in either class is estimated from
    how the voters agree, the first one's too, which only says where to start. Voters that
    still go together within the classes share one vote between them, so that several forms
    of one hint aren't taken for several hints.
    """
    belief = 0.05 + 0.9 * votes[:, 0]
    share = np.ones(votes.shape[1])
    for step in range(rounds):
        mass = np.array([1 - belief, belief])
        rate = (mass @ votes + 0.1) / (mass.sum(axis=1, keepdims=True) + 1)
        if step % 10 == 5:
            rest = votes - (rate[0] + belief[:, None] * (rate[1] - rate[0]))
            size = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            together = (rest.T @ rest) / np.outer(size, size)
            share = 1 / np.where(together >= TOGETHER, together, 0).sum(axis=1).clip(1)
        hit, miss = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        prior = np.log(belief.mean() / (1 - belief.mean()))
        odds = prior + votes @ (hit * share) + (1 - votes) @ (miss * share)
        belief = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return belief


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on soft labels, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000, found: int = 200) -> Model:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (1 or 0; rows with null in either are ignored).
    At most ``found`` features of the labelled texts become voters. Without both
    classes in the sample only the word lists count.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch["toxic"], batch["text"]):
                text = (text or "").lower()
                words = Counter(WORD.findall(text))
                counts: Counter = Counter()
                for word, n in words.items():
                    for f in features(word):
                        counts[f] += n
                ids = np.fromiter(counts, np.uint32, len(counts)).tobytes()
                times = np.fromiter(counts.values(), np.uint32, len(counts)).clip(0, 65535).astype(np.uint16)
                rows.append((toxic, words.total(), fixed_votes(text, words), ids, times.tobytes()))
            yield pd.DataFrame(rows, columns=["toxic", "words", "fixed", "ids", "times"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    got = rows.mapInPandas(run, "toxic int, words long, fixed array<int>, ids binary, times binary").collect()
    fixed_count = len(LEXICONS) + len(PATTERNS)
    if len({r["toxic"] for r in got}) < 2:
        weights = np.repeat([2.0, 0.0], [len(LEXICONS), len(PATTERNS)])
        return Model({}, weights, -2.0)
    toxic = np.array([r["toxic"] for r in got], float)
    words = np.array([r["words"] for r in got])
    fixed = np.array([r["fixed"] for r in got], float)
    ids = np.concatenate([np.frombuffer(r["ids"], np.uint32) for r in got])
    row = np.repeat(np.arange(len(got)), [len(r["ids"]) // 4 for r in got])
    times = np.concatenate([np.frombuffer(r["times"], np.uint16) for r in got])
    names, at = np.unique(ids, return_inverse=True)
    seen, bad = np.bincount(at), np.bincount(at, toxic[row])
    rate = toxic.mean()
    surprise = (bad - seen * rate) / np.sqrt(seen * rate * (1 - rate))
    surprise[(seen < 4) | (surprise < 4)] = 0
    best = np.argsort(-surprise, kind="stable")[:found]
    best = best[surprise[best] > 0]
    column = np.full(len(names), -1)
    column[best] = np.arange(len(best))
    use = column[at] >= 0
    counts = np.zeros((len(got), len(best)))
    counts[row[use], column[at[use]]] = times[use]
    hits = np.hstack([fixed, counts])
    belief = label_model(np.hstack([toxic[:, None], hits > 0]).astype(float))
    weights, bias = logistic(percent(hits, words[:, None]), belief)
    columns = {int(names[b]): fixed_count + i for i, b in enumerate(best)}
    return Model(columns, weights, bias)


def scorer(model: Model) -> Callable[[Column], Column]:
    """A function from a text column to its toxicity, from 0 to 1. Only the text goes to Python."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch))

    return run


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels a model may learn from; every fifth document is held out."""
    return labels.where(~held_out("doc_id", 5, 0))


def held_out(column: str, parts: int, part: int):
    """Whether a document belongs to the part of the corpus kept from training."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts == part, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below one half."""
    model = fit(docs, training_labels(labels))
    return docs.where(scorer(model)("text") < 0.5)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = fit(docs, training_labels(read(spark, data_dir, "labels")))
    scored = docs.select("doc_id", scorer(model)("text").alias("toxicity"))
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
