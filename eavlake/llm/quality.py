"""Document quality from weak labels: heuristic labellers, their estimated accuracies, and a hashed linear scorer."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD, ABSTAIN = 1, 0, -1
SYMBOLS = b"#$%&*+<=>@[]^_`{|}~\\"
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(b"a and by el en de das dem den der des die du est et for from im in is la le les los mit of on "
                           b"pour que qui sich that the this to un una und una was with y zu".split())
UPPER, LETTERS = string.ascii_uppercase.encode(), string.ascii_letters.encode()

FEATURES = 1024
# Below even odds: dropping a good text costs more than keeping a bad one.
KEEP_FROM = 0.3
# Byte classes of the scorer: letters by case, digits, spaces, other bytes (non-ASCII) and each symbol of its own.
CLASSES = bytes(65 if 65 <= b < 91 else 97 if 97 <= b < 123 or b > 127 else 48 if 48 <= b < 58 else 32 if b < 33 else b
                for b in range(256))


def distinct_pairs(words: list[bytes]) -> float:
    """Share of neighbouring word pairs that are distinct: low in repetitive texts."""
    return len(set(zip(words, words[1:], strict=False))) / max(1, len(words) - 1)


def votes(data: bytes | None) -> list[int]:
    """What each heuristic says of a UTF-8 text: good, bad or no opinion."""
    words = data.split() if data else []
    if not words:
        return [BAD] * 6
    share = lambda chars: 1 - len(data.translate(None, chars)) / len(data)
    judge = lambda value, good, bad: GOOD if value <= good else BAD if value >= bad else ABSTAIN
    bare = sum(not w.strip(SYMBOLS) for w in words) / len(words)
    common = len(FUNCTION_WORDS.intersection(words))
    again = sum(map(eq, words, islice(words, 1, None))) / len(words)
    return [
        judge(share(SYMBOLS), 0.01, 0.05),
        judge(share(UPPER) / max(share(LETTERS), 0.01), 0.15, 0.5),
        judge(1 - distinct_pairs(words), 0.4, 0.7) if len(words) >= 8 else ABSTAIN,
        judge(again, 0.05, 0.3),
        judge(bare, 0.02, 0.15),
        judge(-common, -5, -1) if len(words) >= 20 else ABSTAIN,
    ]


def features(data: bytes | None) -> np.ndarray:
    """Hashed features of a text: shares of byte-class trigrams, and how repetitive the words are."""
    found = np.zeros(FEATURES, np.float32)
    if data and len(data) > 2:
        codes = np.frombuffer(data.translate(CLASSES), np.uint8)
        for start in range(0, len(codes) - 2, 1 << 20):
            part = codes[start:start + (1 << 20) + 2].astype(np.uint32)
            slots = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(22)
            found += np.bincount(slots, minlength=FEATURES)
        found /= np.linalg.norm(found)
    words = data.split() if data else []
    slot = int(10 * distinct_pairs(words)) if len(words) >= 8 else 11
    found[slot * 2654435761 % FEATURES] += 1
    return found


def labeller_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns: the share of good texts, and each labeller's
    probability of a right vote on bad and on good texts (rows), given that it votes.
    """
    prior, right = 0.8, np.full((2, patterns.shape[1]), 0.8)
    for _ in range(rounds):
        good = posterior(patterns, prior, right)
        weight = np.stack([(1 - good) * counts, good * counts])
        prior = (weight[1].sum() + 8) / (counts.sum() + 10)
        for label in (BAD, GOOD):
            voted, agreed = weight[label] @ (patterns != ABSTAIN), weight[label] @ (patterns == label)
            right[label] = (agreed + 8) / (voted + 10)
    return prior, right


def posterior(patterns: np.ndarray, prior: float, right: np.ndarray) -> np.ndarray:
    """Probability that a text with these votes is good."""
    log_odds = np.log(prior / (1 - prior))
    log_odds += ((patterns == GOOD) * np.log(right[1] / (1 - right[0])) + (patterns == BAD) * np.log((1 - right[1]) / right[0])).sum(1)
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit_scorer(rows: np.ndarray, target: np.ndarray, steps: int = 1000, rate: float = 20.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one being the intercept."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights, pace = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    for _ in range(steps if len(rows) else 0):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) - target
        pace = 0.9 * pace - rate * 0.1 * (error @ rows / len(rows) + decay * weights)
        weights += pace
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer with what was learnt about the labellers."""

    weights: np.ndarray
    prior: float
    accuracies: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that a text is good; null, empty and blank texts get zero."""
        weights = self.weights

        def batch(texts: pd.Series) -> pd.Series:
            logits = [features(t) @ weights[:-1] + weights[-1] if t and not t.isspace() else -np.inf for t in texts]
            return pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -700, 700))), dtype="float64").where(np.isfinite(logits), 0.0)

        return F.pandas_udf(batch, "double")(text.cast("binary"))


def fit_quality(docs: DataFrame, text: Column, sample_rows: int = 4000) -> QualityModel:
    """Learn a quality scorer from the documents themselves, without given labels.

    The labellers vote on every text; only the number of texts per vote pattern (at most 3 to the
    power of the number of labellers) reaches the driver, where expectation-maximisation weighs the
    labellers. Their posterior labels train the scorer on a sample of about ``sample_rows`` texts,
    never more than twice as many, chosen by hash. An empty table gives a scorer that is undecided.
    """
    vote = F.pandas_udf(lambda texts: pd.Series([votes(t) for t in texts]), "array<int>")
    texts = docs.select(text.cast("binary").alias("text"))
    found = texts.select(vote("text").alias("votes")).groupBy("votes").agg(F.count("*").alias("n")).collect()
    if not found:
        return QualityModel(np.zeros(FEATURES + 1, np.float32), 0.5, np.full((2, 6), 0.5))
    patterns, counts = np.array([r.votes for r in found]), np.array([r.n for r in found], float)
    prior, right = labeller_accuracies(patterns, counts)
    one_in = max(1, round(counts.sum() / sample_rows))
    described = F.pandas_udf(lambda texts: pd.Series([features(t).tobytes() for t in texts]), "binary")
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith("map")])
    sample = docs.select(text.cast("binary").alias("text"), row_hash.alias("h")).where(F.pmod("h", F.lit(one_in)) == 0)
    rows = sample.limit(2 * sample_rows).select(vote("text").alias("votes"), described("text").alias("x")).collect()
    matrix = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(len(rows), FEATURES)
    target = posterior(np.array([r.votes for r in rows]).reshape(len(rows), patterns.shape[1]), prior, right)
    return QualityModel(fit_scorer(matrix, target), prior, right)
