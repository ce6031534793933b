"""Quality and toxicity of documents by hierarchical empirical Bayes.

A logistic classifier over words and writing style gives each document its own
evidence. The expected share of bad documents is then summed up by host and by
section of a host. Sections are shrunk towards their host and hosts towards the
corpus, with beta priors estimated from all groups, so that sparse sites say
little. A document's verdict combines its evidence with its section's rate.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType
from pyspark.sql.window import Window

from gantry.llm.common import map_column, stage
from gantry.llm.shrinkage import beta_prior, shrunk_rate

WORD = re.compile(r"[^\W\d_]+")
SYMBOL = re.compile(r"[^\w\s.,;:'\"()!?-]")
TRAITS = ["bad", "toxic"]


def style(text: str, words: list[str]) -> list[float]:
    """Signs of junk: symbols, exclamation marks and capitals per letter word, and how often words repeat."""
    n = max(1, len(words))
    return [
        min(1.0, len(SYMBOL.findall(text)) / n),
        min(1.0, text.count("!") / n),
        sum(map(str.isupper, words)) / n,
        (1 - len(set(words)) / n) ** 4,
        1 / (1 + n / 10),
    ]


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over the presence of ``words`` and the style signs; one column of weights per trait."""

    words: dict[str, int]
    weights: np.ndarray
    offsets: np.ndarray

    def evidence(self, text: str | None) -> tuple[float, ...]:
        """Log-odds of each trait, before any prior; 0 for a text without words."""
        words = WORD.findall(text or "")
        if not words:
            return (0.0,) * len(TRAITS)
        present = [self.words[w] for w in self.words.keys() & set(map(str.lower, words))]
        signs = np.array(style(text, words))
        total = self.offsets + self.weights[present].sum(axis=0) + signs @ self.weights[len(self.words) :]
        return tuple(map(float, total))


def telling_words(found: list[set[str]], labels: np.ndarray, size: int) -> list[str]:
    """The words whose presence differs most between documents with and without a trait."""
    chosen: set[str] = set()
    everywhere = Counter(w for words in found for w in words)
    for trait in range(labels.shape[1]):
        has = labels[:, trait] == 1
        n, m = max(1, int(has.sum())), max(1, int((~has).sum()))
        within = Counter(w for words, yes in zip(found, has) if yes for w in words)
        scores = {}
        for word, total in everywhere.items():
            if total >= max(5, 0.005 * len(found)):
                k, share = within[word], total / (n + m)
                scores[word] = abs(k / n - (total - k) / m) / (share * (1 - share) * (1 / n + 1 / m) + 1e-9) ** 0.5
        chosen |= set(sorted(scores, key=lambda w: (-scores[w], w))[:size])
    return sorted(chosen)


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights (the last is the offset) by Newton's method, both classes weighing alike."""
    x = np.hstack([features, np.ones((len(features), 1))])
    share = target.mean()
    if share in (0.0, 1.0):
        return np.zeros(x.shape[1])
    balance = np.where(target == 1, 0.5 / share, 0.5 / (1 - share))
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (target - p)) - penalty @ weights
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def train_classifier(docs: DataFrame, labels: DataFrame, per_class: int = 1000, vocabulary: int = 400) -> Classifier:
    """Fit on at most ``per_class`` labelled texts of each combination of labels, drawn by a hash of the id.

    ``labels`` has ``doc_id, quality`` (1 is good) and ``toxic``. Only the
    distinct words and style signs of those texts reach the driver.
    """
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    order = Window.partitionBy("quality", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = known.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_class).drop("_rank")

    def worker():
        def describe(texts):
            rows = []
            for text in texts:
                words = WORD.findall(text or "")
                rows.append((sorted(set(map(str.lower, words))), style(text or "", words)))
            return rows

        return describe

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
    fields = {"words": ArrayType(StringType()), "signs": ArrayType(DoubleType())}
    rows = map_column(texts, "text", fields, worker).orderBy("doc_id").collect()
    signs = len(style("", []))
    if not rows:
        return Classifier({}, np.zeros((signs, len(TRAITS))), np.zeros(len(TRAITS)))
    found = [set(r.words) for r in rows]
    target = np.array([[1 - r.quality, r.toxic] for r in rows], float)
    words = {w: i for i, w in enumerate(telling_words(found, target, vocabulary))}
    features = np.zeros((len(rows), len(words) + signs))
    for i, (present, row) in enumerate(zip(found, rows)):
        features[i, [words[w] for w in words.keys() & present]] = 1
        features[i, len(words) :] = row.signs
    fitted = np.stack([fit_logistic(features, target[:, t]) for t in range(len(TRAITS))], axis=1)
    return Classifier(words, fitted[:-1], fitted[-1])


def logit(rate: Column) -> Column:
    rate = F.greatest(F.least(rate, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(rate / (1 - rate))


def section_rates(evidence: DataFrame, trait: str, host: str, section: str, prior: float) -> DataFrame:
    """``<host>, <section>, rate``: the shrunk share of documents with a trait in each section."""
    expected = 1 / (1 + F.exp(-(F.col(trait) + logit(F.lit(prior)))))
    sections = evidence.groupBy(host, section).agg(F.sum(expected).alias("hits"), F.count(F.lit(1)).alias("total"))
    hosts = sections.groupBy(host).agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    mean, strength = beta_prior(hosts, "hits", "total")
    hosts = hosts.select(F.col(host).alias("_host"), shrunk_rate("hits", "total", mean, strength).alias("_host_rate"))
    _, strength = beta_prior(sections, "hits", "total")
    rate = shrunk_rate("hits", "total", F.col("_host_rate"), strength)
    joined = sections.join(hosts, sections[host].eqNullSafe(F.col("_host")))
    return joined.select(F.col(host).alias("_host"), F.col(section).alias("_section"), rate.alias("_rate"))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id, quality, toxic, kept`` for every document.

    ``quality`` is the probability that the document is good, ``toxic`` that it
    is toxic; it is kept when it is more likely good and not toxic. A null or
    wordless text has no evidence of its own and takes its section's rates.
    Null hosts and sections count as groups of their own. A trait without any label is
    null in the result, and so is ``kept``.
    """
    model = train_classifier(docs, labels)
    known = labels.agg((1 - F.avg("quality")).alias("bad"), F.avg("toxic").alias("toxic")).first()

    def worker():
        return lambda texts: list(map(model.evidence, texts))

    rows = docs.select("doc_id", host, section, "text")
    judged = stage(map_column(rows, "text", {t: DoubleType() for t in TRAITS}, worker), "evidence")
    for trait in TRAITS:
        rates = section_rates(judged, trait, host, section, known[trait] or 0.0)
        same = F.col(host).eqNullSafe(F.col("_host")) & F.col(section).eqNullSafe(F.col("_section"))
        odds = F.col(trait) + logit(F.col("_rate"))
        judged = judged.join(rates, same).withColumn(trait, 1 / (1 + F.exp(-odds))).drop("_host", "_section", "_rate")
    for trait in TRAITS:
        if known[trait] is None:
            judged = judged.withColumn(trait, F.lit(None).cast("double"))
    return judged.select(
        "doc_id", (1 - F.col("bad")).alias("quality"), "toxic", ((F.col("bad") < 0.5) & (F.col("toxic") < 0.5)).alias("kept")
    )
