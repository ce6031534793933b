"""Quality rules with verdicts on hosts.

Every document is measured on its own. Failures are then counted by host, each
host's failure rate is shrunk towards the corpus by a beta prior estimated from
all hosts, and hosts whose shrunk rate is too high are rejected with all their
documents. A small host therefore needs more evidence than a large one.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gantry.llm.common import map_column, stage
from gantry.llm.shrinkage import beta_prior, shrunk_rate

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur twice or more."""
    n = len(words)
    if n < 4:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    _, pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)
    _, which, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    if not again.any():
        return 0
    covered = np.zeros(n, np.bool_)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one whole text; a null text has no words."""
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode()
    words = data.split()  # bytes are split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by the ``MEASURES``."""
    return map_column(docs, text, {m: LongType() for m in MEASURES}, lambda: lambda texts: list(map(measure, texts)))


def host_verdicts(measured: DataFrame, host: str, max_rate: float = 0.7) -> DataFrame:
    """One row per host: ``<host>, n_docs, n_failed, failure_rate, host_rejected``.

    ``measured`` has a boolean ``failed``. A null host is a host.
    """
    hosts = measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    hosts = stage(hosts, "hosts")
    rate = shrunk_rate("n_failed", "n_docs", *beta_prior(hosts, "n_failed", "n_docs"))
    return hosts.select(host, "n_docs", "n_failed", rate.alias("failure_rate"), (rate > max_rate).alias("host_rejected"))


def apply_rules(
    measured: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbols_per_word: float = 0.5,
    max_host_rate: float = 0.7,
) -> DataFrame:
    """Add ``base_failed``, ``failure_rate``, ``host_rejected`` and ``kept``.

    A document fails the base rules when it is short or mostly repeats itself,
    and the further rules when symbols abound. It is kept when it fails neither
    and its host is not rejected. An empty table stays empty.
    """
    words = F.col("n_words")
    judged = measured.withColumn(
        "base_failed", (words < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * words)
    ).withColumn("failed", F.col("base_failed") | (F.col("n_symbols") > max_symbols_per_word * words))
    hosts = host_verdicts(judged, host, max_host_rate)
    hosts = hosts.select(F.col(host).alias("_host"), "failure_rate", "host_rejected")
    return (
        judged.join(hosts, judged[host].eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))
        .drop("_host")
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document; the source stands for the host."""
    measured = stage(measure_documents(docs.select("doc_id", "source", "text")), "measures")
    return apply_rules(measured).select(
        "doc_id", *MEASURES, "base_failed", "kept", "failure_rate", "host_rejected"
    )


def reject_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, all columns as they came.

    They are measured twice, for the hosts' rates and to be judged, rather than stored in between.
    """
    judged = apply_rules(measure_documents(docs.select(F.struct("*").alias("doc"), "source", "text")))
    return judged.where("kept").select("doc.*")
