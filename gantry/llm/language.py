"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (one to three
characters, a blended spectrum) that occur in both. A few training texts serve
as Nystroem landmarks: a text is described by its kernel values against them,
and one kernel ridge regression per language is solved over these values. As
the kernel is a product of presence vectors, landmarks and ridge weights fold
into one matrix, so that a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType
from pyspark.sql.window import Window

from gantry.llm.common import map_column

BITS = 15  # n-grams are hashed into 2**BITS presence features
UNKNOWN = "und"


def letter_codes() -> np.ndarray:
    """For each code point below 65,536 its lower-case letter, or a space for anything else."""
    codes = np.full(65536, 32, np.uint32)
    for point in range(65536):
        char = chr(point)
        if char.isalpha():
            codes[point] = ord(char.lower()[0])
    return codes


def presence(text: str, codes: np.ndarray) -> np.ndarray | None:
    """Which hashed n-grams the whole text holds; None if it has no letter."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    chars = codes[np.minimum(points, 65535)]
    if not (chars != 32).any():
        if not any(map(str.isalpha, text)):
            return None
        chars = points
    found = np.zeros(1 << BITS, np.bool_)
    shift = np.uint32(32 - BITS)
    gram = chars * np.uint32(2654435761)
    found[gram >> shift] = True
    for _ in range(2):
        if len(chars) < 2:
            break
        chars = chars[1:]
        gram = (gram[:-1] ^ chars) * np.uint32(2246822519)
        found[gram >> shift] = True
    return found


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` maps presence vectors to one ridge score per language."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(found.sum(axis=1), 1))[:, None]
        return found.astype(np.float32) @ self.weights / size + self.offsets


def solve(found: np.ndarray, labels: list[str], landmarks_per_language: int, ridge: float) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, over Nystroem landmarks."""
    languages = sorted(set(labels))
    labels = np.array(labels)
    scaled = found.astype(np.float32)
    scaled /= np.sqrt(np.maximum(scaled.sum(axis=1), 1))[:, None]
    chosen = np.concatenate([np.flatnonzero(labels == x)[:landmarks_per_language] for x in languages])
    landmarks = scaled[chosen]
    kernel = (scaled @ landmarks.T).astype(np.float64)
    targets = np.where(labels[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    # Languages weigh alike, however many rows each has in the sample.
    weight = np.array([1 / (labels == x).sum() for x in labels])[:, None]
    mean_target = (targets * weight).sum(axis=0) / weight.sum()
    mean_kernel = (kernel * weight).sum(axis=0) / weight.sum()
    centred = kernel - mean_kernel
    among = (landmarks @ landmarks.T).astype(np.float64)
    left = centred.T @ (centred * weight) + ridge * (among + 1e-6 * np.eye(len(chosen)))
    alpha = np.linalg.solve(left, centred.T @ ((targets - mean_target) * weight))
    return LanguageModel(
        languages, (landmarks.T @ alpha).astype(np.float32), mean_target - mean_kernel @ alpha
    )


def train_language_model(
    docs: DataFrame,
    eligible: Column,
    per_language: int = 200,
    landmarks_per_language: int = 50,
    ridge: float = 1e-3,
) -> LanguageModel | None:
    """Fit on ``per_language`` labelled texts of each language, drawn by a hash of the id.

    ``docs`` has ``doc_id, text, lang``; rows without text or language and rows
    that are not ``eligible`` are never used. Returns None if nothing is left.
    Only packed presence vectors (4 KB a text) reach the driver.
    """
    known = docs.where(eligible & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = known.select("doc_id", "lang").withColumn("_rank", F.row_number().over(order))
    drawn = drawn.where(F.col("_rank") <= per_language).select("doc_id").distinct()

    def worker():
        codes = letter_codes()

        def pack(texts):
            vectors = (presence(t, codes) for t in texts)
            return [(None if v is None else np.packbits(v).tobytes(),) for v in vectors]

        return pack

    texts = known.select("doc_id", "lang", "text").join(F.broadcast(drawn), "doc_id")
    packed = map_column(texts, "text", {"found": BinaryType()}, worker).where("found is not null")
    rows = packed.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    if not rows:
        return None
    found = np.unpackbits(np.frombuffer(b"".join(r.found for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return solve(found, [r.lang for r in rows], landmarks_per_language, ridge)


def predict_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Replace the text column by ``lang_pred`` and ``score`` (0 to 1), read from the whole text.

    Texts that are null or hold no letter, and all texts when there is no
    model, get ``und`` with score 0.
    """

    def worker():
        codes = letter_codes()

        def predict(texts):
            out = [(UNKNOWN, 0.0)] * len(texts)
            vectors = [(i, v) for i, t in enumerate(texts) if t and (v := presence(t, codes)) is not None]
            if vectors and model is not None:
                scores = model.scores(np.stack([v for _, v in vectors]))
                best = scores.argmax(axis=1)
                sure = np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1)
                for (i, _), b, s in zip(vectors, best, sure):
                    out[i] = (model.languages[b], float(s))
            return out

        return predict

    return map_column(docs, text, {"lang_pred": StringType(), "score": DoubleType()}, worker, rows=128)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    The model is trained on the labelled documents that are not held out;
    language, source and id are never inputs of a prediction. Repeated rows get
    one row each, and equal texts equal predictions.
    """
    model = train_language_model(docs, ~held_out())
    return predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
