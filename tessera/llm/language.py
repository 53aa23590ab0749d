"""Language of a text by multinomial logistic regression on character n-grams.

Runs of one to three characters are hashed into a fixed number of features and weighted
by TF-IDF. Weights are learned with the follow-the-regularised-leader update, whose elastic-net
penalty keeps most of them at exactly zero, and scores are divided by a temperature fitted to documents
that the weights were not learned from.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, fold
from tessera.runtime import ship_package

FEATURE_BITS = 15
FOLDS = 4
HELD_OUT = 2
UNKNOWN = "und"
CHARS_AT_ONCE = 1 << 20

# Letters keep their code; digits, white space and ASCII punctuation all count as a gap.
_PLAIN = np.array([i if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and how often each occurs."""
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    text = text.lower()
    for at in range(0, len(text), CHARS_AT_ONCE):
        before = min(at, 2)  # characters of overlap, which keep the n-grams whole
        codes = np.frombuffer(text[at - before:at + CHARS_AT_ONCE].encode("utf-32-le"), np.uint32)
        codes = np.where(codes < 128, _PLAIN[codes & 127], codes)
        run = codes * np.uint32(2654435761)
        for n in range(3):
            if n:
                run = run[:-1] * np.uint32(2246822519) + codes[n:] * np.uint32(3266489917) + np.uint32(n)
            # Those inside the overlap have been counted.
            counts += np.bincount(run[max(before - n, 0):] >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
    found = np.flatnonzero(counts)
    return found, counts[found]


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, feature weights by language, inverse document frequencies, temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = ngrams(text)
        x = (1 + np.log(counts)) * self.idf[found]
        return found, x / max(float(np.sqrt(x @ x)), 1e-12)

    def probabilities(self, text: str) -> np.ndarray:
        found, x = self.vector(text)
        return softmax(self.weights[:, found] @ x / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        p = self.probabilities(text)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, passes: int = 3, alpha: float = 1.0,
                beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Learn from (features, values, language) rows, one at a time, in the given order."""
    z, n, w = (np.zeros((languages, 1 << FEATURE_BITS)) for _ in range(3))
    for _ in range(passes):
        for found, x, language in rows:
            p = softmax(w[:, found] @ x)
            p[language] -= 1
            g = np.outer(p, x)
            squares = n[:, found]
            grown = squares + g * g
            z[:, found] += g - (np.sqrt(grown) - np.sqrt(squares)) / alpha * w[:, found]
            n[:, found] = grown
            pull = z[:, found]
            w[:, found] = -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((beta + np.sqrt(grown)) / alpha + l2)
    return w


def fit_temperature(logits: list[np.ndarray], languages: list[int]) -> float:
    """Temperature that makes the given true languages most probable; 1 without rows."""
    if not logits:
        return 1.0
    loss = lambda t: -sum(math.log(max(softmax(row / t)[k], 1e-12)) for row, k in zip(logits, languages))
    return min(np.geomspace(0.05, 5, 60).tolist(), key=loss)


def train_language_model(docs: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Learn from documents with a language outside the held-out fold.

    Document frequencies cover all of those documents. The weights are learned from
    at most ``sample_rows`` of them, as many of each language as there are to be had; one in five of the
    sample only sets the temperature."""
    spark = docs.sparkSession
    ship_package(spark)
    learn = docs.where(F.col("lang").isNotNull() & (fold(F.col("doc_id"), FOLDS) != HELD_OUT)).select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros((1 << FEATURE_BITS) + 1, np.int64), 0
        for batch in batches:
            for text in filter(_has_letter, batch["text"]):
                seen[ngrams(text)[0]] += 1
                rows += 1
        seen[-1] = rows  # one more entry counts the documents
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": found, "docs": seen[found]})

    counted = learn.select("text").mapInPandas(frequencies, "feature bigint, docs bigint").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    seen = np.zeros((1 << FEATURE_BITS) + 1)
    seen[counted["feature"].to_numpy(int)] = counted["docs"].to_numpy(float)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    sizes = learn.groupBy("lang").count()
    quota = sample_rows / max(1, sizes.count())
    share = F.broadcast(sizes.select(F.col("lang").alias("of"), (F.lit(quota) / F.col("count")).alias("share"))) if quota >= 1 else sizes.select(F.col("lang").alias("of"), F.lit(1.0).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    ids = bounded_sample(learn.select("doc_id", "lang").join(share, F.col("lang") == F.col("of")).where(drawn < F.col("share")).select(F.col("doc_id").alias("chosen")), "chosen", sample_rows)

    @F.pandas_udf("struct<found:binary,counts:binary>")
    def vectors(texts: pd.Series) -> pd.DataFrame:
        pairs = [ngrams(t) if _has_letter(t) else (np.zeros(0, int),) * 2 for t in texts]
        return pd.DataFrame({"found": [f.astype("int32").tobytes() for f, _ in pairs], "counts": [c.astype("int32").tobytes() for _, c in pairs]})

    sample = (learn.join(F.broadcast(ids), F.col("doc_id") == F.col("chosen")).select("doc_id", "lang", vectors("text").alias("v"))
              .select("doc_id", "lang", "v.*").limit(sample_rows).collect())
    # Texts without letters go here: a filter in the query would move below the join, and
    # with it the feature vectors of all documents.
    sample = [row for row in sample if row["found"]]
    languages = tuple(sorted({row["lang"] for row in sample}))
    rows = []
    for row in sorted(sample, key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["lang"])):
        found = np.frombuffer(row["found"], np.int32)
        x = (1 + np.log(np.frombuffer(row["counts"], np.int32))) * idf[found]
        rows.append((found, x / np.sqrt(x @ x), languages.index(row["lang"])))
    held = rows[::5] if len(rows) >= 50 else []
    weights = fit_weights([r for i, r in enumerate(rows) if not held or i % 5], len(languages))
    temperature = fit_temperature([weights[:, found] @ x for found, x, _ in held], [k for *_, k in held])
    return LanguageModel(languages, weights.astype(np.float32), idf, temperature)


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every document from its text alone.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``held_out`` (not used for learning), ``lang_pred`` (a learned language, or ``und`` for a null
    text or one without letters) and ``score``, its probability. A model that learned no language
    says ``und`` throughout; an empty table gives an empty result."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.select("doc_id", predicted("text").alias("found"))
            .select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "found.*"))
