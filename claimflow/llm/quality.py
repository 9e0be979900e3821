"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Only the document has a label, so the model
learns both what a poor passage looks like and which passages decide: every
passage is described and encoded, a gated attention layer weighs the codes,
and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read_table
from claimflow.llm.words import word_spans

PASSAGE_BYTES = 512
SAMPLE_ROWS = 6000
KEEP_SCORE = 0.7
CODE, GATE = 16, 8

# Every ASCII character that is neither letter nor digit is a class of its own.
_CLASS = np.zeros(256, np.int64)
_NAMES = ["lower", "upper", "digit", "beyond ascii"]
for _c in range(128):
    if chr(_c).isalnum():
        _CLASS[_c] = 2 if chr(_c).isdigit() else int(chr(_c).isupper())
    elif chr(_c).isprintable() or chr(_c) in "\n\t":
        _CLASS[_c] = len(_NAMES)
        _NAMES.append(chr(_c))
_CLASS[128:] = 3
FEATURES = len(_NAMES) + 3


def describe(text: str | None) -> np.ndarray:
    """Features of each passage of the whole text: (passages, FEATURES).

    Square roots of the shares of character classes, the share of words that
    repeat the word before, the share of different words, and how full the
    passage is. A null or empty text is one empty passage.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    of_byte = np.arange(len(data)) // PASSAGE_BYTES
    counts = np.bincount(of_byte * len(_NAMES) + _CLASS[data], minlength=n * len(_NAMES))
    sizes = np.maximum(np.bincount(of_byte, minlength=n), 1)
    hashes, starts, _ = word_spans(text or "")
    # Lower-casing may lengthen a text by some bytes.
    of_word = np.minimum(starts // PASSAGE_BYTES, n - 1)
    words = np.maximum(np.bincount(of_word, minlength=n), 1)
    again = np.bincount(of_word[1:][hashes[1:] == hashes[:-1]], minlength=n)
    own = np.sort(hashes & ~np.uint64(0xFFFFF) | (of_word & 0xFFFFF).astype(np.uint64))
    fresh = own[np.diff(own, prepend=own[:1] + np.uint64(1)) != 0] if len(own) else own
    different = np.bincount((fresh & np.uint64(0xFFFFF)).astype(np.int64), minlength=n)[:n]
    return np.column_stack([np.sqrt(counts.reshape(n, -1) / sizes[:, None]), again / words,
                            different / words, np.minimum(sizes, PASSAGE_BYTES) / PASSAGE_BYTES]
                           ).astype(np.float32)


class AttentionModel:
    """Encoder, gated attention over passages, and a logistic score of the weighted code."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {"encode": draw(FEATURES, CODE), "encode_bias": np.zeros(CODE),
                        "look": draw(CODE, GATE), "gate": draw(CODE, GATE), "attend": draw(GATE),
                        "score": draw(CODE), "score_bias": np.zeros(1)}

    def _forward(self, x: np.ndarray, starts: np.ndarray, bags: np.ndarray) -> dict:
        w = self.weights
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        raw = (look * gate) @ w["attend"]
        power = np.exp(raw - np.maximum.reduceat(raw, starts)[bags])
        share = power / np.add.reduceat(power, starts)[bags]
        pooled = np.add.reduceat(share[:, None] * code, starts)
        out = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_bias"], -30, 30)))
        return {"x": x, "code": code, "look": look, "gate": gate, "share": share,
                "pooled": pooled, "out": out}

    def _gradients(self, f: dict, y: np.ndarray, bags: np.ndarray) -> dict:
        w = self.weights
        wrong = (f["out"] - y) / len(y)
        to_pooled = (wrong[:, None] * w["score"])[bags]
        to_share = ((f["code"] - f["pooled"][bags]) * to_pooled).sum(1) * f["share"]
        to_look = to_share[:, None] * w["attend"] * f["gate"] * (1 - f["look"] ** 2)
        to_gate = to_share[:, None] * w["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
        to_code = f["share"][:, None] * to_pooled + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {"encode": f["x"].T @ to_code, "encode_bias": to_code.sum(0),
                "look": f["code"].T @ to_look, "gate": f["code"].T @ to_gate,
                "attend": (f["look"] * f["gate"]).T @ to_share,
                "score": f["pooled"].T @ wrong, "score_bias": wrong.sum(keepdims=True)}

    def fit(self, docs: list[np.ndarray], labels: np.ndarray, epochs: int = 40,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Adam on mini-batches of documents; both labels count alike in the loss' mean."""
        rng = np.random.default_rng(seed)
        every = np.concatenate(docs)
        self.mean, self.scale = every.mean(0), every.std(0) + 0.05
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            for part in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 64)):
                sizes = np.array([len(docs[i]) for i in part])
                bags = np.repeat(np.arange(len(part)), sizes)
                f = self._forward(np.concatenate([docs[i] for i in part]),
                                  np.cumsum(sizes) - sizes, bags)
                step += 1
                slower = rate * (1 - epoch / epochs)
                for k, g in self._gradients(f, labels[part], bags).items():
                    g = g + decay * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] = self.weights[k] - slower * (first[k] / (1 - 0.9**step)) / (
                        np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, passages: np.ndarray) -> float:
        """Probability that the document with these passages is of good quality."""
        start = np.zeros(1, np.int64)
        return float(self._forward(passages, start, np.zeros(len(passages), np.int64))["out"][0])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a quarter of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"quality": batch["quality"],
                            "features": [describe(t).tobytes() for t in batch["text"]]})


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        sample_rows: int = SAMPLE_ROWS) -> AttentionModel:
    """Fit the model on at most `sample_rows` labelled documents that are not held out.

    The sample takes the smallest hashes of doc_id, so reruns agree. Only the
    sample's passage features come to Spark's driver. Without any usable
    label the model stays untrained and scores every document 1.
    """
    ids = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
           .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .select("quality", "text", F.xxhash64("doc_id").alias("order"))
            .select("quality", "text").mapInPandas(_passages, "quality int, features binary")
            .orderBy("quality", F.xxhash64("features")).toPandas())
    model = AttentionModel()
    if rows.empty:
        model.weights["score"] *= 0
        model.weights["score_bias"] += 30
        return model
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["features"]]
    return model.fit(bags, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add `score`, 0 to 1, to every row of `docs`; higher means better quality.

    Whole texts are read; null and empty texts get the score of an empty
    passage. Only the text decides. All columns of `docs` stay; one that is
    named `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([shared.value.score(describe(t)) for t in part], dtype=float)

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it reaches the score to be kept."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")))
