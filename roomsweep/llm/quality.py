"""Quality classifier: attention-based multiple-instance learning over the passages of a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes in a passage.
PASSAGE = 600
#: Bytes that are encoded at once, a whole number of passages, so that memory does not grow with the text.
PIECE = 500 * PASSAGE
#: Buckets in which the byte triples of a passage are counted, to measure how repetitive it is.
TRIPLES = 1024
WIDTH = 257
#: Labelled documents that the model is fitted on; of more, those with the smallest hash of their id.
TRAIN_DOCS = 4000
#: Longest text, in bytes, that the model is fitted on; it bounds what is collected. Longer ones are only scored.
TRAIN_BYTES = 100_000
SEED = 11


def encode(text: str | None) -> np.ndarray:
    """One row for each passage: the root of each byte's share, and how repetitive its byte triples are.

    A text without bytes has one passage of zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros((1, WIDTH), np.float32)
    # A triple can end in the next passage, so each piece sees two bytes of the next.
    return np.concatenate([_encode_piece(data[at:at + PIECE + 2], min(PIECE, len(data) - at)) for at in range(0, len(data), PIECE)])


def _encode_piece(data: np.ndarray, size: int) -> np.ndarray:
    """The passages of the first ``size`` bytes."""
    n = -(-size // PASSAGE)
    passage = np.arange(size) // PASSAGE
    length = np.bincount(passage, minlength=n)[:, None]
    shares = np.bincount(passage * 256 + data[:size], minlength=n * 256).reshape(n, 256) / length
    wide = data.astype(np.int64)
    triple = ((wide[:-2] * 961 + wide[1:-1] * 31 + wide[2:]) % TRIPLES)[:size]
    counts = np.bincount(passage[:len(triple)] * TRIPLES + triple, minlength=n * TRIPLES).reshape(n, TRIPLES) / length
    return np.hstack([np.sqrt(shares), np.sqrt((counts ** 2).sum(1, keepdims=True))]).astype(np.float32)


class AttentionModel:
    """Gated attention over encoded passages, then a logistic score of their weighted mean."""

    def __init__(self, width: int = WIDTH, hidden: int = 24, gates: int = 12, seed: int = SEED):
        rng = np.random.default_rng(seed)
        new = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"w": new(width, hidden), "b": np.zeros(hidden, np.float32), "v": new(hidden, gates),
                        "u": new(hidden, gates), "a": new(gates), "c": new(hidden), "d": np.zeros(1, np.float32)}

    def forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``first``: the row at which each document's passages start."""
        p = self.weights
        sizes = np.diff(np.append(first, len(passages)))
        h = np.tanh(passages @ p["w"] + p["b"])
        t, s = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
        e = (t * s) @ p["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), sizes))
        weight = e / np.repeat(np.add.reduceat(e, first), sizes)
        z = np.add.reduceat(weight[:, None] * h, first, axis=0)
        return {"h": h, "t": t, "s": s, "weight": weight, "z": z, "sizes": sizes,
                "score": 1 / (1 + np.exp(-(z @ p["c"] + p["d"])))}

    def gradients(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, f = self.weights, self.forward(passages, first)
        loss = (f["score"] - labels) / len(labels)
        dz = np.repeat(loss[:, None] * p["c"], f["sizes"], axis=0)
        along = (f["h"] * dz).sum(1)
        mean = np.repeat(np.add.reduceat(f["weight"] * along, first), f["sizes"])
        de = f["weight"] * (along - mean)
        dt = de[:, None] * p["a"] * f["s"] * (1 - f["t"] ** 2)
        ds = de[:, None] * p["a"] * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["weight"][:, None] * dz + dt @ p["v"].T + ds @ p["u"].T) * (1 - f["h"] ** 2)
        return {"w": passages.T @ dh, "b": dh.sum(0), "v": f["h"].T @ dt, "u": f["h"].T @ ds,
                "a": (f["t"] * f["s"]).T @ de, "c": f["z"].T @ loss, "d": loss.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over shuffled batches of documents."""
        rng, step = np.random.default_rng(SEED), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(bags), batch):
                chosen, step = order[at:at + batch], step + 1
                first = np.cumsum([0] + [len(bags[i]) for i in chosen[:-1]])
                for k, g in self.gradients(np.vstack([bags[i] for i in chosen]), first, labels[chosen]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] = self.weights[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                most: int = TRAIN_DOCS, longest: int = TRAIN_BYTES) -> AttentionModel:
    """Fit the model on the ``docs`` that ``labels(doc_id, <label>)`` marks 0 or 1; other labels are left out.

    At most ``most`` labels are used, chosen by a hash of their ids, so few that they are broadcast; the
    passages of their documents are encoded in tasks and collected, but for texts of more than ``longest``
    bytes. Without any, the model scores every text by its random start.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    few = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
              .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest)
              .join(F.broadcast(few), "doc_id").select("doc_id", "label", "text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [encode(value.as_py()).astype(np.float16).tobytes() for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), batch.column(1), pa.array(bags, pa.binary())],
                                             names=["doc_id", "label", "bag"])

    found = sorted(chosen.mapInArrow(encoded, "doc_id string, label int, bag binary").collect())
    model = AttentionModel()
    if found:
        model.fit([np.frombuffer(row["bag"], np.float16).astype(np.float32).reshape(-1, WIDTH) for row in found],
                  np.array([row["label"] for row in found], np.float32))
    return model


def score_quality(docs: DataFrame, model: AttentionModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for each row: how likely label 1 is for the whole text, from 0 to 1.

    Null and empty texts get the score of one empty passage. Repeated rows are each scored; other columns
    are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = np.zeros(1, np.int64)
        for batch in batches:
            scores = [float(model.forward(encode(value.as_py()), start)["score"][0]) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(score, schema)
