"""Document quality by attention over passages.

A document is a bag of passages of fixed length. Each passage becomes a vector of how
its characters follow one another and how much it repeats itself; a small encoder maps
it to a hidden vector. Gated attention weighs the passages, and the weighted mean decides
the score, so a label on a document is enough to learn which passages matter. Encoder,
attention and classifier are learnt together from a bounded sample of labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_lake.llm.sampling import id_fold, sample_by_class
from telemetry_lake.llm.utf8 import blocks, flat_bytes, row_of_byte
from telemetry_lake.sources.tables import TableFolder

PASSAGE_BYTES = 512
#: Kinds of characters: small letters, capitals, digits, white space, and marks by their use in prose.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:", "!?",
         "'\"()-", "|\\/_<>[]{}=+~^`", "#$%&*@"]
OTHER_KIND = len(KINDS)
KIND_OF_BYTE = np.full(256, OTHER_KIND, np.int64)
for _kind, _members in enumerate(KINDS):
    KIND_OF_BYTE[[ord(c) for c in _members]] = _kind
N_KINDS = OTHER_KIND + 1
REPEAT_CELLS = 1024
WIDTH = N_KINDS * N_KINDS + 2


def passage_vectors(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all passages of some texts, and for each text the number of its first
    one. A text has a passage for each 512 bytes begun, an empty text has one.

    A vector holds the shares of all pairs of adjacent character kinds, then the share of
    distinct 6-byte strings and the passage's fill."""
    size = np.diff(offsets)
    n_passages = np.maximum(1, -(-size // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(n_passages)])
    total = int(first[-1])
    row = row_of_byte(offsets)
    passage = first[row] + (np.arange(len(flat)) - offsets[row]) // PASSAGE_BYTES
    filled = np.bincount(passage, minlength=total)
    kind = KIND_OF_BYTE[flat]
    same = passage[:-1] == passage[1:]
    pairs = np.bincount((passage[:-1] * N_KINDS * N_KINDS + kind[:-1] * N_KINDS + kind[1:])[same],
                        minlength=total * N_KINDS * N_KINDS).reshape(total, -1)
    out = np.zeros((total, WIDTH), np.float32)
    out[:, :-2] = pairs / np.maximum(filled, 1)[:, None]
    if len(flat) >= 6:
        code = np.zeros(len(flat) - 5, np.uint32)
        for i in range(6):
            code = code * np.uint32(0x01000193) + flat[i:len(flat) - 5 + i]
        cell = (code * np.uint32(2654435761)) >> np.uint32(22)
        inside = passage[:-5] == passage[5:]
        seen = np.zeros(total * REPEAT_CELLS, bool)
        seen[(passage[:-5] * REPEAT_CELLS + cell)[inside]] = True
        # Cells hit by so many distinct strings on average, turned back into their number.
        empty = 1 - seen.reshape(total, REPEAT_CELLS).sum(1) / REPEAT_CELLS
        out[:, -2] = -np.log(np.maximum(empty, 1e-3)) * REPEAT_CELLS / np.maximum(filled - 5, 1)
    out[:, -1] = filled / PASSAGE_BYTES
    return out, first[:-1]


def joined_passages(x: np.ndarray, most: int) -> np.ndarray:
    """At most so many vectors: means of runs of neighbouring passages of like length."""
    first = np.unique(np.arange(min(most, len(x))) * len(x) // min(most, len(x)))
    return np.add.reduceat(x, first) / np.diff(np.append(first, len(x)))[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights by name; `mean` and `scale` normalise the passage vectors."""
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All values on the way to the score of each bag of passages."""
        w = self.weights
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        energy = (content * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        share = np.exp(energy - np.maximum.reduceat(energy, first)[bag])
        share /= np.add.reduceat(share, first)[bag]
        pooled = np.add.reduceat(share[:, None] * hidden, first)
        return {"hidden": hidden, "content": content, "gate": gate, "bag": bag, "share": share, "pooled": pooled,
                "score": _sigmoid(pooled @ w["decide"] + w["decide_bias"])}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward((x - self.mean) / self.scale, first)["score"]

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by weight."""
        w, v = self.weights, self.forward(x, first)
        hidden, content, gate, bag, share = (v[k] for k in ("hidden", "content", "gate", "bag", "share"))
        error = (v["score"] - label) / len(first)
        d_pooled = error[:, None] * w["decide"]
        d_share = (hidden * d_pooled[bag]).sum(1)
        d_energy = share * (d_share - np.add.reduceat(share * d_share, first)[bag])
        d_content = d_energy[:, None] * w["attend"] * gate * (1 - content**2)
        d_gate = d_energy[:, None] * w["attend"] * content * gate * (1 - gate)
        d_hidden = share[:, None] * d_pooled[bag] + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_hidden *= 1 - hidden**2
        return {"encode": x.T @ d_hidden, "encode_bias": d_hidden.sum(0), "content": hidden.T @ d_content,
                "gate": hidden.T @ d_gate, "attend": (content * gate).T @ d_energy, "decide": v["pooled"].T @ error,
                "decide_bias": error.sum(keepdims=True)}


def train_attention(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, attention: int = 12,
                    epochs: int = 40, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
    """Adam over shuffled batches of bags. With no bag the model scores 0.5 throughout."""
    rng = np.random.default_rng(7)
    everything = np.concatenate(bags) if bags else np.zeros((1, WIDTH), np.float32)
    mean, scale = everything.mean(0), everything.std(0) + 0.01
    start = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    zero = lambda n: np.zeros(n, np.float32)
    model = AttentionModel(mean, scale, {
        "encode": start(WIDTH, hidden), "encode_bias": zero(hidden), "content": start(hidden, attention),
        "gate": start(hidden, attention), "attend": start(attention), "decide": zero(hidden), "decide_bias": zero(1)})
    bags = [(b - mean) / scale for b in bags]
    first_moment = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second_moment = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs if bags else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            x = np.concatenate([bags[i] for i in some])
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])[:-1]])
            step += 1
            now = rate * (1 - epoch / epochs)
            for k, g in model.gradients(x, first, labels[some]).items():
                g = g + decay * model.weights[k]
                first_moment[k] = 0.9 * first_moment[k] + 0.1 * g
                second_moment[k] = 0.999 * second_moment[k] + 0.001 * g**2
                model.weights[k] = (model.weights[k] - now * (first_moment[k] / (1 - 0.9**step))
                                    / (np.sqrt(second_moment[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def fit_quality_model(documents: DataFrame, labels: DataFrame, per_label: int = 2000,
                      passages_per_text: int = 64) -> AttentionModel:
    """Learn from `documents` (doc_id, text) and `labels` (doc_id, quality 0 or 1).

    At most about `per_label` documents of each label are used. All of a text is learnt from:
    where it has more than `passages_per_text` passages, neighbours are averaged, which bounds
    what reaches the driver. Of several labels for one document the lowest counts."""
    @F.arrow_udf(T.BinaryType())
    def vectors(text: pa.Array) -> pa.Array:
        flat, offsets = flat_bytes(text)
        out = []
        for i in range(len(text)):
            x, _ = passage_vectors(flat[offsets[i]:offsets[i + 1]], offsets[i:i + 2] - offsets[i])
            out.append(joined_passages(x, passages_per_text).astype(np.float16).tobytes())
        return pa.array(out, pa.binary())

    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = sample_by_class(known, "doc_id", "quality", per_label)
    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "quality", vectors("text").alias("vectors")).collect())
    found.sort(key=lambda r: r.doc_id)
    bags = [np.frombuffer(r.vectors, np.float16).reshape(-1, WIDTH).astype(np.float32) for r in found]
    return train_attention(bags, np.array([r.quality for r in found], np.float32))


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Score of the whole text from 0 to 1; higher means that a good document is likelier.
    A null counts as an empty text, which has a score too."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        flat, offsets = flat_bytes(texts)
        out = np.zeros(len(texts))
        for a, b in blocks(offsets, 2 << 20, 4096):
            out[a:b] = model.scores(*passage_vectors(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
        return pa.array(out)

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four of five folds: doc_id,
    held_out, score, predicted (1 from a score of 0.3)."""
    tables = TableFolder(spark, tables_dir)
    documents, labels = tables.read("documents"), tables.read("labels")
    held_out = F.coalesce(id_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_quality_model(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
