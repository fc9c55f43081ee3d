"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and gives every byte
position a probability for each language; a document's probabilities are the mean
over all its positions.  It is trained here, in numpy, by backpropagation through
time on a bounded sample of labelled texts, and applied to whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.shingles import text_chunks

#: Positions that the network reads in one go; longer texts are read in stretches of this many bytes.
STRETCH = 64
HIDDEN = 16
#: The training sample: texts of each language, and characters of each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 2_000
UNKNOWN = "und"
#: Stretches read side by side, few enough to stay in a processor's cache.
_TOGETHER = 1024


def _read(gru: dict[str, np.ndarray], data: np.ndarray, learning: bool) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """States after every byte of ``data(position, text)``; when learning, also what that needs."""
    h = np.zeros((data.shape[1], HIDDEN), dtype=np.float32)
    states, steps = np.empty((*data.shape, HIDDEN), dtype=np.float32), []
    for t, byte in enumerate(data):
        x, g = gru["input"].take(byte, axis=0), h @ gru["state"]
        gates = x[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN]
        gates *= 0.5  # the logistic function, by way of tanh
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        n = r * g[:, 2 * HIDDEN :]
        n += x[:, 2 * HIDDEN :]
        np.tanh(n, out=n)
        if learning:
            steps.append((h, z, r, n, g[:, 2 * HIDDEN :]))
        h = np.subtract(h, n, out=states[t])
        h *= z
        h += n
    return states, steps


def _learn_from(gru: dict[str, np.ndarray], data: np.ndarray, steps: list[tuple[np.ndarray, ...]], error: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of a direction's weights, from the last position back to the first."""
    inputs = np.empty((*data.shape, 3 * HIDDEN), dtype=np.float32)
    state, dh = np.zeros_like(gru["state"]), np.zeros_like(error[0])
    for t in range(len(data) - 1, -1, -1):
        h, z, r, n, g = steps[t]
        dh = dh + error[t]
        dn = dh * (1 - z) * (1 - n * n)
        own = np.concatenate([dh * (h - n) * z * (1 - z), dn * g * r * (1 - r), dn], axis=1)
        inputs[t] = own
        through = np.concatenate([own[:, : 2 * HIDDEN], dn * r], axis=1)
        state += h.T @ through
        dh = dh * z + through @ gru["state"].T
    one_hot = np.zeros((data.size, 256), dtype=np.float32)
    one_hot[np.arange(data.size), data.ravel()] = 1
    return {"input": one_hot.T @ inputs.reshape(-1, 3 * HIDDEN), "state": state}


@dataclass
class LanguageModel:
    """``languages`` and the weights of both reading directions."""

    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def positions(self, data: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Language probabilities at every position of ``data(position, text)``."""
        there, a = _read(self.forward, data, learning)
        back, b = _read(self.backward, data[::-1], learning)
        both = np.concatenate([there, back[::-1]], axis=2)
        score = (both.reshape(-1, 2 * HIDDEN) @ self.out + self.bias).T  # a row for each language
        score = np.exp(score - score.max(axis=0))
        return (score / score.sum(axis=0)).T.reshape(*data.shape, -1), both, a, b

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The mean probabilities of every text, over all its bytes; zeros for an empty one."""
        for data, bounds in text_chunks(texts):
            sizes = np.diff(bounds)
            n = -(-sizes // STRETCH)
            owner = np.repeat(np.arange(len(sizes)), n)
            starts = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
            total = np.zeros((len(sizes), len(self.languages)))
            padded = np.append(data, np.full(STRETCH, 32, dtype=np.uint8))
            for k in range(0, len(starts), _TOGETHER):
                own = starts[k : k + _TOGETHER]
                place = own[None, :] + np.arange(STRETCH)[:, None]
                inside = place < bounds[owner[k : k + _TOGETHER] + 1]
                found = self.positions(np.where(inside, padded[place], np.uint8(32)))[0]
                np.add.at(total, owner[k : k + _TOGETHER], (found * inside[:, :, None]).sum(axis=0))
            yield from total / np.maximum(sizes, 1)[:, None]


def train(texts: list[str], labels: list[str], steps: int = 300, batch: int = 192, seed: int = 5) -> LanguageModel:
    """Fit the network to labelled texts: random stretches, the same number of each language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    of = {name: [np.frombuffer(t.encode(), dtype=np.uint8) for t, own in zip(texts, labels, strict=True) if own == name and len(t.encode()) >= STRETCH] for name in languages}
    for name in languages:  # a language that has short texts only
        of[name] = of[name] or [np.resize(np.frombuffer((t + " ").encode(), dtype=np.uint8), STRETCH) for t, own in zip(texts, labels, strict=True) if own == name]

    def gru() -> dict[str, np.ndarray]:
        return {"input": rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32), "state": rng.normal(0, 0.25, (HIDDEN, 3 * HIDDEN)).astype(np.float32)}

    model = LanguageModel(languages, gru(), gru(), rng.normal(0, 0.2, (2 * HIDDEN, len(languages))).astype(np.float32), np.zeros(len(languages), dtype=np.float32))
    weights = [model.forward["input"], model.forward["state"], model.backward["input"], model.backward["state"], model.out, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = rng.integers(len(languages), size=batch)
        data = np.empty((STRETCH, batch), dtype=np.uint8)
        for k, label in enumerate(truth):
            text = of[languages[label]][rng.integers(len(of[languages[label]]))]
            start = rng.integers(len(text) - STRETCH + 1)
            data[:, k] = text[start : start + STRETCH]
        found, both, a, b = model.positions(data, learning=True)
        error = found.copy()
        error[:, np.arange(batch), truth] -= 1
        error /= error.shape[0] * batch
        back = error @ model.out.T
        one = _learn_from(model.forward, data, a, back[:, :, :HIDDEN])
        two = _learn_from(model.backward, data[::-1], b, back[::-1, :, HIDDEN:])
        slopes = [one["input"], one["state"], two["input"], two["state"], np.tensordot(both, error, axes=((0, 1), (0, 1))), error.sum(axis=(0, 1))]
        for w, g, m, v in zip(weights, slopes, means, squares, strict=True):  # Adam
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on the labelled rows that aren't held out; None if there are none with a letter.

    The sample is bounded: ``SAMPLE_TEXTS`` texts of each language, picked by a hash of the id.
    """
    rows = docs.where(~held_out(docs[id_col]) & docs[lang_col].isNotNull() & docs[text_col].rlike(r"\p{L}"))
    rows = rows.select(docs[lang_col].alias("lang"), F.substring(docs[text_col], 1, SAMPLE_CHARS).alias("text"), F.xxhash64(docs[id_col]).alias("pick"))
    sizes = rows.groupBy("lang").count().collect()  # one row for each language
    if not sizes:
        return None
    size = F.create_map(*[F.lit(x) for r in sizes for x in r])[F.col("lang")]
    few = rows.where(F.pmod("pick", size) < 2 * SAMPLE_TEXTS)  # about twice the sample, however many rows there are
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text"))
    sample = few.withColumn("place", place).where(F.col("place") <= SAMPLE_TEXTS).orderBy("lang", "place").collect()
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def held_out(doc_id) -> F.Column:
    """A third of all ids, by checksum, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every text
    when there is no model.  Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = np.array(list(shared.value.documents(texts))).reshape(len(texts), -1)
        names = np.array(shared.value.languages, dtype=object)
        return pa.StructArray.from_arrays([pa.array(names[found.argmax(axis=1)], pa.string()), pa.array(np.minimum(found.max(axis=1), 1.0))], ["lang", "score"])

    readable = F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False))
    result = predicted(docs[text_col].cast("string")) if model else F.lit(None).cast("struct<lang: string, score: double>")
    docs = docs.withColumns({"score": result, "lang_pred": readable})
    return docs.withColumns(
        {
            "lang_pred": F.when(F.col("lang_pred"), F.coalesce("score.lang", F.lit(UNKNOWN))).otherwise(UNKNOWN),
            "score": F.when(F.col("lang_pred"), F.coalesce("score.score", F.lit(0.0))).otherwise(0.0),
        }
    )
