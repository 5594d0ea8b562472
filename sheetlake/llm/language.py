"""Language identification with a small convolutional network over bytes.

Texts are read as UTF-8 bytes in windows of fixed length.  Every byte gets a
learned vector; filters of several widths slide over them; each filter keeps its
largest response in the window; a softmax over the languages follows.  The
windows of a text vote with their probabilities, so whole texts of any length
count.  The network is trained in numpy on a bounded sample of labelled rows and
then applied in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table

WINDOW = 256
# Filter widths in bytes; even, as filters are applied by pairs of bytes.
WIDTHS = (2, 4)
FILTERS = 24
EMBEDDING = 8
# Most labelled documents per language that the network is fitted on, and windows taken from each.
TRAINING_DOCUMENTS = 500
TRAINING_WINDOWS = 3
EPOCHS = 8
BATCH = 64
LEARNING_RATE = 0.01
SEED = 20260108
# Windows evaluated at once; their filter responses take about 4 MB.
WINDOWS_AT_ONCE = 128
# Texts taken from an Arrow batch at once.
TEXTS_AT_ONCE = 500
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights: a vector per byte value, one filter bank per width, and the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, languages: list[str], seed: int = SEED) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)),
                   "out": np.zeros((len(WIDTHS) * FILTERS, len(languages))), "out_bias": np.zeros(len(languages))}
        for w in WIDTHS:
            weights[f"filters{w}"] = rng.normal(0, (2 / (w * EMBEDDING)) ** 0.5, (w * EMBEDDING, FILTERS))
            weights[f"bias{w}"] = np.zeros(FILTERS)
        return cls(languages, {k: v.astype(np.float32) for k, v in weights.items()})

    def _unfolded(self, windows: np.ndarray, width: int) -> np.ndarray:
        """The byte vectors under the filters at every position: windows x positions x (width * EMBEDDING)."""
        flat = self.weights["bytes"][windows].reshape(len(windows), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, width * EMBEDDING, axis=1)[:, ::EMBEDDING]

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Probabilities, pooled responses, and where each filter responded most."""
        pooled, places = [], []
        for w in WIDTHS:
            unfolded = self._unfolded(windows, w)
            responses = (unfolded.reshape(-1, w * EMBEDDING) @ self.weights[f"filters{w}"]).reshape(
                len(windows), -1, FILTERS)
            places.append(responses.argmax(1))
            pooled.append(np.maximum(np.take_along_axis(responses, places[-1][:, None], 1)[:, 0]
                                     + self.weights[f"bias{w}"], 0))
        features = np.hstack(pooled)
        return self._softmax(features), features, places

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """For each width and place under the filters, the response to every pair of bytes."""
        vectors, tables = self.weights["bytes"], {}
        for w in WIDTHS:
            single = (vectors @ self.weights[f"filters{w}"].reshape(w, EMBEDDING, FILTERS)).reshape(w, 256, FILTERS)
            tables[w] = [np.ascontiguousarray((single[i][:, None] + single[i + 1]).reshape(-1, FILTERS))
                         for i in range(0, w, 2)]
        return tables

    def probabilities(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """As ``forward``, but with responses looked up in ``pair_tables``, which takes less time per byte."""
        pairs = (windows[:, :-1].astype(np.intp) << 8) | windows[:, 1:]
        pooled = []
        for w in WIDTHS:
            count = windows.shape[1] - w + 1
            responses = tables[w][0].take(pairs[:, :count], axis=0)
            for place, table in enumerate(tables[w][1:], 1):
                responses += table.take(pairs[:, 2 * place:2 * place + count], axis=0)
            while count > 1:  # halves are compared whole, which is faster than along the short axis
                half = (count + 1) // 2
                responses = np.maximum(responses[:, :half], responses[:, count - half:count])
                count = half
            pooled.append(np.maximum(responses[:, 0] + self.weights[f"bias{w}"], 0))
        return self._softmax(np.hstack(pooled))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy; only the pooled position of a filter passes any on."""
        probabilities, features, places = self.forward(windows)
        error = probabilities.copy()
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        found = {"out": features.T @ error, "out_bias": error.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (features > 0)
        rows = np.arange(len(windows))[:, None]
        for n, w in enumerate(WIDTHS):
            part = back[:, n * FILTERS:(n + 1) * FILTERS]
            inputs = self._unfolded(windows, w)[rows, places[n]]
            found[f"filters{w}"] = np.einsum("bfi,bf->if", inputs, part)
            found[f"bias{w}"] = part.sum(0)
            passed = (part[:, :, None] * self.weights[f"filters{w}"].T).reshape(len(windows), FILTERS, w, EMBEDDING)
            for offset in range(w):
                np.add.at(found["bytes"], windows[rows, places[n] + offset], passed[:, :, offset])
        return found


def cut_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the windows of every text lying at ``starts`` to ``ends`` in ``data``; texts of each window."""
    counts = -(-(ends - starts) // WINDOW)
    text = np.repeat(np.arange(len(starts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[text] + place * WINDOW, text


def read_windows(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows of bytes from ``begins``; what lies beyond ``ends`` is zero."""
    places = begins[:, None] + np.arange(WINDOW)
    inside = places < ends[:, None]
    return np.where(inside, data[np.minimum(places, len(data) - 1)], 0)


def train(texts: list[bytes], labels: list[str], seed: int = SEED) -> ByteNetwork:
    """Fit a network to byte windows and their languages by Adam steps."""
    languages = sorted(set(labels))
    network = ByteNetwork.initial(languages, seed)
    if not texts:
        return network
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(windows, texts, strict=True):
        row[:min(WINDOW, len(text))] = np.frombuffer(text[:WINDOW], np.uint8)
    answers = np.array([languages.index(x) for x in labels])
    rng, step = np.random.default_rng(seed), 0
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            chosen, step = order[at:at + BATCH], step + 1
            for name, gradient in network.gradients(windows[chosen], answers[chosen]).items():
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.99 * second[name] + 0.01 * gradient ** 2
                mean, spread = first[name] / (1 - 0.9 ** step), second[name] / (1 - 0.99 ** step)
                network.weights[name] -= (rate * mean / (np.sqrt(spread) + 1e-8)).astype(np.float32)
    return network


def fit(df: DataFrame, key: str, text: str, language: str, usable: Column) -> ByteNetwork:
    """Train on labelled rows: at most TRAINING_DOCUMENTS per language, chosen by a hash of their key.

    Only ``usable`` rows with a language and a text that has bytes are learned from.
    """
    hashed = F.xxhash64(F.lit(SEED), F.col(key))
    labelled = df.filter(usable & F.col(language).isNotNull() & (F.octet_length(text) > 0))
    # Windows start at hashed places; each is cut in characters and later trimmed to bytes.
    pieces = [F.substring(F.col(text), (1 + F.pmod(F.xxhash64(F.lit(n), F.col(key)),
                                                   F.greatest(F.length(text) - WINDOW, F.lit(1)))).cast("int"),
                          F.lit(WINDOW)) for n in range(TRAINING_WINDOWS)]
    ranked = labelled.select(F.col(language).alias("language"), hashed.alias("order"), F.array(*pieces).alias("pieces"))
    chosen = (ranked.withColumn("n", F.row_number().over(Window.partitionBy("language").orderBy("order", "pieces")))
              .filter(F.col("n") <= TRAINING_DOCUMENTS).orderBy("language", "n").collect())
    texts = [piece.encode() for row in chosen for piece in row["pieces"]]
    return train(texts, [row["language"] for row in chosen for _ in row["pieces"]])


def predict(df: DataFrame, text: str, keep: list[str], network: ByteNetwork) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, its probability.

    A null text, a text without letters and any text when nothing was learned
    are undetermined (``und``, score 0).  Kept columns with the name of a result
    column are replaced; an empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    kept = [c for c in keep if c not in ("lang_pred", "score")]
    narrow = df.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row"),
                       F.col(text).cast("string").alias("text"))

    def votes(texts: pa.Array, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Sum of the window probabilities per text."""
        total = np.zeros((len(texts), len(network.languages)))
        texts = pc.cast(texts, pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"\0", np.uint8)
        begins, owner = cut_windows(data, offsets[:-1], offsets[1:])
        for at in range(0, len(begins), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            ends = offsets[1:][owner[part]]
            share = np.minimum(ends - begins[part], WINDOW)[:, None]
            windows = read_windows(data, begins[part], ends)
            np.add.at(total, owner[part], network.probabilities(windows, tables) * share)
        return total / np.maximum(np.diff(offsets), 1)[:, None]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNDETERMINED], object)
        tables = network.pair_tables()
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            readable = np.asarray(pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False))
            found, score = np.full(len(readable), len(names) - 1), np.zeros(len(readable))
            if len(names) > 1:
                shares = votes(pc.fill_null(batch["text"], ""), tables)
                found = np.where(readable, shares.argmax(1), found)
                score = np.where(readable, np.minimum(shares.max(1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(names[found], pa.string()), pa.array(score)],
                                             names=["row", "lang_pred", "score"])

    schema = narrow.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return narrow.mapInArrow(label, schema).select(*[F.col(f"row.`{c}`").alias(c) for c in kept], "lang_pred", "score")


def held_out(key: str) -> Column:
    """A quarter of the rows, by checksum of the key, that is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    network = fit(documents, "doc_id", "text", "lang", ~held_out("doc_id"))
    rows = documents.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return predict(rows, "text", ["doc_id", "held_out"], network)
