"""Language identification by a small convolutional network over bytes.

Texts are lower-cased and cut into windows of fixed length. Filters of several
widths slide over the embedded bytes of a window; the maximum of each filter
goes into a softmax over the languages. A text's languages are scored by the
mean log-probability of all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm.labelled import held_out

WINDOW = 256
WIDTHS, FILTERS, EMBEDDED = (2, 3, 4), 16, 8
WINDOWS_AT_ONCE = 256
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; number signs such as ½ and Ⅷ are none."""
    return any(map(str.isalpha, text))


class ByteNetwork:
    """Weights of the network, its training by gradient descent, and its predictions."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.languages = languages
        self.weights = {"embed": draw(256, EMBEDDED, scale=0.5), "dense": draw(len(WIDTHS) * FILTERS, len(languages), scale=0.1), "bias": np.zeros(len(languages), np.float32)}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = draw(width * EMBEDDED, FILTERS, scale=(width * EMBEDDED) ** -0.5)

    def _pool(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, at least 0, and all responses."""
        embedded = self.weights["embed"][windows].reshape(len(windows), -1)
        pooled, responses = [], []
        for width in WIDTHS:
            patches = sliding_window_view(embedded, width * EMBEDDED, axis=1)[:, ::EMBEDDED]
            response = (self.weights[f"filter{width}"].T @ patches.reshape(-1, width * EMBEDDED).T).reshape(FILTERS, *patches.shape[:2])
            pooled.append(response.max(axis=2))
            responses.append(response)
        return np.maximum(np.concatenate(pooled), 0).T, responses

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language for each row of bytes."""
        return self._log_softmax(self._pool(windows)[0])

    def _log_softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["dense"] + self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.004, seed: int = 6) -> ByteNetwork:
        """Trains on rows of bytes and their language numbers, with the Adam rule. Half of the rows are cut short at random, for short texts."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        place = np.arange(windows.shape[1])
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                step += 1
                length = np.where(rng.random(len(some)) < 0.5, len(place), rng.integers(16, len(place), len(some)))
                seen = np.where(place < length[:, None], windows[some], ord(" "))
                for name, slope in self._gradient(seen, labels[some]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope**2 - square[name])
                    self.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradient(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        pooled, responses = self._pool(windows)
        error = np.exp(self._log_softmax(pooled))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slopes = {"dense": pooled.T @ error, "bias": error.sum(axis=0), "embed": np.zeros_like(self.weights["embed"])}
        back = (error @ self.weights["dense"].T) * (pooled > 0)
        row = np.arange(len(windows))[:, None, None]
        for k, (width, response) in enumerate(zip(WIDTHS, responses)):
            # Only the bytes under a filter's largest response take part.
            under = windows[row, response.argmax(axis=2).T[:, :, None] + np.arange(width)]
            of_filter = back[:, k * FILTERS : (k + 1) * FILTERS]
            patches = self.weights["embed"][under].reshape(len(windows), FILTERS, -1)
            slopes[f"filter{width}"] = np.einsum("nfp,nf->pf", patches, of_filter)
            spread = of_filter[:, :, None] * self.weights[f"filter{width}"].T
            np.add.at(slopes["embed"], under.reshape(-1), spread.reshape(-1, EMBEDDED))
        return slopes


def to_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the lower-cased texts in rows of WINDOW, each text's last row filled up with spaces, and the rows' number for each text."""
    data = [text.lower().encode() for text in texts]
    rows = np.array([max(1, -(-len(x) // WINDOW)) for x in data], int)
    joined = b"".join(x.ljust(n * WINDOW) for x, n in zip(data, rows.tolist()))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), rows


def fit_languages(docs: DataFrame, per_language: int = 1500) -> ByteNetwork:
    """A network trained on about ``per_language`` passages of one window for each language.

    ``docs`` has doc_id, text and lang. Documents are drawn by a hash of their
    id, and a passage from anywhere in the document; those without text or
    language are left out.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork([UNKNOWN])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, per_language / n))]), F.col("lang"))
    length = F.greatest(F.char_length("text") - WINDOW, F.lit(0)) + 1
    passage = F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit("place")), length) + 1).cast("int"), F.lit(WINDOW))
    drawn = known.where(draw < share).select("lang", passage.alias("passage"), "doc_id").toPandas().sort_values(["doc_id", "lang", "passage"])
    drawn = drawn[[has_letter(x) for x in drawn["passage"]]]
    languages = sorted(counts)
    windows, rows = to_windows(drawn["passage"].tolist())
    return ByteNetwork(languages).fit(windows, np.repeat(drawn["lang"].map(languages.index).to_numpy(int), rows))


def language(text: Column, network: ByteNetwork) -> Column:
    """Struct of lang_pred and score, its probability. Texts that are null or have no letter are "und" with score 0."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            lettered = [i for i, text in enumerate(texts) if text and has_letter(text)]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if lettered:
                windows, rows = to_windows([texts[i] for i in lettered])
                each = np.concatenate([network.log_probabilities(windows[at : at + WINDOWS_AT_ONCE]) for at in range(0, len(windows), WINDOWS_AT_ONCE)])
                mean = np.add.reduceat(each.astype(float), np.cumsum(rows) - rows) / rows[:, None]
                chance = np.exp(mean - mean.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                for i, best, score in zip(lettered, chance.argmax(axis=1).tolist(), chance.max(axis=1).tolist()):
                    names[i], scores[i] = network.languages[best], score
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that learned from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
