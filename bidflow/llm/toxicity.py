"""Toxicity of texts by a small convolutional network, trained here with numpy.

Words are hashed to embeddings.  Filters over one, two and three words in a row
slide over the whole text; the largest response of each filter feeds a logistic
output.  Embeddings start with what their words say about labelled texts,
and all parameters are then trained by gradient steps.  Labelled texts that took
no part in the steps set a threshold for each language.  The language of a text
is guessed from its own words.  A score of 0.5 lies exactly on the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.batches import text_slices, utf8
from bidflow.llm.words import ALPHANUMERIC, word_hashes
from bidflow.session import ship_code

#: Labelled texts that a model is fitted on, at most (about).
FIT_ROWS = 12000
BUCKETS = 1 << 19
#: Words of fewer labelled texts tell nothing about others.
LEAST_TEXTS = 10
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, each text followed by empty ones (0), and where texts start."""
    hashes, first = word_hashes(*utf8(texts), ALPHANUMERIC)
    pad = max(WIDTHS)
    starts = first + pad * np.arange(len(first))
    out = np.zeros(starts[-1], np.int64)
    out[np.arange(len(hashes)) + pad * np.repeat(np.arange(len(texts)), np.diff(first))] = (hashes % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    return out, starts


@dataclass
class Model:
    embeddings: np.ndarray  # BUCKETS x DIMENSIONS
    filters: list[np.ndarray]  # for each width: width x DIMENSIONS x FILTERS
    weights: np.ndarray  # of the pooled responses, then the constant
    languages: np.ndarray  # BUCKETS x languages: log-likelihood of words
    thresholds: np.ndarray  # by language

    def responses(self, words: np.ndarray) -> np.ndarray:
        """Of all filters at each word: words x (widths * FILTERS)."""
        out = []
        tail = np.zeros(max(WIDTHS), np.int64)
        given = self.embeddings[np.concatenate([words, tail])]
        for width, filters in zip(WIDTHS, self.filters):
            out.append(sum(given[i : len(words) + i] @ filters[i] for i in range(width)))
        return np.concatenate(out, axis=1)

    def pooled(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        every = self.responses(words)
        # windows that start behind the first empty word reach into the next text
        ends = starts[1:] - max(WIDTHS) + 1
        top = np.maximum.reduceat(every, np.stack([starts[:-1], ends], 1).ravel(), axis=0)[::2]
        return np.maximum(top, 0), every

    def margins(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds that each text is toxic, above its language's threshold."""
        top, _ = self.pooled(words, starts)
        likelihood = np.add.reduceat(self.languages[words], starts[:-1], axis=0)
        return top @ self.weights[:-1] + self.weights[-1] - self.thresholds[likelihood.argmax(1)]


def _evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Of each bucket: the log-odds that its words speak for toxic texts, in standard deviations.

    Zero for buckets that fewer than ``LEAST_TEXTS`` texts hold.
    """
    other, toxic = holders = np.zeros((2, BUCKETS), np.int64)
    for words, label in zip(texts, labels):
        holders[int(label), np.unique(words)] += 1
    sizes = [(labels == x).sum() + 1 for x in (1, 0)]
    odds = np.log((toxic + 0.5) / sizes[0]) - np.log((other + 0.5) / sizes[1])
    known = toxic + other >= LEAST_TEXTS
    known[0] = False
    return np.where(known, odds / np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5)), 0)


def fit(texts: list[np.ndarray], labels: np.ndarray, languages: list[str], epochs: int = 4, seed: int = 1) -> Model:
    """Train on labelled texts, given as buckets of words; the last fifth only sets the thresholds."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    texts, labels, languages = [texts[i] for i in order], labels[order].astype(float), [languages[i] for i in order]
    cut = max(1, len(texts) * 4 // 5)

    names = sorted(set(languages))
    spoken = np.stack([np.bincount(np.concatenate([t for t, x in zip(texts, languages) if x == n]), minlength=BUCKETS) for n in names], 1)
    spoken[0] = 0
    model = Model(
        rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
        [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.concatenate([np.full(len(WIDTHS) * FILTERS, 0.1), [-2.0]]).astype(np.float32),
        np.log((spoken + 0.1) / (spoken.sum(0) + 0.1 * BUCKETS)).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    evidence = _evidence(texts[:cut], labels[:cut])
    model.embeddings[:, 0] = evidence / 2
    model.embeddings[evidence == 0] = 0
    for filters in model.filters:
        filters[0, 0] += 1 / len(filters)
    steps = [np.full_like(x, 1e-4) for x in (model.embeddings, *model.filters, model.weights)]

    def move(values: np.ndarray, squares: np.ndarray, gradient: np.ndarray, at=slice(None), rate: float = 0.05) -> None:
        squares[at] += gradient * gradient
        values[at] -= rate * gradient / np.sqrt(squares[at])

    for _ in range(epochs):
        for some in np.array_split(rng.permutation(cut), max(1, cut // 32)):
            part = np.concatenate([texts[i] for i in some])
            edges = np.cumsum([0, *(len(texts[i]) for i in some)])
            top, every = model.pooled(part, edges)
            error = (1 / (1 + np.exp(-(top @ model.weights[:-1] + model.weights[-1]))) - labels[some]) / len(some)
            back = error[:, None] * model.weights[:-1] * (top > 0)
            peaks = np.stack([every[a : b - max(WIDTHS) + 1].argmax(0) + a for a, b in zip(edges, edges[1:])])
            move(model.weights, steps[-1], np.append(error @ top, error.sum()).astype(np.float32))
            padded = np.concatenate([part, np.zeros(max(WIDTHS), np.int64)])
            grown = np.zeros((len(padded), DIMENSIONS), np.float32)
            for k, (width, filters) in enumerate(zip(WIDTHS, model.filters)):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for i in range(width):
                    seen = model.embeddings[padded[peaks[:, own] + i]]
                    np.add.at(grown, peaks[:, own] + i, back[:, own, None] * filters[i].T[None])
                    move(filters[i], steps[1 + k][i], np.einsum("tf,tfd->df", back[:, own], seen))
            touched = np.flatnonzero(grown.any(1) & (evidence[padded] != 0))
            buckets, place = np.unique(padded[touched], return_inverse=True)
            total = np.zeros((len(buckets), DIMENSIONS), np.float32)
            np.add.at(total, place, grown[touched])
            move(model.embeddings, steps[0], total, buckets)

    # by language: the threshold with the fewest mistakes, in the middle of its gap
    held = slice(cut, len(texts)) if len(texts) - cut >= 50 else slice(0, len(texts))
    margins = np.concatenate([model.margins(t, np.array([0, len(t)])) for t in texts[held]])
    known = np.array(languages[held])
    model.thresholds = np.array([_threshold(margins, labels[held], known == n) for n in names], np.float32)
    return model


def _threshold(margins: np.ndarray, labels: np.ndarray, own: np.ndarray, least: int = 30) -> float:
    if labels[own].sum() < least:
        own = np.ones_like(own)  # too few toxic texts of this language: use all
    order = np.argsort(margins[own])
    values, truth = margins[own][order], labels[own][order]
    mistakes = np.concatenate([[0], np.cumsum(truth)]) + np.concatenate([np.cumsum((1 - truth)[::-1])[::-1], [0]])
    best = np.flatnonzero(mistakes == mistakes.min())
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    return float(edges[best[len(best) // 2]])


def train(labelled: DataFrame, max_rows: int = FIT_ROWS) -> Model | None:
    """Fit a model on ``labelled``: id, text, toxic (0 or 1) and lang.

    Above ``max_rows`` rows, those whose id hashes low are used.  None without rows of
    both labels.
    """
    rows = labelled.filter("toxic IS NOT NULL AND text IS NOT NULL")
    total = labelled.filter("toxic IS NOT NULL").select("id").count()
    scale = 1 << 30
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(scale)) < int(min(1.0, max_rows / max(1, total)) * scale))
    ship_code(labelled.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, starts = _buckets(part.column("text"))
            lists = pa.ListArray.from_arrays(starts.astype(np.int32), words.astype(np.int32))
            yield pa.RecordBatch.from_arrays([lists, part.column("toxic"), part.column("lang")], ["words", "toxic", "lang"])

    rows = sample.select("text", F.col("toxic").cast("int").alias("toxic"), F.coalesce("lang", F.lit("")).alias("lang"))
    found = rows.mapInArrow(run, "words array<int>, toxic int, lang string").toArrow()
    labels = found["toxic"].to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    texts = [row.values.to_numpy() for chunk in found["words"].chunks for row in chunk]
    return fit(texts, labels, found["lang"].to_pylist())


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and score of every row: 0 to 1, toxic from 0.5 on; null texts count as empty.

    Without a model every score is 0.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for part in text_slices(batches):
            margins = net.margins(*_buckets(part.column("text"))) if net else np.full(part.num_rows, -np.inf)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-margins.astype(float).clip(-500, 500))))], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
