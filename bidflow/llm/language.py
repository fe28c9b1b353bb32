"""Language identification by cross-parsing.

Labelled text of each language becomes a suffix automaton.  A text is parsed
against each of them: every phrase is the longest match from where the phrase
before ended.  The fewer phrases it takes, the closer the text is to the language.
Each costs the logarithm of the longest labelled text's length, for all languages
alike, so that a language with little text has no cheaper phrases.  Among equals,
phrases that the language uses often count for a little less.

Texts are parsed as lower-case UTF-8 with all other characters than letters as
spaces.  Whole texts are read, in segments that are parsed side by side; a phrase
ends with its segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.batches import text_slices, utf8
from bidflow.session import ship_code

UNKNOWN = "und"
#: Labelled texts for each language, and the characters taken from the middle of each.
FIT_TEXTS, FIT_CHARS = 128, 400
SEGMENT = 128

_BYTES = np.arange(256)
_SPELLED = np.where(((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128), _BYTES, 32).astype(np.uint8)


@dataclass
class Automaton:
    """All substrings of a text; state 1 is the empty one, and 0 means no such substring."""

    classes: np.ndarray  # byte -> column, 0 for bytes that don't occur
    steps: np.ndarray  # states x columns, flat
    gains: np.ndarray  # log2 of how often each state's substrings occur, a hundredth of it
    cost: float  # of a phrase

    @classmethod
    def of(cls, text: bytes) -> Automaton:
        classes = np.zeros(256, np.int32)
        classes[sorted(set(text))] = np.arange(1, len(set(text)) + 1)
        links, lengths, steps, counts = [0, 0], [0, 0], [{}, {}], [0, 0]
        last = 1
        for code in classes[np.frombuffer(text, np.uint8)].tolist():
            state = len(steps)
            links.append(1), lengths.append(lengths[last] + 1), steps.append({}), counts.append(1)
            at = last
            while at and code not in steps[at]:
                steps[at][code] = state
                at = links[at]
            if at:
                target = steps[at][code]
                if lengths[target] != lengths[at] + 1:
                    copy = len(steps)
                    links.append(links[target]), lengths.append(lengths[at] + 1), steps.append(dict(steps[target])), counts.append(0)
                    links[target] = copy
                    while at and steps[at].get(code) == target:
                        steps[at][code] = copy
                        at = links[at]
                    target = copy
                links[state] = target
            last = state
        for state in sorted(range(2, len(steps)), key=lengths.__getitem__, reverse=True):
            counts[links[state]] += counts[state]
        width = int(classes.max()) + 1
        table = np.zeros((len(steps), width), np.int32)
        for state, onward in enumerate(steps):
            table[state, list(onward)] = list(onward.values())
        return cls(classes, table.ravel() * width, np.log2(np.maximum(counts, 1)).astype(np.float32) / 100, float(np.log2(len(text) + 2)))

    def parse(self, raw: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Weighted phrases of each segment; segments come longest first."""
        width = int(self.classes.max()) + 1
        codes = self.classes[raw]
        state, total = np.full(len(begin), width, np.int32), np.zeros(len(begin), np.float32)
        active = np.searchsorted(-size, -np.arange(int(size[0]) if len(size) else 0), side="left")
        for i, n in enumerate(active.tolist()):
            code = codes[begin[:n] + i]
            onward = self.steps[state[:n] + code]
            ended = np.flatnonzero((onward == 0) | (code == 0))
            if len(ended):
                total[ended] += self.cost - self.gains[state[ended] // width]
                first = self.steps[width + code[ended]]
                onward[ended] = np.where((first == 0) | (code[ended] == 0), width, first)
            state[:n] = onward
        return total + np.where(state != width, self.cost - self.gains[state // width], 0)


def spelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of non-null texts in lower case, with one space for anything between them, and where texts start."""
    raw, starts = utf8(pc.utf8_lower(texts))
    raw = _SPELLED[raw]
    keep = np.ones(len(raw), bool)
    keep[1:] = (raw[1:] != 32) | (raw[:-1] != 32)
    return raw[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def with_letters(texts: pa.Array) -> np.ndarray:
    """Which of the non-null texts have a letter."""
    return np.array([any(map(str.isalpha, x)) for x in texts.to_pylist()], bool)


def identify(texts: pa.Array, models: dict[str, Automaton]) -> tuple[list[str], np.ndarray]:
    """Language and score of non-null texts."""
    raw, starts = spelled(texts)
    counts = -(-np.diff(starts) // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), counts)
    begin = starts[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    size = np.minimum(starts[owner + 1] - begin, SEGMENT)
    order = np.argsort(-size, kind="stable")
    costs = np.stack([np.bincount(owner[order], m.parse(raw, begin[order], size[order]), len(texts)) for m in models.values()], 1)
    names = list(models)
    best = costs.argmin(1)
    ranked = np.sort(costs, 1)
    second = ranked[:, 1] if len(names) > 1 else 2 * ranked[:, 0]
    letters = with_letters(texts)
    score = np.where(letters & (second > 0), 1 - ranked[:, 0] / np.maximum(second, 1e-9), 0.0)
    return [names[b] if ok else UNKNOWN for b, ok in zip(best, letters)], score.clip(0, 1)


def train(labelled: DataFrame) -> dict[str, Automaton]:
    """One automaton for each value of ``lang``, from at most ``FIT_TEXTS`` texts (id, text, lang).

    For each language, the rows fall into ``FIT_TEXTS`` parts by hashed id, and each
    part gives the middle of one text.
    """
    key = F.xxhash64("id")
    middle = F.expr(f"substring(text, greatest(1, int(length(text) / 2) - {FIT_CHARS // 2}), {FIT_CHARS})")
    parts = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang", F.pmod(key, F.lit(FIT_TEXTS)).alias("part"))
    texts: dict[str, list[str]] = {}
    for row in parts.agg(F.min_by(middle, F.struct(key, "text")).alias("text")).orderBy("lang", "part").collect():
        texts.setdefault(row.lang, []).append(row.text)
    models = {lang: Automaton.of(spelled(pa.array([" ".join(found)]))[0].tobytes()) for lang, found in texts.items()}
    cost = max((m.cost for m in models.values()), default=0.0)
    return {lang: replace(m, cost=cost) for lang, m in models.items()}


def identify_languages(docs: DataFrame, models: dict[str, Automaton], id_col: str = "doc_id") -> DataFrame:
    """``id_col``, lang_pred and score (0 to 1, the lead over the next language) of every row.

    ``und`` with score 0 where the text is null or has no letter, or without any model.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            n = part.num_rows
            names, scores = identify(part.column("text"), shared.value) if shared.value else ([UNKNOWN] * n, np.zeros(n))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, models: dict[str, Automaton], fill: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in some language, with all their columns.

    The string column ``fill`` gets the language where it is null.  Without any model, the
    texts that have a letter stay, and nothing is filled.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            if not shared.value:
                yield part.filter(pa.array(with_letters(texts), pa.bool_()))
                continue
            names = pa.array(identify(texts, shared.value)[0], pa.string())
            if fill:
                at = part.schema.get_field_index(fill)
                part = part.set_column(at, part.schema.field(at), pc.coalesce(part.column(at), names.cast(part.schema.field(at).type)))
            yield part.filter(pc.not_equal(names, UNKNOWN))

    return docs.mapInArrow(run, docs.schema)
