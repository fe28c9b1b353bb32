"""SentencePiece byte-pair encoding and decoding through prefix tables.

A text's encoding ends in one certain token at every prefix.  For each position
the table therefore needs only that token: of the vocabulary entries that end
there (found by an Aho-Corasick automaton), it is the one that goes with the
last token of the prefix before it.  Two tokens go together if merging their
joined text gives the same two tokens back.  Reading the table backwards gives
the ids.

Pieces never continue past a space that follows other text, so texts are encoded
word by word, and the ids of frequent words are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.batches import text_slices
from bidflow.session import ship_code

SPACE = "▁"
#: Words whose ids a Python worker remembers, and the longest of them.
REMEMBERED = 300_000
_LONGEST = 64


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback and identity normalization."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        self.bytes = {}
        self.text: list[bytes] = []
        self.scores, self.ids = {}, {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.text.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"" if model.is_control(i) else " ⁇ ".encode())
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                self.scores[piece], self.ids[piece] = model.get_score(i), i
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.halves: dict[str, int] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[tuple[str, int]]:
        """Tokens of a short text by merging the best pair, leftmost first; with each, the length of its left half."""
        parts, halves = list(text), [0] * len(text)
        while True:
            offers = [(-self.scores[x + y], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.scores]
            if not offers:
                return list(zip(parts, halves))
            i = min(offers)[1]
            halves[i : i + 2] = [len(parts[i])]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def half(self, token: str) -> int:
        """Length of the left half that merging makes ``token`` from: 0 for a character, -1 if merging never gives it."""
        if token not in self.halves:
            made = self.merge(token)
            self.halves[token] = made[0][1] if len(made) == 1 else -1
        return self.halves[token]

    def together(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding.

        Goes back through the merges that made both.  They stay apart unless the parts
        that met at the border at some time had a better merge than the one undone.
        """
        if self.half(right) < 0 or left + right in self.scores:
            return False
        never = -float("inf")
        while len(left) > 1 or len(right) > 1:
            made_left = -self.scores[left] if len(left) > 1 else never
            made_right = -self.scores[right] if len(right) > 1 else never
            # of equal merges the one further left came first
            if made_left > made_right:
                left = left[self.half(left) :]
                if (joined := left + right) in self.scores and -self.scores[joined] < made_left:
                    return False
            else:
                right = right[: self.half(right)]
                if (joined := left + right) in self.scores and -self.scores[joined] <= made_right:
                    return False
        return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a run of spaces with the text after it."""
        if word in self.ids and self.half(word) >= 0:
            return (self.ids[word],)
        last = [""] * len(word)  # the last token of the prefix that ends here
        done, pairs = -1, self.pairs
        for end, length in self.automaton.iter(word):
            if end == done:
                continue
            while done < end - 1:  # characters outside the vocabulary
                done += 1
                last[done] = word[done]
            token, start = word[end + 1 - length : end + 1], end - length
            if start < 0:
                fits = self.half(token) >= 0
            else:
                pair = last[start], token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    fits = pairs[pair] = self.together(*pair)
            if fits:
                last[end], done = token, end
        while done < len(word) - 1:
            done += 1
            last[done] = word[done]
        ids, end = [], len(word) - 1
        while end >= 0:
            token = last[end]
            ids += [self.ids[token]] if token in self.ids else [self.bytes[b] for b in reversed(token.encode())]
            end -= len(token)
        return tuple(reversed(ids))

    def words(self, text: str) -> list[str]:
        """The text in parts that are encoded on their own; the first gets a leading space."""
        if not text:
            return []
        parts = text.replace(SPACE, " ").split(" ")
        if "" in parts:
            return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+$", SPACE + SPACE.join(parts))
        return [SPACE + x for x in parts]

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        found = list(map(self.known.get, words))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self.known.get(words[i]) or self.encode_word(words[i])
                    if len(self.known) < REMEMBERED and len(words[i]) <= _LONGEST:
                        self.known[words[i]] = found[i]
        return found

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.encode_words(self.words(text))))

    def decode(self, ids: list[int] | tuple[int, ...]) -> str:
        """The text of ids, without the space put before the first word."""
        raw = b"".join([self.text[i] for i in ids])
        return raw.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load(path: str) -> PieceModel:
    """The model of a file, read once in each Python worker."""
    return PieceModel(path)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """Encode every ``text`` and decode it again.

    Returns for each row: ``id_col``, ids array<int> (no begin or end ids, empty for an
    empty or null text) and decoded, the text that the ids stand for.
    """
    ship_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_file)
        for part in text_slices(batches):
            coded = [model.encode(x) for x in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(coded), np.int32, ends[-1]))
            yield pa.RecordBatch.from_arrays([part.column("id"), ids, pa.array(map(model.decode, coded), pa.string())], ["id", "ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    coded = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
    return coded.withColumnRenamed("id", id_col)
