"""Turn documents into fill-in-the-middle examples.

Two cuts divide a text into prefix, middle and suffix, which are written in
another order with a mark before each, so that a model learns to fill a gap.
Cuts fall between units, such as lines.

A wavelet matrix over the classes of all characters (newline, other white
space, end of sentence, anything else) counts any class up to any place.  The
ranks of the classes that end a unit add up to the number of units, and
bisection on the same sum finds where the k-th unit ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.llm.word_tables import in_slices

OTHER, STOP, BLANK, NEWLINE = range(4)
LEVELS = 2
#: The classes of characters that end a unit.
UNITS = {"lines": (NEWLINE,), "words": (BLANK, NEWLINE), "sentences": (STOP, NEWLINE)}
MARKS = ("<P>", "<S>", "<M>")
_ANY_MARK = "<[PSM]>"


class WaveletMatrix:
    """Ranks over a sequence of small numbers.  Each level holds one bit of
    every number, stably sorted by the bits above, with counts of its ones."""

    def __init__(self, classes: np.ndarray):
        self.ones, self.zeros = [], []
        for level in reversed(range(LEVELS)):
            bits = (classes >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits, dtype=np.int64)]))
            self.zeros.append(len(bits) - int(self.ones[-1][-1]))
            classes = np.concatenate([classes[bits == 0], classes[bits == 1]])

    def rank(self, number: int, places: np.ndarray) -> np.ndarray:
        """How often ``number`` stands before each place."""
        begin = np.zeros_like(places)
        for level, ones, zeros in zip(reversed(range(LEVELS)), self.ones, self.zeros):
            if number >> level & 1:
                begin, places = zeros + ones[begin], zeros + ones[places]
            else:
                begin, places = begin - ones[begin], places - ones[places]
        return places - begin


class UnitIndex:
    """Counts and finds the units of texts that are laid end to end."""

    def __init__(self, texts: list[str], unit: str):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        known = np.zeros(128, np.uint8)
        known[[9, 11, 12, 13, 32]] = BLANK
        known[[ord(c) for c in ".!?"]] = STOP
        known[10] = NEWLINE
        classes = np.where(codes < 128, known[np.minimum(codes, 127)], OTHER)
        self.matrix, self.ending = WaveletMatrix(classes), UNITS[unit]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths)
        self.begins = self.ends - lengths
        self.before = self._ended(self.begins)
        last = np.isin(classes[np.maximum(self.ends - 1, 0)], self.ending) if len(classes) else False
        self.complete = self._ended(self.ends) - self.before
        #: Units of each text, with one more for a rest that nothing ends.
        self.counts = self.complete + ((lengths > 0) & ~last)

    def _ended(self, places: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, places) for c in self.ending)

    def ends_of(self, numbers: np.ndarray) -> np.ndarray:
        """Characters of each text up to the end of its unit of that number."""
        low, high = self.begins.copy(), self.ends.copy()
        wanted = self.before + numbers
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._ended(middle) >= wanted
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        # Past the last complete unit the bisection ends at the end of the text.
        return low - self.begins


def _number(key: Column, seed: int, group: int) -> Column:
    """One of eight unsigned 32-bit numbers drawn from a document's key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 8 * group + 1, 8)
    return F.conv(digits, 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, unit: str = "lines", percent: int = 100, suffix_first_percent: int = 50,
                   seed: int = 7) -> DataFrame:
    """Rearrange the texts of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, n (units), form, prefix_chars,
    middle_chars and output.  ``form`` is "psm" (prefix, suffix, middle), "spm"
    (suffix, prefix, middle) or "plain", which leaves the text as it is:
    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of
    these as spm.  Empty texts and those that hold one of the marks stay plain
    and have no cuts; null counts as empty.

    All choices follow from doc_id and ``seed``, so repeated rows give equal
    results; rows without doc_id share theirs.  Other columns are ignored.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    draws = docs.select("doc_id", "text", *(_number(key, seed, i).alias(f"draw{i}") for i in range(4)))
    key_type = docs.schema["doc_id"].dataType.simpleString()

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_slices(batches):
            texts = [t or "" for t in some.column("text").to_pylist()]
            index = UnitIndex(texts, unit)
            draw = [some.column(f"draw{i}").to_numpy() for i in range(4)]
            cuts = [draw[i] % (index.counts + 1) for i in range(2)]
            first, second = (index.ends_of(c).tolist() for c in (np.minimum(*cuts), np.maximum(*cuts)))
            plain, suffix_first = draw[2] % 100 >= percent, draw[3] % 100 < suffix_first_percent
            rows = []
            for text, a, b, leave, turn in zip(texts, first, second, plain.tolist(), suffix_first.tolist()):
                if leave or not text or any(m in text for m in MARKS):
                    rows.append(("plain", None, None, text))
                elif turn:
                    rows.append(("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"))
                else:
                    rows.append(("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"))
            form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), pa.array(index.counts), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return draws.mapInArrow(
        arrange, f"doc_id {key_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a row of ``fill_in_middle``."""
    parts = F.split(output, _ANY_MARK, 4)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.col(output)))
