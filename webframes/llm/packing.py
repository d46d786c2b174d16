"""Pack tokenised documents into fixed training windows with little padding.

Each task packs the documents it reads, so nothing is shuffled.  A document
longer than a window is first cut into full windows; what is left of it is
placed by best-fit decreasing: the longest piece first, each into the open
window with the least room that still holds it.  A segment tree over the
amounts of remaining room finds that window in a dozen steps.

A task packs ``BLOCK_TOKENS`` tokens at a time and carries windows that still
have room into the next block.  What is open at the end is laid end to end,
and its last stretch is cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from webframes.llm.word_tables import in_slices

END_OF_DOCUMENT = 2
#: Tokens packed at a time by one task, and the room below which a window counts as full.
BLOCK_TOKENS, CLOSED_BELOW = 4_000_000, 32
#: Words whose ids a task remembers before it starts afresh; those it meets again are carried over.
REMEMBERED_WORDS = 300_000
ID_BYTES = 4
#: Lower-case letters of western languages, each as a word.
LATIN = " ".join("abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")


@lru_cache(1)
def _encoders(path: str):
    """The tokenizer of a file, read once for all tasks of a Python worker; the
    same without normalising, for lower-case Latin words; and which of its
    ids end a word.  The last two are None if the vocabulary doesn't mark ends
    or takes such words otherwise."""
    from tokenizers import Tokenizer, pre_tokenizers
    encoder = Tokenizer.from_file(path)
    suffix = getattr(encoder.model, "end_of_word_suffix", None)
    if not suffix:
        return encoder, None, None
    plain = Tokenizer(encoder.model)
    plain.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    if plain.encode(LATIN, add_special_tokens=False).ids != encoder.encode(LATIN, add_special_tokens=False).ids:
        return encoder, None, None
    vocabulary = encoder.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return encoder, plain, ends_word


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    For lower-case vocabularies that never join characters across white space:
    a text's ids are then those of its words, so each distinct word is encoded
    once.
    """

    #: Stands between new words that are encoded in one call.
    SEPARATOR = "|"
    #: Marks that the vocabulary never joins to letters before them.
    MARKS = ".,;:!?*#$%&@+=~^()[]{}<>/\\_\"-"
    letters_only = re.compile(f"[{LATIN.replace(' ', '')}]+").fullmatch

    def __init__(self, path: str):
        self.encoder, self.plain, self.ends_word = _encoders(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        (self.mark,) = self.encoder.encode(self.SEPARATOR, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens around it."""
        # A-Z are put in lower case at once; the tokenizer sees to other capitals.
        words = [t.encode("utf-8").lower().decode("utf-8").replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        # Letters are encoded apart from the marks behind them: "word," as "word" and ",".
        composed, stems, others = [], set(), set()
        for word in self._recall(words):
            stem = word.rstrip(self.MARKS)
            if not (stem.isalpha() if stem.isascii() else self.letters_only(stem)):
                others.add(word)
            elif len(stem) == len(word):
                stems.add(word)
            else:
                composed.append((word, stem, word[len(stem):]))
        stems |= self._recall({stem for _, stem, _ in composed})
        others |= self._recall({marks for *_, marks in composed})
        if self.plain:
            self._encode_plain(list(stems))
        else:
            others |= stems
        self._encode_new(list(others))
        for word, stem, marks in composed:
            self.known[word] = self.known[stem] + self.known[marks]

    def _recall(self, words: set[str]) -> set[str]:
        """Bring back what was known before the last fresh start; returns the
        words that are new."""
        new = words.difference(self.known)
        back = new & self.older.keys()
        self.known.update(zip(back, map(self.older.__getitem__, back)))
        return new - back

    def _encode_plain(self, new: list[str]) -> None:
        """Learn lower-case Latin words, which end where a token says so."""
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            ids = np.array(self.plain.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            raw, start = ids.tobytes(), 0
            for word, end in zip(some, ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES).tolist()):
                self.known[word] = raw[start:end]
                start = end

    def _encode_new(self, new: list[str]) -> None:
        plain = [w for w in new if w and self.SEPARATOR not in w]
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            text = f" {self.SEPARATOR} ".join(some)
            ids = np.array(self.encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids)) * ID_BYTES
            raw, start = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist()):
                self.known[word] = raw[start:end]
                start = end + ID_BYTES
        rest = [w for w in new if not w or self.SEPARATOR in w]
        for word, found in zip(rest, self.encoder.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = _id_bytes(found.ids)


def _id_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class RoomIndex:
    """Open windows by remaining room, in a segment tree over 0..``largest``:
    every node counts the windows below it."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window) -> None:
        """Open ``window`` with ``room`` tokens left."""
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, needed: int):
        """Remove and return (room, window) with the least room of at least
        ``needed``, or None."""
        count, node = self.count, self.leaves + needed
        if not count[node]:
            # Up to the first ancestor with an occupied right-hand sibling, then down its left edge.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


class WindowPacker:
    """Places pieces (doc_id, start, ids, doc_tokens) into numbered windows.
    ``rows`` collects (piece..., sequence, offset) once a window is settled."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open = RoomIndex(window)
        self.rows: list[tuple] = []

    def _settle(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, ids, doc_tokens, self.sequence, offset))
            offset += len(ids) // ID_BYTES
        self.sequence += 1

    def pack(self, documents: list[tuple]) -> None:
        """Pack (doc_id, ids) documents; windows with room stay open."""
        tails = []
        for doc_id, ids in documents:
            total = len(ids) // ID_BYTES
            whole = total - total % self.window
            for start in range(0, whole, self.window):
                cut = ids[start * ID_BYTES:(start + self.window) * ID_BYTES]
                self._settle([(doc_id, start, cut, total)])
            if whole < total:
                tails.append((doc_id, whole, ids[whole * ID_BYTES:], total))
        tails.sort(key=lambda piece: -len(piece[2]))
        for piece in tails:
            length = len(piece[2]) // ID_BYTES
            room, pieces = self.open.take_tightest(length) or (self.window, [])
            pieces.append(piece)
            if room == length:
                self._settle(pieces)
            else:
                self.open.add(room - length, pieces)
        for room in range(min(CLOSED_BELOW, self.window)):
            while self.open.windows[room]:
                self._settle(self.open.take_tightest(room)[1])

    def finish(self) -> None:
        """Lay the pieces of all open windows end to end and cut them into
        full windows and then powers of two."""
        left = []
        while (found := self.open.take_tightest(0)) is not None:
            left += found[1]
        tokens = sum(len(piece[2]) for piece in left) // ID_BYTES
        left.reverse()
        while tokens:
            size = self.window if tokens >= self.window else 1 << (tokens.bit_length() - 1)
            tokens -= size
            pieces = []
            while size:
                doc_id, start, ids, total = left.pop()
                length = len(ids) // ID_BYTES
                if length > size:
                    left.append((doc_id, start + size, ids[size * ID_BYTES:], total))
                    ids, length = ids[:size * ID_BYTES], size
                pieces.append((doc_id, start, ids, total))
                size -= length
            self._settle(pieces)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = 4096,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, ids (the piece's token ids as little-endian 32-bit
    integers), doc_tokens, sequence_id and offset within the sequence.
    Every document ends with ``end_id``; a null text counts as empty, so it
    is that one token.  Repeated rows are packed as often as they occur, a
    null doc_id stays null, and other columns are ignored.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names where the task runs.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    fields = ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")
    end = _id_bytes([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path or os.path.join(
            os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer = WindowPacker(window, TaskContext.get().partitionId() << 40)
        key_type = None
        waiting, size = [], 0

        def settled() -> Iterator[pa.RecordBatch]:
            rows, packer.rows = packer.rows, []
            for at in range(0, len(rows), 2000):
                columns = list(zip(*rows[at:at + 2000]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], key_type), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.int64()),
                     pa.array(columns[4], pa.int64()), pa.array(columns[5], pa.int64())],
                    names=list(fields))

        for some in in_slices(batches):
            key_type = some.schema.field("doc_id").type
            texts = [t or "" for t in some.column("text").to_pylist()]
            for doc_id, ids in zip(some.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                waiting.append((doc_id, ids + end))
                size += len(ids) // ID_BYTES + 1
            if size >= BLOCK_TOKENS:
                packer.pack(waiting)
                waiting, size = [], 0
                yield from settled()
        packer.pack(waiting)
        packer.finish()
        yield from settled()

    packed = docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {key}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.selectExpr("doc_id", "start", f"octet_length(ids) div {ID_BYTES} AS length",
                             "ids", "doc_tokens", "sequence_id", "offset")
