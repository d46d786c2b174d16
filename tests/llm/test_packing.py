"""Packing: exact round trip of token ids, gapless windows, little padding."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from webframes.llm.packing import RoomIndex, WordTokenizer, pack_documents

SCHEMA = "doc_id long, text string, sequence_id string"


def test_plain_words_are_not_normalised():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Trees, zwibbelgroxification; tree don't", "a I straße TREES!? zwibbelgroxification's <|endoftext|> startoftext",
             "été, été*** groxé$$$ (689) ΣΑΣ tree\"-"]
    words, full, seen = WordTokenizer(path), Tokenizer.from_file(path), []

    class Watched:
        def encode_batch_fast(self, some, **options):
            seen.extend(some)
            return full.encode_batch_fast(some, **options)

    words.encoder = Watched()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == [
        full.encode(t, add_special_tokens=False).ids for t in texts]
    assert not {"trees", "tree", "zwibbelgroxification", "a", "i"} & set(" ".join(seen).lower().split())
    assert not {"été", "été,", "été***", "groxé", "groxé$$$", "straße"} & set(" ".join(seen).lower().split())


def test_round_trip_and_padding(spark):
    rng = random.Random(5)
    words = ["tree", "Stone's", "l'été", "a|b", "|", "x\ty", "42%", "…", "<|endoftext|>", "über,", ""]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 30, 900]))) for _ in range(300)]
    texts += [None, "", " \n ", "long word " * 6000, "same", "same"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], None)]
    out = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(2), window=256).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in out:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        got = sorted(pieces[i])
        if i == 5:  # the repeated row is packed twice
            assert sum((ids for _, ids, _ in got), []).__len__() == 2 * len(want)
            continue
        assert sum((ids for _, ids, _ in got), []) == want
        assert all(total == len(want) for _, _, total in got)
    padding = tokens = 0
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        tokens += end
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.02 * tokens


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_room_index_finds_the_tightest_window():
    rng, index, rooms = random.Random(1), RoomIndex(100), []
    for _ in range(3000):
        if rng.random() < 0.5:
            room = rng.randint(0, 100)
            index.add(room, room)
            rooms.append(room)
        else:
            needed = rng.randint(0, 100)
            fitting = [r for r in rooms if r >= needed]
            found = index.take_tightest(needed)
            assert found == ((min(fitting),) * 2 if fitting else None)
            if fitting:
                rooms.remove(min(fitting))
