"""Packed sequences: exact ids, no gaps or overlaps, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_every_piece_has_its_place(spark):
    random.seed(2)
    texts = [None, "", " ", "\n\n  a  b \t", "It's  1st; l'été <|endoftext|> x", "漢字 ⅷ ١٢ \U0001f600!", "a" * 5000, "end <", "é́  x"]
    texts += [" ".join(random.choice(["the", "Ere,", "thonx9", "año\n"]) for _ in range(random.choice([3, 50, 700, 4000]))) for _ in range(80)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(8, texts[8], 2)], "doc_id long, text string, offset int")
    tokenizer = Tokenizer.from_file(FILE)
    ids = {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for k, t in enumerate(texts)}
    places, pieces = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs).collect():
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
        places[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.piece, row.start, row.length))
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 1024
    for k, found in pieces.items():
        found = sorted(set(found))
        assert [p for p, _, _ in found] == list(range(len(found)))
        assert sum(n for _, _, n in found) == len(ids[k])
        assert all(n == 1024 for _, _, n in found[1:])
    assert len(pieces) == len(texts)


def test_few_sequences(spark):
    random_lengths = np.random.default_rng(4).lognormal(5.5, 1, 200_000).astype(int).clip(1, 1024)
    for lengths in (random_lengths, np.full(999, 300), np.array([1]), np.array([], int)):
        counts = np.bincount(lengths, minlength=1025)
        plan = packing.plan_packing(counts)
        used = defaultdict(int)
        ends = np.append(plan.key, 0)[1:]
        for key, sequence, end in zip(plan.key, plan.sequence, ends, strict=True):
            times = end - key if end >> 40 == key >> 40 else counts[key >> 40] - (key & ((1 << 40) - 1))
            for k in range(sequence, sequence + times):
                used[k] += key >> 40
        assert sum(used.values()) == lengths.sum() and max(used.values(), default=0) <= 1024
        if len(lengths) > 1000:
            assert len(used) <= 1.002 * lengths.sum() / 1024 + 1


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
