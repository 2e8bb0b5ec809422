import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from waitline.llm import numbering, packing


def sequences(lengths, capacity):
    plan = packing.plan(Counter(lengths), capacity)
    packed = Counter()
    for pattern, times in plan:
        assert times > 0 and sum(a * n for a, n in pattern) <= capacity
        for a, n in pattern:
            packed[a] += n * times
    assert packed == Counter(lengths)
    return sum(times for _, times in plan)


def fewest(items, capacity):
    """Smallest number of sequences, by trying every packing."""
    items = sorted(items, reverse=True)
    best = len(items)

    def place(i, room):
        nonlocal best
        if len(room) >= best:
            return
        if i == len(items):
            best = len(room)
            return
        for r in sorted(set(room)):
            if r >= items[i]:
                rest = list(room)
                rest.remove(r)
                place(i + 1, rest + [r - items[i]])
        place(i + 1, room + [capacity - items[i]])

    place(0, [])
    return best


def test_plans_are_valid_and_nearly_best():
    rng = np.random.default_rng(4)
    extra = 0
    for _ in range(150):
        capacity = int(rng.integers(5, 30))
        items = rng.integers(1, capacity + 1, rng.integers(1, 10)).tolist()
        found, best = sequences(items, capacity), fewest(items, capacity)
        assert found <= best + 1
        extra += found - best
    assert extra <= 5


def test_fixed_sets_never_cost_a_sequence():
    rng = np.random.default_rng(5)
    for _ in range(150):
        capacity = int(rng.integers(5, 25))
        items = rng.integers(1, capacity + 1, rng.integers(1, 10)).tolist()
        counts = np.bincount(items, minlength=capacity + 1)
        fixed = sum(n for _, n in packing.fix_dominating(counts))
        rest = np.repeat(np.arange(capacity + 1), counts).tolist()
        assert fixed + fewest(rest, capacity) == fewest(items, capacity)


def test_many_items_fill_the_sequences():
    rng = np.random.default_rng(6)
    lengths = np.minimum(rng.lognormal(6, 1, 200_000).astype(int) + 1, 2048)
    least = math.ceil(lengths.sum() / 2048)
    assert sequences(lengths.tolist(), 2048) <= 1.001 * least


TEXTS = [None, "", "  \n", "Word word, isn't it? <|endoftext|> é É", "a" * 9000,
         "long text " * 4000, "same", "same", "x y z 漢字 ́"]


def test_pieces_match_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(packing, "_MEMORY_WORDS", 5)
    monkeypatch.setattr(numbering, "BLOCK_ROWS", 4)
    plain = Tokenizer.from_file(packing.default_tokenizer())
    docs = spark.createDataFrame(
        [(i if i else None, t, 1) for i, t in enumerate(TEXTS)],
        "doc_id long, text string, length int")
    found = defaultdict(dict)
    filled = defaultdict(list)
    for r in packing.pack_documents(docs, packing.default_tokenizer()).collect():
        found[r.doc_id or 0][r.piece] = r
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids
                       + [0], "<u4")
        for k, start in enumerate(range(0, len(ids), 2048)):
            part, r = ids[start:start + 2048], found[i].pop(k)
            assert (r.start, r.length) == (start, len(part))
            assert r.ids_crc32 == zlib.crc32(part.tobytes())
        assert not found[i]
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.token_pieces(docs, path, with_ids=True).first().ids[-1] == 0
    assert packing.pack_documents(docs.limit(0), path).count() == 0
