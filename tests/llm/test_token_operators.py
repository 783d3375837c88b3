"""Packing, alignment and periodic runs against plain versions, on small rows made up here."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import alignment, packing, runs
from candlewick.llm.vocabularies import byte_level, pieces, tokenizer_file, word_tokenizer

SCHEMA = "doc_id long, text string, length string, runs int"
ODD = [None, "", "  \t\n", "a", "Don't stop, it's 12.5% of <|endoftext|> naïve CAFÉ", "x " * 3000, "中文 и русский\x0bтекст",
       "▁ under \u0085 bars", "same row", "same row"]


def frame(spark, texts):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i if i % 7 else None, t, "other", 5) for i, t in enumerate(texts)], SCHEMA)


def scrambled(n, seed):
    letters, rng = "abcXYZ 12 \t\n\x0b'sé́\u0085中Σς.,!ıİ가▁", random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_words_encode_like_whole_texts():
    texts = [t or "" for t in ODD] + scrambled(2000, 1)
    content = tokenizer_file("word_bpe_49k.json")
    ids, counts = word_tokenizer(content).encode(texts)
    whole = [e.ids for e in Tokenizer.from_str(content.decode()).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in whole]
    assert ids.tolist() == list(itertools.chain.from_iterable(whole))


def test_byte_level_encodes_like_the_file():
    content = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True
    texts = [t or "" for t in ODD] + scrambled(500, 2)
    assert [byte_level(content)[0].encode_ordinary(t) for t in texts] == [
        e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_pieces_fill_sequences_without_gaps(spark):
    texts = ODD + scrambled(60, 3)
    found = packing.pieces(frame(spark, texts), tokenizer_file("word_bpe_49k.json"), capacity=100)
    rows = packing.packed(found.withColumn("offset", F.lit("replaced")), 100).collect()
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packing.packed(found, 100)).collect()}
    by_sequence, by_document = {}, {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append(r)
        if r["doc_id"] is not None:
            by_document.setdefault(r["doc_id"], []).append(r)
    for held in by_sequence.values():
        held.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == [0, *itertools.accumulate(r["length"] for r in held)][:-1]
    assert sorted(map(len, whole.values())) == sorted(4 * sum(r["length"] for r in h) for h in by_sequence.values())
    assert max(map(len, whole.values())) <= 400
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    for doc_id, held in by_document.items():
        held.sort(key=lambda r: r["piece"])
        assert all(r["length"] == 100 for r in held[:-1])
        ids = np.frombuffer(b"".join(r["ids"] for r in held), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]


def test_fullest_combination_and_plan():
    rng = random.Random(4)
    for _ in range(200):
        lengths = sorted((rng.randrange(1, 20) for _ in range(rng.randrange(1, 7))), reverse=True)
        room = rng.randrange(30)
        sums = {sum(c) for n in range(len(lengths) + 1) for c in itertools.combinations(lengths, n)}
        taken = packing.fullest(dict(Counter(lengths)), room)
        assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= room)
        assert not Counter(taken) - Counter(lengths)
    # Ten of 6 and twenty of 2 fill ten sequences of 10 exactly.
    assert packing.plan({6: 10, 2: 20}, 10)[:, 2].max() == 0
    assert sorted(packing.plan({6: 10, 2: 20}, 10).tolist()) == [[2, 0, 0, 0, 2], [6, 0, 0, 4, 1]]
    assert packing.plan({}, 10).shape == (0, 5)


def test_packing_of_nothing_and_of_wrong_lengths(spark):
    assert packing.packed(spark.createDataFrame([], "length long, x string")).columns == ["length", "x", "sequence_id", "offset"]
    assert packing.packed(spark.createDataFrame([], "length long, x string")).count() == 0
    with pytest.raises(ValueError):
        packing.packed(spark.createDataFrame([(11,)], "length long"), 10)


def plain_alignment(text, a, b):
    """(n_a, n_b, groups, links) by comparing every token of one side with every one of the other."""
    (encoder, tokens_a), (model, tokens_b) = a, b
    ids_a, ids_b = (encoder.encode_ordinary(" " + text), model.encode(text)) if text else ([], [])
    whole = b" " + (text or "").encode()
    if not text or any(b"".join(t[i] for i in ids) != whole for t, ids in ((tokens_a, ids_a), (tokens_b, ids_b))):
        return 0, 0, "", []
    ends_a = list(itertools.accumulate(len(tokens_a[i]) for i in ids_a))
    ends_b = list(itertools.accumulate(len(tokens_b[i]) for i in ids_b))
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                               for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        start = end
    links = [(i, j) for i, e in zip(ids_a, ends_a) for j, f in zip(ids_b, ends_b)
             if max(e - len(tokens_a[i]), f - len(tokens_b[j])) < min(e, f)]
    return len(ids_a), len(ids_b), ";".join(groups), links


def test_alignment_holds_little_text_at_once(monkeypatch):
    monkeypatch.setattr(alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 1)))
    texts = ["some words " * 1000] * 300
    rows = pa.RecordBatch.from_pydict({"doc_id": range(300), "text": texts})
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = list(alignment._align(*files)(iter([rows])))
    assert [i for part in found for i in part["doc_id"].to_pylist()] == list(range(300))
    assert max(part.num_rows for part in found) * len(texts[0]) <= 1 << 20
    assert len({block for part in found for block in part["block"].to_pylist()}) == 1


def test_alignment_equals_plain_version(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    texts = [t[:300] if t else t for t in ODD] + scrambled(150, 5)
    rows = alignment.weighed(alignment.aligned(frame(spark, texts).repartition(3), *files)).collect()
    plain = [plain_alignment(t, byte_level(files[0]), pieces(files[1])) for t in texts]
    counts = Counter(link for p in plain for link in p[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    want = Counter((i if i % 7 else None, n_a, n_b, groups, len(links), sum(counts[x] == best[x[1]] for x in links),
                    sum(counts[x] for x in links)) for i, (n_a, n_b, groups, links) in enumerate(plain))
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"])
                   for r in rows) == want
    assert alignment.weighed(alignment.aligned(frame(spark, texts).limit(0), *files)).count() == 0


def test_diagonals_on_long_stretches_and_shifts():
    rng = np.random.default_rng(6)
    for _ in range(100):
        base = np.cumsum(rng.integers(1, 4, 300))
        a, b = (np.union1d(base[rng.random(300) < keep], base[-1:]) for keep in rng.choice([0.5, 0.98, 1.0], 2))
        last_a, last_b = alignment.diagonals(a, b)
        common = np.intersect1d(a, b)
        assert np.array_equal(a[last_a], common) and np.array_equal(b[last_b], common)


def plain_runs(word, shortest):
    """Every run, by trying all periods at all places."""
    n, found = len(word), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and word[i] == word[i + period]:
                i += 1
            if i - start >= period and i - start + period >= shortest:
                found.setdefault((start, i - start + period), period)  # the smallest period comes first
            i += i == start
    return sorted((s, length, p) for (s, length), p in found.items())


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def test_runs_equal_plain_version():
    rng = random.Random(7)
    for shortest in (2, 5, 12):
        texts = [fibonacci(150), "".join("ab"[i.bit_count() & 1] for i in range(128)), "a" * 60, "", "ab"]
        for _ in range(60):
            part = "".join(rng.choice("abcdefgh"[:rng.choice([2, 3, 8])]) for _ in range(rng.randrange(30)))
            texts.append(part + part[rng.randrange(30):] * rng.randrange(5) + part[:rng.randrange(9)])
        word = np.frombuffer("".join(texts).encode(), np.uint8).astype(np.uint64)
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        first = np.cumsum([0, *map(len, texts)]).tolist()
        want = [[s + first[k], length, p] for k, t in enumerate(texts) for s, length, p in plain_runs(t, shortest)]
        assert runs.periodic_runs(word, text, shortest).tolist() == want


def test_collapsed_texts(spark):
    texts = ODD + ["start " + "one two three " * 6 + "end", "a b\tc " * 2]
    rows = runs.collapsed(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    found = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert [tuple(x) for x in found[5]["runs"]] == [(0, 3000, 1)] and found[5]["collapsed"] == "x"
    assert [tuple(x) for x in found[10]["runs"]] == [(1, 18, 3)]
    assert found[10]["collapsed"] == "start one two three end" and found[10]["n_words"] == 20
    assert found[11]["collapsed"] == "a b c a b c" and found[11]["runs"] == []
    assert (found[2]["n_words"], found[2]["collapsed"]) == (0, "")
    assert runs.collapsed(frame(spark, texts).limit(0)).count() == 0
    with pytest.raises(ValueError):
        runs.collapsed(frame(spark, texts), 1)
