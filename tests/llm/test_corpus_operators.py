"""Corpus operators against brute force, on rows made up for the tests and on stored tables."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlewick.llm import (decontaminate, graph, jaccard, language, licenses, lines, mixing, pages, repeats, sharding,
                            toxicity)

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("den", "fit", "gor", "sal", "tem", "vix", "zu")]
SCHEMA = "doc_id long, text string, lang string, source string, row_key long, size long, cell string"


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: originals, copies, near copies, shared passages and odd ones."""
    rng = random.Random(5)
    out = [None, "", " \n\t ", "ka", "ka ka", "ka ka ka ka", "é ß", "#*# 12", "x" * 5000, "a b c d e f g h " * 40]
    for _ in range(25):
        out.append(sentence(rng, rng.choice([6, 9, 12, 30, 120, 600])))
    shared = sentence(rng, 60)
    for text in out[10:30]:
        words = text.split()
        for changes in (0, 1, 2, 5):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            out.append(" ".join(copy))
        out.append(sentence(rng, 20) + "\n" + shared + "\n" + sentence(rng, 15))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Clashing extra columns, null languages and sources, over several partitions."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, 2, "c")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (101, 100)]
    got = dict(graph.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


@pytest.mark.parametrize(("width", "num"), [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_equal_brute_force(docs, texts, width, num):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    parent = list(range(len(sets)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= num * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = jaccard.similar_groups(docs, jaccard.Similarity(width, num, 100)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (i, len(s), root(i)) for i, s in enumerate(sets)]


def test_tiles_find_the_same_groups(docs, monkeypatch):
    like = jaccard.Similarity(3, 80, 100)
    whole = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, like).collect()}
    monkeypatch.setattr(jaccard, "TILE", 4)
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, like).collect()} == whole


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = jaccard.one_per_group(docs.union(docs))
    groups = {r.doc_id: (r.component_id, r.n_shingles) for r in jaccard.similar_groups(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (c, n) in groups.items() if i == c or not n)
    assert kept.columns == docs.columns
    assert jaccard.one_per_group(no_docs).count() == 0


def test_unrelated_texts_with_one_doc_id_all_stay(spark):
    rng = random.Random(17)
    rows = [(doc_id, sentence(rng, 40)) for doc_id in (None, None, None, 7, 7, 8)]
    copies = [(None, rows[3][1]), (9, rows[0][1]), (None, ""), (None, " ")]
    kept = jaccard.one_per_group(spark.createDataFrame(rows + copies, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[1:] + copies[1:])


def test_repeated_strings_equal_brute_force(docs, texts, no_docs):
    got = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data, spans = (text or "").encode(), []
        for k in range(len(data) - 99):
            if data[k:k + 100] not in seen:
                seen.add(data[k:k + 100])
            elif spans and k <= spans[-1][1]:
                spans[-1][1] = k + 100
            else:
                spans.append([k, k + 100])
        kept = bytes(b for k, b in enumerate(data) if not any(a <= k < e for a, e in spans))
        assert [[s.start, s.end] for s in got[i].spans] == spans
        assert (got[i].n_bytes, bytes(got[i].kept)) == (len(data), kept)
    assert repeats.without_repeats(no_docs).count() == 0


def test_rows_delivered_twice_lose_nothing_to_each_other(docs):
    once = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    twice = repeats.without_repeats(docs.union(docs).coalesce(1)).collect()
    assert len(twice) == 2 * len(once) and all(r == once[r.doc_id] for r in twice)


def test_line_counts_and_common_lines(spark, docs, texts, no_docs):
    got = {r.doc_id: r for r in lines.quality(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        filled = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {p for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
        assert tuple(got[i][c] for c in lines.COUNTS) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)),
            len(repeated))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    rng = random.Random(3)
    menu = "Home News 2024 Contact and all the other long menu entries of this host " * 2
    pages_ = [(i, f"{menu}\n{sentence(rng, 15 if i == 3 else 90)}", "h") for i in range(30)]
    site = spark.createDataFrame(pages_, "doc_id long, text string, source string")
    assert [r.doc_id for r in lines.quality(site).where("not kept").collect()] == [3]
    assert not lines.cleaned(site).where(F.col("text").contains("Home")).count()
    assert lines.quality(no_docs).count() == 0


def test_shards_are_even_and_gapless(docs, texts, no_docs):
    rows = sharding.sharded(docs, 4).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append((r.slot, len((r.text or "").encode()) + 8))
    assert len(rows) == len(texts)
    for held in by_shard.values():
        assert sorted(s for s, _ in held) == list(range(len(held)))
    sizes = [sum(n for _, n in held) for held in by_shard.values()]
    largest = max(len((t or "").encode()) for t in texts)
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 2 * largest
    assert sharding.sharded(no_docs, 4).count() == 0


def test_copies_of_one_text_fill_many_shards(spark):
    same = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"))
    counts = [r["count"] for r in sharding.sharded(same, 8).groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 4


def test_mix_nears_targets_with_many_documents(spark):
    rng = random.Random(11)
    many = spark.createDataFrame([(i, "w " * int(rng.lognormvariate(3, 1)), f"s{i % 4}") for i in range(3000)],
                                 "doc_id long, text string, source string")
    taken = mixing.mixed(many).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(taken) == 4 and all(abs(r.taken - r.target) <= 2 for r in taken)


def test_mix_of_few_documents(docs, texts, no_docs):
    rows = mixing.mixed(docs).collect()
    targets = {(r.source_size, r.target): 0 for r in rows}
    for r in rows:
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
        targets[r.source_size, r.target] += r.taken
    largest = max(len((t or "").split()) for t in texts)
    assert all(abs(taken - target) <= largest for (_, target), taken in targets.items())
    assert abs(sum(t for _, t in targets) - sum(r.size for r in rows)) < 1e-6
    assert sorted(mixing.mixed(docs).collect()) == sorted(rows)
    mixture = mixing.mixture(docs)
    assert mixture.columns == docs.columns and mixture.count() == sum(r.copies for r in rows)
    assert mixing.mixture(no_docs).count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 10), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 60, "b": 30, None: 30, "c": 0})


def test_leaks_equal_brute_force(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    items = spark.read.parquet(os.path.join(data_dir, "sf0.01", "benchmark.parquet"))

    def runs(words):
        return {tuple(words[k:k + 3]) for k in range(len(words) - 2)}
    # No stored item has a question mark, so its halves are question and answer.
    wanted = {}
    for i, text in items.collect():
        words = re.findall(r"[^\W_]+", text.lower())
        wanted[i] = [runs(words[:len(words) // 2]), runs(words[len(words) // 2:])]
    expected = {(d, i) for d, t in docs.select("doc_id", "text").collect()
                for r in [runs(re.findall(r"[^\W_]+", t.lower()))] for i, parts in wanted.items()
                if all(2 * len(part & r) >= len(part) for part in parts)}
    assert expected and {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()} == expected
    left = decontaminate.without_leaks(docs, items)
    assert left.count() == docs.count() - len({d for d, _ in expected})


def test_a_leak_needs_question_and_answer(spark):
    """Items and texts made up for the test."""
    question = "which metal did the old harbour bell of Vantry contain besides tin?"
    items = [(1, question + " copper"), (2, "name the river that crosses Oldmarsh twice before the weir"),
             (3, question + " mostly lead with traces of silver and zinc"), (4, "where is the lighthouse of Quill?")]
    texts = [(1, question), (2, question + " Answer: copper."), (3, "copper " * 50),
             (4, question + " It is mostly lead with traces of silver and zinc"), (5, "Where is the lighthouse of Quill"),
             (6, "filler words here " * 3000 + question + " copper " + "and more of them " * 3000), (7, None), (8, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontaminate.leaks(docs.union(docs), spark.createDataFrame(items * 2, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(d, i) for d, i in [(2, 1), (4, 3), (5, 4), (6, 1)]
                                                            for _ in range(2)]
    assert {r.answer_overlap for r in found if r.item_id == 4} == {None}


def test_leaks_without_items_or_texts(docs, no_docs, spark):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "ka lo mi ne pu ra? ka")], "item_id long, text string")
    assert decontaminate.leaks(no_docs, items).count() == 0
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.without_leaks(docs, items.where("text = ''")).count() == docs.count()


def test_toxicity_and_language_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    grammar = toxicity.learn(docs, labels.where(part != 0))
    scored = docs.join(labels.where(part == 0), "doc_id").select(
        "toxic", toxicity.toxicity(F.col("text"), grammar).alias("p")).collect()
    hits = [r.toxic for r in scored if r.p >= 0.5]
    assert sum(hits) >= 0.85 * len(hits) and sum(hits) >= 0.85 * sum(r.toxic for r in scored)
    network = language.learn(docs.where(part != 0))
    read = docs.where(part == 0).select("lang", language.language(F.col("text"), network).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in read) >= 0.98 * len(read)


def test_denied_abuse_weighs_less():
    import numpy as np
    import pyarrow as pa
    _, whole, _ = toxicity._stems(*toxicity._lower(pa.array(["grobian"])))
    grammar = toxicity.Grammar(whole, np.array([5.0]), toxicity.PRIOR)
    aimed, denied, quoted, clean = grammar.score(pa.array(
        ["you grobian.", "you are not a grobian.", "they wrote grobian.", "you. not here"]))
    assert aimed > denied > clean and aimed > quoted > clean


def test_models_on_odd_rows(docs, no_docs, texts):
    grammar = toxicity.learn(docs, no_docs.select("doc_id", F.lit(1).alias("toxic")))
    assert all(0 <= r[0] <= 1 for r in docs.select(toxicity.toxicity(F.col("text"), grammar)).collect())
    for network in (language.learn(docs), language.learn(no_docs)):
        got = docs.select("doc_id", language.language(F.col("text"), network).alias("p")).collect()
        assert {r.doc_id for r in got if r.p.lang == "und"} >= {0, 1, 2} and len(got) == len(texts)


def test_license_notices(spark):
    mit = licenses.TEMPLATES["MIT"][2]
    changed = mit.replace("free of charge", "at no charge").replace("merge, ", "")
    rows = [(1, f"Intro words here.\n{mit}\nMore."), (2, changed), (3, "RELEASED under\nthe MIT license!"),
            (4, "The license of this poem is poetic."), (5, None), (6, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in sorted(got)] == [(1, "MIT"), (2, "MIT"), (3, "MIT")]
    first, second, third = sorted(got)
    assert first.coverage == third.coverage == 1.0 and 0.9 < second.coverage < 1.0
    assert first.start == 3 and first.text.startswith("Permission") and first.text.endswith("Software")


def test_page_text(spark):
    article = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>menu</nav>"
               "<div class='cookie-notice'>we use cookies</div><article><h1>A &amp; B</h1><p>one\n <b>two</b><br>three"
               "<p>four<form>mail</form><section id='comments'><article>me too</article></section></article>"
               "<footer>foot</footer></body></html>")
    plain = "<div>Shop of all good things here</div><p>only {0} page {0} says {0}</p>"
    rows = [(1, "http://a.b/c", article), (2, None, None), (3, "http://a.b/", "")]
    rows += [(k, "http://x.y/z", plain.format(f"w{k}")) for k in range(10, 20)]
    got = {r.page_id: r.text for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\n\none two three\n\nfour" and got[2] == got[3] == ""
    assert got[12] == "only w12 page w12 says w12" and len(got) == len(rows)


def test_kept_bytes_hash_like_the_text(docs):
    row = repeats.without_repeats(docs.where("doc_id = 8"), 100).select("kept", F.sha2("kept", 256).alias("h")).first()
    assert row.h == hashlib.sha256(row.kept).hexdigest()
