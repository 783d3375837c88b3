"""What the language network learns from: invented words, one made-up alphabet per language."""

import random

from pyspark.sql import functions as F

from candlewick.llm import language


def test_every_language_is_learned_from_a_bounded_sample(spark, monkeypatch):
    rng, seen = random.Random(2), []
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst"}
    text = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(12))
    # Two languages consist of one text each, repeated; one has more texts than may be drawn.
    rows = [("aa", text("aa"))] * 400 + [("bb", text("bb"))] * 400
    rows += [("cc", text("cc")) for _ in range(300)] + [("dd", text("dd")) for _ in range(10)]
    train = language.train
    monkeypatch.setattr(language, "train", lambda texts, langs: seen.extend(langs) or train(texts, langs))
    docs = spark.createDataFrame(rows, "lang string, text string")
    network = language.learn(docs, texts=50)
    assert {lang: seen.count(lang) for lang in letters} == {"aa": 1, "bb": 1, "cc": 50, "dd": 10}
    read = docs.select("lang", language.language(F.col("text"), network).alias("found"))
    assert {r["lang"] for r in read.select("found.lang").distinct().collect()} == set(letters)
    assert language.learn(docs.limit(0)) is None
