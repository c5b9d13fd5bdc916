"""Language identification of texts in made-up languages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dayport.llm import languages

SCHEMA = "doc_id long, text string, lang string, found string"
SOUNDS = {"aa": "ka ri to mu sen dal".split(), "bb": "sch ung ver ich ter rau".split(), "ç": "ção lhe nho ez qu ara".split()}


def text_of(lang: str, draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(1)
    langs = [draw.choice([*SOUNDS, "aa"]) for _ in range(600)]
    rows = [(i, text_of(lang, draw, draw.randint(8, 200)), lang, "x") for i, lang in enumerate(langs)]
    copies = [(1000 + i, "the same text again and again", "aa", "x") for i in range(400)]
    odd = [(2000, None, "aa", "x"), (2001, "", "bb", "x"), (2002, "12 !!", "ç", "x"), (2003, "x" * 3_000_000, None, "x")]
    docs = spark.createDataFrame(rows + copies + odd, SCHEMA).repartition(4)
    known = languages.train(docs.where("doc_id % 3 > 0"), samples=40, chars=100)
    assert known.names[0] == "aa" and sorted(known.names) == ["aa", "bb", "ç"]
    assert all(len(content) < 40 * 210 for content in known.dictionaries)
    assert known.dictionaries[0].count(b"the same text") == 1
    got = {r.doc_id: r.answer for r in docs.select("doc_id", languages.identify(known, "text").alias("answer")).collect()}
    held = [(got[i].lang, lang) for i, _, lang, _ in rows if i % 3 == 0]
    assert sum(a == b for a, b in held) > 0.98 * len(held)
    assert all(got[i].lang == "und" and got[i].score == 0 for i in (2000, 2001, 2002))
    assert got[2003].lang in SOUNDS and all(0 <= answer.score <= 1 for answer in got.values())


def test_narrow_margins_are_rejected(spark):
    draw = random.Random(2)
    docs = spark.createDataFrame([(i, text_of(lang, draw, 50), lang, "") for i, lang in enumerate(["aa", "bb"] * 50)], SCHEMA)
    known = languages.train(docs)
    both = docs.select(F.concat("text", F.lit(" "), F.lit(text_of("aa", draw, 50))).alias("text"), "lang")
    sure = docs.select(languages.identify(known, "text", min_margin=0.1).lang.alias("lang")).where("lang = 'und'").count()
    mixed = both.where("lang = 'bb'").select(languages.identify(known, "text", min_margin=0.3).lang.alias("lang"))
    assert sure == 0 and {r.lang for r in mixed.collect()} == {"und"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", None, None)], SCHEMA)
    known = languages.train(docs)
    assert known == ((), ())
    assert docs.select(languages.identify(known, "text").alias("answer")).first().answer.lang == "und"
