"""Toxicity: the automaton against edit distances, and accuracy on held-out labels.

The insults and labels here are made up for the test.
"""

from __future__ import annotations

import random

from dayport.llm import queries, toxicity
from dayport.session import read_table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    terms = ("idiot", "scum", "loser", "lose")
    lexicon = toxicity.Lexicon(terms, ("vequ", "morvast"))
    draw = random.Random(1)
    for _ in range(5000):
        word = list(draw.choice([*terms, "vequilla", "morvastic", "morvast", "other"]))
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "s", "o"])
        word = "".join(word)
        near = min(distance(word, t) for t in terms)
        near = min(near, *(max(1, distance(word[:n], "morvast")) for n in range(len(word) + 1)))
        want = "stem" if word.startswith(("vequ", "morvast")) else {0: "exact", 1: "misspelled"}.get(near, "")
        assert lexicon.look_up(word) == want, word


def test_quotation_scores_lower():
    model = toxicity.Model()
    aimed, quoted = (model.features(t) for t in ("you are an idiot and scum", 'he said the word "idiot" is a slur'))
    low, high = model.scores(toxicity.np.array([quoted, aimed]))
    assert low < 0.5 < high


def test_only_words_before_a_term_report_it():
    model = toxicity.Model()
    text = "idiot he said and left the room"
    assert model.features(text)[:5] == model.features("one two three four five six seven eight nine " + text)[:5]
    assert model.features(text)[3] == 0 < model.features("he said idiot")[3]


def test_held_out_accuracy(spark, tables):
    scores = queries.toxicity_scores(spark, tables)
    labels = read_table(spark, tables, "labels")
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    assert right >= 0.9 * len(rows) and any(r.predicted for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "scum"), (4, "idiot " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (9, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert model == toxicity.Model()
    got = docs.select(toxicity.score(model, "text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in got) and got[3].s > 0.5 > got[0].s == got[1].s
