"""Toxicity scores from a lexicon that tolerates misspellings.

The lexicon holds whole words and word stems learned from labelled documents.
Words and longer stems are matched up to one edit, short stems as they are.  All
terms lie in tries, and one automaton walks them with every word: its states are
the sets of (trie node, edits left) that Levenshtein automata of all terms would
be in together, made when first needed and kept.  Most words leave the automaton
after a few letters.

Each hit is weighed by the words around it: a slur in quotation marks or after
"called" or "the word" is a quotation, one near "you" is aimed at somebody.  A
logistic regression over these counts gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayport.llm.columns import text_or_empty
from dayport.session import ship_package

#: Insults that count wherever no labels teach more.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "filth", "idiot", "imbecile",
    "loser", "moron", "pathetic", "retard", "scum", "scumbag", "slut", "stupid", "trash", "vermin", "whore",
    "worthless",
)
REPORTING = frozenset("called calls said says wrote quote quoted word term slur insult phrase reads means".split())
AIMED = frozenset("you your you're youre u ur yourself du dich dein tu toi te vous eres usted".split())
WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)?")
QUOTES = "\"“”„«»‘`"

#: Letters of the stems that are learned, from the start of a word.
STEMS = (4, 5, 6, 7)
#: Letters from which on a stem may be misspelled.
LONG = 6
NAMES = ("exact", "misspelled", "stem", "quoted", "aimed", "any", "length")


class Lexicon:
    """All terms as one automaton; ``look_up`` says how a word matches."""

    def __init__(self, words: tuple[str, ...], stems: tuple[str, ...]):
        self.children: list[dict[str, int]] = [{}, {}, {}]
        self.ends: set[int] = set()
        short = [stem for stem in stems if len(stem) < LONG]
        for root, terms in ((0, words), (1, short), (2, [stem for stem in stems if len(stem) >= LONG])):
            for term in terms:
                node = root
                for letter in term:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                    node = self.children[node][letter]
                self.ends.add(node)
        # A stem's end as it is reached without an edit, and with one.
        long = self.ends & self._below(2)
        self.stem_ends = {(node, 0) for node in self.ends & self._below(1)} | {(node, 1) for node in long}
        self.near_ends = {(node, 0) for node in long}
        self.start = self._closed({(0, 1), (1, 0), (2, 1)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.seen: dict[str, str] = {}

    def _below(self, root: int) -> set[int]:
        found, rest = set(), [root]
        while rest:
            node = rest.pop()
            found.add(node)
            rest.extend(self.children[node].values())
        return found

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states reached by leaving out a letter of a term."""
        left_out = {(child, 0) for node, edits in states if edits for child in self.children[node].values()}
        return frozenset(states | left_out)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            child = self.children[node].get(letter)
            if child is not None:
                after.add((child, edits))
            if edits:
                after.add((node, 0))  # a letter too many
                after.update((other, 0) for other in self.children[node].values())  # a wrong letter
        return self._closed(after)

    def look_up(self, word: str) -> str:
        """"exact", "misspelled", "stem" or "" for a lower-case word."""
        known = self.seen.get(word)
        if known is None:
            if len(self.seen) > 500_000:
                self.seen.clear()
            known = self.seen[word] = self._walk(word)
        return known

    def _walk(self, word: str) -> str:
        state, near = self.start, False
        for letter in word:
            after = self.steps.get((state, letter))
            if after is None:
                after = self.steps[state, letter] = self._step(state, letter)
            state = after
            if not self.stem_ends.isdisjoint(state):
                return "stem"
            near = near or not self.near_ends.isdisjoint(state)
            if not state:
                break
        if any(left and node in self.ends for node, left in state):
            return "exact"
        return "misspelled" if near or any(node in self.ends for node, _ in state) else ""


@dataclass
class Model:
    """A lexicon and the weight of each feature; the defaults hold without labels."""

    stems: tuple[str, ...] = ()
    words: tuple[str, ...] = INSULTS
    weights: tuple[float, ...] = (1.5, 0.5, 1.5, -1.5, 0.5, 2.0, 0.0)
    bias: float = -3.0
    lexicon: Lexicon | None = field(default=None, compare=False)

    def features(self, text: str) -> list[float]:
        """Hits in ``text`` by kind, weighed by the words around them."""
        if self.lexicon is None:
            self.lexicon = Lexicon(self.words, self.stems)
        look_up, lower = self.lexicon.look_up, text.lower()
        hits = {word: kind for word in set(WORD.findall(lower)) if (kind := look_up(word))}
        count = Counter()
        if hits:
            matches = list(WORD.finditer(lower))
            words = [m[0] for m in matches]
            for i, m in enumerate(matches):
                if kind := hits.get(words[i]):
                    before, after = words[max(0, i - 8) : i], words[i + 1 : i + 9]
                    marked = lower[m.start() - 1 : m.start()] in QUOTES and lower[m.end() : m.end() + 1] in QUOTES
                    marked = marked and 0 < m.start() and m.end() < len(lower)
                    if marked or not REPORTING.isdisjoint(before):
                        count["quoted"] += 1
                    else:
                        count[kind] += 1
                        count["aimed"] += not AIMED.isdisjoint(before + after)
            count["any"] = count["exact"] + count["stem"] > 0
            count["length"] = len(words) * count["any"]
        return [float(np.log1p(count[name])) for name in NAMES]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ np.array(self.weights) + self.bias)))


def _terms(batches):
    """(term, rows with label 1, with label 0, contexts) over each batch of labelled texts.

    Contexts is a set of 64 bits, one for each hash of the word before: copies
    of one passage repeat a word often, but always in the same context.
    """
    for batch in batches:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        contexts: dict[str, int] = {}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen, before = set(), ""
            for word in WORD.findall(text.lower()):
                for n in STEMS:
                    if len(word) >= n:
                        seen.add(stem := word[:n])
                        if toxic:
                            contexts[stem] = contexts.get(stem, 0) | 1 << sum(before.encode()) % 63
                before = word
            counts[bool(toxic)].update(seen)
        terms = sorted(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(terms, pa.string()),
                pa.array([counts[1][t] for t in terms], pa.int64()),
                pa.array([counts[0][t] for t in terms], pa.int64()),
                pa.array([contexts.get(t, 0) for t in terms], pa.int64()),
            ],
            ["term", "toxic", "clean", "contexts"],
        )


def _choose(terms: pd.DataFrame, toxic: int, clean: int, most: int) -> tuple[str, ...]:
    """Stems that mark label 1, each the longest that covers the same rows.

    Starts of the lexicon's whole words are passed over, and stems that fewer
    than one in a hundred of the rows with label 1 have.
    """
    rate = ((terms.toxic + 0.5) / (toxic + 1)) / ((terms.clean + 0.5) / (clean + 1))
    known = {word[:n] for word in INSULTS for n in STEMS}
    terms = terms[(rate >= 30) & (terms.toxic >= toxic / 100) & ~terms.term.isin(known)]
    terms = terms.assign(length=terms.term.str.len())
    terms = terms.sort_values(["toxic", "length", "term"], ascending=[False, False, True])
    chosen: dict[str, int] = {}
    for term, rows in zip(terms.term, terms.toxic):
        if len(chosen) == most:
            break
        covered = any(term[:n] in chosen for n in STEMS)
        if not covered and not any(c.startswith(term) and n >= 0.8 * rows for c, n in chosen.items()):
            chosen[term] = int(rows)
    return tuple(sorted(chosen))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic regression by Newton's method, with a light ridge and balanced classes."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    w, ridge = np.zeros(x.shape[1]), np.diag([0.5] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x.T * (share * p * (1 - p))) @ x + ridge
        move = np.linalg.solve(hessian, x.T @ (share * (y - p)) - ridge @ w)
        w += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-6:
            break
    return tuple(w[:-1].tolist()), float(w[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 6_000,
    most_stems: int = 300,
) -> Model:
    """Learn stems and weights from labelled documents.

    At most ``sample`` documents of either label teach the model, chosen by a
    hash of their id; they are read on the executors, and the driver gets
    ``sample`` small rows of counts and the terms that stand out.  Labels other
    than 0 and 1 and ids that are null or missing from ``docs`` are passed
    over.  With labels of one kind only, the model keeps its default weights.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["id"])
    picked = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample) for label in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    chosen = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "id").select("text", "label")
    # The sample is read twice: once for its terms, once for its features.
    chosen = chosen.checkpoint()
    sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Model()
    terms = (
        chosen.mapInArrow(_terms, "term string, toxic long, clean long, contexts long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts"))
        .where((F.col("toxic") >= 4) & (F.bit_count("contexts") >= 4))
        .where(F.col("toxic") * clean >= 20 * F.col("clean") * toxic)
        .orderBy(F.desc("toxic"), "term")
        .limit(20 * most_stems)
        .toPandas()
    )
    model = Model(stems=_choose(terms, toxic, clean, most_stems))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = chosen.select(features("text").alias("x"), "label").toPandas()
    weights, bias = _fit(np.array(rows.x.tolist()), rows.label.to_numpy())
    return Model(stems=model.stems, weights=weights, bias=bias)


def score(model: Model, text: str | Column) -> Column:
    """The toxicity of a text, 0 to 1; null counts as the empty text."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        rows = [model.features(t) for t in texts.to_pylist()]
        return pa.array(model.scores(np.array(rows).reshape(-1, len(NAMES))), pa.float64())

    return scores(text_or_empty(text))
