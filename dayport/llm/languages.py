"""Language identification by compression.

A compressor that has just read German shortens German best.  Each language has a
sample of its texts as a raw-content dictionary for Zstandard; a text is encoded
with every dictionary, and the language that makes it smallest is its own.  A
text is encoded in blocks that each start from the dictionary alone: otherwise
a long text would soon be its own dictionary, and all languages would do alike.
Texts and dictionaries are in lower case, which leaves more to find again.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dayport.llm.columns import text_or_empty

#: What a text without a language is called.
UNKNOWN = "und"
#: Bytes of a text that are encoded at once.
_BLOCK = 2048
_LEVEL = 6
#: How many times the texts needed are drawn, as repeated ones count once.
_SPARE = 4


class Languages(NamedTuple):
    """Languages, the one with most texts first, and the dictionary of each."""

    names: tuple[str, ...]
    dictionaries: tuple[bytes, ...]


def train(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", samples: int = 512, chars: int = 256
) -> Languages:
    """Dictionaries of all languages that ``docs`` name, from a bounded sample of their texts.

    A dictionary holds a passage of ``chars`` characters, at a place that the
    text's hash tells, of each of ``samples`` different texts of its language, or
    of all if there are fewer.  That is what reaches the driver, for each
    language.  Rows without a language or a letter teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    labelled = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Languages((), ())
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, _SPARE * samples / n))])
    draw = F.xxhash64("text")
    chosen = labelled.where(F.shiftrightunsigned(draw, 11) * 2.0**-53 < share[F.col("lang")])
    at = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.char_length("text") - chars + 1)).cast("int")
    passages = chosen.select("lang", draw.alias("draw"), F.substring("text", at + 1, F.lit(chars)).alias("passage"))
    order = Window.partitionBy("lang").orderBy("draw", "passage")
    first = passages.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= samples)
    found: dict[str, list[str]] = {lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for row in first.orderBy("lang", "place").collect():
        found[row.lang].append(row.passage)
    return Languages(tuple(found), tuple("\n".join(passages).lower().encode() for passages in found.values()))


def _blocks(text: bytes) -> list[bytes]:
    """A text in blocks of about equal size, at most ``_BLOCK`` bytes each."""
    size = -(-len(text) // -(-len(text) // _BLOCK))
    return [text[i : i + size] for i in range(0, len(text), size)]


class Classifier:
    """Encodes texts with the dictionary of each language."""

    def __init__(self, languages: Languages):
        self.names = languages.names
        self.encoders = []
        for content in languages.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=_LEVEL)
            self.encoders.append(
                zstandard.ZstdCompressor(_LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )

    def sizes(self, text: str) -> np.ndarray:
        """Bytes of the encoded text for each language."""
        blocks = _blocks(text.lower().encode())
        return np.array([sum(len(encoder.compress(block)) for block in blocks) for encoder in self.encoders])

    def classify(self, text: str) -> tuple[str, float, float]:
        """The language, its score, and by which part of its size the runner-up's is larger.

        The score is the language's probability if each encoded bit halves a
        text's, and all languages are as likely beforehand.
        """
        if not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        more = np.delete(sizes, best) - sizes[best]
        score = 1 / (1 + float(np.exp2(-8.0 * np.minimum(more, 100)).sum()))
        return self.names[best], score, float(more.min(initial=sizes[best]) / sizes[best])


@lru_cache(maxsize=2)
def _classifier(languages: Languages) -> Classifier:
    """One classifier for each Python worker."""
    return Classifier(languages)


def identify(languages: Languages, text: str | Column, min_margin: float = 0.0) -> Column:
    """The language of a text: a struct of ``lang``, ``score`` (0 to 1) and ``margin``.

    ``margin`` says how much larger the text is in the next best language, as a
    part of its size.  Texts with less than ``min_margin`` are rejected: their
    language is ``und``, as is that of null texts and texts without a letter,
    whose score is 0.  Equal sizes go to the more common language.
    """

    @F.arrow_udf("struct<lang:string,score:double,margin:double>")
    def found(texts: pa.Array) -> pa.Array:
        classifier = _classifier(languages)
        rows = [classifier.classify(text.as_py()) for text in texts]
        rows = [(lang if margin >= min_margin else UNKNOWN, score, margin) for lang, score, margin in rows]
        names = ["lang", "score", "margin"]
        kinds = [pa.string(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(3)], names)

    return found.asNondeterministic()(text_or_empty(text))
