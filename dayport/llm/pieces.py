"""SentencePiece BPE encoding with seeded merge-dropout, and decoding.

An agenda holds the candidate merges of a word, best first.  Each candidate
that comes up is skipped with a fixed probability, decided by a hash of the
seed, the document, the word's place in it and how many candidates came before:
every occurrence of a word is cut afresh, yet in the same way on every run.
Whatever is skipped, the pieces spell the same text, so decoding loses nothing.

Many words are merged at once, as the rows of a table of symbols: each step takes
the best candidate of every row.  Distinct words are merged once without skips, and
again for each occurrence that skips a candidate.

The model file is read by the driver and sent along with the tasks; executors
need no access to it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Container
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from dayport.llm.columns import text_or_empty
from dayport.llm.words import chunks, mixed

#: More than the candidates of any word, and the rank of what is no candidate.
_NEVER = np.iinfo(np.int32).max
_LETTER, _STOP = "[A-Za-z\u00C0-\u024F]", "[.,;:!?]"
#: Symbols that the tables of words have room for; longer words are merged one by one.
_WIDTHS = (4, 8, 12, 16, 24, 48)
#: Words of a table, few enough for a processor's cache.
_ROWS = 1 << 14


def gaps(keys: np.ndarray, dropout: float) -> np.ndarray:
    """For each key, how many candidates are merged before the next one is skipped."""
    draws = (mixed(keys) >> np.uint64(11)) * 2.0**-53
    return np.minimum(np.log1p(-draws) / np.log1p(-dropout), _NEVER).astype(np.int64)


def skipped(draw: np.uint64, dropout: float, most: int) -> set[int]:
    """The numbers of the candidates that a word skips, of at most ``most``; ``draw`` is its random number."""
    levels = np.arange(most)
    numbers = np.cumsum(gaps(levels.astype(np.uint64) + draw, dropout)) + levels
    return set(numbers[numbers < most].tolist())


class Pieces:
    """A model's pieces, with blanks where the model writes U+2581.

    A text's own U+2581 is thus spelled in bytes and survives decoding.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.rank: dict[str, int] = {}
        self.spelled: list[bytes] = []
        scores: dict[str, float] = {}
        self.byte = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(not processor.is_byte(i) for i in self.byte):
            raise ValueError("the model has no byte fallback, so some texts could not be decoded")
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i).replace("▁", " ")
            if processor.is_byte(i):
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.spelled.append(b"")
            else:
                self.spelled.append(piece.encode())
                self.ids[piece] = i
                scores[piece] = processor.get_score(i)
        order = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = {piece: order[score] for piece, score in scores.items()}
        # All pairs of pieces that join to a piece, sorted, and what they become.
        self.none = len(self.spelled)  # the symbol after a word's end
        joins = [
            (self.ids[piece[:i]] * (self.none + 1) + self.ids[piece[i:]], whole, self.rank[piece])
            for piece, whole in self.ids.items()
            for i in range(1, len(piece))
            if piece[:i] in self.ids and piece[i:] in self.ids
        ]
        last = ((self.none + 1) ** 2, self.none, _NEVER)
        self.pairs, *becomes = np.array(sorted([*joins, last]), np.int64).T.copy()
        self.wholes, self.ranks = (part.astype(np.int32) for part in becomes)
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        # Merges never cross a blank after a letter, nor a line feed, if no piece does.
        apart = not any(re.search(r"[^ ] |\n.|.\n", piece, re.DOTALL) for piece in self.ids)
        self.words = re.compile(r"\n| *[^ \n]+| +" if apart else r"(?s).+")
        # Nor do they join a letter with a stop after it, so "end." and "end," share their word.
        if apart and not any(re.search(_LETTER + _STOP, piece) for piece in self.ids):
            self.words = re.compile(rf" *{_LETTER}+(?={_STOP})|{self.words.pattern}")

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The characters of all words as pieces, unknown ones as their bytes, and how many each word has."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol, size = self.letters[code], np.ones(len(code), np.int64)
        unknown = symbol < 0
        if unknown.any():
            size[unknown] += sum((code[unknown] >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
            spelled = code[unknown].tobytes().decode("utf-32-le").encode()
            symbol = np.repeat(symbol, size)
            symbol[symbol < 0] = np.array(self.byte, np.int32)[np.frombuffer(spelled, np.uint8)]
        ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, words)])]
        return symbol, np.diff(ends)

    def _found(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where pairs stand among those that join; the last place is for those that don't."""
        pair = left * np.int64(self.none + 1) + right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, place, len(self.pairs) - 1)

    def merge(self, table: np.ndarray, draws: np.ndarray | None, dropout: float) -> np.ndarray:
        """Merge each row's symbols in place and return how many candidates came up.

        Rows end in at least one ``none``.  With ``draws``, a number for each row,
        candidates are skipped as ``skipped`` says.
        """
        tried, row = np.zeros(len(table), np.int64), np.arange(len(table))
        columns, symbols = np.arange(table.shape[1] - 1), table.copy()
        # The rank of each symbol's merge with the next one.
        ranks = np.full(table.shape, _NEVER, np.int32)
        ranks[:, :-1] = self.ranks[self._found(symbols[:, :-1], symbols[:, 1:])]
        skip = np.full(len(table), _NEVER) if draws is None else gaps(draws, dropout)
        level, step = np.zeros(len(table), np.uint64), 0
        while len(row):
            best = ranks.argmin(axis=1)
            done = ranks[np.arange(len(row)), best] == _NEVER
            if done.any():
                table[row[done]], tried[row[done]] = symbols[done], step
                left = ~done
                row, symbols, ranks, best = row[left], symbols[left], ranks[left], best[left]
                skip, level = skip[left], level[left]
            passed = skip == step
            i = np.flatnonzero(passed)
            if len(i):
                ranks[i, best[i]] = _NEVER
                level[i] += np.uint64(1)
                skip[i] += 1 + gaps(draws[row[i]] + level[i], dropout)
            i = np.flatnonzero(~passed)
            at = best[i]
            whole = self.wholes[self._found(symbols[i, at], symbols[i, at + 1])]
            # What comes after a merged pair moves up by one.
            from_ = np.where(passed, len(columns), best)[:, None]
            np.copyto(symbols[:, :-1], symbols[:, 1:], where=columns > from_)
            np.copyto(ranks[:, :-1], ranks[:, 1:], where=columns >= from_)
            symbols[i, at] = whole
            ranks[i, at] = self.ranks[self._found(whole, symbols[i, at + 1])]
            # Before the first symbol stands the row's last one, which is none.
            ranks[i, at - 1] = self.ranks[self._found(symbols[i, at - 1], whole)]
            step += 1
        return tried

    def encode_word(self, word: str, skip: Container[int] = ()) -> tuple[bytes, int]:
        """The ids of one word's pieces, as 32-bit numbers, and how many candidate merges came up.

        ``skip`` has the numbers of those that are skipped, counted from 0.
        """
        symbols, tried = self._merge_word(word, skip)
        ids, found = self.ids, []
        for symbol in symbols:
            known = ids.get(symbol)
            found.extend([known] if known is not None else [self.byte[b] for b in symbol.encode()])
        return array("i", found).tobytes(), tried

    def _merge_word(self, word: str, skip: Container[int]) -> tuple[list[str], int]:
        """Merge with the agenda as a heap, for words of any length."""
        rank, symbols, tried = self.rank, list(word), 0
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda = [(rank[p], i, p) for i, p in enumerate(map("".join, zip(word, word[1:]))) if p in rank]
        heapify(agenda)
        while agenda:
            best, i, piece = heappop(agenda)
            j = after[i]
            if j >= len(symbols) or not symbols[i] or symbols[i] + symbols[j] != piece:
                continue
            tried += 1
            if tried - 1 in skip:
                continue
            symbols[i], symbols[j] = piece, ""
            after[i] = k = after[j]
            if k < len(symbols):
                before[k] = i
                if (p := piece + symbols[k]) in rank:
                    heappush(agenda, (rank[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + piece) in rank:
                heappush(agenda, (rank[p], h, p))
        return [symbol for symbol in symbols if symbol], tried

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that the pieces spell, without the blank put before it."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids.tolist()])[1:]


class Encoder:
    """Encodes texts; every occurrence of a word draws anew which merges it skips."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        self.pieces = Pieces(model)
        self.dropout = dropout
        self.seed = mixed(np.array([seed], np.int64).astype(np.uint64))

    def encode(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts' pieces in a row, and how many each text has.

        A text's key tells its document from others.
        """
        found = [self.pieces.words.findall(" " + text) if text else [] for text in texts]
        counts = np.array([len(words) for words in found], np.int64)
        coded = pa.array(list(chain.from_iterable(found)), pa.string()).dictionary_encode()
        word, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        symbol, length = self.pieces.symbols(distinct)
        begin = np.cumsum(length) - length
        ids, start, size, tried = self._merged(distinct, symbol, begin, length, np.arange(len(distinct)), None)
        start, size = start[word], size[word]
        if self.dropout:
            draws = self.draws(np.array(keys, np.int64), counts)
            again = np.flatnonzero(gaps(draws, self.dropout) < tried[word])
            more, *places, _ = self._merged(distinct, symbol, begin, length, word[again], draws[again])
            start[again], size[again] = places[0] + len(ids), places[1]
            ids = np.concatenate([ids, more])
        ends = np.cumsum(size)
        taken = ids[np.repeat(start - (ends - size), size) + np.arange(size.sum())]
        return taken, np.diff(np.concatenate([[0], ends])[np.cumsum([0, *counts])])

    def draws(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A random number for each word of each document."""
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return mixed(np.repeat(mixed(self.seed ^ keys.astype(np.uint64)), counts) + place.astype(np.uint64))

    def _merged(
        self,
        words: list[str],
        symbol: np.ndarray,
        begin: np.ndarray,
        length: np.ndarray,
        chosen: np.ndarray,
        draws: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the chosen words; where each one's begin, how many it has and its number of candidates."""
        start, size, tried = np.zeros((3, len(chosen)), np.int64)
        parts, held, none = [np.zeros(0, np.int32)], 0, self.pieces.none
        kind = np.searchsorted(_WIDTHS, length[chosen])
        for number, width in enumerate(_WIDTHS):
            of_width = np.flatnonzero(kind == number)
            for rows in np.split(of_width, range(_ROWS, len(of_width), _ROWS)):
                at = begin[chosen[rows]][:, None] + np.arange(width + 1)
                within = np.arange(width + 1) < length[chosen[rows]][:, None]
                table = np.where(within, symbol[np.minimum(at, len(symbol) - 1)] if len(rows) else 0, np.int32(none))
                tried[rows] = self.pieces.merge(table, None if draws is None else draws[rows], self.dropout)
                size[rows] = (table != none).sum(axis=1)
                start[rows] = held + np.cumsum(size[rows]) - size[rows]
                parts.append(table[table != none])
                held += len(parts[-1])
        for row in np.flatnonzero(kind == len(_WIDTHS)).tolist():
            word = words[chosen[row]]
            skip = () if draws is None else skipped(draws[row], self.dropout, 3 * len(word))
            ids, tried[row] = self.pieces.encode_word(word, skip)
            parts.append(np.frombuffer(ids, np.int32))
            start[row], size[row] = held, len(parts[-1])
            held += len(parts[-1])
        return np.concatenate(parts), start, size, tried


@lru_cache(maxsize=2)
def _encoder(model: bytes, dropout: float, seed: int) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(model, dropout, seed)


def read_model(path: str) -> bytes:
    """The bytes of a model file, read once by the driver."""
    with open(path, "rb") as file:
        return file.read()


def encode(
    text: str | Column, model: bytes, dropout: float = 0.1, seed: int = 0, key: str | Column | None = None
) -> Column:
    """The piece ids of a text, as an array of int; null and empty texts have none.

    ``key`` is a column that tells documents apart, so that equal texts are cut
    differently too, also rows that repeat the one before them; without it, equal
    texts are cut alike.  Without dropout
    these are the ids that SentencePiece itself gives, but for texts that hold
    U+2581.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array, keys: pa.Array) -> pa.Array:
        encoder = _encoder(model, dropout, seed)
        documents = keys.to_numpy()
        if key is not None:
            # A row that repeats the one before it counts on from its key.
            row = np.arange(len(documents))
            new = np.concatenate([[True], documents[1:] != documents[:-1]])[: len(row)]
            documents = documents + row - np.maximum.accumulate(np.where(new, row, 0))
        parts, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for first, run in chunks(texts):
            found, count = encoder.encode([text.decode() for text in run], documents[first : first + len(run)])
            parts.append(found)
            counts.append(count)
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))

    text = text_or_empty(text)
    # Marked so that a plan that uses the ids twice doesn't work them out twice.
    return ids.asNondeterministic()(text, F.xxhash64(text) if key is None else F.xxhash64(key, text))


def decode(ids: str | Column, model: bytes) -> Column:
    """The text that piece ids spell; null or no ids: the empty text.

    Ids from elsewhere may cut a character in two; its bytes become U+FFFD.
    """

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        pieces = _encoder(model, 0.0, 0).pieces
        return pa.array(
            [pieces.decode(row.values.to_numpy()).decode(errors="replace") if row.is_valid else "" for row in rows],
            pa.string(),
        )

    return texts(F.col(ids) if isinstance(ids, str) else ids)
