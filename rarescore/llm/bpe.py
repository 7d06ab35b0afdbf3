"""Byte-level BPE by a lazily determinised finite-state transducer, and streaming decoding.

A rank file lists tokens as byte strings; merging the adjacent pair of lowest
rank again and again defines the encoding of a piece.  Two facts turn that
procedure into a left-to-right machine:

* a token sequence is the encoding of its bytes exactly when every two
  neighbours are the encoding of their own concatenation, and
* hence every prefix of a piece has one encoding, and one last token.

The nondeterministic transducer guesses token boundaries: a thread is (last
complete token, bytes of the open token, tokens not yet written).  Subset
construction determinises it while it runs: the threads alive after a byte
form a state, the tokens on which all of them agree are written at once, and
each transition is computed on first use and then looked up.  A thread dies
when its open token is no prefix of any token, so output lags input by a
bounded number of bytes.

Most pieces are short and many are seen only once, so remembering states would
cost more than it saves.  Their threads run side by side instead, as arrays:
one step moves the threads of all pieces by one byte.

Texts are split into pieces by the usual word, number, punctuation and
white-space rule before encoding; decoding feeds token bytes through an
incremental UTF-8 automaton, so characters cut by a chunk border stay whole.
"""

from __future__ import annotations

import base64
import ctypes
import itertools
import marshal
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.llm.tables import read_corpus

# Code points of Unicode's White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Machine states remembered for long pieces before it starts afresh; this bounds memory and changes no result.
STATES_KEPT = 20_000
# Bytes of pieces that run through the transducer together, and the longest piece among them.
PIECE_BYTES, LONGEST_PIECE = 500_000, 200
# Bytes of text whose distinct words are encoded together; a longer text is taken alone.
BLOCK_BYTES = 4_000_000
TOKEN_LIST = pa.list_(pa.int32())
# First bytes of characters that are surely no white space.
VISIBLE = np.zeros(256, bool)
VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
# Visible ASCII characters: 1 for letters, 2 for digits, 3 for the others.
ASCII_KIND = np.zeros(256, np.uint8)
ASCII_KIND[0x21:0x7F] = 3
ASCII_KIND[0x30:0x3A] = 2
ASCII_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1


def _ranges(major: str) -> str:
    """A character class body with every code point whose general category starts with ``major``."""
    points = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == major]
    out = []
    for _, run in itertools.groupby(enumerate(points), lambda x: x[1] - x[0]):
        run = [p for _, p in run]
        out.append(f"\\U{run[0]:08x}-\\U{run[-1]:08x}")
    return "".join(out)


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """Pieces of a text: words and numbers with one leading space, contractions, punctuation, white space."""
    letter, number = _ranges("L"), _ranges("N")
    return re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{WHITE_SPACE}{letter}{number}]+"
        f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of ``base64 rank``."""
    pairs = map(bytes.split, content.splitlines())
    return {base64.b64decode(pair[0]): int(pair[1]) for pair in pairs if pair}


class NumberMap:
    """Finds the numbers that belong to many keys at once; both are non-negative, and -1 stands for no number."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, (4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        # Ends with free places for keys that are pushed on from the last one.
        self.keys = np.full((1 << bits) + len(keys) + 1, -1, np.int64)
        self.values = np.full(len(self.keys), -1, np.int32)
        places = self._places(keys)
        while len(keys):
            free = self.keys[places] < 0
            self.keys[places[free]] = keys[free]
            placed = self.keys[places] == keys
            self.values[places[placed]] = values[placed]
            keys, values, places = keys[~placed], values[~placed], places[~placed] + 1

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        places = self._places(keys)
        found = self.keys[places]
        others = np.flatnonzero((found != keys) & (found >= 0))
        while len(others):
            places[others] += 1
            found = self.keys[places[others]]
            others = others[(found != keys[others]) & (found >= 0)]
        return self.values[places]


class BpeTransducer:
    """Encodes byte strings by the ranks of a vocabulary holding every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int] | None] = {}
        # A tree of all beginnings of tokens: children by node * 256 + byte, and the token that ends at a node.
        self.children: dict[int, int] = {}
        self.ending, self.inner = [-1], bytearray(1)
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner[node] = 1
                child = self.children.setdefault(node << 8 | byte, len(self.ending))
                if child == len(self.ending):
                    self.ending.append(-1)
                    self.inner.append(0)
                node = child
            self.ending[node] = rank
        self._prepare_arrays()
        self._forget()

    def _prepare_arrays(self) -> None:
        """The vocabulary as arrays, for pieces that run side by side."""
        ranks, size = self.ranks, max(self.ranks.values()) + 1
        self.child = NumberMap(np.array([*self.children]), np.array([*self.children.values()]))
        self.lengths = np.zeros(size, np.int32)
        self.lengths[[*ranks.values()]] = [len(token) for token in ranks]
        splits = [
            (rank, left, right)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        whole, left, right = np.array(splits, np.int64).reshape(-1, 3).T
        self.joined = NumberMap(left << 32 | right, whole)
        # The two tokens whose merge makes a token, shorter tokens first; -1 for one that no merge makes.
        self.first, self.second = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        made = self.lengths == 1
        for length in np.unique(self.lengths[whole]):
            rows = np.flatnonzero((self.lengths[whole] == length) & made[left] & made[right])
            rows = rows[(left[rows] < whole[rows]) & (right[rows] < whole[rows])]
            rows = rows[self._standing(left[rows], right[rows], whole[rows])]
            self.first[whole[rows]], self.second[whole[rows]] = left[rows], right[rows]
            made[whole[rows]] = True
        # Such a token stands only for a piece that equals it.
        self.unmade = {token for token, rank in ranks.items() if not made[rank]}
        self.ending = [rank if rank >= 0 and made[rank] else -1 for rank in self.ending]
        self.endings, self.goes_on = np.array(self.ending, np.int64), np.frombuffer(self.inner, bool)
        self.roots = np.array([self.children[byte] for byte in range(256)])

    def _standing(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray, group: np.ndarray | None = None
    ) -> np.ndarray:
        """Which pairs ``left right`` are the encoding of their own bytes, by merges that rank under ``before``.

        See :meth:`_stand_together`.  With ``group``, exactly one pair of each
        group is known to stand, so the last one left needs no further look.
        """
        rows, standing = np.arange(len(left)), []
        while len(rows):
            across = self.joined.find(left << 32 | right)
            alive = (across < 0) | (across >= before)
            first, second = self.first[right], self.second[left]
            over = alive & (first < 0) & (second < 0)
            if group is not None:
                over |= alive & (np.bincount(group[alive], minlength=group.max() + 1)[group] == 1)
                alive &= np.bincount(group[over], minlength=group.max() + 1)[group] == 0
            standing.append(rows[over])
            on = np.flatnonzero(alive & ~over)
            rows, left, right, first, second = rows[on], left[on], right[on], first[on], second[on]
            group = None if group is None else group[on]
            undo_left = (first < 0) | ((second >= 0) & (left > right))
            before = np.where(undo_left, left, right + 1)
            left, right = np.where(undo_left, second, left), np.where(undo_left, right, first)
        return np.concatenate(standing) if standing else rows

    def _forget(self) -> None:
        # A state is the packed tuple of its threads, which takes a fifth of the memory.
        start = marshal.dumps(((-1, 0, ()),), 2)
        self.numbers = {start: 0}
        self.threads = [start]
        # By state * 256 + byte.
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        # Whether two tokens stand together, by left << 32 | right.
        self.pairs: dict[int, bool] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for one that no merge makes."""
        if token not in self.halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                joined = [self.ranks.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(parts, parts[1:])]
                best = min(joined)
                if best >= token:
                    break
                at = joined.index(best)
                parts[at : at + 2] = [best]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _stand_together(self, left: int, right: int) -> bool:
        """Whether ``left right`` is the encoding of its own bytes.

        The merges that build the two tokens are undone, latest first.  At
        each step the tokens touching the border would have merged across it
        if that merge came before the one being undone; of equal ranks the
        leftmost merge comes first.
        """
        tokens, ranks = self.tokens, self.ranks
        before = sys.maxsize
        while True:
            across = ranks.get(tokens[left] + tokens[right])
            if across is not None and across < before:
                return False
            left_halves, right_halves = self._halves(left), self._halves(right)
            if left_halves is None and right_halves is None:
                return True
            if right_halves is None or (left_halves is not None and left > right):
                before, left = left, left_halves[1]
            else:
                before, right = right + 1, right_halves[0]

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The transition of ``state`` on ``byte``: next state and the tokens written."""
        alive, done, pairs = [], None, self.pairs
        for last, node, owed in marshal.loads(self.threads[state]):
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if done is None and (token := self.ending[node]) >= 0:
                fits = last < 0 or pairs.get(last << 32 | token)
                if fits is None:
                    fits = pairs[last << 32 | token] = self._stand_together(last, token)
                if fits:
                    done = (token, 0, (*owed, token))
            if self.inner[node]:
                alive.append((last, node, owed))
        alive.append(done)
        first, agreed = alive[0][2], 0
        if first:
            # What the smallest and the largest list begin with, all lists begin with.
            lists = [thread[2] for thread in alive]
            for one, other in zip(min(lists), max(lists)):
                if one != other:
                    break
                agreed += 1
        threads = tuple([(last, node, owed[agreed:]) for last, node, owed in alive]) if agreed else tuple(alive)
        threads = marshal.dumps(threads, 2)
        number = self.numbers.get(threads)
        if number is None:
            number = self.numbers[threads] = len(self.threads)
            self.threads.append(threads)
        self.moves[state << 8 | byte] = move = (number, first[:agreed])
        return move

    def _owed(self, state: int) -> tuple[int, ...]:
        """The tokens still to be written if a piece ends in ``state``."""
        return marshal.loads(self.threads[state])[-1][2]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if len(self.threads) > STATES_KEPT:
            self._forget()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            move = moves.get(state << 8 | byte) or self._move(state, byte)
            state = move[0]
            if move[1]:
                out += move[1]
        out += self._owed(state)
        return out

    def encode_all(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Token ids of each piece."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        data, parts, start = np.frombuffer(pieces.buffers()[2] or b"", np.uint8), [], 0
        while start < len(pieces):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, "right")) - 1)
            ends = offsets[start : stop + 1]
            parts.append(self._encode_together(data[ends[0] : ends[-1]], ends - ends[0]))
            start = stop
        return pa.concat_arrays(parts) if parts else pa.array([], TOKEN_LIST)

    def _encode_together(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """The threads of all pieces advance byte by byte, side by side.

        ``last`` gets, for each byte, the last token of the piece up to there.
        One thread starts behind every byte; of those that complete a token at
        the same byte, the one whose token stands behind its neighbour is right.
        """
        lengths = np.diff(offsets)
        last, ends = np.zeros(len(data), np.int32), np.zeros(len(data) + 1, bool)
        alone = lengths > LONGEST_PIECE
        if self.unmade:
            alone |= [data[a:b].tobytes() in self.unmade for a, b in zip(offsets, offsets[1:])]
        for i in np.flatnonzero(alone):
            ids = np.array(self.encode(data[offsets[i] : offsets[i + 1]].tobytes()))
            # A token that no merge makes is a whole piece.
            at = offsets[i] + np.cumsum(self.lengths[ids]) - 1
            last[at], ends[at] = ids, True
        lengths = np.where(alone, 0, lengths)
        # Longest first, so that the pieces still running are the first ones.
        order = np.argsort(-lengths, kind="stable")
        starts, falling = offsets[order], -lengths[order]
        who = begin = node = np.zeros(0, np.int64)
        for step in range(-int(falling[0])):
            running = int(np.searchsorted(falling, -step))
            on = np.flatnonzero((who < running) & self.goes_on[node])
            who, begin = who[on], begin[on]
            node = self.child.find(node[on] << 8 | data[starts[who] + step])
            on = np.flatnonzero(node >= 0)
            at = starts[:running] + step
            who = np.concatenate([who[on], np.arange(running)])
            begin = np.concatenate([begin[on], np.full(running, step)])
            node = np.concatenate([node[on], self.roots[data[at]]])
            token = self.endings[node]
            # A piece that is one token up to here needs no choice.
            whole = np.flatnonzero((token >= 0) & (begin == 0))
            last[at[who[whole]]] = token[whole]
            open_ = np.ones(running, bool)
            open_[who[whole]] = False
            rows = np.flatnonzero((token >= 0) & open_[who])
            left, right = last[starts[who[rows]] + begin[rows] - 1].astype(np.int64), token[rows]
            right_ones = rows[self._standing(left, right, np.full(len(rows), sys.maxsize), who[rows])]
            last[at[who[right_ones]]] = token[right_ones]
        # Back from the end of each piece, token by token.
        first, at = offsets[:-1][lengths > 0], (offsets[1:] - 1)[lengths > 0]
        while len(at):
            ends[at] = True
            at = at - self.lengths[last[at]]
            more = at >= first
            first, at = first[more], at[more]
        sizes = np.append(0, np.cumsum(ends))[offsets]
        return pa.ListArray.from_arrays(sizes.astype(np.int32), last[ends[:-1]])


class TextEncoder:
    """Token ids of whole texts.

    Some borders of pieces show in two neighbouring characters: white space
    behind a visible character, a line break alone between two of them, and a
    change between ASCII letters, digits and punctuation, unless an apostrophe
    may start a contraction.  Texts are cut there first.  Each distinct word of
    a block of texts is split into pieces once, and each distinct piece encoded
    once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.machine = BpeTransducer(ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text (array<int>); null has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        packed, cuts, start = bytearray(), [np.zeros(1, np.int32)], 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            lists = self._encode_block(texts.slice(start, stop - start))
            cuts.append(lists.offsets.to_numpy()[1:] + np.int32(len(packed) // 4))
            packed += lists.values.to_numpy().tobytes()
            del lists
            pa.default_memory_pool().release_unused()
            start = stop
        return pa.ListArray.from_arrays(np.concatenate(cuts), np.frombuffer(packed, np.int32))

    def _encode_block(self, texts: pa.Array) -> pa.ListArray:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        # Ends with a space, so that every byte has a neighbour.
        data = np.append(np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], np.uint8(32))
        offsets = offsets - offsets[0]
        spaces = np.flatnonzero((data[:-1] == 32) | (data[:-1] == 10))
        before = spaces - 1
        for _ in range(3):
            before -= data[before] >> 6 == 2
        border = np.zeros(len(data), bool)
        border[spaces[VISIBLE[data[before]]]] = True
        border[1:] |= border[:-1] & (data[:-1] == 10) & VISIBLE[data[1:]]
        kinds = ASCII_KIND[data]
        border[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0) & (data[:-1] != 39)
        border[offsets] = True
        edges = np.flatnonzero(border)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()
        distinct = words.dictionary
        ends = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
        letters = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
        others = np.append(0, np.cumsum(ASCII_KIND[letters] != 1))[ends]
        # A word of ASCII letters, with or without a space before it, is one piece.
        plain = np.diff(others) == (letters[ends[:-1]] == 32)
        numbers: dict[str, int] = {}
        find, which, sizes = split_pattern().findall, array("i"), np.ones(len(distinct), np.int64)
        mixed = np.flatnonzero(~plain)
        for i, word in zip(mixed.tolist(), distinct.take(pa.array(mixed)).to_pylist()):
            found = find(word.decode())
            which.extend([numbers.setdefault(piece, len(numbers)) for piece in found])
            sizes[i] = len(found)
        alone = distinct.filter(pa.array(plain))
        pieces = pa.array([piece.encode() for piece in numbers], pa.large_binary())
        lists = self.machine.encode_all(pa.concat_arrays([alone, pieces]))
        which = np.frombuffer(which, np.int32) + np.int32(len(alone))
        members, ends = np.empty(sizes.sum(), np.int32), np.append(0, np.cumsum(sizes))
        one = np.repeat(plain, sizes)
        members[one], members[~one] = np.arange(len(alone)), which
        # From pieces to words, and from words to texts.
        for members, cuts in ((pa.array(members), ends), (words.indices, np.searchsorted(edges, offsets))):
            lists = lists.take(members)
            lists = pa.ListArray.from_arrays(lists.offsets.take(pa.array(cuts, pa.int64())), lists.values)
        return lists


def expected_after(expected: tuple | None, byte: int) -> tuple | None:
    """One step of the UTF-8 automaton.

    A state lists the ranges of the continuation bytes still expected: ``()``
    between characters, ``None`` after a byte that cannot stand there.
    """
    if expected:
        low, high = expected[0]
        return expected[1:] if low <= byte <= high else None
    more = (0x80, 0xBF)
    if byte < 0x80:
        return ()
    if 0xC2 <= byte <= 0xDF:
        return (more,)
    if 0xE0 <= byte <= 0xEF:
        return ({0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F)}.get(byte, more), more)
    if 0xF0 <= byte <= 0xF4:
        return ({0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}.get(byte, more), more, more)
    return None


class StreamingDecoder:
    """Turns token ids, fed in chunks of any size, into text without cutting characters.

    The automaton runs over the last bytes of each chunk to find an unfinished
    character, which waits for the next chunk.  Bytes that are no UTF-8 become
    U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.held = b""

    def feed(self, ids: Iterable[int]) -> str:
        data = self.held + b"".join(map(self.tokens.__getitem__, ids))
        cut = len(data)
        for start in range(max(0, len(data) - 3), len(data)):
            expected: tuple | None = ()
            for byte in data[start:]:
                expected = expected_after(expected, byte)
                if not expected:
                    break
            if expected:
                cut = start
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> TextEncoder:
    return TextEncoder(parse_ranks(content))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(content).items()}


def hand_back_memory() -> None:
    """Return freed memory to the system: a worker goes on to other tasks, or waits for some beside busy ones."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def rank_file(path: str | None = None) -> bytes:
    """A rank file's content; by default the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _decoded(lists: pa.Array, tokens: dict[int, bytes]) -> pa.Array:
    decoder = StreamingDecoder(tokens)

    def text(ids: pa.Scalar) -> str:
        values = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)
        chunks = (values[i : i + 65536].tolist() for i in range(0, len(values), 65536))
        return "".join([*map(decoder.feed, chunks), decoder.close()])

    return pa.array(map(text, lists), pa.string())


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``output`` (array<int>).

    A null or empty text has no tokens.  A column already called ``output`` is
    replaced; all others pass through.  No special tokens are added, and their
    names in a text are ordinary text.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _encoder(ranks).encode(texts)
        texts = None
        hand_back_memory()

    return docs.withColumn(output, F.arrow_udf(encode, "array<int>")(F.col(text).cast("string")))


def decode_tokens(docs: DataFrame, ranks: bytes, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids stand for in ``output``; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _decoded(lists, _tokens(ranks))

    return docs.withColumn(output, decode(ids))


def round_trip(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and the text ``decoded`` from them, by one worker per task."""

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoder(ranks).encode(texts)
        return pa.StructArray.from_arrays([ids, _decoded(ids, _tokens(ranks))], names=["token_ids", "decoded"])

    both_ways = docs.withColumn("__both", both(F.col(text).cast("string")))
    return both_ways.withColumns({c: F.col(f"__both.{c}") for c in ("token_ids", "decoded")}).drop("__both")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: every text encoded and decoded again.

    The digests cover the decimal ids joined by single spaces and the decoded
    bytes, so two runs, or another tokenizer, can be compared without the ids.
    """
    tokens = round_trip(docs.select("doc_id", "text"), ranks).drop("text")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def corpus_token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document; see :func:`token_digests`."""
    return token_digests(read_corpus(spark, data_dir), rank_file(ranks_path))
