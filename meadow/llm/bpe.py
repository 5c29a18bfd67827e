"""Byte-pair encoding by speculation, and decoding.

Words are first cut greedily into the longest tokens that fit. Such a cut is the
right one exactly when each two neighbouring tokens would also be the encoding of
their joined text, and that is looked up for all neighbours of a batch at once.
Only words that fail are merged pair by pair. Every distinct chunk of text is
encoded once per worker.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from meadow.llm.tokens import CHUNK, SPACES, byte_characters, id_lists

# How byte-level vocabularies split a text into words.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
# White space before a space.
SPACES_MEET = re.compile(f"[{SPACES}] ")
# Characters of text whose chunks are encoded together.
TOGETHER = 2_000_000
# Distinct chunks whose ids a worker remembers; about 200 bytes each.
REMEMBERED = 1_000_000
# Bytes of the longest words that are merged side by side.
SHORT = 48


def chunks_of(text: str) -> list[str]:
    """Cut a text at borders that no word crosses: between a character and the white space after it."""
    if "\0" in text or SPACES_MEET.search(text):
        return CHUNK.findall(text)
    # Every space follows a character of a word, which makes all of them borders.
    return text.replace(" ", "\0 ").split("\0")


class Encoding:
    """A byte-level vocabulary with its merges, read from a ``tokenizers`` definition."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        value = {c: bytes([b]) for b, c in enumerate(byte_characters())}
        self.ids = {
            b"".join(map(value.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in added
        }
        self.bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in added.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.added = added
        self.merges: dict[tuple[int, int], int] = {}
        self.joined: list[int] = []
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = (b"".join(map(value.__getitem__, t)) for t in (pair if isinstance(pair, list) else pair.split(" ")))
            self.merges[self.ids[left], self.ids[right]] = rank
            self.joined.append(self.ids[left + right])
        # Lengths of the tokens with each first four bytes, the longest first.
        self.lengths: dict[bytes, list[int]] = {}
        for start, size in sorted({(t[:4], len(t)) for t in self.ids if len(t) > 3}, reverse=True):
            self.lengths.setdefault(start, []).append(size)
        for sizes in self.lengths.values():
            sizes += [3, 2, 1]
        self.size = max(self.bytes) + 1
        # The bytes of all tokens in a row, where each token's start and how many there are; -1 for an id without a token.
        tokens = [self.bytes.get(i) for i in range(self.size)]
        self.all_bytes = np.frombuffer(b"".join(t or b"" for t in tokens), np.uint8)
        self.sizes = np.array([-1 if t is None else len(t) for t in tokens], dtype=np.int32)
        self.starts = np.cumsum(np.maximum(self.sizes, 0), dtype=np.int32) - self.sizes
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        # Ranks by the ids of a pair in one number, in order; the last entry is above all pairs.
        ranked = sorted((a * (self.size + 1) + b, rank) for (a, b), rank in self.merges.items())
        self.rank_keys = np.array([*(key for key, _ in ranked), np.iinfo(np.int64).max])
        self.key_ranks = np.array([*(rank for _, rank in ranked), len(self.joined)])
        self.joined_ids = np.array(self.joined, dtype=np.int64)
        # Pairs of tokens looked up so far, in order, and whether they fit; the last entry is above all pairs.
        self.pairs = np.array([np.iinfo(np.int64).max])
        self.fits = np.array([False])
        # Ids of chunks and of the words in them; most chunks are one word.
        self.known: dict[str, bytes] = {}

    def greedy(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest tokens that fit, from the left: those of all words in a row, and where each word's end."""
        tokens, ends = array("q"), array("q")
        add, ids, lengths = tokens.append, self.ids.get, self.lengths.get
        for word in words:
            i, n = 0, len(word)
            while i < n:
                for size in lengths(word[i : i + 4], (3, 2, 1)):
                    # A slice that reaches past the end is the rest of the word.
                    if (token := ids(word[i : i + size])) is not None:
                        add(token)
                        i += size
                        break
            ends.append(len(tokens))
        return np.array(tokens), np.array(ends)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The exact encodings: join the pair of the lowest rank, the leftmost first, until none is left.

        Words take their steps side by side. Long ones go by themselves, so that they
        do not hold up the others.
        """
        merged = [b""] * len(words)
        short = []
        for i, word in enumerate(words):
            if len(word) > SHORT:
                merged[i] = array("I", self._merge_long(self.byte_ids[list(word)].tolist())).tobytes()
            else:
                short.append(i)
        owner, end, none = np.array(short, dtype=np.int64), self.size, len(self.joined)
        # Each word is followed by an end mark, which joins with nothing.
        places = np.cumsum([len(words[i]) for i in short], dtype=np.int64)
        tokens = np.insert(self.byte_ids[np.frombuffer(b"".join([words[i] for i in short]), np.uint8)], places, end)
        ranks = self.ranks(tokens, np.roll(tokens, -1))
        while len(owner):
            ends = np.flatnonzero(tokens == end)
            starts = np.concatenate([[0], ends[:-1] + 1])
            best = np.minimum.reduceat(ranks * len(tokens) + np.arange(len(tokens)), starts)
            done = best >= none * len(tokens)
            if done.any():
                data = tokens.astype("<u4").tobytes()
                for i, a, b in zip(owner[done].tolist(), starts[done].tolist(), ends[done].tolist()):
                    merged[i] = data[4 * a : 4 * b]
            first = best[~done] % len(tokens)
            tokens[first] = self.joined_ids[ranks[first]]
            keep = np.repeat(~done, ends - starts + 1)
            keep[first + 1] = False
            moved = (np.cumsum(keep) - 1)[first]
            tokens, ranks, owner = tokens[keep], ranks[keep], owner[~done]
            for left in (moved - 1, moved):
                ranks[left] = self.ranks(tokens[left], tokens[left + 1])
        return merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or the number of merges where they do not join."""
        keys = left * (self.size + 1) + right
        place = np.searchsorted(self.rank_keys, keys)
        return np.where(self.rank_keys[place] == keys, self.key_ranks[place], len(self.joined))

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge one word with its pairs in a queue, so that time grows little faster than the word."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = [(self.merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != pair[0] or j >= len(tokens) or tokens[j] != pair[1]:
                continue
            tokens[i], tokens[j], after[i] = self.joined[rank], -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(tokens) and (found := (tokens[a], tokens[b])) in self.merges:
                    heapq.heappush(queue, (self.merges[found], a, found))
        return [t for t in tokens if t >= 0]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two tokens are the encoding of their joined text."""
        pairs = left.astype(np.int64) * self.size + right
        place = np.searchsorted(self.pairs, pairs)
        fits, missing = self.fits[place], np.flatnonzero(self.pairs[place] != pairs)
        if len(missing):
            new, which = np.unique(pairs[missing], return_inverse=True)
            tests = np.column_stack([new // self.size, new % self.size])
            merged = self.merge([self.bytes[a] + self.bytes[b] for a, b in tests.tolist()])
            found = np.array([ids == test.tobytes() for ids, test in zip(merged, tests.astype("<u4"))])
            fits[missing] = found[which]
            places = np.searchsorted(self.pairs, new)
            self.pairs, self.fits = np.insert(self.pairs, places, new), np.insert(self.fits, places, found)
        return fits

    def learn_words(self, words: list[str]) -> None:
        """Encode words that have not been seen yet."""
        texts = [word.encode() for word in words]
        tokens, ends = self.greedy(texts)
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        inside = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.unique(word[inside[~self.compatible(tokens[inside], tokens[inside + 1])]]).tolist()
        data, start = tokens.astype("<u4").tobytes(), 0
        for key, end in zip(words, (4 * ends).tolist()):
            self.known[key] = data[start:end]
            start = end
        self.known.update(zip([words[i] for i in wrong], self.merge([texts[i] for i in wrong])))

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text that have not been seen yet."""
        if len(self.known) + len(chunks) > REMEMBERED:
            self.known.clear()
        words, mixed = set(), {}
        for chunk in chunks.difference(self.known):
            if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
                words.add(chunk)
            else:
                mixed[chunk] = parts = tuple(WORDS.findall(chunk))
                words.update(parts)
        self.learn_words(list(words.difference(self.known)))
        for chunk, parts in mixed.items():
            if len(parts) != 1:
                self.known[chunk] = b"".join(map(self.known.__getitem__, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; added tokens in a text keep their ids."""
        split = [self.special.split(text) if self.special else [text] for text in texts]
        chunked = [list(map(chunks_of, parts[::2])) for parts in split]
        self.learn(set().union(*[chunks for parts in chunked for chunks in parts]))
        encoded = []
        for parts, chunks in zip(split, chunked):
            ids = [b"".join(map(self.known.__getitem__, part)) for part in chunks]
            marks = [array("I", [self.added[token]]).tobytes() for token in parts[1::2]]
            encoded.append(b"".join(x for pair in zip(ids, [*marks, b""]) for x in pair))
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; one that the vocabulary lacks is an error."""
        # Unsigned, so that a negative id is out of range.
        ids = np.asarray(ids, dtype=np.int32).view(np.uint32)
        sizes = self.sizes[ids]
        before = np.cumsum(sizes, dtype=np.int32) - sizes
        places = np.repeat(self.starts[ids] - before, sizes)
        places += np.arange(len(places), dtype=np.int32)
        return self.all_bytes[places].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoding(definition: str) -> Encoding:
    """The worker's copy of a vocabulary; tasks that follow use it again."""
    return Encoding(definition)


def encode_words(text: Column, vocabulary: Broadcast[str]) -> Column:
    """Token ids of whole texts, as ``array<int>``; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode, encoded, held, size = encoding(vocabulary.value).encode, [], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size > TOGETHER:
                encoded += encode(held)
                held, size = [], 0
        return id_lists(encoded + encode(held))

    return ids(text)


def decode_ids(ids: Column, vocabulary: Broadcast[str]) -> Column:
    """The text of token ids, special tokens included; null ids give a null text.

    Bytes that are not UTF-8 become replacement characters.
    """

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        decode = encoding(vocabulary.value).decode
        values, borders = np.asarray(lists.values), np.asarray(lists.offsets)
        spans = zip(borders, borders[1:], lists.is_valid().to_pylist())
        return pa.array([decode(values[a:b]) if valid else None for a, b, valid in spans], pa.string())

    return text(ids)
