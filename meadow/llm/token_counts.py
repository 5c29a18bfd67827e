"""Token counts that follow edits without encoding the whole document again.

The counts of a document are kept in a segment tree: its leaves are short stretches
of text, every node above has the sum of its two children, and the root has the
total. Leaves end between a word and the white space after it, where byte-level
vocabularies never join characters, so each leaf can be counted by itself. An edit
encodes the leaves that it touches, and a neighbour where it may move such a
border, and then mends the sums above them. Where new text would make leaves too
long, there are more of them, and more levels if need be.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from meadow.llm.tokens import SPACES, TextEncoder, encoder

# Least characters in a leaf, the last one aside.
LEAF = 256
# Leaves that an edit leaves longer than this are cut up.
LONGEST = 4 * LEAF
BORDER = re.compile(f"(?<=[^{SPACES}])[{SPACES}]")

TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,end:int,text:string>>"


def stretches(text: str, least: int) -> list[str]:
    """Cut a text at the first border after each ``least`` characters."""
    found, start = [], 0
    while len(text) - start > least and (border := BORDER.search(text, start + least)):
        found.append(text[start : border.start()])
        start = border.start()
    return [*found, text[start:]]


def _counts(text: str, encode: TextEncoder) -> tuple[int, int]:
    """Characters and tokens of a stretch."""
    return len(text), len(encode.encode(text)) // 4


class CountTree:
    """Characters and tokens of a text; node ``i`` has the children ``2 i`` and ``2 i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, encode: TextEncoder) -> CountTree:
        tree = cls([0, 0], [0, 0])
        tree._lay_out([_counts(part, encode) for part in stretches(text, LEAF)])
        return tree

    def _lay_out(self, leaves: list[tuple[int, int]]) -> None:
        """Build the tree anew over leaves with these characters and tokens; nothing is encoded."""
        self.leaves = 1 << (len(leaves) - 1).bit_length()
        empty = [0] * (self.leaves - len(leaves))
        for i, sums in enumerate((self.chars, self.tokens)):
            sums[:] = [0] * self.leaves + [leaf[i] for leaf in leaves] + empty
        for node in range(self.leaves - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the last one with text holds the end."""
        node, start = 1, 0
        place = min(place, max(self.chars[1] - 1, 0))
        while node < self.leaves:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def touched(self, start: int, end: int) -> tuple[int, int, int, int]:
        """First and last leaf that an edit can change, and the characters they reach over."""
        first, begin = self.leaf_at(start)
        if start == begin and begin:
            first, begin = self.leaf_at(begin - 1)
        last, stop = self.leaf_at(max(end - 1, start))
        stop += self.chars[self.leaves + last]
        if end >= stop and stop < self.chars[1]:
            last, stop = self.leaf_at(stop)
            stop += self.chars[self.leaves + last]
        return first, last, begin, stop

    def replace(self, first: int, last: int, text: str, encode: TextEncoder) -> None:
        """Put new text in place of the leaves from ``first`` to ``last`` and mend the sums above.

        The leaves before ``first`` keep their numbers. Those after ``last`` move if the text
        needs more leaves than there were.
        """
        room = last - first + 1
        least = max(LEAF, -(-len(text) // room))
        if least > LONGEST:
            leaves = list(zip(self.chars[self.leaves :], self.tokens[self.leaves :]))
            new = [_counts(part, encode) for part in stretches(text, LEAF)]
            self._lay_out(leaves[:first] + new + [leaf for leaf in leaves[last + 1 :] if leaf[0]])
            return
        parts = stretches(text, least)
        for i in range(room):
            node = self.leaves + first + i
            self.chars[node], self.tokens[node] = _counts(parts[i] if i < len(parts) else "", encode)
        low, high = self.leaves + first, self.leaves + last
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self._add_up(node)


def edit_text(text: str, tree: CountTree, edits: list[tuple[int, int, str]], encode: TextEncoder) -> tuple[str, int]:
    """Apply edits to a text and its tree; returns the new text and how many characters were encoded.

    Edits are (start, end, new text) with places in the old text. Where two overlap,
    the later one starts at the end of the earlier one.
    """
    regions: list[list] = []
    done = 0
    for start, end, new in sorted(edits, key=lambda e: e[:2]):
        start = min(max(start, done), len(text))
        end = done = min(max(end, start), len(text))
        first, last, begin, stop = tree.touched(start, end)
        if regions and first <= regions[-1][1]:
            region = regions[-1]
            region[1], region[3] = max(region[1], last), max(region[3], stop)
            region[4].append((start, end, new))
        else:
            regions.append([first, last, begin, stop, [(start, end, new)]])
    whole, changed, place = [], [], 0
    for first, last, begin, stop, changes in regions:
        parts, at = [], begin
        for start, end, new in changes:
            parts += [text[at:start], new]
            at = end
        region = "".join([*parts, text[at:stop]])
        changed.append((first, last, region))
        whole += [text[place:begin], region]
        place = stop
    # From the last one on, as leaves after a changed region may move.
    for first, last, region in reversed(changed):
        tree.replace(first, last, region, encode)
    return "".join([*whole, text[place:]]), sum(len(region) for _, _, region in changed)


def count_tokens(text: Column, vocabulary: Broadcast[str]) -> Column:
    """The count tree of a text, to be stored with it; ``tokens[1]`` is its number of tokens.

    A null text counts as empty.
    """

    @F.arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:
        encode = encoder(vocabulary.value)
        found = [CountTree.of(t.as_py() or "", encode) for t in texts]
        return _trees(found)

    return trees(text)


def _trees(trees: list[CountTree]) -> pa.Array:
    lists = pa.list_(pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array([t.chars for t in trees], lists), pa.array([t.tokens for t in trees], lists)], ["chars", "tokens"]
    )


def recount_tokens(text: Column, tree: Column, edits: Column, vocabulary: Broadcast[str]) -> Column:
    """Apply ``edits`` (of type ``EDITS``) to a text and its count tree.

    Returns a struct of the new ``text``, its ``tree`` and ``encoded``, the characters
    that were encoded for it. Edits that are null, or reach past the text, are cut to
    what there is; a null replacement deletes.
    """

    @F.arrow_udf(f"struct<text:string,tree:{TREE},encoded:bigint>")
    def recounted(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        encode, rows, changed = encoder(vocabulary.value), [], []
        for text, tree, changes in zip(texts, trees, edits):
            text, tree = text.as_py() or "", tree.as_py()
            found = CountTree(tree["chars"], tree["tokens"])
            listed = [(e["start"] or 0, e["end"] or 0, e["text"] or "") for e in changes.as_py() or [] if e]
            rows.append(edit_text(text, found, listed, encode))
            changed.append(found)
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), _trees(changed), pa.array([r[1] for r in rows], pa.int64())],
            ["text", "tree", "encoded"],
        )

    return recounted(text, tree, edits)
