"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

The vocabulary file is read where the job is planned and travels to the workers
inside a broadcast variable, so workers need no copy of it on their disks.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Characters with the Unicode property White_Space, which is what the byte-level
# split pattern calls white space.
SPACES = "\t\n\v\f\r \x85\xa0                　"
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")

# Pieces that no token crosses the border of. The byte-level split pattern never looks back, so a
# piece is safe where what follows can't belong to it: Latin letters before an ASCII character that is no
# letter, plain punctuation before white space, a letter or a digit, and a line break before
# other text. Whatever else a text holds goes on to the next white space.
PIECE = re.compile(
    " ?[A-Za-zªµºÀ-ÖØ-öø-ɏ]+(?![^\x00-@[-`{-\x7f])"
    "| ?[.,;:!?]+(?![^ \nA-Za-z0-9])"
    "|\n(?=\\S)"
    f"|{CHUNK.pattern}"
)

# Distinct pieces whose ids a worker remembers; about 200 bytes each.
REMEMBERED = 250_000


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The character that stands for each byte value in byte-level vocabularies.

    Printable bytes stand for themselves, the others take the code points from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class _Pieces(dict):
    """Ids of pieces of text as little-endian unsigned 32-bit integers, worked out when first asked for.

    When half of what may be remembered is new, the older half is forgotten, so pieces
    that keep coming stay.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.characters = str.maketrans(dict(enumerate(byte_characters())))
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            if piece[-1].isalpha() and piece.lstrip(" ").isalpha() and piece[:2] != "  " and max(piece) < "ɐ":
                # Latin letters are one word of the split pattern, so the model alone is enough.
                ids = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters))]
            else:
                ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
            found = array("I", ids).tobytes()
        if len(self) >= REMEMBERED // 2:
            self.older = self.copy()
            self.clear()
        self[piece] = found
        return found


class TextEncoder:
    """Encodes whole texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    With a byte-level vocabulary, texts are cut into pieces and each distinct piece is
    encoded once per worker. Other kinds of vocabulary encode each text in one call.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = self.tokenizer.pre_tokenizer
        self.by_piece = (
            type(split).__name__ == "ByteLevel"
            and not split.add_prefix_space
            and self.tokenizer.normalizer is None
        )
        self.pieces = _Pieces(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self.by_piece:
            return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder of a vocabulary; tasks that follow use it again."""
    return TextEncoder(vocabulary)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Send a vocabulary file (a few MB, whatever the size of the corpus) to the workers."""
    return spark.sparkContext.broadcast(read_vocabulary(path or vocabulary_file()))


def encode_column(text: Column, vocabulary: Broadcast[str], end_id: int | None = None) -> Column:
    """Token ids of a text column as ``array<int>``, with ``end_id`` after each text if given.

    A null text counts as empty.
    """
    end = b"" if end_id is None else array("I", [end_id]).tobytes()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode = encoder(vocabulary.value).encode
        return id_lists([encode(t.as_py() or "") + end for t in texts])

    return ids(text)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Arrow lists of 32-bit ids from their bytes."""
    borders = array("i", [0])
    for ids in encoded:
        borders.append(borders[-1] + len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), borders[-1], [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), values)
