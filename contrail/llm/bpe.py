"""Byte-level BPE token ids of whole texts, and back.

A text is parted by the vocabulary's split pattern and each part is merged on
its own: of all neighbouring tokens whose join is in the vocabulary, the pair
of lowest rank merges first, the leftmost if several are equal.  A segment
tree over the part's bytes holds that pair at its root, so a merge costs a few
updates of logarithmic length even when a part is very long.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies part a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Children of a node of the segment tree.
FAN = 16

#: Parts whose ids are remembered in a task; later ones are merged each time they occur.
REMEMBERED = 500_000

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a ``.tiktoken`` file: base64 text and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one part.

    Leaf ``k`` of the tree stands for the pair whose left token starts at byte
    ``k``: its rank and ``k`` as one number, so that the least number is the
    leftmost pair of lowest rank.  A node holds the least of ``FAN`` below it.
    """
    if part in ranks:
        return [ranks[part]]
    n, rank_of = len(part), ranks.get
    none = (len(ranks) + 1) * n
    ends = list(range(1, n + 2))  # where the token that starts at each byte ends
    before = list(range(-1, n))  # where the token before it starts
    leaves = [rank_of(part[k : k + 2], len(ranks) + 1) * n + k for k in range(n - 1)] + [none]
    tree = [leaves]
    while len(tree[-1]) > FAN:
        below = tree[-1]
        tree.append([min(below[k : k + FAN]) for k in range(0, len(below), FAN)])
    levels, top = list(zip(tree, tree[1:])), tree[-1]
    while (least := min(top)) < none:
        left = least % n
        gone = ends[left]
        end = ends[left] = ends[gone]
        before[end] = left
        leaves[gone] = none
        leaves[left] = rank_of(part[left : ends[end]], len(ranks) + 1) * n + left if end < n else none
        start = before[left]
        if left:
            leaves[start] = rank_of(part[start:end], len(ranks) + 1) * n + start
        if levels:
            for k in (gone, left, max(start, 0)):
                for below, above in levels:
                    k //= FAN
                    above[k] = min(below[k * FAN : k * FAN + FAN])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[part[at : ends[at]]])
        at = ends[at]
    return ids


class Codec:
    """Encodes and decodes texts by one vocabulary; every single byte must be a token of it."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        self.tokens = {str(rank): token for token, rank in ranks.items()}
        self.known: dict[str, str] = {}

    def _ids(self, part: str) -> str:
        ids = " ".join(map(str, merge(part.encode(), self.ranks)))
        if len(self.known) < REMEMBERED and len(part) < 100:
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> str:
        """The ids of a text as decimal numbers joined by one space."""
        known = self.known
        return " ".join([known.get(part) or self._ids(part) for part in self.split.findall(text)])

    def decode(self, ids: str) -> bytes:
        """The bytes that such ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.split()))


@lru_cache(maxsize=2)
def _codec(name: str) -> Codec:
    return Codec(read_ranks(SparkFiles.get(name)))


def encode(documents: DataFrame, ranks_path: str, with_ids: bool = False) -> DataFrame:
    """Token ids of every document's whole text, checked by decoding them again.

    Returns ``doc_id``, ``n_tokens``, digests of the ids (decimal, joined by a
    space) and of the decoded bytes, and ``ids`` themselves if asked for.  One
    row per input row; a null text is empty and has no tokens; text that looks
    like a special token is ordinary text; other columns are ignored.  The
    vocabulary file is sent to the executors; it has a fixed size.
    """
    documents.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rpartition("/")[2]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for start in range(0, max(1, len(batch)), 256):
                part = batch.slice(start, 256)
                out: list[list] = [[], [], [], []]
                for text in part["text"]:
                    ids = codec.encode(text.as_py() or "")
                    out[0].append(ids.count(" ") + 1 if ids else 0)
                    out[1].append(hashlib.sha256(ids.encode()).hexdigest())
                    out[2].append(hashlib.sha256(codec.decode(ids)).hexdigest())
                    if with_ids:
                        out[3].append(list(map(int, ids.split())))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
                arrays = [part["doc_id"].cast(pa.int64()), *(pa.array(c, k) for c, k in zip(out[: 3 + with_ids], kinds))]
                yield pa.record_batch(arrays, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: 4 + with_ids])

    schema = ENCODED + ", ids array<int>" * with_ids
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(rows, schema)
