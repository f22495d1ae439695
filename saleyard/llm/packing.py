"""Pack token sequences of a fixed length by best fit, with a bound that certifies each partition.

Documents become token pieces of at most ``SEQUENCE`` tokens; only longer ones
are cut, and the cut leaves the short piece in front.  Pieces are dealt to
partitions at random and packed there by best-fit decreasing.  Dual feasible
functions give a lower bound on the sequences a partition needs.  A partition
that meets its bound is certified and done.  The others keep their full
sequences and exchange the pieces of those with gaps: fewer, mixed partitions
repack them, until the bound is met, one partition is left, or an exchange no
longer leaves much fewer of them.  No partition ever gets more than about
``PIECES_PER_PARTITION`` pieces.

Defined cases: a null or empty text is the end token alone; repeated rows are
packed once each; an empty table gives no pieces.  Columns other than the id
and the text aren't read.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.text import map_columns, read_table, saved, text_or_empty

SEQUENCE = 2048
END_TOKEN = 0
PIECES_PER_PARTITION = 100_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = _PIECE + ", sequence_id long, offset long, open boolean"

# How a byte-level vocabulary splits text before it merges bytes.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a vocabulary file: itself if it can be seen, else the next one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {**{chr(b): b for b in seen}, **{chr(0x100 + k): b for k, b in enumerate(hidden)}}


class FileTokenizer:
    """Token ids by a byte-level tokenizer file, several times as fast as the library that the file is made for.

    Texts that hold a special token's name go to that library.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        self.special = [token["content"] for token in found["added_tokens"]]
        signs = _byte_signs()
        ranks = {bytes(map(signs.__getitem__, token)): number for token, number in found["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        if any(token in text for token in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


_tokenizers: dict[str, FileTokenizer] = {}


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end: int = END_TOKEN) -> DataFrame:
    """The pieces of every document: its id, number, start, length and the checksum of its token ids."""
    last = np.array([end], "<u4").tobytes()

    def pieces(doc_id: pa.Array, text: pa.Array) -> Iterator[dict]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if vocabulary not in _tokenizers:  # a Python worker runs many tasks
            _tokenizers[vocabulary] = FileTokenizer(vocabulary)
        coder = _tokenizers[vocabulary]
        for first in range(0, len(text), 500):
            rows, out = [], {"piece": [], "start": [], "length": [], "ids_crc32": []}
            for row, ids in enumerate(map(coder.encode, text.slice(first, 500).to_pylist()), first):
                ids += last
                total = len(ids) // 4
                starts = [0, *range(total % length or length, total, length)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append(row)
                    for name, value in zip(out, (piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))):
                        out[name].append(value)
            yield {"doc_id": doc_id.take(pa.array(rows, pa.int64())), **out}

    return map_columns(docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text"))), _PIECE, pieces)


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold ``counts[n]`` pieces of each length n.

    For each t up to half the capacity, the dual feasible function counts
    pieces over ``capacity - t`` as whole, pieces under t as nothing, and the
    rest by length.  Whatever the packing, no sequence then weighs over 1.
    """
    lengths = np.arange(len(counts))
    number = np.concatenate([[0], np.cumsum(counts)])
    weight = np.concatenate([[0], np.cumsum(counts * lengths)])
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t + 1]
    middle = weight[capacity - t + 1] - weight[t]
    return int(np.max(whole + -(-middle // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and the tokens in each sequence.

    Sequences are listed by free room, and one bit per amount of room says
    which lists hold any, so the tightest fit is the lowest set bit.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    some, used = 0, []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = some >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            s = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
        else:
            s, room = len(used), capacity
            used.append(0)
        sequence[i], offset[i] = s, used[s]
        used[s] += size
        if room > size:
            rooms[room - size].append(s)
            some |= 1 << (room - size)
    return sequence, offset, np.array(used, np.int64)


def _packer(step: int, capacity: int, final: bool):
    """Pack one partition's pieces; sequences with gaps stay open unless the partition is certified."""
    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "piece", "length", "ids_crc32")])
        lengths = table["length"].to_numpy()
        sequence, offset, used = best_fit(lengths, capacity)
        bound = fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        gaps = np.zeros(len(used), bool) if final or len(used) == bound else used < capacity
        number = ((step << 56) | (key[0].as_py() << 32)) + sequence
        columns = [*table.select(["doc_id", "piece", "start", "length", "ids_crc32"]).columns,
                   pa.array(number), pa.array(offset), pa.array(gaps[sequence] if len(used) else np.zeros(0, bool))]
        return pa.table(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "open"])
    return pack


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Place every piece: ``sequence_id`` and ``offset``.  ``pieces`` are read once per exchange."""
    rows = pieces.count()
    parts = max(1, -(-rows // PIECES_PER_PARTITION))
    left, done, step, final = pieces, [], 0, parts == 1
    while True:
        dealt = left.withColumn("part", F.pmod(F.xxhash64(F.lit(step), F.monotonically_increasing_id()), F.lit(parts)))
        placed = saved(dealt.groupBy("part").applyInArrow(_packer(step, capacity, final), _PLACED), "packed")
        done.append(placed.where("not open").drop("open"))
        if final:
            break
        left = placed.where("open").select(*pieces.columns)
        open_rows = left.count()
        if not open_rows:
            break
        before, parts, step = parts, -(-open_rows // PIECES_PER_PARTITION), step + 1
        final = parts == 1 or 2 * parts > before
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document with its place; ``vocabulary`` is a tokenizer file."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(saved(token_pieces(docs, vocabulary), "token_pieces"))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed_documents(read_table(spark, folder, "documents"))
