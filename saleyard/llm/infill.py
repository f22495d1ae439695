"""Turn texts into fill-in-the-middle examples, moving compressed frames instead of text.

A text is stored as independent zstandard frames, each with the number of units
(words of letters, or single other characters) and of characters in it.  A cut
after any unit is found from these counts, and only the frame it falls into is
decompressed.  All other frames move to their new place as they are.  The result
is again a list of frames that any zstandard reader decompresses in order, and
digests stream over them without the whole text in memory.

``prefix``, ``middle`` and ``suffix`` are put in the order of the form: ``psm``
(prefix, suffix, middle) or ``spm`` (suffix, prefix, middle), each part after its
mark.  A ``plain`` text stays as it is.

Defined cases: a null text is an empty one, and an empty text is plain, as is one
that holds a mark itself; repeated rows are transformed alike; a null id is drawn
for like any other, as an empty one; an empty table gives no rows.  Columns other than id
and text aren't read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.text import map_columns, read_table, saved, text_or_empty

FRAME = 32_768  # bytes of text in a frame, about
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDER = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1

_FRAMES = "array<struct<units: long, chars: long, data: binary>>"
_MADE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes within a character
_SHAPE = bytes(ord("a") if c in _LETTERS else ord(" ") for c in range(256))
_UNIT = re.compile(rb"(?<![A-Za-z])[A-Za-z]|[^A-Za-z\x80-\xbf]")  # the first byte of one

Frame = tuple[int, int, bytes]  # units, characters, compressed text


@cache
def _packer() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


@cache
def _reader() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


def _unpack(data: bytes) -> bytes:
    return _reader().decompress(data)


def _frame(text: bytes) -> Frame:
    shape = text.translate(_SHAPE, _CONTINUATION)
    return shape.count(b" ") + shape.count(b" a") + shape.startswith(b"a"), len(shape), _packer().compress(text)


def frames_of(text: bytes) -> Iterator[Frame]:
    """A UTF-8 text in frames that each begin with a unit."""
    start = 0
    while start < len(text):
        following = _UNIT.search(text, start + FRAME) if start + FRAME < len(text) else None
        end = following.start() if following else len(text)
        yield _frame(text[start:end])
        start = end


def cut(frames: list[Frame], units: int) -> tuple[list[Frame], list[Frame]]:
    """The frames of the first ``units`` units, and the rest."""
    for at, (held, _, data) in enumerate(frames):
        if not units:
            return frames[:at], frames[at:]
        if units < held:
            text = _unpack(data)
            signs = np.frombuffer(text, np.uint8)
            letter = ((signs | 32) - 97).astype(np.uint8) < 26
            begins = np.where(letter, ~np.concatenate([[False], letter[:-1]]), signs & 0xC0 != 0x80)
            end = int(np.flatnonzero(begins)[units])
            return [*frames[:at], _frame(text[:end])], [_frame(text[end:]), *frames[at + 1:]]
        units -= held
    return frames, []


def framed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, whether the text holds a mark, and its frames."""
    def store(doc_id: pa.Array, text: pa.Array) -> Iterator[dict]:
        for at in range(0, len(text), 500):
            texts = [t.as_buffer() for t in text.slice(at, 500)]
            texts = [t.to_pybytes() if t else b"" for t in texts]
            yield {"doc_id": doc_id.slice(at, 500), "marked": [any(m in t for m in MARKS.values()) for t in texts],
                   "frames": [[dict(zip(("units", "chars", "data"), f)) for f in frames_of(t)] for t in texts]}

    return map_columns(docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text")).cast("binary")),
                       f"doc_id long, marked boolean, frames {_FRAMES}", store)


def _transform(doc_id: int | None, marked: bool, frames: list[Frame]) -> tuple[int, str, int | None, int | None, list[bytes]]:
    drawn = hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whole, order = (int(drawn[8 * k:8 * k + 8], 16) for k in range(4))
    units = sum(f[0] for f in frames)
    if not units or marked or whole % 100 >= 100 - PLAIN_PERCENT:
        return units, "plain", None, None, [f[2] for f in frames]
    ends = sorted((first % (units + 1), second % (units + 1)))
    head, suffix = cut(frames, ends[1])
    prefix, middle = cut(head, ends[0])
    form, parts = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm", {"prefix": prefix, "middle": middle, "suffix": suffix}
    output = [data for part in ORDER[form] for data in (_packer().compress(MARKS[part]), *(f[2] for f in parts[part]))]
    return units, form, sum(f[1] for f in prefix), sum(f[1] for f in middle), output


def fill_in_middle(framed: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, the length of prefix and middle, and the ``output`` as compressed frames."""
    names = [c.split()[0] for c in _MADE.split(", ")]

    def transform(doc_id: pa.Array, marked: pa.Array, frames: pa.Array) -> Iterator[dict]:
        for at in range(0, len(frames), 500):
            ids = doc_id.slice(at, 500)
            made = [_transform(i, m, [(f["units"], f["chars"], f["data"]) for f in fs])
                    for i, m, fs in zip(ids.to_pylist(), marked.slice(at, 500).to_pylist(), frames.slice(at, 500).to_pylist())]
            yield {"doc_id": ids, **dict(zip(names[1:], map(list, zip(*made))))}

    return map_columns(framed.select("doc_id", "marked", "frames"), _MADE, transform)


def original_order(output: list[bytes], form: str) -> Iterable[bytes]:
    """The frames of the text that was transformed, from its output and form alone."""
    if form == "plain":
        return output
    parts, part = {}, None
    names = {mark: name for name, mark in MARKS.items()}
    for data in output:
        # Frames are small, and no part of a transformed text is a mark.
        name = names.get(_unpack(data)) if zstandard.frame_content_size(data) == 3 else None
        part = parts.setdefault(name, []) if name else part
        if not name:
            part.append(data)
    return [data for name in ("prefix", "middle", "suffix") for data in parts[name]]


def _digest(frames: Iterable[bytes]) -> str:
    whole = hashlib.sha256()
    for data in frames:
        whole.update(_unpack(data))
    return whole.hexdigest()


def with_digests(made: DataFrame) -> DataFrame:
    """Adds the digest of each output text, and of the text restored from it, in place of the output."""
    kept = [c.strip() for c in _MADE.split(", ")[:-1]]
    names = [c.split()[0] for c in kept]

    def digests(*columns: pa.Array) -> Iterator[dict]:
        form = columns[names.index("form")]
        for at in range(0, len(form), 500):
            part = [c.slice(at, 500) for c in columns]
            outputs, forms = part[-1].to_pylist(), part[names.index("form")].to_pylist()
            yield {**dict(zip(names, part)), "output_sha256": [_digest(o) for o in outputs],
                   "restored_sha256": [_digest(original_order(o, f)) for o, f in zip(outputs, forms)]}

    return map_columns(made.select(*names, "output"), ", ".join([*kept, "output_sha256 string", "restored_sha256 string"]), digests)


def output_texts(made: DataFrame) -> DataFrame:
    """``doc_id`` and the transformed ``text``."""
    def texts(doc_id: pa.Array, output: pa.Array) -> Iterator[dict]:
        for at in range(0, len(output), 500):
            yield {"doc_id": doc_id.slice(at, 500),
                   "text": [b"".join(map(_unpack, frames)).decode("utf-8") for frames in output.slice(at, 500).to_pylist()]}

    return map_columns(made.select("doc_id", "output"), "doc_id long, text string", texts)


def infill_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was transformed, with digests of the result and of the text restored from it."""
    return with_digests(fill_in_middle(saved(framed_texts(read_table(spark, folder, "documents")), "framed_texts")))
