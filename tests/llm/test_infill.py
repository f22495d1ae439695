"""Fill-in-the-middle examples against plain Python over whole strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from saleyard.llm import infill

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: long ones over many frames, other scripts, marks, null and empty ones."""
    rng = random.Random(3)
    letters = "abcXYZ  \n.é中😀<"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 3000))) for _ in range(60)]
    return [*enumerate([*made, "x" * 100_000, "one, 2 " * 20_000, None, "", "a", "<P>", f"{made[0]}<M>{made[1]}", "<S"]),
            (3, made[3]), (None, made[5])]


def expected(doc_id: int | None, text: str) -> tuple:
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [40, 32_768])
def test_outputs_and_restored_texts(frame, monkeypatch):
    monkeypatch.setattr(infill, "FRAME", frame)
    for doc_id, text in texts():
        text = text or ""
        frames = list(infill.frames_of(text.encode()))
        marked = re.search("<[PSM]>", text) is not None
        *told, output = infill._transform(doc_id, marked, frames)
        assert (doc_id, *told, b"".join(map(infill._unpack, output)).decode()) == expected(doc_id, text)
        assert b"".join(map(infill._unpack, infill.original_order(output, told[1]))).decode() == text


def test_tables(spark):
    rows = [(i, t, "clash") for i, t in texts()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = infill.fill_in_middle(infill.framed_texts(docs))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = [(*(e := expected(i, t or ""))[:5], digest(e[5]), digest(t or "")) for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, infill.with_digests(made).collect()))) == sorted(map(repr, wanted))
    assert {(r.doc_id, r.text) for r in infill.output_texts(made).collect()} == {(e[0], e[5]) for i, t, _ in rows for e in [expected(i, t or "")]}
    assert infill.with_digests(infill.fill_in_middle(infill.framed_texts(docs.where("false")))).count() == 0
