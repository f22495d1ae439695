"""Unlabelled credentials are found by their format; clean long words are left alone."""

from __future__ import annotations

import random
import string

from saleyard.llm import secret_scan


def test_unlabelled_tokens_beside_clean_words(spark):
    rng = random.Random(12)
    # All credentials here are made up for the test.
    hexadecimal = lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([16, 32, 40])))
    token = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.choice([12, 20, 32])))
    long_word = lambda: "".join(rng.choices(["tion", "heit", "er", "an", "ver", "lich"], k=rng.randint(4, 8)))
    odd = ["www.example.com/news/item-12", "CONGRATULATIONS", "half-finished", "Donaudampfschiff", "2024-01-02.", "snake_case_name"]
    rows, planted = [], {}
    for i in range(900):
        words = [rng.choice([long_word(), long_word().capitalize(), "the", "word", "12", "in", "Item", "USA", rng.choice(odd)]) for _ in range(60)]
        if i % 3 == 0:
            words[5] = f"token={hexadecimal()}"
        if i % 3 == 1:
            planted[i] = words[7] = token()
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    found = secret_scan.find_secrets(docs).collect()
    text, hits, false_alarms = dict(rows), 0, 0
    for r in found:
        for s in r.spans:
            if s.kind == "format":
                hit = text[r.doc_id][s.start:s.end] == planted.get(r.doc_id)
                hits, false_alarms = hits + hit, false_alarms + (not hit)
        assert [s for s in r.spans if s.kind != "format"] == r.known
    assert hits > 0.9 * len(planted) and false_alarms == 0, (hits, len(planted), false_alarms)
    assert secret_scan.find_secrets(docs.where("false")).count() == 0
