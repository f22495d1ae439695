"""Find secrets in texts: known patterns, and strings that have the format of known secrets.

Three patterns find labelled credentials: values assigned to a secret-like
name, access keys and long hexadecimal strings.  Their formats (letters,
digits and marks, not the characters themselves) train a probabilistic
automaton: a prefix tree whose states are merged where their futures are
statistically alike.  Ordinary writing is modelled by the words of all texts that are
too short to be judged, so no candidate teaches the model that it is judged by.

Every string of at least ``LONG`` credential characters is a candidate.  It is
reported with the kind ``format`` if it is likelier as a credential, by more than
candidates outnumber labelled credentials, and at least half as clearly so, a
character, as nearly all labelled credentials that the automaton hasn't seen.

The automaton is fitted on at most ``SAMPLE`` distinct formats of labelled
credentials, those with the smallest hashes.  Everything else covers all documents.

Defined cases: a null or empty text has no secrets; repeated rows get the same
spans; without any labelled credential only the patterns apply.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleyard.llm.text import map_columns, read_table, saved, text_or_empty

SAMPLE = 5_000
LONG = 12
MISSED = 0.05  # of the labelled credentials held out, those that look least like one, don't count for the cut-off
SHARE = 0.5  # of the others' least gain is asked for, as unlabelled credentials may have other formats
UNSEEN = 0.1  # chance that a credential goes on in a way its automaton state has never seen
KINDS = ("assign", "access", "hex")

# Names before an assigned secret, in either case; then the value.
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_MARKS = b"+/_.=-"
_HEX_ONLY = bytes(ord("h") if chr(c) in "0123456789abcdef" else ord(" ") for c in range(256))
_FORMAT = bytes(ord("a") if 97 <= c <= 122 else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57
                else c if c in _MARKS else ord(" ") for c in range(256))
_NO_MARKS = bytes(ord(" ") if c in _MARKS else c for c in range(256))
_RUN = re.compile(rb"[^ ]{%d,}" % LONG)

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[tuple[Span, str]]:
    """(kind, start, end) and value of each pattern's matches, by start."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        # A name counts as used up even if the value after it is too short.
        found += [(("assign", *m.span()), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(("access", *m.span()), m[0]) for m in _ACCESS.finditer(text)]
    if b"h" * 16 in text.encode("latin-1", "replace").translate(_HEX_ONLY):
        found += [(("hex", *m.span()), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0][1], KINDS.index(x[0][0])))


def format_of(text: str) -> bytes:
    """One sign per character: letter, capital, digit, a mark that secrets may hold, or a blank."""
    return text.encode("latin-1", "replace").translate(_FORMAT)


class Automaton:
    """A probabilistic automaton merged from the prefix tree of a sample of strings."""

    def __init__(self, sample: list[bytes], confidence: float = 0.05):
        self.next: list[dict[int, int]] = [{}]
        self.times: list[dict[int, int]] = [{}]
        self.ends = [0]
        for string in sample:
            state = 0
            for sign in string:
                self.times[state][sign] = self.times[state].get(sign, 0) + 1
                if sign not in self.next[state]:
                    self.next[state][sign] = len(self.next)
                    self.next.append({})
                    self.times.append({})
                    self.ends.append(0)
                state = self.next[state][sign]
            self.ends[state] += 1
        self.width = sqrt(0.5 * log(2 / confidence))
        self._merge_states()

    def total(self, state: int) -> int:
        return self.ends[state] + sum(self.times[state].values())

    def _merge_states(self) -> None:
        settled, waiting = [0], deque((0, sign) for sign in sorted(self.next[0]))
        while waiting:
            parent, sign = waiting.popleft()
            state = self.next[parent][sign]
            if state in settled:
                continue
            for old in settled:
                if self._alike(old, state):
                    self.next[parent][sign] = old
                    self._fold(old, state)
                    waiting.extend((s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in settled)
                    break
            else:
                settled.append(state)
                waiting.extend((state, x) for x in sorted(self.next[state]))

    def _alike(self, a: int, b: int) -> bool:
        """Whether the two states' endings and next signs, and those of their successors, could be of one kind."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.total(a), self.total(b)
            if a == b or not n or not m:
                continue
            apart = self.width * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > apart:
                return False
            for sign in self.times[a].keys() | self.times[b].keys():
                if abs(self.times[a].get(sign, 0) / n - self.times[b].get(sign, 0) / m) > apart:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a tree-shaped state and all below it to a settled one."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ends[into] += self.ends[state]
            for sign, n in self.times[state].items():
                self.times[into][sign] = self.times[into].get(sign, 0) + n
                if sign in self.next[into]:
                    pairs.append((self.next[into][sign], self.next[state][sign]))
                else:
                    self.next[into][sign] = self.next[state][sign]

    def likelihood(self, string: bytes) -> float:
        """Log probability of the string."""
        state, out = 0, 0.0
        for sign in string:
            out += self._chance(self.times[state].get(sign, 0), state)
            state = self.next[state].get(sign, 0)
        return out + self._chance(self.ends[state], state)

    def _chance(self, times: int, state: int) -> float:
        return log((1 - UNSEEN) * times / max(1, self.total(state)) + UNSEEN / (len(_MARKS) + 4))


class Writing:
    """Ordinary strings: words of letters and digits, each sign by the two before it, joined by marks."""

    def __init__(self, words: dict[bytes, int]):
        self.times: Counter[bytes] = Counter()  # of signs after contexts of up to two signs
        self.total: Counter[bytes] = Counter()  # of contexts
        for word, n in words.items():
            padded = b"  " + word + b" "
            for at in range(2, len(padded)):
                for back in range(3):
                    self.times[padded[at - back:at + 1]] += n
                    self.total[padded[at - back:at]] += n

    def _chance(self, context: bytes, sign: bytes) -> float:
        """A context seen rarely tells less than the shorter one."""
        shorter = self._chance(context[1:], sign) if context else 1 / 4
        return (self.times[context + sign] + shorter) / (self.total[context] + 1)

    def likelihood(self, string: bytes) -> float:
        """Log probability of the string."""
        out = 0.0
        for word in string.translate(_NO_MARKS).split():
            padded = b"  " + word + b" "
            out += sum(log(self._chance(padded[at - 2:at], padded[at:at + 1])) for at in range(2, len(padded)))
        return out - log(len(_MARKS)) * sum(sign in _MARKS for sign in string)


@dataclass
class Formats:
    """What tells credentials from ordinary strings; ``cut_off`` is a sign, ``odds`` for a whole string."""

    credentials: Automaton
    writing: Writing
    odds: float
    cut_off: float = 0.0

    def gain(self, string: bytes) -> float:
        """How much likelier the string is as a credential, in nats."""
        return self.credentials.likelihood(string) - self.writing.likelihood(string)

    def like_secret(self, string: bytes) -> bool:
        gain = self.gain(string)
        return gain > self.odds and gain >= self.cut_off * len(string)


def _formats(text: pa.Array) -> Iterator[dict]:
    """How often formats occur in a batch: of labelled credentials, of words too short to judge, and candidates (as empty)."""
    labelled, words, candidates = Counter(), Counter(), 0
    for body in text.to_pylist():
        secrets = known_secrets(body)
        labelled.update(format_of(value) for _, value in secrets)
        signs = bytearray(format_of(body))
        for (_, start, end), _ in secrets:
            signs[start:end] = b" " * (end - start)
        candidates += sum(1 for _ in _RUN.finditer(signs))
        words.update(bytes(signs).translate(_NO_MARKS).split())
    words = {word: n for word, n in words.items() if len(word) < LONG}
    yield {"secret": [True] * len(labelled) + [False] * (len(words) + 1), "format": [*labelled, *words, b""],
           "n": [*labelled.values(), *words.values(), candidates]}


def learn_formats(docs: DataFrame) -> Formats | None:
    """Learn both models; None where no document has a known secret.

    Words have three signs and are short, so however large the corpus, their formats are few.
    """
    formats = saved(map_columns(docs.select(text_or_empty(F.col("text"))), "secret boolean, format binary, n long", _formats)
                    .groupBy("secret", "format").agg(F.sum("n").alias("n")), "formats")
    labelled = [bytes(r.format) for r in formats.where("secret").orderBy(F.xxhash64("format"), "format").limit(SAMPLE).collect()]
    if not labelled:
        return None
    words = {bytes(r.format): r.n for r in formats.where("not secret").collect()}
    candidates, known = words.pop(b""), formats.where("secret").agg(F.sum("n")).first()[0]
    held_out, learned = (labelled[::5], [x for k, x in enumerate(labelled) if k % 5]) if len(labelled) >= 10 else ([], labelled)
    found = Formats(Automaton(learned), Writing(words), log(max(1, candidates / known)))
    gains = sorted(found.gain(x) / len(x) for x in held_out)
    if gains:
        found.cut_off = max(0.0, SHARE * gains[int(MISSED * len(gains))])
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` (spans by pattern) and ``spans`` (all) per document: arrays of kind, start and end."""
    learned = learn_formats(docs)
    models = docs.sparkSession.sparkContext.broadcast(learned)
    span = "array<struct<kind: string, start: int, end: int>>"

    def scan(doc_id: pa.Array, text: pa.Array) -> Iterator[dict]:
        judged: dict[bytes, bool] = {}

        def like_secret(string: bytes) -> bool:
            if string not in judged:
                judged[string] = models.value.like_secret(string)
            return judged[string]

        known, spans = [], []
        for body in text.to_pylist():
            own = [s for s, _ in known_secrets(body)]
            more, signs = [], format_of(body)
            if models.value and any(len(x) >= LONG and like_secret(x) for x in set(signs.split(b" "))):
                more = [("format", *m.span()) for m in _RUN.finditer(signs) if like_secret(m[0])
                        and not any(start < m.end() and m.start() < end for _, start, end in own)]
            known.append([dict(zip(("kind", "start", "end"), s)) for s in own])
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(own + more, key=lambda s: s[1])])
        yield {"doc_id": doc_id, "known": known, "spans": spans}

    return map_columns(docs.select(F.col("doc_id").cast("long"), text_or_empty(F.col("text"))),
                       f"doc_id long, known {span}, spans {span}", scan)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets by kind, the digest of the known ones, and all spans."""
    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str):
        return F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *map(number, KINDS), F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
