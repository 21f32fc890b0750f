"""Secret scan with credential formats learned by grammar inference.

Fixed patterns find three kinds of credentials. Their values train one
probabilistic automaton a kind: a prefix tree of symbol classes whose states
are merged as long as their statistics are compatible. Every other token
that could be a credential is then scored by how likely an automaton is to
write it, which finds values that no keyword or prefix announces. A token
without a digit could also be a word, so a model of the documents' own
letter sequences has to find it far less likely than the automaton does.
"""

from __future__ import annotations

import hashlib
import math
import re
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import documents, map_groups, map_rows, sample_per_group
from reelscope.session import materialize

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
KEYWORDS = ("password", "passwd", "secret", "token", "api")
LEAST_ASSIGN, LEAST_ACCESS, LEAST_TOKEN = 12, 18, 12
# Characters of a value that training looks at; scores cover whole values.
LONGEST = 256
TRAINING_VALUES = 500
_HEX_RUN = b"h" * 16
_HEX_MAP = bytes(ord("h") if chr(i) in "0123456789abcdef" else ord(".") for i in range(256))
_CLASSES = str.maketrans({c: k for k, chars in {"h": "abcdef", "a": "ghijklmnopqrstuvwxyz", "0": "123456789",
                                                "A": "BCDEFGHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars})
# A value without a digit must be this many times likelier as a credential than as ordinary text.
ODDS = 10_000
_LETTERS = "abcdefghijklmnopqrstuvwxyz+/_.=-"
_SIZE = len(_LETTERS) + 1
# Letters of either case count from 1; every other character is 0.
_CODES = np.array([_LETTERS.find(chr(i).lower()) + 1 if i < 128 else 0 for i in range(256)], dtype=np.int64)
_CLASS_LOGS = np.log([6 if chr(i) in "abcdef" else 20 if chr(i).islower() else 26 if chr(i).isupper() else 1
                      for i in range(128)])
_WINDOW = 1 << 20


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, end, kind number, value)`` of every pattern match, by start and kind."""
    out = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        out += [(*m.span(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "AKIA" in text:
        out += [(*m.span(), 1, m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    if _HEX_RUN in text.encode("utf-8", "replace").translate(_HEX_MAP):
        out += [(*m.span(), 2, m[0]) for m in HEX.finditer(text)]
    return sorted(out, key=lambda s: (s[0], s[2]))


class Automaton:
    """A deterministic probabilistic automaton over symbol classes."""

    def __init__(self, values: list[str], alpha: float = 0.05):
        self.arrivals, self.ends, self.next = [0], [0], [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for value in values:
            state = 0
            self.arrivals[0] += 1
            for symbol in value[:LONGEST].translate(_CLASSES):
                target, n = self.next[state].get(symbol, (len(self.next), 0))
                if not n:
                    self.arrivals.append(0)
                    self.ends.append(0)
                    self.next.append({})
                self.next[state][symbol] = (target, n + 1)
                self.arrivals[target] += 1
                state = target
            self.ends[state] += 1
        self._merge_states()
        self._leave_open([v for v in values if len(v) > LONGEST])
        scores = sorted(self.score(v[:LONGEST]) for v in values)
        self.threshold = scores[len(scores) // 100] if scores else math.inf

    def _leave_open(self, values: list[str]) -> None:
        """Note the states where training stopped reading ``values``, and the symbols of these values.

        What follows there is unknown, so any of the symbols may.
        """
        self.open, self.symbols = set(), set("".join(values).translate(_CLASSES))
        for value in values:
            state = 0
            for symbol in value[:LONGEST].translate(_CLASSES):
                state = self.next[state][symbol][0]
            self.open.add(state)

    def _merge_states(self) -> None:
        """Merge each new state into the first settled one that is compatible with it."""
        settled = [0]
        while True:
            border = [(t, s, c) for s in settled for c, (t, _) in self.next[s].items() if t not in settled]
            if not border:
                return
            state, source, symbol = min(border)
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[source][symbol] = (match, self.next[source][symbol][1])
                self._fold(match, state)

    def _differ(self, f: int, n: int, g: int, m: int) -> bool:
        return abs(f / n - g / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        """Hoeffding tests on ends and symbols, down the tree below ``b``."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = self.arrivals[a], self.arrivals[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                (t, f), (u, g) = self.next[a].get(symbol, (-1, 0)), self.next[b].get(symbol, (-1, 0))
                if self._differ(f, n, g, m):
                    return False
                if t >= 0 and u >= 0:
                    stack.append((t, u))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            self.arrivals[a] += self.arrivals[b]
            self.ends[a] += self.ends[b]
            for symbol, (u, g) in self.next[b].items():
                if symbol in self.next[a]:
                    t, f = self.next[a][symbol]
                    self.next[a][symbol] = (t, f + g)
                    stack.append((t, u))
                else:
                    self.next[a][symbol] = (u, g)

    def score(self, value: str) -> float:
        """Log-likelihood per symbol, the end included; minus infinity for an impossible value.

        Symbols past what training read of long values count only if a state
        knows them.
        """
        state, total, known = 0, 0.0, 1
        for at, symbol in enumerate(value.translate(_CLASSES)):
            target, n = self.next[state].get(symbol, (0, 0))
            if n:
                total += math.log(n / self.arrivals[state])
                state, known = target, known + 1
            elif at < LONGEST or state not in self.open or symbol not in self.symbols:
                return -math.inf
        if not self.ends[state]:
            return -math.inf
        return (total + math.log(self.ends[state] / self.arrivals[state])) / known


def _triples(text: str) -> np.ndarray:
    """One number for every three neighbouring characters."""
    codes = _CODES[np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)]
    return (codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:]


class Prose:
    """How likely ordinary text is to write a run of characters, from counts of three in a row."""

    def __init__(self, counts: dict[int, int]):
        n = np.zeros(_SIZE ** 3)
        n[list(counts)] = list(counts.values())
        three = n.reshape(_SIZE, _SIZE, _SIZE)
        two = three.sum(axis=0)
        one = two.sum(axis=0)
        # Rare contexts lean on the next shorter one.
        p = (one + 1) / (one.sum() + _SIZE)
        p = (two + 4 * p) / (two.sum(axis=1, keepdims=True) + 4)
        p = (three + 4 * p) / (three.sum(axis=2, keepdims=True) + 4)
        self.logs = np.log(p).astype(np.float32).ravel()

    def rules_out(self, value: str, score: float) -> bool:
        """Whether ``value`` may be ordinary text, given its score per symbol in a format."""
        text, as_format, as_text = f"  {value} ", score * (len(value) + 1), math.log(ODDS)
        for at in range(0, len(value) + 1, _WINDOW):
            letters = np.frombuffer(value[at:at + _WINDOW].encode(), dtype=np.uint8)
            as_format -= _CLASS_LOGS[letters].sum()
            as_text += self.logs[_triples(text[at:at + _WINDOW + 2])].sum(dtype=float)
        return as_format < as_text


def learn_prose(docs: DataFrame) -> Prose:
    """Count every three neighbouring characters of ``docs``; the driver gets one row for each kind of three."""
    def start():
        def count(rows):
            text = " ".join(text or "" for text, in rows)
            total = np.zeros(_SIZE ** 3, dtype=np.int64)
            for at in range(0, len(text), _WINDOW):
                total += np.bincount(_triples(text[at:at + _WINDOW + 2]), minlength=len(total))
            seen = np.flatnonzero(total)
            return zip(seen.tolist(), total[seen].tolist())
        return count

    counts = map_groups(docs.select("text"), "triple int, n long", start, _WINDOW)
    return Prose({r["triple"]: r["n"] for r in counts.groupBy("triple").agg(F.sum("n").alias("n")).collect()})


def learn_formats(credentials: DataFrame, limit: int = TRAINING_VALUES) -> list[Automaton]:
    """One automaton for each kind, from at most ``limit`` distinct values of it.

    ``credentials`` has the columns ``kind`` and ``value``. Kinds without
    values get no automaton.
    """
    distinct = materialize(credentials.select("kind", "value").distinct())
    rows = sample_per_group(distinct, "kind", "value", limit).collect()
    values: dict[str, list[str]] = {}
    for kind, value in sorted((r["kind"], r["value"]) for r in rows):
        values.setdefault(kind, []).append(value)
    return [Automaton(v) for _, v in sorted(values.items())]


def labelled_credentials(docs: DataFrame) -> DataFrame:
    """``kind, value`` of every pattern match in ``docs``.

    Of a long value only the start is kept, with one character more than
    training reads, which shows that the value goes on.
    """
    def start():
        return lambda text: [(KINDS[kind], value[:LONGEST + 1]) for _, _, kind, value in pattern_spans(text or "")]

    return map_rows(docs.select("text"), "kind string, value string", start)


def in_format(value: str, formats: list[Automaton], prose: Prose | None) -> bool:
    """Whether a learned format writes ``value`` and it is no ordinary text."""
    has_digit = DIGIT.search(value) is not None
    if not has_digit and prose is None:
        return False
    return any((score := f.score(value)) >= f.threshold and (has_digit or not prose.rules_out(value, score))
               for f in formats)


def secret_spans(text: str, formats: list[Automaton], prose: Prose | None = None) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of pattern matches and of tokens in a learned format.

    A candidate is a whole run of credential characters that touches no
    pattern match. Without ``prose``, runs that have no digit cannot be told
    from words and are left alone.
    """
    spans = [s[:3] for s in pattern_spans(text)]
    found, later = [], 0
    for run in TOKEN.finditer(text) if formats else ():
        start, end = run.span()
        while later < len(spans) and spans[later][1] <= start:
            later += 1
        if any(s[0] < end and s[1] > start for s in spans[later:later + 8]):
            continue
        value = run[0].strip(".=-")
        if len(value) >= LEAST_TOKEN and in_format(value, formats, prose):
            at = text.index(value, start)
            found.append((at, at + len(value), 3))
    return sorted(spans + found, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, formats: list[Automaton], prose: Prose | None = None) -> DataFrame:
    """``doc_id``, counts by kind, a digest of the pattern spans and all spans as text.

    Spans read ``kind:start:end`` in code points, joined by commas. A null
    text counts as empty and has no spans.
    """
    def start():
        def scan(doc_id, text):
            spans = secret_spans(text or "", formats, prose)
            names = [f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans]
            base = ",".join(n for n, s in zip(names, spans) if s[2] < 3)
            counts = [sum(s[2] == kind for s in spans) for kind in range(4)]
            return [(doc_id, *counts[:3], hashlib.sha256(base.encode()).hexdigest(), ",".join(names), counts[3])]
        return scan

    return map_rows(docs.select("doc_id", "text"), "doc_id long, n_assign long, n_access long, n_hex long, "
                    "base_sha256 string, spans string, n_format long", start)


def redact(text: str, formats: list[Automaton], prose: Prose | None = None) -> str:
    """The text with every secret replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in secret_spans(text, formats, prose):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, formats: list[Automaton], prose: Prose | None = None) -> DataFrame:
    """``docs`` with secrets taken out of ``text``; null texts stay null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, formats, prose), na_action="ignore")

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Learn credential formats from the documents' own labelled matches and scan every document."""
    docs = documents(spark, tables)
    return find_secrets(docs, learn_formats(labelled_credentials(docs)), learn_prose(docs))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
