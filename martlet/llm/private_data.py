"""Personal data in texts: exact patterns, and a semi-Markov random field for other spellings.

The field scores whole spans (their shape, digits, checksums and neighbours), not
single words, and picks the boundaries and kinds of all spans of a passage at once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import quoted, read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,exact:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that doesn't start an address can't start one further in, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the patterns find, leftmost and without overlap within a kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        first = at
        while first > end and text[first - 1] in _LOCAL:
            first -= 1
        host = _HOST.match(text, at + 1) if first < at else None
        if host:
            end = host.end()
            found.append(("email", first, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m.group())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
_TRIGGERS = re.compile(r"[0-9@](?:[^0-9@\n]{0,12}[0-9@])*")
_MAX_TOKENS = 14
_MARGIN = 40


class SpanField:
    """A semi-Markov conditional random field over the kinds of personal data.

    A passage is cut into spans of at most ``_MAX_TOKENS`` tokens of one kind and
    single tokens of none.  The chance of a cut is proportional to the exponential
    of its spans' scores; ``fit`` maximises it by gradient ascent over
    forward-backward sums, ``best`` finds the likeliest cut by dynamic programming.
    """

    def __init__(self):
        self.names: dict[str, int] = {}
        self.weights = np.zeros((1, len(KINDS)))

    def _features(self, text: str, tokens: list[tuple[int, int]], i: int, j: int) -> list[str]:
        start, end = tokens[i][0], tokens[j][1]
        span = text[start:end]
        digits = _digits(span)
        shape = re.sub(r"[0-9]+", lambda m: f"9{min(len(m.group()), 5)}", re.sub(r"[^\W\d_]+", "a", span))
        loose = re.sub(r"\s+", "", re.sub(r"9[0-9]", "9", shape))
        marks = "".join(sorted(set(re.sub(r"[\w\s]", "", span))))
        parts = re.split(r"[^0-9]+", span.strip("+( "))
        glued = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
        before, after = text[:start].rstrip()[-1:], text[end:].lstrip()[:1]
        return ["any", f"shape {shape[:40]}", f"loose {loose[:40]}", f"digits {len(digits)}", f"marks {marks}",
                f"luhn {13 < len(digits) < 20 and passes_luhn(digits)}",
                f"octets {len(parts) == 4 and all(p and len(p) < 4 and int(p) < 256 for p in parts)} {marks}",
                f"letters {any(c.isalpha() for c in span)} at {'@' in span}", f"glued {glued}",
                f"before {before if not before.isalpha() else 'a'}",
                f"after {after if not after.isalpha() else 'a'}"]

    def _spans(self, text: str, learn: bool = False):
        """Tokens, candidate spans (first and last token), and their scores by kind."""
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        place, rows = [], []
        for i in range(len(tokens)):
            if not (text[tokens[i][0]].isalnum() or text[tokens[i][0]] in "+("):
                continue
            for j in range(i, min(i + _MAX_TOKENS, len(tokens))):
                span = text[tokens[i][0]: tokens[j][1]]
                if span[-1].isalnum() and len(span) > 6 and ("@" in span or sum(map(str.isdigit, span)) > 3):
                    names = self._features(text, tokens, i, j)
                    if learn:
                        rows.append([self.names.setdefault(n, len(self.names) + 1) for n in names])
                    else:
                        rows.append([self.names.get(n, 0) for n in names])
                    place.append((i, j))
        return tokens, place, np.array(rows, np.int64).reshape(len(rows), 11)

    def fit(self, examples: list[tuple[str, list[tuple[str, int, int]]]], epochs: int = 12, rate: float = 0.3):
        held = []
        for text, truth in examples:
            tokens, place, rows = self._spans(text, learn=True)
            starts, ends = {t[0]: i for i, t in enumerate(tokens)}, {t[1]: i for i, t in enumerate(tokens)}
            gold = np.zeros((len(place), len(KINDS)))
            for kind, a, b in truth:
                gold[place.index((starts[a], ends[b])), KINDS.index(kind)] = 1
            if place:
                held.append((len(tokens), place, rows, gold))
        self.weights = np.zeros((len(self.names) + 1, len(KINDS)))
        total = np.full_like(self.weights, 1e-6)
        for _ in range(epochs):
            for n, place, rows, gold in held:
                score = self.weights[rows].sum(axis=1)
                slope = gold - self._chances(n, place, score)
                grad = np.zeros_like(self.weights)
                np.add.at(grad, rows, np.broadcast_to(slope[:, None], (*rows.shape, len(KINDS))))
                grad -= 1e-3 * self.weights
                total += grad ** 2
                self.weights += rate * grad / np.sqrt(total)
        self.weights[0] = 0  # features never seen
        return self

    @staticmethod
    def _chances(n: int, place: list[tuple[int, int]], score: np.ndarray) -> np.ndarray:
        """Each span's chance to be part of the cut, by kind (forward-backward)."""
        whole = np.logaddexp.reduce(score, axis=1)
        ending, starting = [[] for _ in range(n)], [[] for _ in range(n)]
        for s, (i, j) in enumerate(place):
            ending[j].append(s)
            starting[i].append(s)
        ahead, back = np.zeros(n + 1), np.zeros(n + 1)
        for j in range(n):
            ahead[j + 1] = np.logaddexp.reduce([ahead[j], *(ahead[place[s][0]] + whole[s] for s in ending[j])])
        for i in reversed(range(n)):
            back[i] = np.logaddexp.reduce([back[i + 1], *(back[place[s][1] + 1] + whole[s] for s in starting[i])])
        outside = np.array([ahead[i] + back[j + 1] for i, j in place]) - ahead[n]
        return np.exp(score + outside[:, None])

    def best(self, text: str) -> list[tuple[str, int, int]]:
        """The spans of the likeliest cut."""
        tokens, place, rows = self._spans(text)
        if not place:
            return []
        score = self.weights[rows].sum(axis=1)
        kind, top = score.argmax(axis=1), score.max(axis=1)
        ending: dict[int, list[int]] = {}
        for s, (_, j) in enumerate(place):
            if top[s] > 0:
                ending.setdefault(j, []).append(s)
        value, choice = [0.0], [None]
        for j in range(len(tokens)):
            options = [(value[j], -1)] + [(value[place[s][0]] + top[s], s) for s in ending.get(j, ())]
            most, s = max(options)
            value.append(most)
            choice.append(s)
        found, j = [], len(tokens)
        while j > 0:
            s = choice[j]
            if s < 0:
                j -= 1
            else:
                i = place[s][0]
                found.append((KINDS[kind[s]], tokens[i][0], tokens[j - 1][1]))
                j = i
        return found[::-1]


def spelled_examples(n: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up passages with personal data in many spellings, and look-alikes that are none."""
    rng = np.random.default_rng(seed)

    def word(a: int = 2, b: int = 9) -> str:
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(a, b)))

    def number(k: int) -> str:
        return "".join(map(str, rng.integers(0, 10, k)))

    def card() -> str:
        digits = str(rng.integers(3, 7)) + number(14)
        return next(digits + str(d) for d in range(10) if passes_luhn(digits + str(d)))

    def one() -> tuple[str | None, str]:
        form = int(rng.integers(0, 24))
        if form < 4:
            at = ["@", " @ ", "@", " (at) "][form] if form < 3 else " @"
            dot = [".", ".", " . ", "."][form]
            return "email", f"{word()}{rng.choice(['.', '_', ''])}{number(2)}{at}{word()}{dot}{rng.choice(['com', 'org', 'net'])}"
        if form < 7:
            return "ip", [".", " . ", ". "][form - 4].join(str(rng.integers(0, 256)) for _ in range(4))
        if form < 11:
            digits = card()
            return "card", ["", " ", ".", "/"][form - 7].join(digits[i:i + 4] for i in range(0, 16, 4))
        if form < 15:
            a, b, c = number(3), number(3), number(4)
            return "phone", [f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"1-{a}-{b}-{c}"][form - 11]
        digits = card()
        broken = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return None, [
            str(rng.integers(1900, 2100)), f"{rng.integers(1, 20)}.{rng.integers(0, 9)}.{rng.integers(0, 9)}",
            f"{rng.integers(1, 9999)}.{number(2)}", f"20{number(2)}-0{rng.integers(1, 9)}-1{rng.integers(0, 9)}",
            f"1{rng.integers(0, 9)}:{rng.integers(10, 59)}:{rng.integers(10, 59)}", broken,
            f"password={rng.integers(10**9):x}{number(4)}", number(int(rng.integers(5, 13))),
            f"{rng.integers(256, 999)}.{rng.integers(256, 999)}.{number(3)}.{number(3)}"][form - 15]

    examples = []
    for _ in range(n):
        text, truth = " ".join(word() for _ in range(rng.integers(0, 3))), []
        for _ in range(rng.integers(1, 3)):
            kind, span = one()
            text += " " * bool(text)
            if kind:
                truth.append((kind, len(text), len(text) + len(span)))
            text += span + str(rng.choice(["", "", ",", "."])) + " " + " ".join(word() for _ in range(rng.integers(1, 3)))
        examples.append((text, truth))
    return examples


@lru_cache(maxsize=1)
def trained_field() -> SpanField:
    """The field, fitted on 500 made-up passages; the same weights in every run."""
    return SpanField().fit(spelled_examples(500, seed=11))


def all_spans(text: str, field: SpanField) -> list[tuple[str, int, int, bool]]:
    """Exact spans, and the field's spans that touch none of them.

    The field reads passages around digits and @ signs; a span needs one of them."""
    exact = exact_spans(text)
    found = [(*s, True) for s in exact]
    covered, end = sorted((a, b) for _, a, b in exact), 0
    for m in _TRIGGERS.finditer(text):
        if m.end() - m.start() < 4 and "@" not in m.group():
            continue
        if any(a <= m.start() and m.end() <= b for a, b in _near(covered, m.start(), m.end())):
            continue
        first = max(end, m.start() - _MARGIN)
        last = min(len(text), m.end() + _MARGIN)
        if first > end and (space := text.find(" ", first, m.start())) >= 0:
            first = space + 1  # don't begin within a word
        for kind, a, b in field.best(text[first:last]):
            a, b = a + first, b + first
            if a >= end and not any(x < b and a < y for x, y in _near(covered, a, b)):
                found.append((kind, a, b, False))
                end = b
        end = max(end, m.end())
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _near(spans: list[tuple[int, int]], a: int, b: int) -> list[tuple[int, int]]:
    return [s for s in spans if s[0] < b and a < s[1]]


def find_private_data(text: Column) -> Column:
    """All personal data of a text as an array of (kind, start, end, exact), in code points.

    ``exact`` marks the patterns' spans.  NULL and empty texts have none."""
    field = trained_field()

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end", "exact"), s)) for s in all_spans(t, field)] if t else []
                for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])))

    return find(text)


def mask_private_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in the text by its kind in angle brackets.

    Overlapping spans give one replacement, named for the first.  NULL stays NULL."""
    field = trained_field()

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            if text:
                parts, end = [], 0
                for kind, a, b, _ in all_spans(text, field):
                    if a >= end:
                        parts += [text[end:a], f"<{kind.upper()}>"]
                    end = max(end, b)
                text = "".join(parts) + text[end:]
            out.append(text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, mask(quoted(text_col)))


def private_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: exact spans by kind, a digest of them, and all spans.

    The digest is the SHA-256 of the exact spans as kind:start:end, comma-joined."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", find_private_data(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter("found", lambda s: s["exact"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(exact), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
