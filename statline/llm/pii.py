"""Finding and redacting personal data.

Strict patterns give the certain spans. Beyond them, loose generators propose overlapping
candidates (numbers grouped like phone or card numbers, spelled-out e-mail addresses), boosted
trees score each candidate from its format and the words around it, and a threshold per kind,
calibrated on held-out examples, decides which are added.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statline.llm.columns import attach, texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Numbers with separators, and e-mail addresses with their signs spelled out.
_NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])")
_AT = re.compile(r" ?(?:[(\[]at[)\]]| at |@) ?", re.IGNORECASE)
_HOST = re.compile(r"[A-Za-z0-9-]+(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[A-Za-z0-9-]{2,})+", re.IGNORECASE)
#: With spaces around the dots, which may also end a sentence.
_LOOSE_HOST = re.compile(r"[A-Za-z0-9-]+(?: ?(?:[(\[]dot[)\]]| dot |\.) ?[A-Za-z0-9-]{2,})+", re.IGNORECASE)
_CUES = {
    "email": re.compile(r"mail|contact|write|reach|address", re.IGNORECASE),
    "card": re.compile(r"card|visa|credit|debit|paid|payment|account", re.IGNORECASE),
    "phone": re.compile(r"phone|tel|call|mobile|cell|fax|ring|contact|whatsapp", re.IGNORECASE),
}
_OTHER = re.compile(
    r"version|order|isbn|issn|ref|invoice|ticket|part|serial|build|page|no\.|#|id\b|date|born|score|table|total|[$€£=]",
    re.IGNORECASE,
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from each @ outwards so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        size = len(local) - len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> dict[str, list[Span]]:
    """The certain spans of each kind: leftmost, not overlapping within a kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found["ip"].append(match.span())
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _only_digits(match[0])) <= 19 and luhn(digits):
            found["card"].append(match.span())
    for match in _PHONE.finditer(text):
        if 8 <= len(_only_digits(match[0])) <= 15:
            found["phone"].append(match.span())
    return found


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """High-recall proposals; one place may be proposed under several kinds."""
    for match in _NUMBER.finditer(text):
        digits = len(_only_digits(match[0]))
        if digits <= 15:
            yield "phone", *match.span()
        if digits >= 13:
            yield "card", *match.span()
    free = 0
    for at in _AT.finditer(text):
        local, free = text[free : at.start()], at.end()
        size = len(local) - len(local.rstrip(_LOCAL))
        hosts = [host.match(text, free) for host in (_HOST, _LOOSE_HOST)] if size else []
        for end in dict.fromkeys(host.end() for host in hosts if host):
            yield "email", at.start() - size, end


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of the span and cues around it."""
    span, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 2]
    digits = _only_digits(span)
    groups = [len(g) for g in re.findall(r"[0-9]+", span)] or [0]
    cue, other = _CUES[kind].search(before), None
    for other in _OTHER.finditer(before):
        pass
    return [
        KINDS.index(kind),
        len(digits),
        len(groups),
        max(groups),
        min(groups),
        groups[0],
        groups[-1],
        luhn(digits) if digits else 0,
        span.count("."),
        span.count("-"),
        span.count(" "),
        "(" in span,
        len(set(digits)),
        cue is not None,
        other is not None,
        before[-1:].isalnum() or before[-1:] in ("-", ".", "/", ","),
        after[:1].isalnum() or (after[:1] in ("-", "/", ".", ",") and after[1:].isdigit()),
        " at " in span.lower(),
        "dot" in span.lower(),
        len(re.findall(r"[A-Za-z0-9]*", span)[-2]),
        len(re.findall(r"[^ ]\. ", span)),
        digits[:2] in ("19", "20"),
    ]


def _examples(count: int, seed: int) -> list[tuple[str, str, int, int, bool]]:
    """Invented labelled candidates: (text, kind, start, end, is personal data)."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(3, 9)))
    shape = lambda pattern: "".join(number(1) if c == "9" else c for c in pattern)
    pick = rng.choice
    makers = [
        ("phone", True, lambda: shape(pick(["999-999-9999", "(999) 999-9999", "999.999.9999", "999 999 9999", "0999 999 9999"]))),
        ("phone", True, lambda: shape(pick(["09 99 99 99 99", "099 9999 9999", "0999 9999999", "(099) 9999 999"]))),
        ("card", True, lambda: shape(pick(["9999 9999 9999 9999", "9999-9999-9999-9999", "9999999999999999", "9999 999999 99999"]))),
        ("email", True, lambda: f"{name()}{pick([' at ', '(at)', ' [at] ', '@'])}{name()}{pick([' dot ', '(dot)', ' [dot] ', '.', '.', ' . '])}{pick(['com', 'org', 'net', 'de'])}"),
        ("email", True, lambda: f"{name()} at {name()}{pick([' dot ', '.'])}{pick(['com', 'org', 'net', 'de'])}"),
        ("phone", False, lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"),
        ("phone", False, lambda: shape(pick(["9999999", "99999999", "9999999999", "99 99 99 99", "9.9.99.9999", "9999-9999", "99 999 9999 9 9"]))),
        ("phone", False, lambda: shape(pick(["978-9-99-999999-9", "9 99 999 9999", "999999.999999", "9999 9999 9999"]))),
        ("card", False, lambda: shape(pick(["9999999999999", "99999999999999999", "978-9-99-999999-9", "99 99 99 99 99 99 99", "999 9999 99 99999 9"]))),
        ("email", False, lambda: f"{name()}{pick([' at ', ' at ', '(at)', ' [at] '])}{name()}{pick(['', '.com', ' dot org'])}. {name().title()}"),
        ("email", None, lambda: f"{name()} at {name()}.{pick(['com', 'org', 'net', 'de'])}"),
        ("email", False, lambda: f"{name()} at {name()} dot {pick(['matrix', 'product', 'points', 'and', 'printer'])}"),
    ]
    found = []
    while len(found) < count:
        kind, personal, make = pick(makers)
        cues = {"phone": ["call ", "phone: ", "tel. ", "mobile "], "card": ["card ", "visa ", "paid with "], "email": ["mail ", "contact ", "write to "]}
        lead = pick(cues[kind]) if rng.random() < (0.5 if personal else 0.1) else ""
        if rng.random() < (0.02 if personal else 0.4):
            lead = pick(["order ", "version ", "isbn ", "ref ", "invoice ", "serial ", "id ", "date ", "total = "])
        start = f"{name()} {name()} {lead}"
        value = make()
        # A site named in prose looks like an address; only the words before it tell.
        label = lead in cues[kind] if personal is None else personal
        found.append((f"{start}{value} {name()} {name()}", kind, len(start), len(start) + len(value), label))
    return found


class BoostedTrees:
    """Gradient boosting for a yes-or-no question: full trees of ``depth`` levels, Newton steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> None:
        self.depth, self.trees = depth, []
        score = np.zeros(len(y))
        tests = [(f, t) for f in range(x.shape[1]) for t in np.unique(x[:, f])[:-1]]
        goes_right = np.array([x[:, f] > t for f, t in tests], float)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, weight = y - p, p * (1 - p)
            leaf, splits = np.zeros(len(y), int), []
            for level in range(depth):
                for node in range(2**level):
                    inside = leaf == node + 2**level - 1
                    g, h = slope * inside, weight * inside
                    right_g, right_h = goes_right @ g, goes_right @ h
                    gain = right_g**2 / (right_h + 1) + (g.sum() - right_g) ** 2 / (h.sum() - right_h + 1)
                    best = int(gain.argmax())
                    splits.append(tests[best])
                    leaf[inside] = 2 * leaf[inside] + 1 + goes_right[best][inside].astype(int)
            leaf -= 2**depth - 1
            total = np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + 1)
            self.trees.append((np.array([f for f, _ in splits]), np.array([t for _, t in splits]), rate * total))
            score += rate * total[leaf]

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.zeros(len(x))
        row = np.arange(len(x))
        for feature, threshold, value in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            score += value[node - 2**self.depth + 1]
        return 1 / (1 + np.exp(-score))


@cache
def trained(examples: int = 3000, precision: float = 0.98, seed: int = 7) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees, and per kind the lowest threshold that reaches ``precision`` on held-out examples."""
    table = lambda rows: (np.array([features(*row[:4]) for row in rows], float), np.array([row[4] for row in rows], float))
    trees = BoostedTrees(*table(_examples(examples, seed)))
    held_out = _examples(examples, seed + 1)
    x, y = table(held_out)
    score, thresholds = trees.probability(x), {}
    for kind in ("email", "card", "phone"):
        own = np.flatnonzero(x[:, 0] == KINDS.index(kind))
        order = own[np.argsort(-score[own])]
        right = np.cumsum(y[order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(score[order[enough[-1]]])) if len(enough) else 1.1
    return trees, thresholds


def find_spans(text: str, trees: BoostedTrees, thresholds: dict[str, float]) -> list[tuple[str, int, int, bool]]:
    """All spans of a text as (kind, start, end, strict), ordered by kind and start.

    Strict spans all stay, also where kinds overlap. Of the candidates above their threshold,
    the most probable are added first, and only where nothing else was found.
    """
    found = [(kind, *span, True) for kind, spans in strict_spans(text).items() for span in spans]
    proposed = [(kind, *span) for kind, *span in candidates(text)]
    if proposed:
        taken = sorted((start, end) for _, start, end, _ in found)
        score = trees.probability(np.array([features(text, *p) for p in proposed], float))
        starts = [start for start, _ in taken]
        for i in np.argsort(-score, kind="stable"):
            kind, start, end = proposed[i]
            if score[i] < thresholds[kind]:
                continue
            at = int(np.searchsorted(starts, end))
            if all(other_end <= start for _, other_end in taken[max(0, at - len(KINDS)) : at]):
                taken.insert(at, (start, end))
                starts.insert(at, start)
                found.append((kind, start, end, False))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


SPANS = "array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))


def find(df: DataFrame, text: str = "text") -> DataFrame:
    """Add spans: kind, start and end (code points, end exclusive) and whether a strict pattern found it.

    The whole text is searched. NULL and empty texts have no spans. Every row stays.
    """
    model = trained()

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = [[dict(zip(("kind", "start", "end", "strict"), s)) for s in find_spans(t, *model)] for t in texts(batch, text)]
            return [pa.array(rows, _SPAN_TYPE)]

        return compute

    return attach(df, f"spans {SPANS}", start)


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the text by its kind in brackets, such as [EMAIL]; NULL stays NULL."""
    model = trained()

    def cover(value: str | None) -> str | None:
        if not value:
            return value
        parts, at = [], 0
        for kind, start, end, _ in sorted(find_spans(value, *model), key=lambda span: span[1:3]):
            if start >= at:
                parts += [value[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    def start():
        return lambda batch: [pa.array([cover(v) for v in batch.column(text).to_pylist()], pa.string())]

    return attach(df, f"`{text}` string", start).select(*df.columns)
