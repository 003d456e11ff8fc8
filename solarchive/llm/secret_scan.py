"""Credential scanning: fixed patterns, plus formats learned by grammar inference.

The patterns find the known kinds. Their matches are labelled credentials, from which
one probabilistic automaton per kind is inferred: the prefix tree of the sampled values is
folded by merging states whose next-symbol and ending frequencies are statistically
compatible. Every other long token with a digit is then scored by how likely the automata
find its format, and those as likely as real credentials are added.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.session import shared_dir

#: Kinds in reporting order; the last one holds the spans found by their format.
KINDS = ("assign", "access", "hex", "format")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")

SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def base_spans(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, place of the kind in KINDS, end and credential value of each match of the fixed patterns."""
    lower = text.lower()
    if any(x in lower for x in ASSIGN_WORDS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                yield m.start(), 0, m.end(), m[2]
    for m in ACCESS.finditer(text):
        if len(m[0]) >= 20:
            yield m.start(), 1, m.end(), m[0]
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end(), m[0]


def _symbol(char: str) -> str:
    """Letters count by case and whether they are hexadecimal, digits as one symbol, signs as themselves."""
    if char.isdigit():
        return "0"
    if char.isalpha():
        return ("a" if char in "abcdef" else "z") if char.islower() else ("A" if char in "ABCDEF" else "Z")
    return char


class Automaton(NamedTuple):
    """next[state][symbol] = (state, log probability); ends[state] = log probability of ending there; threshold: the least `likelihood` of a match."""

    next: list[dict[str, tuple[int, float]]]
    ends: list[float]
    threshold: float


def _differ(a: int, n_a: int, b: int, n_b: int, alpha: float) -> bool:
    """Hoeffding's test: whether frequencies a/n_a and b/n_b are too far apart to come from one state."""
    return abs(a / n_a - b / n_b) > math.sqrt(0.5 * math.log(2 / alpha)) * (n_a**-0.5 + n_b**-0.5)


def infer(words: list[str], alpha: float = 0.05) -> Automaton:
    """Infers a probabilistic automaton from the formats of `words` by merging compatible prefix-tree states."""
    count, end, edges = [0], [0], [{}]
    for word in words:
        state = 0
        count[0] += 1
        for s in map(_symbol, word):
            if s not in edges[state]:
                edges[state][s] = len(count)
                count.append(0)
                end.append(0)
                edges.append({})
            state = edges[state][s]
            count[state] += 1
        end[state] += 1

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if _differ(end[a], count[a], end[b], count[b], alpha):
                return False
            for s in edges[a].keys() | edges[b].keys():
                x, y = edges[a].get(s), edges[b].get(s)
                if _differ(count[x] if x else 0, count[a], count[y] if y else 0, count[b], alpha):
                    return False
                if x and y:
                    todo.append((x, y))
        return True

    def fold(a: int, b: int) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            count[a] += count[b]
            end[a] += end[b]
            for s, y in edges[b].items():
                if s in edges[a]:
                    todo.append((edges[a][s], y))
                else:
                    edges[a][s] = y

    kept, fringe = [0], [(0, s) for s in sorted(edges[0])]
    while fringe:
        parent, s = fringe.pop(0)
        state = edges[parent][s]
        if state in kept:
            continue
        for other in kept:
            if compatible(other, state):
                edges[parent][s] = other
                fold(other, state)
                break
        else:
            kept.append(state)
        fringe = [(k, x) for k in kept for x in sorted(edges[k]) if edges[k][x] not in kept]
    number = {k: i for i, k in enumerate(kept)}
    return _weighted([{s: number[t] for s, t in edges[k].items()} for k in kept], words)


def _weighted(moves: list[dict[str, int]], words: list[str]) -> Automaton:
    """Sets the probabilities from the words' own paths, and as threshold what all but the least likely hundredth reach."""
    taken, ends = [dict.fromkeys(x, 0) for x in moves], [0] * len(moves)
    for word in words:
        state = 0
        for s in map(_symbol, word):
            taken[state][s] += 1
            state = moves[state][s]
        ends[state] += 1
    totals = [sum(x.values()) + e + 1 for x, e in zip(taken, ends, strict=True)]
    steps = [{s: (moves[i][s], math.log2((k + 0.5) / totals[i])) for s, k in x.items()} for i, x in enumerate(taken)]
    found = Automaton(steps, [math.log2((e + 0.01) / n) for e, n in zip(ends, totals, strict=True)], 0.0)
    scores = sorted(likelihood(found, w) for w in words)
    return found._replace(threshold=scores[len(scores) // 100])


def likelihood(automaton: Automaton, word: str) -> float:
    """Mean log probability per symbol of the word's format; minus infinity if the automaton has no such path."""
    state, total = 0, 0.0
    for s in map(_symbol, word):
        if s not in automaton.next[state]:
            return -math.inf
        state, step = automaton.next[state][s]
        total += step
    return (total + automaton.ends[state]) / (len(word) + 1)


def learn_formats(docs: DataFrame, per_kind: int = 400, longest: int = 200) -> list[Automaton]:
    """One automaton for each kind of credential that the fixed patterns find in `text`.

    Every text is searched; at most `per_kind` distinct values of a kind, picked by hash,
    are used for learning, none of them longer than `longest` characters. A kind with fewer
    than 20 values gives none.
    """
    shared_dir(docs.sparkSession)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(KINDS[k], v) for text in batch.column("text").to_pylist() if text for _, k, _, v in base_spans(text) if len(v) <= longest}
            yield pa.RecordBatch.from_pylist([{"kind": k, "value": v} for k, v in sorted(found)], pa.schema([("kind", pa.string()), ("value", pa.string())]))

    found = docs.select("text").mapInArrow(values, "kind string, value string").distinct().checkpoint()
    automata = []
    ordered = {k: found.where(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(per_kind) for k in BASE_KINDS}
    sample = ordered["assign"].unionByName(ordered["access"]).unionByName(ordered["hex"]).collect()
    for kind in BASE_KINDS:
        words = sorted(r.value for r in sample if r.kind == kind)
        if len(words) >= 20:
            automata.append(infer(words))
    return automata


def redact(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """The text with each stretch that the spans (start and end, by start) cover, overlapping ones as one, replaced by `mark`."""
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, automata: list[Automaton], mark: str | None = None) -> DataFrame:
    """Adds `secrets`: kind, start and end (code points, end exclusive) of each span in `text`, by start and kind.

    A null or empty text has none. Other columns stay as they are, repeated rows get equal
    results, and a column already named `secrets` is replaced. Spans of different kinds may
    overlap; those found by format never overlap one of a fixed pattern. With a `mark`, it
    stands in `text` for each stretch that spans cover; these still count in the original text.
    """
    kept = docs.drop("secrets")

    def spans(text: str | None) -> list[tuple[int, int, int]]:
        if not text:
            return []
        found = [x[:3] for x in base_spans(text)]
        taken = list(found)
        if automata:
            for m in CANDIDATE.finditer(text):
                if DIGIT.search(m[0]) and not any(s < m.end() and m.start() < e for s, _, e in taken) and any(likelihood(a, m[0]) >= a.threshold for a in automata):
                    found.append((m.start(), len(KINDS) - 1, m.end()))
        return sorted(found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [spans(t) for t in texts]
            if mark is not None:
                clean = [redact(t, [(s, e) for s, _, e in x], mark) if x else t for t, x in zip(texts, found, strict=True)]
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(clean, batch.schema.field("text").type))
            listed = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(listed, pa.list_(_SPAN))], names=[*batch.schema.names, "secrets"])

    schema = kept.limit(0).withColumn("secrets", F.lit(None).cast(SPANS)).schema
    return kept.mapInArrow(scan, schema)


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
