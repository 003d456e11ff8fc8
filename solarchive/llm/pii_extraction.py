"""Personal data: fixed patterns, plus identifiers found through the contexts they appear in.

All of it is DataFrame and SQL functions. The fixed patterns find e-mail and IP
addresses, card and phone numbers. Their values seed a bootstrap: the words in front of
a known identifier are a pattern, and tokens that stand behind such words are its
instances. Patterns and instances score each other over the pattern-instance graph for a few
rounds, and tokens that good patterns introduce are reported as `context` spans.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarchive.session import shared_dir

#: Kinds in reporting order; the last one holds the spans found by their context.
KINDS = ("email", "ip", "card", "phone", "context")
BASE_KINDS = KINDS[:4]

# Possessive quantifiers and the look behind each first character keep the search linear in
# the text's length; \G admits a match that begins right where the one before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9])(?<![0-9][ -]))[0-9](?:[ -]?[0-9]){11}+(?:[ -]?[0-9])*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A token that may be an identifier: it holds a digit and at least five characters.
CANDIDATE = r"(?<!\S)(?=\S{5})[^\s0-9]*+[0-9]\S*+"

MATCHES = "array<struct<kind: string, start: int, end: int, value: string>>"

# Texts are searched in pieces of 4000 characters or a little more, because work on arrays grows with their
# square. A piece ends behind white space that no match contains: matches hold spaces only between digits, dots, brackets and hyphens.
PIECE = r"(?s).{4000}.*?(?:[^ ().0-9+-]\s|[^\S ]|\s(?=[^ ().0-9-]))|.+"
#: Characters in front of a match in which its context is sought.
REACH = 60

#: A pattern needs this many different known identifiers behind it to introduce new ones.
SUPPORT = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the sum of digits, with every second one from the right doubled, ends in 0."""
    places = F.sequence(F.lit(0), F.length(digits) - 1)
    digit = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    worth = lambda i: F.when(i % 2 == 0, digit(i)).otherwise(2 * digit(i) - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern passes its further conditions."""
    value = match.value
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Kind, start, end and value of each match: the lengths of the gaps that splitting leaves tell the positions."""
    empty = F.array().cast(MATCHES)
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, values, lambda g, v: F.struct(F.length(g).alias("gap"), v.alias("value")))

    def add(state: Column, pair: Column) -> Column:
        start = state.at + pair.gap
        end = start + F.length(pair.value)
        found = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair.value.alias("value")))
        return F.struct(end.alias("at"), F.concat(state.found, found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    matched = F.aggregate(F.filter(pairs, lambda p: p.value.isNotNull()), start, add, lambda state: state.found)
    return F.when(text.rlike(pattern), matched).otherwise(empty)


def base_matches(text: Column) -> Column:
    """The matches of all fixed patterns that hold, in order of their kinds."""
    hints = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast(MATCHES)
    found = []
    for kind in BASE_KINDS:
        own = F.filter(_matches(text, PATTERNS[kind], kind), partial(_holds, kind))
        found.append(F.when(hints[kind], own).otherwise(none) if kind in hints else own)
    return F.concat(*found)


def _pieces(text: Column) -> Column:
    """The text's pieces with their `start` and the `lead`, the characters in front of them."""
    empty = F.array().cast("array<struct<start: int, lead: string, text: string>>")

    def add(state: Column, piece: Column) -> Column:
        found = F.array(F.struct(state.at.alias("start"), state.lead.alias("lead"), piece.alias("text")))
        return F.struct((state.at + F.length(piece)).alias("at"), F.substring(piece, -REACH, REACH).alias("lead"), F.concat(state.found, found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("lead"), empty.alias("found"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), start, add, lambda state: state.found)


def _pattern(piece: Column, match: Column) -> Column:
    """The two words in front of a match in lower case, if they stand within reach; else null.

    A match that begins inside a word, as behind a bracket, has the words in front of that one.
    """
    end = match.start + F.length(piece.lead)
    near = F.lower(F.substring(F.concat(piece.lead, piece.text), F.greatest(end - REACH + 1, F.lit(1)), F.least(end, F.lit(REACH))))
    return F.nullif(F.regexp_extract(near, r"(?:^|\s)(\S++\s++\S++)\s++\S*+$", 1), F.lit(""))


def _placed(piece: Column, matches: Column) -> Column:
    """Matches of a piece by their places in the whole text, with their `pattern`."""
    return F.transform(matches, lambda m: F.struct(m.kind.alias("kind"), (piece.start + m.start).alias("start"), (piece.start + m.end).alias("end"), m.value.alias("value"), _pattern(piece, m).alias("pattern")))


def _search(rows: DataFrame) -> DataFrame:
    """Replaces `text` by its `base` matches and by the candidate `tokens` that overlap none of them."""
    searched = lambda p: F.struct(p.start.alias("start"), p.lead.alias("lead"), p.text.alias("text"), base_matches(p.text).alias("base"), _matches(p.text, CANDIDATE, "context").alias("tokens"))
    apart = lambda p: F.filter(p.tokens, lambda t: ~F.exists(p.base, lambda m: (m.start < t.end) & (t.start < m.end)))
    pieces = rows.withColumn("pieces", F.transform(_pieces(F.col("text")), searched))
    base = F.flatten(F.transform("pieces", lambda p: _placed(p, p.base)))
    tokens = F.flatten(F.transform("pieces", lambda p: _placed(p, apart(p))))
    return pieces.select("doc_id", "row_key", base.alias("base"), tokens.alias("tokens"))


def _instances(found: DataFrame) -> DataFrame:
    """One row per base match, which is `known`, and per candidate token: its document's `row_key`, its place and the two words before it."""
    rows = found.select("row_key", F.explode(F.concat("base", "tokens")).alias("i")).where("i.pattern is not null")
    return rows.select("row_key", "i.start", "i.end", F.col("i.value").alias("instance"), (F.col("i.kind") != "context").alias("known"), "i.pattern")


def confident_patterns(instances: DataFrame, rounds: int = 3, confidence: float = 0.8) -> DataFrame:
    """Patterns that introduce identifiers, with their `score`.

    A pattern's score is the mean score of its different instances; an instance's score is
    1 if it is known and else the mean of its patterns' scores. Both are updated in turn.
    """
    edges = instances.groupBy("pattern", "instance").agg(F.max("known").alias("known")).checkpoint()
    scored = edges.withColumn("value", F.col("known").cast("double"))
    for last in [False] * (rounds - 1) + [True]:
        patterns = scored.groupBy("pattern").agg(F.avg("value").alias("score"), F.count_if("known").alias("support"))
        patterns = patterns.where(F.col("support") >= SUPPORT)
        if last:
            return patterns.where(F.col("score") >= confidence).select("pattern", "score")
        linked = edges.where(~F.col("known")).join(patterns, "pattern").groupBy("instance").agg(F.avg("score").alias("inferred"))
        scored = edges.join(linked, "instance", "left").withColumn("value", F.when(F.col("known"), 1.0).otherwise(F.coalesce("inferred", F.lit(0.0)))).drop("inferred")
    raise ValueError("rounds must be at least 1")


def extract_personal_data(docs: DataFrame) -> DataFrame:
    """`doc_id` and `spans` of each row: kind, start and end (code points, end exclusive) and value, by start and kind.

    A null or empty text has no spans, and repeated rows get equal ones. Spans found by
    context never overlap one of a fixed pattern; those of different kinds may overlap.
    Columns other than `doc_id` and `text` are ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))
    found = _search(rows).checkpoint()
    instances = _instances(found)
    new = instances.where(~F.col("known")).join(confident_patterns(instances), "pattern").select("row_key", F.struct(F.lit("context").alias("kind"), "start", "end", F.col("instance").alias("value")).alias("span"))
    spans = new.groupBy("row_key").agg(F.collect_set("span").alias("more"))
    place = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    base = F.transform("base", lambda m: m.dropFields("pattern"))
    every = F.concat(base, F.coalesce("more", F.array().cast(MATCHES)))
    ranked = F.array_sort(F.transform(every, lambda m: F.struct(m.start.alias("start"), place[m.kind].alias("place"), m.end.alias("end"), m.value.alias("value"), m.kind.alias("kind"))))
    back = F.transform(ranked, lambda m: F.struct(m.kind.alias("kind"), m.start.alias("start"), m.end.alias("end"), m.value.alias("value")))
    return found.select("doc_id", "row_key", "base").join(spans, "row_key", "left").select("doc_id", back.alias("spans"))
