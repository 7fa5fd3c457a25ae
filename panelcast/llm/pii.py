"""Personal data in texts: fixed patterns, and boosted trees over a wider net of candidates.

The patterns find e-mail addresses, IPv4 addresses, payment cards and international
phone numbers from left to right, without overlaps; a match that fails its check
(range, checksum, number of digits) is dropped and never retried.

What they miss is left to candidates: every row of whole groups of digits with at most 19
digits, so that numbers side by side are told apart, and written-out addresses such as
``name (at) host.org``.  They may overlap.  Boosted trees learn from format and context
which candidates look like confirmed spans; the threshold is set so that a stated share of
held-out confirmed spans passes it, and what else passes is added where it overlaps no
confirmed span and lies in no larger candidate that looks as good.

Everything is built-in Spark functions and MLlib.  The trees become one expression, so
finding and masking are a single pass over the texts without a shuffle.  Texts are first cut
into segments where nothing can match across the cut; so the work grows with a text's
length, not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import Scratch

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms of the plain patterns.  They match the same spans in linear time:
#: a run is entered only at its start, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What candidates are cut from: groups of digits that a number can start with, and addresses.
LOOSE = {
    "number": r"(?<![0-9])(?=[0-9][\x20().0-9+-]{5,73}?[0-9])[0-9]++",
    "address": r"(?<![^\s,;@\[({])[^\s,;@\[({]++\x20?(?:@|[\[({]\x20?at\x20?[\])}])\x20?[^\s,;@]++",
}
#: The groups of digits from a starting one on; a longer group is no part of a number.
GROUPS = r"^[0-9]{1,19}+(?![0-9])(?:[\x20().+-]{1,3}+[0-9]{1,19}+(?![0-9]))*+"
#: A text without a match of these has none of the patterns' either; they are far cheaper to look for.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "number": "[0-9]", "address": r"@|[\[({]\x20?at\x20?[\])}]"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
IP_ADDRESS = rf"^{BYTE}(?:\.{BYTE}){{3}}$"
SPAN = "struct<start:int,end:int,value:string>"
FEATURES = ("digits", "groups", "checksum", "bytes", "plus", "at", "dots", "length", "inside", "named")
CANDIDATE = f"struct<start:int,end:int,value:string,kind:string,{','.join(f'{n}:double' for n in FEATURES)}>"
#: The plus and country code of a phone number.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[\x20.-]*"
CONTEXT = 24
#: Numbers are looked for in windows, so that long rows of digits take no more time than others: the
#: characters in which one may start, those that the longest one needs after its start, and those before it.
WINDOW_CHARS, REACH, LEAD = 2000, 80, CONTEXT + 1
#: A segment has at least so many characters, and ends where no pattern above goes on: after a
#: line end, comma or semicolon, or at the space between two words of letters.
SEGMENT_CHARS = 1000
SEGMENT_END = r"[\n,;]|\p{L}\x20(?=\p{L})|\z"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(IP_ADDRESS),
    "card": _is_card,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _segments(text: Column) -> Column:
    """The segments of ``text`` as array of (text, before: the last characters of the one before it)."""
    cut = F.regexp_extract_all(text, F.lit(rf"(?s).{{{SEGMENT_CHARS}}}.*?(?:{SEGMENT_END})|.+"), F.lit(0))
    before = lambda parts, i: F.when(i > 0, F.right(F.get(parts, i - 1), F.lit(LEAD))).otherwise("")
    return _let(cut, lambda parts: F.transform(parts, lambda t, i: F.struct(t.alias("text"), before(parts, i).alias("before"))))


def _locate(text: Column, name: str) -> Column:
    """The matches of a pattern in ``text``: array of SPAN, in code points, end exclusive."""
    pattern, none = (PATTERNS | LOOSE)[name], F.array().cast(f"array<{SPAN}>")

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(F.concat(seen["spans"], F.array(span)).alias("spans"), end.alias("at"))

    def place(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        steps = F.zip_with(values, gaps, lambda v, g: F.struct(v.alias("value"), F.length(g).alias("gap")))
        located = F.aggregate(steps, F.struct(none.alias("spans"), F.lit(0).alias("at")), add, lambda seen: seen["spans"])
        return F.when(F.size(values) > 0, located).otherwise(none)

    return F.when(text.rlike(NEEDS[name]), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(none)


def _kind(value: Column) -> Column:
    """The kind that a candidate's format alone allows; null if none fits."""
    address = value.rlike(r"[A-Za-z0-9]\s?(?:@|\W\s?at\s?\W)\s?[A-Za-z0-9-]+(?:\.|\W+dot\W+)[A-Za-z]{2}")
    number = F.when(CHECKS["ip"](value), "ip").when(~value.startswith("+") & _is_card(value), "card").when(CHECKS["phone"](value), "phone")
    return F.when(value.rlike(r"@|\bat\b"), F.when(address, "email")).otherwise(number)


def _format(value: Column, kind: Column) -> dict[str, Column]:
    """The features that do not depend on what stands around a candidate."""
    return {
        "digits": F.length(_digits(value)),
        "groups": F.size(F.split(value, "[^0-9]+")),
        "checksum": _is_card(value),
        "bytes": value.rlike(IP_ADDRESS),
        "plus": value.startswith("+"),
        "at": kind == "email",
        "dots": F.length(value) - F.length(F.replace(value, F.lit("."), F.lit(""))),
        "length": F.length(value),
    }


def _described(c: Column) -> Column:
    """A candidate with its features."""
    tests = _format(c["value"], c["kind"]) | {
        "inside": F.concat(F.right(c["before"], F.lit(1)), c["after"]).rlike("[A-Za-z0-9]"),
        "named": c["before"].rlike(r"(?i)\b(?:e-?mail|tel|phone|mobile|call|fax|card|visa|ip)\b"),
    }
    return F.struct(*(c[n].alias(n) for n in ("start", "end", "value", "kind")), *(tests[n].cast("double").alias(n) for n in FEATURES))


def _candidates(window: Column, at: Column, spans: Column) -> Column:
    """The ``spans`` (start, value) of a window that have a kind.  ``at`` is the window's place in the
    text; its first LEAD characters stand before that."""

    def placed(s: Column) -> Column:
        end, start = s["start"] + F.length(s["value"]), at + s["start"] - LEAD
        before = F.substr(window, s["start"] - CONTEXT + 1, F.lit(CONTEXT))
        after = F.substr(window, end + 1, F.lit(1))
        return _let(F.struct(start.alias("start"), (at + end - LEAD).alias("end"), s["value"].alias("value"), s["kind"].alias("kind"), before.alias("before"), after.alias("after")), _described)

    typed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["value"].alias("value"), _kind(s["value"]).alias("kind")))
    return F.transform(F.filter(typed, lambda s: s["kind"].isNotNull()), placed)


def _numbers(window: Column, group: Column) -> Column:
    """The numbers that start with a group of digits: with the groups after it, one more each time.

    A phone number has the plus before it, and the bracket if it holds the closing one.
    """
    sign = F.substr(window, group["start"], F.lit(1))

    def number(value: Column) -> Column:
        phone = F.length(_digits(value)).between(9, 15) & ((sign == "+") | ((sign == "(") & value.contains(")")))
        return F.struct((group["start"] - phone.cast("int")).alias("start"), F.when(phone, F.concat(sign, value)).otherwise(value).alias("value"))

    def rows(pieces: Column) -> Column:
        values = F.transform(pieces, lambda _, i: F.array_join(F.slice(pieces, F.lit(1), i + 1), ""))
        fitting = F.filter(values, lambda v: (F.length(v) >= 7) & (F.length(_digits(v)) <= 19))
        return F.transform(fitting, number)

    groups = F.regexp_extract(F.substr(window, group["start"] + 1, F.lit(REACH)), GROUPS, 0)
    return _let(F.regexp_extract_all(groups, F.lit("[^0-9]*[0-9]+"), F.lit(0)), rows)


def _number_candidates(padded: Column) -> Column:
    """A list of candidates for each window of a text that has LEAD characters before it."""

    def search(window: Column) -> Column:
        text = window["text"]
        groups = F.filter(_locate(text, "number"), lambda s: s["start"].between(LEAD, LEAD + WINDOW_CHARS - 1))
        return _candidates(text, window["at"], F.flatten(F.transform(groups, lambda g: _numbers(text, g))))

    starts = F.sequence(F.lit(0), F.greatest(F.length(padded) - LEAD - 1, F.lit(0)), F.lit(WINDOW_CHARS))
    cut = lambda at: F.struct(at.alias("at"), F.substr(padded, at + 1, F.lit(LEAD + WINDOW_CHARS + REACH)).alias("text"))
    none = F.array().cast(f"array<array<{CANDIDATE}>>")
    return F.when(padded.rlike("[0-9]"), F.transform(starts, lambda at: _let(cut(at), search))).otherwise(none)


def _scan(segment: Column) -> Column:
    """A segment's ``text``, its confirmed spans as ``known`` and its ``candidates``, in lists."""
    text = segment["text"]
    confirmed = F.struct(*(F.filter(_locate(text, k), lambda s: CHECKS[k](s["value"])).alias(k) for k in KINDS))
    span = lambda s, k: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(k).alias("kind"))
    known = _let(confirmed, lambda found: F.concat(*(F.transform(found[k], lambda s: span(s, k)) for k in KINDS)))
    moved = lambda s: F.struct((s["start"] + LEAD).alias("start"), s["value"].alias("value"))
    addresses = lambda padded: F.array(_candidates(padded, F.lit(0), F.transform(_locate(text, "address"), moved)))
    padded = F.concat(F.lpad(segment["before"], LEAD, " "), text)
    candidates = _let(padded, lambda p: F.concat(_number_candidates(p), addresses(p)))
    return F.struct(text.alias("text"), known.alias("known"), candidates.alias("candidates"))


@dataclass(frozen=True)
class Trees:
    """Boosted trees as text (one list of lines each), their weights, and the margin that selects a candidate."""

    lines: tuple[tuple[str, ...], ...]
    weights: tuple[float, ...]
    threshold: float = 0.0

    def margin(self, candidate: Column) -> Column:
        def node(lines: Iterator[str]) -> Column:
            line = next(lines)
            if "Predict" in line:
                return F.lit(float(line.split()[-1]))
            feature, limit = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
            low = node(lines)
            next(lines)  # its Else
            return F.when(candidate[FEATURES[int(feature)]] <= float(limit), low).otherwise(node(lines))

        return sum((node(iter(t)) * w for t, w in zip(self.lines, self.weights)), F.lit(0.0))


def _national(phones: DataFrame) -> DataFrame:
    """Examples of phone numbers as written within a country: ``phones`` without plus and country code."""
    value = F.regexp_replace("value", COUNTRY_CODE, "")
    short = phones.withColumn("value", value).filter(_kind(F.col("value")) == "phone")
    return short.withColumns({n: c.cast("double") for n, c in _format(F.col("value"), F.col("kind")).items()})


def example_texts(count: int = 60) -> list[str]:
    """Made-up texts with numbers of every kind, and numbers that mean nothing, for the trees to learn from.

    They take part in every training, so a table without personal data is searched like any other.
    """
    texts = []
    for i in range(count):
        body = f"4{(i + 1) * 71_993_571_113 % 10**14:014d}"
        doubled = sum(sum(divmod(2 * int(d), 10)) for d in body[::2]) + sum(map(int, body[1::2]))
        card, plain = f"{body}{-doubled % 10}", 1_000_000_007 + i * 7_919_993
        address = ".".join(str(((i + 3) * step) % (10, 100, 256)[(i + step) % 3] + 1) for step in (7, 11, 13, 17))
        grouped = " ".join(card[at : at + 4] for at in range(0, 16, 4))
        texts += [
            f"paid with {card} on day {plain}",
            f"card {grouped} order {plain + 1}",
            f"reach us at +1 ({200 + i}) 555-{1000 + 37 * i} about {plain + 2}",
            f"seen from {address} in version 2.{i}.{300 + i}.{4000 + i}",
            f"host {address} asked twice, ticket {plain + 4}",
            f"write to person{i}@example.org, invoice {plain + 3}",
        ]
    return texts


def learn_trees(docs: DataFrame, text: str = "text", keep_share: float = 0.95) -> Trees:
    """Fit the trees on the candidates of all texts, and of some made-up ones.

    Candidates that a fixed pattern confirms are the examples to resemble, and so are confirmed phone
    numbers without their country code.  The others are counterexamples, except the ends of phone numbers
    and what follows a word such as "tel" and touches no confirmed span: those may well be numbers
    that the patterns miss.  The threshold lets
    ``keep_share`` of those that were held out pass, and is never below an even chance.

    Candidates with the same features are one weighted example, so the fit takes no longer for more texts.
    """
    made_up = F.explode(F.array(*map(F.lit, example_texts())))
    texts = docs.select(text).union(docs.sparkSession.range(1).select(made_up))
    confirmed = lambda c: F.exists("known", lambda k: (k["start"] == c["start"]) & (k["end"] == c["end"]))
    touched = lambda c: F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    phone_end = lambda c: F.exists("known", lambda k: (k["kind"] == "phone") & (k["start"] < c["start"]) & (k["end"] == c["end"]))
    unsure = lambda c: phone_end(c) | ((c["named"] == 1) & ~touched(c))
    scanned = texts.select(F.explode(_segments(F.col(text))).alias("segment")).select(_scan(F.col("segment")).alias("s"))
    found = scanned.select(F.col("s.known").alias("known"), F.explode(F.flatten("s.candidates")).alias("c"))
    scratch = Scratch(docs.sparkSession, "pii_candidates")
    table = scratch.keep(
        found.select(
            F.when(confirmed(F.col("c")), 1.0).when(~unsure(F.col("c")), 0.0).alias("label"),
            (F.pmod(F.xxhash64("c"), F.lit(4)) == 0).alias("held_out"),
            "c.*",
        ).filter("label IS NOT NULL")
    )
    rows = table.unionByName(_national(table.filter("label = 1 AND kind = 'phone' AND plus = 1")))
    rows = scratch.keep(rows.groupBy("label", "held_out", *FEATURES).agg(F.count(F.lit(1)).alias("times")).coalesce(1))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.filter("NOT held_out"))
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, weightCol="times").fit(vectors)
    lines = tuple(tuple(x for x in t.toDebugString.splitlines() if re.search("If|Else|Predict", x)) for t in model.trees)
    trees = Trees(lines, tuple(model.treeWeights))
    margin = trees.margin({n: F.col(n) for n in FEATURES})
    passed = rows.filter("held_out AND label = 1").agg(F.percentile(margin, F.lit(1 - keep_share), F.col("times"))).first()[0]
    trees = Trees(lines, trees.weights, max(0.0, passed or 0.0))
    scratch.drop(table, rows)
    return trees


def _spans(scan: Column, trees: Trees | None) -> Column:
    """A segment's spans (start, end, kind, ``base``: confirmed by a pattern): all confirmed ones, and the
    candidates that the trees select and no confirmed span touches, but none within a larger one of
    at least its margin, nor a phone number again without its country code."""
    span = lambda s, base: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), F.lit(base).alias("base"))
    confirmed = F.transform(scan["known"], lambda s: span(s, True))
    if trees is None:
        return confirmed
    rated = lambda c: F.struct(*(c[n].alias(n) for n in ("start", "end", "kind", "plus")), trees.margin(c).alias("margin"))
    within = lambda c, o: (o["start"] <= c["start"]) & (c["end"] <= o["end"]) & (o["end"] - o["start"] > c["end"] - c["start"])
    again = lambda c, o: (o["plus"] == 1) & (o["end"] == c["end"])

    def choose(candidates: Column) -> Column:
        free = F.filter(candidates, lambda c: ~F.exists(scan["known"], lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
        chosen = F.filter(F.transform(free, rated), lambda c: c["margin"] >= trees.threshold)
        return _let(chosen, lambda found: F.filter(found, lambda c: ~F.exists(found, lambda o: within(c, o) & ((o["margin"] >= c["margin"]) | again(c, o)))))

    added = F.flatten(F.transform(scan["candidates"], choose))
    return F.concat(confirmed, F.transform(added, lambda s: span(s, False)))


def _text_spans(text: Column, trees: Trees | None) -> Column:
    """The spans of a whole text by kind and start: array of (place of the kind, start, end, base)."""
    parts = F.transform(_segments(text), lambda t: F.struct(F.length(t["text"]).alias("length"), _let(_scan(t), lambda s: _spans(s, trees)).alias("spans")))
    place = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    moved = lambda s, by: F.struct(place(s["kind"]).alias("place"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["base"].alias("base"))

    def join(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda seen, p: F.concat(seen, F.array(F.element_at(seen, -1) + p["length"])))
        starts = F.slice(starts, F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, starts, lambda p, by: F.transform(p["spans"], lambda s: moved(s, by))))

    return F.sort_array(_let(parts, join))


def _listed(spans: Column) -> Column:
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["place"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, trees: Trees | None = None) -> DataFrame:
    """One row per document: confirmed spans counted and hashed, and the list of all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, by kind and start.  A null text
    counts as empty and has none; repeated rows get equal results.
    """
    found = docs.select("doc_id", _text_spans(F.coalesce("text", F.lit("")), trees).alias("all"))
    found = found.withColumn("confirmed", F.filter("all", lambda s: s["base"]))
    return found.select(
        "doc_id",
        *(F.size(F.filter("confirmed", lambda s: s["place"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS, 1)),
        F.sha2(_listed(F.col("confirmed")), 256).alias("base_sha256"),
        _listed(F.col("all")).alias("spans"),
        (F.size("all") - F.size("confirmed")).cast("long").alias("n_added"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with its spans, in order of their starts, replaced."""

    def replace(done: Column, span: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        pieces = F.concat(done["pieces"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(
            F.when(span["start"] >= done["at"], pieces).otherwise(done["pieces"]).alias("pieces"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, replace, lambda done: F.concat(F.array_join(done["pieces"], ""), F.substr(text, done["at"] + 1)))


def mask_personal_data(docs: DataFrame, trees: Trees | None = None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with every span replaced by its kind, as in ``[EMAIL]``; spans that overlap become one."""
    segment = lambda t: _let(_scan(t), lambda s: _masked(s["text"], F.sort_array(_spans(s, trees))))
    masked = F.array_join(F.transform(_segments(F.col(text)), segment), "")
    return docs.select(*(masked.alias(c) if c == text else F.col(c) for c in docs.columns))
