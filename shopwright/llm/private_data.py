"""Personal data in texts: fixed patterns, and further spans by weak supervision, with DataFrame functions only.

Emails, IP addresses, card and phone numbers follow fixed patterns and checks. Secrets (keys, tokens,
passwords) have no such pattern. For these, labelers of three sorts vote on every word that could be
one: regular expressions for its shape, a gazetteer of key prefixes, and the words before it. Expectation-
maximisation learns from the table of vote patterns how far each labeler can be trusted. The resulting
probabilities train a naive Bayes classifier over traits of the span, which decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns of the fixed kinds, in order of output. Possessive repeats can't backtrack or recurse.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that may be secrets: 16 characters or more of those that keys consist of.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+"
#: How keys of well-known services begin.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "gho_", "glpat-", "sk_live_", "sk-", "pk_live_", "xoxb-", "xoxp-", "eyJ")
#: Words that stand before a secret.
KEY_WORDS = r"(?i)(?:key|token|secret|password|passwd|pwd|credential|bearer)"
#: Votes: a labeler speaks for a secret (1), against it (-1), or not at all (0).
LABELERS = ("shape", "prefix", "context", "assigned")
TRAITS = ("length", "digits", "cases", "before")
ROUNDS = 50


def _places(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda found: F.lit(True)) -> Column:
    """Non-overlapping matches as an array of (start, end, found, before), in code points; unwanted ones are dropped."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("found"), between.alias("gap"))  # the last gap has no match
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string,before:string>>").alias("out"))

    def step(s: Column, p: Column) -> Column:
        start = s["at"] + F.length(p["gap"])
        end = start + F.length(p["found"])
        before = F.right(p["gap"], F.lit(24))
        more = F.concat(s["out"], F.array(F.struct(start.alias("start"), end.alias("end"), p["found"].alias("found"), before.alias("before"))))
        return F.struct(end.alias("at"), F.when(wanted(p["found"]), more).otherwise(s["out"]).alias("out"))

    return F.when(F.size(found) > 0, F.aggregate(F.filter(pairs, lambda p: p["found"].isNotNull()), state, step)["out"]).otherwise(state["out"])


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _votes(c: Column) -> list[Column]:
    word, before = c["found"], c["before"]
    hexadecimal, mixed = word.rlike("^(?:[0-9a-f]{20,}+|[0-9A-F]{20,}+)$"), word.rlike("[0-9]") & word.rlike("[A-Za-z]")
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    known = F.lit(False)
    for prefix in KEY_PREFIXES:
        known = known | word.startswith(prefix)
    return [vote(mixed & (hexadecimal | word.rlike("[a-z]") & word.rlike("[A-Z]")), ~mixed), vote(known, F.lit(False)),
            vote(before.rlike(KEY_WORDS), before.rlike(r"[a-z]{2}[,.]?\x20$")), vote(before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[A-Za-z,.]\x20$"))]


def _traits(c: Column) -> list[Column]:
    word = c["found"]
    share = F.length(F.regexp_replace(word, "[^0-9]", "")) * 5 / F.length(word)
    case = F.when(word.rlike("[a-z]"), 1).otherwise(0) + F.when(word.rlike("[A-Z]"), 2).otherwise(0)
    last = F.right(F.rtrim(c["before"]), F.lit(1))
    return [F.least(F.length(word) / 8, F.lit(8)).cast("int"), share.cast("int"), case,
            F.when(last.rlike("[\"'=:]"), 1).when(last.rlike("[A-Za-z]"), 2).otherwise(0)]


def reliabilities(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Fit (votes, count) rows: the share of true spans, and each vote's chance for true and for other spans.

    The start assumes that labelers are right more often than wrong. Without rows the start is returned.
    """
    prior, chance = 0.5, [{1: (0.6, 0.1), 0: (0.3, 0.3), -1: (0.1, 0.6)} for _ in LABELERS]
    for _ in range(ROUNDS if patterns else 0):
        weights = [(votes, n, posterior(votes, prior, chance)) for votes, n in patterns]
        true, total = sum(n * p for _, n, p in weights), sum(n for _, n, _ in weights)
        prior = (true + 1) / (total + 2)
        chance = [{v: ((sum(n * p for votes, n, p in weights if votes[i] == v) + 1) / (true + 3),
                       (sum(n * (1 - p) for votes, n, p in weights if votes[i] == v) + 1) / (total - true + 3))
                   for v in (-1, 0, 1)} for i in range(len(LABELERS))]
    return prior, chance


def posterior(votes: tuple[int, ...], prior: float, chance: list[dict[int, tuple[float, float]]]) -> float:
    """Probability that a span with these votes is true."""
    odds = math.log(prior / (1 - prior)) + sum(math.log(c[v][0] / c[v][1]) for v, c in zip(votes, chance, strict=True))
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, odds))))


def learn(docs: DataFrame, text_col: str = "text") -> tuple[float, list[dict[int, float]]]:
    """Train the span classifier on all texts: a bias, and a weight for each value of each trait.

    Only the counts of vote and trait patterns reach the driver: fewer than 81 * 648 rows at any size.
    """
    found = docs.select(F.explode(_places(F.col(text_col), CANDIDATE)).alias("c"))
    names = [*LABELERS, *TRAITS]
    counted = found.select(*[c.alias(n) for c, n in zip([*_votes(F.col("c")), *_traits(F.col("c"))], names, strict=True)]).groupBy(names).count().collect()
    rows = [(tuple(r[n] for n in LABELERS), tuple(r[n] for n in TRAITS), r["count"]) for r in counted]
    prior, chance = reliabilities([(votes, n) for votes, _, n in rows])
    soft = [(traits, n, posterior(votes, prior, chance)) for votes, traits, n in rows]
    true, total = sum(n * p for _, n, p in soft), sum(n for _, n, _ in soft)
    weights = []
    for i in range(len(TRAITS)):
        values = {traits[i] for traits, _, _ in soft}
        yes = {v: sum(n * p for traits, n, p in soft if traits[i] == v) + 0.5 for v in values}
        no = {v: sum(n * (1 - p) for traits, n, p in soft if traits[i] == v) + 0.5 for v in values}
        weights.append({v: math.log(yes[v] / (true + 1)) - math.log(no[v] / (total - true + 1)) for v in values})
    return math.log((true + 0.5) / (total - true + 0.5)), weights


def private_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``added``: arrays of (kind, start, end) in code points, the end exclusive.

    ``base`` holds the fixed kinds in the order of ``PATTERNS``, then by start; ``added`` the secrets
    that the classifier finds likelier than not. Null and empty texts get empty arrays.
    """
    bias, weights = learn(docs, text_col)
    text = F.coalesce(text_col, F.lit(""))
    span = lambda kind: lambda c: F.struct(F.lit(kind).alias("kind"), c["start"].alias("start"), c["end"].alias("end"))

    def likely(c: Column) -> Column:
        odds = F.lit(bias)
        for trait, known in zip(_traits(c), weights, strict=True):
            part = F.lit(0.0)
            for value, weight in known.items():
                part = F.when(trait == value, weight).otherwise(part)
            odds = odds + part
        return odds > 0

    base = [F.transform(_places(text, p, lambda found, k=kind: _valid(k, found)), span(kind)) for kind, p in PATTERNS.items()]
    return docs.select("*", F.concat(*base).alias("base"), F.transform(F.filter(_places(text, CANDIDATE), likely), span("secret")).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
