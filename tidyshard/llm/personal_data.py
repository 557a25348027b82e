"""Personal data and secrets in texts, in built-in DataFrame functions only.

E-mail addresses, IP addresses, card numbers and phone numbers are what their
patterns and checks say.  Secrets such as passwords and keys have no fixed form,
so several weak labelers vote on every string that could be one: its shape, a list
of known issuers' prefixes, the words before it, and the variety of its characters.
Expectation-maximisation over the counts of vote patterns estimates how far each
labeler can be trusted; the resulting labels train a classifier of span features,
which decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.tables import read_table, saved, whole_text

KINDS = ("email", "ip", "card", "phone", "secret")

# Each pattern starts only where a run of its characters starts, and no group
# repeats, so long runs cost linear time and no stack.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
LOOSE_DOT = r"(?<![A-Za-z0-9-])\.|\.(?![A-Za-z0-9-])"  # cannot part the labels of a domain
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CARD = r"[0-9][0-9\x20-]*+"
LOOSE_GAP = r"(?<![0-9])[\x20-]|[\x20-](?![0-9])"  # cannot part the digits of a number
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# What issuers of access keys put before them; some keys go on with signs.
ISSUERS = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "glpat-", "xoxb-", "xoxp-")
SECRET_NAMES = "pass(?:word|wd|phrase)?|secret|token|key|credentials?|auth"
SECRET_WORDS = rf"(?i)(?:{SECRET_NAMES})[^A-Za-z0-9]{{1,8}}$"
# A possible secret is a key with an issuer's sign, a short value that a secret's name is
# set to, or a long run of letters and digits.  The last two need a digit.
CANDIDATE = "|".join([
    r"(?<![A-Za-z0-9])(?:gh[op]_|glpat-|xox[bp]-)[A-Za-z0-9_-]{10,}+",
    rf"(?<=(?i:{SECRET_NAMES})[\"']{{0,1}}\x20{{0,1}}[:=]\x20{{0,1}}[\"']{{0,1}})(?<![A-Za-z0-9])(?=[^\s0-9\"'<>,;()]{{0,15}}[0-9])[A-Za-z0-9!@#$%^&*_-]{{6,15}}+(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+"])
PLAIN_WORDS = r"(?i)(?:sha-?[0-9]*|md5|commit|checksum|hash|uuid|isbn|https?:[^ ]*)[^A-Za-z0-9]{0,8}$"

BLOCK = 256  # numbers that are added up together
SPAN = "struct<start: int, stop: int, value: string, before: string>"
ABSTAIN = 0


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """The sums of an array of numbers up to each of them.

    Numbers are added up in blocks, and then the sums of the blocks: a state that grew
    with every number would be copied for each of them."""
    def add(sums: Column, number: Column) -> Column:
        return F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + number))

    none = F.array().cast("array<int>")
    blocks = F.transform(F.sequence(F.lit(0), F.size(numbers) - 1, F.lit(BLOCK)), lambda at: F.aggregate(
        F.sequence(at, F.least(at + BLOCK, F.size(numbers)) - 1), none, lambda sums, i: add(sums, numbers[i])))
    return named(blocks, lambda b: named(F.aggregate(b, F.array(F.lit(0)), lambda sums, block: add(sums, F.element_at(block, -1))),
                                         lambda before: F.flatten(F.transform(b, lambda block, i: F.transform(block, lambda x: x + before[i])))))


def spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places in characters, and the text
    between each and the one before it."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    size = lambda piece: F.length(piece["gap"]) + F.coalesce(F.length(piece["value"]), F.lit(0))

    def span(piece: Column, stop: Column) -> Column:
        return F.struct((stop - F.length(piece["value"])).alias("start"), stop.alias("stop"), piece["value"].alias("value"),
                        F.right(piece["gap"], F.lit(24)).alias("before"))

    return named(pieces, lambda p: named(named(F.transform(p, size), running_totals), lambda stops: F.filter(
        F.transform(p, lambda piece, i: span(piece, stops[i])), lambda s: s["value"].isNotNull())))


def placed(kind: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["stop"].alias("stop"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    figures = F.split(F.reverse(number), "")
    doubled = F.transform(figures, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def base_spans(text: Column) -> Column:
    """Places of the kinds that have a fixed form, as (start, kind number, stop)."""
    has_digit = text.rlike("[0-9]")
    length = lambda s: F.length(digits(s["value"]))
    found = [
        (text.contains("@"), F.regexp_replace(text, LOOSE_DOT, "%"), EMAIL, lambda s: F.lit(True)),
        (has_digit, text, IP, lambda s: s["value"].rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
        (has_digit, F.regexp_replace(text, LOOSE_GAP, "_"), CARD, lambda s: F.when(length(s).between(14, 19), passes_luhn(digits(s["value"]))).otherwise(False)),
        (text.contains("+"), text, PHONE, lambda s: length(s).between(10, 15)),
    ]
    none = F.array().cast("array<struct<start: int, kind: int, stop: int>>")
    return F.array_sort(F.concat(*(
        F.when(possible, F.transform(F.filter(spans(prepared, pattern), right), placed(kind))).otherwise(none)
        for kind, (possible, prepared, pattern, right) in enumerate(found))))


def votes(span: Column) -> Column:
    """What each labeler says of a possible secret: 1 for, -1 against, 0 nothing."""
    value, before = span["value"], span["before"]
    variety, long = F.size(F.array_distinct(F.split(value, ""))), F.length(value) >= 16
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(ABSTAIN)
    return F.array(
        vote(long & value.rlike("^(?:[0-9a-f]+|[0-9A-Z]+)$"), long & value.rlike("^(?:[A-Za-z]+[0-9]{1,4}|[0-9]{1,4}[A-Za-z]+)$")),
        vote(value.rlike(f"^(?:{'|'.join(ISSUERS)})"), F.lit(False)),
        vote(before.rlike(SECRET_WORDS), before.rlike(PLAIN_WORDS)),
        vote(long & (variety >= 9), long & (variety <= 5)))


def span_features(span: Column) -> Column:
    """Features that the final classifier sees; none is a labeler's word list."""
    value = span["value"]
    changes = F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "#"), "[^#]", ""))
    alphabet = F.when(value.rlike("^[0-9a-f]+$"), "hex").when(value.rlike("^[0-9A-Z]+$"), "upper").when(value.rlike("^[0-9a-z]+$"), "lower").otherwise("mixed")
    last = F.right(span["before"], F.lit(1))
    parted = F.when(last.isin("=", ":"), "assigned").when(last.isin("'", '"', "`"), "quoted").when(last.isin("/", "-", "_", "."), "joined").otherwise("free")
    tag = lambda name, column: F.concat(F.lit(name), column.cast("string"))
    return F.array(tag("length ", F.least(F.floor(F.length(value) / 8), F.lit(9))), tag("alphabet ", alphabet),
                   tag("changes ", F.least(changes, F.lit(6))), tag("before ", parted))


def weigh_votes(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The probability of a true secret for each pattern of votes, by
    expectation-maximisation over their counts.

    Labelers vote independently given the truth.  A tenth of the spans' weight goes
    to the belief that a labeler is right nine times in ten when it speaks, which
    keeps the classes from changing sides or splitting true secrets."""
    total = sum(patterns.values())
    belief = max(1.0, 0.1 * total)
    chance = {p: 0.5 + 0.4 * ((sum(p) > 0) - (sum(p) < 0)) for p in patterns}
    for _ in range(rounds):
        prior = (sum(n * chance[p] for p, n in patterns.items()) + 1) / (total + 2)
        says: list[tuple[dict[int, float], dict[int, float]]] = []
        for labeler in range(len(next(iter(patterns), ()))):
            tables = []
            for truth in (0, 1):
                right = 1 if truth else -1
                table = {right: 0.45 * belief, -right: 0.05 * belief, ABSTAIN: 0.5 * belief}
                for p, n in patterns.items():
                    table[p[labeler]] += n * (chance[p] if truth else 1 - chance[p])
                whole = sum(table.values())
                tables.append({vote: weight / whole for vote, weight in table.items()})
            says.append((tables[0], tables[1]))
        for p in patterns:
            odds = math.log(prior / (1 - prior)) + sum(math.log(yes[v] / no[v]) for v, (no, yes) in zip(p, says))
            chance[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


@dataclass
class SpanClassifier:
    """Naive Bayes: the log odds of a secret, and what each feature adds."""
    bias: float
    weights: dict[str, float]

    def accepts(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        known = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair))
        return F.aggregate(features, F.lit(self.bias), lambda total, f: total + F.coalesce(known[f], F.lit(0.0))) >= 0


def train_classifier(candidates: DataFrame) -> SpanClassifier:
    """Learn from ``candidates`` (votes, features).  Only counts of vote patterns
    and of features leave the executors, and there are few of either."""
    patterns = {tuple(r.votes): r["count"] for r in candidates.groupBy("votes").count().collect()}
    if not patterns:
        return SpanClassifier(0.0, {})
    chance = weigh_votes(patterns)
    of_votes = F.create_map(*(F.lit(x) for p, c in chance.items() for x in (",".join(map(str, p)), c)))
    weighed = candidates.select(of_votes[F.array_join(F.col("votes").cast("array<string>"), ",")].alias("true"), F.explode("features").alias("feature"))
    sums = {r.feature: (r.true, r.all - r.true) for r in weighed.groupBy("feature").agg(F.sum("true").alias("true"), F.count("*").alias("all")).collect()}
    true = sum(patterns[p] * chance[p] for p in patterns)
    false = sum(patterns.values()) - true
    return SpanClassifier(math.log((true + 1) / (false + 1)),
                          {f: math.log((yes + 1) / (true + 2) * (false + 2) / (no + 1)) for f, (yes, no) in sums.items()})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with two arrays of (start, kind, stop): ``base``, the
    kinds of fixed form, and ``found``, these and the secrets.  ``kind`` is a place
    in ``KINDS``; places count characters from 0, stops lie behind the span.

    Null texts are empty; repeated rows get the same answer; other columns are
    ignored."""
    text = F.col("text")
    possible = F.when(text.rlike("[0-9]"), spans(text, CANDIDATE)).otherwise(F.array().cast(f"array<{SPAN}>"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    marked = saved(
        docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
        .select("doc_id", base_spans(text).alias("base"), possible.alias("possible"))
        .select("doc_id", "base", F.transform(F.filter("possible", apart), lambda s: F.struct(
            s["start"].alias("start"), s["stop"].alias("stop"), votes(s).alias("votes"), span_features(s).alias("features"))).alias("possible")), "spans")
    model = train_classifier(marked.select(F.explode("possible").alias("span")).select("span.votes", "span.features"))
    secrets = F.transform(F.filter("possible", lambda s: model.accepts(s["features"])), placed(KINDS.index("secret")))
    return marked.select("doc_id", "base", F.array_sort(F.concat("base", secrets)).alias("found"))


def listed(spans_: str) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans of fixed form, and all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *(count(kind) for kind in KINDS[:4]), F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))
