"""Search for secrets in texts through an inverted index of trigrams.

Each rule is a regular expression. The trigrams that any match must contain
are derived from it as alternatives of sets. The index lists, for these
trigrams, the rows that hold them; intersecting the lists leaves few candidate
rows for the expression itself. Rules without such trigrams scan every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import new_name, read_documents
from loanlens.session import materialize
from loanlens.sources.tables import bounded_broadcast

# Trigrams asked of each alternative; more would narrow the candidates little.
ASKED_TRIGRAMS = 3
# Trigrams that one number of 64 bits can mark.
MARKED_TRIGRAMS = 63
# Candidate rows (an id and a number each) that may be broadcast.
BROADCAST_CANDIDATES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its group ``measured`` has ``least`` characters."""

    kind: str
    pattern: str
    measured: int = 0
    least: int = 1


# What follows a private key's first line: all up to its last line or, where that is missing, the lines of
# base64, with headers before them and a shorter line behind. Line breaks may be written as \n or be spaces.
# Possessive repeats keep the search linear.
_BREAK = r"(?:[ \t\r\n]|\\[nr])++"
KEY_BODY = (r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
            rf"|(?:{_BREAK}[A-Za-z-]++:[^\r\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{40,}}+)++"
            r"(?:(?:\r?\n|\\n)[A-Za-z0-9+/=]++(?![^\r\n\\\"']))?"
            rf"|{_BREAK}[A-Za-z0-9+/=]++(?![\s\S]))?")

RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which any match holds at least one whole set.

    An empty set among them means that nothing is sure to be there.
    """
    def sets(tokens) -> list[frozenset[str]]:
        found, run = [frozenset()], ""
        for kind, value in [*tokens, (None, None)]:
            name = str(kind)
            if name == "LITERAL":
                run += chr(value).lower()
                continue
            grams = frozenset(run[i:i + 3] for i in range(len(run) - 2))
            found, run = [one | grams for one in found], ""
            inner = None
            if name == "SUBPATTERN":
                inner = sets(value[-1])
            elif name == "BRANCH":
                inner = [one for branch in value[1] for one in sets(branch)]
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
                inner = sets(value[2])
            if inner:
                found = [a | b for a, b in product(found, inner)]
        return found

    asked = [sorted(one) for one in sets(re._parser.parse(pattern))]
    return list(dict.fromkeys(frozenset(one[::max(1, -(-len(one) // ASKED_TRIGRAMS))]) for one in asked))


def candidate_rows(df: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Keys of rows that hold the trigrams of a rule, with the numbers of these rules.

    The postings, one row for each trigram and text, are written once and
    intersected for all rules. Each row's trigrams are marked as bits, in as
    many numbers as the rules' trigrams need.
    """
    queries = {i: sets for i, rule in enumerate(rules) if all(sets := required_trigrams(rule.pattern))}
    grams = sorted({gram for sets in queries.values() for one in sets for gram in one})
    parts = [grams[i:i + MARKED_TRIGRAMS] for i in range(0, len(grams), MARKED_TRIGRAMS)]
    bits = [{gram: 1 << i for i, gram in enumerate(part)} for part in parts]
    if not bits:
        return df.select(F.col(key).alias("key"), F.array().cast("array<int>").alias("rules")).where("false")
    # The lower-case text is bound once and searched for every trigram.
    held = F.flatten(F.transform(F.array(F.lower(text)), lambda low: F.filter(
        F.array(*map(F.lit, grams)).cast("array<string>"), lambda gram: F.contains(low, gram))))
    postings = materialize(df.sparkSession, df.select(F.explode(held).alias("trigram"), F.col(key).alias("key")),
                           "trigram_postings")
    bit = lambda part: F.element_at(F.create_map(*[F.lit(x) for pair in part.items() for x in pair]), F.col("trigram"))
    lists = postings.groupBy("key").agg(*[
        F.coalesce(F.bit_or(bit(part).cast("long")), F.lit(0)).alias(f"grams{n}") for n, part in enumerate(bits)])

    def holds(one: frozenset[str]) -> F.Column:
        masks = [sum(mask for gram, mask in part.items() if gram in one) for part in bits]
        return reduce(lambda a, b: a & b, [
            F.col(f"grams{n}").bitwiseAND(F.lit(mask)) == mask for n, mask in enumerate(masks) if mask])

    hits = [F.when(reduce(lambda a, b: a | b, map(holds, sets)), i) for i, sets in queries.items()]
    return lists.select("key", F.array_compact(F.array(*hits)).alias("rules")).where(F.size("rules") > 0)


def rule_spans(text: str, number: int, rule: Rule) -> F.Column:
    """Matches of one rule as (start, number, end) in characters, in order.

    Splitting at the matches gives the texts between them; adding up lengths
    gives each match's place.
    """
    source = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(F.col(text), rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, source, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, source, F.lit(rule.measured)).alias("measured"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rule:int,end:int>>").alias("spans"))

    def add(so_far: F.Column, match: F.Column) -> F.Column:
        start = so_far["at"] + F.length(match["before"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            F.length(match["measured"]) >= rule.least, F.concat(so_far["spans"], F.array(span))
        ).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(matches, empty, add, lambda all_: all_["spans"])


def find_secrets(df: DataFrame, key: str, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans`` to every row: structs (start, rule number, end), sorted; ends are exclusive.

    Missing texts have no spans. Rows that share a key, or have none, are told
    apart by their own texts: the index only says where to look. If ``df`` has
    a column ``spans``, it stays and the added one is called ``spans_``.
    """
    names = {"key": "_candidate", "rules": "_rules"}
    candidates = materialize(df.sparkSession, candidate_rows(df, key, text, rules), "secret_candidates")
    joined = df.join(bounded_broadcast(candidates.withColumnsRenamed(names), BROADCAST_CANDIDATES),
                     F.col(key).eqNullSafe(F.col("_candidate")), "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    spans = []
    for i, rule in enumerate(rules):
        if all(required_trigrams(rule.pattern)):
            asked = F.array_contains("_rules", i)
        else:  # a full scan looks for a run of the least length first
            repeated = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)
            asked = F.col(text).rlike(f"{repeated[1]}{{{rule.least}}}" if repeated else rule.pattern)
        spans.append(F.when(asked, rule_spans(text, i, rule)).otherwise(none))
    return joined.withColumn(new_name(df, "spans"), F.array_sort(F.concat(*spans))).drop("_candidate", "_rules")


def redact_secrets(found: DataFrame, text: str, mark: str = "[secret]", spans: str = "spans") -> DataFrame:
    """Replace every span of the column ``spans`` in the text by ``mark``; overlapping spans share one mark."""
    def add(so_far: F.Column, span: F.Column) -> F.Column:
        between = F.substring(F.col(text), so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), F.when(
            span["start"] < so_far["at"], so_far["out"]).otherwise(
            F.concat(so_far["out"], between, F.lit(mark))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, add, lambda all_: F.concat(
        all_["out"], F.substring(F.col(text), all_["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(F.col(text)))


def spans_text(spans: F.Column, rules: tuple[Rule, ...] = RULES) -> F.Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_documents(spark, data_dir).select("doc_id", "text"), "doc_id", "text")
    count = lambda i: F.size(F.filter("spans", lambda s: s["rule"] == i)).cast("long").alias(f"n_{BASE_KINDS[i]}")
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_KINDS))
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
