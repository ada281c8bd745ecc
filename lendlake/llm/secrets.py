"""Secret scan with a trigram inverted index in front of the regular expressions.

Each rule's pattern is turned into a Boolean trigram query: the trigrams that any match must contain.
Postings (trigram, document) are built for the trigrams of all queries, intersected per document, and only
the documents left are searched with the rule's pattern.  Rules without a mandatory trigram, such as runs
of hexadecimal digits, are searched in every document.  All of it is DataFrame expressions.

Places are code points, end exclusive.  Null and empty texts have no secrets.  A repeated document id is one
document in the postings, and every row is then searched on its own; null ids are matched with each other.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from re import _constants as tokens
from re import _parser as pattern_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.names import unused


@dataclass(frozen=True)
class SecretRule:
    """Non-overlapping matches of `pattern`, found from the left, whose `group` has `least` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    SecretRule("assign", ASSIGNMENT, 8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_login", r"[a-z][a-z0-9+.-]*://[^/\s:@]+:[^/\s:@]+@"),
)

Query = frozenset[frozenset[str]]


def _strings(items) -> list[set[str] | None]:
    """What a pattern's parts spell, in order: the possible strings of each part, None where it is open."""
    out: list[set[str] | None] = []
    for kind, value in items:
        if kind is tokens.LITERAL:
            out.append({chr(value).lower()})
        elif kind is tokens.SUBPATTERN:
            out += _strings(value[3])
        elif kind is tokens.BRANCH:
            choices = [_strings(branch) for branch in value[1]]
            closed = all(None not in parts for parts in choices)
            out.append({"".join(p) for parts in choices for p in itertools.product(*parts)} if closed else None)
        elif kind is tokens.MAX_REPEAT and value[1] == 1:
            inner = _strings(value[2])
            out.append({"", *("".join(p) for p in itertools.product(*inner))} if None not in inner else None)
        elif kind is tokens.IN and all(k is tokens.LITERAL for k, _ in value):
            out.append({chr(v).lower() for _, v in value})
        else:
            out.append(None)
    return out


def trigram_query(pattern: str) -> Query:
    """Sets of trigrams of which one set at least stands, whole, in any text that the pattern matches.

    The query comes from the run of fixed parts that spells the longest strings; it is empty when none
    spells three characters.  Trigrams are in lower case.
    """
    best: Query = frozenset()
    for fixed, run in itertools.groupby(_strings(pattern_parser.parse(pattern)), key=lambda part: part is not None):
        words = {"".join(p) for p in itertools.product(*run)} if fixed else {""}
        sets = frozenset(frozenset(w[i : i + 3] for i in range(len(w) - 2)) for w in words)
        sets = frozenset(w for w in sets if not any(other < w for other in sets))
        if all(sets) and min(map(len, sets)) > min(map(len, best), default=0):
            best = sets
    return best


def trigram_index(docs: DataFrame, trigrams: list[str], id_column: str, text_column: str) -> DataFrame:
    """Postings (trigram, id) of the given trigrams, upper and lower case alike."""
    lowered = docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(id, kinds): the rules whose query the document's postings satisfy."""
    has = lambda q: F.array_contains("found", q)
    def holds(query: Query) -> Column:
        ways = [[has(t) for t in sorted(way)] for way in query]
        every = [F.expr("true") if not way else way[0] for way in ways]
        for k, way in enumerate(ways):
            for term in way[1:]:
                every[k] = every[k] & term
        out = every[0]
        for way in every[1:]:
            out = out | way
        return out

    found = index.groupBy("id").agg(F.collect_set("trigram").alias("found"))
    kinds = F.array_compact(F.array(*(F.when(holds(q), F.lit(kind)) for kind, q in queries.items())))
    return found.select("id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Array of (start, order, end, kind) of the rule's matches."""
    # \G ties each match to the end of the one before it, so the text between two matches is captured as well.
    whole = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    parts = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, whole, F.lit(2)).alias("match"),
                         F.regexp_extract_all(text, whole, F.lit(2 + rule.group)).alias("value"))
    kind = "array<struct<start:bigint,ord:int,end:bigint,kind:string>>"
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(kind).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("ord"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long_enough = F.length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(parts, none, add, lambda done: done["spans"]))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text", into: str = "secrets") -> DataFrame:
    """The input rows and columns plus `into`: array of (start, ord, end, kind), by start, then rule order."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for way in q for t in way})
    found = candidates(trigram_index(docs, trigrams, id_column, text_column), indexed)
    found = found.select(F.col("id").alias(unused(docs, "id")), F.col("kinds").alias(unused(docs, "kinds")))
    joined = docs.join(found, docs[id_column].eqNullSafe(found[0]), "left")
    spans = [s if not queries[r.kind] else F.when(F.array_contains(found[1], r.kind), s)
             for k, r in enumerate(rules) for s in [_spans(docs[text_column], r, k)]]
    every = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    return joined.select(*(docs[c] for c in docs.columns), every.alias(into))


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_column: str = "doc_id",
                   text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The input rows with every secret of the text replaced by the mask; overlapping secrets give one mask."""
    text = F.col(text_column)
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        before = F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")),
                          F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], before).otherwise(done["out"]).alias("out"))

    secrets = unused(docs, "secrets")
    clean = F.aggregate(secrets, begin, cut,
                        lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    found = find_secrets(docs, rules, id_column, text_column, into=secrets)
    return found.withColumn(text_column, F.when(F.size(secrets) > 0, clean).otherwise(text)).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the places of secrets in every row of `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["ord"] < 3)
    return find_secrets(docs).select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                                     count("hex").alias("n_hex"), F.sha2(written(base), 256).alias("base_sha256"),
                                     written("secrets").alias("spans"))
