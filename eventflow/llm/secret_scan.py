"""Secret scans with a trigram inverted index.

Each rule's regular expression gives a Boolean query over trigrams that any match must hold:
an OR of ANDs. Postings (trigram, document) are kept for the trigrams that some rule asks
for, and intersecting them leaves each rule's candidate documents, which are then searched
with the expression itself. A rule without mandatory trigrams is searched in every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.trigrams import trigram_query
from eventflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret."""

    kind: str
    pattern: str
    #: The group that holds the secret, and the fewest characters it must have.
    group: int = 0
    least: int = 1


#: The three base kinds, in the order in which spans with one start are listed, then further ones.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    # A run of this length has no mandatory trigram.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")
SPAN = "array<struct<start:bigint,place:int,kind:string,end:bigint>>"


def row_key() -> Column:
    """A key of a row's id and text. Equal rows share it, and so share their candidates."""
    return F.xxhash64("doc_id", "text")


def postings(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(trigram, key): which documents hold each trigram that a rule asks for, in lower case."""
    trigrams = sorted({t for rule in rules for words in trigram_query(rule.pattern) for t in words})
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    texts = docs.select(row_key().alias("key"), F.lower("text").alias("lower"))
    # The outer form: for the plain one, the planner would test every text a second time.
    return texts.select("key", F.explode_outer(held).alias("trigram")).where(F.col("trigram").isNotNull())


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, kinds): the rules whose trigram query a document's postings satisfy."""
    held = F.collect_set("trigram")
    kinds = []
    for rule in rules:
        if query := trigram_query(rule.pattern):
            both = [F.size(F.array_intersect("held", F.array(*map(F.lit, words)))) == len(words) for words in query]
            kinds.append(F.when(reduce(Column.__or__, both), F.lit(rule.kind)))
    found = index.distinct().groupBy("key").agg(held.alias("held"))
    return found.select("key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's leftmost non-overlapping matches in ``text`` as spans, too short ones left out.

    The text between the matches and the matches themselves give the offsets in code points.
    """
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(F.zip_with(F.slice(between, F.lit(1), F.size(whole)), whole,
                                  lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))),
                       secret, lambda step, found: step.withField("secret", F.length(found)))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + step["size"]
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(step["secret"] >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(steps, start, add, lambda state: state["spans"])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as a struct column ``doc`` beside ``spans``, all secrets found in its text.

    Spans (start, place, kind, end) are sorted by start, then by the order of the rules. Null
    texts have none. Every row of ``docs`` comes back once, whatever its columns are called.
    """
    found = candidates(postings(docs, rules), rules)
    held = docs.select(F.struct("*").alias("doc"), row_key().alias("key")).join(found, "key", "left")
    text, none = F.coalesce(F.col("doc.text"), F.lit("")), F.array().cast(SPAN)
    parts = []
    for place, rule in enumerate(rules):
        worth = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else text.rlike(rule.pattern)
        parts.append(F.coalesce(F.when(worth, rule_spans(text, rule, place)), none))
    return held.select("doc", F.array_sort(F.concat(*parts)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256 (of the three base
    kinds' spans as text), spans (all kinds)."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc.doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    Overlapping secrets are replaced together. ``n_chars``, where there is such a column, is kept true.
    """
    text, spans = F.col("doc.text"), F.col("spans")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("kept"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["kept"], gap, F.lit(mask)))
                        .otherwise(state["kept"]).alias("kept"))

    rest = F.aggregate(spans, start, add, lambda s: F.concat(
        s["kept"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    masked = scan(docs).withColumn("masked", F.when(F.size(spans) > 0, rest).otherwise(text))
    change = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        change["n_chars"] = F.when(F.size(spans) > 0, F.length("masked").cast(docs.schema["n_chars"].dataType)).otherwise(
            F.col("doc.n_chars"))
    return masked.select(*(change.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
