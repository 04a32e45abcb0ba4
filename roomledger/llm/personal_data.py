"""Find personal data in texts, first by form and then by context.

E-mail addresses, IP addresses, payment cards and phone numbers are known by
their form.  They are the seeds of a bootstrap: the words before a seed are a
pattern, and whatever else with a digit or an at sign follows the same words is
an instance of it.  Spark scores the graph of patterns and instances in rounds:
a pattern is as sure as its instances are on average, an instance as sure as its
best pattern.  Sure patterns with enough different seeds point out identifiers
whose form says nothing.

Everything runs on DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.texts import let
from roomledger.session import new_run_dir

CONTEXT_WORDS = 2   # words before an instance that make its pattern
ROUNDS = 3
SURE = 0.7          # score from which a pattern is trusted
LEAST_SEEDS = 3     # different seeds that a trusted pattern needs
NEW_KIND = "context"
BLOCK = 200         # matches of a text that are placed together


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def small_parts(value: Column) -> Column:
    """Whether all parts between dots are at most 255; leading zeros do not count."""
    return F.forall(F.split(value, "[.]"), lambda part: let(F.ltrim(part, F.lit("0")), lambda p: (
        F.length(p) <= 3) & (F.concat(F.lit("0"), F.left(p, F.lit(3))).cast("int") <= 255)))


def luhn_holds(value: Column) -> Column:
    """Whether the digits of a card number add up by the Luhn rule."""
    doubled = F.transform(F.regexp_extract_all(F.reverse(digits_of(value)), F.lit("[0-9]"), F.lit(0)),
                          lambda d, i: d.cast("int") * (1 + i % 2)
                          - F.when((i % 2 == 1) & (d > "4"), 9).otherwise(0))
    return F.aggregate(doubled, F.lit(0), lambda a, b: (a + b).cast("int")) % 10 == 0


@dataclass(frozen=True)
class Kind:
    """A form.  Texts without ``hint`` have none; matches that are not ``valid`` are dropped."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


# A match starts where the run of its first characters does, or where the last match ended, and
# takes its runs whole.  This finds what the plain patterns find, in one reading of a long run.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++", lambda value: F.lit(True)),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", small_parts),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13}", r"[0-9]++(?:[\x20-][0-9]++)*+",
         lambda value: F.length(digits_of(value)).between(14, 19) & luhn_holds(value)),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda value: F.length(digits_of(value)).between(10, 15)),
)
#: What a pattern can point out: a word with a digit or an at sign.
INSTANCE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _last_words(before: Column) -> Column:
    """The end of a text, with its last ``CONTEXT_WORDS`` whole words at least if it has so many."""
    near = F.right(before, F.lit(200))  # mostly enough, and quick to search
    words = rf"(?:\S++\s++){{{CONTEXT_WORDS}}}"
    return F.when(near.rlike(rf"\s{words}$"), near).otherwise(
        F.regexp_extract(before, rf"(?:(?<!\S){words}|^\s*+(?:\S++\s++){{0,{CONTEXT_WORDS - 1}}})\S*+$", 0))


def places(text: Column, hint: str, pattern: str, context: bool = False) -> Column:
    """Start, end and value of all matches, in characters; with ``context``, also the last words before."""
    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["b"])
        before = _last_words(F.concat(done["tail"], x["b"])) if context else F.lit("")
        return let(F.struct(start.alias("start"), (start + F.length(x["v"])).alias("end"), x["v"].alias("value"),
                            before.alias("before")), lambda span: F.struct(
            span["end"].alias("at"), F.concat(done["found"], F.array(span)).alias("found"),
            (F.concat(span["before"], span["value"]) if context else F.lit("")).alias("tail")))

    def add_block(done: Column, block: Column) -> Column:
        first = F.struct(done["at"].alias("at"), F.array().cast(_SPANS).alias("found"), done["tail"].alias("tail"))
        return let(F.aggregate(block, first, add), lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["found"], F.array(new["found"])).alias("found"),
            new["tail"].alias("tail")))

    def build(between: Column, values: Column) -> Column:
        # Every addition copies its list, so lists are kept short: of a block, then of the blocks.
        pairs = F.transform(values, lambda v, i: F.struct(F.get(between, i).alias("b"), v.alias("v")))
        return let(pairs, lambda pairs: F.aggregate(
            F.transform(F.sequence(F.lit(0), F.size(pairs), F.lit(BLOCK)),
                        lambda at: F.slice(pairs, at + 1, BLOCK)),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"), F.lit("").alias("tail")),
            add_block, lambda done: F.flatten(done["found"])))

    found = let(F.split(text, pattern, -1), lambda between: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: build(between, values)))
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(_SPANS))


def _context(before: Column) -> Column:
    """The pattern of an instance: the last words before it, lower-cased; null if there are fewer."""
    words = F.slice(F.split(F.concat(F.lit(" "), F.trim(F.lower(before))), r"\s+"), -CONTEXT_WORDS,
                    CONTEXT_WORDS)
    ends_in_space = before.rlike(r"\s$")
    full = F.trim(before).rlike(r"\S\s+\S")
    return F.when(ends_in_space & full, F.array_join(words, " "))


def _trusted(edges: DataFrame) -> DataFrame:
    """The patterns to trust, from the (pattern, value, seed) edges of the graph."""
    edges = edges.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            F.avg("score").alias("sure"), F.sum("seed").alias("seeds"))
        # Dealt anew after their aggregation, or Spark could not split a frequent value or pattern.
        best = edges.join(patterns.hint("rebalance"), "pattern").groupBy("value").agg(F.max("sure").alias("best"))
        scored = edges.join(best.hint("rebalance"), "value").withColumn("score", F.greatest("seed", "best"))
    return patterns.where((F.col("sure") >= SURE) & (F.col("seeds") >= LEAST_SEEDS)).select("pattern")


def _of_kind(text: Column, number: int) -> Column:
    """The valid matches of one kind as (start, rank of the kind, end)."""
    kind = KINDS[number]
    return F.transform(
        F.filter(places(text, kind.hint, kind.pattern), lambda x: kind.valid(x["value"])),
        lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("rank"),
                           x["end"].alias("end")))


def _count(spans: str, number: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == number)).cast("long")


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of the personal data in every document, one row each.

    ``spans`` lists kind:start:end in characters, the end exclusive, by start and
    then in the order of ``KINDS``, with what only context shows as a last kind;
    ``base_sha256`` is the digest of the same list without that kind.  A null or
    empty text has none.  Repeated rows give repeated results; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark, text = docs.sparkSession, F.col("text")
    rank = F.struct("start", "rank", "end")
    forms = F.concat(*(_of_kind(text, number) for number in range(len(KINDS))))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.array_sort(forms).alias("forms"),
        F.transform(places(text, "[0-9@]", INSTANCE, context=True), lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.lower(x["value"]).alias("value"),
            _context(x["before"]).alias("pattern"))).alias("instances"))
    # Written once: the texts are read a single time, and the rounds run on this small table.
    path = new_run_dir(spark, "personal_data") + "/found"
    found.write.parquet(path)
    found = spark.read.parquet(path)

    instances = found.select("doc_id", "text_key", "forms", F.explode("instances").alias("i")).select(
        "doc_id", "text_key", "i.*", F.exists("forms", lambda f: (f["start"] < F.col("i.end"))
                                              & (f["end"] > F.col("i.start"))).alias("seed")
    ).where("pattern is not null")
    new = instances.where(~F.col("seed")).join(_trusted(instances), "pattern").withColumn(
        "rank", F.lit(len(KINDS))).groupBy("doc_id", "text_key").agg(
        F.collect_set(rank).alias("new"))
    joined = found.alias("f").join(new.alias("n"), F.col("f.doc_id").eqNullSafe(F.col("n.doc_id"))
                                   & (F.col("f.text_key") == F.col("n.text_key")), "left")

    names = F.array(*(F.lit(k.name) for k in KINDS), F.lit(NEW_KIND))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["rank"]), s["start"], s["end"])), ",")

    return joined.select(
        "f.doc_id", *(_count("forms", i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)),
        F.sha2(listed(F.col("forms")), 256).alias("base_sha256"),
        listed(F.when(F.col("new").isNull(), F.col("forms")).otherwise(
            F.array_sort(F.concat("forms", "new")))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal data in the whole ``documents`` table of a folder."""
    return personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
