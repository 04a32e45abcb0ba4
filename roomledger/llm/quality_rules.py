"""Filter documents by a table of thresholds on simple text measures.

The measures and the table compile into one projection of Spark expressions,
so no text leaves the JVM and no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.texts import let

WINDOW = 5  # words of a repeated passage
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Frequent function words of the languages in use.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as this by at are from or an not "
    "de la que el en y los se del las un por con no una su para es al lo como "
    "le les des et du une dans qui est pour pas sur au par il ne ce "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts of at least ``from_words`` words must keep ``measure`` within the two bounds."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = MIN_WORDS


RULES = (
    Rule("symbols_per_word", most=0.3),
    Rule("chars_per_word", least=2.0, most=16.0),
    Rule("stop_word_share", least=0.04, from_words=50),
    Rule("repeated_line_share", most=0.3),
    Rule("capital_share", most=0.5),
)


def without(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def words_in_repeats(words: Column, width: int = WINDOW) -> Column:
    """How many words stand in a window of ``width`` words that occurs twice or more.

    Windows are first compared by hash.  Only a text with equal hashes has its
    windows sorted, which brings copies side by side, and compared word by word.
    """
    def hashes(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(codes) - (width - 1)), lambda i: F.xxhash64(
            *(F.element_at(codes, i + j) for j in range(width))))

    def same(a: Column, b: Column) -> Column:
        return (a["hash"] == b["hash"]) & (
            F.slice(words, a["at"], width) == F.slice(words, b["at"], width))

    def covered(ordered: Column) -> Column:
        """Words under the windows that equal a neighbour in hash order."""
        marked = F.filter(F.transform(ordered, lambda x, i: F.when(
            ((i > 0) & same(x, F.get(ordered, i - 1)))
            | ((i < F.size(ordered) - 1) & same(x, F.get(ordered, i + 1))), x["at"])),
            lambda at: at.isNotNull())
        return let(F.sort_array(marked), lambda starts: F.aggregate(
            starts, F.struct(F.lit(0).alias("sum"), F.lit(1 - width).alias("last")),
            lambda done, at: F.struct(
                (done["sum"] + F.least(F.lit(width), at - done["last"])).alias("sum"),
                at.alias("last")),
            lambda done: done["sum"]))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), (i + 1).alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(ordered, covered))

    return F.when(F.size(words) <= width, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: let(hashes(codes), count)))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use; ``text`` must not be null."""
    blank = r"[\x20\x09-\x0D]+"

    def of_words(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            without(text, SYMBOLS).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            words_in_repeats(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long")
            .alias("n_stop_words"),
            without(text, CAPITALS).alias("n_capitals"),
        )

    return let(F.filter(F.split(text, blank), lambda w: w != ""), lambda words: let(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: of_words(words, lines)))


def ratios(m: Column) -> dict[str, Column]:
    """The measures that rules can name, as ratios of the counts in ``m``."""
    return {
        "symbols_per_word": m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)),
        "chars_per_word": m["word_chars"] / F.greatest(m["n_words"], F.lit(1)),
        "stop_word_share": m["n_stop_words"] / F.greatest(m["n_words"], F.lit(1)),
        "repeated_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "capital_share": m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
    }


def quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document, one row each.

    ``base_failed`` marks texts with too few words or too much repetition;
    ``broken_rules`` names the measures of the table that are out of bounds, and
    ``kept`` is true where neither applies.  A null text counts as empty and
    fails.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    m = F.col("measures")
    values = ratios(m)
    failed = (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    broken = F.array_compact(F.array(*(F.when(
        (m["n_words"] >= r.from_words) & ~values[r.measure].between(r.least, r.most),
        F.lit(r.measure)) for r in rules)))
    return docs.select("doc_id", measures(F.coalesce("text", F.lit(""))).alias("measures")).select(
        "doc_id", *(m[x].alias(x) for x in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & (F.size(broken) == 0)).alias("kept"),
        broken.alias("broken_rules"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rule table to the whole ``documents`` table of a folder."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
