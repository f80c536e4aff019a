"""Quality rules of documents: a table of thresholds compiled into Spark projections."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "it",
    "der", "die", "das", "und", "ein", "eine", "zu", "von", "den", "mit",
    "le", "la", "les", "de", "des", "et", "un", "une", "en", "que",
    "el", "los", "las", "y", "del", "se", "por", "con",
)


@dataclass(frozen=True)
class Rule:
    """A SQL expression over the measured columns and the range in which a document is kept."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_count", "n_words", 50, 1_000_000),
    Rule("mean_word_length", "word_chars / n_words", 2, 15),
    Rule("symbols_per_word", "n_symbols / n_words", None, 0.2),
    Rule("stop_word_share", "n_stop_words / n_words", 0.02, None),
    Rule("repeated_line_share", "n_dup_lines / n_lines", None, 0.7),
    Rule("words_per_line", "n_words / n_lines", 2, None),
)

#: Three-word windows as sortable numbers: low bits of the window's hash, then its place in as many bits as the text
#: needs. The last two are shorter and so equal to none.
WINDOW_KEYS = """
transform(words,
  (w, i) -> shiftleft(xxhash64(w, get(words, i + 1), get(words, i + 2)), place_bits) | i)
"""
#: Places of windows that stand in the text more than once: equal windows are neighbours among the sorted keys.
REPEATED_PLACES = """
array_distinct(flatten(
  filter(
    flatten(zip_with(keys, slice(keys, 2, greatest(n_words, 1)),
      (a, b) -> if(shiftright(a ^ b, place_bits) = 0, array(array(a & places, b & places)), cast(array() as array<array<long>>)))),
    x -> slice(words, cast(x[0] as int) + 1, 3) = slice(words, cast(x[1] as int) + 1, 3))))
"""
#: Words that the windows at these sorted places cover.
COVERED_WORDS = """
aggregate(repeated, named_struct('n', 0L, 'last', -3L),
  (s, x) -> named_struct('n', s.n + least(3L, x - s.last), 'last', x), s -> s.n)
"""


def measure(docs: DataFrame) -> DataFrame:
    """Per document: the counts that the rules read, from the whole text."""
    body = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE))
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    split = docs.select("doc_id", body.alias("text"), trimmed.alias("trimmed")).select(
        "doc_id",
        "text",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("trimmed", r"[ \t-\r]+"))
        .alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        "words",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr(f"cast(size(filter(words, w -> w in ({stop}))) as long)").alias("n_stop_words"),
        F.expr("cast(ceil(log2(size(words) + 1)) as int)").alias("place_bits"),
    )
    keyed = counted.select("*", F.sort_array(F.expr(WINDOW_KEYS)).alias("keys"), F.expr("shiftleft(1L, place_bits) - 1").alias("places"))
    repeated = keyed.select("*", F.sort_array(F.expr(REPEATED_PLACES)).alias("repeated"))
    return repeated.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        "word_chars", "n_symbols", "n_dup_lines",
        F.expr(COVERED_WORDS).alias("n_repeat_words"),
        "n_lines", "n_stop_words",
    )


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every document: ``kept`` is true if it passes the base test and all rules.

    The base test fails texts under 50 words and those with over half of their words in
    repeated three-word windows. ``failed_rules`` names the rules that a document fails; a
    measure that can't be computed (no words) fails its rule. Null and empty texts have no
    words, so they are not kept. Documents are judged one by one: repeated rows stay and an
    empty table gives no rows.
    """
    measured = measure(docs).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )

    def fails(rule: Rule):
        value = F.expr(f"try_divide({rule.measure.replace(' / ', ', ')})" if " / " in rule.measure else rule.measure)
        inside = [value >= rule.least] if rule.least is not None else []
        inside += [value <= rule.most] if rule.most is not None else []
        return F.when(~F.coalesce(reduce(lambda a, b: a & b, inside), F.lit(False)), F.lit(rule.name))

    return measured.withColumn("failed_rules", F.array_compact(F.array(*map(fails, rules)))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "n_lines", "n_stop_words", "failed_rules",
    )
