"""Quality rules for documents: a table of thresholds as one Spark projection.

Each rule names a measure and the range it must lie in. Measures are built-in
Spark expressions on the whole text, so the rules run inside the scan without
user functions or shuffles, and a rule is added by adding a row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, and what counts as a symbol.
BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
#: Languages whose texts are held to their share of stop words.
LANGUAGES = ("en", "de", "fr", "es")
#: Frequent words of running text in these languages.
STOP_WORDS = (
    "the of and to in a is that for it was on as with be by at are this from an or "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le et les en un du une que est pour qui dans par sur au ne se pas avec "
    "el los del las por con no una su para lo como más y"
).split()


class Rule(NamedTuple):
    """A measure's lowest and highest allowed value; None sets no limit."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Limits for running text in the languages of STOP_WORDS.
RULES = (
    Rule("n_words", least=10),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_ratio", most=0.05),
    Rule("stop_word_ratio", least=0.03),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("repeated_word_ratio", most=0.2),
)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` several times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, width: int) -> Column:
    """How many words lie in windows of ``width`` words that stand twice or more in the text."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; their words count once.
        in_order = F.sort_array(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        twice = _bind(
            in_order,
            lambda found: F.transform(
                found,
                lambda x, i: F.when(
                    F.coalesce(x["key"] == F.get(found, i - 1)["key"], F.lit(False)) | F.coalesce(x["key"] == F.get(found, i + 1)["key"], F.lit(False)),
                    x["at"],
                ),
            ),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

        def grow(seen: Column, at: Column) -> Column:
            return F.struct((seen["n"] + at + width - F.greatest(seen["end"], at)).alias("n"), (at + width).alias("end"))

        return F.aggregate(F.sort_array(F.array_compact(twice)), start, grow, lambda seen: seen["n"])

    def counted(keys: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(keys) - width), lambda i: F.xxhash64(*(F.get(keys, i + k) for k in range(width))))
        return _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    enough = _bind(F.transform(words, lambda w: F.xxhash64(w)), counted)
    return F.when(F.size(words) > width, enough).otherwise(0)


def _foreign(docs: DataFrame, text: Column) -> Column:
    """Whether a text is in none of LANGUAGES, by its ``lang`` or its script."""
    # Letters of these languages take one byte, rarely two; those of other scripts always more.
    other_script = 2 * F.octet_length(text) > 3 * F.length(text)
    if "lang" not in docs.columns:
        return other_script
    return other_script | F.coalesce(~F.lower(F.left("lang", F.lit(2))).isin(*LANGUAGES), F.lit(False))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def with_measures(docs: DataFrame, width: int = 5) -> DataFrame:
    """Add a text's measures to its row, as a struct ``measures``.

    Counts: ``n_words`` (runs of characters other than white space),
    ``word_chars`` (code points in them), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier line),
    ``n_repeat_words`` (words in windows of ``width`` words that the text
    holds twice or more, the first included) and ``n_stop_words``. Ratios
    follow from them and are 0 where there is nothing to divide by. A null
    text counts as empty. ``stop_word_ratio`` is null for texts in other languages
    than LANGUAGES, told by a column ``lang``, if there is one, and by their script.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANKS}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w, width).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")

    def measured(parts: Column) -> Column:
        w, x, n_symbols = parts["words"], parts["lines"], parts["n_symbols"]
        return F.struct(
            *(w[name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")),
            *(x[name].alias(name) for name in ("n_lines", "n_dup_lines")),
            n_symbols.alias("n_symbols"),
            _ratio(w["word_chars"], w["n_words"]).alias("mean_word_length"),
            _ratio(n_symbols, w["word_chars"]).alias("symbol_ratio"),
            # One more than were found, so that a short text may have none.
            F.when(~parts["foreign"], _ratio(w["n_stop_words"] + 1, w["n_words"])).alias("stop_word_ratio"),
            _ratio(x["n_dup_lines"], x["n_lines"]).alias("duplicate_line_ratio"),
            _ratio(w["n_repeat_words"], w["n_words"]).alias("repeated_word_ratio"),
        )

    parts = F.struct(_bind(words, of_words).alias("words"), _bind(lines, of_lines).alias("lines"), symbols.alias("n_symbols"), _foreign(docs, text).alias("foreign"))
    return docs.withColumn("measures", _bind(parts, measured))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row's ``measures`` meet every rule: the table as one expression.

    A measure that is null is not judged.
    """
    verdict = F.lit(True)
    for rule in rules:
        value = F.col("measures")[rule.measure]
        if rule.least is not None:
            verdict &= F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict &= F.coalesce(value <= rule.most, F.lit(True))
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that meet every rule, with their columns unchanged.

    Null, empty and very short texts fail the least number of words. Repeated
    rows are judged alike; an own column named ``measures`` survives.
    """
    held = docs.select(F.struct("*").alias("row"), "text", *(["lang"] if "lang" in docs.columns else []))
    return with_measures(held).where(passes(rules)).select("row.*")
