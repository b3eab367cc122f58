"""Quality rules as weak supervision.

Each rule votes good or bad on a text, or abstains.  How often each rule is
right isn't known beforehand: expectation maximisation estimates it from how
the rules agree over all documents.  A text is
kept by its posterior probability of being good, so a single rule doesn't
reject what all others find good.  All of it is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from riskframe.llm.common import SPACE, as_table

BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "[#*$%&|<>]+"

#: What each rule measures, and from which value on it votes.  All but the last vote bad.
RULES = {
    "symbols": (lambda m: F.try_divide(m.n_symbols, m.word_chars), 0.05),
    "capitals": (lambda m: F.try_divide(m.n_capitals, m.word_chars), 0.3),
    "exclamations": (lambda m: F.try_divide(m.n_exclamations, m.n_words), 0.2),
    "repeated_words": (lambda m: F.try_divide(m.n_repeat_words, m.n_words), 0.45),
    "repeated_lines": (lambda m: F.try_divide(m.n_dup_lines, m.n_lines), 0.5),
    "short_words": (lambda m: F.try_divide(m.n_words, m.word_chars), 0.5),
    "plain_prose": (
        lambda m: 1 - F.try_divide(m.n_symbols + m.n_capitals + m.n_exclamations, m.word_chars) - F.try_divide(m.n_repeat_words, 4 * m.n_words),
        0.9,
    ),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` the pattern's matches hold."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in ``words``."""

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3)))), F.lit(0), lambda total, x: total + x
        )

    def repeated(ordered: Column) -> Column:
        places = F.transform(
            ordered, lambda w, k: F.when((w.window == F.get(ordered, k - 1).window) | (w.window == F.get(ordered, k + 1).window), w.place)
        )
        return _with(F.sort_array(F.array_compact(places)), covered)

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, k: F.struct(w.alias("window"), k.alias("place")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_with(F.sort_array(placed), repeated))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda k: F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)))
    return F.when(F.size(words) >= 3, _with(windows, count)).otherwise(F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """Counts over a whole text, as a struct; a null text counts as empty.

    Lines keep the white space around them, also at both ends of the text.
    """
    whole = F.coalesce(text, F.lit(""))

    def of(trimmed: Column) -> Column:
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))
        lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
        return _with(
            F.struct(words.alias("words"), lines.alias("lines")),
            lambda x: F.struct(
                F.size(x.words).cast("long").alias("n_words"),
                F.length(F.array_join(x.words, "")).cast("long").alias("word_chars"),
                _count(trimmed, SYMBOLS).alias("n_symbols"),
                (F.size(x.lines) - F.size(F.array_distinct(x.lines))).cast("long").alias("n_dup_lines"),
                _repeated_words(x.words).alias("n_repeat_words"),
                F.size(x.lines).cast("long").alias("n_lines"),
                _count(trimmed, "[A-Z]+").alias("n_capitals"),
                _count(trimmed, "!+").alias("n_exclamations"),
            ),
        )

    return _with(F.btrim(whole, F.lit(BLANKS)), of)


def votes(measured: Column) -> Column:
    """For each rule 1 (good), -1 (bad) or 0 (abstains); all abstain on a text without words."""
    good = list(RULES)[-1]
    return F.array(
        *(F.when(value(measured) >= least, 1 if name == good else -1).otherwise(0) for name, (value, least) in RULES.items())
    )


def _posterior(vote: Column, accuracy: Column) -> Column:
    """Probability of being good, even without votes, given how often each rule is right."""
    odds = F.aggregate(F.zip_with(vote, accuracy, lambda v, a: v * F.log(a / (1 - a))), F.lit(0.0), lambda total, x: total + x)
    return 1 / (1 + F.exp(-odds))


def fit_accuracies(voted: DataFrame, rounds: int = 30) -> list[float]:
    """How often each rule is right when it votes, by expectation maximisation over the ``votes`` of all rows.

    Works on the counts of the different vote patterns, of which there are at
    most two to the power of the number of rules.  Each rule starts at 0.8,
    and that counts as much as ten texts.  A rule is taken to be right more often
    than not: its accuracy stays at 0.6 or more.
    """
    patterns = voted.groupBy("votes").count().agg(F.collect_list(F.struct("votes", F.col("count").cast("double").alias("n"))).alias("patterns"))

    def total(rows: Column, value: Callable[[Column], Column], start: float) -> Column:
        return F.aggregate(rows, F.lit(start), lambda t, row: t + row.n * value(row))

    def maximise(rows: Column) -> Column:
        def accuracy(rule: Column) -> Column:
            right = total(rows, lambda r: F.when(F.get(r.votes, rule) == 1, r.good).when(F.get(r.votes, rule) == -1, 1 - r.good).otherwise(0.0), 8.0)
            return F.greatest(right / total(rows, lambda r: F.abs(F.get(r.votes, rule)).cast("double"), 10.0), F.lit(0.6))

        return F.transform(F.sequence(F.lit(0), F.lit(len(RULES) - 1)), accuracy)

    def step(accuracy: Column, _: Column) -> Column:
        judged = F.transform(
            F.col("patterns"), lambda p: F.struct(p.votes.alias("votes"), p.n.alias("n"), _posterior(p.votes, accuracy).alias("good"))
        )
        return _with(judged, maximise)

    start = F.array_repeat(F.lit(0.8), len(RULES))
    return list(patterns.select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step).alias("fitted")).first()["fitted"])


def judge_quality(docs: DataFrame, *, carry: list[str], text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Judge every whole text.

    Returns one row for each input row: ``document``, a struct of the columns
    named in ``carry``, so that no name can clash; ``measured``, the counts of
    ``measures``; ``base_failed`` (fewer than 50 words, or more than half of
    them in repeated three-word windows); ``quality``, the posterior
    probability of a good text; and ``kept``, which is false for texts that
    failed or whose quality is under ``least``.  A null text counts as empty
    and fails; repeated rows are judged alike.
    """
    measured = as_table(docs.select(F.struct(*(docs[c] for c in carry)).alias("document"), measures(docs[text_col]).alias("measured")), "quality")
    voted = measured.withColumn("votes", votes(F.col("measured")))
    quality = _posterior(F.col("votes"), F.array(*map(F.lit, fit_accuracies(voted))))
    failed = F.expr("measured.n_words < 50 or 100 * measured.n_repeat_words > 50 * measured.n_words")
    judged = voted.select("document", "measured", failed.alias("base_failed"), quality.alias("quality"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
