"""Quality rules: measures of a text held against a table of thresholds.

Everything is built from Spark's own functions, so the rules run inside one
projection next to the scan and no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The ASCII white space that separates words, and the same as a pattern.
SPACE = " \t\n\x0b\f\r"
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "be", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "dans", "de", "des", "du", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "und", "von", "zu",
    "al", "con", "del", "el", "en", "es", "las", "los", "no", "para", "por", "se", "su", "y",
)

#: Measure, least and most value of a text that is kept (None: no bound).
THRESHOLDS = (
    ("n_words", 20, None),
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_share", 0.02, None),
    ("dup_line_share", None, 0.5),
    ("repeat_word_share", None, 0.3),
)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(hashes: Column) -> Column:
    """Words that lie in a window occurring at least twice; ``hashes`` has one hash per word."""

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda p, i: F.coalesce(F.least(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def twins(ordered: Column) -> Column:
        hash_at = lambda i: F.get(ordered, i)["h"]
        twin = lambda x, i: F.coalesce(hash_at(i + 1) == x["h"], F.lit(False)) | (
            F.when(i > 0, hash_at(i - 1) == x["h"]).otherwise(F.lit(False))
        )
        return F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["i"]))

    def repeats(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            _bind(F.sort_array(placed), lambda ordered: _bind(twins(ordered), covered)),
        ).otherwise(F.lit(0))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
    )
    return F.when(F.size(hashes) > WINDOW, _bind(windows, repeats)).otherwise(F.lit(0))


def measures(text: Column) -> Column:
    """All measures of a text as one struct; a null text counts as empty and its ratios are null."""
    text = F.coalesce(text, F.lit(""))
    body = F.btrim(text, F.lit(SPACE))
    long = lambda c, name: c.cast("long").alias(name)
    words = F.when(F.length(body) > 0, F.split(body, SPACES)).otherwise(F.array().cast("array<string>"))
    lines = F.transform(
        F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0), lambda x: F.xxhash64(x)
    )
    counts = _bind(words, lambda w: F.struct(
        long(F.size(w), "n_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("stops"),
        long(_bind(F.transform(w, lambda x: F.xxhash64(x)), _repeat_words), "n_repeat_words"),
    ))
    line_counts = _bind(lines, lambda x: F.struct(F.size(x).alias("n"), long(F.size(x) - F.size(F.array_distinct(x)), "dup")))
    word_chars = F.length(_without(text, SPACE))
    symbols = F.length(text) - F.length(_without(text, SYMBOLS))

    def shares(c: Column, n: Column) -> Column:
        return F.struct(
            c["n_words"].alias("n_words"), long(word_chars, "word_chars"), long(symbols, "n_symbols"),
            n["dup"].alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
            F.try_divide(word_chars, c["n_words"]).alias("mean_word_chars"),
            F.try_divide(symbols, c["n_words"]).alias("symbols_per_word"),
            F.try_divide(c["stops"], c["n_words"]).alias("stop_word_share"),
            F.try_divide(n["dup"], n["n"]).alias("dup_line_share"),
            F.try_divide(c["n_repeat_words"], c["n_words"]).alias("repeat_word_share"),
        )

    return _bind(counts, lambda c: _bind(line_counts, lambda n: shares(c, n)))


def judged(text: Column, thresholds: tuple = THRESHOLDS) -> Column:
    """:func:`measures` with ``base_failed`` (too short or too repetitive) and ``kept``.

    The threshold table becomes one condition.  A measure that is null (no
    words, no lines) passes; such a text fails for its length anyway.
    """

    def decide(m: Column) -> Column:
        failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        kept = ~failed
        for name, least, most in thresholds:
            for bound, within in ((least, m[name] >= F.lit(least)), (most, m[name] <= F.lit(most))):
                if bound is not None:
                    kept &= F.coalesce(within, F.lit(True))
        return F.struct(m.alias("m"), failed.alias("base_failed"), kept.alias("kept"))

    return _bind(measures(text), decide)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every stored document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", judged(F.col("text")).alias("q")).select(
        "doc_id", "q.m.n_words", "q.m.word_chars", "q.m.n_symbols", "q.m.n_dup_lines", "q.m.n_repeat_words",
        "q.base_failed", "q.kept",
    )
