"""Keyword severity rules and parsing of language-model severity replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.jsonfn import with_strict_object

# Description keywords that raise the score to 4 (substring match, lower case).
URGENT_WORDS = ("emergency", "danger", "injury", "blocked", "flooding", "burst")
# Description keywords that set the score to 2, overriding the urgent words.
MINOR_WORDS = ("minor", "small", "cosmetic", "slight")
# Categories whose score is raised to at least 4, and the one capped at 3.
RAISED_CATEGORIES = ("burst_pipe", "flooding")
CAPPED_CATEGORY = "illegal_dumping"

FALLBACK_REASON = "Rule-based fallback scoring"
FALLBACK_FACTORS = '["keyword_matching"]'


def _any_substring(text: Column, words: tuple[str, ...]) -> Column:
    cond = None
    for w in words:
        part = text.contains(w)
        cond = part if cond is None else (cond | part)
    return cond


def rule_score(description: Column, category: Column) -> Column:
    """Struct ``(score INT, confidence DOUBLE)`` from keywords and category.

    Start at 3 / 0.6; an urgent word gives 4 / 0.7; a minor word then gives
    2 / 0.7 whatever came before; burst pipes and flooding are raised to at
    least 4 and illegal dumping capped at 3, confidence unchanged.
    """
    text = F.lower(F.coalesce(description, F.lit("")))
    urgent, minor = _any_substring(text, URGENT_WORDS), _any_substring(text, MINOR_WORDS)
    score = F.when(minor, F.lit(2)).when(urgent, F.lit(4)).otherwise(F.lit(3))
    conf = F.when(minor | urgent, F.lit(0.7)).otherwise(F.lit(0.6))
    score = (
        F.when(category.isin(*RAISED_CATEGORIES), F.greatest(score, F.lit(4)))
        .when(category == F.lit(CAPPED_CATEGORY), F.least(score, F.lit(3)))
        .otherwise(score)
    )
    return F.struct(score.cast("int").alias("score"), conf.alias("confidence"))


_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_number(schema: Column) -> Column:
    return schema.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | schema.startswith("DECIMAL")


def parse_reply(v: Column) -> Column:
    """Struct of a usable model reply, or NULL when the reply is unusable.

    ``v`` is the reply as a strict JSON object (see
    :func:`civicflow.functions.jsonfn.with_strict_object`): NULL unless the
    text, apart from surrounding white space, is exactly one JSON object.
    Usable means ``score`` is a JSON integer 1-5, ``confidence`` a JSON
    number in [0, 1], ``reason`` a string and ``key_factors`` an array of
    strings.
    """
    score_v = F.try_variant_get(v, "$.score", "variant")
    conf_v = F.try_variant_get(v, "$.confidence", "variant")
    reason_v = F.try_variant_get(v, "$.reason", "variant")
    factors_v = F.try_variant_get(v, "$.key_factors", "variant")
    score = F.try_variant_get(score_v, "$", "int")
    conf = F.try_variant_get(conf_v, "$", "double")
    factors_type = F.schema_of_variant(factors_v)
    usable = (
        v.isNotNull()
        & F.coalesce(F.schema_of_variant(score_v).isin(*_INTEGER_TYPES), F.lit(False))
        & F.coalesce(score.between(1, 5), F.lit(False))
        & F.coalesce(_is_number(F.schema_of_variant(conf_v)), F.lit(False))
        & F.coalesce(conf.between(0.0, 1.0), F.lit(False))
        & F.coalesce(F.schema_of_variant(reason_v) == "STRING", F.lit(False))
        & F.coalesce(factors_type.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
        & ~F.coalesce(F.exists(F.try_variant_get(factors_v, "$", "array<string>"), F.isnull), F.lit(True))
    )
    parsed = F.struct(
        score.alias("score"), conf.alias("confidence"),
        F.try_variant_get(reason_v, "$", "string").alias("reason"),
        F.to_json(factors_v).alias("key_factors"),
    )
    return F.when(usable, parsed)


def with_severity(df, raw_col: str = "raw", description_col: str = "description", category_col: str = "category"):
    """``df`` plus struct column ``severity``: the model reply when usable, else the keyword rules."""
    staged = with_strict_object(df, raw_col, "_reply_v").withColumn("_reply", parse_reply(F.col("_reply_v")))
    return staged.withColumn(
        "severity", severity_from_reply(F.col("_reply"), F.col(description_col), F.col(category_col))
    ).drop("_reply_v", "_reply")


def severity_from_reply(reply: Column, description: Column, category: Column) -> Column:
    """Struct ``(score, confidence, reason, key_factors, source)``.

    ``reply`` is the :func:`parse_reply` struct: the model's values when it
    is not NULL (source ``model``), else the keyword rules (source ``rules``).
    """
    rules = rule_score(description, category)
    use = reply.isNotNull()
    return F.struct(
        F.when(use, reply["score"]).otherwise(rules["score"]).alias("score"),
        F.when(use, reply["confidence"]).otherwise(rules["confidence"]).alias("confidence"),
        F.when(use, reply["reason"]).otherwise(F.lit(FALLBACK_REASON)).alias("reason"),
        F.when(use, reply["key_factors"]).otherwise(F.lit(FALLBACK_FACTORS)).alias("key_factors"),
        F.when(use, F.lit("model")).otherwise(F.lit("rules")).alias("source"),
    )
