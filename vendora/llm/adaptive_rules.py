"""Quality rules whose limits follow each language and source.

Limits come from quantile sketches of the measures of all documents that pass
the base rules. Sketches merge, so a source's limits lean on those of its whole
language, the more so the smaller its share of it, and each limit is one row per
group however many documents the group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that mark markup and debris rather than prose.
SYMBOLS = "#*$%&|<>"
SPACE = r"[\x20\x09-\x0D]"
#: How far above a quantile of its group a share may lie: the quantile, and that many times its distance from the median.
#: Debris can make up a tenth of a source, so the first quantile lies well below that; the others are taken once it is gone.
SHARES = {"symbol_share": (0.8, 2.0), "capital_share": (0.99, 1.0), "repeat_share": (0.99, 1.0), "dup_line_share": (0.99, 1.0)}
#: Added to every limit, so that a single odd character in a clean group passes.
FLOOR = 0.01
#: A source with this share of its language's documents counts as much as the language in its limits.
EVEN_SHARE = 0.05
#: Values held by a sketch, about: quantiles are exact for smaller groups.
SKETCH = 1000


def with_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add counts of words, word characters, symbols, repeated lines and repeated three-word windows.

    NULL texts count as empty. Repeated windows are found by a 64-bit hash of
    the words, within one text only. Other columns are kept; those called like
    a measure are replaced.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    counted = F.get(
        F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words"))), F.lit(0)
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))
    bare = F.translate(text, " \t\n\x0b\f\r", "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    measures = {
        "n_words": F.lit(None),
        "word_chars": F.length(bare),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": repeated_lines,
        "n_capitals": capitals,
        "n_lines": F.length(text) - F.length(F.translate(text, "\n", "")) + 1,
        "n_repeat_words": F.lit(None),
    }
    kept = [c for c in docs.columns if c not in measures]
    # Numbered, so that no input name can clash with those used here.
    measured = docs.select(
        *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)],
        counted.alias("counted"),
        *[value.cast("long").alias(name) for name, value in measures.items()],
    )
    measured = measured.withColumns({c: F.col(f"counted.{c}").cast("long") for c in ("n_words", "n_repeat_words")})
    return measured.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)], *measures)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    keys = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), _window_keys)
    return F.get(F.transform(keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), _covered(k)).otherwise(0)), F.lit(0))


def _window_keys(h: Column) -> Column:
    starts = F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))


def _covered(keys: Column) -> Column:
    """Sort windows by key to find equal neighbours, then add up what their places cover."""
    ordered = F.array(F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i")))))

    def repeated(s: Column) -> Column:
        same = lambda x, other: F.coalesce(x["k"] == F.get(s, other)["k"], F.lit(False))
        return F.array_sort(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def cover(p: Column) -> Column:
        steps = F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.get(F.transform(F.transform(ordered, repeated), cover), F.lit(0))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed base rules and by the limits of its language and source.

    ``docs`` has doc_id, text, lang and source; NULL languages and sources are
    groups of their own. Shares of symbols come first; the limits of the other
    shares are learned from the documents that pass. Limits depend on how values
    are distributed, not on how many there are, so a table and two copies of it
    are judged alike. Returns doc_id, lang, source, the measures,
    ``base_failed`` and ``kept``. Empty and NULL texts fail the base rules.
    """
    few = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    judged = (
        with_measures(docs.select("doc_id", "text", "lang", "source"))
        .drop("text")
        .withColumn("base_failed", few)
        .withColumn("symbol_share", part("n_symbols", "word_chars"))
        .withColumn("capital_share", part("n_capitals", "word_chars"))
        .withColumn("repeat_share", part("n_repeat_words", "n_words"))
        .withColumn("dup_line_share", part("n_dup_lines", "n_lines"))
        .withColumn("kept", ~F.col("base_failed"))
        .checkpoint()
    )
    first, *others = SHARES
    return _within_limits(_within_limits(judged, [first]), others)


def _within_limits(judged: DataFrame, shares: list[str]) -> DataFrame:
    """Keep only kept documents whose shares pass the limits that the kept ones set."""
    found = limits(judged.where("kept"), shares).alias("l")
    joined = judged.alias("m").join(found, F.expr("m.lang <=> l.lang and m.source <=> l.source"), "left")
    fine = F.col("m.kept")
    for share in shares:
        fine = fine & (F.col(f"m.{share}") <= F.col(f"l.{share}"))
    return joined.select(*[F.col(f"m.{c}") for c in judged.columns if c != "kept"], F.coalesce(fine, F.lit(False)).alias("kept"))


def limits(measured: DataFrame, shares: list[str]) -> DataFrame:
    """One row per language and source with the highest passing value of each share."""
    sketches = [F.kll_sketch_agg_double(s, F.lit(SKETCH)).alias(s) for s in shares]
    by_source = measured.groupBy("lang", "source").agg(F.count("*").alias("rows"), *sketches)
    merged = [F.kll_merge_agg_double(s, F.lit(SKETCH)).alias(s) for s in shares]
    by_lang = by_source.groupBy("lang").agg(F.sum("rows").alias("rows"), *merged)
    both = by_source.alias("s").join(by_lang.alias("g"), F.expr("s.lang <=> g.lang"))
    own = F.col("s.rows") / (F.col("s.rows") + EVEN_SHARE * F.col("g.rows"))
    found = []
    for share in shares:
        quantile, times = SHARES[share]
        median, upper = (
            own * F.kll_sketch_get_quantile_double(f"s.{share}", F.lit(q))
            + (1 - own) * F.kll_sketch_get_quantile_double(f"g.{share}", F.lit(q))
            for q in (0.5, quantile)
        )
        found.append((upper + (upper - median) * times + FLOOR).alias(share))
    return both.select("s.lang", "s.source", *found)
