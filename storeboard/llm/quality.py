"""Quality rules with thresholds that follow each language and source.

Measures of every text (symbols per word, letters per word, shouting, repeated lines)
are summarised in KLL quantile sketches for each language and source.  Sketches merge,
so a small source borrows the sketch of its language, and a small language that of all
documents.  A document is dropped when a measure lies far outside the usual range of
its own kind, which a fixed cutoff for all languages and sources can't express.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeboard.llm.tables import store

SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Distance from the median at which a value counts as unusual where a measure has no spread.
MEASURES = {"symbols_per_word": 0.1, "letters_per_word": 1.5, "capitals_share": 0.2, "repeated_lines_share": 0.5}
#: How many times as far as the other tail a tail of usual values can reach.
MOST_SKEW = 3


def occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def counted(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of column ``text``; the text itself goes."""
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    words = words.withColumns({"n_words": F.size("words").cast("long"), "hashes": F.transform("words", lambda word: F.xxhash64(word))})
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    counts = words.withColumn("lines", lines).withColumn(
        "windows",
        F.when(F.col("n_words") > WINDOW, F.transform(F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))),
    )
    counts = counts.select(
        *(c for c in docs.columns if c != "text"), "n_words", "windows",
        (F.length(text) - occurrences(text, SPACES)).cast("long").alias("word_chars"),
        occurrences(text, SYMBOLS).cast("long").alias("n_symbols"),
        occurrences(text, CAPITALS).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    # Windows in order of their hash stand beside their equals; most texts repeat none and skip this.
    numbered = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    counts = counts.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(numbered)))
    none = F.array().cast("array<int>")
    both = F.zip_with(
        F.slice("ordered", F.lit(1), F.size("ordered") - 1), F.slice("ordered", F.lit(2), F.size("ordered") - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none),
    )
    repeats = counts.withColumn("at", F.when(F.col("ordered").isNotNull(), F.sort_array(F.array_distinct(F.flatten(both)))))
    steps = F.zip_with(F.slice("at", F.lit(1), F.size("at") - 1), F.slice("at", F.lit(2), F.size("at") - 1), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.when(F.col("at").isNotNull(), F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)).otherwise(0)
    return repeats.withColumn("n_repeat_words", covered.cast("long")).drop("windows", "ordered", "at")


def usual_ranges(measured: DataFrame, least_docs: int, spread: float) -> DataFrame:
    """(lang, source, range_...): the usual values of each measure for every kind of document."""
    sketch = lambda agg, c: agg(c).alias(c)
    own = store(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(sketch(F.kll_sketch_agg_double, c) for c in MEASURES)), "sketches")
    by_lang = own.groupBy(F.col("lang").alias("l")).agg(F.sum("n").alias("n_lang"), *(F.kll_merge_agg_double(c).alias(f"{c}_lang") for c in MEASURES))
    overall = own.agg(*(F.kll_merge_agg_double(c).alias(f"{c}_all") for c in MEASURES))
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(overall))  # one row

    def usual(c: str) -> Column:
        best = F.when(F.col("n") >= least_docs, F.col(c)).when(F.col("n_lang") >= least_docs, F.col(f"{c}_lang")).otherwise(F.col(f"{c}_all"))
        low, middle, high = (F.kll_sketch_get_quantile_double(best, F.lit(q)) for q in (0.1, 0.5, 0.9))
        below, above = middle - low, high - middle

        def reach(own: Column, other: Column) -> Column:
            tail = F.least(own, MOST_SKEW * other)  # junk can pull one tail far out
            return F.when(tail > 0, spread * tail).otherwise(MEASURES[c])

        return F.struct((middle - reach(below, above)).alias("low"), (middle + reach(above, below)).alias("high")).alias(f"range_{c}")

    return joined.select(F.col("lang").alias("l"), F.col("source").alias("s"), *map(usual, MEASURES))


def judged(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_words: int = 20, most_repeated: int = 30, least_docs: int = 100, spread: float = 6.0,
) -> DataFrame:
    """Counts and verdict for every document.

    Returns one row per input row: the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or
    more than ``most_repeated`` percent of them in repeated runs of eight), ``kept``, and the
    measures.  ``kept`` is false for documents that fail the base rules and for those with a
    measure outside the usual range.  Each end of that range lies ``spread`` times as far from
    the median as the outer decile on its side, counted as at most ``MOST_SKEW`` times as far
    as the other one.  Only where a decile equals the median is the distance a fixed one.

    Null and empty texts have no words and fail.  A null language or source is a kind of its
    own.  Rows that repeat an id are judged one by one.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    measured = counted(docs).withColumns({
        "base_failed": failed,
        "symbols_per_word": share("n_symbols", "n_words"), "letters_per_word": share("word_chars", "n_words"),
        "capitals_share": share("n_capitals", "word_chars"), "repeated_lines_share": share("n_dup_lines", "n_lines"),
    })
    measured = store(measured, "measures")
    ranges = usual_ranges(measured.filter("not base_failed"), least_docs, spread)
    joined = measured.join(ranges, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    usual = F.lit(True)
    for c in MEASURES:
        usual &= F.col(c).between(F.col(f"range_{c}.low"), F.col(f"range_{c}.high"))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(False))
    return joined.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), *MEASURES)
