"""Rule-based text quality: fixed rules, then robust multivariate outliers per language and source.

All of it is DataFrame expressions.  Texts that pass the fixed rules get a vector
of transformed statistics.  For each language and source the minimum covariance
determinant estimate finds the centre and spread of the tightest three quarters
of the vectors, drawn towards those of the language the more the fewer texts the
source has; texts whose Mahalanobis distance from it is beyond the cutoff are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored

LEAST_WORDS = 10
#: Largest share, in percent, of words inside five-word windows that occur again in the text.
REPEAT_PERCENT = 20
WINDOW_WORDS = 5
#: Share of a group's vectors that the estimate rests on, and how often the subset is refined.
SUBSET_SHARE, REFINEMENTS = 0.75, 3
#: A source's estimate is drawn towards its language's, which counts as so many texts.
LANGUAGE_TEXTS = 300
#: Squared distance beyond which a text is an outlier.
CUTOFF = 20.0
#: Words added to every text's length before rates are taken, so that few words give no extreme rate.
SMOOTHING_WORDS = 40
#: Statistics and the least spread of each, in its own unit; texts of one kind may not vary at all.
SPREADS = {
    "log_word_length": 0.06,
    "symbol_rate": 0.05,
    "capital_rate": 0.05,
    "punctuation_rate": 0.05,
    "duplicate_line_rate": 0.02,
    "repeat_rate": 0.05,
}
_BLANKS = " \t\n\x0b\x0c\r"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside a window of ``WINDOW_WORDS`` words that occurs twice or more in the array."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            def equal(p: Column, i: Column) -> Column:
                return F.coalesce(p["h"] == F.get(pairs, i)["h"], F.lit(False))

            again = F.filter(pairs, lambda p, i: equal(p, i - 1) | equal(p, i + 1))
            return F.array_sort(F.transform(again, lambda p: p["i"]))

        def length(at: Column) -> Column:
            reach = F.transform(at, lambda s, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - s, F.lit(WINDOW_WORDS))))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        slow = bound(ordered, lambda pairs: bound(starts(pairs), length))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(slow)

    places = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(bound(hashes, covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each text, its language and source, and whether the fixed rules reject it.

    A missing text counts as empty; it has no words and fails the rules.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def left_by(others: str) -> Column:
        return F.char_length(F.regexp_replace(text, others, "")).cast("long")

    counted = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs["lang"].cast("string"), F.lit("")).alias("lang"),
        F.coalesce(docs["source"].cast("string"), F.lit("")).alias("source"),
        bound(words, counts).alias("counts"),
        left_by(r"[^#*$%&|<>]+").alias("n_symbols"),
        left_by(r"[^\p{Lu}]+").alias("n_capitals"),
        left_by(r"[^!?.,;:]+").alias("n_punctuation"),
        bound(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    return counted.select("*", "counts.*").drop("counts").withColumn("base_failed", failed)


def statistic_vector(statistics: DataFrame) -> dict[str, Column]:
    """The transformed statistics, each in units of its least spread."""
    n = F.col("n_words") + SMOOTHING_WORDS
    chars = F.col("word_chars") + 5 * SMOOTHING_WORDS
    raw = {
        "log_word_length": F.log(chars / n),
        "symbol_rate": F.log1p(F.col("n_symbols") / n),
        "capital_rate": F.sqrt(F.col("n_capitals") / chars),
        "punctuation_rate": F.log1p(F.col("n_punctuation") / n),
        "duplicate_line_rate": F.log1p(F.col("n_dup_lines") / n),
        "repeat_rate": F.col("n_repeat_words") / n,
    }
    return {name: value / SPREADS[name] for name, value in raw.items()}


def spread_factors(moments: DataFrame, size: int) -> DataFrame:
    """Centre and Cholesky factor of each group's covariance, with the least spread added to it.

    ``moments`` has the means ``m<i>`` and mean products ``p<i>_<j>``.
    """
    out = moments
    for j in range(size):
        for i in range(j, size):
            value = F.col(f"p{j}_{i}") - F.col(f"m{j}") * F.col(f"m{i}") + (1.0 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            out = out.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l{j}_{j}"))
    return out.select("part", *(f"m{i}" for i in range(size)), *(f"l{i}_{j}" for i in range(size) for j in range(i + 1)))


def with_distance(vectors: DataFrame, estimates: DataFrame, size: int) -> DataFrame:
    """Vectors with their squared Mahalanobis distance ``d`` from their group's centre."""
    out = vectors.join(estimates, "part", "left")
    for i in range(size):
        value = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}_{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", value / F.col(f"l{i}_{i}"))
    distance = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, size)), F.col("z0") * F.col("z0"))
    return out.select(*vectors.columns, distance.alias("d"))


def drawn_to_language(averages: DataFrame) -> DataFrame:
    """Averages of each ``part`` of ``n`` texts, mixed with those of its language, which weigh ``LANGUAGE_TEXTS`` texts."""
    names = [name for name in averages.columns if name not in ("lang", "part", "n")]
    language = averages.groupBy("lang").agg(*((F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(f"{name}_lang") for name in names))
    mixed = ((F.col(name) * F.col("n") + F.col(f"{name}_lang") * LANGUAGE_TEXTS) / (F.col("n") + LANGUAGE_TEXTS) for name in names)
    return averages.join(language, "lang").select("part", *(value.alias(name) for name, value in zip(names, mixed, strict=True)))


def robust_estimates(vectors: DataFrame, size: int) -> DataFrame:
    """Minimum covariance determinant estimate per ``part``, a source within a ``lang``, from columns ``x0`` on.

    The first subset is the nearest to the medians; each refinement takes the
    vectors nearest to the last estimate.
    """
    centres = [F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"c{i}") for i in range(size)]
    medians = drawn_to_language(stored(vectors.groupBy("lang", "part").agg(F.count("*").alias("n"), *centres)))
    d = sum(((F.col(f"x{i}") - F.col(f"c{i}")) ** 2 for i in range(size)), F.lit(0.0))
    near = vectors.join(medians, "part").select(*vectors.columns, d.alias("d"))
    for refinement in range(REFINEMENTS):
        limits = near.groupBy("part").agg(F.percentile_approx("d", SUBSET_SHARE, 1000).alias("limit"))
        subset = near.join(limits, "part").where(F.col("d") <= F.col("limit"))
        moments = subset.groupBy("lang", "part").agg(
            F.count("*").alias("n"),
            *(F.avg(f"x{i}").alias(f"m{i}") for i in range(size)),
            *(F.avg(F.col(f"x{j}") * F.col(f"x{i}")).alias(f"p{j}_{i}") for j in range(size) for i in range(j, size)),
        )
        estimates = stored(spread_factors(drawn_to_language(stored(moments)), size))
        if refinement < REFINEMENTS - 1:
            near = with_distance(vectors, estimates, size)
    return estimates


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each document, one row each.

    ``kept`` is false if the fixed rules fail or the text is an outlier among the
    texts of its language and source; in a small source those of its language count more.
    Missing languages and sources are groups of their own; rows that repeat a ``doc_id``
    are judged like any other.
    """
    statistics = stored(text_statistics(docs))
    passed = ~F.col("base_failed")
    grouped = statistics.withColumn("part", F.to_json(F.struct("lang", "source")))
    values = list(statistic_vector(statistics).values())
    xs = [f"x{i}" for i in range(len(values))]
    vectors = grouped.withColumns(dict(zip(xs, values, strict=True)))
    estimates = robust_estimates(vectors.where(passed).select("lang", "part", *xs), len(xs))
    judged = with_distance(vectors, estimates, len(xs))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (passed & F.coalesce(F.col("d") <= CUTOFF, F.lit(True))).alias("kept"), F.col("d").alias("distance"),
    )
