"""Rule-based text quality with thresholds that adapt to language and source.

Every text is measured: words and their letters, signs of markup, repeated
lines, words in repeated runs of three. Two fixed rules reject what is too short
or mostly repeats itself. For the rest, fixed cutoffs would misjudge whole
languages or sources, so each pair of language and source gets its own: a value
is out of line beyond the median by ``FENCE`` times the distance from the lower
quartile to the median. Both are untouched by bad texts until these are half of
a source. They come from mergeable quantile sketches, one per language and
source. Few documents say little about their source, so its limits are blended
with those of its whole language; their weight grows smoothly with the number of
documents and is a half at ``EVEN``.

Everything is DataFrame expressions. Texts are read once, the measures are
checkpointed (a few numbers a document), and only sketches of a few kilobytes
per task, language and source are shuffled, whatever the size of a source.

NULL and empty texts have no words and fail the fixed rules. A NULL language or
source is a group of its own. Repeated rows are judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.session import checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FENCE = 7.0  # for evenly spread values as far out as three times the quartiles' distance beyond the upper one
EVEN = 50
#: Shares judged per text, and the least distance from the median that counts as out of line.
SHARES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.2),
    "line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.3),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the measures of each text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select(
        "doc_id",
        "lang",
        "source",
        F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "").alias("words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("full_lines"),
    )
    counted = words.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.expr("aggregate(words, 0L, (sum, word) -> sum + length(word))").alias("word_chars"),
        F.size("full_lines").cast("long").alias("n_lines"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            """if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),
                i -> xxhash64(words[i], words[i + 1], words[i + 2])))"""
        ).alias("runs"),
    ).drop("words", "full_lines")
    return _with_repeated_words(counted)


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Replace ``runs``, hashes of the runs of three words, by the number of words in runs that occur twice or more.

    Runs are sorted by hash with their place in the low bits, so equal ones
    stand side by side; each repeated place then adds the words up to the next.
    """
    low = "(shiftleft(1L, length(bin(size(runs)))) - 1)"
    ordered = f"""if(size(array_distinct(runs)) = size(runs), array(),
        sort_array(transform(runs, (run, i) -> (run & ~{low}) | i)))"""
    run = f"runs[int(ordered[j] & {low})]"
    before, after = (f"runs[int(get(ordered, j {step} 1) & {low})]" for step in "-+")
    places = f"""if(size(ordered) = 0, array(), sort_array(transform(
        filter(sequence(0, size(ordered) - 1), j -> {run} = {before} or {run} = {after}),
        j -> int(ordered[j] & {low}))))"""
    words = "transform(places, (place, j) -> least(3, coalesce(get(places, j + 1) - place, 3)))"
    return (
        texts.withColumn("ordered", F.expr(ordered))
        .withColumn("places", F.expr(places))
        .withColumn("n_repeat_words", F.expr(f"aggregate({words}, 0L, (sum, count) -> sum + count)"))
        .drop("runs", "ordered", "places")
    )


def _fences(sketched: DataFrame, keys: list[str]) -> DataFrame:
    """Upper limits of each share for the groups of ``keys``, from their merged sketches."""
    merged = sketched.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), *(F.kll_merge_agg_double(name).alias(name) for name in SHARES)
    )
    limits = []
    for name, (_, least) in SHARES.items():
        low, middle = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5))
        limits.append((middle + F.greatest(FENCE * (middle - low), F.lit(least))).alias(f"{name}_limit"))
    return merged.select(*keys, "documents", *limits)


def judged(docs: DataFrame) -> DataFrame:
    """The measures of each text with the verdicts ``base_failed`` and ``kept``."""
    checkpoint_dir(docs.sparkSession)
    shares = [F.expr(share).alias(name) for name, (share, _) in SHARES.items()]
    texts = measured(docs).select("*", *shares).checkpoint()
    sketched = texts.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *(F.kll_sketch_agg_double(name).alias(name) for name in SHARES)
    ).checkpoint()
    own = _fences(sketched, ["lang", "source"]).alias("own")
    wide = _fences(sketched, ["lang"]).alias("wide")
    weight = F.pow("own.documents", F.lit(2)) / (F.pow("own.documents", F.lit(2)) + EVEN**2)
    limits = own.join(wide, F.col("own.lang").eqNullSafe(F.col("wide.lang"))).select(
        F.col("own.lang").alias("of_lang"),
        F.col("own.source").alias("of_source"),
        *(
            (weight * F.col(f"own.{name}_limit") + (1 - weight) * F.col(f"wide.{name}_limit")).alias(f"{name}_limit")
            for name in SHARES
        ),
    )
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    in_line = F.expr(" and ".join(f"{name} <= {name}_limit" for name in SHARES))
    return texts.join(
        limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    ).select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & in_line).alias("kept"))


def judge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of every document."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))
