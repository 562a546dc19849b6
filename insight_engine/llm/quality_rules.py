"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its signals (a share between 0 and 1)
exceeds a cutoff.  Cutoffs are not set by hand: for each stratum, candidate
cutoffs are tested from lenient to strict on documents labelled good, and only
those are eligible whose true rate of rejected good documents is proven, by an
exact binomial bound, to stay within the allowed risk.

The risk is divided over the rules.  The error probability is divided over
strata and rules; within one of them the tests stop at the first failure, which
needs no further correction.  So with probability ``1 - error`` no stratum
loses more than ``risk`` of its good documents.  Of the eligible cutoffs the
one that best separates bad from good documents is used.  A stratum with too few
labels to prove anything is left alone.

Everything runs in Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insight_engine.llm.stored_tables import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
CAPITALS = r"[\p{Lu}!]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

RULES = ("symbol_share", "capital_share", "duplicate_line_share")
CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02)
"""Candidate cutoffs, from lenient to strict."""

LOSS_WEIGHT = 10
"""Rejecting a share of the good documents counts as much as keeping ten times that share of the bad."""

TAIL_TERMS = 4096


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of five words occurring at least twice in the text.

    Runs are compared by 64-bit hashes.  Only texts with a repeated run are sorted.
    """
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, j: F.least(F.lit(WINDOW), p - F.get(places, j - 1)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_places(runs: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["run"] == b["run"], F.lit(False))

        def twice(ordered: Column) -> Column:
            return F.filter(ordered, lambda r, j: same(r, F.get(ordered, j - 1)) | same(r, F.get(ordered, j + 1)))

        ordered = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("place"))))
        return F.sort_array(F.transform(_with(ordered, twice), lambda r: r["place"]))

    def count(runs: Column) -> Column:
        return (F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0)
                .otherwise(_with(repeated_places(runs), covered)))

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_with(_with(hashes, runs), count))


def text_signals(docs: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` with counts over each whole text.

    Words are runs of characters other than ASCII white space.  A null text has
    no words.  ``n_dup_lines`` counts lines that hold a word and equal an earlier line.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.char_length(F.array_join(words, "")).alias("word_chars"),
                        _repeated_words(words).alias("n_repeat_words"))

    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines_of = _with(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                               (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counted = docs.select(*[c.alias(name) for name, c in keep.items()], _with(words, counts).alias("w"),
                          lines_of.alias("l"), _count(body, SYMBOLS).alias("n_symbols"),
                          _count(body, CAPITALS).alias("n_capitals"))
    return counted.select(*keep, *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
        "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_capitals")])


def base_failed() -> Column:
    """Too short, or mostly repetition: rejected whatever the labels say."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _shares() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {"symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
            "duplicate_line_share": share("n_dup_lines", "n_lines")}


def _log_factorial(n: Column) -> Column:
    """Stirling's series, moved up by eight so that small arguments are exact to about 1e-12."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    below = F.lit(1.0)
    for k in range(1, 9):
        below = below * (n + k)
    return series + 1 / (1260 * x * x * x * x * x) - F.log(below)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p); 1 at and above the mean, where nothing can be proven.

    Terms are added downwards from k.  Beyond ``TAIL_TERMS`` the rest is replaced
    by a geometric series above it, so the result is never too small.
    """
    odds = (1 - p) / p
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(
        F.lit(1 - p))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] * (k - j) / (n - k + j + 1) * odds
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    summed = F.aggregate(F.sequence(F.lit(0), F.least(k, F.lit(TAIL_TERMS)).cast("int")), start, add)
    ratio = k / (n - k + 1) * odds
    return F.when(k >= n * p, 1.0).otherwise(
        _with(summed, lambda s: F.exp(top) * (s["total"] + s["term"] * ratio / (1 - ratio))))


def certified_cutoffs(labelled: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The cutoff of each stratum and rule: ``stratum``, ``rule``, ``cutoff``.

    ``labelled`` has ``stratum``, ``good`` (1 or 0) and one column for each rule.
    Rows are first reduced to counts per stratum, rule and interval between
    cutoffs, so what follows is as small as the number of strata.
    """
    per_rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("share")) for r in RULES]))
    level = sum(((F.col("x.share") > c).cast("int") for c in CUTOFFS), F.lit(0))
    counts = (labelled.select("stratum", "good", per_rule.alias("x"))
              .groupBy("stratum", F.col("x.rule").alias("rule"), level.alias("level"))
              .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    tested = stored(counts, "rule-counts")
    strata = tested.select("stratum").distinct()
    one_rule = Window.partitionBy("stratum", "rule")
    steps = (tested.groupBy("stratum", "rule").agg(
                F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"),
                F.collect_list(F.struct("level", "good", "bad")).alias("levels"))
             .select("*", F.posexplode(F.array(*[F.lit(c) for c in CUTOFFS])).alias("step", "cutoff")))

    def rejected(kind: str) -> Column:
        above = F.filter("levels", lambda x: x["level"] >= len(CUTOFFS) - F.col("step"))
        return F.aggregate(above, F.lit(0).cast("long"), lambda total, x: total + x[kind])

    allowed = F.lit(error) / (len(RULES) * strata.agg(F.count(F.lit(1))).scalar())
    steps = steps.withColumns({"lost": rejected("good"), "caught": rejected("bad")})
    proven = (binomial_tail(F.col("lost").cast("double"), F.col("all_good").cast("double"), risk / len(RULES))
              <= allowed).cast("int")
    gain = (F.coalesce(F.try_divide(F.col("caught"), F.col("all_bad")), F.lit(0.0))
            - LOSS_WEIGHT * F.coalesce(F.try_divide(F.col("lost"), F.col("all_good")), F.lit(0.0)))
    return (steps.withColumn("proven", F.min(proven).over(one_rule.orderBy("step")))
            .where("proven = 1").withColumn("gain", gain).where("gain > 0")
            .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
          quality: str = "quality", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Signals and verdict for every document.

    Returns ``key``, the counts of ``text_signals``, ``base_failed``, ``kept`` and
    ``failed_rules`` (names of the learned rules that reject it).  ``labels`` holds
    ``key`` and ``quality`` (1 good, 0 bad; other values and nulls are ignored;
    of several labels for one key the lowest counts).  A null stratum is one of its own.  Repeated
    documents are judged one by one; other columns of ``docs`` are ignored.
    """
    signals = stored(text_signals(docs, text, {key: F.col(key), "stratum": F.coalesce(F.col(stratum).cast("string"),
                                                                                      F.lit(""))}), "signals")
    judged = signals.withColumns(_shares()).withColumn("base_failed", base_failed())
    marks = (labels.select(F.col(key), F.col(quality).cast("int").alias("good")).where("good in (0, 1)")
             .groupBy(key).agg(F.min("good").alias("good")))
    cutoffs = certified_cutoffs(judged.where("not base_failed").join(marks, key), risk, error)
    by_stratum = stored(cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
                                                       .alias("cutoffs")), "cutoffs")
    failed = F.array_compact(F.array(*[F.when(F.col(r) > F.col("cutoffs")[r], F.lit(r)) for r in RULES]))
    return (judged.join(by_stratum, "stratum", "left")
            .withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "failed_rules"))
