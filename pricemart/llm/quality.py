"""Document quality filtering by distribution divergence, using only built-in DataFrame functions.

Prose in a given language has a stable distribution of character classes and common words. Keyword
lists, leftover markup, all-caps text and repetitive text do not. Both histograms of a document are
compared with per-language references by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).

A word is a run of characters other than ASCII whitespace, with no normalization applied.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.operators.evaluation import pushdown_barrier, literal
from pricemart.operators.quantiles import (
    histogram,
    nearest_rank_percentile,
    with_cumulative_counts,
)

# A character belongs to the first class it matches. Frequent classes come first because each class
# is counted by removing its matches from the text left over by the previous ones.
CHARACTER_CLASSES = {
    "small_letters": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "spaces": r"[\x20\x09-\x0D]",
    "capitals": r"\p{L}",
    "stops": r"[.,]",
    "symbols": r"[#*$%&|<>]",
    "digits": r"\p{N}",
    "others": r"[\s\S]",
}
# Any prose may contain some digits, quotes and brackets, even if most texts in a corpus have none.
MIN_SHARES = {"digits": 0.015, "others": 0.01}
MAX_LANGUAGES = 1_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REFERENCES_SCHEMA = "array<struct<lang string, class_shares array<double>, word_shares map<string,double>>>"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated trigrams. The character and word histograms are
    checked only if the text has at least ``guard_chars`` characters or ``guard_words`` words,
    respectively. The maximum distances apply to very long texts; shorter ones get an extra tolerance
    of ``noise_allowance`` times the divergence expected from sampling noise at their size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    guard_chars: int = 200
    guard_words: int = 80
    max_class_distance: float = 0.195
    max_word_distance: float = 0.22
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions of character classes and common words."""

    lang: str
    class_shares: list[float]
    word_shares: dict[str, float]


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    min_texts: int = 5,
    rules: QualityRules = QualityRules(),
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` from all texts with at least ``rules.guard_chars`` characters.

    The corpus need not be clean: the shares are medians, so they are robust to low-quality and heavily
    duplicated texts. A null language is treated as ``und``. A language needs ``min_texts`` distinct
    texts, and a ``ValueError`` is raised if more than ``MAX_LANGUAGES`` languages qualify.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    texts = texts.where(F.length("text") >= rules.guard_chars)
    class_shares = _median_class_shares(texts, min_texts)
    word_shares = _median_word_shares(
        texts.where(F.col("lang").isin(*class_shares)), common_words
    )
    return [
        LanguageReference(lang, shares, word_shares[lang])
        for lang, shares in class_shares.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and pass/fail flags, computed row by row.

    * ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``#*$%&|<>``.
    * ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    * ``n_repeat_words`` counts the words in trigrams that occur more than once.
    * ``base_failed`` and ``kept`` are the pass/fail flags, and ``reason`` names the first failed rule.
    * ``class_distance`` and ``word_distance`` are measured against ``reference_lang``. This is the
      document's own language if it is within the thresholds, and otherwise the best match, so wrong or
      null labels are tolerated.

    A null text is treated as empty and fails the base rules. Without references, only the base rules
    apply. Duplicate rows and null ids are preserved.
    """
    metrics = _with_quality_metrics(
        docs.select(F.struct("doc_id").alias("row"), "lang", "text"), references, rules
    )
    return metrics.select("row.doc_id", *metrics.columns[1:])


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    metrics = _with_quality_metrics(
        docs.select(F.struct("*").alias("row"), "lang", "text"), references, rules
    )
    return (
        metrics.select("row", pushdown_barrier(F.col("kept")).alias("kept"))
        .where("kept")
        .select("row.*")
    )


def jensen_shannon(shares: Column, other_shares: Column) -> Column:
    """Return the Jensen-Shannon distance (square root of the divergence in bits) of two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, other_shares, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)


def _with_class_counts(texts: DataFrame) -> DataFrame:
    """Add ``n_chars`` and one count column per character class."""
    # Removing spaces first, without a regex, leaves far fewer runs of letters to match.
    counts = texts.selectExpr(
        "*", "length(text) AS n_chars", "replace(text, ' ') AS rest"
    )
    counts = counts.withColumn("unseen", F.length("rest")).withColumn(
        "blanks", F.expr("n_chars - unseen")
    )
    for name, pattern in CHARACTER_CLASSES.items():
        counts = (
            counts.withColumn("rest", F.regexp_replace("rest", f"{pattern}+", ""))
            .withColumn(name, F.col("unseen") - F.length("rest"))
            .withColumn("unseen", F.col("unseen") - F.col(name))
        )
    return counts.withColumn("spaces", F.expr("spaces + blanks")).drop(
        "rest", "unseen", "blanks"
    )


def _class_shares() -> Column:
    return F.array(
        *(F.col(name) / F.greatest("n_chars", F.lit(1)) for name in CHARACTER_CLASSES)
    )


def _median_class_shares(texts: DataFrame, min_texts: int) -> dict[str, list[float]]:
    """Return each character class's median share across distinct texts, normalized to sum to 1 per language."""
    shares = (
        _with_class_counts(texts)
        .select("lang", F.xxhash64("text"), "n_chars", *CHARACTER_CLASSES)
        .distinct()
        .select("lang", F.posexplode(_class_shares()).alias("class", "share"))
        .withColumn("share", F.round("share", 3))
    )
    keys = ["lang", "class"]
    medians = (
        with_cumulative_counts(histogram(shares, keys, "share"), keys, "share")
        .where(F.col("group_size") >= min_texts)
        .groupBy(*keys)
        .agg(nearest_rank_percentile("share", 50).alias("share"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("class", "share")))["share"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(medians) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    min_shares = [MIN_SHARES.get(name, 0.0) for name in CHARACTER_CLASSES]
    clamped = {
        lang: list(map(max, lang_shares, min_shares)) for lang, lang_shares in medians
    }
    return {
        lang: [share / sum(lang_shares) for share in lang_shares]
        for lang, lang_shares in clamped.items()
    }


def _median_word_shares(
    texts: DataFrame, common_words: int
) -> dict[str, dict[str, float]]:
    """Return the relative frequencies of each language's most common alphabetic words, of any length.

    Texts are hashed into three buckets, and the median of a word's three counts is used. All duplicates
    of a text fall in one bucket, so they cannot skew the median. The empty word holds the total count.
    """
    bucket_columns = [f"pile_{bucket}" for bucket in range(3)]
    occurrences = (
        texts.select(
            "lang",
            F.pmod(F.xxhash64("text"), F.lit(3)).alias("pile"),
            _words().alias("words"),
        )
        .selectExpr(
            "lang", "pile", "size(words) AS n_words", "array_append(words, '') AS words"
        )
        .select("lang", "pile", "n_words", F.explode_outer("words").alias("word"))
        .withColumn("weight", F.expr("if(word = '', n_words, 1)"))
    )
    counts = occurrences.groupBy("lang", "word").agg(
        *(
            F.expr(f"sum(if(pile = {bucket}, weight, 0)) AS {name}")
            for bucket, name in enumerate(bucket_columns)
        )
    )
    median = (
        sum(map(F.col, bucket_columns))
        - F.greatest(*bucket_columns)
        - F.least(*bucket_columns)
    )
    is_alphabetic = F.col("word").rlike(r"^[\p{L}\p{M}]*+\z")
    rank_window = Window.partitionBy("lang").orderBy(F.desc("usual"), "word")
    top_words = (
        counts.select("lang", "word", F.when(is_alphabetic, median).alias("usual"))
        .where("usual > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= common_words + 1)
        .withColumn("share", F.col("usual") / F.first("usual").over(rank_window))
        .where("place > 1")
    )
    shares: dict[str, dict[str, float]] = defaultdict(dict)
    for lang, word, share in sorted(
        top_words.select("lang", "word", "share").collect()
    ):
        shares[lang][word] = share
    return shares


def _with_repetition_counts(texts: DataFrame) -> DataFrame:
    """Add ``n_dup_lines`` and ``n_repeat_words`` in O(n log n) time for a text of any length.

    Each trigram is packed into a long with its hash in the high bits and its start index in the low
    bits, so sorting groups equal trigrams. The few with a duplicate hash are sorted again by their
    words to rule out hash collisions.
    """
    packed_hash_expr = "shiftleft(bigint(hash(word, get(words, start + 1), get(words, start + 2))), 32) | start"
    trigram_expr = "concat_ws(' ', words[start], words[start + 1], words[start + 2])"

    def select_duplicates(items: str, keys: str) -> str:
        return f"filter({items}, (_, i) -> {keys}[i] = get({keys}, i - 1) OR {keys}[i] = get({keys}, i + 1))"

    column_exprs = {
        "lines": f"filter(split(text, '\\n'), line -> line RLIKE r'{_WORD_PATTERN}')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "by_hash": f"sort_array(transform(words, (word, start) -> {packed_hash_expr}))",
        "hashes": "transform(by_hash, entry -> shiftright(entry, 32))",
        "suspects": f"transform({select_duplicates('by_hash', 'hashes')}, entry -> int(entry & {2**32 - 1}))",
        "by_words": f"""sort_array(transform(filter(suspects, start -> start < n_words - 2),
                                             start -> struct({trigram_expr} AS window, start AS start)))""",
        "windows": "transform(by_words, entry -> entry.window)",
        "starts": f"{select_duplicates('by_words', 'windows')}.start",
        "n_repeat_words": "size(array_distinct(flatten(transform(starts, i -> array(i, i + 1, i + 2)))))",
    }
    metrics = texts
    for name, expr in column_exprs.items():
        metrics = metrics.withColumn(name, F.expr(expr))
    return metrics.select(*texts.columns, "n_dup_lines", "n_repeat_words")


def _with_word_shares(
    texts: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Add ``word_shares``, a map of relative frequencies for the text's words found in any reference."""
    vocabulary = sorted(
        {word for reference in references for word in reference.word_shares}
    )
    shares_expr = "transform(present, word -> (size(common) - size(array_remove(common, word))) / n_words)"
    return (
        texts.withColumn(
            "common", F.filter("words", lambda word: word.isin(vocabulary))
        )
        .withColumn("present", F.array_distinct("common"))
        .withColumn("word_shares", F.expr(f"map_from_arrays(present, {shares_expr})"))
    )


def _best_reference_distances(references: Column, rules: QualityRules) -> Column:
    """Return the distances to the best-matching reference. An ``excess`` above 1 violates a threshold."""

    def append_remainder(shares: Column) -> Column:
        return F.array_append(shares, F.greatest(1 - _array_sum(shares), F.lit(0.0)))

    def compute_distances(reference: Column) -> Column:
        expected = reference["word_shares"]
        observed = F.transform(
            F.map_keys(expected),
            lambda word: F.coalesce(F.col("word_shares")[word], F.lit(0.0)),
        )
        return F.struct(
            reference["lang"].alias("reference_lang"),
            jensen_shannon(F.col("class_shares"), reference["class_shares"]).alias(
                "class_distance"
            ),
            jensen_shannon(
                append_remainder(observed), append_remainder(F.map_values(expected))
            ).alias("word_distance"),
            F.size(expected).alias("common_words"),
        )

    def normalize_distance(
        distance: Column,
        threshold: float,
        degrees_of_freedom: Column,
        size_column: str,
        min_size: int,
    ) -> Column:
        sampling_noise = degrees_of_freedom / (8 * math.log(2) * F.col(size_column))
        adjusted_threshold = F.sqrt(
            threshold**2 + rules.noise_allowance * sampling_noise
        )
        return F.when(
            F.col(size_column) >= max(min_size, 1), distance / adjusted_threshold
        ).otherwise(0.0)

    def score_fit(fit: Column) -> Column:
        class_dof = F.lit(len(CHARACTER_CLASSES) - 1)
        word_dof = fit["common_words"]
        class_ratio = normalize_distance(
            fit["class_distance"],
            rules.max_class_distance,
            class_dof,
            "n_chars",
            rules.guard_chars,
        )
        word_ratio = normalize_distance(
            fit["word_distance"],
            rules.max_word_distance,
            word_dof,
            "n_words",
            rules.guard_words,
        )
        max_ratio = F.greatest(class_ratio, word_ratio)
        return F.struct(
            max_ratio.alias("excess"), word_ratio.alias("word_excess"), fit.alias("to")
        )

    return F.array_min(
        F.transform(F.transform(references, compute_distances), score_fit)
    )


def _with_quality_metrics(
    texts: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> DataFrame:
    """Compute quality metrics and pass/fail flags from ``lang`` and ``text``, passing ``row`` through."""
    metrics = (
        texts.withColumn("text", F.coalesce("text", F.lit("")))
        .transform(_with_class_counts)
        .withColumns({"class_shares": _class_shares(), "words": _words()})
        .withColumn("n_words", F.size("words"))
        .transform(_with_repetition_counts)
        .transform(_with_word_shares, references)
    )
    reference_array = literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )
    declared_lang_fit = _best_reference_distances(
        F.filter(reference_array, lambda reference: reference["lang"] == F.col("lang")),
        rules,
    )
    fit = F.when(F.col("own_fit.excess") <= 1, F.col("own_fit")).otherwise(
        _best_reference_distances(reference_array, rules)
    )
    reason_expr = f"""
        CASE WHEN n_words < {rules.min_words} THEN 'too_short'
             WHEN 100L * n_repeat_words > {rules.max_repeat_percent}L * n_words THEN 'repetitive'
             WHEN fit.word_excess > 1 THEN 'unusual_words'
             WHEN fit.excess > 1 THEN 'unusual_characters' END"""
    return (
        metrics.withColumn("own_fit", declared_lang_fit)
        .withColumn("fit", fit)
        .withColumn("reason", F.expr(reason_expr))
        .selectExpr(
            "row",
            "bigint(n_words) AS n_words",
            "bigint(n_chars - spaces) AS word_chars",
            "bigint(symbols) AS n_symbols",
            "bigint(n_dup_lines) AS n_dup_lines",
            "bigint(n_repeat_words) AS n_repeat_words",
            "coalesce(reason IN ('too_short', 'repetitive'), false) AS base_failed",
            "reason IS NULL AS kept",
            "reason",
            "fit.to.reference_lang",
            "fit.to.class_distance",
            "fit.to.word_distance",
        )
    )
