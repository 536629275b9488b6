"""Language-model scoring with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Texts are tokenized by splitting on ASCII whitespace, lowercasing ASCII letters and appending an end
token. The root predicts a token from its add-one smoothed count. Every other state is a context of the
last few tokens, kept only if its distribution diverges significantly from that of its suffix. A state
discounts the counts of the tokens it has explicit entries for and backs off to its suffix with the
remaining probability mass. Each token is scored by the longest state that is a suffix of its history.

The tree grows with the corpus, so it is counted, pruned and stored as a distributed table of phrases. A
phrase is an n-gram: a token preceded by a context of ``depth`` tokens. Each stores its lift, the change in
log10 probability relative to its suffix, so a text's score is a sum over its phrases. Frequent phrases are
aggregated within each task and broadcast. The rest are bucketed by their shortest rare suffix, so only one
phrase per token is shuffled across all depths, and each bucket holds complete subtrees.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricemart.llm.phrases import (
    BLOCK_SCHEMA,
    LITERAL_CODE,
    Frequent,
    PhraseBlock,
    Phrases,
    representative_indices,
    extend_phrase_ids,
    read_tallies,
    suffix_ids,
    sum_by_key,
    aggregate_tallies,
    partition_tallies,
)
from pricemart.llm.words import split_words_with_boundaries
from pricemart.llm.workers import BATCH_BYTES, map_batches, map_texts
from pricemart.operators.evaluation import (
    materialize,
    materialized,
    shuffle_cleanup,
    union_all,
)

# The phrases to broadcast are selected from a sample, then counted over the full corpus like any other.
# These settings only control how the work is partitioned; they do not affect scores.
_SAMPLE_BYTES = 16 * 2**20
_BROADCAST_SHARE = 2e-6
_BROADCAST_BYTES = 64
_TOKEN_BYTES = 6
_BUCKET_BYTES = 5 * 2**20
_SCORING_PASSES = 2


@dataclass(frozen=True)
class GrowthConfig:
    """Hyperparameters that control tree growth.

    A context has up to ``max_depth`` tokens and an explicit entry for every token that follows it at least
    twice. It becomes a state if its count times its Kullback-Leibler divergence exceeds ``min_gain`` nats
    per entry.

    Two thresholds, both fractions of the total token count, prune the tree further: a context's count must
    reach ``min_context_share``, and an entry's count must reach ``min_listed_share``.
    """

    max_depth: int = 3
    min_context_share: float = 0.0
    min_listed_share: float = 0.0
    min_gain: float = 1.0
    discount: float = 0.75


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. ``phrases`` holds blocks of rare phrases with their unigram count and log10 lift.

    ``terms`` holds the same two values for each ``frequent`` node, summed over the node and its suffixes.
    """

    phrases: DataFrame
    train_tokens: int
    vocabulary_size: int
    frequent: Frequent
    terms: np.ndarray

    @property
    def smoothed_total(self) -> int:
        """The denominator for add-one smoothing at the root; all unseen words share one extra vocabulary entry."""
        return self.train_tokens + self.vocabulary_size + 1


def fit_suffix_tree(
    docs: DataFrame, config: GrowthConfig = GrowthConfig()
) -> SuffixTree:
    """Fit a tree on the full ``text`` of every row, with one shuffle to count phrases and smaller ones to build it.

    A null text is treated as empty and contributes only its end token. Duplicate rows are all counted. An
    empty table yields a tree that treats every token as the unseen word, with probability 1.
    """
    texts = docs.select("text")
    broadcast = docs.sparkSession.sparkContext.broadcast
    with shuffle_cleanup(docs.sparkSession), ExitStack() as stack:
        frequent = _find_frequent_phrases(texts, config.max_depth + 1)
        frequent_bc = broadcast(frequent)
        windows = map_texts(
            texts,
            lambda batch: _blocks_to_columns(
                _training_windows(batch, frequent_bc.value)
            ),
            BLOCK_SCHEMA,
        )
        with materialized(
            _transform_buckets(
                windows, lambda bucket: _count_rare_phrases(bucket, frequent_bc.value)
            )
        ) as counted:
            match_counts, rare_word_counts = _node_totals(counted, frequent, 2)
            counts = _subtree_totals(match_counts, frequent)
            num_tokens = int(counts[0])
            vocabulary_size = len(frequent.words) + int(rare_word_counts[0])
            counts[0] += vocabulary_size + 1
            builder = _TreeBuilder(frequent, counts, num_tokens, config)
            builder_bc = broadcast(builder)

            by_context = _transform_phrases(
                counted, lambda batch: builder_bc.value.to_contexts(batch)
            )
            pruned = _transform_buckets(
                by_context, lambda bucket: builder_bc.value.branches(bucket)
            )
            rare_states = stack.enter_context(materialized(pruned))
            terms, shifts = builder.trunk(_node_totals(rare_states, frequent, 5))
            shifts_bc = broadcast(shifts)
            rare_entries = _transform_phrases(
                counted, lambda batch: builder_bc.value.twigs(batch, shifts_bc.value)
            )
            lifts = rare_states.where("bucket >= 0").union(
                stack.enter_context(materialized(rare_entries))
            )
        phrases = materialize(
            _transform_buckets(lifts, lambda bucket: builder_bc.value.merged(bucket))
        )
    return SuffixTree(phrases, num_tokens, vocabulary_size, frequent, terms)


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score each document, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_known`` counts tokens seen in training. ``base_score`` is the text's log10 probability under the root
    alone, and ``score`` under the full tree. A null text is treated as empty; duplicate rows and null ids each
    get their own result. Large tables are scored in passes, each freeing its temporary files before the next.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((tree.frequent, tree.terms))
    total_bytes = _corpus_bytes(docs)
    num_passes = _SCORING_PASSES if total_bytes > _SAMPLE_BYTES else 1
    num_buckets = math.ceil(total_bytes / num_passes / _BUCKET_BYTES)
    # If the tree is much smaller than the input, salt and replicate its buckets to keep each group small.
    num_replicas = math.ceil(num_buckets / tree.frequent.buckets)
    replicated_phrases = tree.phrases.withColumn(
        "copy", F.expr(f"explode(sequence(0, {num_replicas - 1}))")
    )
    sum_columns = ("n_tokens", "n_known", "log_counts", "lift")
    schema = ", ".join(["position long", *(f"{name} double" for name in sum_columns)])

    def compute_totals(df: DataFrame) -> DataFrame:
        with materialized(
            df.withColumn("position", F.monotonically_increasing_id())
        ) as indexed:
            texts = indexed.drop("doc_id")
            lookups = map_batches(
                texts,
                lambda batch: _blocks_to_columns(
                    _scored_windows(batch, *model_bc.value)
                ),
                BLOCK_SCHEMA,
            )
            combined = lookups.withColumn(
                "copy", F.pmod(F.hash("packed"), F.lit(num_replicas))
            ).union(replicated_phrases)
            partials = _apply_by_key(
                combined,
                ["bucket", "copy"],
                lambda group: _route_partial_scores(group, num_buckets),
                BLOCK_SCHEMA,
            )
            totals = _apply_by_key(partials, ["bucket"], read_tallies, schema)
            return materialize(totals.join(indexed.drop("text"), "position"))

    with shuffle_cleanup(docs.sparkSession):
        inputs = docs.select("doc_id", "text")
        pass_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_passes))
        scored = union_all(
            [compute_totals(inputs.where(pass_id == i)) for i in range(num_passes)]
        )
    base_expr = f"log_counts - n_tokens * log10({tree.smoothed_total})"
    score_exprs = [f"{base_expr} AS base_score", f"{base_expr} + lift AS score"]
    return scored.selectExpr(
        "doc_id",
        "bigint(n_tokens) AS n_tokens",
        "bigint(n_known) AS n_known",
        *score_exprs,
    )


def _corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per end token, with a minimum of 1."""
    return docs.selectExpr("sum(coalesce(octet_length(text), 0) + 1L)").first()[0] or 1


def _blocks_to_columns(blocks: Iterable[PhraseBlock]) -> list:
    return list(map(list, zip(*blocks))) or [[] for _ in BLOCK_SCHEMA.split(",")]


def _apply_by_key(
    blocks: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    """Shuffle blocks by ``keys`` and apply ``func`` to each group to produce the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return blocks.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), schema=arrow_schema), schema
    )


def _map_blocks(blocks: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to small batches of blocks, without a shuffle, to produce the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 16):
                yield pa.record_batch(func(batch.slice(start, 16)), schema=arrow_schema)

    return blocks.mapInArrow(map_partition, schema)


def _transform_buckets(
    blocks: DataFrame, func: Callable[[Phrases], Iterable[PhraseBlock]]
) -> DataFrame:
    """Apply ``func`` to all phrases in each bucket. Tally blocks (partial sums) pass through unchanged."""

    def transform_bucket(group: pa.Table) -> list:
        return (
            group.columns
            if group["bucket"][0].as_py() < 0
            else _blocks_to_columns(func(Phrases.unpack(group)))
        )

    return _apply_by_key(blocks, ["bucket"], transform_bucket, BLOCK_SCHEMA)


def _transform_phrases(
    blocks: DataFrame, func: Callable[[Phrases], Iterable[PhraseBlock]]
) -> DataFrame:
    """Apply ``func`` to phrase blocks without a shuffle. It must process each phrase independently."""
    return _map_blocks(
        blocks.where("bucket >= 0"),
        lambda batch: _blocks_to_columns(func(Phrases.unpack(batch))),
        BLOCK_SCHEMA,
    )


def _node_totals(blocks: DataFrame, frequent: Frequent, columns: int) -> np.ndarray:
    """Sum the tally blocks by node, returning one row of per-node totals for each tally column."""
    sum_columns = [f"sum_{i}" for i in range(columns)]
    schema = ", ".join(["node long", *(f"{name} double" for name in sum_columns)])
    aggregated = (
        _map_blocks(blocks.where("bucket < 0"), read_tallies, schema)
        .groupBy("node")
        .sum(*sum_columns)
    )
    nodes, *sums = (column.to_numpy() for column in aggregated.toArrow().columns)
    totals = np.zeros((columns, len(frequent.codes)))
    totals[:, nodes] = sums
    return totals


def _subtree_totals(totals: np.ndarray, frequent: Frequent) -> np.ndarray:
    """Roll up totals so that each node includes its descendants, the longer nodes it is a suffix of."""
    totals = totals.copy()
    suffixes = frequent.suffixes
    for level in reversed(frequent.levels):
        np.add.at(totals, suffixes[level], totals[level])
    return totals


def _find_frequent_phrases(texts: DataFrame, window_size: int) -> Frequent:
    """Select the phrases to broadcast: at most about ``1 / _BROADCAST_SHARE`` per depth, fewer if they are long."""
    total_bytes = _corpus_bytes(texts)
    sample_bytes = min(total_bytes, _SAMPLE_BYTES)
    min_count = max(2, _BROADCAST_SHARE * sample_bytes / _TOKEN_BYTES)
    num_tasks = math.ceil(sample_bytes / BATCH_BYTES)
    with materialized(
        texts.sample(sample_bytes / total_bytes, seed=0).repartition(num_tasks)
    ) as sample:
        word_counts = _sum_phrase_counts(
            map_texts(sample, _count_words, "phrase string, count long")
        )
        frequent_words = word_counts.where(
            f"count >= {min_count} * (1 + octet_length(phrase) div {_BROADCAST_BYTES})"
        )
        words = (
            frequent_words.orderBy(F.desc("count"), "phrase")
            .limit(LITERAL_CODE - 1)
            .toArrow()["phrase"]
        )
        num_buckets = math.ceil(total_bytes / _BUCKET_BYTES)
        frequent = Frequent.of_words(
            words.combine_chunks().cast(pa.string()), window_size, num_buckets
        )
        frequent_bc = texts.sparkSession.sparkContext.broadcast(frequent)
        counts = map_texts(
            sample,
            lambda batch: _count_repeated_phrases(batch, frequent_bc.value),
            "phrase binary, count long",
        )
        phrases = (
            _sum_phrase_counts(counts)
            .where(F.col("count") >= min_count)
            .select("phrase")
            .toArrow()["phrase"]
        )
    codes = np.frombuffer(b"".join(sorted(phrases.to_pylist())), np.int32).reshape(
        -1, window_size
    )
    for length in range(2, window_size + 1):
        frequent = frequent.extended(codes[np.count_nonzero(codes, axis=1) == length])
    return frequent


def _sum_phrase_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("phrase").agg(F.sum("count").alias("count"))


def _count_words(texts: pa.Array) -> list:
    tokens, offsets = split_words_with_boundaries(pc.ascii_lower(texts))
    return [
        tokens.dictionary,
        np.bincount(np.delete(tokens.indices.to_numpy(), offsets[:-1])),
    ]


def _count_repeated_phrases(texts: pa.Array, words: Frequent) -> list:
    """Count the multi-word phrases that contain only frequent words and occur more than once in the batch."""
    windows, _ = words.windows(texts)
    counted = _count_window_phrases(windows)
    counted = counted.where(
        (counted.depths > 0) & (counted.codes < LITERAL_CODE).all(axis=1)
    )
    return [list(map(bytes, counted.codes)), counted.values[:, 0].astype(np.int64)]


def _count_window_phrases(windows: Phrases) -> Phrases:
    """Return the unigrams and repeated phrases that end the windows, each with its count and its suffix's count."""
    rows = np.arange(len(windows.codes))
    ids = windows.codes[:, 0].astype(np.int64)
    codes = []
    values = []
    suffixes = np.zeros(len(ids), np.int8)
    counts = np.zeros(1)
    for depth, column in enumerate(windows.codes.T):
        if depth:
            # A phrase can only be repeated if its suffix is.
            tokens = column[rows]
            extendable = np.flatnonzero((counts > 1)[ids] & (tokens != 0))
            rows, suffixes = rows[extendable], ids[extendable]
            ids = extend_phrase_ids(suffixes, tokens[extendable])
        suffix_counts, counts = counts, np.bincount(ids)
        selected_ids = np.flatnonzero(counts > min(depth, 1))
        indices = representative_indices(ids, selected_ids)
        codes.append(windows.codes.take(rows[indices], 0))
        codes[-1][:, depth + 1 :] = 0
        values.append(
            np.stack(
                [counts[selected_ids], suffix_counts[suffixes[indices]]],
                1,
                dtype=np.float64,
            )
        )
    return Phrases(np.vstack(codes), np.vstack(values), windows.spelt)


def _training_windows(texts: pa.Array, frequent: Frequent) -> Iterator[PhraseBlock]:
    windows, _ = frequent.windows(texts)
    nodes, _, prev_tokens = frequent.longest_suffix(windows.codes)
    yield from frequent.deal(windows, nodes, prev_tokens)
    yield from aggregate_tallies(
        nodes, [np.ones(len(nodes)), np.zeros(len(nodes))], frequent.buckets
    )


def _count_rare_phrases(windows: Phrases, frequent: Frequent) -> Iterator[PhraseBlock]:
    """Count a bucket's rare phrases, and emit its number of distinct rare words as a tally for the root."""
    counted = _count_window_phrases(windows)
    counted = counted.where(frequent.longest_suffix(counted.codes)[2] != 0)
    yield from counted.parcels(np.zeros(len(counted.codes), np.uint8))
    yield from aggregate_tallies(
        np.zeros(1), [np.zeros(1), np.array([np.sum(counted.depths == 0)])]
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Converts phrase counts to lifts: per-occurrence adjustments to a text's log10 probability under the root.

    A state's lift includes its backoff weight for the next token. The lift of an explicit entry cancels that
    weight and replaces its suffix's probability with its own. A text's end token accounts for the backoff of
    the boundary token at its start. ``counts`` holds the frequent nodes' counts, with the root's smoothed.
    """

    frequent: Frequent
    counts: np.ndarray
    tokens: int
    growth: GrowthConfig

    def to_contexts(self, counted: Phrases) -> Iterator[PhraseBlock]:
        """Route each entry to its context's bucket, or emit partial sums if the context is frequent.

        Phrases that are candidate contexts are routed the same way, with an empty next token.
        """
        entries = self._entries(counted)
        depths, (nodes, _, prev_tokens) = entries.depths, self.frequent.longest_suffix(
            entries.codes[:, 1:]
        )
        yield from self.frequent.deal(entries, nodes, prev_tokens)
        has_frequent_context = (depths > 0) & (prev_tokens == 0)
        sums = [
            *self._evidence(entries.where(has_frequent_context)),
            np.zeros(has_frequent_context.sum()),
        ]
        yield from aggregate_tallies(
            nodes[has_frequent_context], sums, self.frequent.buckets
        )

        contexts = entries.where(
            (depths < self.growth.max_depth) & (entries.values[:, 0] > 1)
        )
        nodes, _, prev_tokens = self.frequent.longest_suffix(contexts.codes)
        yield from self.frequent.deal(
            replace(contexts, codes=np.roll(contexts.codes, 1, 1)), nodes, prev_tokens
        )

    def branches(self, phrases: Phrases) -> Iterator[PhraseBlock]:
        """Yield the lifts of a bucket's states and their entries, plus tallies of the frequent states they require."""
        codes = phrases.codes
        is_context = phrases.codes[:, 0] == 0
        ids_by_length = suffix_ids(codes[:, 1:])
        context_ids = ids_by_length[-1]
        entries = phrases.where(~is_context)

        def sum_by_context(
            mask: np.ndarray, columns: Iterable[np.ndarray]
        ) -> list[np.ndarray]:
            return [
                np.bincount(context_ids[mask], column, context_ids.max() + 1)
                for column in columns
            ]

        counts = sum_by_context(is_context, phrases.values[is_context].T)
        diverges, backoffs, shifts = self._test(
            *counts, *sum_by_context(~is_context, self._evidence(entries))
        )
        diverging_rows = np.flatnonzero(is_context & diverges[context_ids])
        in_state = np.zeros(len(codes), bool)
        for length, ids in enumerate(ids_by_length, 1):
            is_required = (
                np.bincount(ids[diverging_rows], minlength=ids.max() + 1)[ids] > 0
            )
            in_state = np.where(codes[:, length] != 0, is_required, in_state)

        lifts = backoffs[context_ids]
        lifts[~is_context] = (
            self._log_ratios(entries) + shifts[context_ids[~is_context]]
        )
        realigned = replace(
            phrases, codes=np.where(is_context[:, None], np.roll(codes, -1, 1), codes)
        )
        yield from self._deal(
            realigned.valued(np.zeros(len(codes)), lifts).where(in_state)
        )
        nodes = self.frequent.longest_suffix(codes[diverging_rows, 1:])[0]
        yield from aggregate_tallies(
            nodes, [*np.zeros((4, len(nodes))), np.ones(len(nodes))]
        )

    def trunk(self, rare_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the frequent nodes' ``terms`` and shifts (NaN for non-states), given the rare phrases' totals."""
        frequent = self.frequent
        suffixes = self.frequent.suffixes
        nodes = Phrases(
            frequent.codes,
            np.stack([self.counts, self.counts[suffixes]], 1),
            pa.array([]),
        )
        is_entry = (nodes.depths > 0) & self._is_kept(nodes)
        entries = nodes.where(is_entry)
        context_ids = frequent.longest_suffix(entries.codes[:, 1:])[0]
        sums = rare_totals[:4] + [
            np.bincount(context_ids, stat, len(suffixes))
            for stat in self._evidence(entries)
        ]
        diverges, backoffs, shifts = self._test(*nodes.values.T, *sums)
        is_state = (_subtree_totals(rare_totals[4] + diverges, frequent) > 0) & (
            nodes.depths >= 0
        )

        shifts = np.where(is_state, shifts, np.nan)
        lifts = np.where(is_state, backoffs, 0)
        lifts[is_entry] += np.nan_to_num(
            self._log_ratios(entries) + shifts[context_ids]
        )
        terms = np.stack([self.counts * (nodes.depths == 0), lifts], 1)
        for level in frequent.levels:
            terms[level] += terms[suffixes[level]]
        return terms, shifts

    def twigs(self, counted: Phrases, shifts: np.ndarray) -> Iterator[PhraseBlock]:
        """Return the counts of rare words and the lifts of rare entries whose context is a frequent state."""
        entries = self._entries(counted)
        is_word, (nodes, _, prev_tokens) = (
            entries.depths == 0,
            self.frequent.longest_suffix(entries.codes[:, 1:]),
        )
        lifts = np.where(is_word, 0, self._log_ratios(entries) + shifts[nodes])
        scored = entries.valued(entries.values[:, 0] * is_word, lifts)
        return self._deal(scored.where((prev_tokens == 0) & ~np.isnan(lifts)))

    def merged(self, lifts: Phrases) -> Iterator[PhraseBlock]:
        """Merge a bucket's duplicate phrases by summing their values, and sort them for better compression."""
        ids = suffix_ids(lifts.codes)[-1]
        distinct_ids = np.flatnonzero(np.bincount(ids))
        codes = lifts.codes.take(representative_indices(ids, distinct_ids), 0)
        sums = np.stack(
            [np.bincount(ids, column)[distinct_ids] for column in lifts.values.T], 1
        )
        order = np.lexsort(codes.T[1::-1].astype(np.uint16))
        return self._deal(
            Phrases(codes.take(order, 0), sums.take(order, 0), lifts.spelt)
        )

    def _deal(self, phrases: Phrases) -> Iterator[PhraseBlock]:
        nodes, _, prev_tokens = self.frequent.longest_suffix(phrases.codes)
        return self.frequent.deal(phrases, nodes, prev_tokens)

    def _is_kept(self, counted: Phrases) -> np.ndarray:
        min_count = max(2, self.growth.min_listed_share * self.tokens)
        return (counted.values[:, 0] >= min_count) | (counted.depths == 0)

    def _entries(self, counted: Phrases) -> Phrases:
        """Return the unigrams and explicit entries, using global instead of per-bucket counts for frequent suffixes."""
        entries = counted.where(self._is_kept(counted))
        (count, suffix_count), (nodes, lengths, _) = (
            entries.values.T,
            self.frequent.longest_suffix(entries.codes),
        )
        return entries.valued(
            count, np.where(lengths == entries.depths, self.counts[nodes], suffix_count)
        )

    def _smoothed(self, entries: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed counts of each entry and its suffix, before normalization by their context counts."""
        (count, suffix_count), discount = entries.values.T, self.growth.discount
        return count - discount, suffix_count + np.where(
            entries.depths > 1, -discount, 1
        )

    def _log_ratios(self, entries: Phrases) -> np.ndarray:
        return np.log10(np.divide(*self._smoothed(entries)))

    def _evidence(self, entries: Phrases) -> list[np.ndarray]:
        """Return the per-entry statistics that are summed by context and passed to ``_test``."""
        entry_mass, suffix_mass = self._smoothed(entries)
        return [
            np.ones(len(entry_mass)),
            entry_mass,
            suffix_mass,
            entry_mass * np.log(entry_mass / suffix_mass),
        ]

    def _test(self, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return whether each context diverges, its log10 backoff weight, and the shift from log ratio to lift."""
        (
            count,
            suffix_count,
            num_entries,
            entry_mass,
            suffix_mass,
            weighted_log_ratio,
        ) = columns
        with np.errstate(divide="ignore", invalid="ignore"):
            backoff = (1 - entry_mass / count) / (1 - suffix_mass / suffix_count)
            scale = suffix_count / count
            gain = (
                weighted_log_ratio
                + entry_mass * np.log(scale)
                + (count - entry_mass) * np.log(backoff)
            )
            has_min_support = (num_entries > 0) & (
                count >= self.growth.min_context_share * self.tokens
            )
            diverges = has_min_support & (gain > self.growth.min_gain * num_entries)
            return diverges, np.log10(backoff), np.log10(scale / backoff)


def _scored_windows(
    batch: pa.RecordBatch, frequent: Frequent, terms: np.ndarray
) -> Iterator[PhraseBlock]:
    """Yield the windows to look up, tagged with -1 and their text's position, and each text's frequent-phrase sums."""
    windows, lengths = frequent.windows(batch["text"].cast(pa.string()))
    nodes, _, prev_tokens = frequent.longest_suffix(windows.codes)
    positions = np.repeat(batch["position"].to_numpy(), lengths)
    ones = np.ones(len(nodes))
    yield from frequent.deal(
        windows.valued(-ones, positions.view(np.float64)), nodes, prev_tokens
    )
    counts, lifts = terms.take(nodes, 0).T
    yield from aggregate_tallies(
        positions, [ones, counts > 0, np.log10(counts + 1), lifts], frequent.buckets
    )


def _lookup_phrase_scores(phrases: Phrases) -> list[np.ndarray]:
    """Match a bucket's lookup windows against its tree phrases and sum the partial scores by text position."""
    is_lookup = phrases.values[:, 0] < 0
    depths = np.where(is_lookup, -1, phrases.depths)
    lifts = np.zeros(len(is_lookup))
    rows = np.arange(len(is_lookup))
    ids = phrases.codes[:, 0].astype(np.int64)
    word_rows = np.flatnonzero(depths == 0)
    log_counts = np.log10(
        np.bincount(ids[word_rows], phrases.values[word_rows, 0], ids.max() + 1) + 1
    )[ids]
    for depth, column in enumerate(phrases.codes.T):
        if depth:
            ids = extend_phrase_ids(ids, column[rows])
        num_ids = ids.max(initial=0) + 1
        row_depths = depths[rows]
        at_depth = np.flatnonzero(row_depths == depth)
        lifts[rows] += np.bincount(
            ids[at_depth], phrases.values[rows[at_depth], 1], num_ids
        )[ids]
        has_descendants = np.zeros(num_ids, bool)
        has_descendants[ids[row_depths > depth]] = True
        extendable = np.flatnonzero(has_descendants[ids] & (row_depths != depth))
        rows, ids = rows[extendable], ids[extendable]
    matches = np.flatnonzero(is_lookup & ((log_counts > 0) | (lifts != 0)))
    positions = phrases.values[matches, 1].view(np.int64)
    log_counts = log_counts[matches]
    return sum_by_key(
        positions, [np.zeros(len(matches)), log_counts > 0, log_counts, lifts[matches]]
    )


def _route_partial_scores(blocks: pa.Table, num_buckets: int) -> list:
    """Compute partial scores from a bucket of phrases or tallies and partition them by text position."""
    is_tally = blocks["bucket"][0].as_py() < 0
    positions, *sums = (
        read_tallies(blocks)
        if is_tally
        else _lookup_phrase_scores(Phrases.unpack(blocks))
    )
    return _blocks_to_columns(partition_tallies(positions, sums, num_buckets))
