"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. Token
probabilities are interpolated from the unigram upwards (Jelinek and Mercer, 1980):

    P1 = (c(w) + 0.1) / (N + 0.1 (V + 1))
    Pn = weight * c(h w) / c(h) + (1 - weight) * Pn-1,   or just Pn-1 where c(h) is 0

The filter stores the quantized total count of every n-gram. There is no leave-one-out correction,
so a training text matches its own n-grams and scores higher than an unseen one.

When the same corpus is used for training and scoring, each n-gram is shuffled to its shard once, as
both a count and a lookup request. For other texts, the filter is broadcast if its measured size allows;
otherwise the lookups are shuffled to its shards. All three strategies give the same result. Exact word
counts are stored alongside the filter to provide a unigram baseline.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.llm import bloom
from heliomark.llm.arrays import (
    HashIndex,
    from_binary_array,
    sizes_to_bounds,
    hash_bucket,
    to_list_array,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from heliomark.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRoute,
    group_by_destination,
    shuffle_parcels,
)
from heliomark.llm.stages import top_rows_by_count, checkpoint_and_clean_shuffles
from heliomark.llm.text import (
    WORD_CHUNK_BYTES,
    chunk_batches,
    select_id_and_text,
    rolling_hashes,
    split_words,
)
from heliomark.operators.skew import salted_join

SMOOTHING_ALPHA = 0.1

# Hash of the end token, which also pads the context before a text's first word.
END_TOKEN = np.uint64(0)

# Text bytes per shard, counted once per n-gram order: about a million n-grams in total.
TEXT_BYTES_PER_SHARD = 8 << 20
BLOCKS_PER_LANE = 100_000

# Shuffled lookups are several times larger than their texts, so they run in up to this many passes, with one on disk at a time.
PROBE_SHARES = 6

# Likewise limits disk usage for the combined count and lookup. Each group of shards takes one pass over the texts.
N_SHARD_GROUPS = 2

EMPTY_SHARD = bytes(8)

SHARD_SCHEMA = "shard int, bits binary, vocabulary map<long, long>"
PARTIAL_SCORE_SCHEMA = "doc_id long, score double, n_tokens long, n_frequent long, frequent_score double, rare_words array<long>"


def _ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token for every n, and the token offsets of each text."""
    words = split_words(pc.ascii_lower(texts))
    n_tokens = np.diff(words.bounds) + 1
    # Runs of end tokens separate the texts. The first one terminates a text, and the run pads the next text's context.
    n_padding = max(order - 1, 1)
    token_stream = np.insert(
        words.hashes(), np.repeat(words.bounds, n_padding), END_TOKEN
    )
    positions = concat_ranges(
        words.bounds[:-1] + n_padding * np.arange(1, len(words.bounds)), n_tokens
    )
    return [
        rolling_hashes(token_stream, n)[positions - n + 1] for n in range(1, order + 1)
    ], sizes_to_bounds(n_tokens)


def _distinct_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts `keys` in place."""
    keys.sort()
    runs = run_bounds(keys)
    return keys[runs[:-1]], np.diff(runs)


class _ShardBuilder:
    """Builds one shard of the Bloom filter from partial counts of its keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, is_unigram: np.ndarray):
        self._by_key = np.argsort(keys)
        self._runs = run_bounds(keys[self._by_key])
        first_indices = self._by_key[self._runs[:-1]]
        self._keys, counts = keys[first_indices], segment_sums(
            counts[self._by_key], self._runs
        )
        self._bits = bloom.build_shard(self._keys.view(np.uint64), counts)
        in_vocabulary = is_unigram[first_indices] & (counts > 0)
        self._vocabulary = pa.MapArray.from_arrays(
            [0, in_vocabulary.sum()], self._keys[in_vocabulary], counts[in_vocabulary]
        )

    def row(self, number: int) -> pa.Table:
        """Return the shard as a single `SHARD_SCHEMA` row with shard id `number`."""
        shard_id = pa.array([number], pa.int32())
        return pa.table(
            {
                "shard": shard_id,
                "bits": [self._bits.tobytes()],
                "vocabulary": self._vocabulary,
            }
        )

    def levels(self) -> np.ndarray:
        """Look up the quantized count of each input key, in input order."""
        distinct_levels = bloom.lookup_levels(
            self._keys.view(np.uint64), self._bits, np.array([0, len(self._bits)])
        )
        levels = np.empty(len(self._by_key), np.uint8)
        levels[self._by_key] = np.repeat(distinct_levels, np.diff(self._runs))
        return levels


def _count_ngrams(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return one row per non-empty shard, with its Bloom filter and exact unigram counts."""
    route = ShuffleRoute(n_shards, 3)

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, WORD_CHUNK_BYTES):
            for n, keys in enumerate(_ngram_keys(chunk["text"], order)[0], start=1):
                keys, counts = _distinct_counts(keys)
                yield route.pack(
                    hash_bucket(keys, n_shards), [keys, counts, np.full(len(keys), n)]
                )

    def build_shard(parcels: pa.Table) -> pa.Table:
        keys, counts, ngram_orders = route.unpack(parcels)
        return _ShardBuilder(keys, counts, ngram_orders == 1).row(
            parcels["destination"][0].as_py()
        )

    return checkpoint_and_clean_shuffles(
        shuffle_parcels(
            route, texts.mapInArrow(emit_counts, PARCEL_SCHEMA)
        ).applyInArrow(build_shard, SHARD_SCHEMA)
    )


def _pack_responses(
    response_route: ShuffleRoute, request_ids: np.ndarray, levels: np.ndarray
) -> pa.RecordBatch:
    """Pack lookup results into parcels for the requesting blocks.

    A request id holds the block id in its high 32 bits and the request's index within the block in its low 32 bits.
    """
    return response_route.pack(
        request_ids >> 32, [(request_ids & 0xFFFFFFFF) << 8 | levels]
    )


def _count_and_lookup_ngrams(
    blocks_df: DataFrame, response_route: ShuffleRoute, order: int, shard_group: range
) -> DataFrame:
    """Build the shards in `shard_group` like `_count_ngrams`, adding each shard's lookup responses as `replies`.

    N-grams of held-out texts are looked up like all others, but do not contribute to the counts.
    """
    route = ShuffleRoute(len(shard_group), 3)

    def emit_counts(block: pa.Table) -> pa.Table:
        keys_by_order, bounds = _ngram_keys(block["text"].combine_chunks(), order)
        held_out_indices = np.flatnonzero(
            np.repeat(block["held_out"].to_numpy(), np.diff(bounds))
        )
        shard_to_destination = np.full(shard_group.stop, -1)
        shard_to_destination[shard_group.start :: shard_group.step] = np.arange(
            len(shard_group)
        )
        base_request_id = block["destination"][0].as_py() << 32
        parts = []
        for n, keys in enumerate(keys_by_order, start=1):
            held_out_keys, held_out_counts = _distinct_counts(keys[held_out_indices])
            keys, counts = _distinct_counts(keys)
            counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
            destinations = shard_to_destination[hash_bucket(keys, shard_group.stop)]
            selected = np.flatnonzero(destinations >= 0)
            parts.append(
                (
                    destinations[selected],
                    keys[selected],
                    counts[selected] << 1 | (n == 1),
                    base_request_id + selected,
                )
            )
            base_request_id += len(keys)
        destinations, *columns = map(np.concatenate, zip(*parts, strict=True))
        return pa.Table.from_batches([route.pack(destinations, columns)])

    def build_and_lookup(parcels: pa.Table) -> pa.Table:
        keys, flagged_counts, request_ids = route.unpack(parcels)
        builder = _ShardBuilder(keys, flagged_counts >> 1, flagged_counts & 1 == 1)
        responses = _pack_responses(
            response_route, request_ids, builder.levels()
        ).to_struct_array()
        row = builder.row(shard_group[parcels["destination"][0].as_py()])
        return row.append_column(
            "replies", to_list_array(responses, np.array([0, len(responses)]))
        )

    grouped_counts = shuffle_parcels(
        route,
        group_by_destination(response_route, blocks_df).applyInArrow(
            emit_counts, PARCEL_SCHEMA
        ),
    )
    return checkpoint_and_clean_shuffles(
        grouped_counts.applyInArrow(
            build_and_lookup, f"{SHARD_SCHEMA}, replies array<struct<{PARCEL_SCHEMA}>>"
        )
    )


@dataclass(frozen=True)
class _Smoothing:
    """Converts counts to smoothed log10 probabilities."""

    denominator: float
    weight: float

    def unigram_scores(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING_ALPHA) / self.denominator)

    def text_scores(self, levels: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability. `levels[n - 1]` holds the quantized count of the n-gram ending at each token."""
        clamped_levels = levels[0]
        probabilities = (
            bloom.dequantize(clamped_levels) + SMOOTHING_ALPHA
        ) / self.denominator
        for raw_levels in levels[1:]:
            context_levels = np.roll(clamped_levels, 1)
            context_levels[bounds[:-1]] = levels[0][bounds[1:] - 1]
            # An n-gram cannot be more frequent than its prefix or suffix, so clamping removes most false positives.
            clamped_levels = np.minimum(
                raw_levels, np.minimum(clamped_levels, context_levels)
            )
            frequency = bloom.dequantize(clamped_levels) / np.maximum(
                bloom.dequantize(context_levels), 1
            )
            probabilities += (
                self.weight * (context_levels > 0) * (frequency - probabilities)
            )
        return segment_sums(np.log10(probabilities), bounds)


def _total_bytes_expr() -> Column:
    return F.sum(F.octet_length("text") + 8)


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(_total_bytes_expr()).first()[0] or 0


def _dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pc.dictionary_encode(keys)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class _TextScorer:
    """Computes partial scores per text, using a broadcast of the frequent words' sorted hashes and scores."""

    order: int
    smoothing: _Smoothing
    frequent: Broadcast

    def read(
        self,
        text_chunks: Iterable[pa.RecordBatch],
        lookup_levels: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Yield `PARTIAL_SCORE_SCHEMA` batches.

        `lookup_levels` returns the quantized counts of a chunk's distinct keys. It is called once
        per n-gram order, from unigrams upwards.
        """
        index = HashIndex(self.frequent.value[0])
        word_scores = self.frequent.value[1]
        for chunk in text_chunks:
            keys, bounds = _ngram_keys(chunk["text"], self.order)
            encoded = [_dictionary_encode(order_keys) for order_keys in keys]
            levels = np.array(
                [
                    lookup_levels(distinct_keys)[codes]
                    for distinct_keys, codes in encoded
                ]
            )

            words, codes = encoded[0]
            found, positions = index.find(words)
            scores = np.full(len(words), np.nan)
            scores[found] = word_scores[positions]
            is_rare = np.isnan(scores)[codes]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": self.smoothing.text_scores(levels, bounds),
                    "n_tokens": np.diff(bounds),
                    "n_frequent": segment_sums(~is_rare, bounds),
                    "frequent_score": segment_sums(
                        np.nan_to_num(scores)[codes], bounds
                    ),
                    "rare_words": to_list_array(
                        keys[0][is_rare].view(np.int64),
                        sizes_to_bounds(segment_sums(is_rare, bounds)),
                    ),
                }
            )


def _score_from_responses(
    responses_df: DataFrame,
    blocks_df: DataFrame,
    response_route: ShuffleRoute,
    scorer: _TextScorer,
) -> DataFrame:
    """Compute `PARTIAL_SCORE_SCHEMA` rows for blocks of texts from the responses to all their lookups.

    Each block indexes its requests by n-gram order and key, so a response only needs that index, not the key.
    """

    def score_block(parcels: pa.Table, block: pa.Table) -> pa.Table:
        (indexed_levels,) = response_route.unpack(parcels)
        remaining_levels = np.empty(len(indexed_levels), np.uint8)
        remaining_levels[indexed_levels >> 8] = indexed_levels & 0xFF

        def consume_levels(keys: np.ndarray) -> np.ndarray:
            nonlocal remaining_levels
            levels = np.empty(len(keys), np.uint8)
            levels[np.argsort(keys)], remaining_levels = np.split(
                remaining_levels, [len(keys)]
            )
            return levels

        return pa.Table.from_batches(
            scorer.read(block.combine_chunks().to_batches(), consume_levels)
        )

    return (
        shuffle_parcels(response_route, responses_df)
        .cogroup(group_by_destination(response_route, blocks_df))
        .applyInArrow(score_block, PARTIAL_SCORE_SCHEMA)
    )


class NgramModel:
    """N-gram model trained on the `text` column of `docs`.

    Null texts are treated as empty, and duplicate rows are counted each time. Words are identified
    by 64-bit hashes. With no training documents, every token has probability 1.

    To score the training corpus itself, pass `held_out`, a predicate for the rows to exclude from
    training (null counts as false). The n-grams of all `docs` are then looked up while the filter is
    built, so `score(docs)` does not shuffle them again. `docs` must return the same rows on every evaluation.
    """

    def __init__(
        self,
        docs: DataFrame,
        order: int = 3,
        weight: float = 0.2,
        held_out: Column | None = None,
    ):
        if order < 1 or not 0 <= weight < 1:
            raise ValueError(
                "the order must be 1 or more, and the weight from 0 to under 1"
            )
        self.spark, self.order = docs.sparkSession, order
        self._answered: DataFrame | None = None
        if held_out is None:
            texts = select_id_and_text(docs).select("text")
            self.n_shards = order * _count_text_bytes(texts) // TEXT_BYTES_PER_SHARD + 1
            self.shards = _count_ngrams(texts, order, self.n_shards)
        else:
            self._learn_and_answer(docs, F.coalesce(held_out, F.lit(False)))
        self.vocabulary = self.shards.select(
            F.explode("vocabulary").alias("word", "count")
        )
        self.n_tokens, vocabulary_size = self.vocabulary.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        self.filter_bytes = (
            self.shards.agg(F.sum(F.octet_length("bits"))).first()[0] or 0
        )
        self.smoothing = _Smoothing(
            self.n_tokens + SMOOTHING_ALPHA * (vocabulary_size + 1), weight
        )

    def score(
        self,
        docs: DataFrame,
        broadcast_bytes: int = 128 << 20,
        frequent_words: int = 1 << 19,
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every input row.

        `score` is the model's log10 probability of the whole text, and `base_score` is the same under
        the exact unigram counts. `n_known` is the number of in-vocabulary tokens. Null ids are
        preserved, duplicate rows are each scored, and other columns are ignored.

        Scores for up to `frequent_words` of the most frequent words are broadcast, as is the filter if
        it fits in `broadcast_bytes`. Everything else is joined; neither limit affects the results.
        """
        if docs is self._answered:
            score_fn = self._read_answered
        else:
            score_fn = (
                self._read_with_broadcast
                if self.filter_bytes <= broadcast_bytes
                else self._read_with_shuffle
            )
        partial_scores_df = score_fn(
            select_id_and_text(docs), self._reader(frequent_words)
        )
        partial_scores_df = checkpoint_and_clean_shuffles(
            partial_scores_df.withColumn("row_no", F.monotonically_increasing_id())
        )

        rare_words_df = salted_join(
            partial_scores_df.select("row_no", F.explode("rare_words").alias("word")),
            self.vocabulary,
            ["word"],
        )
        gain = F.sum(F.log10(1 + F.col("count") / SMOOTHING_ALPHA))
        rare_stats_df = rare_words_df.groupBy("row_no").agg(
            F.count("*").alias("n_rare_known"), gain.alias("gain_over_unknown")
        )
        unknown_score = float(self.smoothing.unigram_scores(np.zeros(1))[0])
        rare_score = (F.col("n_tokens") - F.col("n_frequent")) * unknown_score + F.col(
            "gain_over_unknown"
        )
        return (
            partial_scores_df.join(rare_stats_df, "row_no", "left")
            .fillna(0, ["n_rare_known", "gain_over_unknown"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_frequent") + F.col("n_rare_known")).alias("n_known"),
                (F.col("frequent_score") + rare_score).alias("base_score"),
                "score",
            )
        )

    def _learn_and_answer(self, docs: DataFrame, held_out: Column) -> None:
        texts = select_id_and_text(docs, held_out.alias("held_out"))
        bytes_by_split = dict(
            texts.groupBy("held_out").agg(_total_bytes_expr()).collect()
        )
        total_bytes = sum(bytes_by_split.values())
        # Shards also receive the held-out n-grams, so use more shards when those are the majority.
        self.n_shards = (
            self.order
            * max(bytes_by_split.get(False, 0), total_bytes // 2)
            // TEXT_BYTES_PER_SHARD
            + 1
        )
        self._answered, self._answers = docs, ShuffleRoute(
            total_bytes // WORD_CHUNK_BYTES + 1, 1
        )
        shard_groups = filter(
            None,
            (
                range(start, self.n_shards, N_SHARD_GROUPS)
                for start in range(N_SHARD_GROUPS)
            ),
        )
        shard_dfs = (
            _count_and_lookup_ngrams(
                self._in_blocks(texts), self._answers, self.order, group
            )
            for group in shard_groups
        )
        self.shards = reduce(DataFrame.union, shard_dfs)

    def _in_blocks(self, texts: DataFrame) -> DataFrame:
        """Assign rows to blocks by content hash, so every pass gets the same blocks without materializing the corpus."""
        block_id = F.pmod(
            F.xxhash64("doc_id", "text"), F.lit(self._answers.n_destinations)
        )
        return texts.withColumn("destination", block_id.cast("int"))

    def _read_answered(self, texts: DataFrame, scorer: _TextScorer) -> DataFrame:
        return _score_from_responses(
            self.shards.select(F.inline("replies")),
            self._in_blocks(texts),
            self._answers,
            scorer,
        )

    def _reader(self, frequent_words: int) -> _TextScorer:
        top_words = top_rows_by_count(
            self.vocabulary, "count", frequent_words
        ).toArrow()
        word_hashes = top_words["word"].to_numpy().view(np.uint64)
        sort_order = np.argsort(word_hashes)
        scores = self.smoothing.unigram_scores(top_words["count"].to_numpy())
        return _TextScorer(
            self.order,
            self.smoothing,
            self.spark.sparkContext.broadcast(
                (word_hashes[sort_order], scores[sort_order])
            ),
        )

    def _read_with_broadcast(self, texts: DataFrame, scorer: _TextScorer) -> DataFrame:
        shards_df = (
            self.spark.range(self.n_shards)
            .toDF("shard")
            .join(self.shards, "shard", "left")
        )
        shards_df = shards_df.select(
            "shard", F.coalesce("bits", F.lit(EMPTY_SHARD)).alias("bits")
        )
        filter_bits, bounds = from_binary_array(
            shards_df.toArrow().sort_by("shard")["bits"], np.uint64
        )
        # Broadcast raw bytes, since every worker would hold two copies of a NumPy array when unpickling it.
        filter_broadcast = self.spark.sparkContext.broadcast(filter_bits.tobytes())

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            return bloom.lookup_levels(
                keys, np.frombuffer(filter_broadcast.value, np.uint64), bounds
            )

        return texts.mapInArrow(
            lambda batches: scorer.read(chunk_batches(batches), lookup_levels),
            PARTIAL_SCORE_SCHEMA,
        )

    def _read_with_shuffle(self, texts: DataFrame, scorer: _TextScorer) -> DataFrame:
        """Hash-partition the texts into blocks and score them in sequential passes of several blocks each."""
        text_bytes = _count_text_bytes(texts)
        n_passes = min(text_bytes // WORD_CHUNK_BYTES + 1, PROBE_SHARES)
        n_blocks = text_bytes // (n_passes * WORD_CHUNK_BYTES) + 1
        block_id = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(n_passes * n_blocks)
        )
        texts = checkpoint_and_clean_shuffles(texts.withColumn("block", block_id))
        texts = texts.withColumn(
            "destination", F.floor(F.col("block") / n_passes).cast("int")
        )
        pass_dfs = (
            texts.filter(F.col("block") % n_passes == pass_index).drop("block")
            for pass_index in range(n_passes)
        )
        return reduce(
            DataFrame.union,
            (
                checkpoint_and_clean_shuffles(
                    self._read_blocks(pass_df, n_blocks, scorer)
                )
                for pass_df in pass_dfs
            ),
        )

    def _read_blocks(
        self, texts: DataFrame, n_blocks: int, scorer: _TextScorer
    ) -> DataFrame:
        """Score each block (the texts sharing a `destination`) with one shard lookup per distinct n-gram.

        Shards are replicated when a single task could not serve the requests of all blocks.
        """
        n_shards, order = self.n_shards, self.order
        n_replicas = (
            order * n_blocks * WORD_CHUNK_BYTES // (2 * n_shards * TEXT_BYTES_PER_SHARD)
        )
        n_replicas += n_blocks // BLOCKS_PER_LANE + 1
        request_route = ShuffleRoute(n_shards * n_replicas, 2)
        response_route = ShuffleRoute(n_blocks, 1)

        def build_requests(block: pa.Table) -> pa.Table:
            block_id = block["destination"][0].as_py()
            n_requests = 0
            parcels = []
            for keys in _ngram_keys(block["text"].combine_chunks(), order)[0]:
                keys, _ = _distinct_counts(keys)
                destinations = (
                    hash_bucket(keys, n_shards) * n_replicas + block_id % n_replicas
                )
                parcels.append(
                    request_route.pack(
                        destinations,
                        [
                            keys,
                            block_id << 32
                            | np.arange(n_requests, n_requests + len(keys)),
                        ],
                    )
                )
                n_requests += len(keys)
            return pa.Table.from_batches(parcels)

        def serve_requests(parcels: pa.Table, shard: pa.Table) -> pa.Table:
            keys, request_ids = request_route.unpack(parcels)
            filter_bits = np.frombuffer(
                shard["bits"][0].as_py() if len(shard) else EMPTY_SHARD, np.uint64
            )
            levels = bloom.lookup_levels(
                keys.view(np.uint64), filter_bits, np.array([0, len(filter_bits)])
            )
            return pa.Table.from_batches(
                [_pack_responses(response_route, request_ids, levels)]
            )

        replica_ids = F.explode(
            F.sequence(
                F.col("shard") * n_replicas, (F.col("shard") + 1) * n_replicas - 1
            )
        )
        grouped_shards = group_by_destination(
            request_route, self.shards.select(replica_ids.alias("destination"), "bits")
        )
        grouped_requests = shuffle_parcels(
            request_route,
            group_by_destination(response_route, texts).applyInArrow(
                build_requests, PARCEL_SCHEMA
            ),
        )
        return _score_from_responses(
            grouped_requests.cogroup(grouped_shards).applyInArrow(
                serve_requests, PARCEL_SCHEMA
            ),
            texts,
            response_route,
            scorer,
        )
