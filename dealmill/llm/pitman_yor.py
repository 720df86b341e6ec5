"""Score documents with a hierarchical Pitman-Yor bigram model.

The model uses the Chinese restaurant process representation. Each context word has a restaurant,
whose dishes are the words that follow it and whose customers are their occurrences. Each table
contributes one customer to a parent restaurant shared by all contexts. The parent's base
distribution is uniform over the vocabulary plus one unknown word.

The model has no size limit and is never collected or broadcast. The corpus is split into *blocks*.
Bigrams are hash-partitioned into *pair shards* by both words, so frequent contexts cause no skew,
and restaurant totals are partitioned into *word shards*. Blocks pre-aggregate pair counts before
the shuffle. A Gibbs sweep resamples table counts in all context restaurants and then in the parent.
As in Newman et al., "Distributed algorithms for topic models", 2009, each dish is sampled using its
restaurant's totals from the start of the step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, posexplode

from dealmill.llm import arrays, parcels, seating
from dealmill.llm.corpus import read_corpus_table, stage, text_or_empty
from dealmill.llm.parcels import (
    Inbox,
    Message,
    MessageRouter,
    filter_by_kind,
    map_messages,
    build_message,
)
from dealmill.sources.scratch import scratch_scope

PARENT_STRENGTH = 1.0
SCORE_COLUMNS = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler configuration.

    The context strength parameter is resampled during ``burn_in`` sweeps and then fixed.
    Predictions are averaged over the next ``samples`` sweeps.
    """

    discount: float = 0.75
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    text_bytes_per_block: int = 8 << 20
    records_per_shard: int = 1_000_000
    fan_out: int = parcels.FAN_OUT


class ModelTotals(NamedTuple):
    """Model-wide totals after a sweep."""

    words: float
    tokens: float
    parent_customers: float
    parent_tables: float

    def new_word_weight(self, discount: float) -> float:
        return (PARENT_STRENGTH + discount * self.parent_tables) / (self.words + 1)

    def parent_probability(
        self, customers: np.ndarray, tables: np.ndarray, discount: float
    ) -> np.ndarray:
        weight = customers - discount * tables + self.new_word_weight(discount)
        return weight / (PARENT_STRENGTH + self.parent_customers)


class TokenBlock(NamedTuple):
    """A block of tokenized documents.

    Each ends with an EOS token (the empty string), which is also the next one's initial context.
    """

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    held_out: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    codes: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context and word of each distinct pair, and each token's pair index."""
        words, word_ranks = np.unique(self.words, return_inverse=True)
        ranks = word_ranks[self.codes]
        pair_keys, pair_idx = np.unique(
            np.roll(ranks, 1) << 32 | ranks, return_inverse=True
        )
        return words[pair_keys >> 32], words[pair_keys & 0xFFFFFFFF], pair_idx


def score_documents(
    documents: DataFrame, held_out: Column, sampler: Sampler = Sampler()
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score every row.

    Tokens are the ASCII-lowercased words followed by one EOS. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, log10 probabilities under
    an add-half unigram model (``base_score``) and this model (``score``), and ``perplexity``.

    A null or empty text is scored as EOS alone, and texts are never truncated. Duplicate rows each
    count, and identical texts get identical scores. With no training data, every token is the
    unknown word, which has probability 1. Null ids pass through, other columns are ignored, and
    empty input returns no rows. Words are identified by 64-bit hashes.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    blocks = stage(
        texts.mapInArrow(partial(_build_token_blocks, sampler), parcels.MESSAGE_SCHEMA),
        "blocks",
    )
    block_count, *record_counts = _sum_message_totals(blocks, 3).astype(int).tolist()
    shard_counts = [count // sampler.records_per_shard + 1 for count in record_counts]
    handlers = _ShardHandlers(
        sampler,
        MessageRouter(max(block_count, *shard_counts), sampler.fan_out),
        *shard_counts,
    )
    with scratch_scope() as keep:
        replies, strength, sample_totals = _sample_and_look_up(handlers, blocks)
        replies = [keep(stage(reply, "replies")) for reply in replies]
    score_block = partial(handlers.score, strength, sample_totals)
    scores = handlers.post.collect_rows(
        score_block, SCORE_COLUMNS, replies, held=[blocks]
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def run_language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a model trained on an 80% split chosen by a checksum of the id."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_corpus_table(spark, source), held_out)


def _count_pairs(handlers: _ShardHandlers, blocks: DataFrame) -> list[DataFrame]:
    """Compute the state that stays fixed during sampling.

    The largest shuffle runs in two halves to reduce disk usage.
    """
    deliver = handlers.post.deliver
    with scratch_scope() as keep:
        halves = (
            map_messages(blocks, partial(handlers.send_pairs, half)) for half in (0, 1)
        )
        first, second = (
            stage(deliver(handlers.count, [messages]), "pairs") for messages in halves
        )
        pair_counts = first.union(second)
        lexicon = deliver(
            handlers.list_words, [filter_by_kind(pair_counts, "tallies", "wanted")]
        )
        state = (
            filter_by_kind(pair_counts, "slots"),
            filter_by_kind(pair_counts, "dishes"),
            lexicon,
        )
        return [keep(stage(df, "counts")) for df in state]


def _sample_and_look_up(
    handlers: _ShardHandlers, blocks: DataFrame
) -> tuple[list[DataFrame], float, list[ModelTotals]]:
    """Run the Gibbs sampler and look up the pair and word statistics needed to score each block."""
    sampler = handlers.sampler
    deliver = handlers.post.deliver
    slots, dishes, lexicon = _count_pairs(handlers, blocks)
    totals, extra_tables = None, []
    sample_totals = {}
    context_seatings = []
    parent_seatings = []
    for sweep in range(sampler.burn_in + sampler.samples + 1):
        resample = partial(handlers.seat_parent, sweep, totals)
        parent = stage(
            deliver(resample, extra_tables, held=[lexicon]), "parent-seating"
        )
        sums = _sum_message_totals(
            parent, len(ModelTotals._fields) + len(seating.STRENGTH_GRID)
        )
        totals = ModelTotals(*sums[: len(ModelTotals._fields)])
        if sweep <= sampler.burn_in:
            rng = np.random.default_rng([sampler.seed, sweep])
            strength = seating.STRENGTH_GRID[
                seating.sample_categorical(sums[len(totals) :], rng)
            ]
        else:
            sample_totals[sweep] = totals
            parent_seatings.append(filter_by_kind(parent, f"seating {sweep}"))
        if len(sample_totals) < sampler.samples:
            resample = partial(handlers.seat_contexts, sweep + 1, strength, totals)
            contexts = stage(
                deliver(resample, [filter_by_kind(parent, "restaurants")], [dishes]),
                "seating",
            )
            extra_tables = [filter_by_kind(contexts, "extra tables")]
            context_seatings.append(filter_by_kind(contexts, f"seating {sweep + 1}"))

    pair_state = [slots, dishes, *context_seatings[sampler.burn_in :]]
    word_requests = map_messages(blocks, handlers.send_words)
    word_state = [lexicon, *parent_seatings]
    replies = [
        deliver(
            partial(handlers.describe_pairs, list(sample_totals)), [], held=pair_state
        ),
        deliver(
            partial(handlers.describe_words, list(sample_totals)),
            [word_requests],
            held=word_state,
        ),
    ]
    return replies, strength, list(sample_totals.values())


@dataclass(frozen=True)
class _ShardHandlers:
    """Message handlers for blocks, pair shards and word shards."""

    sampler: Sampler
    post: MessageRouter
    pair_shards: int
    word_shards: int

    def send_pairs(self, half: int, inbox: Inbox) -> Iterator[Message]:
        block = TokenBlock(*inbox.columns("block"))
        context, word, pair_idx = block.pairs()
        train_pair_idx = pair_idx[np.repeat(~block.held_out, block.lengths)]
        counts = np.bincount(train_pair_idx, minlength=len(word)).astype(np.int32)
        shards = self._pair_shard(context, word)
        idx = np.flatnonzero(2 * shards // self.pair_shards == half)
        yield from self.post.scatter(
            "pairs", shards[idx], context[idx], word[idx], counts[idx]
        )

    def count(self, inbox: Inbox) -> Iterator[Message]:
        """Aggregate a shard's pair counts and initialize each observed pair with one table.

        A pair seen once always has one table, so only repeated pairs are kept for sampling. A
        block's pair has slot 0 if unseen, 1 if seen once, and otherwise 2 plus its dish index.
        """
        block_ids, context, word, counts = inbox.senders_and_columns("pairs")
        _, pair_idx = np.unique(
            arrays.splitmix64_mix(context) + word, return_inverse=True
        )
        customers = _sum_by_index(pair_idx, counts)
        representative_idx = np.empty(len(customers), np.int64)
        representative_idx[pair_idx] = np.arange(len(pair_idx))
        context = context[representative_idx]
        word = word[representative_idx]

        is_seen = customers > 0
        is_repeated = customers > 1
        slots = np.where(is_repeated, 1 + np.cumsum(is_repeated), customers).astype(
            np.int32
        )
        yield build_message("slots", inbox.shard, block_ids, slots[pair_idx])
        words, context_idx, word_idx = arrays.factorize_pair(
            context[is_seen], word[is_seen]
        )
        pair_counts = [
            np.bincount(idx, minlength=len(words)) for idx in (context_idx, word_idx)
        ]
        token_counts = _sum_by_index(word_idx, customers[is_seen], len(words))
        yield from self.post.scatter(
            "tallies", self._word_shard(words), words, token_counts, *pair_counts
        )
        if is_repeated.any():
            words, context_idx, word_idx = arrays.factorize_pair(
                context[is_repeated], word[is_repeated]
            )
            word_shards = self._word_shard(words)
            yield build_message(
                "dishes",
                inbox.shard,
                word_shards,
                context_idx,
                word_idx,
                customers[is_repeated],
            )
            yield from self.post.scatter("wanted", word_shards, words)

    def list_words(self, inbox: Inbox) -> Iterator[Message]:
        """Build a word shard's lexicon and record which pair shards request each word.

        The lexicon holds each word's token count and its distinct pair counts as context and word.
        """
        received_words, *partial_counts = inbox.columns("tallies")
        words, word_idx = np.unique(received_words, return_inverse=True)
        yield build_message(
            "lexicon",
            inbox.shard,
            words,
            *[_sum_by_index(word_idx, counts) for counts in partial_counts],
        )
        if "wanted" in inbox:
            requesters, requested_words = inbox.senders_and_columns("wanted")
            yield build_message(
                "askers",
                inbox.shard,
                requesters,
                np.searchsorted(words, requested_words),
            )

    def seat_contexts(
        self, sweep: int, strength: float, totals: ModelTotals, inbox: Inbox
    ) -> Iterator[Message]:
        discount = self.sampler.discount
        word_shards, context_idx, word_idx, customers = inbox.columns("dishes")
        context_tables, *parent_counts = inbox.answers("restaurants", word_shards)
        parent_probs = totals.parent_probability(*parent_counts, discount)
        rates = (strength + discount * context_tables[context_idx]) * parent_probs[
            word_idx
        ]
        tables = seating.sample_tables(
            customers, rates, discount, self._rng(sweep, 1, inbox)
        )

        yield build_message(f"seating {sweep}", inbox.shard, tables)
        extra_tables = [
            _sum_by_index(idx, tables - 1, len(word_shards))
            for idx in (context_idx, word_idx)
        ]
        yield from self.post.scatter("extra tables", word_shards, *extra_tables)

    def seat_parent(
        self, sweep: int, prev_totals: ModelTotals | None, inbox: Inbox
    ) -> Iterator[Message]:
        """Sum each word's table counts as a context and as a dish, then resample the parent.

        A word's tables as a dish are its customers in the parent restaurant.
        """
        discount = self.sampler.discount
        words, token_counts, context_tables, customers = inbox.columns("lexicon")
        if "extra tables" in inbox:
            _, requested_idx = inbox.columns("askers")
            extra_context_tables, extra_word_tables = inbox.columns("extra tables")
            context_tables += _sum_by_index(
                requested_idx, extra_context_tables, len(words)
            )
            customers += _sum_by_index(requested_idx, extra_word_tables, len(words))
        rates = np.full(
            len(words),
            prev_totals.new_word_weight(discount) if prev_totals else discount,
        )
        tables = seating.sample_tables(
            customers, rates, discount, self._rng(sweep, 2, inbox)
        )

        state = context_tables, customers, tables
        yield build_message(f"seating {sweep}", inbox.shard, *state)
        if "askers" in inbox:
            requesters, requested_idx = inbox.columns("askers")
            yield from self.post.scatter(
                "restaurants", requesters, *[column[requested_idx] for column in state]
            )
        totals = ModelTotals(
            len(words), token_counts.sum(), customers.sum(), tables.sum()
        )
        log_likelihoods = seating.strength_log_likelihoods(
            token_counts, context_tables, discount
        )
        yield Message(
            "totals", inbox.shard, totals=np.append(totals, log_likelihoods).tolist()
        )

    def describe_pairs(self, sweeps: list[int], inbox: Inbox) -> Iterator[Message]:
        """Send each block its pairs' customer counts and extra table counts.

        Extra tables are those beyond a pair's first, summed over all samples.
        """
        customers = np.array([0, 1])
        extra_tables = np.array([0, 0])
        if "dishes" in inbox:
            customers = np.append(customers, inbox.columns("dishes")[-1])
            extra_sums = sum(
                inbox.columns(f"seating {sweep}")[0] - 1 for sweep in sweeps
            )
            extra_tables = np.append(extra_tables, extra_sums)
        block_ids, slots = inbox.columns("slots")
        yield from self.post.scatter(
            "pair seatings", block_ids, customers[slots], extra_tables[slots]
        )

    def send_words(self, inbox: Inbox) -> Iterator[Message]:
        words = TokenBlock(*inbox.columns("block")).words
        yield from self.post.scatter("words", self._word_shard(words), words)

    def describe_words(self, sweeps: list[int], inbox: Inbox) -> Iterator[Message]:
        """Send each block its words' token counts and per-sample state, or zeros if unseen."""
        block_ids, requested_words = inbox.senders_and_columns("words")
        columns = np.zeros((1 + 3 * len(sweeps), len(requested_words)), np.int64)
        if "lexicon" in inbox:
            words, token_counts, *_ = inbox.columns("lexicon")
            word_idx = np.minimum(
                np.searchsorted(words, requested_words), len(words) - 1
            )
            is_known = words[word_idx] == requested_words
            states = [
                column
                for sweep in sweeps
                for column in inbox.columns(f"seating {sweep}")
            ]
            columns = [
                column[word_idx] * is_known for column in (token_counts, *states)
            ]
        yield from self.post.scatter("word seatings", block_ids, *columns)

    def score(
        self, strength: float, sample_totals: list[ModelTotals], inbox: Inbox
    ) -> pa.Table:
        """Score the documents in one block.

        A word occurs as a context exactly as often as it does as a token, so one count serves both.
        """
        discount = self.sampler.discount
        block = TokenBlock(*inbox.columns("block"))
        context, word, pair_idx = block.pairs()
        customers, extra_tables = inbox.answers(
            "pair seatings", self._pair_shard(context, word)
        )
        mean_tables = (customers > 0) + extra_tables / len(sample_totals)
        weight = (customers - discount * mean_tables)[pair_idx]

        counts, *states = inbox.answers("word seatings", self._word_shard(block.words))
        context_codes = np.roll(block.codes, 1)
        for i, totals in enumerate(sample_totals):
            context_tables, *parent_counts = states[3 * i : 3 * i + 3]
            backoff_weights = (strength + discount * context_tables) / len(
                sample_totals
            )
            parent_probs = totals.parent_probability(*parent_counts, discount)
            weight += backoff_weights[context_codes] * parent_probs[block.codes]

        unigram_log_probs = np.log10(
            (counts + 0.5) / (totals.tokens + 0.5 * (totals.words + 1))
        )
        sum_by_doc = partial(
            np.add.reduceat, indices=arrays.sizes_to_offsets(block.lengths)[:-1]
        )
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, mask=block.lacks_id),
                "held_out": block.held_out,
                "n_tokens": block.lengths,
                "n_known": sum_by_doc((counts > 0)[block.codes], dtype=np.int64),
                "train_tokens": np.full(len(block.lengths), int(totals.tokens)),
                "base_score": sum_by_doc(unigram_log_probs[block.codes]),
                "score": sum_by_doc(
                    np.log10(weight / (strength + counts[context_codes]))
                ),
            }
        )

    def _pair_shard(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (context ^ arrays.splitmix64_mix(word)) % self.pair_shards

    def _word_shard(self, words: np.ndarray) -> np.ndarray:
        return words % self.word_shards

    def _rng(self, sweep: int, level: int, inbox: Inbox) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries produce the same draws."""
        return np.random.default_rng([self.sampler.seed, sweep, level, inbox.shard])


def _build_token_blocks(
    sampler: Sampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = arrays.split_text_batches(batches, sampler.text_bytes_per_block)
    for block_id, batch in zip(parcels.generate_sender_ids(), slices):
        codes, vocabulary, word_counts = arrays.split_words(
            pc.ascii_lower(batch["text"])
        )
        block = TokenBlock(
            doc_ids=batch["doc_id"].fill_null(0).to_numpy(),
            lacks_id=batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
            held_out=batch["held_out"].to_numpy(zero_copy_only=False),
            lengths=word_counts + 1,
            words=np.append(
                arrays.hash_strings(vocabulary), arrays.hash_strings(pa.array([""]))
            ),
            codes=np.insert(codes, np.cumsum(word_counts), len(vocabulary)),
        )
        sizes = [1, len(block.codes), len(block.words)]
        yield parcels.to_record_batch(
            [build_message("block", block_id, *block)._replace(totals=sizes)], block_id
        )


def _sum_message_totals(messages: DataFrame, size: int) -> np.ndarray:
    sums = np.zeros(size)
    for pos, total in (
        messages.select(posexplode("totals")).groupBy("pos").sum("col").collect()
    ):
        sums[pos] = total
    return sums


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)
