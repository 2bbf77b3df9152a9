"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is estimated from in-domain documents, and a background model from all
documents. Both use the same order, the same smoothing relative to their size, and a shared
vocabulary of the words that occur at least `min_count` times in the target. Out-of-vocabulary words
map to a single unknown token. Each order is smoothed towards the next lower by a Dirichlet prior,

    P(word | context) = (count(context, word) + prior * P(word | shorter context))
                        / (count(context) + prior),

ending in a uniform distribution over the vocabulary. Scoring is leave-one-out: a document's own
n-grams are subtracted from the counts, since they would otherwise bias its loss downwards.

The models are never pruned, collected or broadcast. Counts are partitioned by 64-bit n-gram hash,
and each chunk of the corpus requests only the counts it needs (see `tally`).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from cuffline.llm import arrays, columns, tally
from cuffline.llm.units import Words

_MODELS = ("target", "background")
# Reserved names contain a space, so they can't match a real word. The `_TOTALS` keys hold the
# total token count, the unknown token count, and the vocabulary size.
_RESERVED_NAMES = (
    "start mark",
    "end mark",
    "unknown word",
    "all tokens",
    "unknown tokens",
    "known words",
)
_RESERVED_HASHES = np.array(
    [xxhash.xxh64_intdigest(name.encode()) for name in _RESERVED_NAMES], np.uint64
)
(_START, _END, _UNKNOWN), _TOTALS = _RESERVED_HASHES[:3], _RESERVED_HASHES[3:]
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class SmoothingConfig:
    """Hyperparameters for both models. `prior` is the background model's prior strength in tokens;
    the target model's is scaled down in proportion to its size."""

    order: int = 2
    min_count: int = 2
    prior: float = 1000.0


def cross_entropy_difference(
    docs: DataFrame,
    targets: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    **network_options: int,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `target_loss`, `background_loss` and the loss
    difference, `score`, in bits per token. Lower scores mean the text is closer to the target.

    The target corpus is the rows whose `doc_id` is in `targets`; to use an external corpus, add it
    to both inputs. Each full text is tokenized into ASCII-lowercased words followed by an end
    token, so null or empty text has only the end token. Each row is a separate document regardless
    of its id, so duplicate rows are each counted. If the target is empty, all words are out of
    vocabulary. Other columns are ignored, and empty input returns no rows. `network_options` is
    passed to `tally.ShuffleNetwork.sized_for` and does not affect the result.
    """
    network = tally.ShuffleNetwork.sized_for(docs, **network_options)
    tasks = _ScoringTasks(network, smoothing)

    # Partition chunks by id so the target ids can be joined without shuffling the texts again.
    id_bucket = pmod(xxhash64(columns.doc_id()), lit(network.size))
    target_ids_df = (
        targets.select(columns.doc_id())
        .dropna()
        .distinct()
        .withColumn("node", id_bucket)
    )

    def apply_to_chunks(
        task_fn: Callable[..., pa.Table], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Apply `task_fn` to each chunk's tokens and its responses from each previous round."""
        messages_df = target_ids_df
        rounds = range(len(response_dfs))
        for round_index, response_df in enumerate(response_dfs):
            messages_df = messages_df.unionByName(
                response_df.withColumn("round", lit(round_index)), True
            )

        def process_chunk(chunk: pa.Table, messages: pa.Table) -> pa.Table:
            if not len(chunk):
                return pa.table({})
            return task_fn(
                _TokenizedChunk(chunk, messages),
                *(messages.filter(pc.field("round") == n) for n in rounds),
            )

        node = (
            when(col("doc_id").isNull(), network.home())
            .otherwise(id_bucket)
            .alias("node")
        )
        chunks_df = docs.select(node, columns.doc_id(), columns.text_bytes())
        return (
            chunks_df.groupBy("node")
            .cogroup(messages_df.groupBy("node"))
            .applyInArrow(process_chunk, schema)
        )

    word_counts_df = tasks.words.answer(
        apply_to_chunks(tasks.ask_words, tally.MESSAGE_SCHEMA)
    )
    ngram_counts_df = tasks.grams.answer(
        apply_to_chunks(tasks.ask_grams, tally.MESSAGE_SCHEMA, word_counts_df)
    )
    scores_df = apply_to_chunks(
        tasks.score, _SCORE_SCHEMA, word_counts_df, ngram_counts_df
    )
    return scores_df.withColumn("score", col("target_loss") - col("background_loss"))


class _TokenizedChunk:
    """A chunk's token hashes, concatenated in document order in `hashes`."""

    def __init__(self, chunk: pa.Table, targets: pa.Table) -> None:
        self.node = tally.get_node_id(chunk)
        self.doc_ids = chunk["doc_id"]
        data, offsets = arrays.from_binary(chunk["text"])
        words = Words(
            arrays.to_binary(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
        )
        self.hashes = np.insert(words.hashes(), words.bounds[1:], _END)
        self.lengths = np.diff(words.bounds) + 1
        self.starts = arrays.lengths_to_offsets(self.lengths)[:-1]
        is_target = pc.is_in(self.doc_ids, targets["doc_id"], skip_nulls=True)
        self.in_target = self.spread(is_target.to_numpy())

    def spread(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def previous(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def counts(self, keys: np.ndarray) -> tuple[np.ndarray, tally.Records]:
        """Return the distinct values of per-token `keys` and their target and background counts."""
        distinct_keys, background_counts = np.unique(keys, return_counts=True)
        target_keys, counts = np.unique(keys[..., self.in_target], return_counts=True)
        target_counts = np.zeros_like(background_counts)
        target_counts[np.searchsorted(distinct_keys, target_keys)] = counts
        return distinct_keys, {"target": target_counts, "background": background_counts}

    def own_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return how often each token's key occurs within its own document."""
        salted_keys = keys + self.spread(np.arange(len(self.starts), dtype=np.uint64))
        _, inverse, counts = np.unique(
            salted_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


class _ScoringTasks:
    """The per-chunk scoring steps, defined in execution order."""

    def __init__(
        self, network: tally.ShuffleNetwork, smoothing: SmoothingConfig
    ) -> None:
        self.smoothing = smoothing
        aggregations = dict.fromkeys(_MODELS, ("u8", np.add))
        self.words = tally.AggregationRound(
            network, aggregations | {"first_node": ("u4", np.minimum)}
        )
        self.grams = tally.AggregationRound(network, aggregations)

    def ask_words(self, tokens: _TokenizedChunk) -> pa.Table:
        words, counts = tokens.counts(tokens.hashes)
        counts["first_node"] = np.full(len(words), tokens.node)
        return self.words.ask(tokens.node, words, counts)

    def ask_grams(self, tokens: _TokenizedChunk, word_responses: pa.Table) -> pa.Table:
        """Request n-gram counts and `_TOTALS`. Only a word's first node adds it to the vocabulary."""
        node = tokens.node
        word_totals = self.words.read(word_responses)
        word_indices, in_vocab, ngrams = self._in_vocabulary(tokens, word_totals)
        keys, counts = tokens.counts(ngrams[1:])
        num_new_words = np.count_nonzero(in_vocab & (word_totals["first_node"] == node))
        for model, is_oov in zip(
            _MODELS,
            (~in_vocab[word_indices[tokens.in_target]], ~in_vocab[word_indices]),
        ):
            counts[model] = np.append(
                counts[model], [len(is_oov), is_oov.sum(), num_new_words]
            )
        return self.grams.ask(node, np.append(keys, _TOTALS), counts)

    def score(
        self,
        tokens: _TokenizedChunk,
        word_responses: pa.Table,
        ngram_responses: pa.Table,
    ) -> pa.Table:
        word_totals = self.words.read(word_responses)
        ngram_totals = self.grams.read(ngram_responses)
        word_indices, in_vocab, ngrams = self._in_vocabulary(tokens, word_totals)
        ngram_indices = np.unique(ngrams[1:], return_inverse=True)[1].reshape(
            ngrams[1:].shape
        )
        in_doc_counts = np.stack(
            [tokens.spread(tokens.lengths), *map(tokens.own_counts, ngrams)]
        )
        corpus_size = float(ngram_totals["background"][-len(_TOTALS)])

        result = {"doc_id": tokens.doc_ids, "n_tokens": tokens.lengths}
        for model, in_training_set in zip(_MODELS, (tokens.in_target, True)):
            token_count, oov_count, vocab_size = ngram_totals[model][
                -len(_TOTALS) :
            ].tolist()
            unigram_counts = np.where(in_vocab, word_totals[model], oov_count)[
                word_indices
            ]
            higher_order_counts = ngram_totals[model][ngram_indices]
            counts = np.vstack(
                [
                    np.full(len(word_indices), float(token_count)),
                    unigram_counts,
                    higher_order_counts,
                ]
            )
            prior = self.smoothing.prior * max(token_count, 1) / corpus_size
            result[f"{model}_loss"] = _compute_losses(
                tokens, counts - in_doc_counts * in_training_set, prior, vocab_size + 1
            )
        return pa.table(result)

    def _in_vocabulary(
        self, tokens: _TokenizedChunk, word_totals: tally.Records
    ) -> tuple[np.ndarray, ...]:
        """Return each token's word index, an in-vocabulary mask over the distinct words, and the
        hash of the n-gram ending at each token for every order."""
        words, word_indices = np.unique(tokens.hashes, return_inverse=True)
        in_vocab = (word_totals["target"] >= self.smoothing.min_count) | (words == _END)
        ngrams = [np.where(in_vocab, words, _UNKNOWN)[word_indices]]
        while len(ngrams) < self.smoothing.order:
            context = arrays.mix64(
                tokens.previous(ngrams[-1], _START) + np.uint64(len(ngrams))
            )
            ngrams.append(arrays.mix64(context + ngrams[0]))
        return word_indices, in_vocab, np.stack(ngrams)


def _compute_losses(
    tokens: _TokenizedChunk, counts: np.ndarray, prior: float, vocab_size: int
) -> np.ndarray:
    """Compute each document's mean loss in bits from its n-gram counts of order 0 and up.

    The context count for a first token is taken from the end token, as both occur once per document.
    """
    end_token_counts = counts[1][tokens.starts + tokens.lengths - 1]
    context_counts = [
        counts[0],
        *(
            tokens.previous(lower_order, end_token_counts)
            for lower_order in counts[1:-1]
        ),
    ]
    probability = 1 / vocab_size
    for count, context_count in zip(counts[1:], context_counts):
        probability = (count + prior * probability) / (context_count + prior)
    return -np.add.reduceat(np.log2(probability), tokens.starts) / tokens.lengths
