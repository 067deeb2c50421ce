"""Executor-side trigram operations: shard assignment, shard building and scoring.

The model uses hierarchical Dirichlet smoothing (MacKay and Peto, 1995). For a word w after u and v:

    P(w | u v) = (c(u v w) + m P(w | v)) / (c(u v) + m)
    P(w | v)   = (c(v w) + m(v) P(w)) / (c(v) + m(v)),   m(v) = m (c(v) + 1) ** 0.75

The second prior grows with the context count at the same rate as the number of distinct successors.
The back-off weight m / (c(u v) + m) is applied one token early, when u v is the current bigram, and
is divided out of the stored trigram probability (Heafield, Koehn and Lavie, EMNLP 2012). Each token
then needs only one shard, and a text's score is simply the sum of the per-shard scores.
"""

from dataclasses import dataclass, field

import numpy as np

from tradepanel.llm.common.arrays import lookup_sorted, hash_columns, run_start_mask
from tradepanel.llm.ngrams.trie import NOT_FOUND, Trie
from tradepanel.llm.ngrams.vocabulary import BOUNDARY, FIRST_WORD, UnigramCounts

# Heaps' law exponent, which describes how vocabulary size grows with token count.
_PRIOR_GROWTH = 0.75


@dataclass(frozen=True)
class ModelConfig:
    """Smoothing, quantisation and sharding settings for a model.

    ``prior`` is the weight m of the lower-order context. Log10 probabilities are stored in steps of
    1 / ``resolution``. A shard holds the n-grams of about ``shard_tokens`` training tokens, and
    building it takes roughly 150 bytes per token. Scores do not depend on the shard size.
    """

    prior: float = 5.0
    resolution: int = 64
    shard_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.prior, self.resolution, self.shard_tokens) <= 0:
            raise ValueError(
                "the prior, the resolution and the shard size must be positive"
            )

    @property
    def hot_count(self) -> int:
        """Minimum count at which a word or bigram is a hot key and is salted across shards."""
        return max(self.shard_tokens // 8, 1)


@dataclass(frozen=True)
class ShardLayout:
    """A model's shard layout. Hot bigrams are sorted by hash and number at most eight per shard."""

    folder: str
    settings: ModelConfig
    unigrams: UnigramCounts
    hot_pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    hot_pair_counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def count(self) -> int:
        return self.unigrams.tokens // self.settings.shard_tokens + 1

    def may_be_hot(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the bigrams whose words are both frequent enough to form a hot bigram."""
        ids = self.unigrams.first_ids[FIRST_WORD:]
        counts = self.unigrams.run_counts[FIRST_WORD:]
        first_cold_id = ids[counts < self.settings.hot_count].min(
            initial=np.iinfo(np.int64).max
        )
        return (prev_ids < first_cold_id) & (word_ids < first_cold_id)

    def route(
        self, prev_ids: np.ndarray, word_ids: np.ndarray, prev2_ids: np.ndarray
    ) -> np.ndarray:
        """Return the shard id of each trigram.

        The partition key is the previous word. To limit skew, a hot word is salted with the word
        after it, and a hot bigram with the word before it.
        """
        hot_threshold = self.settings.hot_count
        word_buckets = self.unigrams.counts(prev_ids) // hot_threshold + 1
        keys = hash_columns(prev_ids, hash_columns(word_ids) % word_buckets)
        bigram_buckets = self._known_counts(prev_ids, word_ids) // hot_threshold + 1
        hot_idx = np.flatnonzero(bigram_buckets > 1)
        keys[hot_idx] = hash_columns(
            keys[hot_idx],
            word_ids[hot_idx],
            hash_columns(prev2_ids[hot_idx]) % bigram_buckets[hot_idx],
        )
        return keys % self.count

    def build(self, shard_id: int, trigrams: np.ndarray) -> tuple[int, int, int]:
        """Write a shard from :func:`counted` trigrams; return its bigram, trigram and byte counts."""
        prev_ids, word_ids, prev2_ids, counts = trigrams
        is_new_bigram = run_start_mask(prev_ids, word_ids)
        # A text's first word is preceded only by the boundary token, so it has no trigram.
        has_trigram = prev_ids != BOUNDARY
        parents = (np.cumsum(is_new_bigram) - 1)[has_trigram]
        prev_ids = prev_ids[is_new_bigram]
        word_ids = word_ids[is_new_bigram]
        bigram_counts = np.add.reduceat(counts, np.flatnonzero(is_new_bigram))
        bigram_counts = np.maximum(
            bigram_counts, self._known_counts(prev_ids, word_ids)
        )

        bigram_probs, back_off = self._smoothed(prev_ids, word_ids, bigram_counts)
        trigram_probs = (
            bigram_probs[parents] + counts[has_trigram] / self.settings.prior
        )
        size_bytes = Trie.write(
            self._file(shard_id),
            (
                prev_ids,
                word_ids,
                self._quantised(bigram_probs),
                self._quantised(back_off),
            ),
            (parents, prev2_ids[has_trigram], self._quantised(trigram_probs)),
        )
        return len(word_ids), len(parents), size_bytes

    def score(self, shard_id: int, trigrams: np.ndarray) -> np.ndarray:
        """Return each (prev, word, prev2) trigram's score contribution, in quantisation steps."""
        trie = Trie(self._file(shard_id))
        order = _trie_sort_order(trigrams)
        prev_ids, word_ids, prev2_ids = trigrams.take(order, axis=1)
        is_new_bigram = run_start_mask(prev_ids, word_ids)
        prev_ids = prev_ids[is_new_bigram]
        word_ids = word_ids[is_new_bigram]
        bigram_idx = np.cumsum(is_new_bigram) - 1

        bigram_nodes = trie.find_bigrams(prev_ids, word_ids)
        is_found = bigram_nodes != NOT_FOUND
        smoothed = self._smoothed(
            prev_ids, word_ids, self._known_counts(prev_ids, word_ids)
        )
        bigram_log_probs, back_off = map(self._quantised, smoothed)
        bigram_log_probs[is_found] = trie.bigram_probability[bigram_nodes[is_found]]
        back_off[is_found] = trie.back_off[bigram_nodes[is_found]]

        log_probs = bigram_log_probs[bigram_idx]
        trigram_nodes = trie.trigrams.children(bigram_nodes[bigram_idx], prev2_ids)
        log_probs[trigram_nodes != NOT_FOUND] = trie.trigram_probability[
            trigram_nodes[trigram_nodes != NOT_FOUND]
        ]
        scores = np.empty_like(log_probs)
        scores[order] = log_probs + back_off[bigram_idx]
        return scores

    def _known_counts(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return each hot bigram's total count across its salt buckets, and 0 for other bigrams."""
        counts = np.zeros_like(word_ids)
        candidate_idx = np.flatnonzero(self.may_be_hot(prev_ids, word_ids))
        hashes = hash_columns(prev_ids[candidate_idx], word_ids[candidate_idx])
        counts[candidate_idx] = lookup_sorted(
            self.hot_pairs, self.hot_pair_counts, hashes, 0
        )
        return counts

    def _smoothed(
        self, prev_ids: np.ndarray, word_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's smoothed probability and its back-off weight for the next token."""
        prior = self.settings.prior
        context_counts = self.unigrams.counts(prev_ids)
        weights = prior * (context_counts + 1) ** _PRIOR_GROWTH
        probabilities = (counts + weights * self.unigrams.probabilities(word_ids)) / (
            context_counts + weights
        )
        return probabilities, np.where(
            word_ids == BOUNDARY, 1, prior / (counts + prior)
        )

    def _quantised(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(probabilities) * self.settings.resolution).astype(
            np.int64
        )

    def _file(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id}.arrow"


def extract_trigrams(
    token_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (prev, word, prev2) ids for each token of concatenated, boundary-terminated texts.

    ``prev`` is the token one position back and ``prev2`` is the token two positions back.
    """
    prev_ids = np.roll(token_ids, 1)
    return (
        prev_ids,
        token_ids,
        np.where(prev_ids == BOUNDARY, BOUNDARY, np.roll(token_ids, 2)),
    )


def counted(records: np.ndarray) -> np.ndarray:
    """Sort (prev, word, prev2, count) records and sum the counts of duplicate trigrams."""
    order = _trie_sort_order(records[:3])
    starts = np.flatnonzero(run_start_mask(*(column[order] for column in records[:3])))
    aggregated = records.take(order[starts], axis=1)
    aggregated[3] = np.add.reduceat(records[3][order], starts)
    return aggregated


def _trie_sort_order(columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort by all columns, which are bit-packed into one key for speed."""
    sort_key = columns[0]
    for column in columns[1:]:
        bit_width = int(column.max(initial=0)).bit_length()
        if int(sort_key.max(initial=0)).bit_length() + bit_width > 63:
            sort_key = np.unique(sort_key, return_inverse=True)[1]
        sort_key = sort_key << bit_width | column
    return np.argsort(sort_key)
