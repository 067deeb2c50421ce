"""Build a frequency-ranked corpus vocabulary and encode texts as token ids."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common.arrays import (
    Ragged,
    slice_batches,
    list_array,
    lookup_sorted,
    sliced_udf,
    struct_array,
)
from tradepanel.llm.common.rows import (
    id_and_text_columns,
    materialize_with_row_ids,
    nest_columns,
)
from tradepanel.llm.common.shared import share
from tradepanel.llm.common.words import hash_strings, split_words
from tradepanel.llm.ngrams.succinct import decode_varints, encode_varints
from tradepanel.operators.joins import prevent_broadcast
from tradepanel.operators.ordering import number_rows
from tradepanel.storage.scratch import materialize, release

# The end-of-text token also serves as the context for the first word of a text.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
# Additive smoothing constant, applied to every token including the unknown token.
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class UnigramCounts:
    """Run-length encoded counts, indexed by token id.

    The distinct counts sum to at most the N tokens, so there are fewer than sqrt(2 N) + 2 runs.
    """

    first_ids: np.ndarray
    run_counts: np.ndarray
    tokens: int
    types: int

    def counts(self, ids: np.ndarray) -> np.ndarray:
        return self.run_counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        return (self.counts(ids) + PSEUDO_COUNT) / (
            self.tokens + PSEUDO_COUNT * (self.types + 1)
        )


def rank_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` as a 64-bit hash, with its ``count`` and rank-based ``id``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            counts = np.bincount(words.codes.values)
            yield pa.record_batch(
                {"word": hash_strings(words.distinct), "count": counts}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word long, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    ranked = number_rows(word_counts, [F.desc("count"), "word"])
    release(word_counts)
    return ranked.select(
        "word", "count", (F.col("position") - 1 + FIRST_WORD).alias("id")
    )


class Vocabulary:
    """Encodes texts as token ids, given :func:`rank_words` output and the number of ``texts``.

    The ``broadcast_words`` most frequent words are broadcast, at 16 bytes each. Rarer words are
    looked up with a join, so the vocabulary size is unbounded and the join has no hot keys.
    """

    def __init__(self, words: DataFrame, texts: int, broadcast_words: int = 1 << 19):
        runs = words.groupBy("count").agg(
            F.min("id").alias("id"), F.count("*").alias("words")
        )
        counts, ids, run_lengths = (
            column.to_numpy() for column in runs.toArrow().sort_by("id").columns
        )
        self.unigrams = UnigramCounts(
            first_ids=np.concatenate([[BOUNDARY, UNKNOWN], ids]),
            run_counts=np.concatenate([[texts, 0], counts]),
            tokens=texts + int(counts @ run_lengths),
            types=int(run_lengths.sum()) + (texts > 0),
        )
        is_common = F.col("id") < FIRST_WORD + broadcast_words
        common_words = (
            words.where(is_common).select("word", "id").toArrow().sort_by("word")
        )
        self._common = share(
            words.sparkSession, [column.to_numpy() for column in common_words.columns]
        )
        self._unigrams = share(words.sparkSession, self.unigrams)
        self._rare = words.where(~is_common).select("word", "id")

    def encode(
        self, docs: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a materialized table of each document's ``row``, ``row_id`` and varint ``ids``.

        Also includes ``n_tokens``, ``n_known`` and ``base_score``, the log10 unigram probability.
        """
        partial_df = self._with_common_words(
            nest_columns(docs, columns, text=id_and_text_columns()["text"])
        )
        rare_matches = partial_df.select("row_id", F.inline("gaps")).join(
            prevent_broadcast(self._rare), "word"
        )
        rare_by_row = rare_matches.groupBy("row_id").agg(
            F.collect_list(F.struct("place", "id")).alias("fills")
        )
        encoded_df = self._with_rare_words(
            partial_df.join(rare_by_row, "row_id", "left")
        )
        release(partial_df)
        return encoded_df

    def _with_common_words(self, rows: DataFrame) -> DataFrame:
        common_words = self._common

        def encode_common_words(texts: pa.Array) -> pa.Array:
            words = split_words(pc.ascii_lower(texts))
            hashes = hash_strings(words.distinct)
            ids = words.spread(lookup_sorted(*common_words.value, hashes, UNKNOWN))
            is_unmatched = ids.values == UNKNOWN
            unmatched_hashes = hashes[words.codes.values[is_unmatched]]
            unmatched = struct_array(
                place=ids.positions()[is_unmatched], word=unmatched_hashes
            )
            terminated_ids = Ragged(
                np.insert(ids.values, ids.offsets()[1:], BOUNDARY), ids.lengths + 1
            )
            return struct_array(
                ids=encode_varints(terminated_ids),
                gaps=list_array(unmatched, ids.sums(is_unmatched)),
            )

        encode_udf = sliced_udf(
            encode_common_words,
            "ids binary, gaps array<struct<place: long, word: long>>",
        )
        rows = rows.withColumn("draft", encode_udf("text")).select("row", "draft.*")
        return materialize_with_row_ids(rows, "drafts")

    def _with_rare_words(self, partial_df: DataFrame) -> DataFrame:
        unigrams = self._unigrams

        def fill_rare_words(partial_ids: pa.Array, rare_matches: pa.Array) -> pa.Array:
            ids = decode_varints(partial_ids)
            positions, rare_ids = (
                field.to_numpy() for field in rare_matches.flatten().flatten()
            )
            text_starts = np.repeat(
                ids.offsets()[:-1], rare_matches.value_lengths().fill_null(0)
            )
            ids.values[text_starts + positions] = rare_ids
            scores = np.log10(unigrams.value.probabilities(ids.values))
            return struct_array(
                ids=encode_varints(ids),
                n_tokens=ids.lengths,
                n_known=ids.sums((ids.values != UNKNOWN) & (unigrams.value.tokens > 0)),
                base_score=np.add.reduceat(scores, ids.offsets()[:-1]),
            )

        fill_udf = sliced_udf(
            fill_rare_words,
            "ids binary, n_tokens long, n_known long, base_score double",
        )
        rows = partial_df.withColumn("filled", fill_udf("ids", "fills"))
        return materialize(rows.select("row", "row_id", "filled.*"), "token-ids")
