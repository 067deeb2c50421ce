"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008).

A signature consists of an anchor (an article or auxiliary verb) and the chain of content words that
follows it. Anchors are frequent in prose and rare in boilerplate such as menus and banners, so a
fingerprint captures a page's main content. Identical texts have identical fingerprints, regardless
of the rest of the corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common.arrays import (
    Ragged,
    hash_columns,
    run_start_mask,
    sliced_udf,
)
from tradepanel.llm.common.rows import (
    materialize_with_row_ids,
    unnest_columns,
    nest_columns,
)
from tradepanel.llm.common.words import hash_strings, split_words, normalize_words
from tradepanel.llm.similarity.prefix_index import (
    Threshold,
    contested,
    generate_candidate_pairs,
)
from tradepanel.llm.similarity.set_join import SetSimilarityJoin

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had do does did can will
    der die das den dem des ein eine einen ist sind war hat wird
    le la les un une du est sont ont
    el los las una del es son ha
    """.split())
# Prepositions, conjunctions and pronouns of the same languages, also skipped when building chains.
FUNCTION_WORDS = tuple("""
    of and or to in on at by for from with as that this it not
    und oder zu im von mit auf für als nicht sich
    de et ou en dans pour sur par que qui pas ce il
    y al con por para se su no
    """.split())


@dataclass(frozen=True)
class SpotSigs:
    """Signature settings: ``chain`` content words per anchor, taken at a stride of ``distance``.

    Words are normalized by lowercasing A-Z and stripping leading and trailing punctuation. Chains
    are truncated at the end of the text. If a span with no new anchor covers more than half of a
    text, as in a list or an unsupported language, every word in that span becomes an anchor. As a
    result, only null or blank text has an empty fingerprint.
    """

    chain: int = 2
    distance: int = 1
    anchors: Sequence[str] = ANCHORS
    function_words: Sequence[str] = FUNCTION_WORDS

    def __post_init__(self) -> None:
        if min(self.chain, self.distance) < 1:
            raise ValueError("the chain length and the distance must be at least 1")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit hashes of a text's distinct signatures, in ascending order."""
        return sliced_udf(partial(_compute_signatures, **asdict(self)), "array<long>")(
            text
        )

    def groups(
        self,
        docs: DataFrame,
        similarity: float = 0.8,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return each document's ``columns`` (default: all) with its group of similar fingerprints.

        ``component_id`` is the minimum ID in the connected component, and ``kept`` flags one row
        with that ID. Empty fingerprints match nothing, and null IDs sort last.
        """
        set_cols = {
            "doc_id": F.col("doc_id").cast("long"),
            "elements": self.fingerprint("text"),
        }
        rows = materialize_with_row_ids(
            nest_columns(docs, columns, **set_cols), "fingerprints"
        )
        join = SetSimilarityJoin(
            rows, Threshold.of(similarity), _find_candidates_by_length
        )
        return unnest_columns(join.groups(), "component_id", "kept")


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float | None = None
) -> Column:
    """Compute the Jaccard similarity of two fingerprints, or 1 if both are empty.

    If ``min_similarity`` is set, lower scores are returned as 0, and a length filter skips the
    comparison for pairs that cannot reach it.
    """
    sizes = F.size(left).cast("long"), F.size(right).cast("long")
    overlap = F.size(F.array_intersect(left, right)).cast("long")
    union = sizes[0] + sizes[1] - overlap
    similarity = F.coalesce(F.try_divide(overlap, union), F.lit(1.0))
    if min_similarity is None:
        return similarity
    threshold = Threshold.of(min_similarity)
    length_filter = threshold.is_met(F.least(*sizes), F.greatest(*sizes))
    return F.when(
        length_filter & threshold.is_met(overlap, union), similarity
    ).otherwise(0.0)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per signature."""
    return F.array_join(
        F.transform(fingerprint, lambda sig: F.lpad(F.hex(sig), 16, "0")), ""
    )


def _compute_signatures(
    texts: pa.Array,
    chain: int,
    distance: int,
    anchors: Sequence[str],
    function_words: Sequence[str],
) -> pa.Array:
    words = split_words(texts)
    word_hashes = hash_strings(normalize_words(words.distinct))
    in_anchors, in_function_words = (
        np.isin(
            word_hashes, hash_strings(normalize_words(pa.array(word_list, pa.string())))
        )
        for word_list in (anchors, function_words)
    )
    tokens = words.spread(word_hashes)
    is_content = words.spread(~in_anchors & ~in_function_words).values
    is_anchor = words.spread(in_anchors).values
    span_ids = np.cumsum(is_anchor | run_start_mask(tokens.owners()))
    is_anchor |= 2 * np.bincount(span_ids)[span_ids] > np.repeat(
        tokens.lengths, tokens.lengths
    )

    anchor_tokens = tokens.where(is_anchor)
    content_tokens = tokens.where(is_content)
    text_ends = np.repeat(content_tokens.offsets()[1:], anchor_tokens.lengths)
    last_content_index = np.cumsum(is_content)[is_anchor] - 1
    padded_content = np.append(content_tokens.values, 0)
    signature_parts = [anchor_tokens.values]
    for step in range(1, chain + 1):
        indices = last_content_index + step * distance
        signature_parts.append(
            padded_content[np.where(indices < text_ends, indices, -1)]
        )
    return (
        Ragged(hash_columns(*signature_parts), anchor_tokens.lengths)
        .distinct()
        .to_arrow()
    )


def _find_candidates_by_length(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Generate candidate pairs from an inverted index partitioned by set length.

    Partition bounds grow by a factor slightly above 1 / threshold, so matching sets are in the same
    or adjacent partitions. Each set probes its own partition and is also indexed in the one below.
    """
    log_growth = math.log(threshold.denominator / threshold.numerator) + 1e-6
    partition = F.floor(F.log("size") / log_growth) - F.when(
        F.col("scan"), 0
    ).otherwise(1)
    entries = entries.withColumn("scan", F.explode(F.lit([True, False])))
    entries = entries.withColumns(
        {"key": F.xxhash64("key", partition), "weight": F.lit(1)}
    )
    return generate_candidate_pairs(contested(entries), threshold)
