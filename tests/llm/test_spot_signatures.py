import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import row_multiset, table
from tradepanel.llm.similarity.spot_signatures import (
    SpotSigs,
    fingerprint_to_hex,
    jaccard_similarity,
)


def reference_signatures(text: str | None, method: SpotSigs) -> set:
    tokens = [word.strip(string.punctuation) for word in words(text)]
    stopwords = {*method.anchors, *method.function_words}
    anchor_positions = [
        pos for pos, token in enumerate(tokens) if token in method.anchors
    ]
    spans = [range(*bounds) for bounds in pairwise([0, *anchor_positions, len(tokens)])]
    anchorless_span = next((span for span in spans if 2 * len(span) > len(tokens)), ())
    signatures, next_tokens = set(), []
    for pos, token in reversed(list(enumerate(tokens))):
        if token in method.anchors or pos in anchorless_span:
            signatures.add(
                (token, *next_tokens[method.distance - 1 :: method.distance])
            )
        if token not in stopwords:
            next_tokens = [token, *next_tokens][: method.chain * method.distance]
    return signatures


def fingerprints(spark, texts, method: SpotSigs) -> list[set]:
    docs = documents(spark, enumerate(texts)).select(
        "doc_id", method.fingerprint("text")
    )
    return [set(signatures) for _, signatures in sorted(docs.collect())]


def test_signature_is_anchor_followed_by_content_words(spark):
    text = "At a rally to kick off the campaign, for THE end."
    expected = {("a", "rally", "kick"), ("the", "campaign", "end"), ("the", "end")}
    assert reference_signatures(text, SpotSigs()) == expected
    original, with_boilerplate = fingerprints(
        spark, [text, f"Home | News | Login {text}"], SpotSigs()
    )
    assert len(original) == 3 and original == with_boilerplate


def test_list_without_anchors_keeps_signatures_when_prose_is_appended(spark):
    list_text = " ".join(f"item{n}" for n in range(100))
    original, extended = fingerprints(
        spark, [list_text, f"{list_text} {generate_text(0, 30)}"], SpotSigs()
    )
    assert len(original) == 100 and len(original & extended) == 98


@pytest.mark.parametrize("method", [SpotSigs(), SpotSigs(3, 2, ["the"], [])])
def test_fingerprint_overlap_matches_reference_signatures(spark, method):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        replace_random_words(generate_text(1, 90), n, n) for n in range(6)
    ]
    actual = fingerprints(spark, texts, method)
    expected = [reference_signatures(t, method) for t in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_jaccard_similarity_is_exact_or_pruned_to_zero(spark):
    pairs = [
        ([], []),
        ([1], []),
        ([1, 2, 3], [2, 3, 4]),
        ([1], [1, 2, 3]),
        ([-1, 2], [2, 3]),
    ]
    df = table(spark, "a array<long>, b array<long>", pairs)
    a, b = F.col("a"), F.col("b")
    result = df.select(
        jaccard_similarity(a, b), jaccard_similarity(a, b, 0.5), fingerprint_to_hex(a)
    ).collect()
    exact, pruned, hex_strings = zip(*result, strict=True)
    assert exact == pytest.approx((1, 0, 1 / 2, 1 / 3, 1 / 3))
    assert pruned == (1, 0, 0.5, 0, 0)
    assert (hex_strings[0], hex_strings[-1]) == ("", "F" * 16 + "0" * 15 + "2")


@pytest.mark.parametrize("similarity", [0.5, 0.9])
def test_groups_match_brute_force_across_length_partitions(spark, similarity):
    texts = [
        generate_text(n, int((60 + 9 * n) * fraction))
        for n in range(40)
        for fraction in (0.5, 0.92, 1)
    ]
    rows = [*EDGE_CASE_ROWS, *((n, text, "web") for n, text in enumerate(texts, 100))]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = SpotSigs().groups(docs, similarity).collect()
    ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(row[1], SpotSigs()) for row in rows]
    component_ids, num_components = corpora.components(ids, signature_sets, similarity)
    actual = row_multiset((row.doc_id, row.component_id) for row in result)
    assert actual == row_multiset(zip(ids, component_ids, strict=True))
    assert sum(row.kept for row in result) == num_components
    corpora.assert_extra_columns_preserved(result, replaced="kept")


def test_empty_input_returns_no_rows(spark):
    assert SpotSigs().groups(documents(spark, [])).count() == 0
