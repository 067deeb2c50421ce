"""Encode texts with a ``tokenizers`` file, caching token IDs to avoid re-encoding words."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from tradepanel.llm.common.arrays import Ragged, binary_array, get_byte_view, list_array

# Each worker's cache uses 16 bytes per slot and 4 bytes per token ID, about 100 MB in total.
_CACHE_SLOTS, _CACHE_IDS = 1 << 22, 1 << 23
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64

_SPACE = 1
_LETTER = 2
_STOP = 4
_PRINTABLE = 8
_TWO_BYTE_LEAD = 16
_BYTE_FLAGS = np.zeros(256, np.uint8)
_BYTE_FLAGS[list(b" \t\n\r")] |= _SPACE
_BYTE_FLAGS[[byte for byte in range(128) if chr(byte).isalpha()]] |= _LETTER
_BYTE_FLAGS[list(b".,;:!?")] |= _STOP
_BYTE_FLAGS[0x21:0x7F] |= _PRINTABLE
# Exclude 0xC2, the only lead byte of two-byte UTF-8 characters that can be whitespace.
_BYTE_FLAGS[0xC3:0xE0] |= _TWO_BYTE_LEAD

# The representation of a space in byte-level vocabularies.
_BYTE_SPACE = "Ġ"

# Covers every kind of split point, to check whether a tokenizer can safely encode fragments.
_PROBE_TEXT = (
    "  One, two.\n\nIt's  ÉTÉ  été\t3.14 (x)!\r\n Straße?! 你好 end.\n\nso: of the \n"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer, loaded once from ``path`` and broadcast, that appends ``end_id`` to each text.

    No other special tokens are added, and nothing is truncated. A special token that appears
    literally in a text is encoded as that token, unless ``special_as_text`` is set. Null text is
    treated as empty.

    Most tokenizers never merge across word boundaries. For those, texts are split into fragments at
    word boundaries, and each worker stores the token IDs of fragments in a fixed-size cache. If
    splitting changes the encoding of a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, path: str, end_id: int, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._special_as_text = special_as_text
        tokenizer = self._new_tokenizer()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(f"a {token} b{token}." for token in added_tokens)
        fragments, _ = _split_fragments(pa.array([probe]), cut=True)
        whole_ids, split_ids = (
            _encode_texts(tokenizer, texts) for texts in (pa.array([probe]), fragments)
        )
        self.cuts_texts = np.array_equal(whole_ids.values, split_ids.values)

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each worker rebuilds them."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token IDs of each text."""
        fragments, text_offsets = _split_fragments(texts.fill_null(""), self.cuts_texts)
        dict_encoded = fragments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[text_offsets]
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self._end_id)
        return Ragged(terminated_ids, np.diff(offsets).astype(np.int64) + 1)

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        digests = b"".join(
            map(xxhash.xxh3_128_digest, fragments.to_numpy(zero_copy_only=False))
        )
        digests = np.frombuffer(digests, np.int64).reshape(-1, 2)
        is_hit, cached_ids = self._cache.get(digests)
        new_ids = self._encode_fragments(fragments.filter(~is_hit))
        self._cache.put(digests[~is_hit], new_ids)
        return _interleave(is_hit, cached_ids, new_ids)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments, concatenating plain words to amortize the tokenizer's call overhead.

        One token in each word marks its start or end. If these boundary tokens do not line up with
        the words, or the tokenizer has none, each fragment is encoded separately.
        """
        texts = fragments.view(pa.string())
        is_word = pc.match_substring_regex(texts, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        is_word &= self.cuts_texts
        words = get_byte_view(fragments.filter(is_word))
        chunk_offsets = np.append(
            words.offsets()[:-1:_WORDS_PER_TEXT], len(words.values)
        )
        ids = _encode_texts(
            self._tokenizer, binary_array(words.values, chunk_offsets)
        ).values
        is_boundary, marks_word_end = self._word_marks
        boundaries = np.flatnonzero(is_boundary[ids.to_numpy()])
        offsets = (
            np.append(0, boundaries + 1)
            if marks_word_end
            else np.append(boundaries, len(ids))
        )
        if len(boundaries) != len(words.lengths) or offsets[-1] - offsets[0] != len(
            ids
        ):
            return _encode_texts(self._tokenizer, fragments)
        non_word_ids = _encode_texts(self._tokenizer, fragments.filter(~is_word))
        return _interleave(is_word, list_array(ids, np.diff(offsets)), non_word_ids)

    @cached_property
    def _word_marks(self) -> tuple[np.ndarray, bool]:
        """A mask of word-boundary token IDs, and whether they mark word ends rather than starts."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_boundary[token_id] = (
                token.endswith(suffix) if suffix else token.startswith(_BYTE_SPACE)
            )
        return is_boundary, bool(suffix)

    @cached_property
    def _cache(self) -> "_Cache":
        return _Cache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._new_tokenizer()

    def _new_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _Cache:
    """Direct-mapped cache of token ID lists, keyed by 128-bit digest.

    A new entry evicts the one in its slot, and the cache is cleared when the ID buffer is full.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(
            _CACHE_SLOTS, [("tag", "i8"), ("start", "i4"), ("length", "i4")]
        )
        self._ids = np.empty(_CACHE_IDS, np.int32)
        self._used = 0

    def get(self, digests: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of cache hits and the token ID lists for those hits."""
        slots = self._slots.take(digests[:, 0] % _CACHE_SLOTS)
        is_hit = slots["tag"] == digests[:, 1]
        lengths = slots["length"][is_hit]
        starts = Ragged(np.repeat(slots["start"][is_hit], lengths), lengths)
        return (
            is_hit,
            Ragged(self._ids[starts.values + starts.positions()], lengths).to_arrow(),
        )

    def put(self, digests: np.ndarray, id_lists: pa.ListArray) -> None:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy() + self._used
        if offsets[-1] > _CACHE_IDS:
            self._slots["tag"], self._used = 0, 0
            return
        fields = [digests[:, 1], offsets[:-1], np.diff(offsets)]
        self._slots.put(
            digests[:, 0] % _CACHE_SLOTS, np.rec.fromarrays(fields, self._slots.dtype)
        )
        self._ids[self._used : offsets[-1]], self._used = ids, offsets[-1]


def _split_fragments(texts: pa.Array, cut: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments of all texts and each text's offset into them.

    If ``cut`` is set, texts are split before whitespace that follows a word, and between a letter
    and any of ``.,;:!?``.
    """
    data = get_byte_view(texts)
    is_split = np.zeros(len(data.values) + 1, bool)
    if cut:
        flags = _BYTE_FLAGS.take(data.values)
        in_word = flags & _PRINTABLE > 0
        in_word[1:] |= flags[:-1] & _TWO_BYTE_LEAD > 0
        is_split[1:-1] = in_word[:-1] & (flags[1:] & _SPACE > 0)
        is_split[1:-1] |= (flags[:-1] & _LETTER > 0) & (flags[1:] & _STOP > 0)
    is_split[data.offsets()] = True
    split_offsets = np.flatnonzero(is_split)
    return binary_array(data.values, split_offsets), np.searchsorted(
        split_offsets, data.offsets()
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ids: list[list[int]] = []
    for start in range(0, len(values), _TEXTS_PER_CALL):
        batch = [
            text.decode(errors="replace") for text in values[start:][:_TEXTS_PER_CALL]
        ]
        ids += [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return Ragged(np.fromiter(chain.from_iterable(ids), np.int32), lengths).to_arrow()


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
