"""A model shard stored as an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017).

Paths are keyed by the ``previous`` word, then the predicted ``word``, then the ``earlier`` word
that precedes both. The second level holds the bigrams, and the third the trigrams ending in them.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tradepanel.llm.common.arrays import lengths_to_offsets, run_start_mask
from tradepanel.llm.ngrams.succinct import EliasFano, PackedInts
from tradepanel.storage.task_files import resolve_file_system

NOT_FOUND = -1


class TrieLevel:
    """The nodes at one depth of the trie, sorted by parent and then by word.

    Both sequences are monotonic. The pointers hold the start offset of each parent's children.
    Word ids are stored as prefix sums: each is offset by the last value under the previous parent.
    """

    def __init__(self, parts: Iterator[np.ndarray]):
        self._pointers = EliasFano(parts)
        self._words = EliasFano(parts)

    @staticmethod
    def encode(
        parents: np.ndarray, words: np.ndarray, parent_count: int
    ) -> list[np.ndarray]:
        child_counts = np.bincount(parents, minlength=parent_count)
        deltas = np.where(run_start_mask(parents), words + 1, np.diff(words, prepend=0))
        return [
            *EliasFano.encode(lengths_to_offsets(child_counts)),
            *EliasFano.encode(lengths_to_offsets(deltas)),
        ]

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node of each (parent, word), or ``NOT_FOUND``. Sorted input is faster."""
        nodes = np.full(len(parents), NOT_FOUND)
        valid_indices = np.flatnonzero(parents != NOT_FOUND)
        is_run_start = run_start_mask(parents[valid_indices])
        run_parents = parents[valid_indices[is_run_start]]
        run_ids = np.cumsum(is_run_start) - 1
        bases = self._words[self._pointers[run_parents]]
        ends = self._pointers[run_parents + 1]
        positions, is_match = self._words.successors(
            bases[run_ids] + words[valid_indices] + 1
        )
        nodes[valid_indices] = np.where(
            is_match & (positions <= ends[run_ids]), positions - 1, NOT_FOUND
        )
        return nodes


class Trie:
    """A shard's trie levels and values, queried without decompressing its file.

    The file is memory-mapped if shared storage is mounted locally, and read in full otherwise.
    """

    def __init__(self, uri: str):
        file_system, path = resolve_file_system(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            buffers = pa.ipc.open_file(source).read_all()["bytes"]
        parts = (chunk.to_numpy() for chunk in buffers.chunks)
        self.roots = TrieLevel(parts)
        self.bigrams = TrieLevel(parts)
        self.trigrams = TrieLevel(parts)
        self.bigram_probability = PackedInts(parts)
        self.back_off = PackedInts(parts)
        self.trigram_probability = PackedInts(parts)

    @staticmethod
    def write(
        uri: str, bigrams: tuple[np.ndarray, ...], trigrams: tuple[np.ndarray, ...]
    ) -> int:
        """Write a shard and return its size in bytes. Idempotent, so task retries are safe.

        ``bigrams`` are the sorted columns (previous, word, probability, back-off), and ``trigrams``
        the sorted columns (bigram index, earlier, probability).
        """
        previous, words, *bigram_values = bigrams
        parents, earlier, *trigram_values = trigrams
        is_run_start = run_start_mask(previous)
        roots = previous[is_run_start]
        parts = [
            *TrieLevel.encode(np.zeros_like(roots), roots, 1),
            *TrieLevel.encode(np.cumsum(is_run_start) - 1, words, len(roots)),
            *TrieLevel.encode(parents, earlier, len(words)),
        ]
        for values in (*bigram_values, *trigram_values):
            parts += PackedInts.encode(values)

        table = pa.table({"bytes": pa.chunked_array(parts)})
        file_system, path = resolve_file_system(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)
        file_system.move(temp_path, path)
        return table.nbytes

    def find_bigrams(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        is_run_start = run_start_mask(previous)
        root_words = previous[is_run_start]
        roots = self.roots.children(np.zeros_like(root_words), root_words)
        return self.bigrams.children(roots[np.cumsum(is_run_start) - 1], words)
