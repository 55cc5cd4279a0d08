"""Apply a vocabulary's byte-pair encoding (BPE) merges to a batch of words in rank order.

Each word's tokens form a linked list. An inverted index maps each merge to the positions where its token
pair occurs. A merge is applied at all its positions in one step, and only the new pairs it forms with
neighbouring tokens are added to the index. Stale entries are discarded lazily.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.llm.arrays import groups, offsets

# Limits the size of a broadcast vocabulary.
MAX_TOKENS = 2**20
# Sentinel for word boundaries and tokens removed by a merge; never part of a mergeable pair.
_NONE = -1


class MergeTable(NamedTuple):
    """Array-backed vocabulary: ``tokens`` by id, the id of each byte, and the merged id for each of ``pairs``."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "MergeTable":
        """Build a table in which any two tokens that concatenate to a third merge into it, at that token's rank."""
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        if (
            len(tokens_by_id) < len(ranks)
            or min(tokens_by_id) < 0
            or max(tokens_by_id) >= MAX_TOKENS
        ):
            raise ValueError(f"ranks must be different, from 0 and below {MAX_TOKENS}")
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # Append a sentinel greater than any pair so that binary search results stay in bounds.
        pairs, merged_ids = np.array([*merges, (2**62, _NONE)]).T
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, pairs.copy(), merged_ids.astype(np.int32))

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair does not merge."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.merged_ids[indices], _NONE)


def apply_merges(words: pa.Array, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all ``words`` and the token count of each word.

    Within a word, the lowest-ranked pair merges first, with ties going to the leftmost. A word that is
    already in the vocabulary is encoded as that single token.
    """
    word_ids = pc.index_in(words, table.tokens).fill_null(_NONE).to_numpy()
    needs_merging = word_ids == _NONE
    boundaries = offsets(
        np.where(needs_merging, pc.binary_length(words).to_numpy(), 1) + 1
    )
    whole_word_positions = boundaries[:-1][~needs_merging] + 1
    is_byte = np.ones(boundaries[-1] + 1, bool)
    is_byte[boundaries] = is_byte[whole_word_positions] = False
    ids = np.full(len(is_byte), _NONE, np.int32)
    ids[whole_word_positions] = word_ids[~needs_merging]
    word_bytes = b"".join(words.filter(needs_merging).to_numpy(zero_copy_only=False))
    ids[is_byte] = table.byte_ids[np.frombuffer(word_bytes, np.uint8)]

    _BpeMerger(ids, boundaries, table).run()
    token_positions = np.flatnonzero(ids != _NONE)
    return ids[token_positions], np.diff(np.searchsorted(token_positions, boundaries))


class _BpeMerger:
    """Merges ``ids`` in place. ``boundaries`` are the separator positions before, between and after the words."""

    def __init__(self, ids: np.ndarray, boundaries: np.ndarray, table: MergeTable):
        self.ids = ids
        self.gaps = boundaries
        self.table = table
        positions = np.arange(len(ids), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pair_ranks = np.full(len(ids), _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for chunk in np.array_split(positions[:-1], 1 + len(ids) // 2**18):
            self._file(chunk)

    def run(self) -> None:
        while self.due:
            rank = heapq.heappop(self.due)
            candidates = np.concatenate(self.index.pop(rank))
            valid_positions = np.sort(candidates[self.pair_ranks[candidates] == rank])
            if len(valid_positions):
                self._merge(rank, self._next_in_turn(rank, valid_positions))
                self._file(valid_positions[self.pair_ranks[valid_positions] == rank])

    def _file(self, positions: np.ndarray) -> None:
        """Add the pairs starting at ``positions`` to the inverted index."""
        if not len(positions):
            return
        ranks = self.pair_ranks[positions] = self.table.ranks_of(
            self.ids[positions], self.ids[self.after[positions]]
        )
        for rank, indices in groups(ranks):
            if rank != _NONE:
                if rank not in self.index:
                    heapq.heappush(self.due, rank)
                self.index.setdefault(rank, []).append(positions[indices])

    def _next_in_turn(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the subset of ``positions`` that sequential BPE would merge before any other pair."""
        word_indices = np.searchsorted(self.gaps, positions)
        is_first_in_word = np.diff(word_indices, prepend=-1) != 0
        if is_first_in_word.all():
            return positions
        # In a run such as "aaaaa" the pairs overlap, so only every other pair merges.
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        non_overlapping = (
            indices - np.maximum.accumulate(indices * is_run_start)
        ) % 2 == 0
        positions = positions[non_overlapping]
        is_first_in_word = is_first_in_word[non_overlapping]

        # A merge can create a lower-ranked pair that takes priority, so defer the remaining merges in that word.
        merged_ids = np.full(len(positions), rank)
        successors = self.after[self.after[positions]]
        left_ids = np.where(
            np.append(False, successors[:-1] == positions[1:]),
            rank,
            self.ids[self.before[positions]],
        )
        new_ranks = np.stack(
            [
                self.table.ranks_of(left_ids, merged_ids),
                self.table.ranks_of(merged_ids, self.ids[successors]),
            ]
        )
        prior_preemptions = offsets(
            ((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0)
        )[:-1]
        return positions[
            prior_preemptions
            == np.maximum.accumulate(prior_preemptions * is_first_in_word)
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        self.ids[positions] = rank
        self.ids[right_positions] = self.pair_ranks[right_positions] = _NONE
        successors = self.after[positions] = self.after[right_positions]
        self.before[successors] = positions
        predecessors = self.before[positions]
        is_merged = np.append(False, predecessors[1:] == positions[:-1])
        self._file(np.concatenate([predecessors[~is_merged], positions]))
