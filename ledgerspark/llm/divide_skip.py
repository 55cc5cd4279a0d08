"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). The L longest lists are handled separately. A match must appear in at
least T - L of the short lists, which are merged with a heap; only those candidates are probed in the long lists.
"""

import heapq
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import numpy as np

from ledgerspark.llm.arrays import find_run_boundaries

# Cost of a binary search relative to a heap operation, from the paper. Used to choose L.
_PROBE_COST = 0.0085
# Number of consecutive set ids processed in each merge step.
_STRIDE = 128
_PROBE_BATCH_SIZE = 2**13


class InvertedIndex:
    """Maps each token to a sorted posting list of the ids of sets containing it. Lists are stored contiguously."""

    def __init__(self, token_sets: Sequence[np.ndarray]):
        tokens = np.concatenate(token_sets)
        order = np.argsort(tokens, kind="stable")
        postings = np.repeat(
            np.arange(len(token_sets)), [len(token_set) for token_set in token_sets]
        )[order]
        bounds = find_run_boundaries(tokens[order])
        self._set_count = len(token_sets)
        self._tokens = tokens[order[bounds[:-1]]]
        # A sorted composite key of (list id, set id) lets one searchsorted call probe many posting lists.
        self._keys = (
            np.repeat(np.arange(len(self._tokens)) * len(token_sets), np.diff(bounds))
            + postings
        )
        self._holders = postings.tolist()

    def search(
        self, query: np.ndarray, start_id: int, min_overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the ids ``start_id + i`` of sets that share at least ``min_overlaps[i]`` > 0 tokens with ``query``."""
        list_ids = np.minimum(
            np.searchsorted(self._tokens, query), len(self._tokens) - 1
        )
        base_keys = list_ids[self._tokens[list_ids] == query] * self._set_count
        starts, ends = (
            np.searchsorted(self._keys, base_keys + bound)
            for bound in (start_id, start_id + len(min_overlaps))
        )
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        threshold = int(min_overlaps.min(initial=len(query) + 1))
        if len(longest_first) < threshold:
            return np.empty(0, np.int64)

        max_length = ends[longest_first[0]] - starts[longest_first[0]]
        long_count = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(max_length) + 1))
        )
        long_lists = longest_first[:long_count]
        short_lists = longest_first[long_count:]
        matches = self._merge_skip(
            starts[short_lists].tolist(),
            ends[short_lists].tolist(),
            threshold - long_count,
        )
        candidates, counts = np.array(matches, np.int64).reshape(-1, 2).T
        return self._probe(
            base_keys[long_lists[::-1]],
            candidates,
            min_overlaps[candidates - start_id] - counts,
        )

    def _merge_skip(
        self, starts: list[int], ends: list[int], threshold: int
    ) -> list[tuple[int, int]]:
        """Return (set id, count) for each set that appears in at least ``threshold`` of the given posting lists."""
        postings, matches = self._holders, []
        heap = [(postings[start], start, end) for start, end in zip(starts, ends)]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            popped = [heapq.heappop(heap) for _ in range(threshold)]
            # Ids below the last popped head cannot reach the threshold, so advance all popped lists to it.
            min_id = popped[-1][0]
            while heap and heap[0][0] < min_id + _STRIDE:
                popped.append(heapq.heappop(heap))
            set_ids = []
            for _, start, end in popped:
                stop = bisect_left(postings, min_id + _STRIDE, start, end)
                set_ids += postings[bisect_left(postings, min_id, start, stop) : stop]
                if stop < end:
                    heapq.heappush(heap, (postings[stop], stop, end))
            matches += [
                entry for entry in Counter(set_ids).items() if entry[1] >= threshold
            ]
        return matches

    def _probe(
        self, base_keys: np.ndarray, candidates: np.ndarray, hits_needed: np.ndarray
    ) -> np.ndarray:
        """Binary-search the given posting lists and return the candidates found in at least ``hits_needed`` of them."""
        accepted = []
        while True:
            accepted.append(candidates[hits_needed <= 0])
            is_pending = (hits_needed > 0) & (hits_needed <= len(base_keys))
            candidates = candidates[is_pending]
            hits_needed = hits_needed[is_pending]
            if not len(candidates):
                return np.concatenate(accepted)
            lists_per_batch = math.ceil(_PROBE_BATCH_SIZE / len(candidates))
            probe_keys = np.sort(base_keys[:lists_per_batch])[:, None] + candidates
            base_keys = base_keys[lists_per_batch:]
            hits = (
                self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
                == probe_keys
            )
            hits_needed = hits_needed - hits.sum(axis=0)
