"""A generalised suffix automaton over the words of test items (Blumer et al., 1987).

Each state represents the n-grams that share the same end positions in the items. Streaming a text
through the automaton gives, at every word, the longest n-gram ending there that occurs in any item.
It is stored as flat arrays, which load many times faster than the dictionaries used to build it.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

from feedmill.llm import words as lexer

# Each item is indexed by n-grams of the largest of these sizes within its minimum match length,
# so every match is covered by its item's n-grams.
GRAM_SIZES = (1, 2, 4, 8)

_ROOT = 0


def tokenize_and_normalise(texts: list[bytes]) -> lexer.Words:
    """Split texts into words on non-alphanumeric ASCII characters, lowercasing only A to Z."""
    return lexer.split(texts, lexer.ASCII_NON_ALPHANUMERIC, lower=True)


class NgramCandidates:
    """Candidate n-grams from a batch of texts, hashed once and shared across all automata."""

    def __init__(
        self,
        words: lexer.Words,
        sizes: Collection[int],
        prefilter: Callable = np.ones_like,
    ):
        self.words, self.hashes = words, words.hashes()
        candidates = [(self.hashes[:0], words.starts[:0], words.starts[:0])]
        for size in sizes:
            ngram_hashes = lexer.run_hashes(self.hashes, size)
            starts = np.flatnonzero(prefilter(ngram_hashes))
            candidates.append((ngram_hashes[starts], starts, starts + size))
        ngram_hashes, starts, ends = map(np.concatenate, zip(*candidates))
        order = np.argsort(ngram_hashes)
        self._runs = ngram_hashes[order]
        self._starts = starts[order]
        self._ends = ends[order]

    def stretches(self, ngrams: np.ndarray) -> list[tuple[int, int, int]]:
        """Return (text index, start, end) for each segment covered by the sorted n-gram hashes."""
        is_match = lexer.find_sorted_indices(ngrams, self._runs) >= 0
        bounds = self.words.bounds
        segments = []
        spans = zip(self._starts[is_match].tolist(), self._ends[is_match].tolist())
        for start, end in lexer.merge_spans(list(spans)):
            while start < end:
                text_idx = int(bounds.searchsorted(start, side="right")) - 1
                segments.append((text_idx, start, min(end, int(bounds[text_idx + 1]))))
                start = segments[-1][2]
        return segments


class ItemAutomaton:
    """Finds matches of ``min_words`` words, or a ``min_coverage`` fraction of a shorter item."""

    def __init__(
        self,
        ids: Sequence[str | None],
        texts: list[bytes],
        min_words: int,
        min_coverage: float,
    ):
        words = tokenize_and_normalise(texts)
        items = np.split(words.hashes(), words.bounds[1:-1])
        min_lengths = [
            max(min(min_words, math.ceil(min_coverage * len(item))), 1)
            for item in items
        ]
        sizes = [
            max(size for size in GRAM_SIZES if size <= min_length)
            for min_length in min_lengths
        ]
        self.gram_sizes = sorted(
            {size for item, size in zip(items, sizes) if len(item)}
        )
        self.grams = np.sort(np.concatenate([*map(lexer.run_hashes, items, sizes)]))

        builder = _AutomatonBuilder([item.tolist() for item in items], min_lengths)
        transitions = [sorted(edges.items()) for edges in builder.onward]
        windows = [builder.windows.get(state, ()) for state in range(len(transitions))]
        self._ids = list(ids)
        self._states = np.array(
            [builder.link, builder.longest, builder.nearest_marked()], np.int32
        )
        self._steps = _flatten_lists(transitions, np.uint64, np.int32)
        self._sizes = _flatten_lists(
            [[(size,) for size in by_size] for by_size in windows], np.int32
        )
        window_items = [
            [*zip(by_size[size])] for by_size in windows for size in by_size
        ]
        self._items = _flatten_lists(window_items, np.int32)

    def matches(
        self, words: lexer.Words
    ) -> tuple[list[list[tuple[int, int]]], list[set]]:
        """Return each text's word spans that meet a minimum match length, and their item IDs."""
        candidates = NgramCandidates(words, self.gram_sizes)
        return group_hits_by_text(
            words, self.hits(candidates, candidates.stretches(self.grams))
        )

    def hits(
        self, candidates: NgramCandidates, segments: Iterable[tuple[int, int, int]]
    ) -> Iterator[tuple]:
        """Yield each segment's text index, matching spans in that text, and matched item IDs."""
        offsets, items = self._items
        for text_idx, start, end in segments:
            text_offset = start - int(candidates.words.bounds[text_idx])
            matches = list(
                self._stream(candidates.hashes[start:end].tolist(), text_offset)
            )
            window_items = [
                items[offsets[idx] : offsets[idx + 1]]
                for idx in {idx for _, idx in matches}
            ]
            yield text_idx, [span for span, _ in matches], {
                self._ids[item] for item in chain(*window_items)
            }

    def _stream(
        self, word_hashes: list[int], start: int
    ) -> Iterator[tuple[tuple[int, int], int]]:
        """At each word, yield the span and index of every window that ends the longest match."""
        suffix_links, max_lengths, nearest = map(memoryview, self._states)
        edge_offsets, words, targets, window_offsets, sizes = map(
            memoryview, (*self._steps, *self._sizes)
        )
        state, match_length = _ROOT, 0
        for end, word in enumerate(word_hashes, start + 1):
            while True:
                edge = bisect_left(
                    words, word, edge_offsets[state], edge_offsets[state + 1]
                )
                if edge < edge_offsets[state + 1] and words[edge] == word:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if state == _ROOT:
                    break
                state = suffix_links[state]
                match_length = max_lengths[state]
            marked_state = nearest[state]
            while marked_state != _ROOT:
                for window in range(
                    window_offsets[marked_state], window_offsets[marked_state + 1]
                ):
                    if sizes[window] <= match_length:
                        yield (end - sizes[window], end), window
                marked_state = nearest[suffix_links[marked_state]]


def group_hits_by_text(
    words: lexer.Words, hits: Iterable[tuple]
) -> tuple[list[list], list[set]]:
    """Combine ``hits`` from any number of automata into merged spans and item IDs per text."""
    spans: list[list[tuple[int, int]]] = [[] for _ in words.counts]
    item_ids: list[set] = [set() for _ in words.counts]
    for text_idx, hit_spans, hit_item_ids in hits:
        spans[text_idx] += hit_spans
        item_ids[text_idx] |= hit_item_ids
    return [lexer.merge_spans(text_spans) for text_spans in spans], item_ids


def _flatten_lists(lists: list[list[tuple]], *dtypes: type) -> list[np.ndarray]:
    """Flatten lists of tuples into an offsets array followed by one array per tuple field."""
    fields = [
        [entry[i] for entries in lists for entry in entries] for i in range(len(dtypes))
    ]
    return [
        np.cumsum([0, *map(len, lists)], dtype=np.int32),
        *map(np.array, fields, dtypes),
    ]


class _AutomatonBuilder:
    """Builds each state's transitions (``onward``) and its items by window size (``windows``)."""

    def __init__(self, items: list[list[int]], min_lengths: list[int]):
        self.onward: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.windows: dict[int, dict[int, set]] = {}
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)
        for item_idx, (item, min_length) in enumerate(zip(items, min_lengths)):
            self._mark_windows(item_idx, item, min_length)

    def _extend(self, last: int, word: int) -> int:
        if word in self.onward[last]:
            return self._exactly_after(last, word)
        new_state = self._add({}, _ROOT, self.longest[last] + 1)
        while last >= 0 and word not in self.onward[last]:
            self.onward[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exactly_after(last, word)
        return new_state

    def _exactly_after(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is ``state``'s plus ``word``, cloning if needed."""
        target = self.onward[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.onward[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.onward[state].get(word) == target:
            self.onward[state][word] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.onward.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.onward) - 1

    def _mark_windows(self, item_idx: int, item: list[int], size: int) -> None:
        state = _ROOT
        for prefix_length, word in enumerate(item, 1):
            state = self.onward[state][word]
            while self.longest[self.link[state]] >= size:
                state = self.link[state]
            if prefix_length >= size:
                self.windows.setdefault(state, {}).setdefault(size, set()).add(item_idx)

    def nearest_marked(self) -> list[int]:
        """Return, for each state, the first state on its suffix-link chain that has a window."""
        nearest = [_ROOT] * len(self.onward)
        for state in sorted(range(1, len(nearest)), key=self.longest.__getitem__):
            nearest[state] = (
                state if state in self.windows else nearest[self.link[state]]
            )
        return nearest
