"""A word-level generalised suffix automaton over a set of test items (Blumer et al., 1987).

It accepts every word n-gram of every item, using at most two states per word. Streaming a text
through it gives the length of the longest match ending at each word. It is stored as flat arrays,
which are cheap to broadcast and allow vectorized matching of many text segments at once.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import lengths_to_offsets, ragged_indices
from tallyloom.llm.words import PUNCTUATION_SPLIT_TABLE, Words

_ROOT = 0

# Long segments of in-vocabulary words are split into lanes of this many words, which are matched
# in lockstep. Each lane starts with a one-window warm-up overlap.
_LANE_WORDS = 64


class Matches(NamedTuple):
    """Window matches: match ``i`` spans words ``starts[i]:ends[i]`` and belongs to ``states[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    states: np.ndarray


class Automaton(NamedTuple):
    """A matcher for *windows*: ``window`` consecutive words of an item, or a whole shorter item."""

    window: int
    shortest_window: int
    vocabulary: pa.Array
    # Transitions, sorted by ``state * len(vocabulary) + word``, and their target states.
    edges: np.ndarray
    targets: np.ndarray
    # Per state: its suffix link, the length of its longest n-gram, and the nearest states on its
    # suffix link path that represent a full window and a whole short item (the root if none).
    links: np.ndarray
    lengths: np.ndarray
    full_window: np.ndarray
    short_item: np.ndarray
    # Items that contain each state's window: ``items[item_offsets[s]:item_offsets[s + 1]]``.
    item_offsets: np.ndarray | None = None
    items: np.ndarray | None = None

    @classmethod
    def build(cls, texts: pa.Array, window: int) -> "Automaton":
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        encoded = words.to_arrow().dictionary_encode()
        sizes = np.diff(words.offsets)
        builder = _AutomatonBuilder()
        item_codes = np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        final_states = [builder.add(codes.tolist()) for codes in item_codes]

        links = np.array(builder.links)
        lengths = np.array(builder.lengths)
        is_short_item = np.isin(np.arange(len(links)), final_states) & (
            lengths < window
        )
        automaton = cls(
            window,
            int(sizes[sizes > 0].min(initial=window)),
            encoded.dictionary,
            *builder.sorted_edges(len(encoded.dictionary)),
            links,
            lengths,
            full_window=_find_nearest_ancestors(
                links, (lengths >= window) & (lengths[links] < window)
            ),
            short_item=_find_nearest_ancestors(links, is_short_item),
        )

        # Match the items against the automaton to build the window-to-items inverted index.
        starts, ends, states = automaton.find(words)
        item_ids = np.searchsorted(words.offsets, ends) - 1
        is_item_window = ends - starts == np.minimum(sizes[item_ids], window)
        window_states, items = np.unique(
            np.stack([states, item_ids])[:, is_item_window], axis=1
        )
        item_offsets = lengths_to_offsets(
            np.bincount(window_states, minlength=len(links))
        )
        return automaton._replace(item_offsets=item_offsets, items=items)

    def find(self, words: Words) -> Matches:
        """Find all window matches, including overlapping ones. Matches never cross text boundaries."""
        ends, states, match_lens = self._longest_matches(words)
        is_full = match_lens >= self.window
        matches = [
            (
                ends[is_full] - self.window,
                ends[is_full],
                self.full_window[states[is_full]],
            )
        ]
        while len(ends):
            states = self.short_item[states]
            ends, match_lens, states = (
                column[states != _ROOT] for column in (ends, match_lens, states)
            )
            is_whole_item = match_lens >= self.lengths[states]
            starts = ends - self.lengths[states]
            matches.append(
                (starts[is_whole_item], ends[is_whole_item], states[is_whole_item])
            )
            states = self.links[states]
        return Matches(*map(np.concatenate, zip(*matches, strict=True)))

    def items_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs of an index into ``states`` and an item containing that state's window."""
        state_idx, offset = ragged_indices(
            self.item_offsets[states + 1] - self.item_offsets[states]
        )
        return state_idx, self.items[self.item_offsets[states[state_idx]] + offset]

    def _longest_matches(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end, state and length of each longest match that may contain a window."""
        codes = pc.index_in(words.to_arrow(), self.vocabulary).fill_null(-1).to_numpy()
        pos, emit_from, stop = self._lanes(codes >= 0, words.offsets)
        states = np.zeros_like(pos)
        match_lens = np.zeros_like(pos)
        matches = [(pos[:0], pos[:0], pos[:0])]
        while len(pos):
            self._advance(states, match_lens, codes[pos])
            should_emit = (match_lens >= self.shortest_window) & (pos >= emit_from)
            pos = pos + 1
            matches.append(
                (pos[should_emit], states[should_emit], match_lens[should_emit])
            )
            lane_arrays = (pos, emit_from, stop, states, match_lens)
            pos, emit_from, stop, states, match_lens = [
                array[pos < stop] for array in lane_arrays
            ]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def _lanes(
        self, in_vocab: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the warm-up start, start and stop position of each lane.

        An out-of-vocabulary word resets the automaton to the root, so the segments between such
        words are independent, and those shorter than the shortest window can be skipped.
        """
        continues = np.zeros(len(in_vocab) + 1, bool)
        continues[1:-1] = in_vocab[:-1] & in_vocab[1:]
        continues[text_offsets] = False
        starts = np.flatnonzero(in_vocab & ~continues[:-1])
        stops = np.flatnonzero(in_vocab & ~continues[1:]) + 1
        is_long_enough = stops - starts >= self.shortest_window
        starts = starts[is_long_enough]
        stops = stops[is_long_enough]
        segment, lane = ragged_indices(-((starts - stops) // _LANE_WORDS))
        lane_starts = starts[segment] + lane * _LANE_WORDS
        warmup_starts = np.maximum(lane_starts - self.window + 1, starts[segment])
        return (
            warmup_starts,
            lane_starts,
            np.minimum(lane_starts + _LANE_WORDS, stops[segment]),
        )

    def _advance(
        self, states: np.ndarray, match_lens: np.ndarray, codes: np.ndarray
    ) -> None:
        """Consume one in-vocabulary word per lane, following suffix links until a transition exists."""
        lanes = np.arange(len(states))
        while len(lanes):
            edge_keys = states[lanes] * len(self.vocabulary) + codes[lanes]
            edge_idx = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(edge_idx, mode="clip") == edge_keys
            advanced = lanes[has_edge]
            lanes = lanes[~has_edge]
            states[advanced] = self.targets[edge_idx[has_edge]]
            match_lens[advanced] += 1
            states[lanes] = self.links[states[lanes]]
            match_lens[lanes] = self.lengths[states[lanes]]


class _AutomatonBuilder:
    """Builds the automaton online, one word at a time. The root is its own suffix link."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [_ROOT]
        self.lengths = [0]

    def add(self, item: list[int]) -> int:
        """Add an item and return its final state."""
        state = _ROOT
        for word in item:
            extend = self._exact_target if word in self.moves[state] else self._grow
            state = extend(state, word)
        return state

    def sorted_edges(self, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
        keys = (
            state * vocab_size + word
            for state, transitions in enumerate(self.moves)
            for word in transitions
        )
        edges = np.fromiter(keys, np.int64)
        targets = np.fromiter(
            (target for transitions in self.moves for target in transitions.values()),
            np.int64,
        )
        order = np.argsort(edges)
        return edges[order], targets[order]

    def _grow(self, state: int, word: int) -> int:
        new_state = self._new_state({}, _ROOT, self.lengths[state] + 1)
        while word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if self.moves[state][word] != new_state:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning if needed."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while self.moves[state][word] == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1


def _find_nearest_ancestors(links: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    """Return each state's nearest marked suffix link ancestor (including itself), or the root."""
    nearest = np.where(is_marked, np.arange(len(links)), links)
    while (nearest[nearest] != nearest).any():
        nearest = nearest[nearest]
    return nearest
