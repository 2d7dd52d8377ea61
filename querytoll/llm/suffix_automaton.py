"""A generalised suffix automaton over word ids that recognises every substring of a set of test items."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class ItemAutomaton:
    """Finds item windows in a stream of words, in time linear in the stream length plus the number of matches.

    A window is `window` consecutive words of an item, or the entire item if it is shorter. There are at most two
    states per item word, and each state represents at most one window.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, list[int]]], window: int
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        self.window_size: dict[int, int] = {}
        self.window_items: dict[int, set[Hashable]] = defaultdict(set)
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        self.shortest_window = min(self.window_size.values(), default=window)

        self._nearest_window = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            is_window = state in self.window_size
            self._nearest_window[state] = (
                state if is_window else self._nearest_window[self._link[state]]
            )

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, word: int) -> int:
        """Append `word` to the item prefix represented by `state`, and return the state of the extended prefix."""
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Follow the `word` transition from `state`, cloning the target if it also represents longer substrings."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(self, item_id: Hashable, words: list[int], size: int) -> None:
        state = _ROOT
        for prefix_length, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= size:
                state = self._link[state]
            if prefix_length >= size:
                self.window_size[state] = size
                self.window_items[state].add(item_id)

    def scan(
        self, words: Iterable[int], start_position: int = 0
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (last position, window state, length of the longest match ending there) for each window occurrence."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        nearest_window = self._nearest_window
        state, match_length = _ROOT, 0
        for position, word in enumerate(words, start_position):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if state := transitions[state].get(word, _ROOT):
                match_length += 1
            window_state = nearest_window[state]
            while window_state:
                if self.window_size[window_state] <= match_length:
                    yield position, window_state, match_length
                window_state = nearest_window[suffix_links[window_state]]
