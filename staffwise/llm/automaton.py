"""A suffix automaton over several sequences, counting how often each stretch of them occurs."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Recognises every contiguous part of the sequences added to it.

    States are numbered from 0, the start. `longest[s]` is the length of the longest part that leads to
    state s, `shorter[s]` the state of its longest suffix that occurs in more places, and `times[s]` how
    often the parts of s occur, after `count`.
    """

    def __init__(self) -> None:
        self.steps: list[dict[Hashable, int]] = [{}]
        self.longest = [0]
        self.shorter = [-1]
        self.times = [0]

    def _state(self, longest: int, steps: dict[Hashable, int], shorter: int) -> int:
        self.longest.append(longest)
        self.steps.append(steps)
        self.shorter.append(shorter)
        self.times.append(0)
        return len(self.steps) - 1

    def _split(self, state: int, item: Hashable, target: int) -> int:
        """Give the parts of `target` that continue `state` a state of their own."""
        split = self._state(self.longest[state] + 1, dict(self.steps[target]), self.shorter[target])
        self.shorter[target] = split
        while state >= 0 and self.steps[state].get(item) == target:
            self.steps[state][item] = split
            state = self.shorter[state]
        return split

    def add(self, sequence: Sequence[Hashable], times: int = 1) -> None:
        """Add a sequence that occurs `times` times."""
        last = 0
        for item in sequence:
            known = self.steps[last].get(item)
            if known is not None:
                exact = self.longest[known] == self.longest[last] + 1
                last = known if exact else self._split(last, item, known)
            else:
                new, state = self._state(self.longest[last] + 1, {}, 0), last
                while state >= 0 and item not in self.steps[state]:
                    self.steps[state][item] = new
                    state = self.shorter[state]
                if state >= 0:
                    target = self.steps[state][item]
                    exact = self.longest[target] == self.longest[state] + 1
                    self.shorter[new] = target if exact else self._split(state, item, target)
                last = new
            self.times[last] += times

    def count(self) -> None:
        """Pass the number of occurrences on to all shorter parts; call once, after the last `add`."""
        for state in sorted(range(1, len(self.steps)), key=self.longest.__getitem__, reverse=True):
            self.times[self.shorter[state]] += self.times[state]

    def repeated_windows(self, sequence: Sequence[Hashable], length: int) -> list[bool]:
        """For each window of `length` items, whether it occurs more than once in what was added.

        The sequence is streamed through the automaton, which knows at each item how much of what came
        before it matches.
        """
        state, matched, found = 0, 0, []
        for position, item in enumerate(sequence):
            while state and item not in self.steps[state]:
                state = self.shorter[state]
                matched = self.longest[state]
            if item in self.steps[state]:
                state, matched = self.steps[state][item], matched + 1
            while self.longest[self.shorter[state]] >= length and state:
                state = self.shorter[state]
                matched = self.longest[state]
            if position + 1 >= length:
                found.append(matched >= length and self.times[state] > 1)
        return found
