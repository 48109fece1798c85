"""Text templates with optional and replaceable regions, compiled to a word-level NFA.

In the markup, `[…]` is optional, `{…|…}` lists alternatives, and `<name:9>` matches up to nine
arbitrary words. Regions may nest. All other words are mandatory; case and punctuation are ignored.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from casetrack.llm.arrays import lengths_to_segment_ids, concat_ranges, run_start_mask

START_BATCH_SIZE = 1 << 15
_TOKEN_PATTERN = re.compile(rb"<[a-z ]+:\d+>|[\[\]{}|]|[a-z0-9\x80-\xff]+")


class NfaState(NamedTuple):
    """A state entered from any of its earlier `sources` by consuming `word` or up to `skip` words."""

    sources: tuple[int, ...]
    word: bytes | None = None
    skip: int = 0


@dataclass(frozen=True)
class Automaton:
    """A nondeterministic finite automaton that starts in its first state and accepts in its last."""

    states: tuple[NfaState, ...]
    openers: frozenset[bytes]
    fullest: int

    @classmethod
    def compile(cls, markup: str) -> "Automaton":
        """Compile template markup into an automaton.

        `openers` holds the possible first words, and `fullest` the maximum number of matched words.
        """
        states = _states(markup)
        min_words = [0]
        max_words = [0]
        first_words = set()
        for state in states[1:]:
            min_preceding = min(min_words[source] for source in state.sources)
            if not min_preceding and state.skip:
                raise ValueError(
                    "a mandatory word must come before a replaceable region"
                )
            if not min_preceding and state.word:
                first_words.add(state.word)
            min_words.append(min_preceding + bool(state.word))
            max_words.append(
                max(max_words[source] for source in state.sources) + bool(state.word)
            )
        if not min_words[-1]:
            raise ValueError("a template needs a mandatory word")
        return cls(tuple(states), frozenset(first_words), max_words[-1])

    def matches(
        self,
        tokens: np.ndarray,
        word_ids: Mapping[bytes, int],
        starts: np.ndarray,
        separators: np.ndarray,
    ) -> np.ndarray:
        """Return the start, end and matched word count of each match not nested in an earlier one.

        `tokens` holds word ids, and `separators` the positions of the tokens between texts, which
        match no word. For each position in `starts`, the run that matches the most words is kept.
        """
        batches = np.array_split(starts, len(starts) // START_BATCH_SIZE + 1)
        runs = np.hstack(
            [self._accepted(tokens, word_ids, batch, separators) for batch in batches]
        )
        runs = runs[:, np.lexsort((runs[1], -runs[2], runs[0]))]
        runs = runs[:, run_start_mask(runs[0])]
        return runs[:, run_start_mask(np.maximum.accumulate(runs[1]))]

    def _accepted(
        self,
        tokens: np.ndarray,
        word_ids: Mapping[bytes, int],
        starts: np.ndarray,
        separators: np.ndarray,
    ) -> np.ndarray:
        """Simulate the NFA from all `starts` at once, state by state, and return accepting runs."""
        runs_by_state = {0: np.array([starts, starts, np.zeros_like(starts)])}
        for state_id, state in enumerate(self.states):
            if incoming := [
                runs_by_state[source]
                for source in state.sources
                if source in runs_by_state
            ]:
                runs = np.hstack(incoming)
                if state.word:
                    runs = runs[:, tokens[runs[1]] == word_ids[state.word]] + [
                        [0],
                        [1],
                        [1],
                    ]
                else:
                    remaining_words = (
                        separators[np.searchsorted(separators, runs[1])] - runs[1]
                    )
                    branch_counts = np.minimum(remaining_words, state.skip) + 1
                    runs = runs[:, lengths_to_segment_ids(branch_counts)]
                    runs[1] += concat_ranges(0, branch_counts)
                    runs = runs[:, np.lexsort((-runs[2], runs[1], runs[0]))]
                    runs = runs[:, run_start_mask(runs[0], runs[1])]
                if runs.size:
                    runs_by_state[state_id] = runs
        return runs_by_state.get(len(self.states) - 1, np.empty((3, 0), np.int64))


def _states(markup: str) -> list[NfaState]:
    states = [NfaState(())]
    current = 0
    region_stack = []
    for token in _TOKEN_PATTERN.findall(markup.encode().lower()):
        if token in b"[{":
            region_stack.append((current, [current] if token == b"[" else []))
            continue
        if token in b"|]}" and not region_stack:
            raise ValueError(f"{token.decode()} outside a region")
        if token == b"|":
            region_stack[-1][1].append(current)
            current = region_stack[-1][0]
            continue
        if token in b"]}":
            states.append(NfaState((*region_stack.pop()[1], current)))
        elif token.startswith(b"<"):
            states.append(NfaState((current,), skip=int(token[:-1].partition(b":")[2])))
        else:
            states.append(NfaState((current,), word=token))
        current = len(states) - 1
    if region_stack:
        raise ValueError("a region is not closed")
    return states
