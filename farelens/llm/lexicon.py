"""A minimal acyclic transducer from words to token ids.

States with the same continuations are shared, so common endings are stored
once. Each arc carries the number of words that sort before those behind it;
the sum along a path is the word's number, which leads to its ids. The whole
automaton is one block of bytes that is memory-mapped where it is read.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


def minimal_states(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """(final, ((label, target), ...)) of each state; ``words`` are distinct and sorted. The last state is the root."""
    register: dict[tuple, int] = {}
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = register.setdefault((final, tuple(arcs)), len(register))
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)
    return [*register, (path[0][0], tuple(path[0][1]))]


def compile_lexicon(ids_of: dict[bytes, list[int]]) -> bytes:
    """The automaton of ``ids_of`` as bytes: a header of sizes, then its arrays."""
    words = sorted(ids_of)
    states = minimal_states(words)
    size, first, labels, targets, before = [], [0], [], [], []
    for final, arcs in states:
        count = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            before.append(count)
            count += size[target]
        size.append(count)
        first.append(len(labels))
    id_ends = np.cumsum([0, *(len(ids_of[w]) for w in words)])
    numbers = [first, [s[0] for s in states], targets, before, id_ends, [i for w in words for i in ids_of[w]]]
    header = np.array([len(x) for x in numbers], "<u4")
    return b"".join([header.tobytes(), *(np.array(x, "<u4").tobytes() for x in numbers), bytes(labels)])


class Lexicon:
    """Look-ups in a compiled automaton, mapped from an unnamed temporary file."""

    def __init__(self, compiled: bytes):
        self._file = tempfile.TemporaryFile()
        self._file.write(compiled)
        self._file.flush()
        self._map = mmap.mmap(self._file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._map)[: len(compiled) // 4 * 4].cast("I")
        at, parts = 6, []
        for length in numbers[:6]:
            parts.append(numbers[at : at + length])
            at += length
        self._first, self._final, self._target, self._before, self._ends, self._ids = parts
        self._labels = 4 * at
        self._root = len(self._final) - 1

    def get(self, word: bytes) -> list[int] | None:
        """The ids of ``word``, or None if it isn't in the lexicon."""
        state, number, labels = self._root, 0, self._labels
        for i in range(len(word)):
            arc = self._map.find(word[i : i + 1], labels + self._first[state], labels + self._first[state + 1]) - labels
            if arc < 0:
                return None
            number += self._before[arc]
            state = self._target[arc]
        if not self._final[state]:
            return None
        return self._ids[self._ends[number] : self._ends[number + 1]].tolist()
