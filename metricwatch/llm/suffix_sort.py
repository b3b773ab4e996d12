"""External induced sorting of suffixes with a priority queue that spills to disk."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby

#: Queue entries held in memory; the rest wait in sorted runs on the task's own disk until they are due.
IN_MEMORY = 1_000_000
#: Entries that are written and read together.
BLOCK = 10_000


def _stored(items: list) -> Iterator:
    """Items from a file of blocks, which ends with the iteration."""
    with tempfile.TemporaryFile() as file:
        for start in range(0, len(items), BLOCK):
            pickle.dump(items[start:start + BLOCK], file)
        count = len(items)
        del items
        file.seek(0)
        for _ in range(0, count, BLOCK):
            yield from pickle.load(file)


def disk_sorted(items: Iterable[tuple], in_memory: int = IN_MEMORY) -> Iterator[tuple]:
    """Sort more items than memory holds, by merging sorted runs from disk."""
    runs, held = [], []
    for item in items:
        held.append(item)
        if len(held) == in_memory:
            held.sort()
            run = _stored(held)
            held = []
            runs.append(chain([next(run)], run))  # the first item makes it write its file
    held.sort()
    return heapq.merge(held, *runs) if runs else iter(held)


class DiskQueue:
    """A priority queue of suffixes by first letter; under one letter, first in is first out.

    When it holds too much, the fullest letter's suffixes go to disk in
    blocks, of which only the place stays in memory until they are due.
    """

    def __init__(self, in_memory: int = IN_MEMORY):
        self.in_memory = in_memory
        self.held = 0
        self.letters: list[int] = []
        self.waiting: dict[int, deque] = {}
        self.file = None

    def push(self, letter: int, item: tuple) -> None:
        waiting = self.waiting.get(letter)
        if waiting is None:
            waiting = self.waiting[letter] = deque()
            heapq.heappush(self.letters, letter)
        waiting.append(item)
        self.held += 1
        if self.held > self.in_memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        fullest = max(self.waiting.values(), key=len)
        items = list(fullest)
        fullest.clear()
        for on_disk, group in groupby(items, lambda item: type(item) is int):
            group = list(group)
            if on_disk:
                fullest.extend(group)
                continue
            self.held -= len(group)
            for start in range(0, len(group), BLOCK):
                fullest.append(self.file.seek(0, 2))
                pickle.dump(group[start:start + BLOCK], self.file)

    def pop(self, last: int | None) -> tuple | None:
        """The next item, or None if no letter up to ``last`` waits."""
        if not self.letters or (last is not None and self.letters[0] > last):
            return None
        waiting = self.waiting[self.letters[0]]
        item = waiting.popleft()
        if type(item) is int:
            self.file.seek(item)
            block = pickle.load(self.file)
            self.held += len(block)
            waiting.extendleft(reversed(block))
            item = waiting.popleft()
        self.held -= 1
        if not waiting:
            del self.waiting[heapq.heappop(self.letters)]
        return item


class DiskStack:
    """Items that come back last in, first out; full blocks wait on disk."""

    def __init__(self):
        self.file = tempfile.TemporaryFile()
        self.starts: list[int] = []
        self.block: list = []

    def push(self, item) -> None:
        self.block.append(item)
        if len(self.block) == BLOCK:
            self.starts.append(self.file.seek(0, 2))
            pickle.dump(self.block, self.file)
            self.block = []

    def drain(self) -> Iterator:
        with self.file:
            yield from reversed(self.block)
            for start in reversed(self.starts):
                self.file.seek(start)
                yield from reversed(pickle.load(self.file))


def common_prefix(text: Sequence[int], a: int, b: int, limit: int) -> int:
    """Length of what two suffixes share at their start, at most ``limit``."""
    low, high = 0, min(limit, len(text) - max(a, b))
    while low < high:
        middle = (low + high + 1) // 2
        if text[a + low:a + middle] == text[b + low:b + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _induce(text: Sequence[int], smaller: bytearray, seeds: Iterator[tuple[int, int]], rising: bool, limit: int,
            in_memory: int) -> Iterator[tuple[int, int, bool]]:
    """Scan suffixes in order and induce from each one the suffix that starts one letter earlier.

    ``seeds`` are sorted suffixes with the prefix that each shares with the
    seed before.  In rising order they induce the suffixes that are larger
    than their next one, in falling order the smaller ones.  The result is
    ``(position, shared, induced)`` in that order, ``shared`` with the suffix
    scanned before.

    A queue tuple holds the position and the prefix shared with the tuple that
    arrived before under the same letter.  That is one more than what their sources share, the least shared
    prefix on the way from one source to the other, which a stack of minima
    answers.
    """
    sign, wanted = (1, 0) if rising else (-1, 1)
    queue = DiskQueue(in_memory)
    source: dict[int, int] = {}
    steps: list[int] = []
    least: list[int] = []
    before, step = -1, 0
    seed = next(seeds, None)
    while True:
        # Under one letter, induced suffixes come before the seeds.
        item = queue.pop(None if seed is None else sign * text[seed[0]])
        if induced := item is not None:
            at, shared = item
        elif seed is None:
            return
        else:
            at, shared = seed
            seed = next(seeds, None)
        if before < 0 or text[before] != text[at]:
            shared = 0
        elif smaller[before] != smaller[at]:
            shared = common_prefix(text, before, at, limit)
        while least and least[-1] >= shared:
            least.pop()
            steps.pop()
        least.append(shared)
        steps.append(step)
        yield at, shared, induced
        if at and smaller[at - 1] == wanted:
            letter = text[at - 1]
            common = min(limit, 1 + least[bisect_right(steps, source[letter])]) if letter in source else 0
            source[letter] = step
            queue.push(sign * letter, (at - 1, common))
        before = at
        step += 1


def sorted_suffixes(text: Sequence[int], limit: int, in_memory: int = IN_MEMORY) -> Iterator[tuple[int, int]]:
    """Suffixes from largest to smallest as ``(position, shared)``, ``shared`` with the one before, at most ``limit``.

    ``text`` ends with its only smallest letter; that suffix is left out.
    Suffixes after which the order turns from falling to rising are sorted
    first: by the stretch up to the next such place and, where stretches are
    equal, by the same method over the text of the stretches' ranks.  All
    other suffixes are induced from them.  Queues, stacks and sorted runs
    spill to disk; the text and a few numbers for each turning place stay in memory.
    """
    smaller = bytearray(len(text))
    smaller[-1] = 1
    for i in range(len(text) - 2, -1, -1):
        smaller[i] = text[i] < text[i + 1] or (text[i] == text[i + 1] and smaller[i + 1])
    turns = [i for i in range(1, len(text)) if smaller[i] and not smaller[i - 1]] or [len(text) - 1]
    typed = [2 * letter + s for letter, s in zip(text, smaller)]
    ends = turns[1:] + turns[-1:]
    order, ranks, rank, last = [], [0] * len(turns), -1, None
    for stretch, i in disk_sorted(((typed[a:b + 1], i) for i, (a, b) in enumerate(zip(turns, ends))), in_memory):
        if stretch != last:
            rank += 1
            last = stretch
        ranks[i] = rank
        order.append(i)
    del typed
    if rank + 1 < len(turns):
        order = [len(turns) - 1, *reversed([at for at, _ in sorted_suffixes(ranks, 1, in_memory)])]
    seeds = ((turns[i], common_prefix(text, turns[order[k - 1]], turns[i], limit) if k else 0) for k, i in enumerate(order))
    larger = DiskStack()
    for at, shared, induced in _induce(text, smaller, seeds, True, limit, in_memory):
        if induced:
            larger.push((at, shared))

    def falling() -> Iterator[tuple[int, int]]:
        after = 0
        for at, shared in larger.drain():
            yield at, after
            after = shared

    for at, shared, _ in _induce(text, smaller, falling(), False, limit, in_memory):
        yield at, shared
