"""Frequent words and their token ids, as a minimal acyclic transducer in one file.

Words that end alike share the states of their endings. Every arc carries the
number of words that sort before those behind it, so the arcs of a word add up to
its rank, and the rank finds the ids. The file is memory-mapped, so the processes of a machine
share one copy.
"""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Iterable

# Layout: the lengths of the sections, then the sections in this order, all 32-bit
# integers but the arcs' labels, which are bytes and come last.
SECTIONS = ("first_arc", "accepts", "target", "skipped", "first_id", "ids", "label")


class _State:
    __slots__ = ("accepts", "arcs", "count", "number")

    def __init__(self) -> None:
        self.accepts = False
        self.arcs: dict[int, _State] = {}
        self.count = 0  # words accepted from here on
        self.number = -1

    def signature(self) -> tuple:
        return (self.accepts, *((label, id(state)) for label, state in self.arcs.items()))


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The file for ``(word, ids)`` entries, in any order; of repeated words the last counts."""
    ids_of = dict(entries)
    words = sorted(ids_of)
    root, known = _State(), {}
    path = [root]  # states of the latest word

    def settle(depth: int) -> None:
        """Merge the latest word's states below ``depth`` with equal ones."""
        while len(path) > depth + 1:
            state = path.pop()
            state.count = state.accepts + sum(s.count for s in state.arcs.values())
            same = known.setdefault(state.signature(), state)
            if same is not state:
                parent = path[-1]
                parent.arcs[next(reversed(parent.arcs))] = same

    last = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared)
        for label in word[shared:]:
            state = _State()
            path[-1].arcs[label] = state
            path.append(state)
        path[-1].accepts = True
        last = word
    settle(0)

    states = [root, *known.values()]
    for number, state in enumerate(states):
        state.number = number
    parts: dict[str, list[int]] = {name: [] for name in SECTIONS}
    for state in states:
        parts["first_arc"].append(len(parts["label"]))
        parts["accepts"].append(state.accepts)
        skipped = int(state.accepts)
        for label, target in state.arcs.items():
            parts["label"].append(label)
            parts["target"].append(target.number)
            parts["skipped"].append(skipped)
            skipped += target.count
    parts["first_arc"].append(len(parts["label"]))
    for word in words:
        parts["first_id"].append(len(parts["ids"]))
        parts["ids"].extend(ids_of[word])
    parts["first_id"].append(len(parts["ids"]))
    header = array("i", (len(parts[name]) for name in SECTIONS))
    numbers = [array("i", parts[name]).tobytes() for name in SECTIONS[:-1]]
    return b"".join([header.tobytes(), *numbers, bytes(parts["label"])])


class Lexicon:
    """Looks words up in a file made by :func:`compile_lexicon`, mapped or in memory."""

    def __init__(self, file: bytes | mmap.mmap) -> None:
        self.file = file
        end = 4 * len(SECTIONS)
        lengths = memoryview(file)[:end].cast("i")
        for name, length in zip(SECTIONS[:-1], lengths):
            start, end = end, end + 4 * length
            setattr(self, name, memoryview(file)[start:end].cast("i"))
        self.labels_at = end

    @classmethod
    def open(cls, path: str) -> Lexicon:
        with open(path, "rb") as f:
            return cls(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))

    def ids_for(self, word: bytes) -> memoryview | None:
        """The ids of ``word``, or None where the lexicon lacks it."""
        find, first_arc, base = self.file.find, self.first_arc, self.labels_at
        state = rank = 0
        for i in range(len(word)):
            arc = find(word[i : i + 1], base + first_arc[state], base + first_arc[state + 1]) - base
            if arc < 0:
                return None
            rank += self.skipped[arc]
            state = self.target[arc]
        if not self.accepts[state]:
            return None
        return self.ids[self.first_id[rank] : self.first_id[rank + 1]]
