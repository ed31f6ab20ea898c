"""Acyclic word automata that carry counts: compact, mergeable tables of phrases.

An automaton holds phrases of one length.  Each line is a state and lists its arcs as
word and number: the count where the phrase ends, else the line of the next state.
The last line is the start.  Words hold neither spaces nor line breaks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator


def build(phrases: Iterable[tuple[tuple[bytes, ...], int]]) -> bytes:
    """The smallest automaton of distinct phrases in ascending order with their counts.

    Only the states along the latest phrase are open.  Once a phrase leaves a state,
    the state can't change any more and is shared with an equal one if there is one.
    """
    states: dict[bytes, int] = {}
    path: list[list[bytes]] = [[]]
    last: tuple[bytes, ...] = ()

    def close(depth: int) -> None:
        while len(path) > depth:
            number = states.setdefault(b" ".join(path.pop()), len(states))
            path[-1].append(b"%d" % number)

    for phrase, count in phrases:
        depth = 0
        while last and last[depth] == phrase[depth]:
            depth += 1
        if len(path) > depth + 1:
            close(depth + 1)
        path[depth].append(phrase[depth])
        if len(phrase) > depth + 1:
            path += [[word] for word in phrase[depth + 1 :]]
        path[-1].append(b"%d" % count)
        last = phrase
    close(1)
    return b"\n".join([*states, b" ".join(path[0])])


def union(automata: Iterable[bytes], length: int, least: int = 1) -> Iterator[tuple[tuple[bytes, ...], int]]:
    """Phrases of ``length`` words of several automata whose counts add up to ``least`` or more."""
    tables = [data.split(b"\n") for data in automata]
    yield from _merged([(table, table[-1]) for table in tables], (), length, least)


def _merged(states: list[tuple[list[bytes], bytes]], prefix: tuple[bytes, ...], length: int, least: int) -> Iterator[tuple[tuple[bytes, ...], int]]:
    if length == 1:
        counts: dict[bytes, int] = {}
        for _, state in states:
            fields = state.split()
            for word, count in zip(fields[::2], map(int, fields[1::2])):
                counts[word] = counts.get(word, 0) + count
        for word, count in counts.items():
            if count >= least:
                yield (*prefix, word), count
        return
    arcs = defaultdict(list)
    for table, state in states:
        fields = state.split()
        for word, target in zip(fields[::2], map(int, fields[1::2])):
            arcs[word].append((table, table[target]))
    for word, targets in arcs.items():
        yield from _merged(targets, (*prefix, word), length - 1, least)
