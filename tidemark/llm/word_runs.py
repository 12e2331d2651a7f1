"""Find stretches of words that repeat with a period, by a suffix automaton with link-cut access.

The suffix links of an automaton over the words form a tree, and the suffixes that end at a word are one path to its
root. Each word in turn recolours its path with its own place. A segment of the path that an earlier word coloured is
the longest suffix that last ended there: if it is at least as long as the distance between the two ends, the words
repeat with that distance as their period. Following such a repetition to the last word that continues it gives the
whole run. Link-cut access finds all segments of a path in logarithmic time on average.

Most texts repeat nothing nearby. A run holds shorter sequences of words twice, so only stretches covered by sequences
that stand twice in the stretch go into an automaton; every run lies in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_columns
from tidemark.llm.words import AS_WRITTEN, covered, fold, window_hashes, word_hashes

LEAST_WORDS = 12


def _suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The automaton's suffix links and longest lengths by state, and the state of every prefix. State 1 is the start."""
    follow, link, length = [{}, {}], [0, 0], [0, 0]
    last, prefixes = 1, []
    for word in words:
        state = len(link)
        follow.append({})
        length.append(length[last] + 1)
        at = last
        while at and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if not at:
            link.append(1)
        else:
            found = follow[at][word]
            if length[found] == length[at] + 1:
                link.append(found)
            else:
                copy = state + 1
                follow.append(follow[found].copy())
                length.append(length[at] + 1)
                link += (copy, link[found])
                link[found] = copy
                while at and follow[at].get(word) == found:
                    follow[at][word] = copy
                    at = link[at]
        last = state
        prefixes.append(state)
    return link, length, prefixes


class _LinkCutPaths:
    """The tree of suffix links as splay trees, one for each path whose nodes a word coloured last.

    Splay trees are ordered by depth: what lies left of a node is nearer to the root of the links. A path's colour
    is kept at the root of its splay tree. The parent of that root is the link that leads on from the path.
    """

    def __init__(self, link: list[int]):
        self.parent = link
        self.left, self.right, self.colour = [0] * len(link), [0] * len(link), [0] * len(link)

    def _rotate(self, node: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        above = parent[node]
        top = parent[above]
        if left[above] == node:
            inner = left[above] = right[node]
            right[node] = above
        else:
            inner = right[above] = left[node]
            left[node] = above
        if inner:
            parent[inner] = above
        parent[above], parent[node] = node, top
        if left[top] == above:
            left[top] = node
        elif right[top] == above:
            right[top] = node
        else:
            self.colour[node] = self.colour[above]

    def _splay(self, node: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        while (above := parent[node]) and (left[above] == node or right[above] == node):
            top = parent[above]
            if top and (left[top] == above or right[top] == above):
                self._rotate(above if (left[above] == node) == (left[top] == above) else node)
            self._rotate(node)

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from a node to the root; yield the deepest node and the old colour of its segments."""
        below, at = 0, node
        while at:
            self._splay(at)
            old = self.colour[at]
            if old:
                yield at, old
            if self.right[at]:
                self.colour[self.right[at]] = old
            self.right[at] = below
            below, at = at, self.parent[at]
        self._splay(node)
        self.colour[node] = colour


def _stretch_runs(words: list[int], least_words: int) -> list[tuple[int, int, int]]:
    link, length, prefixes = _suffix_links(words)
    paths = _LinkCutPaths(link)
    last_ends = {}
    for end, state in enumerate(prefixes, start=1):
        for segment, before in paths.recolour(state, end):
            period = end - before
            if length[segment] >= period:
                last_ends[before - length[segment], period] = end
    return [(start, end - start, period) for (start, period), end in last_ends.items() if end - start >= least_words]


def _repeating_stretches(hashes: np.ndarray, least_words: int) -> np.ndarray:
    """Starts and ends of stretches that may hold runs: sequences that stand twice in them cover every word.

    A run of n words with period p repeats its first n - p words p words later. These are at least half of
    `least_words` and cover, with their repeat, the whole run.
    """
    size = (least_words + 1) // 2
    windows = window_hashes(hashes, size)
    stretches = np.zeros(len(hashes), np.int64)
    places = np.arange(len(windows))
    while len(places):
        order = places[np.lexsort((windows[places], stretches[places]))]
        same = (windows[order][1:] == windows[order][:-1]) & (stretches[order][1:] == stretches[order][:-1])
        twice = np.sort(order[np.concatenate((same, [False])) | np.concatenate(([False], same))])
        inside = covered(twice, twice + size, len(hashes))
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        if len(twice) == len(places):
            return edges[edges[:, 1] - edges[:, 0] >= least_words]
        stretches = np.cumsum(np.diff(inside.astype(np.int8), prepend=0) == 1)
        places = twice
    return np.zeros((0, 2), np.int64)


def runs_of(hashes: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run among words given by their hashes, by start and period."""
    runs = []
    for start, end in _repeating_stretches(hashes, least_words).tolist():
        words = np.unique(hashes[start:end], return_inverse=True)[1].tolist()
        runs += [(start + at, length, period) for at, length, period in _stretch_runs(words, least_words)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Each document's runs of periodic words, and its text with every run cut to its first period.

    A run is a stretch of at least `least_words` (2 or more) words and two periods that is as long as its period lasts.
    Words stand between white space and count as written. Returns for every row the id, `runs` (structs of `start`,
    `length` and `period` in words, by start and period) and `collapsed`, the remaining words joined by blanks. Null
    texts have no words. Rows are worked on one by one, so ids may be null or repeat.
    """

    def collapse(ids: list, texts: list) -> Iterator[dict]:
        found, collapsed = [], []
        for text in texts:
            folded = fold(text, AS_WRITTEN)
            runs = runs_of(word_hashes(folded)[0], least_words)
            words = folded.split()
            if runs:
                starts, lengths, periods = np.array(runs).T
                gone = covered(starts + periods, starts + lengths, len(words))
                words = [word for word, repeats in zip(words, gone.tolist(), strict=True) if not repeats]
            found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
            collapsed.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        yield {"id": ids, "runs": found, "collapsed": collapsed}

    id_type = documents.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_columns(texts, collapse, schema).withColumnRenamed("id", id_column)
