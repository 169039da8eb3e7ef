"""Remove passages that recur, located by Aho-Corasick automata.

Each shard confirms which passages recur among its pieces of documents,
compiles them into one automaton, and streams all its pieces through it to
locate every occurrence. See ``passages`` for how documents reach the shards.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from ledgerkit.llm.flat import range_hashes, words_of
from ledgerkit.llm.passages import Units, drop_repeats

WINDOW = 35


def recurring_passages(pieces: list[bytes], anchors: np.ndarray, window: int) -> set[bytes]:
    """Maximal runs of windows that occur more than once among the pieces of an anchor."""
    w = words_of(pieces)
    at = np.arange(max(len(w.start) - window + 1, 0))
    own = w.doc
    at = at[own[at] == own[at + window - 1]] if len(at) else at
    mark = range_hashes(w.hashes(), at, at + window) ^ anchors.view(np.uint64)[own[at]]
    _, which, times = np.unique(mark, return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    cut = np.ones(len(again), dtype=bool)
    cut[1:] = (np.diff(again) > 1) | (own[again[1:]] != own[again[:-1]])
    first = again[cut]
    last = again[np.append(cut[1:], True)] + window - 1 if len(again) else first
    raw = w.raw.tobytes()
    return {raw[a:b] for a, b in zip(w.start[first].tolist(), w.end[last].tolist())}


def locate(pieces: list[bytes], anchors: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Every occurrence of the recurring passages, as piece, first word and word after the last.

    Words in a piece are separated by one space. A space on either side keeps
    a passage from matching inside longer words; bytes are read as characters.
    """
    automaton = ahocorasick.Automaton()
    for passage in recurring_passages(pieces, anchors, window):
        automaton.add_word(f" {passage.decode('latin-1')} ", len(passage) + 2)
    if not len(automaton):
        return tuple(np.zeros((3, 0), dtype=np.int64))
    automaton.make_automaton()
    found = []
    for i, piece in enumerate(pieces):
        text = f" {piece.decode('latin-1')} "
        hits = [(last + 1 - length, last) for last, length in automaton.iter(text)]
        if hits:
            spaces = np.flatnonzero(np.frombuffer(b" " + piece + b" ", dtype=np.uint8) == 32)
            found.append(np.vstack([np.full(len(hits), i), np.searchsorted(spaces, np.array(hits).T)]))
    return tuple(np.hstack(found)) if found else tuple(np.zeros((3, 0), dtype=np.int64))


def drop_recurring_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW) -> DataFrame:
    """Remove each word in ``window`` consecutive words that also start anywhere else.

    Returns ``id_col``, ``n_units`` (words), ``n_removed``, ``n_spans`` and
    ``kept``, the words left, joined by one space. Null texts have no words.
    """
    return drop_repeats(docs, Units(True, window, gram=6),
                        lambda pieces, anchors: locate(pieces, anchors, window), id_col, text_col)
