"""Remove repeated byte strings, found with suffix arrays built by two-stage sorting.

A suffix smaller than its successor is sorted directly. The others follow
from scans over the buckets of first bytes: each sorted suffix puts the one
before it, if that is larger, next in its bucket. Neighbours with a common
prefix of at least the window's length repeat each other. See ``passages``
for how documents reach the shards in which this is done.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerkit.llm.passages import Units, drop_repeats

WINDOW = 200


def small_suffixes(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successors; not the last one."""
    change = np.flatnonzero(text[1:] != text[:-1])       # last place of each run of one symbol
    small = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    return np.append(small, np.zeros(len(text) - len(small), dtype=bool))


def sorting(keys: np.ndarray, bits: int) -> np.ndarray:
    """The order of ``keys`` (uint64, below 2**bits), equal ones as they come.

    Keys that leave room for their places are sorted together with these as
    plain numbers, several times as fast as ``argsort``.
    """
    room = len(keys).bit_length()
    if bits + room > 64:
        return np.argsort(keys, kind="stable")
    packed = np.sort(keys << np.uint64(room) | np.arange(len(keys), dtype=np.uint64))
    return (packed & np.uint64((1 << room) - 1)).astype(np.int64)


def ranks(keys: np.ndarray, bits: int) -> np.ndarray:
    """The place of each key among the distinct ones."""
    order = sorting(keys, bits)
    inorder = keys[order]
    rank = np.zeros(len(keys), dtype=np.uint64)
    rank[order[1:]] = np.cumsum(inorder[1:] != inorder[:-1])
    return rank


def direct_order(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """``suffixes`` sorted by their first ``depth`` symbols, ten at a time; ties need another look.

    Ten symbols are compared by their rank among all such strings of the text,
    which is found from the ranks of their halves.
    """
    n = len(text) + depth + 10
    padded = np.append(text, np.zeros(depth + 15, dtype=np.uint8))
    five = np.zeros(n, dtype=np.uint64)
    for i in range(5):
        five = five << np.uint64(8) | padded[i:i + n]
    half, bits = ranks(five, 40), n.bit_length()
    ten = ranks(half[:-5] << np.uint64(bits) | half[5:], 2 * bits)
    order, tied, done = suffixes.copy(), np.arange(len(suffixes)), 0
    group = np.zeros(len(suffixes), dtype=np.uint64)
    while done < depth and len(tied):
        own = order[tied]
        key = group << np.uint64(bits) | ten[own + done]
        again = sorting(key, bits + int(group[-1]).bit_length())
        order[tied], key = own[again], key[again]
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        left = ~(new[1:] & new[:-1])
        tied, group = tied[left], np.cumsum(new[:-1][left]).astype(np.uint64)
        done += 10
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` (symbols up to 255), in order of their first ``depth`` symbols."""
    direct = direct_order(text, np.flatnonzero(small_suffixes(text)), depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))  # the last suffix comes first in its bucket
    done = []
    for symbol in np.flatnonzero(np.bincount(text, minlength=256)).tolist():
        bucket = waiting[symbol]
        wave = np.concatenate(bucket) if bucket else direct[:0]
        bucket = [wave]
        while len(wave := wave[wave > 0] - 1) and len(wave := wave[text[wave] == symbol]):
            bucket.append(wave)                          # runs of one symbol place each other
        bucket.append(direct[edges[symbol]:edges[symbol + 1]])
        done.append(np.concatenate(bucket))
        before = done[-1][done[-1] > 0] - 1
        before = before[text[before] > symbol]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(done)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int, rows: int = 1 << 14) -> np.ndarray:
    """Length of the prefix each suffix shares with the one before it, up to ``depth``."""
    views = np.lib.stride_tricks.sliding_window_view(text, depth)
    common = np.zeros(len(order), dtype=np.int64)
    for i in range(1, len(order), rows):
        differ = views[order[i:i + rows]] != views[order[i - 1:i - 1 + rows][:len(order[i:i + rows])]]
        common[i:i + rows] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return common


def repeats(pieces: list[bytes], anchors: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Spans of all ``window``-byte strings that occur more than once, as piece, first byte and end.

    Equal pieces are sorted as one: in the suffix array of both, each suffix
    stands next to its twin and shares all of it.
    """
    first_of: dict[bytes, int] = {}
    twin = np.zeros(len(pieces), dtype=bool)
    for i, piece in enumerate(pieces):
        twin[first_of.setdefault(piece, i)] |= first_of[piece] != i
    piece_of = np.fromiter(first_of.values(), dtype=np.int64, count=len(first_of))
    sizes = np.fromiter(map(len, first_of), dtype=np.int64, count=len(first_of))
    text = np.frombuffer(b"".join(first_of), dtype=np.uint8)
    own = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.cumsum(sizes) - sizes
    order = suffix_array(text, window)
    order = order[order + window <= (begin + sizes)[own[order]]]     # windows inside a piece
    common = common_prefixes(text, order, window)
    again = np.zeros(len(text), dtype=bool)
    again[order] = (common >= window) | np.append(common[1:] >= window, False) | twin[piece_of[own[order]]]
    at = np.flatnonzero(again)
    cut = np.ones(len(at), dtype=bool)
    cut[1:] = (np.diff(at) > 1) | (own[at[1:]] != own[at[:-1]])
    first, last = at[cut], at[np.append(cut[1:], True)] if len(at) else at
    return piece_of[own[first]], first - begin[own[first]], last + window - begin[own[first]]


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window: int = WINDOW) -> DataFrame:
    """Remove each byte in a ``window``-byte string that also starts anywhere else.

    Returns ``id_col``, ``n_units`` (UTF-8 bytes), ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the bytes left; a cut may fall inside a
    character. Null texts are empty.
    """
    return drop_repeats(docs, Units(False, window, gram=16),
                        lambda pieces, anchors: repeats(pieces, anchors, window), id_col, text_col)
