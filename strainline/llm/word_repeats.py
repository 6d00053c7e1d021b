"""Remove every copy of long passages that occur more than once: prefix-partitioned suffix trees.

Suffixes are parted by prefixes: those that share an anchor's words meet in one task. There the
tree is built from the top: suffixes are parted by ever longer prefixes, those alone in their
node are leaves and drop out, and the others go deeper. The nodes that are left at the window
length are internal nodes at least that deep, so their texts occur more than once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainline.llm.repeats import NO_DOCUMENT, Windows, masks, window_starts, windows_found
from strainline.llm.text import flat, ngram_hashes, word_hashes, word_spans

LENGTH = 35
GRAM = 18
SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


def in_deep_nodes(symbols: np.ndarray, starts: np.ndarray, copies: np.ndarray, depth: int) -> np.ndarray:
    """Whether the suffix at each start shares its first ``depth`` symbols with another one.

    ``copies`` says how often each suffix occurs. A node is known by the hash of its path.
    """
    alive, lengths = np.arange(len(starts)), [depth]
    while lengths[0] > 8:
        lengths.insert(0, lengths[0] // 2)
    for length in lengths:
        path = ngram_hashes(symbols, length)[starts[alive]]
        _, node = np.unique(path, return_inverse=True)
        leaves = np.bincount(node, copies[alive])
        alive = alive[leaves[node] > 1] if len(alive) else alive
    out = np.zeros(len(starts), bool)
    out[alive] = True
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_blanks: bool = False) -> DataFrame:
    """Remove each word that a window of ``length`` words covers which also starts elsewhere.

    Elsewhere may be the same document; all copies go, and windows are judged on the input.
    Words lie between ASCII blanks and are compared unchanged. Returns ``doc_id, n_words,
    n_removed`` and ``kept``, the other words joined by single spaces. Null texts and texts
    without words give an empty text. With ``keep_blanks``, only the removed passages are cut
    out, from their first word to their last; the blanks around them and all other text stay as
    they are. Other columns are ignored.
    """

    def judge(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, borders = flat(pieces.column("text"))
        # A cut segment ends at a word's end, the next begins at a word's start.
        starts, _, words = word_spans(data, borders)
        text, at, nth = window_starts(words, length)
        copies = pieces.column("n").to_numpy()
        again = in_deep_nodes(word_hashes(data, starts, lower=False), at, copies[text], length)
        return np.full(len(copies), NO_DOCUMENT), masks(text, nth, again, len(copies))

    def rewrite(block: pa.Table, slices: list) -> pa.Table:
        counts, gone, kept = [], [], []
        for _, data, borders, covered in slices:
            starts, ends, words = word_spans(data, borders)
            everything, removed = data.tobytes(), np.r_[0, np.cumsum(covered)][words]
            counts += np.diff(words).tolist()
            gone += np.diff(removed).tolist()
            for k, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)):
                if keep_blanks:
                    gone_here = np.r_[False, covered[words[k] : words[k + 1]], False]
                    first, after = (words[k] + np.flatnonzero(x) for x in (gone_here[1:] & ~gone_here[:-1], ~gone_here[1:] & gone_here[:-1]))
                    edges = np.r_[a, np.stack([starts[first], ends[after - 1]], 1).ravel(), b].tolist()
                    kept.append(b"".join(everything[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)).decode())
                    continue
                own = everything[a:b].split()
                if removed[k + 1] > removed[k]:
                    own = [w for w, x in zip(own, covered[words[k] : words[k + 1]].tolist(), strict=True) if not x]
                kept.append(b" ".join(own).decode())
        return pa.table(
            {"doc_id": block.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.string())}
        )

    return windows_found(docs, Windows(True, length, gram), judge, rewrite, SCHEMA, all_copies=True)
