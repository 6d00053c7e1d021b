"""BPE encoding and decoding that reuses the encoding of repeated chunks.

A rolling hash over the last eight bytes cuts every text where its content says so, hence
copies of a passage are cut alike and each distinct chunk is encoded once per task. A cut may
fall inside a word: the word across the join is encoded anew from its parts on both sides.
Words between blanks never influence each other in this vocabulary (blanks are dropped before
merging), so the repaired sequence is exactly that of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.text import byte_values, flat, slices

#: One position in 2**CUT_BITS ends a chunk.
CUT_BITS = 7
#: Distinct words and chunks whose encoding a task remembers; it starts afresh when full.
KEPT_WORDS, KEPT_CHUNKS = 800_000, 60_000
ENCODED_SCHEMA = "doc_id long, ids binary, decoded string"


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash of the last eight bytes ends a chunk."""
    h = byte_values(data)
    for width in (1, 2, 4):
        h[width:] = h[width:] + (h[:-width] << np.uint64(width)) * np.uint64(0xD1342543DE82EF95)
    return np.flatnonzero(h >> np.uint64(64 - CUT_BITS) == 0) + 1


def parts(chunk: bytes) -> tuple[bytes, list[bytes], bytes | None]:
    """The word that a chunk ends, its whole words and the word that it begins.

    The last is None when the chunk has no blank at all, so that its one word goes on.
    """
    words = chunk.split()
    head = words.pop(0) if words and not chunk[:1].isspace() else b""
    if chunk[-1:].isspace() or not chunk:
        return head, words, b""
    return head, words, words.pop() if words else None


class ChunkEncoder:
    """Token ids and decoded text of whole texts, put together from encoded chunks."""

    def __init__(self, path: str) -> None:
        # Every core runs a task already; more threads in each would only wait for one another.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one, two, both = ([*self.tokenizer.encode(x, add_special_tokens=False).ids] for x in ("a", "b", " a \n b"))
        if self.tokenizer.decoder is not None or both != one + two:
            raise ValueError(f"{path}: the vocabulary must drop blanks and decode by joining tokens")
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.names = [self.tokenizer.id_to_token(i) for i in range(size)]
        self.ends_word = np.array([name.endswith("</w>") for name in self.names])
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.chunks: dict[bytes, tuple[bytes, str]] = {}

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not seen before.

        A word of plain letters has one token that ends a word, its last. Such words are encoded
        as one text and parted there; others are encoded each for itself.
        """
        if len(self.words) + len(words) > KEPT_WORDS:
            self.words = {}
        new = [w for w in words if w not in self.words]
        plain = [w for w in new if w.isalpha()]
        ids = self.tokenizer.encode_batch_fast([b" ".join(plain).decode()], add_special_tokens=False)[0].ids
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist() if ids else []
        self.keep(plain, ids, ends)
        others = [w for w in new if not w.isalpha()]
        found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)]
        self.keep(others, list(chain.from_iterable(found)), list(accumulate(map(len, found))))

    def keep(self, words: list[bytes], ids: list[int], ends: list[int]) -> None:
        """Remember the words, whose ids follow each other in ``ids`` and end at ``ends``."""
        packed, names, a = np.array(ids, "<u4").tobytes(), [self.names[i] for i in ids], 0
        for word, b in zip(words, ends, strict=True):
            self.words[word] = packed[4 * a : 4 * b], " ".join(names[a:b])
            a = b

    def joined(self, pieces: list[tuple[bytes, str]]) -> tuple[bytes, str]:
        return b"".join([x[0] for x in pieces]), " ".join([x[1] for x in pieces if x[1]])

    def encode(self, data: np.ndarray, borders: np.ndarray) -> list[tuple[bytes, str]]:
        """Per text, its ids (little-endian, 32 bits each) and the text decoded from them."""
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks = {}
        everything, ends = data.tobytes(), chunk_ends(data)
        known: dict[bytes, tuple] = {}
        plans, words, inner = [], set(), np.searchsorted(ends, borders, "right")
        for k, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)):
            plan, across = [], []
            for end in [*ends[inner[k] : inner[k + 1]].tolist(), b]:
                chunk, a = everything[a:end], end
                if chunk not in known:
                    known[chunk] = parts(chunk)
                    if chunk not in self.chunks:
                        words.update(known[chunk][1])
                head, _, tail = known[chunk]
                across.append(head)
                if tail is not None:
                    plan.append((b"".join(across), chunk))
                    across = [tail]
            plan.append((b"".join(across), b""))
            words.update([word for word, _ in plan])
            plans.append(plan)
        known.setdefault(b"", (b"", [], b""))
        self.learn(words)
        for chunk, (_, inside, _) in known.items():
            if chunk not in self.chunks:
                self.chunks[chunk] = self.joined([self.words[w] for w in inside])
        return [self.joined([x for word, chunk in plan for x in (self.words[word], self.chunks[chunk])]) for plan in plans]


def encoded(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text with the vocabulary file at ``path`` and decode it again.

    Returns ``doc_id, ids, decoded``: the ids as little-endian unsigned 32-bit integers, and
    the text that they stand for. Null and empty texts have no ids and decode to an empty
    text. Other columns are ignored; repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(path)
        for batch in batches:
            data, borders = flat(batch.column(1))
            for a, b in slices(data, borders):
                found = encoder.encode(data[borders[a] : borders[b]], borders[a : b + 1] - borders[a])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, ENCODED_SCHEMA)
