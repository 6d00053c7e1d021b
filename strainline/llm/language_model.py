"""Score texts by context-tree weighting over bytes.

A byte is eight binary decisions. For each decision, every context of up to ``DEPTH`` preceding
bytes has a node with the counts of both outcomes and their Krichevsky-Trofimov estimate. A node
weighs its own estimate against the product of the nodes with one more byte of context, by how
well each explains the corpus; so all depths are mixed. The counts come from the whole corpus.
A context seen fewer than ``LEAST_SEEN`` times has no node, and shorter ones speak for it.

The tree grows with the corpus and is never in one place. Contexts that end in the same ``SHARED`` + 1
bytes form a subtree, and every task holds a few subtrees. Texts are read in blocks. A block asks the
tasks for the chance of each distinct byte after its context, once, and then adds up its texts. Only
the contexts of up to ``SHARED`` bytes are common to all tasks; there are at most 65,793 of them.

A unigram model of words, smoothed by half a count, is the base to compare with. Blocks ask for the
counts of their words in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm.storage import stored
from strainline.llm.text import flat, mix, slices, word_hashes, word_spans

DEPTH, SHARED = 6, 2
#: A context seen less often has no node.
LEAST_SEEN = 20
#: Ends a text and stands before it; no UTF-8 text contains it.
END = 255
END_WORD = np.uint64(1)
#: Bytes of text in a block.
BLOCK = 12_000_000
#: So many parts of the tree for each block, and at most.
PARTS_A_BLOCK, MOST_PARTS = 4, 1024
#: Blocks whose counts meet in one task; those of more are added up in several steps.
MERGED_AT_ONCE = 500
#: Nodes estimated at once, which bounds the memory of intermediate results.
ESTIMATED_AT_ONCE = 100_000
BYTES, WORDS, TEXTS = 0, 1, 2
#: Keys that a block asks about, or their answers: sorted numbers and a value for each, packed.
#: Or, as ``TEXTS``, the ids and lengths of a block's texts, and the texts themselves.
PACKED = "block long, kind int, part int, n long, keys binary, value binary"
PACKED_NAMES = ["block", "kind", "part", "n", "keys", "value"]
PACKED_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_runs(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and end with the ``DEPTH`` bytes before it, as one number, and the borders.

    The byte itself comes last and the one just before it first, so that in ascending order the
    contexts of a node lie together at every depth.
    """
    n = len(borders) - 1
    lengths = np.diff(borders)
    padded = np.full(len(data) + DEPTH * (n + 1), END, np.uint8)
    padded[np.arange(len(data)) + DEPTH * np.repeat(np.arange(1, n + 1), lengths)] = _LOWER[data]
    # One byte, the last two and the last four, each from the one before; six are four and two.
    one = padded.astype(np.uint64) << np.uint64(8 * DEPTH)
    two = one[1:] | (one[:-1] >> np.uint64(8))
    four = two[2:] | (two[:-2] >> np.uint64(16))
    runs = (four[2:-1] | (two[: len(two) - 5] >> np.uint64(32))) | padded[DEPTH:]
    keep = np.ones(len(runs), bool)
    for k in range(1, DEPTH):  # of the ends after a text, the first one counts
        keep[(borders[1:] + DEPTH * np.arange(n) + k)] = False
    return runs[keep], borders + np.arange(n + 1)


def keys_of(data: np.ndarray, borders: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte runs or words of every text, its end included, and the borders between texts."""
    if kind == BYTES:
        return byte_runs(data, borders)
    starts, _, words = word_spans(data, borders)
    # One bit is left for a mark.
    return np.insert(word_hashes(data, starts) >> np.uint64(1), words[1:], END_WORD), words + np.arange(len(words))


def part_of(keys: np.ndarray, kind: int, parts: int) -> np.ndarray:
    """The part of the model that knows each key; byte runs go by their last three context bytes."""
    return (mix(keys >> np.uint64(8 * (DEPTH - SHARED)) if kind == BYTES else keys) % np.uint64(parts)).astype(np.int64)


def tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts


def learnt_keys(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, ascending, and how often each stands where ``learn`` holds."""
    marked = np.sort((keys << np.uint64(1)) | learn)  # faster than sorting places
    keys = marked >> np.uint64(1)
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[at], np.add.reduceat((marked & np.uint64(1)).astype(np.int64), at)


class Places:
    """Finds the place of each key in ascending distinct ``known``, which must have it.

    Most keys are found by one look into a hash table, some by a second or third.
    """

    def __init__(self, known: np.ndarray) -> None:
        self.known, self.tables, left = known, [], np.arange(len(known), dtype=np.int32)
        self.shift = np.uint64(63 - max(len(known), 1).bit_length())
        for k in range(3):
            slots = self.slots(known[left], k)
            table = np.zeros(1 << (64 - int(self.shift)), np.int32)
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    def slots(self, keys: np.ndarray, k: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * k * 0x632BE59BD9B4E019 & 2**64 - 1) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        place = self.tables[0][self.slots(keys, 0)]
        missed = np.flatnonzero(self.known[place] != keys)
        for k, table in enumerate(self.tables[1:], 1):
            place[missed] = table[self.slots(keys[missed], k)]
            missed = missed[self.known[place[missed]] != keys[missed]]
        place[missed] = np.searchsorted(self.known, keys[missed])
        return place


def packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """An array compressed to be sent: byte by byte, ascending numbers as their differences."""
    data = np.diff(values, prepend=values.dtype.type(0)) if ascending else values
    return pa.compress(data.view(np.uint8).reshape(len(data), -1).T.tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpacked(data: bytes, n: int, kind: type, ascending: bool = False) -> np.ndarray:
    if not data:
        return np.zeros(n, kind)
    size = np.dtype(kind).itemsize
    values = np.frombuffer(pa.decompress(data, n * size, "zstd"), np.uint8).reshape(size, n).T.copy().view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values


def packed_row(block: int, kind: int, part: int, keys: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    row = [block, kind, part, len(keys), packed(keys, True), packed(value)]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, PACKED_TYPES, strict=True)], PACKED_NAMES)


def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Block, kind, part, keys and values of every packed row."""
    for batch in batches:
        for block, kind, part, n, keys, values in zip(*(c.to_pylist() for c in batch.columns[:6]), strict=True):
            yield block, kind, part, unpacked(keys, n, np.uint64, True), unpacked(values, n, np.int64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after six steps of the recurrence; exact to ten digits for x >= 0.5."""
    shift = np.zeros_like(x)
    for _ in range(6):
        shift += np.log(x)
        x = x + 1
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    out = np.zeros(len(ones))
    for a in range(0, len(out), ESTIMATED_AT_ONCE):
        zero, one = zeros[a : a + ESTIMATED_AT_ONCE], ones[a : a + ESTIMATED_AT_ONCE]
        out[a : a + ESTIMATED_AT_ONCE] = log_gamma(zero + 0.5) + log_gamma(one + 0.5) - np.log(np.pi) - log_gamma(zero + one + 1.0)
    return out


def nodes(runs: np.ndarray, bit: int) -> np.ndarray:
    """Context and the node of the byte's first ``bit`` bits, numbered 1 to 255."""
    return (runs & ~np.uint64(255)) | np.uint64(1 << bit) | ((runs & np.uint64(255)) >> np.uint64(8 - bit))


def shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """The same runs or nodes with only the last ``depth`` bytes of context."""
    return keys & np.uint64(255 | (((1 << 8 * depth) - 1) << 8 * (DEPTH + 1 - depth)))


def node_counts(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of ascending ``runs``, ascending, with how often a one and any bit follows."""
    parts = []
    for bit in range(8):  # the nodes of one bit are in the order of the runs
        keys = nodes(runs, bit)
        at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        ones = np.where((runs >> np.uint64(7 - bit)) & np.uint64(1), n, 0)
        parts.append((keys[at], *[np.add.reduceat(x, at) if len(at) else x for x in (ones, n)]))
    keys, ones, total = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    return keys[order], ones[order], total[order]


class Levels:
    """The nodes of some depths, from ``first`` to ``last``, of the contexts in ``runs``.

    ``below`` has the nodes one deeper: the key of their parent, ones, total and log probability.
    ``top`` has the same of the shallowest nodes here. After ``mix_from``, ``chances`` has for each
    depth the keys and the chance that a one follows, which mixes all depths up to the node's own.
    """

    def __init__(self, runs: np.ndarray, n: np.ndarray, first: int, last: int, below: tuple | None = None) -> None:
        self.first, self.weights, self.chances = first, [], {}
        for depth in range(last, first - 1, -1):
            runs, n = tally([(shorter(runs, depth), n)])
            context = runs >> np.uint64(8)
            at = np.flatnonzero(np.r_[True, context[1:] != context[:-1]][: len(context)])
            seen = np.repeat(np.add.reduceat(n, at), np.diff(np.r_[at, len(n)])) if len(at) else n
            keys, ones, total = node_counts(runs[seen >= LEAST_SEEN], n[seen >= LEAST_SEEN])
            own = log_estimate(total - ones, ones)
            weight, tree = np.ones(len(keys)), own
            if below is not None and len(keys):
                parent = np.searchsorted(keys, below[0])
                rest = [np.maximum(x - np.bincount(parent, y, len(keys)), 0) for x, y in ((ones, below[1]), (total, below[2]))]
                deeper = np.bincount(parent, below[3], len(keys)) + log_estimate(np.maximum(rest[1] - rest[0], 0), rest[0])
                tree = np.logaddexp(own, deeper) - np.log(2)
                weight = np.exp(own - np.log(2) - tree)
            self.weights.append((keys, (ones + 0.5) / (total + 1), weight))
            below = shorter(keys, max(depth - 1, 0)), ones, total, tree
        self.top = below

    def mix_from(self, above: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mix the estimates from the top down, after the nodes ``above``; return the deepest."""
        for depth, (keys, ones, weight) in enumerate(reversed(self.weights), self.first):
            if above is None:
                mixed, left = np.zeros(len(keys)), np.ones(len(keys))
            else:
                parent = np.searchsorted(above[0], shorter(keys, depth - 1))
                mixed, left = above[1][parent], above[2][parent]
            mixed, left = mixed + left * weight * ones, left * (1 - weight)
            # Unseen longer contexts take over the estimate of the last one seen.
            self.chances[depth], above = (keys, mixed + left * ones), (keys, mixed, left)
        return above


def deepest(chances: dict, node: np.ndarray, alive: np.ndarray, chance: np.ndarray, low: int, high: int) -> None:
    """Set the chance at the deepest known node between two depths, halving the range."""
    if low > high or not len(alive):
        return
    depth = (low + high + 1) // 2
    keys, values = chances[depth]
    known = np.zeros(len(alive), bool)
    if len(keys):
        wanted = shorter(node[alive], depth)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = keys[at] == wanted
        chance[alive[known]] = values[at[known]]
    deepest(chances, node, alive[known], chance, depth + 1, high)
    deepest(chances, node, alive[~known], chance, low, depth - 1)


def evaluate(chances: dict, runs: np.ndarray) -> np.ndarray:
    """Log10 of the chance of each run's last byte, by the deepest node that is known."""
    out = np.zeros(len(runs))
    for bit in range(8):
        node, chance = nodes(runs, bit), np.full(len(runs), 0.5)
        deepest(chances, node, np.arange(len(runs)), chance, 0, DEPTH)
        out += np.log10(np.where((runs >> np.uint64(7 - bit)) & np.uint64(1), chance, 1 - chance))
    return out


def asked(parts: int):
    """Put texts together in blocks; per block, return them and the distinct keys they have.

    The value of a key is how often the texts to learn from have it.
    """

    def ask(block: int, rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches(rows).combine_chunks()
        data, borders = flat(texts.column("text"))
        learn = texts.column("learn").to_numpy().astype(np.uint64)
        for kind in (BYTES, WORDS):
            held: list = []
            for a, b in slices(data, borders):
                keys, edges = keys_of(data[borders[a] : borders[b]], borders[a : b + 1] - borders[a], kind)
                held.append(learnt_keys(keys, np.repeat(learn[a:b], np.diff(edges))))
                if len(held) > 16:
                    held = [tally(held)]
            keys, n = tally(held)
            part = part_of(keys, kind, parts)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if b > a:
                    yield packed_row(block, kind, p, keys[order[a:b]], n[order[a:b]])
        ids = texts.column("doc_id")
        about = np.r_[ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(), np.diff(borders)].astype(np.int64)
        row = [block, TEXTS, 0, len(ids), packed(about), pa.compress(data.tobytes(), "zstd", asbytes=True) if len(data) else b""]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, PACKED_TYPES, strict=True)], PACKED_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filled, rows = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            _, borders = flat(batch.column(1))
            for a, b in slices(borders, borders):
                rows.append(batch.slice(a, b - a))
                filled += int(borders[b] - borders[a]) + 64 * (b - a)
                if filled > BLOCK:
                    yield from ask(block, rows)
                    block, filled, rows = block + 1, 0, []
        if rows:
            yield from ask(block, rows)

    return run


def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of rows that follow each other and have the same block, kind and part."""
    group, held = None, []
    for *here, keys, n in packed_rows(batches):
        if here != group and held:
            yield packed_row(*group, *tally(held))
            held = []
        group = here
        held.append((keys[n > 0], n[n > 0]))
        if len(held) > 16:
            held = [tally(held)]
    if held:
        yield packed_row(*group, *tally(held))


def shallow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the shared contexts need of each part: its counts, and the nodes just below them."""
    for _, _, _, runs, n in packed_rows(batches):
        keys, counts = tally([(shorter(runs, SHARED), n)])
        parent, ones, total, tree = Levels(runs, n, SHARED + 1, DEPTH).top
        keys, columns = np.r_[keys, parent], [(counts, 0), (0, ones), (0, total), (0, tree)]
        columns = [np.r_[np.broadcast_to(a, len(counts)), np.broadcast_to(b, len(parent))].astype(float) for a, b in columns]
        node = np.r_[np.zeros(len(counts), bool), np.ones(len(parent), bool)]
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(keys.view(np.int64)), *map(pa.array, columns)], ["node", "key", "n", "ones", "total", "tree"])


def shared_levels(counts: DataFrame) -> tuple[dict, tuple]:
    """Chances of the contexts of up to ``SHARED`` bytes, and what deeper nodes mix them by."""
    rows = counts.filter(F.col("kind") == BYTES).mapInArrow(shallow, "node boolean, key long, n double, ones double, total double, tree double")
    rows = rows.groupBy("node", "key").agg(*(F.sum(c).alias(c) for c in ("n", "ones", "total", "tree"))).toArrow()
    node, key, n, *below = (rows.column(c).to_numpy() for c in rows.column_names)
    key, node = key.view(np.uint64), node.astype(bool)
    levels = Levels(key[~node], n[~node].astype(np.int64), 0, SHARED, (key[node], *(x[node] for x in below)))
    return levels.chances, levels.mix_from()


def scored(docs: DataFrame, learn: Column | bool = True) -> DataFrame:
    """Score the texts of ``docs`` with models learnt from those rows where ``learn`` holds.

    Letters A to Z count as a to z. Returns for every row ``doc_id, n_tokens`` (words and one end),
    ``n_known`` (those that the learnt texts have), ``train_tokens``, ``base_score`` (unigram words)
    and ``score`` (context tree over the whole text and its end), both log10 probabilities.
    Null texts are empty. With nothing to learn from, every outcome has the same chance. Repeated
    rows are learnt from and scored each. Other columns are ignored.
    """
    spark = docs.sparkSession
    learn = F.coalesce(learn if isinstance(learn, Column) else F.lit(learn), F.lit(False)).alias("learn")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", learn)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + n_bytes // BLOCK
    parts = int(min(MOST_PARTS, PARTS_A_BLOCK * n_blocks))
    everything = stored(texts.mapInArrow(asked(parts), PACKED), "blocks")
    questions = everything.filter(F.col("kind") != TEXTS)

    counts, groups = questions, n_blocks
    while groups > 1 or counts is questions:
        groups = -(-groups // MERGED_AT_ONCE)
        counts = counts.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(groups)) if groups > 1 else F.lit(0).cast("long"))
        order = ["block", "kind", "part"]
        counts = counts.repartition(*order).sortWithinPartitions(*order).mapInArrow(added_up, PACKED)
    counts = stored(counts, "counts")
    sizes = counts.filter(F.col("kind") == WORDS).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([len(k)]), pa.array([int(n.sum())])], ["words", "n"]) for *_, k, n in packed_rows(batches)), "words long, n long"
    )
    distinct, n_words = (x or 0 for x in sizes.agg(F.sum("words"), F.sum("n")).first())
    shared = spark.sparkContext.broadcast(shared_levels(counts))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For the keys in each row, the count of the word or the chance of the byte.

        The counts of a part come before the questions about it.
        """
        known, values, chances, model = np.zeros(0, np.uint64), np.zeros(0), None, None
        top, above = shared.value
        for block, kind, part, keys, n in packed_rows(batches):
            if (kind, part) != model:
                model, known, values, chances = (kind, part), np.zeros(0, np.uint64), np.zeros(0), top | {d: (known[:0], values[:0]) for d in range(SHARED + 1, DEPTH + 1)}
            if block < 0:
                known, values = keys, n.astype(float)
                if kind == BYTES:
                    levels = Levels(keys, n, SHARED + 1, DEPTH)
                    levels.mix_from(above)
                    chances = top | levels.chances
                    values = evaluate(chances, keys)
                continue
            at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
            hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            found = np.zeros(len(keys))
            found[hit] = values[at[hit]]
            if kind == BYTES:
                found[~hit] = evaluate(chances, keys[~hit])
            # The last byte of a chance would be noise and takes as much room as the first.
            found = found.astype(np.float32).view(np.uint32) & np.uint32(0xFFFFFF00) if kind == BYTES else found.astype(np.int64)
            yield packed_row(block, kind, part, keys, found)

    # Parts that many blocks ask about are answered by several tasks, each with its own copy.
    copies = -(-n_blocks // MERGED_AT_ONCE)
    put = questions.withColumn("value", F.lit(b"")).withColumn("copy", F.pmod(F.xxhash64("block"), F.lit(copies)).cast("int"))
    known = counts.withColumn("block", F.lit(-1).cast("long")).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    order = ["kind", "part", "copy"]
    answers = known.union(put).repartition(*order).sortWithinPartitions(*order, "block").mapInArrow(answered, PACKED)
    each = float(np.log10(n_words + 0.5 * (distinct + 1)))

    def total(about: np.ndarray, data: np.ndarray, answers: dict) -> pa.RecordBatch:
        ids, missing, lengths = about.reshape(3, -1)
        borders, n, sums = np.r_[0, np.cumsum(lengths)], len(ids), []
        for kind in (BYTES, WORDS):
            known, values = (np.concatenate(x) for x in zip(*answers[kind], strict=True))
            order = np.argsort(known)
            known, values = known[order], values[order].astype(np.float64)
            places = Places(known)
            columns = [values] if kind == BYTES else [np.log10(values + 0.5) - each, (values > 0).astype(float), np.ones(len(values))]
            found = np.zeros((len(columns), n))
            for a, b in slices(data, borders):
                keys, edges = keys_of(data[borders[a] : borders[b]], borders[a : b + 1] - borders[a], kind)
                place = places.find(keys)
                found[:, a:b] = [np.add.reduceat(x[place], edges[:-1]) for x in columns]
            sums += list(found)
        score, base, seen, tokens = sums
        whole = [pa.array(x.astype(np.int64)) for x in (tokens, seen, np.full(n, n_words))]
        return pa.RecordBatch.from_arrays([pa.array(ids, mask=missing > 0), *whole, pa.array(base), pa.array(score)], names)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the texts of each block, which come after the answers to it."""
        answers: dict = {BYTES: [], WORDS: []}
        for batch in batches:
            for _, kind, _, n, keys, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind != TEXTS:
                    answers[kind].append((unpacked(keys, n, np.uint64, True), unpacked(value, n, np.float32 if kind == BYTES else np.int64)))
                    continue
                about = unpacked(keys, 3 * n, np.int64)
                size = int(about[2 * n :].sum())
                yield total(about, np.frombuffer(pa.decompress(value, size, "zstd") if size else b"", np.uint8), answers)
                answers = {BYTES: [], WORDS: []}

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    together = answers.union(everything.filter(F.col("kind") == TEXTS)).repartition("block").sortWithinPartitions("block", "kind")
    return together.mapInArrow(summed, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
