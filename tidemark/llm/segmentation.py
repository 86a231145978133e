"""Distinct sampled segmentations of texts into the pieces of a SentencePiece model.

All ways to cut a text into pieces form a lattice, and a way's chance is the product of its
pieces' weights.  Samples are drawn without replacement by the Gumbel-top-k trick: every way
has a random key, its log chance plus Gumbel noise, and the ways with the largest keys are
the sample.  They are found by best-first search.  The best way of a set is drawn piece by
piece, which leaves a set of other ways at every piece on its path; the largest key in each
such set is drawn too, below the key of the set that it came from, and the set with the
largest one is opened next.

No piece reaches over the beginning of a word, so the lattices of distinct words are built
once and joined up.  Random numbers come from a hash of the row's key, so a row gets the same
samples wherever and however often it is run.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\n| *[^ \n]+| +")
END = -1
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
MOST_EDGES = 2_500_000  # a worker's lattices; beyond it, it begins anew
MOST_WORDS = 100_000  # worked on at a time, unless one text has more
SAMPLES = "sample int, ids array<int>, log_chance double, inclusion double, lossless boolean"


def _add_to_hash(h: int, c: str) -> int:
    return (h * int(HASH_STEP) + ord(c) + 1) % (1 << 64)


class Pieces:
    """A model's pieces.  ``weight``, a logarithm, falls with a piece's rank as word counts do."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.bytes: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            text = piece.replace("▁", " ")
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes.append(b"")
            else:
                if re.search(r"[^ ] |.\n|\n.", text):
                    raise ValueError(f"piece {piece!r} reaches over the beginning of a word")
                self.ids[text] = i
                self.bytes.append(text.encode())
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes")
        first = min(self.ids.values())
        total = np.log(len(self.ids)) + 0.58
        self.weight = {text: -np.log((i - first + 2) * total) for text, i in self.ids.items()}
        self.unknown = -20.0  # of a character that has no piece and is spelt in bytes
        #: By length from 1, hashes of the pieces in order, with ids and weights.
        self.by_length = [self._table([x for x in self.ids if len(x) == n]) for n in range(1, max(map(len, self.ids)) + 1)]
        #: By length from 1, whether any piece's hash begins with these 18 bits, and whether the
        #: hash of any piece's first characters does.
        self.seen, self.begun = np.zeros((2, len(self.by_length), 1 << 18), bool)
        for text in self.ids:
            h = 0
            for length, c in enumerate(text):
                h = _add_to_hash(h, c)
                self.begun[length, h >> 46] = True
            self.seen[len(text) - 1, h >> 46] = True

    def _table(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = []
        for text in texts or ["\0"]:
            h = 0
            for c in text:
                h = _add_to_hash(h, c)
            rows.append((h, self.ids.get(text, -1), self.weight.get(text, 0.0)))
        hashes, ids, weights = zip(*sorted(rows), strict=True)
        return np.array(hashes, np.uint64), np.array(ids), np.array(weights)

    def decode(self, ids: list[int]) -> str:
        """The text; a text's ids begin with a blank that isn't part of it."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


class Numbers(dict):
    """Numbers words from 0 as they are looked up; ``new`` lists those not numbered before."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        return self.setdefault(word, len(self))


class Growing:
    """An array with room to grow, so that adding to it seldom copies what it holds."""

    def __init__(self, dtype: type):
        self.store, self.size = np.empty(1024, dtype), 0

    def add(self, *parts: np.ndarray) -> np.ndarray:
        """Adds ``parts`` and gives all values so far."""
        end = self.size + sum(map(len, parts))
        if end > len(self.store):
            old, self.store = self.store, np.empty(2 * end, self.store.dtype)
            self.store[: self.size] = old[: self.size]
        for part in parts:
            self.store[self.size : self.size + len(part)] = part
            self.size += len(part)
        return self.store[: self.size]


class Lattices:
    """Lattices of words, side by side.  An edge has its chance among those of its node; the
    edges of a node lie together, and ``key`` is the node's number plus the chances so far."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.numbers, self.begins = Numbers(), np.empty(0, np.int64)  # words and their first nodes
        self.grown = [Growing(kind) for kind in (np.int64, np.int32, float, np.int32, np.int32, float)]
        self.nodes = 0
        self.first = np.empty(0, np.int32)  # edge of each node
        self.key, self.to, self.id, self.chance = np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0)

    def starts(self, words: list[str]) -> np.ndarray:
        """Each word's first node."""
        if len(self.key) > MOST_EDGES:
            self.__init__(self.pieces)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            self._add(self.numbers.new)
            self.numbers.new = []
        return self.begins[found]

    def _edges(self, chars: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece found within a word: begin, length, id and log weight."""
        found, at, hashes = [], np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        for length, (known, ids, weights) in enumerate(self.pieces.by_length, 1):
            inside = at + length <= end[at]
            at, hashes = at[inside], hashes[inside]
            hashes = hashes * HASH_STEP + chars[at + length - 1]
            begun = self.pieces.begun[length - 1][hashes >> np.uint64(46)]
            at, hashes = at[begun], hashes[begun]
            likely = np.flatnonzero(self.pieces.seen[length - 1][hashes >> np.uint64(46)])
            k = np.minimum(np.searchsorted(known, hashes[likely]), len(known) - 1)
            hit = known[k] == hashes[likely]
            k, begin = k[hit], at[likely[hit]]
            found.append((begin, np.full(len(k), length), ids[k], weights[k]))
        single = np.zeros(len(chars), bool)
        single[found[0][0]] = True
        spelt = np.flatnonzero(~single)
        found.insert(0, (spelt, np.ones(len(spelt), int), np.full(len(spelt), -1), np.full(len(spelt), self.pieces.unknown)))
        # long pieces first: they are the likely ones
        begin, length, ids, weights = map(np.concatenate, zip(*found[::-1], strict=True))
        order = np.argsort(begin, kind="stable")
        return begin[order], length[order], ids[order], weights[order]

    def _add(self, words: list[str]) -> None:
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        end = np.repeat(np.cumsum(sizes), sizes)
        begin, length, ids, weights = self._edges(chars, end)
        after = begin + length
        last = after == end[begin]

        # masses from the words' ends to their beginnings
        mass, chance = np.zeros(len(chars) + 1), np.empty(len(begin))
        left = end[begin] - begin
        left = left.astype(np.min_scalar_type(int(left.max())))  # small numbers are sorted faster
        order = np.argsort(left, kind="stable")
        turns = np.flatnonzero(np.diff(left[order].astype(np.int64), prepend=0))
        for a, b in zip(turns, [*turns[1:], len(order)], strict=True):
            own = order[a:b]
            value = weights[own] + np.where(last[own], 0, mass[after[own]])
            first = np.flatnonzero(np.diff(begin[own], prepend=-1))
            count = np.diff(first, append=len(own))
            top = np.maximum.reduceat(value, first)
            part = np.exp(value - np.repeat(top, count))
            total = np.add.reduceat(part, first)
            mass[begin[own[first]]] = top + np.log(total)
            chance[own] = part / np.repeat(total, count)
        first = np.flatnonzero(np.diff(begin, prepend=-1))
        count = np.diff(first, append=len(begin))
        sums = np.cumsum(chance)
        key = self.nodes + begin + np.minimum(sums - np.repeat((sums - chance)[first], count), 1)
        key[first + count - 1] = self.nodes + begin[first] + 1
        to = np.where(last, END, self.nodes + after)

        # characters without a piece go through a node for each further byte
        node, more = self.nodes + len(chars), []
        for edge in np.flatnonzero(ids < 0):
            spelt = [self.pieces.byte_ids[x] for x in text[begin[edge]].encode("utf-8", "surrogatepass")]
            goal, ids[edge] = to[edge], spelt[0]
            for k, piece in enumerate(spelt[1:], 2):
                if k == 2:
                    to[edge] = node
                more.append((node + 1.0, goal if k == len(spelt) else node + 1, piece, 1.0))
                node += 1
        edges = len(self.key)
        begins, firsts, *columns = self.grown
        self.begins = begins.add(self.nodes + np.cumsum(sizes) - sizes)
        self.first = firsts.add(edges + first, edges + len(key) + np.arange(len(more)))
        spelt = tuple(zip(*more, strict=True)) or ((), (), (), ())
        self.key, self.to, self.id, self.chance = (c.add(x, y) for c, x, y in zip(columns, (key, to, ids, chance), spelt, strict=True))
        self.nodes = node

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draws a way from each node to its word's end: all edges, and how many each has."""
        count, steps = np.zeros(len(nodes), np.int64), []
        open_ = np.flatnonzero(nodes != END)
        node = nodes[open_]
        while len(open_):
            edge, drawn = self.first[node], node + uniform(seeds[open_], len(steps)) * (1 - 1e-8)
            beyond = np.flatnonzero(self.key[edge] <= drawn)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[self.key[edge[beyond]] <= drawn[beyond]]
            steps.append((open_, edge))
            count[open_] += 1
            node = self.to[edge]
            left = node != END
            open_, node = open_[left], node[left]
        first, edges = np.cumsum(count) - count, np.empty(count.sum(), np.int64)
        for step, (rows, edge) in enumerate(steps):
            edges[first[rows] + step] = edge
        return edges, count


def uniform(seeds: np.ndarray, *salt: int) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, from a hash of each seed."""
    x = seeds.astype(np.uint64)
    for s in (*salt, 0):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(2 * s + 1)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return ((x >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)


def gumbel(u: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(u))


@dataclass
class Way:
    """A sampled way through a text, and what is left beside it."""

    edges: np.ndarray
    word: np.ndarray  # which word each edge belongs to
    key: float
    log_chance: float
    left: np.ndarray  # by edge, the largest key among ways that leave there
    taken: list[int]  # where this way left another: the edges that are gone from that node
    branch: int


def sample(lattices: Lattices, texts: list[str], seeds: np.ndarray, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """By text: (piece ids, log chance, chance to be in such a sample), the largest keys first.
    A text with fewer ways than ``samples`` gets them all; an empty text has one, without ids."""
    words = [WORD.findall(" " + t) if t else [] for t in texts]
    starts = lattices.starts([w for own in words for w in own])
    ends = np.cumsum([len(own) for own in words])
    starts = [starts[e - len(own) : e] for e, own in zip(ends, words, strict=True)]
    with np.errstate(divide="ignore", over="ignore"):
        top = gumbel(uniform(seeds, 1))
        opened = [(d, np.empty(0, np.int64), np.empty(0, np.int64), 0, starts[d], float(top[d]), []) for d in range(len(texts))]
        ways: list[list[Way]] = [[] for _ in texts]
        for k in range(samples):
            if k:
                opened = [x for d in range(len(texts)) if (x := _open(lattices, ways[d], starts[d], d, int(seeds[d]), k))]
            if not opened:
                break
            _draw(lattices, opened, seeds, k, ways)
    out = []
    for own in ways:
        rest = max((float(w.left.max()) for w in own if len(w.left)), default=-np.inf)
        out.append([(lattices.id[w.edges], w.log_chance, float(-np.expm1(-np.exp(min(w.log_chance - rest, 50.0))))) for w in own])
    return out


def _open(lattices: Lattices, ways: list[Way], starts: np.ndarray, text: int, seed: int, k: int):
    """Takes the set with the largest key: its common beginning and its first other edge."""
    best = max(ways, key=lambda w: w.left.max() if len(w.left) else -np.inf)
    at = int(best.left.argmax()) if len(best.left) else 0
    if not len(best.left) or best.left[at] == -np.inf:
        return None
    key, best.left[at] = float(best.left[at]), -np.inf
    taken = [int(best.edges[at]), *(best.taken if at == best.branch else [])]
    # the edges of a node lie side by side
    node = int(np.ceil(lattices.key[taken[0]])) - 1
    edges = np.arange(lattices.first[node], lattices.first[node + 1] if node + 1 < len(lattices.first) else len(lattices.key))
    chance = np.where(np.isin(edges, taken), 0, lattices.chance[edges])
    u = uniform(np.array([seed]), 2, k)[0] * chance.sum()
    edge = int(edges[min(np.searchsorted(np.cumsum(chance), u, side="right"), np.flatnonzero(chance)[-1])])
    word = int(best.word[at])
    nodes = np.concatenate([[lattices.to[edge]], starts[word + 1 :]])
    return text, np.append(best.edges[:at], edge), best.word[: at + 1], word, nodes, key, taken


def _draw(lattices: Lattices, opened: list, seeds: np.ndarray, k: int, ways: list[list[Way]]) -> None:
    """Draws the best way of each opened set to its end, and the largest keys beside it."""
    sizes = np.array([len(x[4]) for x in opened])
    number = np.concatenate([np.arange(len(x[4])) + x[3] for x in opened]).astype(np.uint64)
    own = np.repeat(seeds[[x[0] for x in opened]].astype(np.uint64), sizes)
    edges, count = lattices.walk(np.concatenate([x[4] for x in opened]).astype(np.int64), own + number * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k << 20))
    word = np.repeat(number.astype(np.int64), count)
    ends = np.cumsum(np.add.reduceat(np.append(count, 0), np.minimum(np.cumsum(sizes) - sizes, len(count))) * (sizes > 0))
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    paths = [np.concatenate([x[1], edges[a:b]]) for x, a, b in zip(opened, begins, ends, strict=True)]
    lengths = np.array([len(path) for path in paths])
    last = np.cumsum(lengths)
    chance = lattices.chance[np.concatenate(paths)]
    log, other, before = np.log(chance), np.log1p(-np.minimum(chance, 1)), np.empty(len(chance))
    place = (np.arange(len(chance)) - np.repeat(last - lengths, lengths)).astype(np.uint64)
    own = np.repeat(seeds[[x[0] for x in opened]].astype(np.uint64), lengths)
    noise = gumbel(uniform(place * HASH_STEP + own, 3, k))
    for (_, head, _, _, _, _, taken), a, b in zip(opened, last - lengths, last, strict=True):
        np.subtract(np.cumsum(log[a:b]), log[a:b], out=before[a:b])
        if taken:
            branch = a + len(head) - 1
            gone = lattices.chance[taken].sum() + chance[branch]
            other[a:branch] = -np.inf
            other[branch] = np.log(1 - gone) if gone < 1 - 1e-12 else -np.inf
    left = -np.logaddexp(-np.repeat([x[5] for x in opened], lengths), -(before + other + noise))
    for (text, head, head_word, _, _, key, taken), path, a, b, begin, end in zip(opened, paths, last - lengths, last, begins, ends, strict=True):
        words = np.concatenate([head_word, word[begin:end]])
        ways[text].append(Way(path, words, key, float(log[a:b].sum()), left[a:b], taken, len(head) - 1))


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Up to ``samples`` rows for each row of ``docs``: its id, ``sample`` (from 0), ``ids``,
    ``log_chance``, ``inclusion`` (the chance to be among the samples, given the keys of the
    others) and ``lossless``, whether the ids decode to the text.

    An empty or null text has one segmentation, without ids.  Ids may be null or repeated:
    equal ids with equal texts get equal samples.  Other columns are left out."""
    kind = docs.schema[id_column].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(Pieces(model_file))
        for batch in batches:
            begin, words = 0, 0
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for end in range(1, len(texts) + 1):
                words += len(texts[end - 1]) // 6 + 1
                if words >= MOST_WORDS or end == len(texts):
                    yield segmented(lattices, batch.slice(begin, end - begin), texts[begin:end])
                    begin, words = end, 0

    def segmented(lattices: Lattices, batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        seeds = batch.column("seed").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        found = sample(lattices, texts, seeds, samples)
        rows = [(d, k, *way) for d, own in enumerate(found) for k, way in enumerate(own)]
        ids = [x[2] for x in rows]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        same = [lattices.pieces.decode(x.tolist()) == texts[r[0]] for x, r in zip(ids, rows, strict=True)]
        columns = [
            batch.column("id").take(pa.array([r[0] for r in rows], pa.int64())),
            pa.array([r[1] for r in rows], pa.int32()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32))),
            pa.array([r[3] for r in rows], pa.float64()),
            pa.array([r[4] for r in rows], pa.float64()),
            pa.array(same),
        ]
        return pa.RecordBatch.from_arrays(columns, [id_column, "sample", "ids", "log_chance", "inclusion", "lossless"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(id_column).alias("seed"))
    return rows.mapInArrow(run, f"`{id_column}` {kind.simpleString()}, {SAMPLES}")


def segmented_documents(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document."""
    model_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(spark.read.parquet(f"{folder}/documents.parquet"), model_file)
