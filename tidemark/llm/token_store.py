"""Token-id shards with keyed access.

Documents are put in ascending order of their ids and encoded; each task writes one shard, a
file of nothing but little-endian ids (two bytes each where the vocabulary allows it).  A
task that is run again writes a new file, and only the files of finished tasks are recorded.

The index maps a document's key to its place.  Keys are dealt into parts by hash, and each
part has a minimal perfect hash: levels of bit arrays in which a key's bit is set if no other
key of the level wants it; the number of bits before it is the key's slot.  A slot holds a
fingerprint of the key, which tells foreign keys, and shard, offset and length.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize, new_workspace

#: Words whose ids an encoder remembers at a time.
REMEMBERED_WORDS = 400_000
#: Letters and then ASCII marks, but for the apostrophe, which begins an ending such as 's,
#: and the bracket that opens special tokens.
PLAIN_WORD = re.compile(r"""([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)""")
RECORDS = "doc_id long, copy int, shard int, file string, offset long, n_tokens long"
PLACES = "doc_id long, copy int, shard int, offset long, n_tokens long"
KEYS_PER_PART = 250_000


class WordEncoder:
    """Encodes texts with a tokenizer that never joins what blanks or line ends part, so the
    ids of a text are those of its words in a row.  Each word is encoded once and remembered.

    If the tokenizer also parts letters from marks, most words are a run of letters and a few
    marks.  Runs go straight to the tokenizer's model, letter by letter in its own alphabet."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}
        self.alphabet = self._alphabet()
        #: A special token's text and id: it parts words that are encoded in one go.
        self.mark, self.mark_id = next(((x.content, i) for i, x in self.tokenizer.get_added_tokens_decoder().items() if x.special), (None, -1))

    def _alphabet(self) -> dict[int, str]:
        """What the model sees of each letter; empty if it can't be told letter by letter."""
        normalizer, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or parts is None:
            return {}
        seen = lambda text: [x for x, _ in parts.pre_tokenize_str(normalizer.normalize_str(text))]
        letters = [chr(c) for c in range(256) if PLAIN_WORD.fullmatch(chr(c))]
        found = {ord(c): "".join(seen(c)) for c in letters}
        whole = "".join(letters)
        return found if seen(f"{whole}.,") == [whole.translate(found), ".,"] else {}

    def _encode_plain(self, words: list[str]) -> list[str]:
        """Encodes the words that are letters and marks, and returns the others."""
        others = []
        for word in words:
            if not (found := PLAIN_WORD.fullmatch(word)):
                others.append(word)
                continue
            letters, marks = found.groups()
            letters = letters.translate(self.alphabet)
            if (ids := self.runs.get(letters)) is None:
                ids = self.runs[letters] = np.array([x.id for x in self.tokenizer.model.tokenize(letters)], self.dtype).tobytes()
            if marks and marks not in self.known:
                self.known[marks] = np.array(self.tokenizer.encode(marks, add_special_tokens=False).ids, self.dtype).tobytes()
            self.known[word] = ids + self.known[marks] if marks else ids
        return others

    def _encode_new(self, words: list[str]) -> None:
        if self.alphabet:
            words = self._encode_plain(words)
        single = words if self.mark is None else [w for w in words if "<" in w]
        found = self.tokenizer.encode_batch_fast(single, add_special_tokens=False)
        self.known.update(zip(single, (np.array(e.ids, self.dtype).tobytes() for e in found), strict=True))
        together = [w for w in words if w not in self.known]
        if together:
            (found,) = self.tokenizer.encode_batch_fast([self.mark.join(together)], add_special_tokens=False)
            ids = np.array(found.ids, self.dtype)
            marks = np.flatnonzero(ids == self.mark_id) * self.dtype.itemsize
            data = ids.tobytes()
            begins, ends = [0, *(marks + self.dtype.itemsize).tolist()], [*marks.tolist(), len(data)]
            self.known.update(zip(together, (data[a:b] for a, b in zip(begins, ends, strict=True)), strict=True))

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known, self.runs = {}, {}
                new = list(set(words))
            self._encode_new(new)
        return b"".join(map(self.known.__getitem__, words))


def _open(folder: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder)


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the ids of ``docs`` (``doc_id``, ``text``) below ``folder``, each document with
    ``end_id`` behind it, and returns the records of what was written where.

    Null texts are empty.  Documents without an id come first; of documents with one id,
    ``copy`` counts from 0.  Other columns are ignored."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        store, path = _open(folder)
        name = f"{shard:06d}-{uuid.uuid4().hex}.ids"
        offset, last, copy = 0, object(), 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    ids = encoder.encode(text.as_py() or "") + end
                    out.write(ids)
                    n = len(ids) // encoder.dtype.itemsize
                    copy = copy + 1 if doc_id == last else 0
                    rows.append((doc_id, copy, shard, name, offset, n))
                    last, offset = doc_id, offset + n
                if rows:
                    names = ["doc_id", "copy", "shard", "file", "offset", "n_tokens"]
                    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, RECORDS), f"{folder}/records")


# --- minimal perfect hashing over pairs of 64-bit hashes ---------------------------------


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    x = h1 + h2 * np.uint64(2 * level + 1)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) % np.uint64(size)


def build_levels(h1: np.ndarray, h2: np.ndarray, room: float = 1.5) -> list[np.ndarray]:
    """Bit arrays, as 64-bit words, for distinct pairs of hashes."""
    levels = []
    while len(h1):
        if len(levels) == 200:
            raise ValueError("keys are not distinct")
        words = int(len(h1) * room) // 64 + 1
        at = _positions(h1, h2, len(levels), 64 * words)
        alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        left = ~alone[at.astype(np.int64)]
        h1, h2 = h1[left], h2[left]
    return levels


def slots(levels: list[np.ndarray], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """The slot of each key, from 0 and without gaps for the keys of ``build_levels``; foreign
    keys get any slot or -1."""
    found = np.full(len(h1), -1, np.int64)
    open_, before = np.arange(len(h1)), 0
    for level, words in enumerate(levels):
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        at = _positions(h1[open_], h2[open_], level, 64 * len(words))
        word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        hit = (words[word] >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        found[open_[hit]] = before + ranks[word[hit]] + below[hit]
        open_, before = open_[~hit], before + int(ranks[-1])
    return found


def _hashes(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows["h1"].to_numpy(np.int64).view(np.uint64), rows["h2"].to_numpy(np.int64).view(np.uint64)


def _keyed(rows: DataFrame, parts: int) -> DataFrame:
    h1 = F.xxhash64("doc_id", "copy")
    return rows.withColumns({"h1": h1, "h2": F.xxhash64("copy", "doc_id", F.lit(1)), "part": F.pmod(h1, F.lit(parts)).cast("int")})


def build_index(records: DataFrame, path: str) -> DataFrame:
    """Writes the index of ``records``, one row for each part, and reads it back."""
    parts = records.count() // KEYS_PER_PART + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        h1, h2 = _hashes(rows)
        levels = build_levels(h1, h2)
        order = np.empty(len(rows), np.int64)
        order[slots(levels, h1, h2)] = np.arange(len(rows))
        kept = rows.iloc[order]
        values = [kept["shard"].to_numpy("<i4"), kept["offset"].to_numpy("<i8"), kept["n_tokens"].to_numpy("<i8")]
        marks = (h2[order] >> np.uint64(32)).astype("<u4")
        return pd.DataFrame([[rows["part"].iloc[0], parts, [x.tobytes() for x in levels], marks.tobytes(), *(v.tobytes() for v in values)]])

    kinds = "part int, parts int, levels array<binary>, marks binary, shard binary, offset binary, n_tokens binary"
    built = _keyed(records, parts).select("part", "h1", "h2", "shard", "offset", "n_tokens").groupBy("part").applyInPandas(build, kinds)
    return materialize(built, path)


def look_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """The places of ``keys`` (``doc_id``, ``copy``); keys that the index doesn't know are left
    out, but for one in four billion, which its fingerprint mistakes for another."""
    head = index.select("parts").first()
    if head is None:
        return keys.sparkSession.createDataFrame([], PLACES)

    def find(rows: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        names = ["doc_id", "copy", "shard", "offset", "n_tokens"]
        if not len(rows) or not len(part):
            return pd.DataFrame(columns=names)
        entry = part.iloc[0]
        h1, h2 = _hashes(rows)
        at = slots([np.frombuffer(x, "<u8") for x in entry["levels"]], h1, h2)
        right = (at >= 0) & (np.frombuffer(entry["marks"], "<u4")[at] == (h2 >> np.uint64(32)).astype("<u4"))
        out = rows.loc[right, ["doc_id", "copy"]].reset_index(drop=True)
        for name, kind in (("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")):
            out[name] = np.frombuffer(entry[name], kind)[at[right]]
        return out

    asked = _keyed(keys.select("doc_id", "copy"), head["parts"])
    return asked.groupBy("part").cogroup(index.groupBy("part")).applyInPandas(find, PLACES)


def read_documents(places: DataFrame, records: DataFrame, folder: str, dtype: str = "<u2") -> DataFrame:
    """The documents at ``places``: ``start`` (ids of all documents before it), ``n_tokens``
    and the checksum of the ids that the shard files hold there."""
    shards = records.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # a row for each file
    files, starts, total = {}, {}, 0
    for r in shards:
        files[r["shard"]], starts[r["shard"]], total = r["file"], total, total + r["n"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open(folder)
        shard, source = None, None
        for rows in batches:
            sums, firsts = [], []
            for k, offset, n in zip(rows["shard"], rows["offset"], rows["n_tokens"], strict=True):
                if k != shard:
                    if source:
                        source.close()
                    shard, source = k, store.open_input_file(f"{path}/{files[k]}")
                size = np.dtype(dtype).itemsize
                ids = np.frombuffer(source.read_at(n * size, offset * size), dtype)
                sums.append(zlib.crc32(ids.astype("<u4")))
                firsts.append(starts[k] + offset)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "start": firsts, "n_tokens": rows["n_tokens"], "ids_crc32": sums})

    ordered = places.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return ordered.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Writes all documents as token ids, looks each one up by its key and reads it back."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = new_workspace(spark, "tokens")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    records = write_shards(docs, out, tokenizer_file, end_id=1)
    places = look_up(records, build_index(records, f"{out}/index"))
    return read_documents(places, records, out)
