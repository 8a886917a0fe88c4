"""Token-id files: documents as ids, compressed by context mixing and range coding.

A file holds the documents of one range of doc_id in order. Its ids are cut into
blocks that are coded independently, each from a fresh model, so many blocks
advance together through one numpy loop. For every id three predictions are mixed:
the id that last followed the two ids before, the id that last followed the one
before, and the file's id frequencies. Their weights adapt to how often each was
right so far in the block. Every block carries a checksum of its bytes and ids.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from dailyseries.llm.common import read, written
from dailyseries.session import new_work_path

BLOCK = 2048  # ids in a block
LANES = 4096  # blocks coded together
SLOTS = 1024  # contexts a block remembers, for each order
TOTAL = 24  # bits of a probability
PREDICTED = 0.75 * (1 << TOTAL)  # what orders 1 and 2 may take of it
MAGIC = b"IDMIX\x02\0\0"
FILE_BYTES = 12 << 20  # text in one file
ENCODED = 4096  # stretches of text that are encoded together
KNOWN = 1_000_000  # stretches whose ids a process keeps for its next files
WORD, LOW32 = np.uint64(32), np.uint64(0xFFFFFFFF)
# Bytes that begin a character which is no white space; C2, E1, E2 and E3 may begin either.
VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
# Latin, Greek and Cyrillic letters, as a regular expression lists them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΈ-ΊΎ-ΡΣ-ώЀ-ҁҊ-ԣ"
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
# Pairs of bytes that end with one of these letters.
WORD_END = np.zeros((256, 256), bool)
for _letter in re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x800)))):
    WORD_END[(..., *_letter.encode())] = True
WORD_END = WORD_END.ravel()
# The characters by which a byte-level vocabulary writes bytes; a line's end stays, to part words.
ALPHABET = np.arange(256, dtype="<u4")
HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
ALPHABET[HIDDEN] = np.arange(256, 256 + len(HIDDEN))
ALPHABET[10] = 10


class Mixer:
    """Predictions of one group of blocks, each from its own past alone.

    A memory slot holds the id that last followed a context, times 4, plus how often
    it was right in a row (3 at most).
    """

    def __init__(self, lanes: int) -> None:
        # Blocks share the contexts of frequent ids, so their slots for one context lie side by side.
        self.at = np.arange(lanes)
        self.memory = [np.full(lanes * SLOTS, -4, np.int32) for _ in range(2)]
        self.lane = np.arange(lanes) * 4
        # Chance that a prediction holds, by how often its context was right in a row.
        self.right = [np.tile(np.array([0.1, 0.3, 0.6, 0.8]), lanes) for _ in range(2)]
        self.past = [np.zeros(lanes, np.int64) for _ in range(2)]

    def predict(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids that orders 2 and 1 expect, and the weight of each out of 2**TOTAL."""
        a, b = self.past
        self.slot = [(a * 5 + b & SLOTS - 1) * len(self.at) + self.at, a * len(self.at) + self.at]
        self.held = [m.take(s, mode="wrap") for m, s in zip(self.memory, self.slot)]
        ids = [h >> 2 for h in self.held]
        self.state = [self.lane + (h & 3) for h in self.held]
        two, one = (r[s] for r, s in zip(self.right, self.state))
        self.chance = [two, one]
        one = one * (1 - two) * (ids[0] != ids[1])
        return ids, [(c * PREDICTED).astype(np.int64) + 1 for c in (two, one)]

    def learn(self, ids: list[np.ndarray], actual: np.ndarray) -> None:
        fresh = actual << 2
        for k, held in enumerate(self.held):
            hit = ids[k] == actual
            self.right[k][self.state[k]] = self.chance[k] + (hit - self.chance[k]) * 0.04
            self.memory[k][self.slot[k]] = np.where(hit, np.minimum(held + 1, held | 3), fresh)
        self.past = [actual * np.int64(2654435761) >> 9 & SLOTS - 1, self.past[0]]


def precision(distinct: int) -> int:
    """Bits of the line on which the frequencies of that many ids are laid out."""
    return max(16, distinct.bit_length() + 1)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and where each begins in a line of 2**precision points."""
    counts = np.bincount(ids)
    names = np.flatnonzero(counts)
    counts = counts[names]
    room = (1 << precision(len(names))) - len(names)
    ends = np.cumsum(counts) * room // max(1, len(ids)) + np.arange(1, len(names) + 1)
    return names.astype(np.int32), np.concatenate([[0], ends]).astype(np.int64)


def shifted(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Move ranges that became narrow on by a word; returns their rows.

    A range across a border of 32 bits ends there, so that no carry can follow.
    """
    rows = np.nonzero(width <= LOW32)[0]
    a, w = low[rows], width[rows]
    w = np.where((a ^ (a + w - np.uint64(1))) >> WORD != 0, (~a + np.uint64(1)) & LOW32, w)
    low[rows], width[rows] = a << WORD, w << WORD
    return rows


def encode_blocks(ranks: np.ndarray, line: np.ndarray) -> list[bytes]:
    """Code each row of ``ranks``, positions in ``line``."""
    n, bits = len(ranks), precision(len(line) - 1)
    mixer, low, width = Mixer(n), np.zeros(n, np.uint64), np.full(n, ~np.uint64(0))
    words, count = np.zeros((ranks.shape[1] + 4, n), np.uint32), np.zeros(n, np.int64)
    for actual in np.ascontiguousarray(ranks.T):
        ids, (two, one) = mixer.predict()
        known = two + one
        rest = (1 << TOTAL) - known
        lo, hi = line[actual] * rest >> bits, line[actual + 1] * rest >> bits
        second, first = ids[0] == actual, ids[1] == actual
        start = np.where(second, 0, np.where(first, two, known + lo))
        size = np.where(second, two, np.where(first, one, hi - lo))
        unit = width >> np.uint64(TOTAL)
        low += unit * start.view(np.uint64)
        width = unit * size.view(np.uint64)
        top = low >> WORD
        rows = shifted(low, width)
        words[count[rows], rows] = top[rows]
        count[rows] += 1
        mixer.learn(ids, actual)
    words[count, np.arange(n)], words[count + 1, np.arange(n)] = low >> WORD, low & LOW32
    # Zeros at the end are read back without being stored.
    return [np.trim_zeros(row, "b").astype("<u4").tobytes() for row in np.ascontiguousarray(words.T)]


def decode_blocks(data: list[bytes], line: np.ndarray) -> np.ndarray:
    """The ranks of each block, as rows."""
    n, bits = len(data), precision(len(line) - 1)
    words = np.zeros((n, max(map(len, data)) // 4 + 4), np.uint32)
    for i, block in enumerate(data):
        words[i, : len(block) // 4] = np.frombuffer(block, "<u4")
    words = np.ascontiguousarray(words.T)
    mixer, low, width = Mixer(n), np.zeros(n, np.uint64), np.full(n, ~np.uint64(0))
    ahead, count = words[0].astype(np.uint64) << WORD | words[1], np.full(n, 2)
    holder = np.repeat(np.arange(len(line) - 1, dtype=np.int32), np.diff(line))
    out = np.zeros((BLOCK, n), np.int32)
    for i in range(BLOCK):
        ids, (two, one) = mixer.predict()
        known = two + one
        rest = (1 << TOTAL) - known
        unit = width >> np.uint64(TOTAL)
        point = np.minimum(ahead // np.maximum(unit, np.uint64(1)), np.uint64((1 << TOTAL) - 1)).view(np.int64)
        # The last rank whose stretch, scaled to the rest, begins at or before the point.
        # These whole numbers stay below 2**53, so that floats divide them exactly enough.
        spot = ((np.maximum(point - known, 0) + 1 << bits) - 1) / rest
        rank = holder[spot.astype(np.int64)]
        lo, hi = line[rank] * rest >> bits, line[rank + 1] * rest >> bits
        second, first = point < two, point < known
        actual = np.where(second, ids[0], np.where(first, ids[1], rank))
        start = np.where(second, 0, np.where(first, two, known + lo)).view(np.uint64)
        size = np.where(second, two, np.where(first, one, hi - lo)).view(np.uint64)
        low += unit * start
        ahead -= unit * start
        width = unit * size
        rows = shifted(low, width)
        ahead[rows] = ahead[rows] << WORD | words[np.minimum(count[rows], len(words) - 1), rows]
        count[rows] += 1
        out[i] = actual
        mixer.learn(ids, actual)
    return np.ascontiguousarray(out.T)


def pack(ids: np.ndarray) -> bytes:
    """An id sequence as a file body: frequencies, block table, blocks."""
    names, line = frequencies(ids)
    count = -(-len(ids) // BLOCK)
    sizes = np.full(count, BLOCK)
    if count:
        sizes[-1] = len(ids) - BLOCK * (count - 1)
    # The last block is filled up with its last id, which costs little.
    rows, blocks = np.pad(ids, (0, count * BLOCK - len(ids)), "edge" if count else "empty").reshape(count, BLOCK), []
    rank = np.zeros(names.max(initial=0) + 1, np.int32)
    rank[names] = np.arange(len(names))
    for lo in range(0, count, LANES):
        blocks += encode_blocks(rank[rows[lo : lo + LANES]], line)
    sums = [zlib.crc32(row.astype("<u4").tobytes(), zlib.crc32(block)) for row, block in zip(rows, blocks)]
    table = np.array([sizes, [len(b) for b in blocks], sums], np.uint32).astype("<u4")
    head = zlib.compress(names.astype("<i4").tobytes() + line[1:].astype("<i4").tobytes())
    return struct.pack("<III", len(names), len(head), count) + head + table.tobytes() + b"".join(blocks)


def unpack(data: bytes) -> np.ndarray:
    """The ids that :func:`pack` coded; a damaged block raises ValueError."""
    distinct, size, count = struct.unpack_from("<III", data)
    head = np.frombuffer(zlib.decompress(data[12 : 12 + size]), "<i4")
    names, line = head[:distinct], np.concatenate([[0], head[distinct:]]).astype(np.int64)
    table = np.frombuffer(data, "<u4", 3 * count, 12 + size).reshape(3, count).astype(np.int64)
    ends = 12 + size + 12 * count + np.cumsum(table[1])
    parts = [np.zeros(0, np.int32)]
    for lo in range(0, count, LANES):
        group = range(lo, min(lo + LANES, count))
        blocks = [data[ends[i] - table[1, i] : ends[i]] for i in group]
        for i, block, row in zip(group, blocks, decode_blocks(blocks, line)):
            # A damaged block may hold ranks that no id has; its checksum tells.
            ids = names.take(row, mode="clip")
            if zlib.crc32(ids.astype("<u4").tobytes(), zlib.crc32(block)) != table[2, i]:
                raise ValueError(f"damaged block {i}")
            parts.append(ids[: table[0, i]])
    return np.concatenate(parts)


def word_model(tokenizer: Tokenizer) -> Model | None:
    """The tokenizer's model, if the tokenizer hands it each word of letters as one piece."""
    parts = json.loads(tokenizer.to_str())
    splitter = parts["pre_tokenizer"] or {}
    plain = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    added = any(re.fullmatch("[ A-Za-z]+", token["content"]) for token in parts["added_tokens"])
    return tokenizer.model if plain and not added and not parts["normalizer"] else None


@lru_cache(maxsize=1)
def loaded(definition: str) -> tuple[Tokenizer, dict[str, bytes], Model | None]:
    """The tokenizer, the ids of stretches that this process has encoded with it, and its model for words."""
    tokenizer = Tokenizer.from_str(definition)
    return tokenizer, {}, word_model(tokenizer)


def tokenize(
    texts: list[str], tokenizer: Tokenizer, end: int, known: dict[str, bytes] | None = None, model: Model | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by ``end``, and how many each text has.

    A byte-level tokenizer always starts a new piece at a space before a character
    that is none, so each distinct stretch between such spaces is encoded once. Texts that
    hold an added token, such as an end-of-text mark, are encoded whole. ``known`` has the
    32-bit ids of stretches met before; it takes up new ones until it holds KNOWN.

    With the ``model`` that :func:`word_model` gives, stretches also end after a word of
    LETTERS and around a line's end, and the model encodes words without the steps before it.
    """
    known = {} if known is None else known
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    parts = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(size)
    cut = (data == 32) | (data == 10) if model else data == 32
    cut[:-1] &= VISIBLE[data[1:]]
    cut[ends[size > 0] - 1] = False  # what follows there is another text
    if model:
        cut[1:] |= cut[:-1] & (data[:-1] == 10)
        cut[2:] |= WORD_END[data[:-2].astype(np.uint16) << 8 | data[1:-1]] & NO_LETTER[data[2:]]
    for i, text in enumerate(texts):
        if any(token in text for token in added):
            cut[ends[i] - size[i] : ends[i]] = False
    cut[(ends - size)[size > 0]] = True
    cut = np.append(np.flatnonzero(cut), len(data))
    stretches = pa.Array.from_buffers(pa.large_string(), len(cut) - 1, [None, pa.py_buffer(cut), pa.py_buffer(data)])
    stretches = stretches.dictionary_encode()
    own = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = [known.get(w) for w in own]
    new = [i for i, ids in enumerate(found) if ids is None]
    # An encoding takes far more memory than its ids, so few are held at once.
    for lo in range(0, len(new), ENCODED):
        some = new[lo : lo + ENCODED]
        if model:
            plain = [i for i in some if PLAIN_WORD.fullmatch(own[i])]
            letters = np.frombuffer("\n".join([own[i] for i in plain]).encode(), np.uint8)
            for i, word in zip(plain, ALPHABET[letters].tobytes().decode("utf-32-le").split("\n")):
                found[i] = array("i", [token.id for token in model.tokenize(word)]).tobytes()
            some = [i for i in some if found[i] is None]
        for i, e in zip(some, tokenizer.encode_batch_fast([own[i] for i in some], add_special_tokens=False)):
            found[i] = np.array(e.ids, np.int32).tobytes()
    # Long stretches hardly come again.
    known.update((own[i], found[i]) for i in new[: max(0, KNOWN - len(known))] if len(own[i]) < 50)
    found.append(np.array([end], np.int32).tobytes())
    closed = np.searchsorted(cut[:-1], ends)
    order = np.insert(stretches.indices.to_numpy(), closed, len(own))
    coded = pa.array(found, pa.large_binary()).take(pa.array(order))
    total = np.frombuffer(coded.buffers()[1], np.int64, len(order) + 1) // 4
    ids = np.frombuffer(coded.buffers()[2] or b"", np.int32, total[-1])
    return ids, np.diff(total[closed + np.arange(1, len(texts) + 1)], prepend=0)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end: int = 2) -> DataFrame:
    """Write (doc_id, text) as token files in doc_id order; return (path, first, ids).

    A null text counts as empty. Null doc_ids come first, equal ones in any order.
    ``folder`` must be open to all executors; a task that runs again writes a new file,
    and only the files of finished tasks are listed.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = docs.select("doc_id", "text").repartitionByRange(-(-size // FILE_BYTES) + 1, "doc_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known, model = loaded(definition)
        names, ids, sizes = [], [], []
        for batch in batches:
            got = tokenize([t or "" for t in batch["text"]], tokenizer, end, known, model)
            names += [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
            ids.append(got[0])
            sizes.append(got[1])
        if not names:
            return
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"ids-{uuid.uuid4().hex}.idmix"
        listing = zlib.compress(json.dumps([names, sizes.tolist()]).encode())
        with store.open_output_stream(f"{base}/{path}", compression=None) as out:
            out.write(MAGIC + struct.pack("<Q", len(listing)) + listing)
            out.write(pack(ids))
        first = next((n for n in names if n is not None), None)
        yield pd.DataFrame({"path": [path], "first": pd.array([first], "Int64"), "ids": [len(ids)]})

    ordered = ranges.sortWithinPartitions("doc_id")
    return written(ordered.mapInPandas(run, "path string, first long, ids long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, path) of every document in the files.

    ``start`` counts the ids of all documents before it. One row per file is numbered
    in a single window.
    """
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                with store.open_input_file(f"{base}/{path}") as source:
                    data = source.read()
                if data[:8] != MAGIC:
                    raise ValueError(f"{path} is no token file")
                size = struct.unpack_from("<Q", data, 8)[0]
                names, counts = json.loads(zlib.decompress(data[16 : 16 + size]))
                ids = unpack(data[16 + size :]).astype("<u4")
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, counts)]
                yield pd.DataFrame({
                    "doc_id": pd.array(names, "Int64"), "start": before + ends - counts, "n_tokens": counts,
                    "ids_crc32": sums, "path": path,
                })

    tasks = max(1, files.count())
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, path string"
    return files.select("path", "before").repartition(tasks, "path").mapInPandas(run, schema)


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files and list what the files hold.

    ``tokenizer_dir`` holds byte_bpe_50k.json; it defaults to $TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_work_path(spark, "token-files")
    folder = folder if ":" in folder else f"file://{folder}"
    files = write_token_files(read(spark, data_dir, "documents"), folder, tokenizer_file)
    return read_token_files(files, folder)
