"""Score texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant for the words that follow it. Their tables are customers
of one restaurant for all words, and its tables are customers of a second hierarchy
that spells words: the restaurant of the last four bytes shares the dishes of that of
the last three, and so on down to one for all bytes. Gibbs sweeps reseat the customers
of every restaurant given the others; predictions are averaged over the later sweeps.

Texts, words and byte sequences are handled in parts of bounded size, and no table of
the whole vocabulary is held in one place. The words of all texts are dealt once to
rooms, by the word before, as packed arrays. A room seats its restaurants and returns
its share of every text's score, so no chance is sent back per word. The followers of
a very frequent word are spread over several rooms, which exchange their number of
tables between passes only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm.common import discard, read, written
from dailyseries.llm.toxicity import held_out

END = b"\n"  # stands for the end of a text; no word contains it
CONTEXT = 4  # bytes that a spelling restaurant looks back
PAD = b" " * CONTEXT
TEXT_BYTES = 16_000_000  # text that is packed together
ROOM_WORDS = 1_500_000  # words that one room takes, on average
PART_WORDS = 400_000  # distinct words that one task spells
PLAIN = bytes(32 if bytes([b]).isspace() else b for b in range(256)).lower()  # white space is a space, A-Z in lower case
STRENGTH = 1.0
DISCOUNT = 0.5  # of the spelling restaurants
SWEEPS, BURN_IN = 8, 3


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then one end."""
    return (text or "").encode("utf-8", "replace").lower().split() + [END]


class Chunk(NamedTuple):
    """Some texts as numbers: ``ids`` point to ``words``, those of all texts in a row."""

    words: list[bytes]
    ids: np.ndarray
    docs: list[int | None]
    sizes: np.ndarray
    learn: np.ndarray


def chunks(batches: Iterable[pd.DataFrame]) -> Iterator[Chunk]:
    """Number the words of (doc_id, text, learn) rows, about TEXT_BYTES of text at a time."""

    def chunk() -> Chunk:
        data = np.frombuffer((b" " + END + b" ").join([*texts, b""]), np.uint8)
        inside = data != 32
        borders = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = borders[::2], borders[1::2]
        closed = np.flatnonzero(data[starts] == END[0])
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
        found = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        return Chunk(found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy(), docs, np.diff(closed, prepend=-1), np.array(learned, bool))

    texts, docs, learned, size = [], [], [], 0
    for batch in batches:
        for doc, text, learn in zip(batch["doc_id"], batch["text"], batch["learn"]):
            texts.append((text or "").encode("utf-8", "replace").translate(PLAIN))
            docs.append(None if pd.isna(doc) else int(doc))
            learned.append(learn)
            size += len(text or "")
            if size >= TEXT_BYTES:
                yield chunk()
                texts, docs, learned, size = [], [], [], 0
    if texts:
        yield chunk()


def keys(words: list[bytes]) -> np.ndarray:
    """64-bit hashes, those of Spark's ``xxhash64``."""
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)).view(np.int64)


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers, compressed byte by byte: all first bytes, all second ones and so on.

    Whole numbers take as many bytes as the largest of their array needs.
    """
    planes, widths = [], []
    for a in arrays:
        if len(a) and a.dtype.kind == "i":
            a = a.astype(np.min_scalar_type(a.max()) if a.min() >= 0 else np.int64)
        a = np.ascontiguousarray(a)
        widths.append(a.itemsize)
        planes.append(a.view(np.uint8).reshape(-1, a.itemsize).T.tobytes())
    head = np.array([len(arrays), *map(len, arrays), *widths], np.int64).tobytes()
    return head + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> list[np.ndarray]:
    """The arrays that :func:`packed` got, as whole numbers."""
    count = int(np.frombuffer(data, np.int64, 1)[0])
    sizes, widths = np.frombuffer(data, np.int64, 2 * count, 8).reshape(2, count)
    planes = pa.decompress(data[16 * count + 8 :], int(sizes @ widths), codec="zstd", asbytes=True)
    parts = np.split(np.frombuffer(planes, np.uint8), np.cumsum(sizes * widths)[:-1])
    return [
        np.ascontiguousarray(a.reshape(w, -1).T).view(f"u{w}").ravel().astype(np.int64)
        for a, w in zip(parts, widths)
    ]


def gaps(ascending: np.ndarray) -> np.ndarray:
    """Differences between neighbours; ``cumsum`` undoes it."""
    return np.diff(ascending, prepend=0)


def tables(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish anew and count its tables.

    ``new`` is the dish's weight for opening a table. The first customers sit down
    one by one, later ones in groups that double, each with the group's mean chance.
    """
    out = (customers > 0).astype(np.int64)
    lo = 1
    while (rows := np.nonzero(customers > lo)[0]).size:
        hi = lo + max(1, lo // 8)
        group = np.minimum(customers[rows], hi) - lo
        weight = new[rows]
        chance = weight / (weight + np.maximum((lo + hi - 1) / 2 - discount * out[rows], 1e-9))
        out[rows] += rng.binomial(group, chance)
        lo = hi
    return out


def spell(grams: np.ndarray, customers: np.ndarray, root: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean chance of each sequence's last byte after the others, and tables by last byte.

    ``grams`` are sorted distinct sequences of CONTEXT + 1 bytes that agree in the byte
    before the last, so all their restaurants but the shared ``root`` are complete.
    """
    rng = np.random.default_rng(seed)
    levels, keys = [], grams
    for back in range(CONTEXT, 0, -1):
        shorter, parent = np.unique(keys & ((1 << 8 * back) - 1), return_inverse=True)
        _, room = np.unique(keys >> 8, return_inverse=True)
        levels.append((parent, room, room.max() + 1))
        keys = shorter
    last = keys & 255
    seated = [np.zeros(len(parent), np.int64) for parent, *_ in levels]
    total, mean = np.zeros(len(grams)), np.zeros(len(levels))
    eaters = [customers]
    for (parent, *_), _ in zip(levels[:-1], seated[1:]):
        eaters.append(np.bincount(parent, (eaters[-1] > 0)).astype(np.int64))
    seated = [(e > 0).astype(np.int64) for e in eaters]
    for sweep in range(SWEEPS):
        chance = root[last]
        below = [None] * len(levels)
        for k in range(len(levels) - 1, -1, -1):
            parent, room, rooms = levels[k]
            base = chance[parent]
            below[k] = base
            guests, open_ = np.bincount(room, eaters[k], rooms), np.bincount(room, seated[k], rooms)
            fresh = (STRENGTH + DISCOUNT * open_)[room] * base
            chance = (eaters[k] - DISCOUNT * seated[k] + fresh) / (STRENGTH + guests)[room]
        if sweep >= BURN_IN:
            total += chance
        for k, (parent, room, rooms) in enumerate(levels):
            open_ = np.bincount(room, seated[k], rooms)
            seated[k] = tables(eaters[k], (STRENGTH + DISCOUNT * open_)[room] * below[k], DISCOUNT, rng)
            if k + 1 < len(levels):
                eaters[k + 1] = np.bincount(parent, seated[k]).astype(np.int64)
    sent = np.bincount(last[levels[-1][0]], seated[-1], 256)
    return total / (SWEEPS - BURN_IN), sent


def sequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every CONTEXT + 1 bytes of the padded words, and where each word's begin."""
    data = np.frombuffer(b"".join(PAD + w + b" " for w in words), np.uint8).astype(np.int64)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    first = np.cumsum(length + CONTEXT) - length
    starts = np.cumsum(length) - length
    at = np.arange(length.sum()) + np.repeat(first - starts, length)
    key = np.zeros(len(at), np.int64)
    for back in range(CONTEXT, -1, -1):
        key = key << 8 | data[at - back]
    return key, starts


def spellings(words: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(part, gram, chance) for all byte sequences that each part of ``words`` needs, and the tables it reads.

    ``words`` has part, word and tables, those it has in the restaurant of all words;
    words without tables are spelled but teach nothing.
    """

    def needs(part: pd.DataFrame) -> pd.DataFrame:
        key, starts = sequences(part["word"].tolist())
        known = np.repeat(part["tables"].to_numpy(float), np.diff([*starts, len(key)]))
        gram, at = np.unique(key, return_inverse=True)
        return pd.DataFrame({"part": part["part"].iloc[0], "gram": gram, "guests": np.bincount(at, known).astype(np.int64)})

    needed = written(words.groupBy("part").applyInPandas(needs, "part long, gram long, guests long"), "spelling-needs")
    before = F.shiftright("gram", 8).bitwiseAND(F.lit(255)).alias("before")
    grams = written(needed.groupBy("gram").agg(F.sum("guests").alias("guests")).select("*", before), "spellings")

    def seat(root: np.ndarray, report: bool):
        def run(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values("gram")
            chance, sent = spell(part["gram"].to_numpy(), part["guests"].to_numpy(), root, int(part["before"].iloc[0]))
            if report:
                return pd.DataFrame({"gram": np.arange(256), "chance": sent.astype(float)})
            return pd.DataFrame({"gram": part["gram"], "chance": chance})

        return grams.groupBy("before").applyInPandas(run, "gram long, chance double")

    root = np.full(256, 1 / 256)
    for _ in range(2):  # at most 256 rows come back
        sent = np.zeros(256)
        for byte, n in seat(root, True).groupBy("gram").agg(F.sum("chance")).collect():
            sent[byte] = n
        root = (np.maximum(sent - DISCOUNT, 0) + (STRENGTH + DISCOUNT * (sent > 0).sum()) / 256) / (STRENGTH + sent.sum())
    return needed.select("part", "gram").join(seat(root, False), "gram"), [needed, grams]


def seat_words(words: DataFrame, discount: float) -> tuple[DataFrame, DataFrame]:
    """Reseat the restaurant of all words; adds ``chance``, that of the word anywhere.

    ``words`` has part, word, n, guests (its tables after other words) and tables. All
    words with n = 0 are one event and share its chance. Also returns the table it reads.
    """
    opened = words.agg(F.sum("tables")).first()[0] or 0

    def run(part: pd.DataFrame, chances: pd.DataFrame) -> pd.DataFrame:
        chances = chances.sort_values("gram")
        key, starts = sequences(part["word"].tolist())
        each = np.log(chances["chance"].to_numpy())[np.searchsorted(chances["gram"].to_numpy(), key)]
        spelled = np.exp(np.add.reduceat(each, starts).clip(-600)) if len(starts) else np.zeros(0)
        rng = np.random.default_rng(int(part["part"].iloc[0]) if len(part) else 0)
        guests, fresh = part["guests"].to_numpy(), (STRENGTH + discount * opened) * spelled
        drawn = [tables(guests, fresh, discount, rng) for _ in range(SWEEPS - BURN_IN)]
        return part.assign(tables=drawn[-1], seated=np.mean(drawn, axis=0), spelled=spelled)

    schema = "part long, word binary, n long, guests long, tables long, seated double, spelled double"
    chances, used = spellings(words)
    out = written(words.groupBy("part").cogroup(chances.groupBy("part")).applyInPandas(run, schema), "word-tables")
    discard(*used)
    guests, seated, taken = (x or 0 for x in out.agg(
        F.sum("guests"), F.sum("seated"), F.sum(F.when(F.col("n") > 0, F.col("spelled")))
    ).first())
    fresh = STRENGTH + discount * seated
    known = F.col("guests") - discount * F.col("seated") + fresh * F.col("spelled")
    chance = F.when(F.col("n") > 0, known).otherwise(fresh * max(1e-9, 1 - taken)) / (STRENGTH + guests)
    return out.select("part", "word", "n", "guests", "tables", chance.alias("chance")), out


class Crowded(NamedTuple):
    """Words so frequent that several rooms share their followers: sorted keys, and per word
    the number of rooms, its count in training and its tables in the last pass (0: none yet)."""

    keys: np.ndarray
    rooms: np.ndarray
    guests: np.ndarray
    tables: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``words`` are crowded, and where they stand here."""
        at = np.searchsorted(self.keys, words)
        there = np.nonzero(np.append(self.keys, 0)[at] == words)[0]
        there = there[at[there] < len(self.keys)]
        return there, at[there]


def deal_parts(batches: Iterable[pd.DataFrame], first: int, rooms: int, crowded: Crowded) -> Iterator[pd.DataFrame]:
    """(room, part, data) of some texts, one chunk at a time; parts are numbered from ``first``."""
    for part, (words, ids, docs, sizes, learn) in enumerate(chunks(batches), first):
        names = keys(words)
        order = np.argsort(names)
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        names, ids = names[order], rank[ids]
        before = np.roll(ids, 1)  # every text begins after an end, as the one before it has one
        share = np.ones(len(names), np.int64)
        there, at = crowded.find(names)
        share[there] = crowded.rooms[at]
        spread = names.view(np.uint64)
        room = ((spread >> np.uint64(8)) % np.uint64(rooms)).astype(np.int64)[before]
        apart = np.nonzero((share > 1)[before])[0]
        split = (spread >> np.uint64(20))[ids[apart]] % share[before[apart]].view(np.uint64)
        room[apart] = ((spread[before[apart]] + split * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(8)) % np.uint64(rooms)
        room = (room * len(names) + before) * len(names) + ids
        order = np.argsort(room, kind="stable")
        room = room[order] // len(names) ** 2
        before, ids = before[order], ids[order]
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)[order]
        del order
        learned = np.concatenate([[0], np.cumsum(learn[doc], dtype=np.int32)])
        new = np.nonzero(np.diff(before, prepend=-1) | np.diff(ids, prepend=-1))[0]
        cuts = np.searchsorted(room, np.arange(rooms + 1))
        blank = np.array([d is None for d in docs], np.int64)
        out = [(-1 - part, part, packed(np.array([d or 0 for d in docs], np.int64), blank, sizes))]
        for k in np.nonzero(np.diff(cuts))[0]:
            lo, hi = cuts[k], cuts[k + 1]
            runs = new[np.searchsorted(new, lo) : np.searchsorted(new, hi)]
            ends = np.append(runs[1:], hi)
            used = np.sort(np.concatenate([before[runs], ids[runs]]))
            used = used[np.diff(used, prepend=-1) > 0]
            rank[used] = np.arange(len(used))
            a, b = rank[before[runs]], rank[ids[runs]]
            out.append((k, part, packed(names[used], gaps(a), b, ends - runs, learned[ends] - learned[runs], doc[lo:hi])))
        yield pd.DataFrame(out, columns=["room", "part", "data"])


def deal(texts: DataFrame, rooms: int, crowded: Crowded) -> DataFrame:
    """(room, part, data): every word of the texts in the room of the word before it.

    A part is a chunk of texts. Its row with a negative room has the doc_ids, which of them
    are null, and the number of words of each text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return deal_parts(batches, TaskContext.get().partitionId() << 32, rooms, crowded)

    return texts.mapInPandas(run, "room long, part long, data binary")


def gather(dealt: DataFrame) -> DataFrame:
    """Bring the pairs of words of each room together.

    A room has one row with a null part: ``words`` that follow others in it, in how many
    restaurants each is a customer (``guests``), how many pairs were seen ``once`` and ``twice``,
    and the pairs as ``data``. Its other rows tell which texts of a part use which pairs.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        room = int(rows["room"].iloc[0])
        if room < 0:
            return rows.assign(words=None, guests=None, once=0, twice=0)
        found = [unpacked(data) for data in rows["data"]]
        before = np.concatenate([names[np.cumsum(a)] for names, a, *_ in found])
        after = np.concatenate([names[b] for names, _, b, *_ in found])
        firsts, before = np.unique(before, return_inverse=True)
        words, after = np.unique(after, return_inverse=True)
        pairs, at = np.unique(before * len(words) + after, return_inverse=True)
        n = np.bincount(at, np.concatenate([f[4] for f in found])).astype(np.int64)
        before, after = np.divmod(pairs, len(words))
        guests = np.bincount(after, n > 0, len(words)).astype(np.int64)
        out = [(room, None, words, guests, (n == 1).sum(), (n == 2).sum(), packed(firsts, gaps(before), after, n))]
        for part, own, f in zip(rows["part"], np.split(at, np.cumsum([len(f[1]) for f in found])[:-1]), found):
            out.append((room, part, None, None, 0, 0, packed(gaps(own), f[3], f[5])))
        out = pd.DataFrame(out, columns=["room", "part", "words", "guests", "once", "twice", "data"])
        return out.astype({"part": "Int64"})

    schema = "room long, part long, words array<long>, guests array<long>, once long, twice long, data binary"
    return dealt.groupBy("room").applyInPandas(run, schema)


def seat_followers(
    firsts: np.ndarray, before: np.ndarray, n: np.ndarray, base: np.ndarray, discount: float, crowded: Crowded, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Mean chance of each pair's second word after the first, and its tables.

    ``before`` points to ``firsts``, ``n`` counts the pairs in training and ``base`` is the
    chance of the second word anywhere.
    """
    rng = np.random.default_rng(seed)
    guests, seated = np.bincount(before, n, len(firsts)), (n > 0).astype(np.int64)
    there, at = crowded.find(firsts)
    guests[there] = crowded.guests[at]
    # A pair seen once always has one table, so only the others are seated again.
    more = np.nonzero(n > 1)[0]
    home, customers, weight = before[more], n[more], base[more]
    single = np.bincount(before, n == 1, len(firsts))

    def opened() -> np.ndarray:
        out = single + np.bincount(home, seated[more], len(firsts))
        # Before the first exchange, each room takes the others to be like itself.
        out[there] = np.where(crowded.tables[at] > 0, crowded.tables[at], out[there] * crowded.rooms[at])
        return out

    # The chance is linear in the numbers of tables, so their means are enough.
    mean, all_tables = np.zeros(len(more)), np.zeros(len(firsts))
    for sweep in range(SWEEPS):
        if sweep:
            seated[more] = tables(customers, (STRENGTH + discount * opened())[home] * weight, discount, rng)
        if sweep >= BURN_IN:
            mean += seated[more] / (SWEEPS - BURN_IN)
            all_tables += opened() / (SWEEPS - BURN_IN)
    taken = (n > 0).astype(float)
    taken[more] = mean
    total = STRENGTH + guests
    chance = (n - discount * taken) / total[before] + ((STRENGTH + discount * all_tables) / total)[before] * base
    return chance, seated


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those where ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one unigrams) and
    score, both log10 probabilities over the same events: each word seen in training,
    and any other word. A null text counts as empty: it has its end only. If there is
    nothing to learn from, every word is an unknown one and certain.
    """
    texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learn"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, ids, _, sizes, learn in chunks(batches):
            n = np.bincount(ids, np.repeat(learn, sizes), len(words)).astype(np.int64)
            yield pd.DataFrame({"word": words, "n": n, "seen": np.bincount(ids, minlength=len(words))})

    counts = texts.mapInPandas(count, "word binary, n long, seen long").groupBy("word")
    counts = written(counts.agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "word-counts")
    total, distinct, seen, rows = (x or 0 for x in counts.agg(
        F.sum("n"), F.count_if(F.col("n") > 0), F.sum("seen"), F.count("*")
    ).first())
    most = ROOM_WORDS // 4
    many = counts.where(F.col("seen") > most).select(F.xxhash64("word").alias("key"), "n", "seen").orderBy("key").collect()
    key, n, times = np.array(many, np.int64).reshape(-1, 3).T
    crowded = Crowded(key, -(-times // most), n, np.zeros(len(key)))

    dealt = deal(texts, -(-seen // ROOM_WORDS) + 1, crowded)
    rooms = written(gather(dealt), "rooms")
    pairs = rooms.where("part IS NULL")  # one row per room
    once, twice = (x or 0 for x in pairs.agg(F.sum("once"), F.sum("twice")).first())
    after = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    guests = pairs.select(F.explode(F.arrays_zip("words", "guests")).alias("x")).groupBy(F.col("x.words").alias("key"))
    guests = guests.agg(F.sum("x.guests").alias("guests"))
    words = counts.select(
        F.pmod(F.xxhash64("word"), F.lit(-(-rows // PART_WORDS) + 1)).alias("part"), "word", "n",
        F.xxhash64("word").alias("key"), (F.col("n") > 0).cast("long").alias("tables"),
    )
    columns = ["part", "word", "n", "guests", "tables"]
    words = written(words.join(guests, "key").select(columns), "words")
    discard(counts)
    once, twice = words.agg(F.count_if(F.col("guests") == 1), F.count_if(F.col("guests") == 2)).first()
    anywhere = min(0.95, max(0.05, once / max(1, once + 2 * twice)))

    def with_chances(rooms: DataFrame, words: DataFrame):
        """Group rooms with the chances of their words."""
        chances = words.select(F.xxhash64("word").alias("word"), F.col("n").alias("total"), "chance")
        wanted = pairs.select(F.col("room").alias("home"), F.explode("words").alias("word")).join(chances, "word")
        return rooms.select("room", "part", "data").groupBy("room").cogroup(wanted.groupBy("home"))

    def seat(rows: pd.DataFrame, chances: pd.DataFrame) -> tuple[np.ndarray, ...]:
        chances = chances.sort_values("word")
        firsts, before, word, n = unpacked(rows["data"][rows["part"].isna()].iloc[0])
        before = np.cumsum(before)
        base = chances["chance"].to_numpy()[word]
        chance, seated = seat_followers(firsts, before, n, base, after, crowded, int(rows["room"].iloc[0]))
        return firsts, before, word, chance, seated, chances

    def send(rows: pd.DataFrame, chances: pd.DataFrame) -> pd.DataFrame:
        firsts, before, word, _, seated, chances = seat(rows, chances)
        there, _ = crowded.find(firsts)
        opened = np.bincount(before, seated, len(firsts))[there]
        sent = pd.DataFrame({"key": chances["word"], "guests": np.bincount(word, seated, len(chances)), "opened": 0})
        sent = pd.concat([sent, pd.DataFrame({"key": firsts[there], "guests": 0, "opened": opened})])
        return sent.astype("int64")

    def score(rows: pd.DataFrame, chances: pd.DataFrame) -> pd.DataFrame:
        if rows["room"].iloc[0] < 0:
            return rows
        _, _, word, chance, _, chances = seat(rows, chances)
        n = chances["total"].to_numpy()[word]
        base, chance = np.log10((n + 1) / (total + distinct + 1)), np.log10(chance)
        out = rows[rows["part"].notna()]

        def share(data: bytes) -> bytes:
            own, times, doc = unpacked(data)
            at = np.repeat(np.cumsum(own), times)
            size = doc.max() + 1
            here = np.nonzero(np.bincount(doc))[0]
            known, low, high = (np.bincount(doc, x[at], size)[here] for x in (n > 0, base, chance))
            # Seats are drawn at random, so seven digits of a score are enough.
            return packed(gaps(here), known.astype(np.int64), low, high.astype(np.float32).astype(float))

        return out.assign(data=out["data"].map(share))

    # The first pass tells each restaurant how many tables the longer contexts send it.
    first, table = seat_words(words, anywhere)
    sent = with_chances(pairs, first).applyInPandas(send, "key long, guests long, opened long").groupBy("key")
    sent = written(sent.agg(F.sum("guests").alias("guests"), F.sum("opened").alias("opened")), "sent-tables")
    opened = dict(sent.where("opened > 0").select("key", "opened").collect())
    crowded = crowded._replace(tables=np.array([opened.get(k, 0) for k in crowded.keys.tolist()], np.int64))
    known = first.drop("guests", "chance").withColumn("key", F.xxhash64("word"))
    again = written(known.join(sent.select("key", "guests"), "key").select(columns), "words")
    discard(words, table, sent)
    second, table = seat_words(again, anywhere)
    shares = with_chances(rooms, second).applyInPandas(score, "room long, part long, data binary")
    shares = written(shares, "score-shares")
    discard(again, table, rooms)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        docs, blank, sizes = unpacked(rows["data"][rows["room"] < 0].iloc[0])
        sums = np.zeros((3, len(docs)))
        for data in rows.sort_values("room")["data"][1:]:
            doc, known, base, chance = unpacked(data)
            sums[:, np.cumsum(doc)] += [known, base.view(float), chance.view(float)]
        docs = pd.array(docs, "Int64")
        docs[blank > 0] = None
        return pd.DataFrame({
            "doc_id": docs, "n_tokens": sizes, "n_known": sums[0].astype(np.int64), "train_tokens": total,
            "base_score": sums[1], "score": sums[2],
        })

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return shares.groupBy("part").applyInPandas(add, schema)


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    docs = read(spark, data_dir, "documents")
    apart = held_out("doc_id", 7, 2)
    scored = score_texts(docs.select("doc_id", "text"), ~apart)
    return scored.select("doc_id", apart.alias("held_out"), *scored.columns[1:])
