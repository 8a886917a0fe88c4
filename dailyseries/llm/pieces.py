"""Encode and decode text with a SentencePiece vocabulary, many words at a time.

Distinct words of equal length advance together through one numpy Viterbi pass:
at every position the hashes of all substrings ending there probe the sorted piece
keys, and the best surviving piece is stored as a backpointer. For a byte-pair
vocabulary a step survives if merging in rank order would not join the two pieces
it puts side by side; exactly one path does, and it is the library's own encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dailyseries.llm.common import by_length, read

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x100000001B3)
LONG = 48  # characters of a word from which safe cuts are looked for
TOP = np.uint64(44)


class Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all beginnings of each row of character codes."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


class Vocabulary:
    """Pieces of a byte-pair model, with the merge that forms each of them.

    Pieces must not hold a space after another character, as is usual: then words
    are encoded apart. Text is taken as it is, after one leading space.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        plain = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        if any(SPACE in name.lstrip(SPACE) for name in names.values()):
            raise ValueError("pieces that cross word limits are not supported")
        rank = {names[i]: n for n, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
        ids = {name: i for i, name in names.items()}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.text = [b""] * count
        for i, name in names.items():
            self.text[i] = name.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.text[i] = bytes([b])
        # One more entry stands for characters outside the vocabulary.
        self.other = count
        self.rank = np.full(count + 1, -1)
        self.left, self.right = np.full(count + 1, count), np.full(count + 1, count)
        self.size = np.ones(count + 1, np.int64)
        self.hash, self.power = np.zeros(count + 1, np.uint64), np.full(count + 1, BASE)
        known = []
        self.together = set()
        for name, i in ids.items():
            self.together.update(zip(name, name[1:]))
            if len(name) > 1:
                parts = last_merge(name, rank)
                if parts is None:
                    continue
                self.left[i], self.right[i] = ids[parts[0]], ids[parts[1]]
                self.rank[i] = rank[name]
            self.size[i] = len(name)
            self.hash[i] = hashes(np.array([[ord(c) for c in name]], np.uint64))[0, -1]
            self.power[i] = np.multiply.reduce(np.full(len(name), BASE))
            known.append(i)
        known = np.array(known)
        order = np.argsort(self.hash[known])
        self.keys, self.ids = self.hash[known][order], known[order]
        # Most substrings are no piece: their leading bits rule them out at once.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> TOP] = True
        self.pairs = self.pair_fits = None
        self.longest = int(self.size.max())
        self.lengths = set(self.size[known].tolist())

    def find(self, key: np.ndarray) -> np.ndarray:
        """Piece of each hash, or -1."""
        out = np.full(len(key), -1)
        rows = np.nonzero(self.maybe[key >> TOP])[0]
        at = np.searchsorted(self.keys, key[rows])
        at[at == len(self.keys)] = 0
        same = self.keys[at] == key[rows]
        out[rows[same]] = self.ids[at[same]]
        return out

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a[i] and b[i] apart, remembering recent pairs."""
        if self.pairs is None:
            self.pairs, self.pair_fits = np.full(1 << 21, -1), np.zeros(1 << 21, bool)
        pair = a * (self.other + 1) + b
        slot = (pair * 0x9E3779B1 >> 12) & (len(self.pairs) - 1)
        new = self.pairs[slot] != pair
        fine = self.pair_fits[slot]
        if new.any():
            fine[new] = self.stay_apart(a[new], b[new])
            self.pairs[slot[new]], self.pair_fits[slot[new]] = pair[new], fine[new]
        return fine

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a[i] and b[i] apart when they meet.

        Takes the merges that built them back, latest first. If the parts at the
        border would have been merged before the step just taken back, they don't fit.
        """
        fine = np.ones(len(a), bool)
        rows = np.arange(len(a))
        limit = np.full(len(a), 1 << 40)
        while len(rows):
            joined = self.find(self.hash[a] * self.power[b] + self.hash[b])
            joined[(a == self.other) | (b == self.other)] = -1
            clash = (joined >= 0) & (2 * self.rank[joined] < limit)
            fine[rows[clash]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~clash & ((ra >= 0) | (rb >= 0))
            rows, a, b, ra, rb = rows[go], a[go], b[go], ra[go], rb[go]
            # Of equal merges the left one comes first.
            back = ra > rb
            limit = np.where(back, 2 * ra, 2 * rb + 1)
            a, b = np.where(back, self.right[a], a), np.where(back, b, self.left[b])
        return fine

    def encode_equal(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length, one after another, and how many each has."""
        n, length = len(words), len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, length)
        codes = codes.astype(np.uint64)
        before = hashes(codes)
        last = np.full((n, length + 1), -1)
        for end in range(1, length + 1):
            best = np.full(n, -1)
            power = np.ones(1, np.uint64)
            for size in range(1, min(end, self.longest) + 1):
                power = power * BASE
                if size not in self.lengths:
                    continue
                piece = self.find(before[:, end] - before[:, end - size] * power)
                if size == 1:
                    piece[piece < 0] = self.other
                rows = np.nonzero(piece >= 0)[0]
                if end > size:
                    rows = rows[self.fits(last[rows, end - size], piece[rows])]
                best[rows] = piece[rows]
            last[:, end] = best
        at, rows = np.full(n, length), np.arange(n)
        steps, counts = [], np.zeros(n, np.int64)
        while len(rows):
            piece = last[rows, at[rows]]
            at[rows] -= self.size[piece]
            out = piece.astype(np.int64)
            odd = piece == self.other
            out[odd] = -1 - codes[rows[odd], at[rows[odd]]].astype(np.int64)
            steps.append((rows, counts[rows].copy(), out))
            counts[rows] += 1
            rows = rows[at[rows] > 0]
        flat = np.empty(counts.sum(), np.int64)
        ends = np.cumsum(counts)
        for rows, back, out in steps:
            flat[ends[rows] - 1 - back] = out
        return flat, counts

    def cut(self, word: str) -> list[str]:
        """Parts of a long word between which no piece can lie."""
        if len(word) < LONG:
            return [word]
        ends = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.together]
        return [word[i:j] for i, j in zip([0, *ends], [*ends, len(word)])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        index = Numbering()
        docs = []
        for text in texts:
            if not text:
                words = []
            elif SPACE in text or "  " in text or text[0] == " ":
                words = [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]
            else:
                words = text.split(" ")
            docs.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
        starts, counts, flat = self.encode_words([SPACE + w for w in index])
        return [flat[spans(starts[d], counts[d])] for d in docs]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's pieces start, how many it has, and the pieces of all."""
        cuts = [self.cut(w) if len(w) >= LONG else (w,) for w in words]
        word = np.repeat(np.arange(len(words)), [len(c) for c in cuts])
        parts = [part for cut in cuts for part in cut]
        length = np.fromiter(map(len, parts), np.int64, len(parts))
        by_length = np.argsort(length, kind="stable")
        counts, starts = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        flats, total = [np.zeros(0, np.int32)], 0
        for rows in np.split(by_length, np.nonzero(np.diff(length[by_length]))[0] + 1):
            if len(rows):
                flat, n = self.bytes_of_others(*self.encode_equal([parts[i] for i in rows.tolist()]))
                counts[rows], starts[rows] = n, total + np.cumsum(n) - n
                flats.append(flat)
                total += len(flat)
        flat = np.concatenate(flats)[spans(starts, counts)]
        counts = np.bincount(word, counts, len(words)).astype(np.int64)
        return np.cumsum(counts) - counts, counts, flat

    def bytes_of_others(self, flat: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the pieces of their bytes."""
        odd = np.nonzero(flat < 0)[0]
        if not len(odd):
            return flat.astype(np.int32), counts
        own = {c: self.byte_ids[list(chr(-1 - c).encode("utf-8", "replace"))] for c in set(flat[odd].tolist())}
        size = np.ones(len(flat), np.int64)
        size[odd] = [len(own[c]) for c in flat[odd].tolist()]
        word = np.repeat(np.arange(len(counts)), counts)
        out = np.repeat(flat, size)
        out[np.repeat(flat < 0, size)] = np.concatenate([own[c] for c in flat[odd].tolist()])
        return out.astype(np.int32), np.bincount(word, size, len(counts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids, without the leading space that encoding adds."""
        text = self.text
        return b"".join([text[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each span, one span after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def last_merge(name: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge completes a piece, or None if merging never forms it."""
    parts = list(name)
    while len(parts) > 1:
        options = [(rank.get(a + b, len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        best, i = min(options)
        if best == len(rank):
            return None
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return None


def encoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A function from a text column to {piece_ids, exact}; ``exact``: the ids give the text back."""

    @F.pandas_udf("piece_ids array<int>, exact boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in by_length(batch):
                ids = vocabulary.encode(texts)
                exact = [vocabulary.decode(i) == text for i, text in zip(ids, texts)]
                yield pd.DataFrame({"piece_ids": ids, "exact": exact})

    return run


def decoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A function from a column of piece ids to their text; null gives an empty text."""

    @F.pandas_udf("string")
    def run(ids: pd.Series) -> pd.Series:
        return pd.Series([vocabulary.decode(np.asarray(i if i is not None else [], np.int64)) for i in ids], dtype=object)

    return run


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` by ``n_pieces``, ``piece_ids`` and ``exact`` (the text comes back).

    ``tokenizer_dir`` holds piece_bpe_32k.model; it defaults to $TOKENIZER_DIR. The model
    is read where the job starts, and tasks receive its pieces. Only the text goes to
    Python, a few million characters at a time. A null or empty text has no pieces.
    """
    vocabulary = Vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    kept = [c for c in docs.columns if c not in ("text", "n_pieces", "exact", "piece_ids")]
    found = docs.select(*kept, encoder(vocabulary)("text").alias("piece_ids"))
    return found.select(*kept, F.size("piece_ids.piece_ids").alias("n_pieces"), "piece_ids.piece_ids", "piece_ids.exact")


def encode_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return encoded_documents(docs, tokenizer_dir)
