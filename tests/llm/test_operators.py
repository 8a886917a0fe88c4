"""The corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import os
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dailyseries.llm import archives, mixing, neardup, pieces, scoring, sharding, simhash, tokenfiles, topk, toxicity
from dailyseries.session import work_dir

DOCS = "doc_id long, text string, source string, lang string, mark string"
# Texts are made up; among them are null, empty, blank and very long ones, copies and odd characters.
WORDS = "the old grey cat sat near a warm stove while rain fell on roofs and nobody spoke for hours".split()
TEXTS = [None, "", " \n\t ", "word", "x" * 5000, "ñandú 日本語 😀 <|endoftext|>", "a  b   c \n d", "x  <|endoftext|>  y <|endoftext|>", " ".join(WORDS) * 400]
TEXTS += [" ".join(WORDS[i:] + WORDS[:i]) for i in range(17)] + [" ".join(WORDS).upper()] * 3


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "", "a", "b"][i % 4], "en" if i % 2 else None, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_token_files_give_back_the_ids(docs, nothing, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"file://{tmp_path}/out"
    got = tokenfiles.read_token_files(tokenfiles.write_token_files(docs, folder, file), folder).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(file)
    start = 0
    for row, text in zip(got, TEXTS, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert tokenfiles.write_token_files(nothing, folder, file).count() == 0


def test_many_distinct_words_are_encoded_a_few_at_a_time():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    calls = []

    class Counting:
        get_added_tokens_decoder = library.get_added_tokens_decoder

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    text = " ".join(f"w{i}" for i in range(10_000))
    ids, sizes = tokenfiles.tokenize([text, ""], Counting(), 2)
    assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2, 2] and sizes.tolist() == [len(ids) - 1, 1]
    assert max(calls) <= 4096


def test_words_of_earlier_files_are_not_encoded_again():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded, known = [], {}

    class Recording:
        get_added_tokens_decoder = library.get_added_tokens_decoder

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    for text in ["one word  and one more ", "one more word \n", " and one"]:
        ids, _ = tokenfiles.tokenize([text], Recording(), 2, known)
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]
    assert len(encoded) == len(set(encoded))


def test_words_go_straight_to_the_model():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = []

    class Recording:
        get_added_tokens_decoder = library.get_added_tokens_decoder

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    texts = ["It's late,\nthe  cats' \"été\" – Москва, 2x ½x\n\n", "and\n\n\nmore (words).\r\n", "\nThe end <|endoftext|> here", "", " été. "]
    ids, sizes = tokenfiles.tokenize(texts, Recording(), 2, {}, tokenfiles.word_model(library))
    expected = [[*library.encode(text, add_special_tokens=False).ids, 2] for text in texts]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))
    assert not {"It", " late", "the", " cats", " Москва", "and", "more", " été"} & set(encoded)
    assert not any(text.strip(" ").isalpha() for text in encoded)


def test_words_of_other_tokenizers_are_encoded_whole():
    lower = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert tokenfiles.word_model(lower) is None


@pytest.mark.parametrize("size", [0, 1, 2047, 2048, 30_000])
def test_blocks_are_lossless_and_damage_is_noticed(size):
    ids = np.random.default_rng(size).zipf(1.3, size).clip(0, 50_000).astype(np.int32)
    data = tokenfiles.pack(ids)
    assert np.array_equal(tokenfiles.unpack(data), ids)
    if size > 2000:
        with pytest.raises(ValueError, match="damaged"):
            tokenfiles.unpack(data[:-40] + bytes(40))


def test_pieces_are_those_of_the_library(docs):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in pieces.encoded_documents(docs).collect():
        assert row.piece_ids == model.encode(TEXTS[row.doc_id] or "")
        assert row.exact and row.mark == "kept"


def test_simhash_groups_match_all_pairs(docs, nothing):
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    marks = {i: simhash.fingerprint(t, 4) for i, t in enumerate(TEXTS)}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
    assert {i: r.component_id for i, r in got.items()} == group
    assert simhash.keep_one_per_group(docs).count() == len(set(group.values()))
    assert simhash.simhash_groups(nothing).count() == 0


def test_different_texts_stay_without_an_id_of_their_own(spark):
    texts = [" ".join(WORDS), "two other words", "something else again", "two other words"]
    rows = spark.createDataFrame([(i, t) for i in (None, 7) for t in texts], "doc_id long, text string")
    assert sorted(simhash.keep_one_per_group(rows).collect()) == sorted((7, t) for t in set(texts))


def test_nearest_vectors_match_all_scores(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(120, 8)) * 20)
    x[50:60] = x[50]
    x[7, 0] = 1e18
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(None, [1.0] * 8)], "vec_id long, vector array<double>")
    got = {tuple(r) for r in topk.nearest(rows, rows.where("vec_id % 10 = 0"), 5).collect()}
    whole = [[int(a) for a in v] for v in x]
    expected = set()
    for q in range(0, 120, 10):
        scores = [(-max(-topk.LIMIT, min(topk.LIMIT, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in enumerate(whole) if i != q]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:5])}
    assert got == expected


def test_the_best_of_many_chunks_are_found_with_short_floats():
    rng = np.random.default_rng(3)
    vectors, ids = rng.integers(-9, 9, (3 * topk.COLUMNS + 7, 4)).astype(float), rng.permutation(3 * topk.COLUMNS + 7)
    whole = (vectors[:20] @ vectors.T).astype(int)
    assert topk.scores(vectors[:20], vectors).dtype == np.float32
    expected = []
    for q in range(20):
        order = sorted((-s, i) for s, i in zip(whole[q].tolist(), ids.tolist()) if i != ids[q])
        expected += [(q, i, -s) for s, i in order[:5]]
    assert list(zip(*topk.best(vectors[:20], ids[:20], vectors, ids, 5))) == expected


def test_a_repeated_id_stands_for_one_vector(spark):
    rows = spark.createDataFrame([(0, [2.0]), (0, [1.0])] + [(i, [float(i)]) for i in range(1, 8)], "vec_id long, vector array<double>")
    got = topk.nearest(rows, rows.where("vec_id = 0"), 3).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 7, 7), (0, 2, 6, 6), (0, 3, 5, 5)]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "u", "<p>a</p>"), (2, "u v", "<p>a</p>"), (3, None, None), (4, "w", ""), (5, "x", "é\r\n\r\n" * 9000), (6, "x", "b")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/out"
    files = archives.write_archives(frame, folder)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archives.read_archives(files, folder).collect()}
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, _, h in pages}
    first = {2: 1, 4: 3}
    assert got == {
        i: (len((h or "").encode()), digest[i], "revisit" if i in first else "response", first.get(i)) for i, _, h in pages
    }


def test_toxicity_finds_held_out_labels(spark, test_data_root):
    folder = os.path.join(test_data_root, "sf0.1")
    scored = toxicity.toxicity_job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    found = {r.toxic: r.share for r in scored.where("held_out").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] >= 0.9 and found[0] <= 0.005
    blank = toxicity.scorer(toxicity.Model({}, np.zeros(11), -2.0))("text")
    assert all(0 <= r[0] < 0.5 for r in spark.createDataFrame([(None,), ("",)], "text string").select(blank).collect())


def test_the_label_model_does_not_take_the_first_voter_for_the_truth():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.3
    fires = [(0.8, 0.1)] + [(0.7, 0.05)] * 6  # chance in the positive and in the negative class
    votes = np.stack([np.where(truth, rng.random(4000) < hit, rng.random(4000) < miss) for hit, miss in fires], axis=1)
    votes = np.hstack([votes, votes[:, 1:2].repeat(4, axis=1)]).astype(float)  # one hint in five forms
    found = toxicity.label_model(votes) > 0.5
    assert (found == truth).mean() > 0.97 > (votes[:, 0] == truth).mean()


def test_near_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 16))
    x[600:] = x[:300] + rng.normal(size=(300, 16)) * 0.03
    x[10:14] = x[10]
    rows = [(i, v.tolist(), i % 3 % 2) for i, v in enumerate(x)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None)]
    got = {r.vec_id: r for r in neardup.near_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(900) % 3 % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    links = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(900)])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904))


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 16))
    x[:5000] = x[0] / np.linalg.norm(x[0]) + rng.normal(size=(5000, 16)) * 0.025
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, vector array<double>, label int")
    got = {r.vec_id: r.n_links for r in neardup.near_vectors(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    found = np.array([got[i] for i in range(len(x))])
    assert links.sum() > 10_000_000 and (found <= links).all() and found.sum() >= 0.999 * links.sum()


def test_shards_hold_equal_bytes(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 10).alias("size"), F.when(F.col("id") % 3 > 0, "hot").alias("source"), F.lit("old").alias("shard"))
    dims = [sharding.category("source"), sharding.magnitude("size")]
    got = sharding.kd_shards(rows, "size", dims, ["doc_id"], 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 59
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_no_rows_need_no_shards(nothing):
    rows = nothing.select("doc_id", F.lit(1).cast("long").alias("size"))
    assert sharding.kd_shards(rows, "size", [sharding.magnitude("size")], ["doc_id"], 7).count() == 0


def test_texts_are_scored_over_the_same_events_as_the_base(docs):
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    counts: dict = {}
    for i, text in enumerate(TEXTS):
        for word in scoring.tokens(text) if i % 5 else []:
            counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(TEXTS):
        words = scoring.tokens(text)
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_word_order_counts_in_the_score(spark):
    usual, shuffled = " ".join(WORDS), " ".join(sorted(WORDS))
    rows = spark.createDataFrame([(i, usual) for i in range(20)] + [(20, usual), (21, shuffled)], "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.score_texts(rows, F.col("doc_id") < 20).collect()}
    assert got[20].base_score == pytest.approx(got[21].base_score)
    assert got[20].score > got[21].score + 10


def test_dealing_words_takes_little_memory():
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 2000).clip(0, 50_000)) for _ in range(200)]
    batch = pd.DataFrame({"doc_id": range(200), "text": texts, "learn": True})
    none = np.zeros(0, np.int64)
    tracemalloc.start()
    dealt = list(scoring.deal_parts([batch], 0, 3, scoring.Crowded(none, none, none, none)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(scoring.unpacked(data)[3].sum() for data in dealt[0]["data"][1:]) == 200 * 2001
    assert peak < 80 * 200 * 2001


def test_followers_of_a_frequent_word_may_fill_several_rooms(spark, monkeypatch):
    rng = np.random.default_rng(5)  # made-up words, every second one the same
    texts = [" ".join(f"the w{k}" for k in rng.zipf(1.4, 400) % 5000) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(work_dir(spark).removeprefix("file:"))

    def scored():
        return {r.doc_id: r for r in scoring.score_texts(rows, F.col("doc_id") % 7 != 2).collect()}

    def size():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = size()
    whole = scored()
    assert size() - before < sum(map(len, texts)) / 4  # its tables are gone
    monkeypatch.setattr(scoring, "ROOM_WORDS", 20_000)
    split = scored()
    assert len(split) == len(texts)
    for i, row in whole.items():
        assert split[i][1:4] == row[1:4] and split[i].base_score == pytest.approx(row.base_score)
        assert split[i].score == pytest.approx(row.score, rel=0.02)


@pytest.fixture(scope="module")
def sources(spark):
    """Three sources, one with most rows, and documents of 1 to 400 words; made up for the test."""
    rows = [(i, ["hot", "hot", "hot", "b", None][i % 5], " ".join(["w"] * (i * i % 97 + 1 if i % 50 else 400)), i) for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, slot long")


def test_the_mix_meets_its_targets_with_whole_documents(sources, nothing):
    mixed = mixing.mixed_documents(sources, block=16)
    assert mixed.columns == sources.columns
    texts = {r.doc_id: r.text for r in sources.collect()}
    got = mixed.collect()
    assert all(r.text == texts[r.doc_id] and r.slot == r.doc_id for r in got)
    times = Counter(r.doc_id for r in got)
    assert max(times.values()) <= 2
    words = {s: sum(len(r.text.split()) for r in got if r.source == s) for s in ("b", "hot", None)}
    size = {s: sum(len(r.text.split()) for r in sources.collect() if r.source == s) for s in words}
    # Weights 3, 1, 2 of 150 %: "b" and the null source are full at twice their size, "hot" takes the rest.
    total = 1.5 * sum(size.values())
    target = {"b": 2 * size["b"], None: 2 * size[None]}
    target["hot"] = total - sum(target.values())
    assert all(abs(words[s] - target[s]) <= 200 + 4 * 16 for s in words)
    assert mixing.mixed_documents(nothing).count() == 0


def test_every_stretch_of_the_mix_follows_the_schedule(sources):
    got = [(r.source, len(r.text.split())) for r in mixing.mixed_documents(sources, block=16).collect()]
    share = sum(n for s, n in got if s == "hot") / sum(n for _, n in got)
    for lo in range(0, len(got) - 300, 150):
        part = got[lo : lo + 300]
        assert sum(n for s, n in part if s == "hot") / sum(n for _, n in part) == pytest.approx(share, abs=0.1)
