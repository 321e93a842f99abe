"""Text operators against plain per-text versions, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortlake.llm import byte_bpe, conversations, decontamination, importance, language, quality_rules, sharding, token_counts, toxicity
from cohortlake.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, row string, label string"
RNG = random.Random(11)
ODD = [None, "", " ", "\n\n", "word", "a  b\t\tc \n d", "don't I'LL   stop", "日本語テキスト😀😀 fin", "x" * 3000, "no<|endoftext|>special", " lead", "trail  ", "é è  z\x85q"]
PROSE = [" ".join(RNG.choice(["alpha", "beta,", "gamma.\n", "Δέλτα", "12345", "don't", "  "]) for _ in range(n)) for n in (3, 40, 900)]
TEXTS = [*ODD, *PROSE, PROSE[1]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", "r", "l") for i, t in enumerate(TEXTS)], SCHEMA)


def test_ids_of_chunked_texts_equal_those_of_whole_texts(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(path)
    for size, overlap in ((50_000, 2_000), (64, 20)):
        encoded = byte_bpe.encode(docs, ["doc_id", "row"], path, chunk_chars=size, overlap=overlap)
        got = {r.row.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in encoded.collect()}
        assert got == {i: (encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS)}
    row = byte_bpe.digests(docs.where("doc_id = 5"), path).first()
    ids = np.array(encoding.encode_ordinary(TEXTS[5]), "<u4")
    assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())


def test_unspaced_texts_are_joined_from_chunks():
    encoding = byte_bpe.load_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    rng = random.Random(3)
    for alphabet, length in (("ab,", 60_000), ("日本語、。", 20_000), ("st'd,1é日😀.", 3_000), ("s't ", 3_000)):
        for size, overlap in ((length // 7, 50), (97, 31)):
            text = "".join(rng.choice(alphabet) for _ in range(length))
            chunks = [
                byte_bpe.encode_chunk(text[s : s + size + overlap], s, [(s, s + overlap), (s + size, s + size + overlap)], encoding, byte_bpe.SPLIT_PATTERN)
                for s in range(0, length - overlap, size)
            ]
            assert byte_bpe.join_chunks(chunks).tolist() == encoding.encode_ordinary(text)


def test_token_counts_equal_the_tokenizer(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.document_token_counts(docs, path).collect()}
    want = {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert got == {i: (len((TEXTS[i] or "").encode()), n, n > 1024) for i, n in want.items()}
    # Nearly all pre-tokens joined by shuffle, with repeated rows and columns named like those of the operator.
    twice = docs.union(docs).withColumnRenamed("row", "number").withColumnRenamed("label", "rare")
    few = token_counts.count_tokens(twice, ["doc_id", "number", "rare"], path, common=3).collect()
    assert Counter((r.row.doc_id, r.n_tokens) for r in few) == {(i, n): 2 for i, n in want.items()}
    assert token_counts.document_token_counts(docs.limit(0), path).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i if i % 50 else None, "same" if i % 3 else f"text {i}", "en", "s", "r", "l") for i in range(1001)]
    got = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), 16).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    loads = Counter(r.shard for r in got)
    assert set(loads) == set(range(16)) and max(loads.values()) - min(loads.values()) <= 1
    for shard, n in loads.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert all(r.text_crc32 == zlib.crc32(b"same") and r.size == 5 for r in got if r.doc_id and r.doc_id % 3)
    assert np.mean([r.shard == r.home_shard for r in got]) > 0.8


def test_benchmark_items_are_found_whole_and_reordered(spark):
    item = [f"w{i}" for i in range(40)]
    other = [f"z{i}" for i in range(400)]
    texts = {
        1: " ".join(other[:100] + item + other[100:]),
        2: " ".join([*item[20:], "gap", *item[:20], *other]).upper(),
        3: " ".join(other[:50] + item[:12] + other[50:]),
        4: " ".join(other), 5: None, 6: "", 7: "Tiny item",
    }
    docs = spark.createDataFrame([(i, t, "en", "s", "r", "l") for i, t in texts.items()], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "tiny, item!")], "item_id long, text string")
    for block in (1_000_000, 10):
        found = decontamination.contaminated(docs, benchmark, ["doc_id"], block_words=block).collect()
        assert {(r.row.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found} == {(1, 1, 1.0, 1), (2, 1, 1.0, 2), (7, 4, 1.0, 1)}
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 7]  # two words alone remove nothing
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).collect() == []


def test_typographic_punctuation_hides_no_benchmark_item(spark):
    item = 'What is "the capital" of France - and who\'s its mayor... today?'
    copy = "Quiz: What is \u201cthe capital\u201d of France \u2014 and who\u2019s its mayor\u2026 today? Tell me."
    docs = spark.createDataFrame([(1, copy, "", "", "", ""), (2, "What is the weather of France?", "", "", "", "")], SCHEMA)
    found = decontamination.contaminated_documents(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(1, 9, 1.0)]


def test_items_with_one_stem_are_ruled_out_before_tiling():
    stem = "which of the following statements about it is true"
    texts = [f"{stem} {' '.join(f'w{RNG.randrange(9000)}' for _ in range(12))}" for _ in range(3000)]
    items = decontamination.Items(list(range(3000)), pa.array(texts), 5)
    text = f"intro words {stem} and then more {texts[77]} the end"
    begin = time.perf_counter()
    assert [m[:3] for m in items.matches(pa.array([text, stem]), 0.6)] == [(0, 77, 1.0)]
    assert time.perf_counter() - begin < 0.5
    for share in (0.3, 0.5):  # nothing is ruled out that tiling would find
        hashes = decontamination.words(pa.array([text]), decontamination.TABLE)[0]
        want = [k for k in range(200) if sum(decontamination.tile(items.words[k], hashes, 5)) >= share * len(items.words[k])]
        assert [m[1] for m in items.matches(pa.array([text]), share) if m[1] < 200] == want


def _statistics(text):
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark):
    texts = [*TEXTS, "a b c d e f a b c d e x\na b\na b", "to be or not " * 30, "# $ %\n# $ %\n", "1 2 3 4 5", "\v\f a\rb", "\U0001f600 x"]
    docs = spark.createDataFrame([(i, t, "en", "s", "r", "l") for i, t in enumerate(texts)], SCHEMA)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in quality_rules.text_statistics(docs).collect()}
    assert got == {i: _statistics(t) for i, t in enumerate(texts)}


def test_rules_learn_what_marks_poor_documents(spark):
    rows, labels = [], []
    for i in range(600):
        poor = i % 4 == 0
        words = [RNG.choice("abcdefgh") * RNG.randint(2, 8) + ("###" if poor else "") for _ in range(60)]
        rows.append((i, " ".join(words), "en", "s", "r", "l"))
        labels.append((i, 1 - poor, 0))
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in quality_rules.judge_documents(docs, labels.where("doc_id < 400")).where("not kept").collect()} == set(range(0, 600, 4))
    assert quality_rules.judge_documents(docs, labels.limit(0)).where("not kept").count() == 0


def test_only_maximal_conversations_stay(spark):
    # made-up chat turns
    logs = {1: ["hi", "yes?"], 2: ["hi", "yes?", "bye"], 3: ["hi", "yes?", "bye"], 4: ["hi", "no"], 5: [None, "x"], 6: ["", "x"], None: ["alone"]}
    rows = [(c, t, "user" if t % 2 == 0 else None, text) for c, turns in logs.items() for t, text in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.chat) for r in conversations.render_conversations(turns).collect()}
    assert set(got) == {2, 4, 5, 6, None}
    assert got[2] == (3, 2, "<|user|>\nhi\n<||>\nyes?\n<|user|>\nbye\n")


def test_the_cut_of_the_sample_is_exact(spark):
    values = [RNG.randrange(1 << 50) for _ in range(300)] + [7, 7, 7]
    rows = spark.createDataFrame([(v,) for v in values], "place long")
    for k in (1, 17, 301, 303):
        assert importance.greatest_cut(rows, "place", k) == sorted(values, reverse=True)[k - 1]
    assert importance.greatest_cut(rows, "place", 304) is None


def test_weights_are_the_ratio_of_the_two_models(spark):
    texts = [None, "", "good words here", "good words here", "bad words", "good bad good bad " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1), (4, 0), (5, 0), (None, 1)], "doc_id long, quality int")

    def features(text):
        return [int(b) for buckets, _ in importance.text_features(pa.array([text], pa.string())) for b in buckets]

    target, raw, size = Counter(features(texts[2])), Counter(b for t in texts for b in features(t)), 1 << importance.BUCKET_BITS

    def log_share(counts, bucket):
        return np.log((counts[bucket] + 1) / (counts.total() + size))

    got = {r.doc_id: r for r in importance.resample(docs, labels, share=0.5).collect()}
    assert [len(features(t)) for t in texts] == [0, 0, 5, 5, 3, 1599]
    assert {i: r.log_weight for i, r in got.items()} == pytest.approx({i: sum(log_share(target, b) - log_share(raw, b) for b in features(t)) for i, t in enumerate(texts)})
    assert {i for i, r in got.items() if r.kept} == set(sorted(got, key=lambda i: -got[i].noisy_weight)[:3])
    assert importance.resample(docs.limit(0), labels).count() == 0


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(2)
    examples = []
    for i in range(500):
        terms = np.sort(rng.choice(50, rng.integers(1, 8), replace=False))
        weights = rng.random(len(terms))
        examples.append((i, i % 2, terms, weights / np.sqrt((weights**2).sum())) if i % 3 else (i, i % 2, *examples[i // 2][2:]) if i else (0, 0, np.array([1]), np.array([1.0])))
    index = toxicity.ExampleIndex(50, examples, (1.0, 1.0), 0.1)
    dense = np.zeros((500, 50))
    for i, _, terms, weights in examples:
        dense[i, terms] = weights
    for _, _, terms, weights in examples[:60]:
        near, cosines, n = index.nearest(terms, weights, 15)
        each = np.repeat(cosines, n)
        want = np.sort(dense[:, terms] @ weights)[::-1][:15]
        assert np.allclose(each, want[: len(each)]) and (len(each) == 15 or want[len(each)] <= 0)
        for group, cosine in zip(near, cosines):
            assert np.allclose(dense[index.ids[group]][:, terms] @ weights, cosine)


def test_toxic_and_foreign_documents_are_told_apart(spark):
    vocabulary = {"en": ["the", "house", "green", "river"], "de": ["der", "haus", "gruen", "fluss"]}
    rows, labels = [], []
    for i in range(400):
        lang = "en" if i % 2 else "de"
        toxic = i % 5 == 0
        words = [RNG.choice(vocabulary[lang]) for _ in range(30)] + ["vilest"] * (3 * toxic)
        rows.append((i, " ".join(words), lang if i % 7 else None, f"{lang}.example.org", "r", "l"))
        labels.append((i, 1, int(toxic)))
    rows += [(1000, None, None, None, None, None), (1001, "", "", "", "", ""), (1002, "12 34 !!", "en", "en.example.org", "r", "l")]
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = toxicity.document_toxicity(docs, labels).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert {r.doc_id for r in scored if r.predicted} == set(range(0, 400, 5))
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    found = {r.doc_id: r.language for r in language.document_languages(docs).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(400))
    assert len(found) == len(rows)
    assert language.document_languages(docs.limit(0)).collect() == []


def test_rare_languages_are_known_in_any_corpus(spark):
    # made-up words stand for the languages
    def text(lang, n=25):
        return " ".join(f"{lang}{RNG.choice('abcdefgh')}{lang[::-1]}" for _ in range(n))

    rows = [(i, text("ohn"), "en", "big", "r", "l") for i in range(3000)]
    rows += [(5000 + i, text("qiv"), "sv-SE" if i else None, "big", "r", "l") for i in range(9)]
    rows += [(6000, text("zyx"), "fi", "big", "r", "l"), (6002, text("kaf"), "?", "big", "r", "l")]
    found = {r.doc_id: (r.language, r.kept) for r in language.document_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] == ("en", True) for i in range(3000))
    assert all(found[5000 + i] == ("sv", True) for i in range(9))
    assert found[6000] == ("fi", True)  # too rare to learn
    assert found[6002] == ("und", False)


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, f"the green house {i}" if i % 2 else f"das alte haus {i}", "en" if i % 2 else "de", "s", "r", "l") for i in range(40)]
    silent = [(100 + i, t, "en", "s", "r", "l") for i, t in enumerate([None, "", " \n", "12 34 !!", "\U0001f600 \u2014"])]
    silent.append((200, "2024", "fi", "elsewhere", "r", "l"))
    found = {r.doc_id: r for r in language.document_languages(spark.createDataFrame(rows + silent, SCHEMA)).collect()}
    assert all((found[r[0]].language, found[r[0]].kept) == ("und", False) for r in silent)
    assert all((found[r[0]].language, found[r[0]].kept) == (r[2], True) for r in rows)
    many = [(1000 + i, "1 2 3", "de", "s", "r", "l") for i in range(400)]
    again = {r.doc_id: r for r in language.document_languages(spark.createDataFrame(rows + many, SCHEMA)).collect()}
    alone = {r.doc_id: r for r in language.document_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(again[i].confidence == pytest.approx(alone[i].confidence) for i in alone)


def test_word_hashes_do_not_depend_on_the_batch():
    texts = ["One two  three", None, "", "two"]
    together = list(toxicity.text_terms(pa.array(texts)))
    assert [t.tolist() for t in together] == [next(toxicity.text_terms(pa.array([t], pa.string()))).tolist() for t in texts]
    assert os.environ["TOKENIZER_DIR"]
