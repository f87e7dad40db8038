"""Each operator against a plain version on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from flatloom.llm.contamination import find_contamination
from flatloom.llm.packing import balance, pack_documents
from flatloom.llm.repeated_bytes import remove_repeated_bytes
from flatloom.llm.repeated_windows import remove_repeated_windows
from flatloom.llm.secret_ledger import find_secrets, read_ledger, redact
from flatloom.llm.similar_sets import similar_documents
from flatloom.llm.staging import scratch_path
from flatloom.llm.token_encoding import WordEncoder
from flatloom.llm.token_planes import from_planes, read_token_store, to_planes, write_token_store

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    """Random sentences with copies, near copies, a shared passage, and odd texts."""
    rng = random.Random(5)
    words = ["river", "stone", "Light", "été", "naïve", "of", "the", "a", "run,", "end.", "x1", "straße"]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = sentence(60), sentence(120)
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base.split())) for k in range(1, 6)]
    return [None, "", " \n\t ", "one", "two words", "word " * 300, base, base, base.upper(), *near, passage,
            *(sentence(30) + " " + passage + "\n" + sentence(20) for _ in range(4)), sentence(6000), "日本 語 " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts under falling ids, with columns whose names the operators use themselves."""
    rows = [(100 - i, t, "x", i, "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, first int, words string").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_operators_accept_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert remove_repeated_windows(none).count() == 0
    assert remove_repeated_bytes(none).count() == 0
    assert similar_documents(none).count() == 0
    assert pack_documents(none, TOKENIZER, end_id=0).count() == 0
    assert find_contamination(none, items).count() == 0
    assert find_secrets(none, scratch_path(spark, "ledger")).count() == 0
    assert {r.n_hit for r in find_contamination(docs, items).collect()} == {0}
    write_token_store(none, path := scratch_path(spark, "store"), TOKENIZER, end_id=2)
    assert read_token_store(spark, path).count() == 0


def test_word_encoder_equals_whole_text_encoding():
    rng, tokenizer = random.Random(1), Tokenizer.from_file(TOKENIZER)
    encoder = WordEncoder(open(TOKENIZER, "rb").read(), max_words=50)
    pieces = ["a", "Word", "é", "_", " ", " ", "  ", "\n", "\t", ".", ",", "'s", "!", "12", "\x85", "\xa0", "…", "日", "<|endoftext|>"]
    for text in ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(5000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("kind", ["byte", "bit"])
@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_planes_round_trip(kind, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert from_planes(to_planes(ids, kind), n).tolist() == ids.tolist()


def test_token_store_round_trip(spark, docs, texts):
    """Blocks of 16 ids make most documents span several."""
    path, tokenizer, start = scratch_path(spark, "store"), Tokenizer.from_file(TOKENIZER), 0
    write_token_store(docs, path, TOKENIZER, end_id=2, block_ids=16, planes="bit")
    stored = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_store(spark, path).collect()}
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        assert stored.pop(doc_id) == (start, ids)
        start += len(ids)
    assert not stored


def test_balance_fills_sequences():
    lengths = [1, 3000, 1024, 700, 700, 700, 5, 0, 1023]
    pieces = balance(lengths, 1024, 1.0, 0.001)
    used = Counter()
    for doc, start, size, sequence, offset in sorted(pieces, key=lambda p: (p[3], p[4])):
        assert offset == used[sequence] and size > 0
        used[sequence] += size
    assert max(used.values()) <= 1024 and len(used) == -(-sum(lengths) // 1024)
    for doc, length in enumerate(lengths):
        assert sum(p[2] for p in pieces if p[0] == doc) == length


def test_packing_keeps_every_id_once(docs, texts):
    tokenizer, found = Tokenizer.from_file(TOKENIZER), {}
    for r in sorted(pack_documents(docs, TOKENIZER, end_id=0).collect(), key=lambda r: r.start):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_repeated_windows(docs, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    counts = Counter(tuple(w[i: i + 35]) for w in words.values() for i in range(len(w) - 34))
    for r in remove_repeated_windows(docs).collect():
        w = words[r.doc_id]
        gone = {i + k for i in range(len(w) - 34) if counts[tuple(w[i: i + 35])] > 1 for k in range(35)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))


def test_repeated_bytes(docs, texts):
    holder = {}
    for doc_id in sorted(texts):
        octets = texts[doc_id].encode()
        for i in range(len(octets) - 49):
            holder.setdefault(octets[i: i + 50], doc_id)
    for r in remove_repeated_bytes(docs).collect():
        octets = texts[r.doc_id].encode()
        gone = {i + k for i in range(len(octets) - 49) if holder[octets[i: i + 50]] < r.doc_id for k in range(50)}
        spans = sum(i - 1 not in gone for i in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(octets), len(gone), spans)
        assert r.kept == bytes(b for i, b in enumerate(octets) if i not in gone)


@pytest.mark.parametrize("percent, size, block", [(90, 3, 256), (80, 5, 3)])
def test_similar_documents(docs, texts, percent, size, block):
    """A tiny block size makes groups span several comparisons."""
    words = {i: WORD.findall(t.translate(LOWER)) for i, t in texts.items()}
    sets = {i: {tuple(w[k: k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for i, w in words.items()}
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    found = similar_documents(docs, percent=percent, shingle_words=size, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), first[i]) for i, s in sets.items()}


def test_contamination(spark, docs, texts):
    passage = made_up_texts()[14].split()
    items = [(1, " ".join(passage[5:30])), (1, " ".join(passage[5:30])), (2, "two WORDS"), (3, None), (4, "!"), (None, "one"),
             (10, " ".join(passage[40:52]).upper()), (5, "never seen in any text")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").translate(LOWER))
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[i: i + 10]), set()).update([str(item)] if item else [])
    for r in find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect():
        w, hit, found = word.findall(texts[r.doc_id].translate(LOWER)), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i: i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))


def test_secret_ledger_scans_new_texts_only(spark):
    # Credentials made up for the test.
    key = "AKIA" + "Z9" * 8
    rows = [(1, f"é password: hunter2hunter2 {key}"), (2, f"é password: hunter2hunter2 {key}"), (3, "token=short"), (4, None),
            (5, "secret:abc: api_key = '" + "0a" * 20 + "'")]
    versions, ledger = spark.createDataFrame(rows, "doc_id bigint, text string"), scratch_path(spark, "ledger")
    found = {r.doc_id: [(s.rule, s.start, s.end) for s in r.secrets] for r in find_secrets(versions, ledger).collect()}
    assert found[1] == found[2] == [("assign", 2, 26), ("access", 27, 47)]
    assert found[3] == found[4] == []
    assert found[5] == [("assign", 12, 63), ("hex", 23, 63)]
    scanned = read_ledger(spark, ledger).count()
    more = versions.union(spark.createDataFrame([(6, "new")], versions.schema))
    assert find_secrets(more, ledger).count() == 6
    assert read_ledger(spark, ledger).count() == scanned + 5  # one text, five rules


def test_secrets_of_texts_without_an_id(spark):
    # Credentials made up for the test.
    rows = [(None, "token=abcdefgh1"), (None, "token=abcdefgh1"), (None, "token=abcdefgh22"), (7, "token=abcdefgh22"), (8, "none")]
    versions = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = find_secrets(versions, scratch_path(spark, "ledger")).collect()
    assert sorted((r.text, len(r.secrets)) for r in found) == sorted((t, int(t != "none")) for _, t in rows)


def test_redact_merges_overlaps(spark):
    row = spark.sql("""select 'ab secret cd' as text, array(named_struct('start', 3, 'rank', 0, 'end', 7, 'rule', 'x'),
                       named_struct('start', 5, 'rank', 1, 'end', 9, 'rule', 'y')) as secrets""")
    assert row.select(redact(row.text, row.secrets, "#")).first()[0] == "ab # cd"
