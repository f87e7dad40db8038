"""Filter audit, token counts and target sampling against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from flatloom.llm.filter_audit import audit_orders, count_failures, path_counts, quality_failures
from flatloom.llm.staging import scratch_path
from flatloom.llm.target_sampling import draw_like_target, select_key, weighted_median
from flatloom.llm.token_counts import CACHE_SCHEMA, count_tokens

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_rows() -> list[tuple]:
    """doc_id, text, source and clashing columns: copies, odd texts, rows without an id and repeated rows."""
    rng = random.Random(3)
    words = ["river", "Stone", "LIGHT", "été", "naïve", "of", "the", "a", "run,", "end.", "x1", "straße", "Ünder", "日本"]
    texts = [None, "", " \n\t\x0b ", "one", "50 % & more", "ABC <|endoftext|> x <|ENDOFTEXT|>", "it's  we'll\r\nend",
             "river " * 250, "word " * 40_000, *(" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(60)),
             *(" ".join(f"w{rng.randrange(999)}" for _ in range(260)) for _ in range(12))]
    texts += texts[7:30] + [texts[20].replace(" ", "  ")] + texts[7:12]
    rows = [(500 - i, t, rng.choice(["web", "web", "news", None, ""]), "x", i) for i, t in enumerate(texts)]
    return [*rows, (None, texts[10], "web", "x", 1), (None, "alone " * 30, "web", "x", 2), (None, None, None, None, None),
            rows[9], rows[9]]


SCHEMA = "doc_id bigint, text string, source string, digest string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(2), rng.randrange(2)) for i in range(400, 501, 2)]
    return spark.createDataFrame([*rows, (None, 1, 1), (77, 1, 1), (499, None, 1)], "doc_id bigint, quality int, toxic int")


def plain_failures(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in (
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search("[#$%&*|]", text))) if fails)


def test_audit_equals_filtering_in_every_order(docs, labels):
    known = {r.doc_id: r for r in labels.collect() if r.doc_id is not None}
    rows, seen, parts = sorted(made_up_rows(), key=lambda r: (r[0] is None, r[0] or 0)), set(), {}
    for doc_id, text, source, *_ in rows:
        failed, own = plain_failures(text or "") + "E" * ((text or "") in seen), known.get(doc_id)
        seen.add(text or "")
        parts.setdefault(source or "", []).append((failed, bool(own and own.quality == 1), bool(own and own.toxic == 1)))
    wanted, removed = {}, Counter()
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                out, before = [m for m in left if name in m[0]], left
                left = [m for m in left if name not in m[0]]
                removed[part, name] += len(out)
                wanted[part, "".join(order), step] = (
                    len(left), len(out), sum(name in m[0] for m in members) - len(before) + len(left),
                    sum(m[0] == name for m in members), sum(m[1] for m in out), sum(m[2] for m in out))
    found = audit_orders(count_failures(docs, quality_failures(docs.text), labels), "ABCDE").collect()
    assert len(found) == len(wanted) == 600 * len(parts)
    for part, order, step, *values, shapley in found:
        assert tuple(values) == wanted[part, order, step] and shapley == removed[part, order[step - 1]]


def test_every_order_uses_one_edge_of_each_step():
    reaching, leaving = path_counts(4)
    assert reaching[-1] == leaving[0] == math.factorial(4)
    assert sum(reaching[s] * leaving[s | 1 << k] for s in range(16) for k in range(4) if not s >> k & 1) == 4 * 24


def test_audit_of_nothing_and_of_too_many_filters(docs, labels, spark):
    counts = count_failures(docs.limit(0), quality_failures(docs.text), labels)
    assert audit_orders(counts, "ABCDE").count() == 0
    for names in ("", "AAB", "ABCDEFGHIJ"):
        with pytest.raises(ValueError):
            audit_orders(counts, names)


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_counts_equal_those_of_the_library(docs, spark, file):
    tokenizer = Tokenizer.from_file(file)
    wanted = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                     for i, t, *_ in made_up_rows())
    assert Counter(map(tuple, count_tokens(docs, scratch_path(spark, "cache"), file).collect())) == wanted


def test_texts_are_encoded_once_per_tokenizer(docs, spark):
    cache = scratch_path(spark, "cache")
    rows = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache)
    few = docs.filter("doc_id % 3 = 0")
    count_tokens(few, cache, WORD_TOKENIZER)
    before = set(map(bytes, (r.digest for r in rows().collect())))
    first = Counter(map(tuple, count_tokens(docs, cache, WORD_TOKENIZER).collect()))
    folded = {re.sub(r"[\t-\r ]+", " ", r[1] or "") for r in made_up_rows()}
    assert 0 < len(before) < len(folded)
    assert rows().select("digest").distinct().count() == len(folded) and rows().count() <= len(folded) + 2
    n = rows().count()
    assert Counter(map(tuple, count_tokens(docs, cache, WORD_TOKENIZER).collect())) == first and rows().count() == n
    count_tokens(few, cache, BYTE_TOKENIZER)
    assert rows().select("tokenizer").distinct().count() == 2
    # A stored count is used as it is.
    stored = count_tokens(docs, cache, WORD_TOKENIZER).filter("doc_id is null").count()
    assert stored == 3 and count_tokens(docs.limit(0), cache, WORD_TOKENIZER).count() == 0


def plain_draw(rows, items, percent, least_words, longest, n_buckets, seed):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i: i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % n_buckets for r in runs]

    source, target = Counter(b for _, t in rows for b in buckets(t)[1]), Counter(b for t in items for b in buckets(t)[1])
    s_all, t_all = source.total(), target.total()
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s_all + n_buckets) / ((source[b] + 1) * (t_all + n_buckets))))
    scored = []
    for doc_id, text in rows:
        n_words, found = buckets(text)
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        scored.append((n_words, doc_id, len(found), weight, score))
    best = sorted((s for s in scored if s[0] >= least_words), key=lambda s: (-s[4], s[1] is None, s[1] or 0))
    n = len(best) * percent // 100
    return Counter([(*s[1:], i) for i, s in enumerate(best[:n], 1)] + [(*s[1:], None) for s in best[n:]]
                   + [(*s[1:], None) for s in scored if s[0] < least_words])


@pytest.mark.parametrize("percent, longest", [(10, 1), (37, 2), (100, 3), (0, 1)])
def test_draw_equals_sorting_all_scores(docs, spark, percent, longest):
    items = ["the river and the STONE", None, "", "light of the été"]
    target = spark.createDataFrame([(t,) for t in items], "text string")
    found = draw_like_target(docs, target, percent=percent, longest=longest, n_buckets=97, seed=5)
    rows = [(r[0], r[1]) for r in made_up_rows()]
    assert Counter(map(tuple, found.collect())) == plain_draw(rows, items, percent, 20, longest, 97, 5)


def test_draw_from_empty_tables(docs, spark):
    nothing = spark.createDataFrame([], "text string")
    assert draw_like_target(docs.limit(0), nothing).count() == 0
    assert draw_like_target(docs, nothing, percent=50).filter("rank is not null").count() > 0


def test_selected_key_equals_the_sorted_one(spark):
    rng = np.random.default_rng(1)
    keys = [(int(a), int(b)) for a, b in zip(rng.integers(-9, 9, 500), rng.integers(0, 40, 500))] + [(3, 3)] * 200
    frame = spark.createDataFrame(keys, "a bigint, b bigint").repartition(7)
    ordered = sorted(keys)
    for k in (1, 2, 350, 699, 700):
        assert select_key(frame, k) == ordered[k - 1]
    assert select_key(frame, 701) is None and select_key(frame, 0) is None and select_key(frame.limit(0), 1) is None
    assert weighted_median([(5, 0), (1, 0), (9, 0)], [1, 1, 5]) == (9, 0)
