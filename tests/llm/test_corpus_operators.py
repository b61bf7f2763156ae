"""The corpus operators against brute force, exact round trips and the reference library.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import uuid
import weakref
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from trendwindows.llm import fingerprints, near_dedup, packing, passage_dedup
from trendwindows.llm import prefix_bpe, queries, repetition, textbytes, token_files, url_filter, warc
from trendwindows.llm.encoding import TextEncoder, cut_at_spaces, text_encoder
from trendwindows.llm.textbytes import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "the of and river stone light under every walk paper green seven cloud winter Öl été señor".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 400)) * (rng.random() < 0.5) for _ in range(n))


def corpus() -> list[tuple]:
    """Plain texts, copies, edited copies, shared passages and odd rows; one column more."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(40)]
    texts += texts[:6] + [texts[7]] * 5
    for k in range(12):  # a group of near copies
        words = texts[8].split()
        for _ in range(k % 4 + 1):
            words[rng.randrange(len(words))] = f"edit{k}"
        texts.append(" ".join(words))
    shared = prose(rng, 60)
    texts += [f"{prose(rng, 30)} {shared} {prose(rng, 30)}" for _ in range(6)]
    texts += ["", None, " \n\t ", "word", "one two", "same " * 300, "a\x00b\x1cc  d\te\r\n\nf", "é" * 120, prose(rng, 9000)]
    rng.shuffle(texts)
    return [(i * 3, t, rng.choice(["en", "fr", None]), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, lang string, id string"
    return spark.createDataFrame(corpus(), schema).repartition(5)


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return {n: queries.tokenizer_file(f"{n}.json") for n in ("byte_bpe_50k", "word_bpe_49k")}


def test_quality_counts_equal_brute_force(docs):
    got = {r.doc_id: r.quality for r in repetition.quality_rules(docs).collect()}
    for key, text, *_ in corpus():
        text, q = text or "", got[key]
        words = WORD.findall(text)
        covered = {}
        for size in (4, 8):
            seen = Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
            covered[size] = len({i + k for i in range(len(words) - size + 1)
                                 if seen[tuple(words[i : i + size])] > 1 for k in range(size)})
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (q.n_words, q.word_chars, q.n_dup_lines) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert (q.n_repeat_words, q.covered_words) == (covered[8], covered[4])
        failed = len(words) < 20 or 100 * covered[8] > 30 * len(words)
        assert q.base_failed == failed and not (failed and q.kept)


def test_suffix_array_is_sorted_and_lcp_exact():
    rng = random.Random(2)
    for n in (1, 2, 30, 200):
        symbols = np.array([rng.randint(0, 2) for _ in range(n)])
        order, lcp = repetition.suffix_array(symbols)
        suffixes = [tuple(symbols[i:]) for i in order]
        assert suffixes == sorted(suffixes)
        for i in range(1, n):
            common = next((k for k, (a, b) in enumerate(zip(suffixes[i - 1], suffixes[i])) if a != b),
                          min(len(suffixes[i - 1]), len(suffixes[i])))
            assert lcp[i] == common


def test_near_duplicates_equal_all_pairs(docs):
    for width in (2, 5):
        sets = {}
        for key, text, *_ in corpus():
            words = WORD.findall((text or "").lower())
            n = min(width, len(words))
            sets[key] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
        root = {k: k for k in sets}

        def find(k):
            while root[k] != k:
                k = root[k]
            return k

        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
        want = sorted((k, len(s), find(k), find(k) == k) for k, s in sets.items())
        assert sorted(map(tuple, near_dedup.near_duplicates(docs, width=width).collect())) == want


def test_links_with_unlucky_sketches_are_found():
    """Sets with 80 % in common whose sketches agree in 80 of 128 coordinates only."""
    sketches = np.zeros((2, near_dedup.BINS), np.uint8)
    sketches[1, 80:] = 1
    sets = [np.arange(90, dtype=np.uint32), np.arange(10, 100, dtype=np.uint32)]
    cell = pa.table({
        "id": [1, 2], "label": [1, 2], "left": [True, False], "bands": [[7, 8], [7, 9]],
        "sketch": [s.tobytes() for s in sketches], "shingles": [s.tobytes() for s in sets],
    })
    assert near_dedup.joining_links(cell, 7, 80) == [(1, 2)]
    assert near_dedup.joining_links(cell, 7, 81) == []


def test_removed_passages_equal_brute_force(docs):
    got = {r.doc_id: r.passages for r in passage_dedup.remove_repeats(docs).collect()}
    seen = set()
    for key, text, *_ in sorted(corpus()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(raw[i : i + 100])
        assert bytes(got[key].kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert (got[key].n_bytes, got[key].n_removed) == (len(raw), gone.sum())


def test_encoders_equal_the_library(vocabularies):
    texts = [t or "" for _, t, *_ in corpus()] + [
        "Don't STOP  the 's", "<|endoftext|> x<|startoftext|>y", "ΑΣ ΟΔΟΣ", "é x", "日本 語", "</w> a</w>b", "0 10 20",
    ]
    for name, spec in vocabularies.items():
        library = Tokenizer.from_str(spec)
        codecs = [text_encoder(spec)]
        if name == "word_bpe_49k":
            codecs.append(prefix_bpe.text_codec(spec).encode)
        for encode in codecs:
            got = [s.values[a:b].tolist() for s in encode(pa.array(texts)) for a, b in zip(s.offsets, s.offsets[1:])]
            assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
    for ids in got:
        assert prefix_bpe.text_codec(spec).decode(np.array(ids, int)).decode() == library.decode(ids, skip_special_tokens=False)


def test_frequent_pieces_are_encoded_once_and_rare_ones_are_forgotten():
    calls = []
    encode = TextEncoder(lambda piece: calls.append(piece) or [len(piece), ord(piece[0])], cut_at_spaces, kept=50)
    for i in range(20):
        rare = [f"r{i}x{k}" for k in range(40)]
        (found,) = encode(pa.array([" ".join(["often", *rare]), "", "often again"]))
        pieces = ["often", *rare, "often", "again"]
        assert found.values.tolist() == [n for p in pieces for n in (len(p), ord(p[0]))]
        assert found.offsets.tolist() == [0, 82, 82, 86]
    assert len(calls) == 20 * 40 + 2
    assert len(encode.pieces) <= 2 * (50 + 42)  # a text may add all its pieces to those kept


def test_what_a_stage_held_is_dropped_when_the_next_one_reads_texts(monkeypatch):
    stage, built = [1], []
    monkeypatch.setattr(textbytes.TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage[0]))

    @textbytes.held_for_stage
    def table(n):
        built.append(n)
        return np.zeros(n)

    first = weakref.ref(table(3))
    assert table(3) is first() and built == [3]
    stage[0] = 2
    list(text_slices(pa.array(["other work"])))
    assert first() is None
    assert len(table(3)) == 3 and built == [3, 3]


def test_token_files_hold_every_document_in_order(spark, docs, vocabularies, scratch):
    path, spec = f"{scratch}/{uuid.uuid4().hex}", vocabularies["byte_bpe_50k"]
    token_files.write_token_files(docs, path, spec, end_id=0)
    rows = token_files.with_checksums(token_files.read_token_files(spark, path)).collect()
    library, start = Tokenizer.from_str(spec), 0
    for row, (key, text, *_) in zip(sorted(rows, key=lambda r: r.doc_id), sorted(corpus())):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.doc_id, row.start, row.ids, row.n_tokens, row.ids_crc32) == (key, start, ids, len(ids), crc)
        start += len(ids)


def test_packed_sequences_hold_every_token_once(docs, vocabularies):
    spec = vocabularies["word_bpe_49k"]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, spec, end_id=1, length=256).collect():
        by_doc[r.doc_id].append((r.start, r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    library = Tokenizer.from_str(spec)
    for key, text, *_ in corpus():
        ids = [i for _, piece in sorted(by_doc[key]) for i in piece]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_plan_places_all_pieces_as_the_program_says():
    rng = random.Random(1)
    histogram = {s: rng.randint(1, 3000) for s in range(1, 257) if rng.random() < 0.8}
    plan = packing.plan_sequences(histogram, 256)
    placed = Counter()
    for times, pattern in plan:
        assert sum(s * n for s, n in pattern.items()) <= 256
        placed.update({s: times * n for s, n in pattern.items()})
    assert placed == histogram
    sizes = np.array(sorted(histogram))
    _, best = packing.fill_patterns(sizes, np.array([histogram[s] for s in sizes], float), 256)
    assert sum(times for times, _ in plan) <= best.sum() + len(sizes)
    assert packing.plan_sequences({}, 256) == []


def test_archives_give_back_every_page(spark, scratch):
    bodies = ["<p>a</p>", "<p>a</p>", None, "", "<p>é</p>" * 2000, "<p>a</p>", "x"]
    rows = [(i, f"http://a.b/{i} \r\n" if i else None, b, "extra") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = f"{scratch}/{uuid.uuid4().hex}"
    manifest = warc.write_archives(pages, folder, roll_bytes=300)
    got = sorted(map(tuple, warc.read_archives(spark, folder, manifest).collect()))
    last = {b or "": i for i, b in enumerate(bodies)}
    want = []
    for i, body in enumerate(b or "" for b in bodies):
        digest = base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        first = last[body] == i
        want.append((str(i), len(body.encode()), digest, "response" if first else "revisit", None if first else str(last[body])))
    assert got == want


def test_url_rules_and_terms(spark):
    cases = {
        "http://a.ORG/x": ("a.org", "/x", "org/", "allow"),
        "http://www.example.org/es/1?q": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://free-casino.net/": ("free-casino.net", "/", None, "block"),
        "http://casinova.net/free": ("casinova.net", "/free", None, "allow"),
        "http://casinos.net/free": ("casinos.net", "/free", None, "block"),
        "http://a.net/x?q=free%20bets": ("a.net", "/x", None, "block"),
        "http://a.net/#PORN": ("a.net", "/", None, "block"),
        "http://ad-trackers.net/": ("ad-trackers.net", "/", None, "block"),
        "http://adult-films.net/": ("adult-films.net", "/", None, "block"),
        "http://a.net/rooms?adults=2": ("a.net", "/rooms", None, "allow"),
        "http://a.net/loans/loan": ("a.net", "/loans/loan", None, "allow"),
        "http://my.porn.net#x": ("my.porn.net", "", None, "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = url_filter.judge_urls(pages, queries.URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_fingerprints_estimate_generalised_jaccard(docs):
    rng = random.Random(9)
    base = prose(rng, 400).split()
    for share in (0.1, 0.5, 0.9):
        cut = int(len(base) * share)
        other = base[:cut] + prose(rng, 400 - cut).split()
        a, b = (Counter(zip(w, w[1:])) for w in (base, other))
        want = sum((a & b).values()) / sum((a | b).values())
        x, y = fingerprints.signatures(pa.array([" ".join(base), " ".join(other)]))
        assert abs((x == y).mean() - want) < 0.2
    rows = fingerprints.compare_with_edits(docs).collect()
    order = sorted(corpus(), reverse=True)
    texts = [t or "" for _, t, *_ in order]
    want = {k: fingerprints.edited_text(t, n) for (k, *_), t, n in zip(order, texts, texts[1:] + texts[:1])}
    assert {r.doc_id: r.edited_sha256 for r in rows} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in want.items()}


def test_long_unrelated_texts_have_different_fingerprints():
    texts = [" ".join(f"{name}{i}" for i in range(400_000)) for name in "ab"]
    a, b = fingerprints.signatures(pa.array(texts))
    assert not (a == b).any()
