"""Each corpus operation against a plain Python version, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from salesmetrics.llm import decontaminate, exact, hosts, language, licences, lines, mixing, simhash, substrings, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, row string, removed int"
SPACE = re.compile("[\x20\x09-\x0d]+")


def frame(spark, rows):
    """Documents of (doc_id, text, lang, source), with further columns whose names the operations use inside."""
    full = [(i, t, lang, source, len(t or ""), "own", "own", 1) for i, t, lang, source in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def prose(rng, n, words="red green blue river stone cloud lamp paper window garden winter yellow".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, empty, null and very long texts, equal rows and null ids; all made up for the tests."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 30, 60, 200, 9000)]
    near = base[3].replace(" ", "  ", 1), base[3].rsplit(" ", 1)[0] + " other", base[3] + " more"
    texts = [None, "", " \n", "\t", "...!", *base, *near, base[1], base[1].upper(), base[2] + "\n" + base[1], "ß 漢字 é", "one"]
    out = [(i * 3 % 50, t, ("en", None, "fr")[i % 3], ("b", "a", None, "c")[i % 4]) for i, t in enumerate(texts)]
    return [*out, out[6], (None, base[1], "en", "a"), (None, None, None, None), (None, "only here", "en", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, []).limit(0)


def smallest(ids):
    return min((i for i in ids if i is not None), default=None)


def test_exact_duplicates(docs, rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    want = [(i, smallest(g), len(g), i == smallest(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert sorted(map(tuple, exact.exact_duplicates(docs).collect()), key=str) == sorted(want, key=str)


def test_trie_holds_every_key_whatever_the_order():
    rng = random.Random(1)
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(8))) for _ in range(500)]
    trie = exact.PatriciaTrie()
    for i, k in enumerate(keys):
        trie.insert(k, (i, 1))
    assert list(trie.items()) == [(k, (keys.index(k), keys.count(k))) for k in sorted(set(keys))]


def test_full_tries_are_written_out_in_parts(docs, monkeypatch):
    whole = sorted(exact.exact_duplicates(docs).collect(), key=str)
    monkeypatch.setattr(exact, "TRIE_BYTES", 10)
    columns = [[3, 3, 3, 4], [1, 1, 2, 0], [b"abc", b"abc", b"abd", b"abcd"], [5, 4, 1, 2], [1, 2, 1, 1]]
    import pyarrow as pa
    batch = pa.record_batch([pa.array(c) for c in columns], names=list("lhtic"))
    parts = list(exact._combine([batch], ordered=True))
    assert [[(k[16:], o) for k, o in p] for p in parts] == [[(b"abc", (4, 3))], [(b"abd", (1, 1))], [(b"abcd", (2, 1))]]
    assert sorted(exact.exact_duplicates(docs).collect(), key=str) == whole


def plain_simhash(text):
    words = [w for w in SPACE.split("".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(marks, most):
    root = list(range(len(marks)))
    for i, x in enumerate(marks):
        for j in range(i):
            if (x ^ marks[j]).bit_count() <= most:
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    return root


def test_near_duplicates(docs, rows):
    marks = [plain_simhash(t) for _, t, *_ in rows]
    root = plain_components(marks, 4)
    want = [(rows[k][0], marks[k], smallest([r[0] for r, x in zip(rows, root, strict=True) if x == root[k]])) for k in range(len(rows))]
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))


@pytest.mark.parametrize("cell_rows", [16_384, 40])
def test_links_reach_every_close_pair(spark, monkeypatch, cell_rows):
    """Random fingerprints around a few centres, so that some differ in exactly 4 and 5 bits, with small cells too."""
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    marks = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(8))) for c in centres for _ in range(12)})
    signed = [(x - 2**64 if x >= 2**63 else x,) for x in marks]
    found = simhash.links(spark.createDataFrame(signed, "fingerprint long"), 4).collect()
    root = {x: x for (x,) in signed}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x
    for r in found:
        root[top(r.a)] = top(r.b)
    want = plain_components(marks, 4)
    got = [top(x) for (x,) in signed]
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


@pytest.mark.parametrize("most", [1, 4, 7])
def test_thresholds_add_up(most):
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (500, 64))
    for n in (500, 10**9):
        parts = simhash.plan_parts(n, (bits.T @ bits) * (n / 500), most)
        used = sum(p.threshold + 1 for p in parts)
        assert used == most + 1, "thresholds -1 of unused parts add nothing"
        assert len({b for p in parts for b in p.bits}) == sum(len(p.bits) for p in parts)


ITEMS = [(1, "red1 green2 blue3"), (2, "red1 green2"), (3, None), (4, ""), (12, " ".join(f"w{i}" for i in range(20))),
         (10, " ".join(f"w{i}" for i in range(4, 18))), (7, "w1 w2 w3"), (7, "é-É")]


def plain_hits(text, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    words, hit, names = cut(text), set(), set()
    for item, t in items:
        w = cut(t)
        for window in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= {*range(at, at + len(window))}
                    names.add(str(item))
    return len(words), sorted(hit), sorted(names)


@pytest.mark.parametrize("block_chars", [8_000_000, 60])
def test_benchmark_hits(spark, docs, rows, monkeypatch, block_chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    long = " ".join(f"W{i}," for i in range(20))
    more = [(100, long, "en", "a"), (101, "x " * 50 + long[4:] + " RED1 green2 blue3", "en", "a"), (102, "w1 w2 w3 w4 é É", "en", "a")]
    more += [(200 + k, " ".join(rng.choice(["w1", "w2", "w3", "red1", "green2", "blue3", "no"]) for _ in range(40)), "en", "a") for k in range(20)]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    both = docs.unionByName(frame(spark, more))
    got = [(r.doc_id, r.n_words, sorted(r.hits), r["items"]) for r in decontaminate.benchmark_hits(both, benchmark).collect()]
    want = [(i, *plain_hits(t, ITEMS)) for i, t, *_ in [*rows, *more]]
    assert sorted(got, key=str) == sorted(want, key=str)
    clean = decontaminate.decontaminate(both, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not n_hit or 20 * len(n_hit) < n for _, n, n_hit, _ in want)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_text_encoder_equals_the_tokenizer(tokenizer_path):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from tokenizers import Tokenizer

    whole, fast = Tokenizer.from_file(tokenizer_path), tokens.TextEncoder(tokenizer_path)
    piece = st.sampled_from(["don't", "'s", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\xa0", "\u3000", "a", "Bc", "é", "e\u0301", "²", "12", "_", ".", "漢", "δx", "<|endoftext|>", "ſ"])

    @settings(max_examples=600, deadline=None)
    @given(st.lists(st.one_of(piece, st.text(max_size=3)), max_size=12).map("".join))
    def check(text):
        text = text.encode("utf-8", "replace").decode()
        assert np.frombuffer(fast.encode(text), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids

    check()


def test_token_shards_round_trip(docs, rows, tokenizer_path, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    want = {}
    for i, t, *_ in rows:
        want.setdefault(i, []).append([*whole.encode(t or "", add_special_tokens=False).ids, 2])
    manifest = tokens.write_token_shards(docs, tokenizer_path, str(tmp_path / "ids"), 2)
    listed = tokens.read_token_shards(manifest).collect()
    got, at = {}, 0
    for r in sorted(listed, key=lambda r: r.start):
        shard = tokens.Shard(r.path)
        ids = shard.ids(shard.part("records", r.record, 1)[0]).tolist()
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        got.setdefault(r.doc_id, []).append(ids)
        at += len(ids)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    order = [r.doc_id for r in sorted(listed, key=lambda r: r.start)]
    assert order == sorted(order, key=lambda i: (i is None, i or 0))
    found = [x.tolist() for r in manifest.collect() for x in tokens.Shard(r.path).find(9)]
    assert sorted(found) == sorted(want[9])
    assert not any(tokens.Shard(r.path).find(77_777) for r in manifest.collect())
    for doc_id, texts in want.items():
        assert sorted(x.tolist() for x in tokens.find_document(manifest, doc_id)) == sorted(texts)
    assert tokens.find_document(manifest, 77_777) == []


def test_a_damaged_index_is_noticed(tmp_path):
    path = str(tmp_path / "a.ids")
    doc_ids = [*range(0, 300, 3), 297, None, None]
    tokens.write_shard(path, doc_ids, [np.array([i], "<u2").tobytes() for i in range(len(doc_ids))], 2)
    shard = tokens.Shard(path)
    assert shard.indexed().tolist() == list(range(len(doc_ids)))
    assert [x.tolist() for x in shard.find(297)] == [[99], [100]] and [x.tolist() for x in shard.find(None)] == [[101], [102]]
    kind, at, size = shard.parts["seeds"]
    with open(path, "r+b") as f:
        f.seek(at)
        f.write(bytes(size * kind.itemsize))
    with pytest.raises(ValueError, match="misses documents"):
        tokens.Shard(path).indexed()


def test_shards_of_many_short_documents(spark, tokenizer_path, tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "SHARD_DOCUMENTS", 4)
    docs = spark.createDataFrame([(i, "") for i in range(10)], "doc_id long, text string").coalesce(1)
    manifest = tokens.write_token_shards(docs, tokenizer_path, str(tmp_path / "ids"), 2)
    assert manifest.count() >= 3 and tokens.read_token_shards(manifest).count() == 10


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
    seeds, slots = tokens.perfect_hash(keys)
    assert sorted(slots) == list(range(n)) and len(seeds) == n
    assert all(tokens.slot_of(seeds, k) == s for k, s in zip(keys, slots, strict=True))


def test_languages_are_learnt(spark, docs, empty):
    rng = random.Random(9)
    tongues = {"en": "the and with river green house", "de": "der und mit fluß grün häuser", "fr": "les et avec rivière verte maison"}
    made = [(i, " ".join(rng.choices(tongues[k].split(), k=12)), k, "a") for i in range(120) for k in tongues]
    model = language.train(frame(spark, [r for r in made if r[0] % 3]))
    held = frame(spark, [r for r in made if r[0] % 3 == 0])
    assert {(r.text_hash, r.lang_pred) for r in language.predict(held, model).collect()} == {
        (r.h, r.lang) for r in held.selectExpr("xxhash64(text) h", "lang").collect()}
    odd = language.predict(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    kept = language.keep_known_language(docs, model)
    assert kept.columns == docs.columns and kept.where("text is null or trim(text) in ('', '...!')").count() == 0
    assert {r.lang_pred for r in language.predict(docs, language.train(empty)).collect()} == {"und"}


def test_budgets_fill_up_to_three_epochs():
    got = mixing.budgets([("a", 10), ("b", 1000), (None, 100)])
    assert got["a"] == 30 and sum(got.values()) == pytest.approx(1110)
    assert got["b"] / got[None] == pytest.approx(2) or got[None] == 300
    assert mixing.budgets([]) == {} and mixing.budgets([("a", 0)]) == {"a": 0}


def test_long_benchmark_passages_are_cut_out(spark):
    """Words of the item are numbered, so that each place is known. All texts are made up."""
    item, other = " ".join(f"Q{i}" for i in range(40)), lambda n, c: " ".join(f"{c}{i}" for i in range(n))
    inside = f"{other(500, 'a')} -- Q3, " + "; ".join(f"q{i}" for i in range(4, 20)) + f"! {other(500, 'b')}"
    rows = [(1, inside, "en", "s"), (1, inside, "en", "s"), (2, other(9, "c") + " " + item, "en", "s"), (3, other(30, "d"), "en", "s"), (4, None, None, None)]
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    got = decontaminate.remove_passages(frame(spark, rows), benchmark)
    assert got.columns == frame(spark, rows).columns
    short = f"{other(500, 'a')} -- ! {other(500, 'b')}"
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == [(1, short), (1, short), (3, rows[3][1]), (4, None)]
    assert {r.text for r in decontaminate.remove_passages(frame(spark, rows[:1]), benchmark, longest=17).collect()} == {inside}


def test_only_letters_make_a_language(spark):
    model = language.train(frame(spark, [(i, t, lang, None) for i in range(20) for t, lang in ((f"the cat {i}", "en"), (f"die Katze {i}", "de"))]))
    got = language.predict(frame(spark, [(1, "½", None, None), (2, "²² 12", None, None), (3, "the", None, None)]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "und", 2: "und", 3: "en"}


def test_every_label_is_learnt_from_different_texts(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(language, "fit_temperature", lambda model, rows: fitted.extend(rows))
    made = [(i, f"{chr(0x4e00 + n) * 5} {i}", f"l{n}", None) for n in range(320) for i in range(2)]
    copies = [(i, "one text", "often", None) for i in range(900)] + [(i, f"word{i}", "often", None) for i in range(40)]
    model = language.train(frame(spark, made + copies), fit_rows=20, epochs=1)
    assert len(model.languages) == 321
    assert 5 * len(fitted) < 320 * 2 + 60


def test_mix_meets_its_targets(spark, docs, rows):
    quality = spark.createDataFrame([(3, 2.0), (3, 1.0), (6, None), (9, -1.0)], "doc_id long, weight double")
    got = mixing.mix(docs, quality)
    first = sorted(map(tuple, got.collect()), key=str)
    assert first == sorted(map(tuple, mixing.mix(docs.repartition(7), quality).collect()), key=str)
    assert len(first) == len(rows)
    assert sorted(r.size for r in got.collect()) == sorted(len([w for w in SPACE.split(t or "") if w]) for _, t, *_ in rows)
    assert all(r.taken <= 3 * r["size"] for r in got.collect())
    by_source = got.groupBy("source_size", "target").sum("taken").collect()
    assert all(abs(r["sum(taken)"] - r.target) <= 1 for r in by_source)
    mixed = mixing.mixed_corpus(docs, quality)
    assert mixed.columns == docs.columns
    texts = {(r.doc_id, r.text, r.source) for r in docs.collect()}
    assert all((r.doc_id, r.text, r.source) in texts for r in mixed.collect())  # whole documents of their own source
    sizes = {r.source: (r.target, r.most) for r in got.groupBy("source", "target").agg({"size": "max"}).toDF("source", "target", "most").collect()}
    words = dict.fromkeys(sizes, 0)
    for r in mixed.collect():
        words[r.source] += len([w for w in SPACE.split(r.text or "") if w])
    assert all(abs(words[name] - target) <= most / 2 + 1 for name, (target, most) in sizes.items())


def test_mix_keeps_sources_of_equal_texts_apart(spark):
    got = mixing.mixed_corpus(frame(spark, [(1, "a b c d", None, "s1"), (1, "a b c d", None, "s2"), (2, "x y", None, "s1")]), weights=(1.0,)).collect()
    assert {r.source for r in got if r.doc_id == 1} == {"s1", "s2"}


def test_repeated_lines(spark, docs, rows):
    texts = ["a\nb\nc\nd", "x\na\n b \nc\ny", "b\nc\nd\nz", "a\nb", "k\nk\nk\nk\nk\nk\nk", None, "", "a\nb\nc"]
    rng = random.Random(4)
    texts += ["\n".join(rng.choice("pqrs") for _ in range(rng.randrange(12))) for _ in range(40)]
    made = [(i, t, "en", "a") for i, t in enumerate(texts)]
    seen, want = {}, {}
    for i, t, *_ in made:
        own = [x.strip(" ") for x in t.split("\n")] if t is not None else []
        gone = set()
        for at in range(len(own) - 2):
            first = seen.setdefault(tuple(own[at:at + 3]), (i, at))
            if first[0] != i or at - first[1] >= 3:
                gone |= {at, at + 1, at + 2}
        want[i] = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone)
    got = lines.drop_repeated_lines(frame(spark, made))
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert lines.drop_repeated_lines(docs).count() == len(rows)


def test_repeated_single_lines_and_pairs(spark):
    line, pair, han = "subscribe to our weekly letter today", "read it now\nor never again", "請訂閱我們每週的電子報"
    texts = [f"{line}\nred\n\n{pair}\n{han}", line, f"blue\n {line} \ngreen\nred\n\nblue", f"{pair}\nblue", f"or never again\nblue\n{han}", f"new words stand in here\n{line}\n{line}"]
    got = lines.drop_repeated_lines(frame(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {
        0: (texts[0], 0), 1: ("", 1), 2: ("blue\ngreen\nred\n\nblue", 1), 3: ("blue", 2), 4: ("or never again\nblue", 1), 5: ("new words stand in here", 2)}


def test_repeated_passages(spark, docs, rows):
    rng = random.Random(6)
    shared = prose(rng, 55)
    made = [(i, prose(rng, 80), "en", "a") for i in range(30)]
    made += [(100 + i, f"{prose(rng, 5 + i)} {shared} {prose(rng, 9)} ñandú", "en", "a") for i in range(12)]
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(frame(spark, made)).collect()}
    text = {r[0]: r[1] for r in made}
    assert all(got[i].text == text[i] and not got[i].removed for i in [*range(30), 100])
    for i in range(101, 112):
        left, full = got[i].text.split(), text[i].split()
        assert len(full) - len(left) >= 30 and left[:5] == full[:5] and left[-5:] == full[-5:]
        data = text[i].encode()
        assert all(data[r.start:r.stop].decode().strip() in shared for r in got[i].removed)
    out = substrings.drop_repeated_passages(docs)
    assert sorted(out.columns) == sorted(docs.columns) and out.count() == len(rows)


@pytest.mark.parametrize("first, last", [(0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x61, 0x7A)])
def test_repeated_passages_without_spaces(spark, first, last):
    """Random characters, made up for the test: Chinese, Japanese, Thai, and Latin letters as in encoded data."""
    rng = random.Random(first)
    write = lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))
    shared = write(3000 if first < 128 else 200)
    texts = [shared, shared, write(90) + shared + write(90), write(300), write(8)]
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(frame(spark, [(i, t, "xx", "a") for i, t in enumerate(texts)])).collect()}
    assert [got[i].text for i in (0, 1, 3, 4)] == [shared, "", *texts[3:]]
    left = got[2].text
    assert left.startswith(texts[2][:90]) and left.endswith(texts[2][-90:]) and len(left) < 180 + 100


def test_licences(spark, docs, rows):
    mit = "  The MIT Licence (MIT)\n\nCopyright (c) 2020 A. Person\n\n" + licences.PERMISSION.replace(", ", ",\n")
    made = [(1, mit, "en", "a"), (2, "text\n* Released under the MIT licence\nmore\nLicensed under CC BY-NC 4.0", "en", "a"), (3, mit + " x", "en", "a")]
    known = licences.known_licences(spark)
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(frame(spark, made), known).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["CC-BY-NC-4.0", "MIT"]), 3: (None, [])}
    assert licences.scan_licences(docs, known).count() == len(rows)


def test_standard_licences_are_known_however_wrapped(spark):
    own = "Copyright 2021 A. Person\n\n"
    texts = [("MIT", own + licences.PERMISSION), *((k, own + t) for k, t in licences.standard_texts())]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {k for k, _ in texts}
    texts = [(k, t.replace("[yyyy] [name of copyright owner]", "2021 A. Person").replace("the University nor", "A. Person nor")) for k, t in texts]
    texts += [(k, re.sub(r"(?<=[a-zA-Z,]) (?=copyright (?!\(c\)))", "\n", t, flags=re.I)) for k, t in texts]
    got = licences.scan_licences(frame(spark, [(i, t, "en", "a") for i, (_, t) in enumerate(texts)]), licences.known_licences(spark))
    assert {r.doc_id: r.licence for r in got.collect()} == {i: k for i, (k, _) in enumerate(texts)}


def test_urls(spark):
    urls = {"http://A.example.org/es/1": "example.org/es/", "https://example.org/en/12?x#y": "example.org/en/1", "http://b.org/": "org/",
            "http://b.org": None, "http://notexample.org/es/": "org/", "x://c.com/de/1": "com/de/", "c.com/de/1": None, None: None, "": None,
            "http://c.net/a?b://d": None}
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.url: r for r in hosts.judge_urls(pages).collect()}
    assert {u: r.rule for u, r in got.items()} == urls
    assert (got["http://A.example.org/es/1"].host, got["http://c.net/a?b://d"].path, got[None].host) == ("a.example.org", "/a", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())


def test_reputation_follows_outcomes_and_neighbours(spark):
    made = [("good.x.net", False)] * 50 + [("bad.x.net", True)] * 50 + [("new.x.net", None), ("one.bad.net", True), ("far.org", None)]
    made += [(f"h{i}.bad.net", True) for i in range(30)]
    got = {r.host: r for r in hosts.host_reputation(spark.createDataFrame(made, "host string, bad boolean")).collect()}
    assert got["bad.x.net"].bad_share > 0.9 > 0.1 > got["good.x.net"].bad_share
    assert got["good.x.net"].bad_share < got["new.x.net"].bad_share < got["one.bad.net"].bad_share
    assert got["new.x.net"].doubt > got["bad.x.net"].doubt


@pytest.mark.parametrize("others", [0, 40])
def test_hosts_are_not_blocked_for_a_stranger(spark, others):
    made = [("a.co.kr", True)] * 1000 + [("b.co.kr", None), ("www.a.co.kr", None), ("kr", None), ("", None)]
    made += [(f"h{i}.net", False) for i in range(others)] + [(f"h{i}.spam.net", True) for i in range(others)] + [("new.spam.net", None)]
    got = {r.host: r.bad_share - 2 * r.doubt for r in hosts.host_reputation(spark.createDataFrame(made, "host string, bad boolean")).collect()}
    assert len(got) == 6 + 2 * others
    assert got["a.co.kr"] > 0.5 > max(got["b.co.kr"], got["kr"], got[""])
    assert (got["new.spam.net"] > 0.5) == bool(others)


def test_empty_tables(spark, empty, tokenizer_path):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    known = licences.known_licences(spark)
    results = [exact.exact_duplicates(empty), simhash.near_duplicates(empty), simhash.drop_near_duplicates(empty),
               decontaminate.benchmark_hits(empty, benchmark), mixing.mix(empty), mixing.mixed_corpus(empty), lines.drop_repeated_lines(empty),
               substrings.drop_repeated_passages(empty), licences.scan_licences(empty, known), tokens.tokenized(empty, tokenizer_path),
               hosts.judge_urls(spark.createDataFrame([], "page_id long, url string"))]
    assert [r.count() for r in results] == [0] * len(results)
