"""Document operators against brute force, round trips and held-out labels, on small made-up rows with odd ones among them."""

import json
import os
import random
import re
import time
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tidemark.llm import copies, decontamination, languages, packing, page_text, pieces, quality, secret_scan, similarity
from tidemark.llm.components import components
from tidemark.llm.licenses import find_licences, fit as fit_licences
from tidemark.llm.units import UnitTable, flattened, unit_hashes

SCHEMA = "doc_id long, text string, lang string, source string, digest string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(20)]
    near = [b.replace(b.split()[30], "changed", 1) for b in base[:8]]
    chain = rng.choices(words, k=200)  # each text links with its neighbours in the chain only
    steps = [" ".join(chain[3 * k:3 * k + 100]) for k in range(20)]
    return [*base, *near, base[0].replace(" ", "  \n"), base[0], None, "", " \t\n", "one", "one two", "ONE two", " ".join(rng.choices(words, k=9000)), *steps]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 5 else i, t, "en", f"s{i % 2}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(4)


def rows_of(texts):
    own = [(None if i == 5 else i, t) for i, t in enumerate(texts)]
    return [*own, own[1]]


def order(i):
    return float("inf") if i is None else i


@pytest.mark.parametrize("digest", [copies.sha256, lambda b: bytes([len(b) % 3])])
def test_copies_go_on_from_an_earlier_run(spark, tmp_path, digest):
    """Two tables, one after the other, give what they give together; the same table twice changes nothing."""
    first, second = [(1, "a b"), (2, "ab"), (3, "abcd"), (4, None), (5, "xyz")], [(6, "a  b"), (7, "q"), (8, ""), (9, "x y z"), (0, "abcd")]
    tables = []
    for name, rows in (("one day", first), ("next day", second)):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / name))
        tables.append(spark.read.parquet(str(tmp_path / name)))

    def found(docs, folder):
        return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in copies.find_copies(docs, str(tmp_path / folder), digest).collect()}

    early = found(tables[0], "state")
    assert early == found(tables[0], "state") == found(tables[0], "alone")
    late, together = found(tables[1], "state"), found(spark.read.parquet(str(tmp_path / "one day"), str(tmp_path / "next day")), "together")
    assert late == {i: together[i] for i, _ in second} and late[6] == (6, 3, True) and late[8] == (4, 2, False)
    assert found(tables[0], "state") == {i: together[i] for i, _ in first}


@pytest.mark.parametrize("digest", [copies.sha256, lambda b: bytes([len(b) % 3])])
def test_copies_match_grouping_by_text(docs, texts, tmp_path, digest):
    groups: dict = {}
    for i, t in rows_of(texts):
        groups.setdefault(re.sub(r"[ \t-\r]", "", t or ""), []).append((-len(t or ""), order(i), i))
    expected = sorted((order(i), order(min(g)[2]), len(g)) for g in groups.values() for *_, i in g)
    found = copies.find_copies(docs, str(tmp_path), digest).collect()
    assert sorted((order(r.doc_id), order(r.keep_id), r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_without_copies_keeps_columns(docs, texts, tmp_path):
    kept = copies.without_copies(docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(r"[ \t-\r]", "", t or "") for t in texts})


@pytest.mark.parametrize("block_tokens, meeting_sets", [(500_000, 4_000), (100, 2)])
def test_similar_documents_match_all_pairs(docs, texts, tmp_path, block_tokens, meeting_sets):
    rows, sets = rows_of(texts), []
    for _, t in rows:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(rows)))
    links = [[j for j in range(len(rows)) if i != j and a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j])] for i, a in enumerate(sets)]
    for _ in rows:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
    least = {r: min(order(rows[i][0]) for i in range(len(rows)) if root[i] == r) for r in set(root)}
    expected = sorted((order(rows[i][0]), len(sets[i]), len(links[i]), least[root[i]]) for i in range(len(rows)))
    found = similarity.similar_documents(docs, str(tmp_path), block_tokens=block_tokens, meeting_sets=meeting_sets).collect()
    assert sorted((order(r.doc_id), r.n_shingles, r.n_links, order(r.component_id)) for r in found) == expected


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(9, 10)])
def test_linked_sets_share_a_signature(threshold):
    rng, sign = np.random.default_rng(0), similarity.Signatures(threshold)
    for _ in range(300):
        a = np.unique(rng.integers(0, 2**63, size=rng.integers(5, 400)).astype(np.uint64))
        gone = rng.integers(0, max(1, int(len(a) * float(1 - threshold))) + 1)
        b = np.unique(np.concatenate([a[gone:], rng.integers(0, 2**63, size=rng.integers(0, 3)).astype(np.uint64)]))
        both = len(np.intersect1d(a, b))
        if not np.array_equal(a, b) and Fraction(both, len(a) + len(b) - both) >= threshold:
            assert np.intersect1d(sign.of(a), sign.of(b)).size
            first, other = dict(sign.sketches(a)), dict(sign.sketches(b))
            assert any(sum(x != y for x, y in zip(first[at], other[at])) <= sign.differ(at) for at in first.keys() & other.keys())


def test_a_shared_passage_does_not_make_a_family():
    """Sets that have a quarter of their n-grams in common agree in too few bytes to go on."""
    rng, sign = np.random.default_rng(1), similarity.Signatures(Fraction(4, 5))
    passage = rng.integers(0, 2**63, size=100).astype(np.uint64)
    sets = [np.unique(np.append(passage, rng.integers(0, 2**63, size=300).astype(np.uint64))) for _ in range(50)]
    at = sign.sketches(sets[0])[0][0]
    rows = np.array([np.frombuffer(dict(sign.sketches(s))[at], np.uint8) for s in sets])
    assert not list(similarity.alike(rows, sign.differ(at)))
    rows[7] = rows[3]
    assert [(i, list(near)) for i, near in similarity.alike(rows, sign.differ(at))] == [(3, [7])]


def test_components_of_a_long_chain(spark, tmp_path):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(edges, str(tmp_path)).collect()}
    assert found == {i: 0 for i in range(41)} | {98: 98, 99: 98}


def test_benchmark_words_match_window_search(spark, docs, texts, tmp_path):
    items = [("a", " ".join(texts[2].split()[5:30])), ("b", "one TWO"), ("c", None), ("d", "")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for i, t in items:
        w = re.findall("[a-z0-9]+", (t or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    expected = []
    for i, t in rows_of(texts):
        w, hit, found = re.findall("[a-z0-9]+", (t or "").lower()), set(), set()
        for k in range(len(w)):
            for own, names in windows.items():
                if tuple(w[k:k + len(own)]) == own:
                    hit.update(range(k, k + len(own)))
                    found |= names
        expected.append((order(i), len(w), len(hit), tuple(sorted(found))))
    for size in (200_000, 10):
        rows = decontamination.find_benchmark_words(docs, bench, str(tmp_path), block_words=size).collect()
        assert sorted((order(r.doc_id), r.n_words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in rows) == sorted(expected)
    left = {r.doc_id: r.text for r in decontamination.without_benchmark_passages(docs, bench, str(tmp_path)).collect()}
    assert left[2].split() == texts[2].split()[:5] + texts[2].split()[30:] and left[3] == texts[3] and 34 not in left


def test_packed_ids_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 256, 257, 3000):
        for most in (1, 9, 50_257, 2**60, 2**64 - 1):
            ids = rng.integers(0, most, size=n, dtype=np.uint64, endpoint=True)
            ids[::3] %= np.uint64(3)
            words, offsets = packing.pack(ids)
            assert np.array_equal(packing.unpack(words), ids)
            assert np.array_equal(packing.unpack_range(words, offsets, n // 3, n), ids[n // 3:])


def test_token_files_match_the_library(docs, texts, tmp_path):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    packing.write_token_files(docs, str(tmp_path / "ids"), tokenizer("byte_bpe_50k.json"), 2)
    at, expected = 0, []
    for i, t in sorted(rows_of(texts), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((order(i), at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    found = packing.read_token_files(docs.sparkSession, str(tmp_path / "ids")).collect()
    assert sorted((order(r.doc_id), r.start, r.n_tokens, r.ids_crc32) for r in found) == sorted(expected)


@pytest.mark.parametrize("n", [1, 2, 40, 58])
def test_few_packed_ids_come_back(n):
    assert np.array_equal(packing.unpack(packing.pack(np.arange(n))[0]), np.arange(n))


def test_words_beside_punctuation_are_encoded_once():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        rules = f.read()
    library, rng = Tokenizer.from_str(rules), random.Random(4)
    seen: list[str] = []
    encode = packing._encoder(library)
    table = UnitTable(lambda units: (seen.extend(units), encode(units))[1], cut=packing._cut(json.loads(rules)))
    table.ids(pa.array(["The word, the word. the word! (word) word;\nword\n"]))
    assert sorted(seen) == sorted(["The", " word", ",", " the", ".", "!", " (", "word", ")", ";", "\n"])
    parts = ["a", "The", "s", "t", "ll", "'", "’", "-", ".", "<", "|", "<|endoftext|>", "\n", "\n\n", " ", "  ", "\t", "\r\n", "7", "ö", "×", "÷", "Ω", "\u0301", "\x85", "\xa0", "\u3000", "中", "д", "\u0482", "²"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(20_000)]
    flat, sizes = table.ids(pa.array(texts))
    assert [x.tolist() for x in np.split(flat, np.cumsum(sizes)[:-1])] == [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)]


def test_plain_words_skip_the_pattern_split():
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    words = [" the", "Word", " unhyphenated", "s", " Zyzzyva", " the"]
    expected = [x.ids for x in library.encode_batch_fast(words, add_special_tokens=False)]
    encode = packing._encoder(library)
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex("."), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False)])  # would spell words letter by letter
    flat, start, size = encode(words)
    assert [flat[a:a + n].tolist() for a, n in zip(start, size)] == expected


def test_workers_keep_their_units_between_tasks(spark):
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast({"rules": f.read()})

    def known(batches):
        table = packing._library(shared)
        before = table.count
        for batch in batches:
            table.ids(batch["text"])
        yield pa.RecordBatch.from_pydict({"before": pa.array([before], pa.int64())})
    tasks = 4 * spark.sparkContext.defaultParallelism
    rows = spark.range(0, tasks, 1, tasks).selectExpr("concat('text ', id) AS text").mapInArrow(known, "before long").collect()
    assert max(r.before for r in rows) > 0


def test_units_are_found_by_their_bytes_alone():
    rng = random.Random(5)
    units = sorted({"".join(rng.choices("abc", k=k % 200 + 1)) for k in range(3000)})
    hashes = []
    for order in (units, units[::-1]):
        data, offsets = np.frombuffer("".join(order).encode(), np.uint8), np.cumsum([0, *map(len, order)])
        hashes.append(dict(zip(order, unit_hashes(data, offsets[:-1], offsets[1:]).tolist())))
    assert hashes[0] == hashes[1] and len(set(hashes[0].values())) == len(units)


def test_long_units_do_not_fill_the_table():
    table = UnitTable(lambda units: flattened([[len(u)] * len(u) for u in units]), most=100)
    for k in range(50):
        flat, sizes = table.ids(pa.array([chr(97 + k % 26) * (500 + k), "b"]))
        assert flat.tolist() == [500 + k] * (500 + k) + [1] and sizes.tolist() == [500 + k, 1]
        assert len(table.flat) < 2000


def test_units_that_meet_in_the_table_keep_their_ids():
    table = UnitTable(encode=None)
    hashes = np.concatenate([(np.arange(1, 301, dtype=np.uint64) << np.uint64(40)) + np.uint64((1 << 20) - 1), np.random.default_rng(2).integers(1 << 41, 1 << 63, 60_000, np.uint64)])
    for own in np.array_split(np.arange(len(hashes)), 7):
        table.add(hashes[own], own, np.arange(len(own)), np.ones(len(own), np.int64))
    at = table._places(hashes)
    assert np.array_equal(table.flat[table.start[at]], np.arange(len(hashes))) and (table.size[at] == 1).all()
    assert not table.hashes[table._places(np.array([(1 << 39) + (1 << 20) - 1], np.uint64))].any()


def test_piece_ids_match_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for r in pieces.encode(docs, pieces.load(tokenizer("piece_bpe_32k.model")), most=50, decoded=True).collect():
        assert r.piece_ids == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_lattice_finds_the_best_score(spark):
    table = [("<0x%02X>" % b, 0.0, "byte") for b in range(256)] + [("a", -3.0, "text"), ("b", -3.0, "text"), ("ab", -4.5, "text"), ("aba", -5.2, "text"), ("▁a", -2.5, "text")]
    model = pieces.Model(*map(list, zip(*table)), False)
    rule, words = pieces.Segmenter(model), ["ab", "abab", "ababa", " aba", "é", "abéa"]
    found = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()
    assert {r.word: r.ids for r in found} == {w: rule.ids(w) for w in words}
    assert rule.ids("abab") == [259, 257] and rule.ids("é") == [0xC3, 0xA9]


def test_secrets_alone_and_linked(spark, tmp_path):
    # All credentials here are made up for the test.
    weak = "q7RtYp2LmZx9Kc4VbN8sWd3F"
    rows = [(1, 'é password = "abcdefgh1" x'), (2, "AKIA" + "B2" * 8 + " near " + weak), (3, weak), (4, None), (5, "token: short"), (6, "0123456789abcdef" * 3),
            (7, "AKIA" + "B2" * 8 + " far " * 200 + weak), (8, "password = secret : abcdefgh1")]
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()}
    assert found == {1: "assign:2:23", 2: "access:0:20,linked:26:50", 3: "", 4: "", 5: "", 6: "hex:0:48", 7: "access:0:20", 8: ""}


def test_secrets_in_endpoints(spark, tmp_path):
    # All credentials here are made up for the test.
    weak = "q7RtYp2LmZx9Kc4VbN8sWd3F"
    rows = {f"postgres://app:{weak}@db.example.com/x": "linked:15:39", f"redis://:{weak}@db.example.com": "linked:9:33", f"https://a.example.com/x?sig={weak}": "linked:28:52",
            f"https://a.example.com/{weak}/x": "", f"https://a.example.com:8080/{weak}/@x": ""}
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), str(tmp_path)).collect()
    assert [r.spans for r in sorted(found)] == list(rows.values())


@pytest.mark.parametrize("times", [1, 20, 60, 200])
def test_long_secrets_are_linked_on_both_sides(spark, tmp_path, times):
    # All credentials here are made up for the test.
    weak, access = "q7RtYp2LmZx9Kc4VbN8sWd3F" * times, "AKIA" + "B2" * 8
    rows = [(0, f"{weak} {access}"), (1, f"{access} {weak}"), (2, weak + " " * 400 + access), (3, weak + " " * 401 + access)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert [len(r.linked) for r in sorted(found)] == [1, 1, 1, 0]


def plain_secrets(text: str, scope: int = secret_scan.SCOPE) -> str:
    """All spans by a plain loop over the patterns, every candidate against every other span."""
    spans = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(secret_scan.BASE.items())
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    partners = [(a, b) for a, _, b, kind in spans if kind == "access"] + [m.span() for m in re.finditer(secret_scan.ENDPOINT, text)]
    known = [(a, b) for a, _, b, _ in spans]
    for m in re.finditer(secret_scan.ENDPOINT, text):
        host = m.start() + len(re.match(secret_scan.BEFORE_HOST, m[0])[0])
        known.append((host, host + len(re.match(r"[^?#]*", text[host:m.end()])[0])))
    for m in re.finditer(secret_scan.CANDIDATE, text):
        a, b = m.span()
        if not any(x < b and y > a for x, y in known) and any(x - b <= scope and a - y <= scope for x, y in partners):
            spans.append((a, len(secret_scan.BASE), b, "linked"))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def test_secrets_equal_a_plain_search(spark, tmp_path):
    # All credentials here are made up for the test.
    rng = random.Random(5)
    weak = "q7RtYp2LmZx9Kc4VbN8sWd3F"
    parts = ["é", "word", "\n", weak, weak + "==", "AKIA" + "B2" * 8, "AKIAB2", "0123456789abcdef" * 2, "0123abc", "token: abcdefgh1", 'api_key="x"', f"password={weak}",
             f"https://a.example.com/x?sig={weak}", f"redis://:{weak}@db.example.com", f"https://a.example.com/{weak}", " " * 150]
    texts = [" ".join(rng.choices(parts, k=rng.choice([1, 5, 40, 600]))) for _ in range(60)]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path)).collect()
    assert [r.spans for r in sorted(found)] == [plain_secrets(t) for t in texts]


def test_many_secrets_in_one_text(spark, tmp_path):
    # All credentials here are made up for the test.
    text = " ".join(f"token={i:08d} q7RtYp2LmZx9Kc4V{i:06d} AKIA{i:016d}" for i in range(30_000))
    begun = time.monotonic()
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), str(tmp_path)).first()
    assert (len(found.assign), len(found.access), len(found.linked)) == (30_000, 30_000, 30_000)
    assert time.monotonic() - begun < 60


def test_language_quality_and_licences_on_labelled_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    model = languages.fit(docs.where("doc_id % 5 <> 0"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !?", None)], "doc_id long, text string, lang string")
    found = languages.predict(docs.where("doc_id % 5 = 0").select("doc_id", "text", "lang").unionByName(odd), model, ["doc_id", "lang"]).toPandas()
    assert set(found.lang_pred[found.doc_id < 0]) == {"und"}
    own = found[found.doc_id >= 0]
    assert (own.lang == own.lang_pred).mean() > 0.97

    labels = spark.read.parquet(sf001 + "/labels.parquet")
    scored = quality.assess(docs, labels.where("doc_id % 3 <> 0"), str(tmp_path)).join(labels.where("doc_id % 3 = 0").withColumnRenamed("quality", "label"), "doc_id").toPandas()
    assert ((scored.quality >= 0.5) == (scored.label == 1)).mean() > 0.93



def test_every_licence_line_is_found(spark, sf001):
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    model = fit_licences(spark, docs)
    family = {"Apache License": "Apache", "MIT License": "MIT", "GNU General": "GPL", "CC BY-NC": "CC-BY-NC", "All rights reserved": "All rights reserved"}
    wanted = sorted((r.doc_id, i, f) for r in docs.where("text is not null").collect() for i, line in enumerate(r.text.split("\n")) for k, f in family.items() if k in line)
    assert sorted((r.doc_id, r.position, r.family) for r in find_licences(docs, model).collect()) == wanted

    lines = {"// SPDX-License-Identifier: MIT": ["MIT"], "# SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache", "MIT"], "Released under CC0": ["CC0"],
             "Copyright 2020 A. Writer. All rights reserved. SPDX-License-Identifier: ISC": ["All rights reserved", "ISC"], "Komm doch bitte mit": [],
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": ["ISC"],
             "Permission is hereby granted, free of charge, to any person obtaining a copy": ["MIT"]}
    found = find_licences(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), model).collect()
    assert [sorted(r.family for r in found if r.doc_id == i) for i in range(len(lines))] == list(lines.values())


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>t</title><script>var a="<p>x</p>"</script></head><body><nav><a>menu one two three</a></nav>
      <div class="ad">buy this now</div><article><h1>Head &amp; tail</h1><p>First  <a href="/">linked</a><br>words<p>Second</p>
      <aside>see also</aside><ul><li>item</ul></article><section id="comments"><p>reader says much</p></section><footer>&copy; us</footer>"""
    costs = page_text.Costs({}, frozenset())
    assert page_text.main_text(page, costs) == "Head & tail\nFirst linked words\nSecond\nitem"
    assert page_text.main_text(None, costs) == page_text.main_text("", costs) == page_text.main_text("<p></p>", costs) == ""


@pytest.mark.parametrize("page", [
    "<div class='elementor-widget-container'><article>{}</article></div>", "<div class='content-sidebar-wrap'><main>{}</main><div class='sidebar'>see also</div></div>",
    "<form id='page'><div>{}</div></form>", "<div class='content-sidebar-wrap'><div>{}</div><div class='sidebar'>see also</div></div>",
    "<article>{}</article><div id='comments'><article>" + "reader says much " * 9 + "</article></div>"])
def test_wrappers_of_the_content_are_no_asides(page):
    own = "The long story of the page has many more words than all that stands around it, and it goes on for some time until it ends here with a last word."
    assert page_text.main_text("<nav>menu one two</nav>" + page.format(own) + "<footer>us</footer>", page_text.Costs({}, frozenset())) == own


def test_content_in_many_widgets():
    texts = [f"This is part {i} of the story" for i in range(5)]
    page = "".join(f"<div class='elementor-widget-container'><p>{t}</p></div>" for t in texts)
    assert page_text.main_text(page, page_text.Costs({}, frozenset())) == "\n".join(texts)


def test_short_first_and_last_blocks_of_an_article_stay():
    page = "<div class='top'>Buy</div><article class='post x'><h1 class='t1'>Rain</h1><div class='b2'><p class='c'>It rained all day in the north.</p></div><p class='end'>Fin</p></article>"
    assert page_text.main_text(page, page_text.Costs({"div class": 5.0}, frozenset())).endswith("Rain\nIt rained all day in the north.\nFin")


@pytest.mark.parametrize("part", ["<a ", "<div>", "<!", "<div class=x><p>w", "</p>", "<a title='"])
def test_a_broken_long_page_takes_seconds(part):
    began = time.monotonic()
    page_text.main_text("<p>one two three</p>" + part * (1_000_000 // len(part)), page_text.Costs({}, frozenset()))
    assert time.monotonic() - began < 20


def test_languages_survive_a_text_with_many_copies(spark):
    """Made-up words of three languages, a fifth of each held out, and one text of the first repeated 5,000 times."""
    rng = random.Random(4)
    stems = {"aa": "kalo mira teno suli".split(), "bb": "wrüst grönd schpat".split(), "cc": "qué llaño iñero".split()}
    texts = [(k, " ".join(rng.choice(s) + rng.choice(["", "s", "n"]) for _ in range(20))) for k, s in stems.items() for _ in range(60)]
    train = spark.createDataFrame(texts[::2] + [texts[0]] * 5000, "lang string, text string").repartition(4)
    found = languages.predict(spark.createDataFrame(texts[1::2], "lang string, text string"), languages.fit(train, sample=60), ["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)


def test_quality_ignores_columns_with_its_own_names(spark, tmp_path):
    docs = spark.createDataFrame([(i, "some words here " * (i % 7), "s", "en", "clash", 1) for i in range(40)], "doc_id long, text string, source string, lang string, label string, quality int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert quality.assess(docs, labels, str(tmp_path)).count() == 40
    assert quality.good_documents(docs, labels, str(tmp_path / "b")).columns == docs.columns
