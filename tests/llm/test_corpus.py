"""The corpus operators against brute-force versions on small rows made up for the test."""

import hashlib
import random
import zlib
from itertools import pairwise

import numpy as np
import pytest

import corpus_pipeline
from epipanel.llm import decontamination, language, near_duplicates, packing, queries, records, repeats, tokens, topk, warc, webtext
from epipanel.session import ensure_workers_import_package

DOCS = "doc_id long, text string, note string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared, base = prose(60), draw.choices(words, k=120)
    rows = [(i, prose(draw.randint(1, 150)), "x") for i in range(30)]
    rows += [(100 + i, f"{prose(20)} {shared} {prose(20)}", "x") for i in range(3)]
    for i in range(6):
        near = list(base)
        near[draw.randrange(120)] = f"new{i}"
        rows.append((200 + i, " ".join(near), None))
    # Odd rows: null and empty texts, one letter, no letters, a run of one letter, a repeated row, spaces alone.
    rows += [(300, None, "x"), (301, "", "x"), (302, "a", "x"), (303, "12 ..", "x"), (304, "a" * 900, "x"), rows[0], (305, " \n ", "x"), (None, "no id", "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    ensure_workers_import_package(spark)
    return spark.createDataFrame(texts, DOCS)


def by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, tuple(map(str, row))))


@pytest.mark.parametrize("crowd", [repeats.CROWD, 0])
def test_repeated_strings_match_brute_force(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "VARIANTS", min(crowd, repeats.VARIANTS))
    raw = [(i, (text or "").encode()) for i, text, _ in texts]
    seen = {}
    for _, data in raw:
        for at in range(len(data) - 199):
            seen[data[at : at + 200]] = seen.get(data[at : at + 200], 0) + 1
    expected = []
    for i, data in raw:
        cut = {at + j for at in range(len(data) - 199) if seen[data[at : at + 200]] > 1 for j in range(200)}
        kept = bytes(b for j, b in enumerate(data) if j not in cut)
        expected.append((i, len(data), len(cut), sum(j - 1 not in cut for j in cut), hashlib.sha256(kept).hexdigest()))
    found = repeats.describe_repeats(docs).drop("removed").collect()
    assert by_id(map(tuple, found)) == by_id(expected)
    assert sum(row[2] for row in expected) > 1000


def test_spans_do_not_grow_with_repeated_rows(spark):
    ensure_workers_import_package(spark)
    text = "".join(random.Random(3).choices("abcdefgh ", k=900))
    sizes = []
    for copies in (2, 40):
        rows = spark.createDataFrame([(1, text)] * copies, "key long, text string")
        (found,) = repeats.repeated_spans(rows).collect()
        assert repeats.merge_spans(found.spans) == [(0, 900)]
        sizes.append(len(found.spans))
    assert sizes[0] == sizes[1]


def test_a_line_in_many_contexts_is_not_sorted_in_one_place(spark, monkeypatch):
    ensure_workers_import_package(spark)
    draw = random.Random(7)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    line, longer = letters(150), letters(230)
    texts = [letters(200) + (longer if i % 10 == 0 else line) + letters(200) for i in range(300)]
    sort_groups = repeats._sort_groups

    def sort_small_groups(batches):
        held = list(batches)
        grams = [gram for batch in held for gram in batch.column("gram").to_pylist()]
        assert max(map(grams.count, set(grams)), default=0) < 100
        yield from sort_groups(iter(held))

    monkeypatch.setattr(repeats, "_sort_groups", sort_small_groups)
    monkeypatch.setattr(repeats, "CROWD", 20, raising=False)
    monkeypatch.setattr(repeats, "VARIANTS", 10, raising=False)
    found = repeats.describe_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == 300
    for row in found:
        # Next to the line, two texts can agree by chance for a few letters more.
        spans = [(span.start, span.end) for span in row.removed]
        assert len(spans) == (row.doc_id % 10 == 0)
        assert all(190 < start <= 200 and 430 <= end < 440 for start, end in spans)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text, _ in texts:
        words = (text or "").lower().split()
        sets[i] = frozenset(pairwise(words)) if len(words) > 1 else frozenset(words)
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs, words=2).where("doc_id is not null").collect()
    assert {row.doc_id: row.component_id for row in found} == group
    assert all(row.kept == (row.doc_id == row.component_id) and row.n_shingles == len(sets[row.doc_id]) for row in found)
    assert len(set(group.values())) < len(group)


def test_small_sets_with_a_larger_union_are_linked(spark):
    ensure_workers_import_package(spark)
    rows = []
    for n in range(12):
        # 32 and 31 words with 28 in common: exactly 80 per cent of 35.
        words = [f"w{n}x{i}" for i in range(35)]
        rows += [(2 * n, " ".join(words[:32])), (2 * n + 1, " ".join(words[:28] + words[32:]))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    assert {row.doc_id: row.component_id for row in found} == {i: i - i % 2 for i in range(24)}


def test_one_row_of_a_group_is_kept_whatever_the_ids(spark):
    ensure_workers_import_package(spark)
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    # Copies without an id, near copies that all lack one, and an id on two unlike texts of which one is a copy.
    rows = [(1, a), (None, a), (None, f"{a} more"), (None, b), (None, f"{b} more"), (2, c), (3, f"{c} more"), (3, d), (3, d)]
    kept = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert by_id((row.doc_id, row.text.split()[0]) for row in kept) == [(1, "a0"), (2, "c0"), (3, "d0"), (None, "b0")]


def test_benchmark_windows_and_blocks_agree(spark, docs, texts):
    passage = " ".join(next(text for i, text, _ in texts if i == 100).split()[5:30])
    shouted = "".join(c.upper() if c.isascii() else c for c in passage)
    items = spark.createDataFrame([("q1", shouted), ("q2", "a"), ("q3", None)], "item_id string, text string")
    one = decontamination.find_benchmark_text(docs, items).select("doc_id", "n_words", "n_hit", "items")
    many = decontamination.find_benchmark_text(docs, items, broadcast_bytes=40).select("doc_id", "n_words", "n_hit", "items")
    found = {row.doc_id: row for row in one.collect()}
    assert found[100].n_hit >= 25 and "q1" in found[100]["items"]
    assert found[302]["items"] == ["q2"] and found[300].n_words == 0
    assert by_id(map(tuple, one.collect())) == by_id(map(tuple, many.collect()))


def test_records_and_packing_keep_every_token(docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file(queries.BYTE_TOKENIZER)
    plain = Tokenizer.from_file(path)
    rows = records.encoded_table(docs, str(tmp_path / "records"), path).orderBy("start").collect()
    ids = {i: plain.encode(text or "", add_special_tokens=False).ids + [2] for i, text, _ in texts}
    assert len(rows) == len(texts)
    assert all(row.ids_crc32 == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids[row.doc_id])) for row in rows)
    assert all(b.start == a.start + a.n_tokens for a, b in pairwise(rows))
    packed = packing.pack_pieces(packing.pieces_of(docs, path, capacity=64), capacity=64).collect()
    assert sum(row.length for row in packed) == sum(len(ids[i]) for i, _, _ in texts)
    bins = {}
    for row in packed:
        bins.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in bins.values():
        places.sort()
        assert places[0][0] == 0 and all(b[0] == sum(a) for a, b in pairwise(places)) and sum(places[-1]) <= 64


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_special_token_strings_are_encoded_as_the_tokenizer_does(name):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file(name)
    # Texts made up for the test.
    texts = ["One text.<|endoftext|>Another one", "no token", "", "<|endoftext|>"]
    data = [text.encode() for text in texts]
    ids, first = tokens.WordEncoder(path).encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    plain = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in pairwise(first)] == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_damaged_record_is_refused():
    record = bytearray(records.frame(b"payload"))
    assert records.unframe(bytes(record)) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError):
        records.unframe(bytes(record))


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a/x", "<p>é</p>"), (1, "http://b", "<p>é</p>"), (2, None, None), (4, "http://c", "z")], "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    captures = warc.assemble_captures(warc.read_records(warc.write_archives(pages, folder), folder))
    found = {row.page_id: row for row in warc.page_captures(captures).collect()}
    assert {i: (row.record_type, row.refers_to, row.payload_bytes) for i, row in found.items()} == {1: ("response", None, 9), 2: ("response", None, 0), 3: ("revisit", 1, 9), 4: ("response", None, 1)}
    assert found[3].payload_digest == warc.digest_text("<p>é</p>".encode())


def test_addresses_that_are_not_well_formed_are_archived(spark, tmp_path):
    ensure_workers_import_package(spark)
    # Made-up addresses that a URL parser refuses or reads in its own way.
    urls = ["http://a\u2100b/x y", "http://[::1/", "no address", "", None, "http://ok/p?q=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "concat('<p>', page_id) AS html")
    files = warc.write_archives(pages, str(tmp_path / "odd-addresses"))
    found = warc.page_captures(warc.assemble_captures(warc.read_records(files, str(tmp_path / "odd-addresses"), with_payload=False)))
    assert sorted(row.page_id for row in found.collect()) == list(range(len(urls)))


@pytest.mark.parametrize("text", ["12 ½", "²", "Ⅷ", " _ ", "", None])
def test_texts_without_a_letter_have_no_language(text):
    known = language.Compressors({"en": b"the cat sat on the mat " * 40, "de": b"die katze sitzt auf der matte " * 40})
    assert known.classify(text) == ("und", 0.0)
    assert known.classify("the cat ½")[0] in {"en", "de"}


def test_page_text_leaves_furniture_out():
    page = "<nav><a href=x>Home</a></nav><article><h1>Tea &amp; cake</h1><p>A  short\nline.<p>More</article><div class=comments><p>I disagree.</div><footer>c"
    assert webtext.main_text(page, webtext.train_block_tree()) == "Tea & cake\n\nA short line.\n\nMore"
    assert webtext.main_text(None, webtext.train_block_tree()) == ""


@pytest.mark.parametrize("name", ["has-sidebar", "layout-with-sidebar", "sidebar-left"])
def test_a_wrapper_named_for_its_sidebar_keeps_the_article(name):
    page = f"<body><div class='{name}'><div class=sidebar><p>Links</div><article><h1>Tea</h1><p>A short line.</article><div class=comments><article><p>I disagree.</article></div></div>"
    assert webtext.main_text(page, webtext.train_block_tree()) == "Tea\n\nA short line."


@pytest.mark.parametrize("end", ["</head><body>", "<body>", ""])
def test_a_head_without_end_tag_does_not_take_the_page(end):
    page = f"<html><head id=header><meta charset=utf-8><title>Tea | Site</title><style>p {{}}</style>{end}<article><h1>Tea</h1><p>A short line.</article>"
    assert webtext.main_text(page, webtext.train_block_tree()) == "Tea\n\nA short line."


def test_top_k_matches_full_scan(spark):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(60)] + [(60, None), (61, [float("nan")] * 6), (62, [0.5] * 6), (63, [0.5] * 6)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {row.vec_id: row.vector for row in vectors.collect()}
    found = topk.exact_top_k(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    for query in range(0, 60, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        assert [(-row.score, row.vec_id) for row in sorted(found, key=lambda r: r["rank"]) if row.query_id == query] == scores[:5]


def test_language_is_learned_on_other_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    samples = language.language_samples(docs.where(~language.held_out()))
    found = language.classify_language(docs.where(language.held_out()).select("text", "lang"), samples).collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.95 * len(found)
    assert language.Compressors(samples).classify("12 ..") == ("und", 0.0)


def test_documents_without_any_language_label_are_kept(spark):
    ensure_workers_import_package(spark)
    docs = spark.createDataFrame([(1, "Some text", None), (2, "12 ..", None), (3, "é", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 3}


def test_steps_keep_columns_whose_names_they_use_themselves(spark):
    ensure_workers_import_package(spark)
    passage = "the quiet river bends past the old mill and the long stone wall before it meets the wide grey sea " * 3
    rows = [(i, f"{start} {passage}{end}", "en", i, i + 10, i + 20, i + 30) for i, (start, end) in enumerate([("one morning", "at noon"), ("some say that", "in winter")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _row int, _spans int, score int, rejected int")
    others = [(row[0], *row[2:]) for row in rows]
    for step in (near_duplicates.keep_one_of_each_group, repeats.remove_repeats, lambda docs: corpus_pipeline.known_language(spark, docs, "")):
        found = step(docs)
        assert found.columns == docs.columns
        left = by_id(tuple(row) for row in found.drop("text").collect())
        assert left and set(left) <= set(others)
