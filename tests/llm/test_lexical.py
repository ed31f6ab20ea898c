"""Ranked search against scoring every document with every query."""

import math
import random
from collections import Counter

import pytest

from epipanel.llm import lexical, queries
from epipanel.session import ensure_workers_import_package

QUERIES = "item_id long, text string, score long, `row` string"
DOCS = "doc_id long, text string, n long, `query` string, bound string"


def expected(docs, items, k):
    """Scores of all pairs, by the formula."""
    counted = [(i, Counter(lexical.terms_of(text))) for i, text in docs]
    n_docs = sum(1 for _, counts in counted if counts)
    n_terms = sum(sum(counts.values()) for _, counts in counted)
    df = Counter(term for _, counts in counted for term in counts)
    rows = []
    for item, text in dict.fromkeys(items):
        found = []
        for i, counts in counted:
            norm = 100 - 25 + 25 * sum(counts.values()) * n_docs // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
                for term in lexical.terms_of(text)
                if term in counts
            )
            found += [(-score, i is None, i)] if score > 0 else []
        ranked = sorted(found, key=lambda row: (row[0], row[1], row[2] or 0))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(ranked[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: skewed words, copies, null, empty and very long texts, counts above 255, a document without an id.
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeé7", k=draw.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(400)], k=n))
    docs = [(i, prose(draw.randint(1, 200))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, " .,! "), (2003, f"{words[3]} " * 5000), (2004, prose(60_000)), (2004, docs[7][1]), (None, docs[7][1])]
    items = [(i, prose(draw.randint(1, 30)).upper()) for i in range(30)]
    items += [(40, docs[7][1]), (41, None), (42, ""), (43, "unheard-of"), (44, words[0]), (44, words[0]), (None, words[1]), (45, f"{words[3]} {words[3]}")]
    return docs, items


@pytest.mark.parametrize("k, query_block, first", [(5, 4096, 100), (20, 10, 1), (500, 4096, 1)])
def test_ranking_matches_all_scores(spark, texts, tmp_path, monkeypatch, k, query_block, first):
    ensure_workers_import_package(spark)
    monkeypatch.setattr(lexical, "FIRST_SCORES", first)
    docs, items = texts
    found = lexical.search(
        spark.createDataFrame([(*row, 1, "x", "y") for row in docs], DOCS).repartition(5),
        spark.createDataFrame([(*row, 1, "x") for row in items], QUERIES),
        str(tmp_path / "index"),
        k,
        query_block=query_block,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(docs, items, k), key=key)


def test_bounds_are_close_to_the_scores(spark, texts):
    docs, items = texts
    counted = [lexical.terms_of(text) for _, text in docs]
    frequency = Counter(term for terms in counted for term in set(terms))
    asked = lexical.Queries([Counter(lexical.terms_of(text)) for _, text in items], frequency, len(docs), sum(map(len, counted)))
    scores = bounds = 0
    for terms in filter(None, counted):
        cells = lexical.np.frombuffer(lexical.sketch(terms), "uint8")[None, :]
        exact = [asked.score(int(query), Counter(terms), len(terms)) for query in asked.asked]
        highest = asked.bounds(cells, [len(terms)])[0]
        assert (highest >= exact).all()
        scores, bounds = scores + sum(exact), bounds + int(highest.sum())
    assert bounds < 1.1 * scores


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, tmp_path, docs, items):
    ensure_workers_import_package(spark)
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), str(tmp_path / "index"))
    assert found.collect() == []


def test_whole_tables(spark, sf0001):
    ensure_workers_import_package(spark)
    read = lambda name, key: [(row[key], row["text"]) for row in queries.table(spark, sf0001, name).collect()]
    found = queries.ranked_documents(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == sorted(expected(read("documents", "doc_id"), read("benchmark", "item_id"), 20))
