"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from epipanel.llm import automata, collocations, queries
from epipanel.session import ensure_workers_import_package


def expected(rows, most, least):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, seen in counts.items():
        often = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= least}
        inside = Counter()
        for phrase, a in often.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    part = phrase[at : at + size]
                    inside[part] = max(inside[part], a)
        ranked = []
        for phrase, a in often.items():
            if inside[phrase] < a:
                cuts = [(1000 * a * words[lang] // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        result += [(lang, i, text.decode(), -a, l, r, words[lang], -score) for i, (score, a, text, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: skewed words, a repeated sentence, copies, odd white space and signs, null and empty texts, one long text.
    draw = random.Random(2)
    words = ["".join(draw.choices("abAé'$\x1c", k=draw.randint(1, 3))) for _ in range(60)]
    ends = [" "] * 12 + ["  ", "\t", ", ", ".\n", "\r\n", "!?", "\x0b", " ", "  "]
    prose = lambda n: "".join(draw.choice(words) + draw.choice(ends) for _ in range(n))
    found = [(draw.choice(["en", "de", None, "und"]), prose(draw.randint(1, 80))) for _ in range(200)]
    found += [("en", f"{prose(5)} Once upon a TIME there was {prose(3)}") for _ in range(30)]
    found += [("fr", "la la la la la la la la")] * 12 + [("en", None), (None, ""), ("it", " . "), ("de", prose(30_000))]
    return found


@pytest.mark.parametrize("held, range_bytes, most", [(1 << 22, 1 << 22, 2000), (500, 2000, 7)])
def test_phrases_match_plain_counting(spark, rows, monkeypatch, held, range_bytes, most):
    ensure_workers_import_package(spark)
    monkeypatch.setattr(collocations, "WORDS_HELD", held)
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, words long, phrase string").repartition(6)
    found = collocations.collocations(docs, most, 10)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, most, 10)


def test_large_counts_are_exact(spark, monkeypatch):
    a, n, l, r = 3 * 10**12, 9 * 10**14 + 7, 4 * 10**12 + 1, 5 * 10**12 + 3
    phrases = spark.createDataFrame([("en", 1, "a", l), ("en", 1, "b", r), ("en", 2, "a b", a)], "lang string, length int, phrase string, count long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_, **__: (phrases, spark.createDataFrame([("en", n)], "lang string, words long")))
    assert [row.score for row in collocations.collocations(phrases).collect()] == [1000 * a * n // (l * r)]


def test_empty_table(spark):
    ensure_workers_import_package(spark)
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_automata_add_up_and_share_states():
    draw = random.Random(4)
    shards = [Counter(tuple(draw.choices([b"a", b"b", b"cd", b"7"], k=3)) for _ in range(n)) for n in (1, 60, 200)]
    packed = [automata.build(sorted(shard.items())) for shard in shards]
    assert dict(automata.union(packed, 3)) == sum(shards, Counter())
    assert dict(automata.union(packed, 3, 5)) == {phrase: n for phrase, n in sum(shards, Counter()).items() if n >= 5}
    tails = automata.build([((first, b"x", b"y"), 4) for first in (b"a", b"b", b"c")])
    assert tails.count(b"\n") == 2


def test_whole_table(spark, sf0001):
    ensure_workers_import_package(spark)
    rows = [(row.lang, row.text) for row in queries.table(spark, sf0001, "documents").collect()]
    assert sorted(map(tuple, queries.strongest_phrases(spark, sf0001).collect())) == expected(rows, 2000, 100)
