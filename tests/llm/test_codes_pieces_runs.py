"""Vector codes, sentence pieces and periodic runs against plain versions on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from changeloom.llm import periodic_runs, sentence_pieces, vector_codes
from tests.llm.plain import words


def plain_codes(vectors, parts, entries, rounds, scale):
    """(codes, errors) of whole-number parts by comparing each with every entry."""
    found = np.floor(np.array(vectors, float) * scale).astype(np.int64)
    codes, errors = [], 0
    for points in np.split(found, parts, 1):
        book = points[:entries].copy()
        for turn in range(rounds + 1):
            away = ((points[:, None] - book) ** 2).sum(-1)
            nearest = away.argmin(1)
            for k in set(nearest.tolist()) if turn < rounds else ():
                book[k] = points[nearest == k].sum(0) // (nearest == k).sum()
        codes.append(nearest)
        errors = errors + away.min(1)
    return np.stack(codes, 1).tolist(), errors.tolist()


def test_vector_codes_equal_the_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 8)).round(3)
    vectors[100:300] = vectors[3]  # equal vectors, among the first entries too
    vectors[1] = vectors[0]
    rows = [(i, v.tolist(), "a" if i % 3 else None) for i, v in enumerate(vectors)]
    rows += [(-1, None, "x"), (-2, [1.0, None] * 4, "x"), (-3, [float("nan")] * 8, "x"), (-4, [float("inf")] * 8, "x"), (-5, [], "x")]
    df = spark.createDataFrame(rows, "id long, v array<double>, codes_of string").repartition(3)
    found, books = vector_codes.compress(df, "id", "v", ["codes_of"], parts=4, entries=5, rounds=4, scale=100)
    rows = sorted(found.collect())
    codes, errors = plain_codes(vectors, 4, 5, 4, 100)
    assert [r["codes"] for r in rows] == codes and [r["error"] for r in rows] == errors
    assert [r["codes_of"] for r in rows] == ["a" if i % 3 else None for i in range(700)]
    assert [b.shape for b in books] == [(5, 2)] * 4


def test_vector_codes_of_few_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    none, _ = vector_codes.compress(spark.createDataFrame([], schema))
    assert none.count() == 0 and none.columns == ["vec_id", "codes", "error"]
    same = spark.createDataFrame([(1, [0.5] * 8), (1, [0.5] * 8), (2, [3e7] * 8), (3, [1e30] * 8)], schema)
    found, _ = vector_codes.compress(same, entries=3, rounds=0)
    assert sorted(map(tuple, found.collect())) == [(1, [0] * 8, 0), (1, [0] * 8, 0), (2, [2] * 8, 0), (3, [2] * 8, None)]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 9)], schema))


def test_large_balls_are_owned_without_looking_at_points():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (6, 3))
    points = np.repeat(centres, 500, 0) + rng.integers(-3, 4, (3000, 3))
    tree = vector_codes.BallTree(points)
    balls, _, disputed, _ = tree.owners(centres)
    assert len(disputed) == 0 and len(balls) < 60 and (tree.end - tree.begin)[balls].sum() == 3000


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.VOCABULARY))


def test_pieces_equal_the_librarys(spark, library):
    rng = random.Random(3)
    coder = sentence_pieces.coder(sentence_pieces.vocabulary())
    pieces = list(coder.ids)
    texts = [None, "", " ", "\0", "▁", "a▁ b", " " * 50 + "x", "\n\n a\r\n", "é𠀀\U0001F600", "ab" * 5000, "中" * 3000, "a b"]
    for _ in range(1500):
        texts.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))))
        texts.append("".join(rng.choice("aeinrst  é中\n;)\r▁,.0") for _ in range(rng.randint(1, 40))))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, decoded_ids int")
    rows = sorted(sentence_pieces.decode_ids(sentence_pieces.encode_texts(df)).collect())
    expected = [library.encode(t or "", add_eos=True) for t in texts]
    assert [r["ids"] for r in rows] == expected
    assert [r["decoded"] for r in rows] == [library.decode(i) for i in expected]


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(4)
    coder = sentence_pieces.coder(sentence_pieces.vocabulary())
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(262), rng.randrange(32000)]) for _ in range(rng.randint(0, 6))]
        assert coder.decode(np.array(ids, int)) == library.decode(ids)


def plain_runs(words, shortest):
    """Every maximal stretch of each period, the least period of equal stretches."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            begin = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > begin and i + period - begin >= max(shortest, 2 * period):
                found.setdefault((begin, i + period - begin), period)
            i += i == begin
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_the_plain_ones(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a " * 11, "a\t" * 12, "x " + "a b c " * 5 + "a b y", "ab " * 30000]
    for _ in range(300):
        own = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 90))]
        at, period = rng.randrange(len(own)), rng.randint(1, 20)
        texts.append(" ".join(w if i < at else own[min(len(own) - 1, at + (i - at) % period)] for i, w in enumerate(own)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for shortest in (12, 4):
        for row in periodic_runs.collapse_runs(df, shortest=shortest).collect():
            own = words(texts[row["doc_id"]])
            runs = plain_runs(own, shortest) if len(own) < 1000 else [(0, len(own), 1)]
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert [tuple(r) for r in row["runs"]] == runs
            assert row["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_runs(docs).count() == 0
    assert sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs)).count() == 0
