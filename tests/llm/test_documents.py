"""Operators on documents against plain versions of what they compute."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from changeloom.llm import (exact_copies, jaccard_join, language_id, packing, quality_rules, repeated_passages,
                            source_mix, token_files)
from changeloom.llm.tokens import END_ID, vocabulary_path
from changeloom.session import fresh_path
from tests.llm import plain
from tests.llm.rows import SCHEMA, documents, repeated


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark, rows):
    return spark.createDataFrame(repeated(rows), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def token_ids(rows):
    vocabulary = Tokenizer.from_file(vocabulary_path())
    return {r[0]: vocabulary.encode(r[1] or "", add_special_tokens=False).ids + [END_ID] for r in rows}


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_copies(odd, rows):
    found = exact_copies.find_copies(odd).collect()
    assert Counter(map(tuple, found)) == plain.copies([r[:2] for r in repeated(rows)])


def test_texts_that_share_a_hash_are_no_copies(odd, rows):
    weak = lambda text: F.length(text) % 3
    found = exact_copies.find_copies(odd, hashed=weak).collect()
    assert Counter(map(tuple, found)) == plain.copies([r[:2] for r in repeated(rows)])


def test_one_row_of_each_text_stays(odd, rows):
    left = exact_copies.drop_copies(odd)
    assert left.columns == odd.columns
    kept = Counter({k[0]: n for k, n in plain.copies([r[:2] for r in repeated(rows)]).items() if k[3]})
    assert Counter(r.doc_id for r in left.collect()) == kept


def test_repeated_passages(docs, rows):
    found = sorted(tuple(r)[:4] for r in repeated_passages.remove_repeats(docs).collect())
    assert found == plain.without_repeats([r[:2] for r in rows])
    assert sum(r[2] for r in found) > 500


def test_repeated_rows_lose_their_passages(odd, rows):
    found = repeated_passages.remove_repeats(odd).collect()
    assert len(found) == len(repeated(rows))
    again = [r for r in found if r.doc_id == rows[21][0]]
    assert len(again) == 2 and (again[0].n_words < 20 or max(r.n_removed for r in again) == again[0].n_words)


def test_similar_documents(docs, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs).collect()}
    assert found == plain.similar_groups([r[:2] for r in rows])


def test_large_classes_are_compared_in_parts(docs, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART", 100)
    found = {r.doc_id: r.component_id for r in jaccard_join.join_similar(docs).collect()}
    assert found == {i: g for i, (_, g) in plain.similar_groups([r[:2] for r in rows]).items()}


def test_quality_measures(odd, rows):
    judged, ledger = quality_rules.add_ledger(odd)
    assert judged.columns[:-1] == odd.columns and ledger == "ledger_"
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in judged.select("text", f"{ledger}.*").collect():
        passes = not r.failed & quality_rules.policy_bits(quality_rules.POLICIES["base"])
        assert (*[r[n] for n in names], not passes) == plain.measure(r.text)


def test_what_each_rule_removes(spark):
    failed = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failed long")
    found = {r.rule: (r.n_failed, r.n_alone) for r in quality_rules.ablation(failed, "base").collect()}
    assert found == {"few_words": (2, 1), "repeated_words": (3, 2)}


def test_source_targets_and_positions(docs, rows):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(plain.words(r[1]))
    wanted, taken = plain.targets(sizes), defaultdict(int)
    for r in source_mix.plan_mix(docs).select("source", "mix_.*").collect():
        assert r.target == pytest.approx(wanted[r.source]) and 0 <= r.taken <= 2 * r.size
        assert all(0 <= p.position <= 1 for p in r.passes) and sum(p.words for p in r.passes) == r.taken
        taken[r.source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in wanted)
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(plain.words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_positions_follow_demand_in_every_phase(docs, rows):
    given = lambda time, phases: sum(h * min(max(time * len(phases) - i, 0), 1) for i, h in enumerate(phases)) / sum(phases)
    passes = defaultdict(list)
    for r in source_mix.plan_mix(docs).select("source", "mix_.*").collect():
        passes[r.source] += [(p.position, p.words, round(r.target)) for p in r.passes]
    third = set()
    for i, source in enumerate(sorted(passes, key=lambda s: (s is None, s))):
        before = 0
        for position, words, target in sorted(passes[source]):
            assert given(position, source_mix.PHASES[i % 3]) == pytest.approx(before / target)
            third.add((i % 3, int(position * 3)))
            before += words
    assert len(third) == 9


def test_token_files(spark, docs, rows):
    path, ids, start = fresh_path(spark, "tokens"), token_ids(rows), 0
    token_files.write_token_files(docs, path, files=3)
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), crc(ids[r.doc_id]))
        start += r.n_tokens


def test_a_damaged_record_is_an_error():
    record = bytearray(token_files.frame(memoryview(b"abcd")))
    assert bytes(token_files.unframe(bytes(record))) == b"abcd"
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_files.unframe(bytes(record))


def test_packed_pieces_hold_every_id_once(docs, rows):
    ids, parts, places = token_ids(rows), defaultdict(int), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == crc(piece) and bytes(r.ids) == struct.pack(f"<{len(piece)}I", *piece)
        parts[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert parts == {i: len(x) for i, x in ids.items()}
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= packing.CAPACITY


def test_sequences_follow_the_order_of_written_documents(spark):
    path = fresh_path(spark, "ordered")
    texts = [(i, f"word{i} " * (5 + 3 * i)) for i in range(400)]
    spark.createDataFrame(texts, "doc_id long, text string").repartitionByRange(4, "doc_id").sortWithinPartitions(
        "doc_id").write.parquet(path)
    tokens, places = defaultdict(int), defaultdict(int)
    for r in corpus_pipeline.pack(spark, spark.read.parquet(path), path).collect():
        tokens[r.sequence_id] += r.length
        places[r.sequence_id] += r.length * r.doc_id
    means = [places[s] / tokens[s] for s in sorted(tokens)]
    assert len(means) > 100 and means == sorted(means)


def test_rare_letter_sequences_stay_in_large_models(spark):
    table = spark.createDataFrame([("xx", "ab " * 200_000), ("xx", "zq")], "lang string, text string")
    model = language_id.fit_languages(table)["xx"]
    assert set(model.codes[-1]) == set(language_id.sequences(["ab", "zq"])[0])
    assert {ord(c) for c in "abzq"} < set(model.codes[0].tolist())


def test_languages_of_unseen_texts(spark):
    draw = random.Random(3)
    parts = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"]}
    word = lambda lang: "".join(draw.choices(parts[lang], k=3))
    texts = [(i, " ".join(word(lang) for _ in range(8)), lang) for i in range(60) for lang in parts]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    models = language_id.fit_languages(table.where("doc_id < 40"))
    by_text = {t: lang for _, t, lang in texts}
    found = language_id.predict(table.where("doc_id >= 40"), models, id="text").collect()
    assert all(r.lang_pred == by_text[r.text] and 0.5 < r.score <= 1 and r.known for r in found)
    other = spark.createDataFrame([(1, None), (2, "12 -- 3"), (3, "zzqx wvvq " * 50)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.predict(other, models).collect()}
    assert found[1].lang_pred == found[2].lang_pred == "und" and not found[3].known


def test_empty_tables(spark, empty):
    assert exact_copies.find_copies(empty).count() == exact_copies.drop_copies(empty).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == jaccard_join.join_similar(empty).count() == 0
    assert source_mix.mix_documents(empty).count() == quality_rules.keep_good(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert language_id.predict(empty, language_id.fit_languages(empty)).count() == 0
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(empty, path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_repeated_rows_and_missing_ids_do_no_harm(spark, odd, rows):
    n = len(repeated(rows))
    assert jaccard_join.join_similar(odd).count() == n
    assert source_mix.plan_mix(odd).count() == n
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(odd, path)
    assert token_files.read_token_files(spark, path).count() == n
    left = jaccard_join.keep_one_of_each(odd)
    assert left.columns == odd.columns and left.where("doc_id IS NULL").count() == 1


def test_words_that_a_polynomial_confuses_stay_apart(spark):
    """Two made-up words of 1,024 letters whose digit sums agree in every base that is a power of two modulo 2^64."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    rows = [(1, " ".join([one] * 30)), (2, " ".join([other] * 30)), (3, f"{one} b c d e"), (4, f"{other} b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in jaccard_join.join_similar(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4}
    kept = sorted(tuple(r)[:4] for r in repeated_passages.remove_repeats(docs).collect())
    assert kept == plain.without_repeats(rows)
    mixed = " ".join([one, "x", "y", "z", "w", other, "x", "y", "z", "w"])
    judged, ledger = quality_rules.add_ledger(spark.createDataFrame([(mixed,)], "text string"))
    assert judged.first()[ledger].n_repeat_words == 0 == plain.measure(mixed)[4]


def test_letters_beyond_16_bits_and_languages_of_one_letter(spark):
    known = spark.createDataFrame([("zh", "\U00020000\U00020001 \U00020000" * 9), ("a", "a"), ("en", "the quick brown fox " * 5)],
                                  "lang string, text string")
    texts = ["a\U00020000b", "\U00010000", "\U00020000\U00020001", "a", "aaaa a", "fox", "1 2", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in language_id.predict(docs, language_id.fit_languages(known)).collect()}
    assert [found[i].lang_pred for i in (2, 3, 5, 6, 7)] == ["zh", "a", "en", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_word_length_counts_only_where_spaces_part_words(spark):
    rows = [("这是中文" * 8 + " ") * 12, ("ภาษา" * 8 + " ") * 12, ("abcdefghij" * 4 + " ") * 12]
    rows = [" ".join(w + str(i) for i, w in enumerate(t.split())) for t in rows]
    kept = quality_rules.keep_good(spark.createDataFrame([(t,) for t in rows], "text string"))
    assert {r.text for r in kept.collect()} == set(rows[:2])


def test_the_mix_takes_any_column_names(spark, rows):
    own = spark.createDataFrame([(*r[:2], r[3], 1, 2, 3) for r in rows], "doc_id long, text string, source string, of int, _block int, _b int")
    mixed = source_mix.mix_documents(own)
    assert mixed.columns == own.columns and mixed.count() > 0
