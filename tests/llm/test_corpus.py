"""Corpus operators against brute force, round trips and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuekit.llm import copies, fingerprints, language, neardup, packing, pitmanyor, prefixbpe, quality, tokencounts, toxicity, wordtokens
from valuekit.llm.textscan import span_hashes, word_spans
from valuekit.llm.wordtokens import tokenizer_file, word_tokens

SCHEMA = "doc_id long, text string, score string, block int"
ODD = [
    (1, None), (2, ""), (3, "One two three four five six."), (4, "one two three four five six."), (None, "one two"),
    (5, " \n\t "), (6, "x" * 50_000), (7, "a b " * 5_000), (7, "a b " * 5_000), (8, "É é İ ß ﬁ 12"), (9, "a b"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns named like those that operators add."""
    return spark.createDataFrame([(i, t, "mine", 1) for i, t in ODD], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(x: int) -> int:
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
                links[i] += 1
                links[j] += 1
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[find(k)] = min(i, least.get(find(k), i))
    return sorted(((i, len(sets[k]), least.get(find(k)), links[k]) for k, (i, _) in enumerate(rows)), key=repr)


def test_near_copies_match_brute_force(spark, odd):
    draw = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    rows = list(ODD)
    for i in range(100, 350):
        words = base[:]
        for _ in range(draw.randrange(6)):
            words[draw.randrange(120)] = draw.choice(["red", "blue", f"q{draw.randrange(999)}"])
        rows.append((i if i % 9 else None, " ".join(words[draw.randrange(8) :])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n, percent in ((4, 85), (5, 80)):
        got = sorted(map(tuple, neardup.near_copies(docs, n=n, percent=percent).collect()), key=repr)
        assert got == components(rows, n, percent)
    assert neardup.near_copies(odd.limit(0)).count() == 0


def test_one_near_copy_stays_without_ids(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(1, a), (None, a + " x"), (None, b), (None, b + " x"), (None, b + " y"), (None, c), (None, None)]
    got = neardup.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in got) == [(0, "-"), (0, "b"), (0, "c"), (1, "a")]


def test_exact_copies(spark, odd):
    got = copies.exact_copies(odd, keep="largest").collect()
    assert len(got) == len(ODD)
    best = {r.text_sha256: r.keep_id for r in got}
    sizes = {}
    for i, text in ODD:
        sizes.setdefault(lower(text), []).append(i)
    assert sorted((r.keep_id is None, r.group_size) for r in got if r.kept) == sorted(
        (all(i is None for i in ids), len(ids)) for ids in sizes.values()
    )
    assert len(best) == len(sizes)
    stay = copies.without_copies(odd, keep="largest")
    assert stay.columns == odd.columns
    assert sorted(lower(r.text) for r in stay.collect()) == sorted(sizes)
    assert copies.exact_copies(odd.limit(0)).count() == copies.without_copies(odd.limit(0)).count() == 0


def test_texts_with_the_same_ends(spark):
    """Texts made up for the test: equal but for the middle or the case of A to Z, and one with a malformed byte."""
    a, b = (("Start " * 20 + middle + " end" * 20).encode() for middle in ("one", "two"))
    texts = [a, b, a.upper(), None, b"", b"x\xff", "x\ufffd".encode(), b"alone", b"twice", b"twice", "\u00c9".encode(), "\u00e9".encode()]
    docs = spark.createDataFrame([(i if i != 7 else None, t) for i, t in enumerate(texts)] + [(8, b"twice")], "doc_id long, bytes binary")
    docs = docs.selectExpr("doc_id", "cast(bytes AS string) AS text")
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies.exact_copies(docs).collect())
    assert got == [
        (-1, None, 1, True), (0, 0, 2, True), (1, 1, 1, True), (2, 0, 2, False), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 2, True),
        (6, 5, 2, False), (8, 8, 3, False), (8, 8, 3, True), (9, 8, 3, False), (10, 10, 1, True), (11, 11, 1, True),
    ]


def test_texts_without_copies_do_not_move(spark, odd):
    plan = copies.exact_copies(odd)._jdf.queryExecution().executedPlan().toString()
    assert "norm" in plan and "LeftSemi" in plan
    assert not any("Exchange" in line and "norm" in line for line in plan.split("LeftSemi")[1].splitlines())


def test_exact_copies_match_sql(spark, sf0001):
    import duckdb

    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
    want = duckdb.sql(copies.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, copies.exact_copies_of_documents(spark, sf0001).collect())) == sorted(want)


def test_packing_holds_every_token(spark, odd):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(odd, path).collect()
    encode = word_tokens(path).tokenizer.encode
    want = []
    for i, text in ODD:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want += [(i, a // 4096, a, zlib.crc32(ids[a : a + 4096].tobytes())) for a in range(0, len(ids), 4096)]
    assert sorted([(r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows], key=repr) == sorted(want, key=repr)
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 4096
    assert packing.pack_documents(odd.limit(0), path).count() == 0


def test_words_are_forgotten_but_for_the_empty_one(monkeypatch):
    monkeypatch.setattr(wordtokens, "REMEMBERED_BYTES", 3 * wordtokens.WORD_BYTES)
    tokens = wordtokens.WordTokens(tokenizer_file("word_bpe_49k.json"))
    for text in ["one two three four", "five six", "", " seven  eight\n\nnine ", "ten  eleven", "two "]:
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(2).integers(1, 77, 400)
    bins, _ = packing.best_fit(lengths, np.array([100.0, 3.0, 6000.0]), np.ones(3), rule)
    for k in set(bins):
        own = lengths[bins == k]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 6000


def test_bpe_round_trip_and_edits(spark, odd):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    bpe = prefixbpe.prefix_bpe(path)
    plain = tiktoken.Encoding("test", pat_str=prefixbpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    both = prefixbpe.decode_texts(prefixbpe.encode_texts(odd, path), path).collect()
    assert sorted(bytes(r.decoded) for r in both) == sorted((t or "").encode() for _, t in ODD)
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choice(["the", "ing", " ", "  ", "\n", "é", "'s", "12", "--", "\t", "."]) for _ in range(20))
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == plain.encode_ordinary(text)
        piece = "".join(draw.choice("abcdeinrst") for _ in range(30)).encode()
        encoding = prefixbpe.PrefixEncoding(bpe, piece)
        encoding.replace(4, 7, b"xy")
        encoding.append(b"end")
        assert encoding.tokens() == bpe.merged(piece[:4] + b"xy" + piece[7:] + b"end")


def test_separators_across_blocks(spark, tmp_path):
    draw = np.random.default_rng(1)
    want = []
    for name in "ab":
        tokens = draw.integers(1, 9, 500).astype("<u2")
        tokens[draw.random(500) < 0.05] = 0
        tokens.tofile(tmp_path / f"{name}.bin")
        ends = [*np.flatnonzero(tokens == 0).tolist(), *([500] if tokens[-1] else [])]
        want += [(name, k, b - a - 1) for k, (a, b) in enumerate(zip([-1, *ends], ends, strict=False))]
    (tmp_path / "empty.bin").touch()
    got = tokencounts.count_tokens(spark, str(tmp_path), 0, block_tokens=7).collect()
    assert sorted((os.path.basename(r.path)[0], r.document, r.n_tokens) for r in got) == sorted(want)


def test_fingerprints_add_up(spark, odd):
    rows = [(1, "a b\nc d e"), (2, "c d e\na b"), (3, "a b"), (4, "c d e"), (5, "a c")]
    lanes = fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    of = {r.doc_id: r.lanes for r in lanes.collect()}
    one = spark.createDataFrame([(of[1], of[3], of[4])], "whole array<long>, a array<long>, b array<long>")
    added, removed = one.select(
        fingerprints.with_paragraphs(F.col("a"), F.col("b")), fingerprints.without_paragraphs(F.col("whole"), F.col("a"))
    ).first()
    assert of[1] == of[2] == added and removed == of[4] != of[5]
    assert fingerprints.compare_with_edits(odd).count() == len(ODD)
    assert fingerprints.compare_with_edits(odd.limit(0)).count() == 0


def test_edits_match_plain_python(spark):
    """Uneven ids and rows without one; likeness is near the share of word pairs that two texts have in common."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    rows = [(i if i else 10**17, " ".join(draw.choices(words, k=draw.randrange(150, 600)))) for i in range(150)]
    rows += [(500, ""), (501, None), (502, "é😀x"), (503, "ab")]
    got = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    want = {i: (text, ordered[(at + 1) % len(ordered)][1]) for at, (i, text) in enumerate(ordered)}

    def shared(a: str, b: str) -> float:
        x, y = (Counter(zip(t.split(), t.split()[1:])) for t in (a, b))
        return 2 * sum((x & y).values()) / max(1, sum(x.values()) + sum(y.values()))

    off = []
    assert len(got) == len(rows)
    for r in got:
        text, following = want[r.doc_id]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
        if len(text) > 100 < len(following):
            off += [abs(r.near_edited - shared(text, edited)), abs(r.near_next - shared(text, following))]
    assert np.mean(off) < 0.08 and max(off) < 0.4


def test_language_model_counts_and_gain(spark, odd):
    scored = pitmanyor.score_texts(odd.withColumn("held", F.col("doc_id") == 9).fillna({"held": False}), "held").collect()
    assert len(scored) == len(ODD) and all(r.score <= 0 and np.isfinite(r.score) for r in scored)
    assert {r.doc_id: r.n_tokens for r in scored}[7] == 10_001
    assert len({r.score for r in scored if r.doc_id == 7}) == 1
    # Text in which each word decides the next: the model must use that on texts it has not seen.
    draw, rows = random.Random(4), []
    for i in range(300):
        k = draw.randrange(50)
        rows.append((i, " ".join(f"w{(k + j) % 50}" for j in range(40)), i % 5 == 0))
    got = pitmanyor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), "held").where("held_out")
    full, base = got.agg(F.sum("score"), F.sum("base_score")).first()
    assert full > base / 3


def test_base_scores_match_counts_with_dominant_words(spark):
    """One word makes up most of the training tokens, another most of the held-out ones."""
    rows = [(i, "The " * 400 + f"w{i % 7} end", False) for i in range(40)] + [(i, "only " * 300 + "the w1", True) for i in range(40, 60)]
    learned = Counter(w for _, text, held in rows if not held for w in [*lower(text).split(), "\n"])
    size, total = len(learned), sum(learned.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    for r in pitmanyor.score_texts(docs, "held").collect():
        tokens = [*lower(rows[r.doc_id][1]).split(), "\n"]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(tokens), total, sum(w in learned for w in tokens))
        assert r.base_score == pytest.approx(sum(np.log10((learned[w] + 1) / (total + size + 1)) for w in tokens))


def test_classifiers_on_held_out_labels(spark, sf001, odd):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = quality.quality_of_documents(spark, sf001).where("held_out").join(labels, "doc_id")
    assert good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    langs = language.languages_of_documents(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert langs.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    model = language.train_languages(docs)
    assert {r.text: r.lang_pred for r in language.identify_languages(odd, model, ["text"]).collect()}[None] == "und"
    assert quality.score_quality(odd, quality.train_quality(docs, labels), odd.columns, name="likely").count() == len(ODD)


def test_toxicity_chain_learns_from_earlier_category(spark):
    draw, rows, labels = random.Random(6), [], []
    for i in range(600):
        insult, threat = draw.random() < 0.3, draw.random() < 0.2
        words = [f"w{draw.randrange(400)}" for _ in range(30)] + ["insultword"] * insult + ["threatword"] * threat
        rows.append((i, " ".join(words)))
        labels.append((i, int(insult), int(insult and threat)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, insult int, severe int")
    chain = toxicity.train_toxicity(docs, known.where("doc_id % 3 > 0"), ["insult", "severe"])
    got = toxicity.score_toxicity(docs, chain, ["doc_id"]).join(known.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert ((got.p_insult > 0.5) == (got.insult == 1)).mean() > 0.97
    assert ((got.p_severe > 0.5) == (got.severe == 1)).mean() > 0.95


def test_words_and_hashes_keep_to_their_text():
    data = np.frombuffer(b"Ab cdab", dtype=np.uint8)
    starts, ends, words = word_spans(data, np.array([0, 5, 5, 7]))
    assert list(zip(starts.tolist(), ends.tolist(), strict=True)) == [(0, 2), (3, 5), (5, 7)] and words.tolist() == [0, 2, 2, 3]
    hashes = span_hashes(data, starts, ends)
    assert hashes[0] == hashes[2] != hashes[1]


def test_one_machine_for_each_pair_of_a_family(spark):
    """Three languages that share most of their words are one family; a fourth is far from them."""
    draw, rows = random.Random(8), []
    common = [f"{a}{b}a" for a in "bdfgklmn" for b in ("ol", "er", "it")]
    ends = {"aa": "ix", "ab": "oz", "ac": "uq", "zz": None}
    for i in range(801):
        lang = list(ends)[i % 4]
        words = [draw.choice(common) + ends[lang] * (draw.random() < 0.4) if ends[lang] else draw.choice("щжю") * 3 for _ in range(40)]
        rows.append((i, " ".join(words), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(docs.where("doc_id % 5 > 0"))
    assert model.families == [["aa", "ab", "ac"], ["zz"]] and len(model.bias) == 2 + 3
    found = language.identify_languages(docs.where("doc_id % 5 = 0"), model, ["lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and min(r.score for r in found) > language.LEAST_SCORE


def test_training_moves_no_text(spark, sf001, capsys):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    language.learnable_texts(docs, 600).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert language.train_languages(docs.limit(0)).families == []


def test_pipeline_stages_on_planted_documents(spark, tmp_path):
    """Good prose stays; texts without letters, junk, exact copies and near copies go. All documents are made up."""
    import corpus_pipeline

    draw = random.Random(12)
    words = {"en": ["the", "house", "of", "river", "green", "and", "walks", "slowly"], "de": ["das", "haus", "und", "fluss", "grün", "geht", "langsam", "über"]}
    prose = lambda lang, n=80: " ".join(draw.choice(words[lang]) + str(draw.randrange(30)) * (draw.random() < 0.3) for _ in range(n)) + "."
    rows = [(i, prose("en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(200)]
    rows += [(i, " ".join(draw.choice(["CLICK!!!", "$$$", "WIN>>>", "#1"]) for _ in range(60)) + " a", "en") for i in range(200, 300)]
    rows += [(300, "12 34 ... 56", None), (301, None, None), (302, "", "en")]
    rows += [(400 + i, rows[i][1].replace("a", "A", 1), rows[i][2]) for i in range(0, 20, 2)] + [(500 + i, rows[i][1] + " more", rows[i][2]) for i in range(21, 40, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'web' AS source", "length(text) AS n_chars", "0 AS score", "'x' AS lang_pred")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    copied = {400 + i for i in range(0, 20, 2)}
    assert packed == {i for i in range(200) if i >= 20 or i % 2} | copied
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
