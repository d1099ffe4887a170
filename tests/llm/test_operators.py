"""Operators on small rows built here, against brute force and exact round trips, with odd rows among them."""

import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cogspark.llm import (arrays, byte_bpe, chat, embedding_dedup, fingerprints, language, line_dedup, minhash_dedup, mixing,
                          queries)
from cogspark.llm.grouping import classes_by_buckets
from cogspark.llm.quality import QualityModel, good_line_chances
from cogspark.llm.stored import connected_components, free_name
from cogspark.llm.toxicity import ToxicityModel

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def public_encoding(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def merger(ranks):
    return byte_bpe.WordMerger(ranks)


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# --- byte BPE ---------------------------------------------------------------
@settings(max_examples=300, deadline=None)
@given(word=st.text(min_size=1, max_size=30))
def test_words_merge_like_the_public_encoder(ranks, public_encoding, word):
    data = word.encode()
    want = public_encoding._core_bpe.encode_single_piece(data)
    assert byte_bpe.merge_word(data, ranks) == want
    assert byte_bpe._merge_long_word(data, ranks) == want


@settings(max_examples=100, deadline=None)
@given(words=st.lists(st.text("abehntü 🙂", min_size=1, max_size=40)))
def test_words_merge_together_as_each_alone(merger, public_encoding, words):
    data = [w.encode() for w in words]
    assert [np.frombuffer(ids, "i4").tolist() for ids in merger.merge(data)] == [
        public_encoding._core_bpe.encode_single_piece(w) for w in data]


def test_texts_encode_and_decode_exactly(spark, ranks, public_encoding):
    texts = [None, "", "a", "It's  two  spaces\n\n\tand more ", "=" * 5000 + "né 12345 <|endoftext|> 🙂", "x" * 30_000]
    coder = byte_bpe.ByteBpe(spark, ranks)
    rows = (table(spark, texts).withColumn("ids", coder.encode(F.col("text")))
            .withColumn("back", coder.decode(F.col("ids")))
            .withColumn("both", coder.encode_and_decode(F.col("text"))).orderBy("doc_id").collect())
    for text, row in zip(texts, rows):
        assert (row["both"]["ids"], row["both"]["decoded"]) == (row["ids"], row["back"])
        assert row["ids"] == public_encoding.encode_ordinary(text or "")
        assert bytes(row["back"]) == (text or "").encode()


def test_one_worker_encodes_and_decodes(spark):
    plan = queries.tokenized(table(spark, ["some text"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


# --- models -----------------------------------------------------------------
def test_line_chances_equal_enumeration():
    evidence, coupling = np.array([0.3, -1.2, 0.8, 2.0]), 0.7
    total, good = 0.0, np.zeros(4)
    for labels in itertools.product([0, 1], repeat=4):
        weight = np.exp(np.dot(evidence, labels) + coupling * sum(a == b for a, b in itertools.pairwise(labels)))
        total, good = total + weight, good + weight * np.array(labels)
    found, _ = good_line_chances(np.append(evidence, 0.5), coupling, np.array([0, 4, 5]))
    assert np.allclose(found[:4], good / total)
    assert np.isclose(found[4], 1 / (1 + np.exp(-0.5)))


def test_quality_and_toxicity_learn_and_score_odd_texts():
    good, bad = [words(i, 60) + ".\n" + words(i + 99, 30) for i in range(60)], ["$$$ | %%% " * 30] * 60
    model = QualityModel.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    assert (model.score_texts(good[40:]) > 0.5).all() and (model.score_texts(bad[40:]) < 0.5).all()
    # An invented insult marks the toxic texts of this test.
    rude = [t + " zzblurgh zzblurgh" for t in good]
    toxic = ToxicityModel.fit(good[:40] + rude[:40], [0] * 40 + [1] * 40, l1=0.5)
    assert (toxic.score_texts(rude[40:]) > toxic.score_texts(good[40:])).all()
    for m in (model, toxic, QualityModel.fit([], []), ToxicityModel.fit([], [])):
        scores = m.score_texts([None, "", "\n", "a" * 1_200_000])
        assert len(scores) == 4 and ((scores >= 0) & (scores <= 1)).all() and scores[0] == scores[1]


def test_languages_are_told_apart(spark):
    # Two invented languages with letters of their own.
    texts = [(words(i, 20) if i % 2 else words(i, 20).translate(str.maketrans("abcdefghij", "qrstuvwxyz"))) for i in range(40)]
    docs = table(spark, texts + [None, "123 !!", ""], lang={i: "ab" if i % 2 else "qr" for i in range(30)})
    model = language.LanguageModel.fit(docs.select("doc_id", "text", "lang"))
    found = docs.select("doc_id", model.predict(docs).alias("f")).orderBy("doc_id").collect()
    assert [r["f"]["lang_pred"] for r in found] == ["qr", "ab"] * 20 + ["und"] * 3
    assert language.detected(docs).count() == 40
    assert language.detected(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 40


# --- near duplicates --------------------------------------------------------
def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(a=st.text("ab", max_size=9), b=st.text("ab", max_size=9), most=st.integers(1, 3))
def test_banded_edit_distance(a, b, most):
    assert line_dedup.edits_within(a, b, most) == (distance(a, b) <= most)


def test_repeated_lines_equal_a_comparison_of_all_lines(spark):
    r, base = random.Random(5), [words(i, 5) for i in range(12)]
    lines = []
    for _ in range(160):
        line = list(r.choice(base))
        for _ in range(r.choice([0, 0, 1, 2, 6])):
            line[r.randrange(len(line))] = r.choice("xyz")
        lines.append("".join(line))
    docs = ["\n".join(lines[i:i + 4]) for i in range(0, 160, 4)] + [None, "", "\n\n", "ab\nab\nac"]
    near = [(i, j) for i in range(160) for j in range(i) if distance(lines[i], lines[j]) <= 2]
    root = list(range(160))
    for _ in range(160):
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
    want = {(i // 4, i % 4, root[i] // 4, root[i] % 4) for i in range(160) if root[i] != i} | {(43, 1, 43, 0)}
    frame = table(spark, docs).withColumn("line", F.lit("an extra column")).withColumn("id", F.lit(1))
    assert set(map(tuple, line_dedup.repeated_lines(frame).collect())) == want
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(frame).collect()}
    assert cleaned[43] == "ab\nac" and cleaned[40] is None and cleaned[42] == "\n\n"


def test_long_lines_with_one_other_passage_are_repeats(spark):
    line = words(1, 57).split()
    changed = [line[:i] + ["replacement"] + line[i + 1:] for i in (0, 30, 56)] + [line[:20] + ["inserted"] + line[20:]]
    other = line[:5] + ["zzzzzzzz"] * 9 + line[14:]
    docs = table(spark, [" ".join(t) for t in [line, *changed, other]])
    assert {r["doc_id"]: r["first_doc"] for r in line_dedup.repeated_lines(docs).collect()} == {i: 0 for i in range(1, 5)}


def test_lines_with_one_other_passage_share_an_entry():
    r = random.Random(3)
    for _ in range(2000):
        one = "".join(r.choices("abcd", k=r.randint(80, 600)))
        at, most = r.randint(0, len(one)), len(one) // 10
        other = one[:at] + "x" * r.randint(0, most) + one[at + r.randint(0, most):]
        if line_dedup.passage_differs(one, other):
            points, offsets = arrays.code_points([one, other])
            a, b = line_dedup.passage_entries(arrays.SubstringHashes(points), offsets[:-1], offsets[1:] - 1)
            assert set(a) & set(b)


def test_patterns_that_collide_in_polynomial_hashes_stay_apart(spark):
    # Every such hash modulo a power of two gives this sequence and its opposite the same value.
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    assert line_dedup.repeated_lines(table(spark, [one, other])).count() == 0
    texts = [" ".join(("yes", "no")[b ^ flip] for b in bits) for flip in (0, 1)]
    digests = arrays.wording_digests([*texts, texts[0].upper() + " !"]).tolist()
    assert digests[0] != digests[1] and digests[0] == digests[2]


def test_texts_without_words_are_compared_by_their_characters(spark):
    docs = table(spark, ["*** +++", "---", "---", None, ""])
    assert dict(minhash_dedup.near_duplicates(docs).collect()) == {0: 0, 1: 1, 2: 1, 3: 3, 4: 3}


def test_signatures_estimate_weighted_similarity():
    r, agreed, true = np.random.default_rng(0), [], []
    for _ in range(50):
        one = np.repeat(r.integers(0, 2**62, 200).astype(np.uint64), r.choice([1, 1, 2, 5, 9], 200))
        other = one[r.random(len(one)) < 0.8]
        signed = minhash_dedup.signatures(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]))
        agreed.append((signed[0] == signed[1]).mean())
        true.append(minhash_dedup.overlap(np.sort(one), np.sort(other)))
    assert abs(np.mean(agreed) - np.mean(true)) < 0.02


def test_near_duplicate_documents(spark):
    base = words(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    texts = [words(2, 200), base, None, near, base.upper(), "", "two words", "two words", words(3, 4), near + " more"]
    docs = table(spark, texts).withColumn("id", F.lit(7)).withColumn("bucket", F.lit(7))
    found = dict(minhash_dedup.near_duplicates(docs).collect())
    assert found == {0: 0, 1: 1, 2: 2, 3: 1, 4: 1, 5: 2, 6: 6, 7: 6, 8: 8, 9: 1}
    kept = minhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 6, 8}


def test_every_pair_of_a_full_bucket_is_compared(spark):
    # One bucket holds 300 pairs that are similar to nothing else, and a group of 40.
    members = spark.range(640).select(F.lit(1).cast("long").alias("bucket"), "id")
    kind = F.when(F.col("id") < 600, F.floor(F.col("id") / 2)).otherwise(-1)
    kinds = members.select("id", kind.alias("content"))

    def similar(pairs):
        one, other = (kinds.toDF(n, f"of_{n}") for n in "ab")
        return pairs.join(one, "a").join(other, "b").where("of_a = of_b").select("a", "b")

    def alike(one, other, wanted):
        return wanted & (np.array(one)[:, None] == np.array(other))

    found = dict(classes_by_buckets(members, similar, kinds, alike).collect())
    assert found == {i: i - i % 2 if i < 600 else 600 for i in range(640)}


def test_shared_shingles_equal_the_overlap_of_each_pair():
    r = np.random.default_rng(2)
    sets = [np.sort(r.integers(-9, 9, n).astype(np.int32)) for n in (1, 5, 30, 40, 40, 60)]
    common = minhash_dedup.shared_shingles(sets[:2], sets[2:], width=7)
    for i, one in enumerate(sets[:2]):
        for j, other in enumerate(sets[2:]):
            assert common[i, j] / (len(one) + len(other) - common[i, j]) == minhash_dedup.overlap(one, other)


def test_vectors_link_like_all_pairs(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 16))
    vectors = [(centres[i % 40] + r.normal(size=16) * 0.15).astype(np.float32) for i in range(600)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [
        (600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, rows_copy := [float(x) for x in vectors[0]]),
        (604, [2 * x for x in rows_copy]), (605, [])]
    units = np.array([v for _, v in rows[:600]] + [rows_copy, rows_copy])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    found = {r["vec_id"]: r for r in embedding_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    counted = np.array([found[i]["n_links"] for i in [*range(600), 603, 604]])
    assert (counted <= linked.sum(axis=1)).all() and counted.sum() >= 0.98 * linked.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (600, 601, 602, 605))
    assert found[603]["component_id"] == found[604]["component_id"] == found[0]["component_id"]


def test_a_dense_group_keeps_its_links_among_hundreds_of_cells(spark):
    r = np.random.default_rng(6)
    centre = r.normal(size=64) / 8
    group = centre / np.linalg.norm(centre) + r.normal(size=(1000, 64)) * (0.075 / 64) ** 0.5
    vectors = np.concatenate([group, r.normal(size=(2000, 64))]).astype(np.float32)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum() - len(units)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = embedding_dedup.link_vectors(rows, cells=300).agg(F.sum("n_links")).first()[0]
    assert links > 900_000 and 0.98 * links <= found <= links + 10


def test_components_of_long_chains(spark):
    pairs = [(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 400), (500, 400)]
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 201)}, 400: 400, 500: 400}


# --- fingerprints, mixing, chat ---------------------------------------------
def test_fingerprints_follow_edits_across_blocks(spark):
    ids = [3, 250, 255, 256, 900, 70_000]
    texts = [words(i, 150) for i in ids[:-2]] + [None, words(0, 40)]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    assert set(found) == set(ids)
    for i, (key, text) in enumerate(zip(ids, texts)):
        changed = fingerprints.edited(text or "", texts[(i + 1) % len(ids)] or "")
        assert found[key]["fingerprint"] == fingerprints.digest(text or "")
        assert found[key]["edited_fingerprint"] == fingerprints.digest(changed)
    assert all(found[i]["near_edited"] > found[i]["near_next"] for i in ids[:3])
    assert fingerprints.compare_with_next(docs.where("doc_id = 3")).first()["near_next"] == 1.0


def test_targets_share_what_small_sources_cannot_give():
    assert mixing.targets([100, 100], [1, 3]) == [50, 150]
    assert mixing.targets([10, 90, 0], [9, 1, 5]) == [30, 70, 0]
    quotas = mixing.split_quotas([100, 5, 0, 1000], 7)
    assert quotas.sum(axis=0).tolist() == [100, 5, 0, 1000] and quotas.sum(axis=1).max() <= 159


def test_mix_takes_each_sources_target(spark):
    texts = [words(i, 1 + i % 50) for i in range(300)] + [None, " \n", words(9, 3000)]
    docs = table(spark, texts, source={i: ["a", "b", "c", None][i % 4] for i in range(303)})
    plan = mixing.mix_plan(docs).collect()
    taken, target, size = {}, {}, {}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for row in plan:
        got = sum(c["words"] for c in row["copies"])
        assert got <= 3 * row["size"]
        taken[source[row["doc_id"]]] = taken.get(source[row["doc_id"]], 0) + got
        target[source[row["doc_id"]]], size[source[row["doc_id"]]] = row["target"], row["source_size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken) and round(sum(target.values())) == sum(size.values())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Invented chat turns: 1 is a snapshot of 2, 3 equals 2, 4 differs in its last turn.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 1, "assistant", "hello"),
            (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (4, 0, "user", "hi"), (4, None, None, None)]
    found = chat.maximal_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id").collect()
    assert [(r["conv_id"], r["n_turns"], r["copies"]) for r in found] == [(2, 2, 2), (4, 2, 1)]
    assert found[0]["text"] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n"


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["a"]).where("doc_id < 0")
    assert line_dedup.without_repeated_lines(docs).count() == 0
    assert minhash_dedup.near_duplicates(docs).count() == 0
    assert fingerprints.compare_with_next(docs).count() == 0
    assert language.detected(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert embedding_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert chat.maximal_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_columns_of_any_name_stay(spark):
    docs = table(spark, [words(i, 30) for i in range(6)], lang=dict.fromkeys(range(6), "ab"))
    for name in ("copy", "found", "size", "_size", "_language", "repeats"):
        docs = docs.withColumn(name, F.lit(name))
    for kept in (language.detected(docs), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns and kept.first()[-6:] == ("copy", "found", "size", "_size", "_language", "repeats")
    name = free_name(docs, "repeats")
    assert name == "_repeats" and line_dedup.without_repeated_lines(docs, name).first()["repeats"] == "repeats"
