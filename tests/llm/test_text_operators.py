"""Operators on texts against brute force, round trips and held-out accuracy.

The texts are made up for the tests: random words, copies with edits, odd characters.
"""

from __future__ import annotations

import os
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from limnocast.llm import bpe, hyperminhash, line_rules, mixture, ppm, resampling, sharding

ODD = ["", None, " ", "\n\n", "a\x1cb \x85 c\xa0d　e", "don't  we'll \n\n  I'M", "<|endoftext|>x <|endoftext|>", "a" * 3000, "½ ² 你好 👩‍👧 é"]


def prose(rng, n, words="alpha beta gamma delta rho sigma tau phi chi psi omega kappa lambda mu nu xi".split()):
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n)) + "."


def table(spark, texts, **more):
    rows = [(i, t, *(c[i] for c in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in more))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_library_and_round_trips(spark, vocabulary):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aabcdeé ß'.,\n12🙂") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    library = Tokenizer.from_file(vocabulary)
    found = bpe.decode_texts(bpe.encode_texts(table(spark, texts), vocabulary), vocabulary).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.text == (texts[row.doc_id] or "") == library.decode(ids, skip_special_tokens=False)


def test_bpe_equals_the_library_on_long_words(vocabulary):
    rng = random.Random(11)
    texts = ["".join(rng.choice("ACGTthe") for _ in range(rng.randint(50, 300))) for _ in range(60)]
    texts += ["漢字仮名交じり文" * 20, "-" * 500, " " * 300 + "x", "=-" * 90]
    found = bpe.Vocabulary(open(vocabulary, encoding="utf-8").read()).encode(texts)
    expected = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == [e.ids for e in expected]


def test_bpe_keeps_the_encodings_of_frequent_words(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 50)
    encoder, walked = bpe.Vocabulary(open(vocabulary, encoding="utf-8").read()), []
    walk = encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: walked.extend(words) or walk(words))
    for k in range(20):
        encoder.encode(["the frequent words " + " ".join("rare%s" % chr(97 + k) + chr(97 + i) for i in range(20))])
    assert [walked.count(w) for w in (b"the", b" frequent", b" words")] == [1, 1, 1]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(12):
        base = prose(rng, rng.choice([3, 8, 40, 150])).split()
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, len(copy) // 12)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(99)
            texts.append(" ".join(copy))
    texts += texts[-3:]

    def shingles(text):
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in hyperminhash.near_duplicates(table(spark, texts), 2, 80).collect()}
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(root))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (root[i] == i) for i, r in found.items())


def test_line_rules_count_and_keep_prose(spark):
    rng = random.Random(3)
    good = prose(rng, 80) + "\n" + prose(rng, 30)
    menu = "\n".join(" | ".join(prose(rng, 1) for _ in range(12)) for _ in range(8))
    signs = " ".join(w + "###" for w in prose(rng, 90).split())
    found = {r.doc_id: r for r in line_rules.clean_lines(table(spark, [good, menu, signs, good + "\nHome | News | Shop", *ODD])).collect()}
    assert [found[i].kept for i in range(4)] == [True, False, False, True]
    assert found[0].cleaned == found[3].cleaned == good
    assert (found[0].n_words, found[0].word_chars) == (110, sum(map(len, good.split())))
    assert found[2].n_symbols == 270
    assert all(found[i].base_failed and not found[i].kept for i in range(4, 4 + len(ODD)))
    twice = line_rules.clean_lines(table(spark, ["a b c d\na b c e\na b c d", "x y z"])).orderBy("doc_id").collect()
    assert [(r.n_dup_lines, r.n_repeat_words) for r in twice] == [(1, 11), (0, 0)]


@pytest.mark.parametrize("mark", ["।", "،", "؟", "۔", "։", "።", "។", "။", "。", "."])
def test_lines_may_end_in_the_marks_of_any_script(mark):
    line = " ".join(["слово"] * 12)
    assert line_rules.line_fault(line) == "punctuation"
    assert line_rules.line_fault(line + mark) is None


def test_prose_is_no_boilerplate_and_may_stress_a_word():
    prose = ["She showed a new design in Paris.", "We print the catalog in May.", "Guests have to sign in at the desk by noon.", "This is a very **bold** claim indeed."]
    assert [line_rules.line_fault(line) for line in prose] == [None] * 4
    assert [line_rules.line_fault(line) for line in ("Sign in", "© Example. All rights reserved.")] == ["boilerplate"] * 2
    assert line_rules.line_fault("**This** is **very** **bold** indeed.") == "punctuation"


def test_removed_lines_lose_words_as_they_are_counted(spark):
    line = " ".join(["a\u00a0b\u3000c"] * 10)
    found = line_rules.clean_lines(spark.createDataFrame([(1, f"{line}\n{line}.")], "doc_id long, text string")).first()
    assert (found.n_words, found.lost_words, found.cleaned) == (20, 10, f"{line}.")


def test_scripts_without_sentence_marks_need_none():
    assert line_rules.line_fault(" ".join(["ภาษาไทย"] * 12)) is None
    assert line_rules.line_fault(" ".join(["ພາສາລາວ"] * 12)) is None


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(4)
    kinds = {"aa": "the thing other with from this".split(), "bb": "größe schön über nicht straße".split(), "cc": "été où garçon déjà être".split()}
    langs = [rng.choice(sorted(kinds)) for _ in range(240)]
    docs = table(spark, [prose(rng, 12, kinds[x]) for x in langs] + ["12 34 !!", None], lang=[*langs, "aa", "bb"])
    found = ppm.identify_languages(docs, usable=F.col("doc_id") % 2 == 0).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found if r.doc_id < 240)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id >= 240] == [("und", 0.0)] * 2
    nothing = ppm.identify_languages(docs.where("false")).collect()
    assert nothing == []


def test_code_lengths_follow_the_definition():
    """Against a direct escape by escape computation on a short text."""
    import math
    from collections import Counter, defaultdict

    import pyarrow as pa

    learned, text = "abracadabra", "abrazzcad"
    seen = defaultdict(Counter)
    lead = "\n" * ppm.ORDER
    for i in range(ppm.ORDER, len(lead + learned)):
        for k in range(ppm.ORDER + 1):
            seen[(lead + learned)[i - k : i]][(lead + learned)[i]] += 1
    bits = 0.0
    for i in range(ppm.ORDER, len(lead + text)):
        for k in range(ppm.ORDER, -1, -1):
            after, c = seen.get((lead + text)[i - k : i]), (lead + text)[i]
            if after:
                total = sum(after.values()) + len(after)
                if c in after:
                    bits -= math.log2(after[c] / total)
                    break
                bits -= math.log2(len(after) / total)
        else:
            bits += 8
    found = ppm.code_lengths(ppm.train({"x": pa.array([learned])}), pa.array([text, ""]))
    assert found[0, 0] == pytest.approx(bits, rel=1e-5)
    assert found[1, 0] == 0


def test_shards_are_even_and_hold_groups(spark):
    links = ["big"] * 90 + [f"g{i // 3}" for i in range(60)] + [None] * 53
    docs = table(spark, links, link=links)
    found = sharding.balanced_shards(docs, "link", shards=7).collect()
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 203 and set(shards) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert {len(s) for s in shards.values()} == {29}
    where = {r.doc_id: r.shard for r in found}
    together = sum(len({where[90 + 3 * g + k] for k in range(3)}) == 1 for g in range(20))
    assert together == 20
    assert sharding.balanced_shards(docs.where("false"), "link").count() == 0


def test_shards_unite_pairs_without_spare_room(spark):
    links = [f"p{i // 2}" for i in range(1200)]
    found = sharding.balanced_shards(table(spark, links, link=links), "link", shards=3).collect()
    where = {r.doc_id: r.shard for r in found}
    assert sorted(where.values()) == [0] * 400 + [1] * 400 + [2] * 400
    assert all(where[i] == where[i + 1] for i in range(0, 1200, 2))


def test_propagation_places_groups_round_by_round(spark, monkeypatch):
    """Each round leaves fewer links cut, and the last few groups are not left to the driver."""
    links = [f"g{i // 4}" for i in range(1600)] + [None] * 37
    docs = table(spark, links, link=links)
    rounds, total = [], sharding.running_total

    def watched(df, group, amount, out, order="doc_id"):
        if out == "before":
            rounds.append(df.count())
        return total(df, group, amount, out, order)

    monkeypatch.setattr(sharding, "running_total", watched)
    packed, pack = [], sharding.pack
    monkeypatch.setattr(sharding, "pack", lambda groups, room: packed.extend(groups) or pack(groups, room))
    placed = sharding.balanced_shards(docs, "link", shards=5).join(docs, "doc_id")
    assert rounds[0] == 400 and all(a > b for a, b in zip(rounds, rounds[1:])) and len(packed) < 5
    assert sharding.cut_share(placed, "link") < 0.01


def test_mix_takes_targets_to_the_word(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 400)) for _ in range(60)] + ["", None]
    sources = [rng.choice(["a", "b", "c", "é", None]) for _ in texts]
    docs = table(spark, texts, source=sources)
    mixed = mixture.mix_sources(docs, block_words=64, shards=4)
    taken = {r.doc_id: r.n for r in mixed.spans.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    sizes = {r.doc_id: r.size for r in mixed.sizes.collect()}
    assert sizes == {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert all(n <= 3 * sizes[i] for i, n in taken.items())
    for r in mixed.sources.collect():
        assert abs(sum(taken.get(i, 0) for i, s in enumerate(sources) if s == r.source) - r.target) <= 1
    again = mixture.mix_sources(docs.repartition(5), block_words=64, shards=4)
    assert sorted(mixed.spans.collect()) == sorted(again.spans.collect())
    parts = mixture.mixed_texts(docs, mixed).collect()
    assert sum(len(p.text.split()) for p in parts) == sum(taken.values())
    assert all(p.text in texts[p.doc_id] for p in parts)


def test_targets_stop_at_three_times_the_size():
    assert mixture.target_sizes([10, 1000, 1000]) == pytest.approx([30, 1980 * 2 / 3, 1980 / 3])
    assert mixture.target_sizes([]) == [] and mixture.target_sizes([0, 0]) == [0, 0]


def test_resampling_prefers_texts_like_the_wanted(spark):
    rng = random.Random(6)
    good = [prose(rng, 60) for _ in range(80)]
    bad = [" ".join("zz%d" % rng.randrange(40) for _ in range(60)) for _ in range(20)]
    docs = table(spark, [*good, *bad, None])
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 100, 2)], "doc_id long, quality int")
    found = {r.doc_id: r for r in resampling.resample(docs, labels, F.col("quality") == 1, keep_share=0.7).collect()}
    assert sum(r.kept for r in found.values()) == round(0.7 * 101)
    assert not any(found[i].kept for i in range(80, 101)) and found[100].log_weight is None


def test_resampling_draws_in_proportion_to_the_weights(spark):
    """Of two texts with many copies each, few are drawn, so their shares follow their weights."""
    docs = table(spark, ["alpha", "beta"] * 20_000).repartition(4)
    labels = spark.createDataFrame([(i, int(i % 2 == 0 or i % 3 == 0)) for i in range(3000)], "doc_id long, quality int")
    found = resampling.resample(docs, labels, F.col("quality") == 1, keep_share=0.05)
    drawn = {r.text: r for r in found.join(docs, "doc_id").groupBy("text").agg(F.count_if("kept").alias("n"), F.max("log_weight").alias("w")).collect()}
    odds = np.exp(drawn["alpha"].w - drawn["beta"].w)
    assert odds == pytest.approx(3, rel=0.01) and sum(r.n for r in drawn.values()) == 2000
    assert drawn["alpha"].n / drawn["beta"].n == pytest.approx(odds, rel=0.2)


def peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_shingling_needs_little_memory_for_many_texts():
    texts = pa.array([prose(random.Random(i), 400) for i in range(2000)])
    sets = lambda: sum(len(s) for _, of in hyperminhash._sets(texts, 5) for s in of)
    sets()
    assert peak_mb(sets) < 15


def test_comparing_two_blocks_needs_little_memory():
    rng, docs, words = np.random.default_rng(1), 2048, 500
    brief = rng.integers(-(2**31), 2**31, docs * words).astype(np.int32).reshape(docs, words)
    brief[1::2, :300] = brief[0, :300]
    brief[7] = brief[4]
    ids = np.arange(docs)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(docs + 1) * words, pa.int32()), pa.array(brief.ravel()))
    group = pa.table({"doc_id": ids, "component": ids, "block": ids % 2, "brief": lists})
    found = []
    assert peak_mb(lambda: found.append(hyperminhash.alike_in_blocks(group, 80))) < 60
    assert {tuple(pair.values()) for pair in found[0].to_pylist()} == {(4, 7)}


def test_tables_of_sources_need_no_python_workers(spark, capsys):
    for texts in (["one two", None], []):
        mixed = mixture.mix_sources(table(spark, texts, source=["web"] * 2))
        mixed.sources.explain()
        assert "ExistingRDD" not in capsys.readouterr().out
        assert [tuple(r) for r in mixed.sources.collect()] == [("web", 2, 2.0)] * bool(texts)
        assert mixed.spans.count() == bool(texts)
