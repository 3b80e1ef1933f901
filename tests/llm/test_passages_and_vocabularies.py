"""Repeated passages, source divergence and token alignment against brute force.

The texts are made up for the tests: random words, shared passages, odd characters.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from limnocast.llm import alignment, bpe, divergence, repeats

ODD = ["", None, " ", "a\x1cb \x85 c\xa0d　e", "don't  we'll \n\n  I'M", "<|endoftext|>x </s>", "a" * 3000, "½ ² 你好 👩‍👧 é"]


def rows_without_repeats(rows, size):
    """What is left of ``(doc_id, text)`` rows, window by window in order of id."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize(("bucket_bytes", "block_words"), [(1 << 60, 1 << 20), (3000, 500)])
def test_repeats_equal_brute_force(spark, monkeypatch, bucket_bytes, block_words):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeats, "BLOCK_WORDS", block_words)
    rng = random.Random(1)
    words = lambda n: [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)]
    shared, texts = [words(rng.randint(5, 40)) for _ in range(6)], list(ODD)
    for _ in range(120):
        texts.append(" ".join(w for _ in range(3) for w in [*words(rng.randint(0, 12)), *rng.choice(shared)]))
    texts += ["k " * 300, "k " * 5, texts[-1], " ".join(words(30_000))]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string").repartition(7)
    found = repeats.drop_repeats(docs, window_words=6)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect()} == rows_without_repeats(rows, 6)


def test_repeats_with_missing_and_repeated_ids(spark):
    text = "a b c d e f"
    rows = [(3, text), (3, text), (None, text + " g"), (None, "x y z"), (5, text)]
    found = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window_words=4).collect()
    assert sorted((r.doc_id or 9, r.text) for r in found) == [(3, text), (3, text), (5, ""), (9, "g"), (9, "x y z")]


def test_repeats_leave_columns_named_like_helpers_alone(spark):
    rows = [(1, "a b c d", 7, "x"), (2, "a b c d e", 8, "y")]
    found = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string, key int, Starts string"), window_words=4)
    assert sorted(tuple(r) for r in found.collect()) == [(1, "a b c d", 7, "x", 4, 0), (2, "e", 8, "y", 5, 4)]
    assert repeats.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rolling_hashes_depend_on_the_window_alone():
    words = np.random.default_rng(1).integers(0, 9, 500).astype(np.uint64)
    found = defaultdict(set)
    for i, h in enumerate(repeats.window_hashes(words, 3, 0x9E3779B97F4A7C15).tolist()):
        found[h].add(tuple(words[i : i + 3].tolist()))
    assert all(len(w) == 1 for w in found.values())
    assert len(found) == len({tuple(words[i : i + 3].tolist()) for i in range(498)})


@pytest.mark.parametrize("profiles", [4096, 3])
def test_divergence_equals_exact_sums(spark, monkeypatch, profiles):
    monkeypatch.setattr(divergence, "PROFILES", profiles)
    rng = random.Random(2)
    vocabulary = ["Alpha", "alpha", "beta2gamma", "é", "Éa", "naïve", "delta", "eps"] + [f"w{chr(97 + i)}" for i in range(12)]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(["aa", "bb", None]), rng.choice(["s", "t", "ü", None])) for _ in range(80)]
    rows += [(None, "cc", "s"), ("12", "cc", "t"), (rows[0][0], *rows[0][1:]), ("only here", "dd", "s")]

    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    expected = set()
    for lang, of in held.items():
        kept = [t for t, n in of.items() if n >= 3]
        sources = [s for of_lang, s in counts if of_lang == lang]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:5])):
                expected |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    assert {tuple(r) for r in divergence.compare_sources(docs, top_terms=5).collect()} == expected
    assert divergence.compare_sources(docs.where("false")).collect() == []


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_equals_overlaps_found_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 400)
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("aabcdeé ß'.,\n12🙂") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [" ".join(rng.choices("the weather of the lake was warmer than expected".split(), k=40)) for _ in range(40)]
    a, b = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    alphabet, links, tokens = bpe.byte_alphabet(), {}, {}
    for doc, text in enumerate(texts):
        links[doc], tokens[doc] = [], (0, 0, "")
        if text:
            cut = []
            for ids, spell in (
                (a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(alphabet[c] for c in a.id_to_token(i))),
                (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
            ):
                ends, joined = [], b""
                for i in ids:
                    joined += spell(i)
                    ends.append((i, len(joined) - len(spell(i)), len(joined)))
                cut.append((joined, ends))
            if cut[0][0] == cut[1][0] == (" " + text).encode():
                links[doc] = [(i, j) for i, s, e in cut[0][1] for j, t, f in cut[1][1] if s < f and t < e]
                ends = sorted({e for *_, e in cut[0][1]} & {e for *_, e in cut[1][1]})
                groups = ["|".join(",".join(str(i) for i, _, e in of if low < e <= high) for _, of in cut) for low, high in zip([0, *ends], ends)]
                tokens[doc] = (len(cut[0][1]), len(cut[1][1]), ";".join(groups))
    count = Counter(pair for of in links.values() for pair in of)
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = alignment.rate_links(alignment.align_tokens(docs, *files()), files()[1]).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_a, r.n_b, r.groups) == tokens[r.doc_id]
        groups = [[len(side.split(",")) for side in g.split("|")] for g in r.groups.split(";") if g]
        assert (r.n_groups, r.n_group_links) == (len(groups), sum(x * y for x, y in groups))
        of = links[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum) == (len(of), sum(count[x] == best[x[1]] for x in of), sum(count[x] for x in of))
    assert any(r.n_a for r in found) and not all(r.n_a for r in found)
    assert alignment.rate_links(alignment.align_tokens(docs.where("false"), *files()), files()[1]).collect() == []


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(4)

    def sparse(dense):
        return alignment.Incidence(np.concatenate(([0], np.cumsum(dense.sum(axis=1)))), np.nonzero(dense)[1], dense.shape[1])

    left, right = (rng.random(shape) < 0.3 for shape in ((7, 9), (5, 9)))
    rows, columns = sparse(left).times(sparse(right).transposed())
    found = np.zeros((7, 5), bool)
    found[rows, columns] = True
    assert (found == ((left.astype(int) @ right.T.astype(int)) > 0)).all() and len(rows) == found.sum()
