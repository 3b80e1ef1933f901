"""Stages of the corpus pipeline on incomplete tables; the texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n)) + "."


def test_missing_ids_and_repeated_rows_stay(spark):
    rows = [(None, prose(1), None, "a", 0), (None, prose(2), None, None, 0), *[(7, prose(3), None, "a", 0)] * 3]
    cleaned = corpus_pipeline.clean(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in cleaned.collect()) == sorted((r[0] or 0, r[1], len(r[1])) for r in rows)
    unlike = corpus_pipeline.drop_near_duplicates(spark, cleaned, "")
    assert sorted((r.doc_id or 0, r.text) for r in unlike.collect()) == sorted({(r[0] or 0, r[1]) for r in rows})
    mixed = corpus_pipeline.mix(spark, unlike, "")
    assert mixed.columns == unlike.columns and {r.doc_id for r in mixed.collect()} == {None, 7}


def test_documents_stay_if_no_language_can_be_learned(spark):
    long = prose(4, 4000)
    rows = [(1, prose(1), None, "a", 0), (2, "12 34", None, "a", 0), (3, None, None, "a", 0), (4, long, "xx", "a", 0)]
    found = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in found) == [(1, rows[0][1], None), (4, long, "xx")]


def test_a_column_named_like_a_helper_changes_no_id(spark):
    docs = spark.createDataFrame([(i, prose(i), None, "a", 0, 99) for i in range(3)] + [(2, prose(9), None, "a", 0, 99)], COLUMNS + ", given_id long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        found = stage(spark, docs, "").select("doc_id", "given_id").distinct().collect()
        assert sorted(tuple(r) for r in found) == [(0, 99), (1, 99), (2, 99)]


def test_columns_named_like_helpers_keep_their_values(spark):
    extra = {"found": 1, "score": 2, "lang_pred": 3, "row": 4, "spans": 5, "cleaned": 6}
    rows = [(i, prose(i), "xx", "a", 0, *extra.values()) for i in range(4)]
    docs = spark.createDataFrame(rows, COLUMNS + "".join(f", {c} int" for c in extra))
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.select("doc_id", *extra).collect()} == {(i, *extra.values()) for i in range(4)}


def test_a_stopped_run_goes_on_and_odd_inputs_pass_all_stages(spark, scratch, monkeypatch):
    words = {"aa": "the thing other with from this", "bb": "über nicht straße größe schön"}
    def text(i, lang, n=90):
        rng = random.Random(i)
        return " ".join(rng.choice(words[lang].split()) + "".join(rng.choices("abcdefg", k=3)) for _ in range(n)) + "."

    rows = [(i, text(i, lang := ("aa", "bb")[i % 2]), lang, "s", 0) for i in range(40)]
    rows += [(90, None, None, None, None), (91, "", "aa", "s", 0), (92, text(92, "aa", 60_000), "aa", "t", 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    stages, calls = corpus_pipeline.STAGES, []

    def broken(*_):
        raise RuntimeError("stopped")

    counted = [(name, lambda *a, f=f, name=name: calls.append(name) or f(*a)) for name, f in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*counted[:3], ("source mix", broken), counted[4]])
    try:
        corpus_pipeline.run(spark, scratch, f"{scratch}/run")
    except RuntimeError:
        pass
    monkeypatch.setattr(corpus_pipeline, "STAGES", counted)
    found = corpus_pipeline.run(spark, scratch, f"{scratch}/run")
    assert calls == [name for name, _ in stages]
    assert {r.doc_id for r in found.where("size(token_ids) > 0").collect()} == {*range(40), 92}

    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
