"""Vectors, URLs and conversations; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from limnocast.llm import lattice, preference, url_filter
from limnocast.llm.components import connected_components


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    point = lattice.nearest_lattice_point(x)
    here = ((x - point) ** 2).sum(axis=1)
    beside = ((x[:, None] - point[:, None] - lattice.NEIGHBOURS) ** 2).sum(axis=2).min(axis=1)
    assert len(lattice.NEIGHBOURS) == 240 and (here <= beside + 1e-9).all()


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 32))
    near = base[:40] + rng.normal(size=(40, 32)) * rng.uniform(0.05, 0.5, size=(40, 1))
    x = np.vstack([base, near, near[:5], 3 * near[:2]]).astype(np.float32)
    label = [int(i) for i in np.arange(len(x)) % 20 % 2]
    rows = [(i, v.tolist(), label[i]) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [None] + [1.0] * 31]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None), (2001, x[0].tolist()[:7], 0)]
    found = {r.vec_id: r for r in lattice.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    close = (unit @ unit.T >= 0.93) & (np.array(label)[:, None] == label)
    want = close.sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(x))] == want.tolist()
    assert len(found) == len(rows)
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 1000)


@pytest.mark.parametrize("size", [8, 256])
def test_links_are_found_at_any_length(spark, size):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2, 300, size))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(axis=1)[:, None] * x
    y = 0.935 * x + np.sqrt(1 - 0.935**2) * y / np.linalg.norm(y, axis=1)[:, None]
    rows = [(2 * i + k, v[i].tolist(), i) for i in range(300) for k, v in enumerate((x, y))]
    found = lattice.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links = 1").count() >= 596


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 60), (60, 50), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {k: v for k, v in found.items() if k != v} == {i: 0 for i in range(1, 21)} | {50: 40, 60: 40}


def test_urls(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow")]
    urls = ["HTTP://A.Example.NET/en/1?x#y", "http://example.net/de/", "http://net", "x", None, "a://b?c://d/e", "http://notexample.net/en/"]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(7)] == [
        ("a.example.net", "/en/1", "example.net/en/"),
        ("example.net", "/de/", "net/"),
        ("net", "", None),
        ("", "", None),
        ("", "", None),
        ("b", "", None),
        ("notexample.net", "/en/", "net/"),
    ]
    assert {r.verdict for r in found.values()} <= {"allow", "block"}
    none = url_filter.judge_urls(spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string"), rules).collect()
    assert none[0].verdict == "allow"


def test_one_path_rule_does_not_decide_its_suffix(spark):
    rules = [url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow")]
    ruled = [f"http://example.com/de/{i}" for i in range(100, 160)] + [f"http://example.org/fr/{i}" for i in range(100, 130)]
    others = [f"http://example.{suffix}/en/{i}" for suffix in ("com", "org") for i in range(100, 120)]
    pages = spark.createDataFrame(list(enumerate(others + ruled)), "page_id long, url string")
    verdict = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert [verdict[i] for i in range(20)] == [verdict[i] for i in range(20, 40)]
    assert [verdict[i] for i in range(40, 130)] == ["block"] * 60 + ["allow"] * 30


def test_preferences(spark):
    turns = [
        (1, True, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (1, False, 0, "user", "hi"), (1, False, 1, "assistant", "bad <|im_end|>"),
        (2, True, 0, "user", "same"), (2, False, 0, "user", "same"),
        (3, True, 0, None, None), (None, True, 0, "user", "no pair"),
    ]
    df = spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")
    found = {r.pair_id: r for r in preference.format_preferences(df).collect()}
    assert found[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and found[1].shared_turns == 1
    assert [(s.text, s.trained) for s in found[1].chosen] == [("<|im_start|>assistant\n", False), ("good<|im_end|>", True), ("\n", False)]
    assert found[1].rejected[1].text == "bad <im_end><|im_end|>"
    assert (found[2].shared_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert found[3].shared_turns == 0 and len(found[3].chosen) == 3 and found[3].rejected == []
    assert set(found) == {1, 2, 3}
