"""Page, URL, embedding and suffix-array operators on small made-up rows with odd ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import embedding_links, page_text, url_filter
from llm.suffix_array import common_prefixes, suffix_array


def test_suffix_array_and_prefixes_match_sorting():
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = np.append(np.tile(rng.integers(1, rng.integers(2, 6), rng.integers(1, 30)), rng.integers(1, 4)), 0)
        plain = text.tolist()
        order = sorted(range(len(plain)), key=lambda i: plain[i:])
        array = suffix_array(text)
        assert array.tolist() == order
        before, common = common_prefixes(text, array)
        for a, b in zip(order, order[1:]):
            n = next(k for k in range(len(plain)) if plain[a + k] != plain[b + k])
            assert (before[b], common[b]) == (a, n)


def test_labeller_finds_the_article_on_unseen_layouts():
    weights, rng = page_text.train_labeller(), np.random.default_rng(77)
    right = total = 0
    for _ in range(100):
        page, labels = page_text.made_up_page(rng)
        odds = page_text.label(weights, [page_text.vectors(list(page_text.blocks(page)))])[0]
        right, total = right + int(((odds > 0) == labels).sum()), total + len(labels)
    assert right > 0.98 * total


def test_page_text_of_odd_pages(spark):
    page = ('<html><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>First  <b>par</b>agraph, quite long.<br>'
            '<p>Second one &lt;here&gt;.</article><script>var t="</p>";</script><footer>&copy; x</footer>')
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page)], "text long, html string")
    found = {r["page"]["text"]: r["text"] for r in page_text.extract_text(rows, page_text.train_labeller()).collect()}
    article = "A & B First paragraph, quite long. Second one <here>."
    assert found == {1: article, 2: "", 3: "", 4: article}


def test_url_rules_and_model(spark):
    urls = {"http://WWW.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
            "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://a.com/x#y": ("a.com", "/x", "com/", "allow"), "x://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
            "no scheme": ("", "", None, None), None: ("", "", None, None)}
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), model).collect()
    for r in rows:
        host, path, rule, verdict = urls[r["page"]["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] in ((verdict,) if verdict else ("allow", "block"))


def test_url_model_on_held_out_hosts(spark):
    """No address of a host that is judged here was learned from."""
    urls = url_filter.labelled_urls(spark).withColumn("held_out", F.xxhash64(url_filter.host_of(F.col("url"))) % 4 == 0)
    model = url_filter.fit_url_model(urls.where("not held_out"))
    score = url_filter.block_score(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")), model)
    right = ((score > 0) == (F.col("label") == 1)).cast("int")
    judged = dict(urls.where("held_out").groupBy("label").agg(F.avg(right)).collect())
    assert judged[0.0] >= 0.95 and judged[1.0] >= 0.7, judged


def test_url_model_allows_unknown_names(spark):
    """Made-up names without any meaning, beside sites that only sell or track."""
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    urls = [f"https://{name}.example.org/en/{k}" for k, name in enumerate(["lorvane", "www.mistelau", "tarkopin", "m.quendril"])]
    urls += ["https://www.casino-king.example.net/de/77.html", "http://best-porn.example.com/"]
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), model, rules=[]).collect()
    assert [r["verdict"] for r in rows] == ["allow"] * 4 + ["block"] * 2


@pytest.mark.parametrize("size", [0, 400])
def test_embedding_links_match_all_pairs(spark, size):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((size // 8 + 1, 12))
    vectors = [(centres[k // 8] + 0.12 * rng.standard_normal(12)).tolist() for k in range(size)]
    vectors += [vectors[0]] * 30 + [None, [0.0] * 12, [float("nan")] * 12, [None] * 12] if size else []
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.link_vectors(rows).collect()}
    good = size + 30 if size else 0
    first, links = list(range(len(vectors))), np.zeros((good, good), bool)
    if size:
        units = np.array(vectors[:good])
        units /= np.linalg.norm(units, axis=1)[:, None]
        links = units @ units.T >= 0.95
        for _ in range(good):
            new = [min(first[j] for j in np.flatnonzero(links[i])) for i in range(good)]
            if new == first[:good]:
                break
            first[:good] = new
    assert found == {k: (int(links[k].sum()) - 1 if k < good else 0, first[k]) for k in range(len(vectors))}
