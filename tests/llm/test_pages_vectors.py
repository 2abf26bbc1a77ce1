"""Archives, URL verdicts and embedding links on small rows made up for the tests."""

import numpy as np
import pytest

from pitwall.llm import archives, graph, near_vectors, url_reputation
from pitwall.sources.workspace import fresh_dir

LONG = b"x" * 120 + b"\r\n\r\nWARC/1.0\r\n\xc3\xa9"


def http(number, payload):
    return b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n" % number + payload


def arc(version, captures):
    """An archive file as old crawlers wrote them."""
    about = b"%d 0 test\nURL IP-address Archive-date Content-type Archive-length\n" % version
    parts = [b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n%s" % (len(about), about)]
    for url, block in captures:
        more = b"200 - - 0 a.arc " if version == 2 else b""
        parts.append(b"%s 192.0.2.1 20010203040506 text/html %s%d\n%s" % (url, more, len(block), block))
    return b"\n".join(parts) + b"\n"


@pytest.mark.parametrize("version", [1, 2])
def test_arc_becomes_warc(spark, version):
    source, target = fresh_dir(spark, "arc"), fresh_dir(spark, "warc")
    captures = [(b"http://b.org/x y", http(5, LONG)), (b"http://a.org/", http(3, LONG)), (b"http://c.org/", http(9, b"")), (b"dns:a.org", b"20010203 192.0.2.1\n")]
    files = spark.createDataFrame([(arc(version, captures),)], "value binary")
    files.selectExpr("cast(value as string)").write.text(source)
    archives.convert_arc(spark, source, target)
    records = {r["number"]: r for r in archives.read_warc(spark, target).collect()}
    assert {n: r["record_type"] for n, r in records.items()} == {5: "revisit", 3: "response", 9: "response", None: "response"}
    assert records[3]["payload"] == LONG and records[None]["payload"] == captures[3][1]
    assert records[5]["refers_to"] == records[3]["record_id"]
    assert records[5]["payload_digest"] == records[3]["payload_digest"]
    pages = {r["page_id"]: r for r in archives.archived_pages(spark, target).collect()}
    assert (pages[5]["payload_bytes"], pages[5]["refers_to"]) == (len(LONG), 3)


def test_long_http_heads_are_no_payload():
    head = b"HTTP/1.1 200 OK\r\nX-Filler: %s\r\nX-Page-Id: 8\r\n\r\n" % (b"x" * 100_000)
    parts = archives._http(memoryview(head + LONG), "X-Page-Id")
    assert [bytes(parts[0]), bytes(parts[1]), parts[2]] == [head, LONG, 8]
    assert bytes(archives._http(memoryview(head[:-4]), "X-Page-Id")[1]) == head[:-4]


def test_rules_and_url_parts(spark):
    urls = {
        1: "http://A.example.org/en/17?x#y", 2: "https://example.org/es/", 3: "http://b.org/z", 4: "http://badexample.org/es/1",
        5: "ftp://q.com/de/1", 6: "http://q.com", 7: None, 8: "no scheme", 9: "http://a.b?u=http://c.com/de/",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_reputation.page_verdicts(pages).collect()}
    assert found == {
        1: ("a.example.org", "/en/17", "example.org/en/1", "block"), 2: ("example.org", "/es/", "example.org/es/", "block"),
        3: ("b.org", "/z", "org/", "allow"), 4: ("badexample.org", "/es/1", "org/", "allow"), 5: ("q.com", "/de/1", "com/de/", "block"),
        6: ("q.com", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("a.b", "", None, "allow"),
    }
    assert url_reputation.page_verdicts(pages.limit(0)).collect() == []


def test_a_host_with_many_blocked_pages_loses_its_others(spark):
    urls = [f"http://{host}.com/{'de' if k % 20 < bad else 'fr'}/{k}" for host, bad in (("www.bad", 19), ("good", 1)) for k in range(200)]
    urls += ["http://www.bad.com/about", "http://good.com/about", "http://new.com/about", "http://new.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r["page_id"]]: (r["rule"], r["verdict"]) for r in url_reputation.page_verdicts(pages).collect()}
    assert [found[url] for url in urls[-4:]] == [(None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert found[urls[0]] == ("com/de/", "block") and found[urls[399]] == ("com/fr/", "allow")


def test_reputation_of_bad_hosts(spark):
    rows = [(f"{h}.spam.net", True) for h in "ab" for _ in range(60)] + [("c.spam.net", None)]
    rows += [(f"{h}.good.co.uk", k % 20 == 0) for h in "abcd" for k in range(60)] + [("new.org", None)]
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    found = {r["host"]: r for r in url_reputation.host_reputation(outcomes, long_suffixes=("co.uk",)).collect()}
    assert found["a.spam.net"]["rate"] > 0.9 > 0.2 > found["a.good.co.uk"]["rate"]
    # An unlabelled host is judged by its domain, and less surely.
    assert found["c.spam.net"]["rate"] > 0.8
    assert found["new.org"]["spread"] > found["a.spam.net"]["spread"]


@pytest.mark.parametrize("leaf_rows", [1000, 20])
def test_vector_links_equal_brute_force(spark, leaf_rows):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    points = np.concatenate([base, base[:20] + 0.02 * rng.standard_normal((20, 16)), base[:1] + 0.03 * rng.standard_normal((60, 16)), base[5:6], 3 * base[6:7]])
    rows = [(int(i), v.tolist(), int(i) % 2 if i < 60 else 0, "x") for i, v in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, points[0].tolist(), None, "x")]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, kept string"), leaf_rows=leaf_rows)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:len(points)]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(points), dtype=bool)
    group = np.arange(len(points))
    for _ in points:
        group = np.minimum(group, np.where(linked, group, len(points)).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(points))}
    expected |= {r[0]: (0, r[0], True) for r in rows[len(points):]}
    assert {r["vec_id"]: tuple(r)[1:] for r in found.collect()} == expected


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (105, 101), (103, 105)]
    found = {r["id"]: r["component_id"] for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {101: 101, 103: 101, 105: 101}
