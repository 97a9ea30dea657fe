"""Repeated runs, address rules and the source audit against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from surveyqa.llm import repeated_runs, source_divergence, url_rules

DOCS = "doc_id long, text string, lang string, source string, runs string, collapsed int"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing all words that lie a period apart."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            smaller = any(run[r:] == run[:-r] for r in range(1, q))
            if end > start and len(run) >= max(6, 4 * q) and not smaller:
                found.append((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    random = np.random.default_rng(1)
    for _ in range(500):
        size, period = int(random.integers(0, 60)), int(random.integers(1, 9))
        words = random.integers(0, random.integers(1, 4), size)
        first, last = sorted(random.integers(0, size + 1, 2))
        for i in range(first + period, last):
            words[i] = words[i - period]
        assert [tuple(r) for r in repeated_runs.periodic_runs(words).tolist()] == plain_runs(words.tolist())


def test_summaries_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "go " * 9, "a b c\t" * 5 + "d d d d d d d", "x" * 3000, "é 日本 " * 4, "no no no no no",
             "w " * 20_000 + " ".join(map(str, range(20_000)))]
    rows = [(i, text, None, None, "kept", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], (None, "go " * 9, None, None, None, None)], DOCS)
    found = repeated_runs.run_summary(docs.repartition(3)).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[4 if row.doc_id is None else row.doc_id] or "")
        runs = [(0, 20_000, 1)] if len(words) > 9999 else plain_runs(words)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        stays = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(stays).encode()).hexdigest()
    wide = repeated_runs.with_runs(docs)
    assert wide.columns == [*docs.columns, "runs_", "collapsed_"]
    assert {r.collapsed_ for r in wide.where("doc_id = 5").collect()} == {"a b c d"}
    assert repeated_runs.run_summary(docs.limit(0)).count() == 0


URLS = [
    None, "", "no address", "http://", "HTTP://Example.NET/en/1", "https://a.b.example.net/en", "https://a.example.net/en/x?q=/en/",
    "http://badexample.net/", "http://example.net", "http://net/", "http://example.net:80/en/", "http://x.org/fr/2#top",
    "http://org/fra/", "http://example.com/de/", "http://example.com/DE/", "x://y://example.com/de/", "http://a.org?u=://b.net/",
    "http://" + "s." * 5000 + "net/" + "a/" * 5000, "http://x.shop/salesroom/1", "http://x.shop/sales/deep/1", "http://é.example.net/en/",
]


@pytest.mark.parametrize("trie_chars", [1, 1 << 20])
def test_address_verdicts_equal_testing_every_rule(spark, trie_chars):
    rules = [*url_rules.DEFAULT_RULES, url_rules.Rule("shop", "/sales", "block"), url_rules.Rule("shop", "/sales/deep/", "allow"),
             url_rules.Rule("x.org", "", "allow"), url_rules.Rule("org", "/fr/", "block")]
    pages = spark.createDataFrame([(i, url, "kept") for i, url in enumerate(URLS)], "page_id long, url string, rule string")
    out = url_rules.judge_urls(pages, rules, trie_chars=trie_chars)
    assert out.columns == ["page_id", "url", "rule", "host", "path", "rule_", "verdict"]
    rows = out.collect()
    assert len(rows) == len(URLS)
    for row in rows:
        scheme, found, rest = (row.url or "").partition("://")
        host = re.match(r"[^/?#]*", rest).group() if found else ""
        path = re.match(r"[^?#]*", rest[len(host):]).group()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        assert (row.host, row.path, row.rule) == (host, path, "kept")
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: (r.host.count("."), len(str(r)), r.verdict == "block"), default=None)
        assert (row.rule_, row.verdict) == ((str(best), best.verdict) if best else (None, "allow"))
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_unknown_verdicts_are_refused(spark):
    with pytest.raises(ValueError, match="'drop'"):
        url_rules.judge_urls(spark.range(0).selectExpr("'' AS url"), [url_rules.Rule("net", "/", "drop")])


def plain_audit(rows: list[tuple], least: int, top: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, seen in documents.items():
        kept = [term for term, n in seen.items() if n >= least]

        def rates(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: rates(count) for (of, source), count in counts.items() if of == lang}
        usual = rates(sum((count for (of, _), count in counts.items() if of == lang), Counter()))
        for source, mine in own.items():
            pairs = [(sum(abs(mine[t] - other[t]) for t in kept), name) for name, other in own.items() if name != source]
            above = [(mine[t] - usual[t], t) for t in kept if counts[lang, source][t] and mine[t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", above, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"shard_terms": 3, "hash_bytes": 400}])
def test_source_audit_equals_brute_force(spark, limits):
    random = np.random.default_rng(2)
    words = "river Stone BRIDGE water Ärger ärger 日本語 it's e-mail x2y house".split()
    rows = [(["en", "de", None][i % 3], "abcd"[int(random.integers(0, 4))], " ".join(random.choice(words, 12))) for i in range(150)]
    rows += [("en", None, None), ("en", "", " 12 "), ("fr", "a", "seul"), ("fr", "b", None), ("xx", "only", "")] + rows[:5]
    docs = spark.createDataFrame([(i, t, lang, source, None, None) for i, (lang, source, t) in enumerate(rows)], DOCS)
    found = source_divergence.audit_sources(docs.repartition(4), min_documents=20, top=4, **limits)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, 20, 4)


def test_source_audit_of_no_documents(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_perfect_hash_numbers_every_value_once():
    values = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    table = source_divergence.PerfectHash(source_divergence.PerfectHash.build(values))
    assert sorted(table.slots(values).tolist()) == list(range(5000))


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "PART", 7)
    text = "Straße über a BB ccc-dddddddddddd! eé".encode()
    assert b" ".join(t for part in source_divergence.terms(text) for t in part).decode() == "straße über a bb ccc dddddddddddd eé"
