"""What the queries return, column by column, against plain Python over the same tables."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from carelens.llm import private_data, queries
from carelens.sources.tables import read_table
from tests.llm.test_table_operators import spans_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _columns(df, *names):
    assert df.columns[:len(names)] == list(names)
    return Counter(tuple(r)[:len(names)] for r in df.collect())


def _table(spark, tables, name, *columns):
    return [tuple(r) for r in read_table(spark, tables, name).select(*columns).collect()]


def test_private_data(spark, tables):
    found = queries.document_private_data(spark, tables)
    expected = Counter()
    for doc_id, text in _table(spark, tables, "documents", "doc_id", "text"):
        spans = spans_of(text or "")
        named = ",".join(f"{private_data.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        expected[(doc_id, *[sum(s[1] == k for s in spans) for k in range(4)], hashlib.sha256(named.encode()).hexdigest())] += 1
    assert found.columns[6] == "spans"
    assert _columns(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_archived_pages(spark, tables):
    pages = [(k, (html or "").encode()) for k, html in _table(spark, tables, "pages", "page_id", "html")]
    first = {}
    for k, body in pages:
        if len(body) >= 100 and k is not None:
            first[body] = min(k, first.get(body, k))
    expected = Counter()
    for k, body in pages:
        again = k is not None and first.get(body, k) != k
        expected[(k, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first[body] if again else None)] += 1
    assert _columns(queries.page_archive(spark, tables), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_url_rules(spark, tables):
    expected = {}
    for k, url in _table(spark, tables, "pages", "page_id", "url"):
        host, path = re.match(r"(?s)[^/?#]*([^?#]*)", url.partition("://")[2]).group(0, 1) if url and "://" in url else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host[:len(host) - len(path)])
        fitting = [(len(h + p), h + p, verdict) for h, p, verdict in queries.URL_RULES
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected[k] = (host, path, *(max(fitting)[1:] if fitting else (None, None)))
    found = queries.page_verdicts(spark, tables)
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    for r in found.collect():
        host, path, rule, verdict = expected[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block")
        assert verdict is None or r.verdict == verdict


def test_source_mix(spark, tables):
    found = queries.source_mix(spark, tables)
    documents = _table(spark, tables, "documents", "doc_id", "text", "source")
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for d, text, _ in documents}
    held = defaultdict(int)
    for d, _, source in documents:
        held[source] += size[d]
    assert found.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    rows = found.collect()
    assert Counter(r.doc_id for r in rows) == Counter(d for d, _, _ in documents)
    assert all(r.size == size[r.doc_id] and r.source_size == held[r.source] and r.taken <= 3 * r.size for r in rows)
    # Weights 1, 2, 3 in turn; what exceeds three times a source's size is shared out again.
    names, whole = sorted(held, key=lambda s: (s is None, s)), sum(held.values())
    full, weight = set(), {s: k % 3 + 1 for k, s in enumerate(names)}
    while True:
        left = whole - sum(3 * held[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in names if o not in full) for s in names if s not in full}
        if not (above := {s for s, t in share.items() if t > 3 * held[s]}):
            break
        full |= above
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(share.get(r.source, 3 * held[r.source]))
    assert all(taken[s] == pytest.approx(share.get(s, 3 * held[s]), abs=1 + 0.001 * whole) for s in names)


def test_near_duplicates(spark, tables):
    documents = _table(spark, tables, "documents", "doc_id", "text")
    sizes = {}
    for d, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sizes[d] = len({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))}) if words else 0
    rows = queries.document_duplicates(spark, tables)
    assert rows.columns[:4] == ["doc_id", "n_shingles", "component_id", "kept"]
    rows = rows.collect()
    assert Counter(r.doc_id for r in rows) == Counter(d for d, _ in documents)
    assert all(r.n_shingles == sizes[r.doc_id] and r.component_id <= r.doc_id and r.kept == (r.doc_id == r.component_id) for r in rows)
