"""Near duplicates, URL lists, mixing, sharding and the whole pipeline on small made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from lineflow.llm import mixing, sharding, simhash, url_filter, vectors


def components(nodes, linked):
    """Smallest reachable node of each node, by repeated search."""
    least = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in least:
                least[node] = start
                todo += [other for other in nodes if other not in least and linked(node, other)]
    return least


def plain_simhash(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(documents):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(50)}" for _ in range(900)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "two WORDS"]
    for text in base:
        for _ in range(6):
            words = text.split()
            words[rng.randrange(900)] = rng.choice(["ÉTÉ", "x", words[0]])
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    got = simhash.group_near_duplicates(documents(rows)).collect()
    prints = {i: plain_simhash(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    least = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got} == least
    assert len(set(least.values())) < len(rows) - 10
    kept = simhash.drop_near_duplicates(documents(rows)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(least.values()))


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_null(documents):
    rows = [(1, "a b c"), (5, "a b c"), (5, "other words here"), (7, "twice"), (7, "twice"), (None, "no id"), (None, "no id"), (None, "twice")]
    kept = simhash.drop_near_duplicates(documents(rows)).collect()
    assert Counter(map(tuple, kept)) == Counter({(1, "a b c"): 1, (5, "other words here"): 1, (7, "twice"): 1, (None, "no id"): 1})


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_close_fingerprints_connect_all_within_the_distance(spark, distance):
    rng = random.Random(distance)
    prints = {0}
    for _ in range(60):
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << rng.randrange(63) for _ in range(rng.randint(1, 3))))
    prints = {p for p in prints if p < 1 << 63}
    edges = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance).collect()
    links = {(e.src, e.dst) for e in edges} | {(e.dst, e.src) for e in edges}
    assert components(prints, lambda a, b: (a, b) in links) == components(prints, lambda a, b: (a ^ b).bit_count() <= distance)
    with pytest.raises(ValueError):
        simhash.close_fingerprints(spark.createDataFrame([], "fingerprint long"), 3)


def test_linked_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK", 7)
    monkeypatch.setattr(vectors, "ROWS_PER_TILE", 300)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    rows = []
    for i in range(150):
        v = centres[i % 6 if i % 3 else 0] + rng.standard_normal(16) * 0.03
        rows.append((i, [float(np.float32(x)) for x in v], None if i % 29 == 0 else i % 2))
    rows += [(150 + k, rows[k][1], rows[k][2]) for k in range(1, 9)]
    rows += [(170, None, 1), (171, [0.0] * 16, 1), (172, [float("nan")] * 16, 1), (173, [None] * 16, 1), (174, [1.0] * 5, 1), (175, [], 1)]
    rows += [(176, [float("inf")] + [1.0] * 15, 1), (177, [1e-30] * 5, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.link_near_duplicates(df).collect()}

    def unit(v):
        if v is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = {i: unit(v) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}

    def linked(a, b):
        u, v = units[a], units[b]
        same = label[a] is not None and label[a] == label[b] and u is not None and v is not None and len(u) == len(v)
        return a != b and same and u @ v >= 0.93

    least = components(units, linked)
    assert got == {i: (sum(linked(i, j) for j in units), least[i], least[i] == i) for i in units}
    empty = spark.createDataFrame([], df.schema)
    assert vectors.link_near_duplicates(empty).count() == 0


def test_url_verdicts_match_plain_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x/y/", "block"), ("org", "/x/", "allow"), (None, "/", "block")]
    hosts = ["net", "a.NET", "example.net", "www.example.net", "notexample.net", "a.org", "b.a.org", "org", "com", "net.com", ""]
    paths = ["", "/", "/en/", "/en", "/en/1?q=/x/", "/x/y/z#/en/", "/x//y/", "//", "?/", "/X/y/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no url", "mailto:a@net/", "://net/", "a://b.net/://c.org/x/"]
    urls += urls[:3]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = url.partition("://")[2] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
        fits = [r for r in rules if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        want = (host, path, best and best[0] + best[1], best[2] if best else "allow")
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == want, url
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_filter.judge_urls(pages, none).collect()} == {"allow"}


def shared_out(sizes):
    """Targets by sharing the excess again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        unit = (total - sum(capped.values())) / max(1, sum(weight[s] for s in free))
        over = {s: 3.0 * sizes[s] for s in free if unit * weight[s] > 3.0 * sizes[s]}
        if not over:
            return capped | {s: unit * weight[s] for s in free}
        capped |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_share_the_excess(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(10 ** rng.uniform(0, 5)) for s in [None, "", "Z", "a", "é", "b1", "b2"]} | {"empty": 0}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = shared_out(sizes)
    assert {r.source: r.target for r in got} == pytest.approx(want)
    assert sum(want.values()) == pytest.approx(sum(sizes.values()))


def test_mix_comes_near_its_targets_and_repeats_itself(documents):
    rows = [(i, "w " * (1 + i % 7), None if i % 5 == 4 else "abcd"[i % 5 and i % 4]) for i in range(6000)]
    docs = documents(rows + [(None, None, "a"), (7, "", None)], "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs)
    taken, target = defaultdict(int), {}
    for r in plan.collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.06)
    mixed = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in plan.repartition(5).collect() if r.doc_id != 7 and r.copies}) + Counter(
        [7] * sum(r.copies for r in plan.collect() if r.doc_id == 7)
    )
    assert mixing.mix_sources(documents([], "doc_id long, text string, source string")).count() == 0


def test_small_uneven_sources_miss_their_target_by_half_a_document_at_most(documents):
    rng = random.Random(4)
    rows = [(i, "w " * int(10 ** rng.uniform(0, 4)), f"s{i % 9}" if i % 9 else None, 1, 2, 3) for i in range(200)]
    docs = documents(rows, "doc_id long, text string, source string, target int, copies int, chance int")
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in mixing.plan_mix(docs).collect():
        taken[r.source] += r.copies * r["size"]
        target[r.source], largest[r.source] = r.target, max(largest[r.source], r["size"])
    assert all(abs(taken[s] - target[s]) <= 0.7 * largest[s] for s in target)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 65537])
def test_permutation_visits_every_place_and_can_be_undone(size):
    order = sharding.Permutation(size, seed=9)
    places = order.place(np.arange(size))
    assert (np.sort(places) == np.arange(size)).all()
    assert (order.number(places) == np.arange(size)).all()


def test_shards_are_equal_gapless_and_reproducible(documents):
    rows = [(i % 90 if i else None, "same" if i % 2 else f"t{i}", i) for i in range(201)]
    docs = documents(rows, "doc_id long, text string, slot int")
    got = sharding.shard_rows(docs, 8).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [25] * 7 + [26]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shard_rows(docs.repartition(7), 8)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert sharding.shard_rows(documents([]), 8).count() == 0


def test_pipeline_on_odd_documents(spark, scratch):
    rng = random.Random(1)
    schema = "doc_id long, text string, lang string, source string, n_chars long, shard string, hits int"
    make = lambda words: " ".join(rng.choices(words, k=60))
    english, german = ["the", "house", "is", "small", "and", "old"], ["das", "haus", "ist", "klein", "und", "alt"]
    rows = [(i, make(german if i % 3 else english), "de" if i % 3 else "en", f"s{i % 4}") for i in range(60)]
    passage = " ".join(f"frage{i}" for i in range(20))
    rows += [(60, rows[0][1], "en", None), (61, rows[0][1].upper(), None, "s1"), (62, passage, "de", "s0"), (63, "12 34", "en", "s1")]
    rows += [(64, None, None, None), (65, "", None, "s2"), (None, make(english), "en", "s2"), (5, rows[5][1], "de", "s1")]
    spark.createDataFrame([(*r, 1, "x", 2) for r in rows], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], scratch))
    known, single, clean, mixed, shards = ([r.doc_id for r in df.collect()] for df in kept[1:])
    assert all(df.columns == docs.columns for df in kept[:-1])
    assert set(known) == {r[0] for r in rows} - {63, 64, 65}
    assert {0, 62, None} <= set(single) and not {60, 61} & set(single)
    assert set(single) - set(clean) == {62}
    assert set(mixed) <= set(clean) and max(Counter(mixed).values()) <= 6
    assert Counter(shards) == Counter(mixed)
    result = corpus_pipeline.run(spark, scratch)
    assert result.count() == len(shards)
    assert {"shard", "slot"} <= set(result.columns)


def test_documents_stay_when_no_language_is_labelled(spark, documents, scratch):
    rows = [(1, "the house", None), (2, "12 34", None), (3, None, None), (4, "das Haus", None)]
    docs = documents(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()) == [1, 4]


def test_pipeline_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
