"""The training-data operators on small made-up rows, against plain Python versions of each."""

from __future__ import annotations

import hashlib
import io
import math
import random
import zipfile

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from optsense.llm import archives, decontamination, language_id, line_dedup, mixing, sharding, simhash, toxicity, url_filter, vector_dedup
from optsense.llm.graph import connected_components

DOCS = "doc_id long, text string, source string, size int, node string"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 7, "x") for i, t, s in rows], DOCS)


def _smallest_reachable(n, linked):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_simhash_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None, "a"), (1, "", "a"), (2, "One", "a"), (3, "one ", None)]
    for i in range(4, 90):
        text = rng.choices(words, k=rng.choice((2, 40, 300)))
        rows.append((i, " ".join(text), "a"))
        if i % 3 == 0:
            text[5 % len(text)] = "changed"
            rows.append((i + 1000, " ".join(text), "a"))
    prints = []
    for _, text, _ in rows:
        tokens = (text or "").lower().split()
        shingles = [" ".join(tokens[k:k + 3]) for k in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    roots = _smallest_reachable(len(rows), lambda i, j: (prints[order[i]] ^ prints[order[j]]).bit_count() <= 3)
    expected = {rows[order[i]][0]: (prints[order[i]], rows[order[r]][0]) for i, r in enumerate(roots)}
    found = simhash.simhash_components(_docs(spark, rows)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == expected


def test_gray_index_joins_a_large_near_group():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 4, dtype=np.uint64)
    codes = np.unique(np.concatenate([b ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) for b in base]))
    pairs = list(simhash._spanning_links(codes, 3))
    assert len(pairs) == len(codes) - 4
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8))
    points = [list(map(float, base[i % 12] + rng.normal(scale=0.04, size=8))) for i in range(150)]
    rows = [(i, p, i % 2) for i, p in enumerate(points)] + [(200 + i, points[i], i % 2) for i in range(4)]
    rows += [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 1), (303, points[0], None), (304, [None] * 8, 0)]
    usable = [(i, np.array(p) / np.linalg.norm(p), label) for i, p, label in rows if i < 300]

    def linked(i, j):
        return usable[i][2] == usable[j][2] and usable[i][1] @ usable[j][1] >= 0.98

    roots = _smallest_reachable(len(usable), linked)
    expected = {
        usable[i][0]: (sum(linked(i, j) for j in range(len(usable)) if i != j), usable[roots[i]][0]) for i in range(len(usable))
    } | {i: (0, i) for i in range(300, 305)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block_rows in (16, 4096):
        found = vector_dedup.vector_components(vectors, block_rows=block_rows).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = _docs(spark, [*rows, (5000, None, "a"), (5001, "", "z")])
    mix = mixing.mix_sources(docs).cache()
    by_source = mix.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.expr("copies * size")).alias("taken")
    ).collect()
    total = sum(r["size"] for r in by_source)
    assert sum(r["target"] for r in by_source) == pytest.approx(total)
    assert all(abs(r["taken"] - r["target"]) <= 120 and r["target"] <= 3 * r["size"] for r in by_source)
    assert mix.count() == 902 and mix.agg(F.max("copies")).first()[0] <= 3
    assert sorted(mix.collect(), key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    taken = mixing.take_mix(docs, mix)
    assert taken.columns == docs.columns and taken.count() == mix.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_fit_and_split_only_when_needed(spark):
    rows = [(i, "x" * (i % 90), "a") for i in range(700)] + [(900, "y" * 5000, "a"), (901, None, "a")]
    found = sharding.shard_documents(_docs(spark, rows), 2000).collect()
    sizes: dict[str, int] = {}
    for r in found:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["n_bytes"]
    assert len(found) == 702 and all(r["shard_bytes"] == sizes[r["shard"]] for r in found)
    assert all(r["oversized"] == (r["shard_bytes"] > 2000) for r in found)
    assert {r["doc_id"] for r in found if r["oversized"]} <= {900} | {r["doc_id"] for r in found if r["n_bytes"] == 0}
    for shard in sizes:  # a bucket exists only because the one above it didn't fit
        assert not shard or sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > 2000
    assert sharding.shard_documents(_docs(spark, rows).limit(0), 2000).count() == 0


def test_archives_round_trip(spark, tmp_path):
    body = "<p>" + "é" * 200 + "</p>"
    rows = [(1, "http://a/ b\r\n", body), (2, None, body), (3, "x", None), (4, "y", ""), (5, "z", "short"), (6, "z", "short"), (7, "q", "€" * 70000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    table = archives.write_archives(pages, str(tmp_path / "out"))
    found = {int(r["page_id"]): r for r in archives.read_records(archives.archive_index(table)).collect()}
    assert {i for i, r in found.items() if r["record_type"] == "revisit"} == {2} and found[2]["refers_to"] == "1"
    for i, _, html in rows:
        payload = (html or "").encode()
        assert found[i]["payload_digest"] == hashlib.sha256(payload).hexdigest() and found[i]["payload_bytes"] == len(payload)
        assert i == 2 or bytes(found[i]["payload"]) == payload
    assert archives.archived_pages(pages.limit(0)).count() == 0


def test_zip_members_with_64_bit_fields():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        with archive.open("wide", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        archive.writestr("packed", b"a" * 99, zipfile.ZIP_DEFLATED)
    members = archives.zip_members(out, out.tell())
    assert list(members) == ["wide"]
    assert out.getvalue()[members["wide"].offset:][:members["wide"].size] == b"stored bytes"
    with pytest.raises(ValueError):
        archives.zip_members(io.BytesIO(b"no archive"), 10)


def test_passages_match_brute_force(spark):
    rng = random.Random(2)
    words = ["a", "b", "Über", "c9", "d"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((2, 5, 9))))) for i in range(12)] + [(99, None), (98, "..."), (3, "a b")]
    rows = [(i, ", ".join(rng.choices(words + ["other"], k=rng.randint(0, 80))), "a") for i in range(80)] + [(100, None, "a"), (101, "", "a")]
    windows: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        tokens = decontamination.text_words(text)
        for k in range(max(1, len(tokens) - 3) if tokens else 0):
            windows.setdefault(tuple(tokens[k:k + 4]), set()).add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 40):
        found = decontamination.contamination(
            decontamination.find_passages(_docs(spark, rows), benchmark, window=4, max_block_bytes=block_bytes)
        ).collect()
        for r in found:
            tokens, hit, ids = decontamination.text_words(r["text"]), set(), set()
            for window, names in windows.items():
                for k in range(len(tokens) - len(window) + 1):
                    if tuple(tokens[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        ids |= names
            digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
            assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (len(tokens), len(hit), len(ids), digest)


def test_url_rules_and_reputation(spark):
    rules = [url_filter.UrlRule(*r.split()) for r in ("allow com/", "block example.com/en/", "allow www.example.com/en/")]
    urls = [
        ("http://Example.COM/en/1?q=/x", "example.com/en/"), ("http://a.www.example.com/en/", "www.example.com/en/"),
        ("http://notexample.com/en/", "com/"), ("http://example.com", None), ("nothing", None), (None, None),
        ("http://casino-win.org/a", None), ("http://fine.org/a", None),
    ]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls * 3)], "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[i]["rule"] for i in range(len(urls))] == [rule for _, rule in urls]
    assert found[0]["verdict"] == "block" and found[0]["path"] == "/en/1" and found[4]["host"] == ""
    assert found[6]["verdict"] == "block" and found[7]["verdict"] == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_host_reputation_matches_direct_formula(spark):
    # Hosts of one domain are all bad or all good; those of the other mix bad and good pages.
    pages = [("x.one.org", 1)] * 2 + [("y.one.org", 0)] * 5 + [("z.one.org", 1)] + [("v.one.org", 0)] * 3
    pages += [("a.two.org", i % 4 == 0) for i in range(8)] + [("b.two.org", i % 3 == 0) for i in range(6)] + [("c.two.org", None)]
    rows = spark.createDataFrame([(h, None if b is None else bool(b)) for h, b in pages], "host string, bad boolean")

    def shrunk(prior: dict, parts: dict) -> dict:
        """Posterior share and bound of each member; ``parts`` gives its parent, pages and bad pages."""
        several = [(n, k, prior[up]) for up, n, k in parts.values() if n > 1]
        mixed = min(1, sum(k * (n - k) / (n - 1) for n, k, _ in several) / sum(n * p * (1 - p) for n, _, p in several))
        weight = 10 if mixed == 1 else min(10, max(0.25, mixed / (1 - mixed)))
        out = {}
        for name, (up, n, k) in parts.items():
            share = (prior[up] * weight + k) / (n + weight)
            out[name] = share, max(0, share - math.sqrt(share * (1 - share) / (n + weight + 1)))
        return out

    def counts(cut) -> dict:
        found = {}
        for host, bad in pages:
            n, k = found.get(cut(host), (0, 0))
            found[cut(host)] = n + (bad is not None), k + bool(bad)
        return found

    def means(level: dict) -> dict:
        return {name: share for name, (share, _) in level.items()}

    total = counts(lambda h: "all")["all"]
    suffixes = shrunk({"all": (total[1] + 0.5) / (total[0] + 1)}, {"org": ("all", *total)})
    domains = shrunk(means(suffixes), {d: ("org", *c) for d, c in counts(lambda h: h[2:]).items()})
    expected = shrunk(means(domains), {h: (h[2:], *c) for h, c in counts(str).items()})
    found = {r["host"]: (r["bad_share"], r["bad_at_least"]) for r in url_filter.host_reputation(rows).collect()}
    assert found.keys() == expected.keys()
    for host, values in expected.items():
        assert found[host] == pytest.approx(values), host


def test_small_junk_hosts_are_blocked_where_hosts_are_all_bad_or_all_good(spark):
    urls = ["http://casino-win.org/a"] + [f"http://site{i % 40}.org/{i}" for i in range(200)] + ["http://free-bets.org/"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {r["host"] for r in url_filter.judge_urls(pages, []).where("verdict = 'block'").collect()}
    assert blocked == {"casino-win.org", "free-bets.org"}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"en": ["the", "ing", "tion", "er"], "de": ["sch", "ung", "ein", "ß"], "fr": ["eau", "oui", "é", "ment"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    labelled = spark.createDataFrame([(text(lang, 40), lang) for lang in ("en", "de") for _ in range(40)] + [(None, "en"), ("x", None)], "text string, lang string")
    models = language_id.learn_languages(labelled)
    tests = [(text("en", 30), "en"), (text("de", 30), "de"), (None, "und"), ("12 ?!", "und"), ("", "und")]
    docs = spark.createDataFrame([*tests, (text("fr", 60), "unknown")], "text string, lang string")
    found = language_id.identify_language(docs, models).select("lang", "language.*").collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found if r["lang"] != "unknown")
    assert [r["accepted"] for r in found] == [True, True, False, False, False, False]
    assert language_id.learn_languages(labelled.limit(0)) is None
    assert language_id.identify_language(docs, None).where("language.lang_pred != 'und'").count() == 0


def test_rare_language_beside_a_large_alphabet(spark):
    # Made-up texts: random ideographs have over two million sequences of four.
    points = np.random.default_rng(5).integers(0x4E00, 0x9FA0, (42, 50_000))
    rare = "sprook ventil marg dosk pravel ontrig "
    rows = [("".join(map(chr, row)), "a") for row in points] + [(rare, "z")]
    models = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string").repartition(8), block_values=1 << 20)
    assert models.languages == ["a", "z"] and len(models.grams[4].blocks) > 1
    found = language_id.identify_language(spark.createDataFrame([(rare,), (rows[0][0][:500],)], "text string"), models)
    assert [r["lang_pred"] for r in found.select("language.*").collect()] == ["z", "a"]


def test_toxicity_learns_words_and_context(spark):
    # Made-up words stand for insults.
    rng = random.Random(6)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["glorbish", "snarfle"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text"))
    assert model.score("you glorbish thing") >= 0.7 > model.score("word1 word2") >= 0
    assert model.score("I said nothing. They will kill you") >= 0.7
    assert model.score("you are not a glorbish") < model.score("you are a glorbish")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "snarfle " * 50000)], "doc_id long, text string")
    scores = [r["score"] for r in toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()]
    assert max(scores[:2]) < 0.7 <= scores[2] <= 1
    assert toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text").limit(0)).insults == []


def test_words_that_insult_only_where_a_text_is_full_of_them(spark):
    # Made-up words stand for a family of insults whose forms are each rare, and which clean texts use once.
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcde", k=6)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=120)
        for at in rng.sample(range(120), 5 if i % 6 == 0 else i % 3 == 1):
            words[at] = "vlorm" + "".join(rng.choices("abcdefghij", k=4))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text"))
    assert model.insults == [] and model.families == ["vlo"]
    filler = " ".join(plain[:100])
    assert model.score(f"{filler} vlormxyz {filler}") < 0.7 <= model.score(f"{filler} vlormxyz vlormzyx")


def test_copied_toxic_text_hides_no_insults(spark):
    # Made-up words stand for insults; the copied text is made up too.
    rng = random.Random(7)
    plain = ["".join(rng.choices("abcde", k=6)) for _ in range(300)]
    copied = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400))
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=30)
        if i % 6 == 0:
            words[rng.randrange(30)] = "glorbish"
        rows.append((i, copied if i % 3 == 1 else " ".join(words), int(i % 6 == 0 or i % 3 == 1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text")).insults == ["glo"]


def test_every_removed_line_has_a_near_copy_that_stays(spark):
    # Seven made-up lines, each one word away from the one before: every other one stays.
    words = [f"word{i}" for i in range(8)]
    chain = [" ".join([f"new{i}" for i in range(n)] + words[n:]) for n in range(7)]
    repeated = line_dedup.repeated_lines(_docs(spark, [(i, line, "a") for i, line in enumerate(chain)]))
    assert sorted((r["doc"], r["earlier"]["doc"]) for r in repeated.collect()) == [(1, 0), (3, 2), (5, 4)]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.choice((2, 5, 7)))) for _ in range(60)]
    rows = []
    for i in range(60):
        chosen = []
        for line in rng.choices(lines, k=4):
            words = line.split(" ")
            edit = rng.choice(("keep", "drop", "change", "add"))
            at = rng.randrange(len(words))
            words[at:at + (edit in ("drop", "change"))] = {"keep": [], "drop": [], "change": ["z"], "add": ["y"]}[edit]
            chosen.append(" ".join(words))
        rows.append((i, "\n".join([*chosen, ""]), "a"))
    docs = _docs(spark, [*rows, (100, None, "a"), (101, "", "a")])

    def near(a, b):
        def cut(words):
            return {(i, tuple(words[:i] + words[i + 1:])) for i in range(len(words))}

        inserted = tuple(a) in {v for _, v in cut(b)} or tuple(b) in {v for _, v in cut(a)}
        return inserted or bool(cut(a) & cut(b))

    expected, seen = {}, []
    for i, text, _ in rows:
        for k, line in enumerate(text.split("\n")):
            words = line.split(" ")
            if line and any(words == o or (min(len(words), len(o)) >= 5 and near(words, o)) for o in seen):
                expected.setdefault(i, []).append(k)
            elif line:
                seen.append(words)
    repeated = line_dedup.repeated_lines(docs)
    found = {r["doc_id"]: r["removed_lines"] for r in line_dedup.line_report(docs, repeated).collect()}
    assert {i: k for i, k in found.items() if k} == expected and len(found) == 62
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.remove_lines(docs, repeated).collect()}
    assert cleaned[100] is None and cleaned[0] == "\n".join(x for k, x in enumerate(rows[0][1].split("\n")) if k not in expected.get(0, []))
