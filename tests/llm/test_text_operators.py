"""Each text operator against a plain version of the same rule, on small rows with odd cases."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.llm import decontaminate, graph, lengths, licenses, packing, pages, passages, quality, sharding, tokens, toxicity
from rowtide.llm.near_duplicates import near_duplicates
from tests.llm.conftest import prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def shingles(text):
    w = words(text)
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute_components(rows):
    sets = [shingles(t) for _, t, *_ in rows]
    up = list(range(len(rows)))

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                up[root(i)] = root(j)
    ids = defaultdict(list)
    for i, row in enumerate(rows):
        ids[root(i)].append(row[0])
    return Counter(
        (row[0], len(sets[i]), min((x for x in ids[root(i)] if x is not None), default=None)) for i, row in enumerate(rows)
    )


def test_near_duplicates_equal_brute_force(spark, odd_docs, odd_rows, no_docs):
    got = near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_components(odd_rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates(no_docs).count() == 0


def test_large_group_of_near_copies_is_compared_in_blocks(spark):
    """Made-up edits around the threshold, in more texts than one block holds."""
    r, base = random.Random(3), prose(7, 150).split()
    rows = []
    for i in range(600):
        text = list(base)
        for k in r.sample(range(150), r.choice([1, 2, 3, 6])):
            text[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(text)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((x.doc_id, x.n_shingles, x.component_id) for x in got) == brute_components(rows)


def test_components_with_more_links_than_one_task_merges(spark, monkeypatch):
    monkeypatch.setattr(graph, "LOCAL", 40)
    links = [(i, i + 1) for i in range(100)] + [(500, 500 + i) for i in range(90)] + [(7, 7)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {500 + i: 500 for i in range(90)}


def test_shards_are_even_and_gapless(spark, odd_docs, no_docs):
    rows = [(1 if i % 3 else i, i % 50) for i in range(3000)] + [(None, None), (5, 3000)]  # one key holds most rows
    got = sharding.shard_by_size(spark.createDataFrame(rows, "key long, size long"), "key", "size", 7).toPandas()
    assert Counter(got["size"].fillna(-1)) == Counter(-1 if s is None else s for _, s in rows)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    sized = odd_docs.withColumn("size", F.length("text")).withColumn("shard", F.lit("old"))
    assert sharding.shard_by_size(sized, "doc_id", "size", 3).count() == odd_docs.count()
    assert sharding.shard_by_size(no_docs, "doc_id", "node", 3).count() == 0


def test_packed_ids_rebuild_every_document(odd_docs, odd_rows, no_docs):
    got = packing.pack_documents(odd_docs.where("doc_id <> 2"), RANKS, tokens=256).toPandas()
    used = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (used.length.cumsum() - used.length.transform(lambda x: x) == got.sort_values(["sequence_id", "offset"]).offset).all()
    assert used.length.sum().max() <= 256 and used.ngroups <= -(-got.length.sum() // 256) + 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, *_ in odd_rows:
        if doc_id not in (None, 2):
            own = got[got.doc_id == doc_id].sort_values("piece")
            ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            assert [zlib.crc32(x) for x in own.ids] == own.ids_crc32.tolist()
    assert packing.pack_documents(no_docs, RANKS).count() == 0


def test_best_fit_keeps_every_capacity():
    counts = {100: 50, 60: 31, 7: 400, 1: 13}
    for rule in ("norm", "dot"):
        held, seen = defaultdict(list), Counter()
        for length, first, n, sequence, _, each in packing.best_fit(counts, 128, 9, 11_000, (1, 0.5, 0.5), rule):
            assert first == seen[length]
            seen[length] += n
            for i in range(n):
                held[sequence + i // each].append(length)
        assert seen == counts
        assert all(sum(x) <= 128 and len(x) <= 9 and sum(v * v for v in x) <= 11_000 for x in held.values())


def test_all_capacities_choose_without_needing_more_sequences():
    r = random.Random(1)
    for spread in (40, 300, 900):
        counts = Counter(min(2048, int(r.expovariate(1 / spread)) + 1) for _ in range(5000))

        def used(weights, counts=counts):
            return max(run[3] - (-run[2] // run[5]) for run in packing.best_fit(counts, 2048, weights=weights))

        assert used(packing.WEIGHTS) <= used((1.0, 0.0, 0.0))
        assert packing.best_fit(counts, 2048) != packing.best_fit(counts, 2048, weights=(1.0, 0.0, 0.0))


def test_length_histogram_answers_every_limit(odd_docs, odd_rows, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n = np.array([len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t, *_ in odd_rows])
    got = lengths.length_histogram(odd_docs, RANKS).collect()
    assert {r.length for r in got} == set(n.tolist())
    for r in got:
        assert (r.n_docs, r.n_shorter, r.n_longer) == ((n == r.length).sum(), (n < r.length).sum(), (n > r.length).sum())
        assert (r.tokens_kept, r.tokens_upto) == (np.minimum(n, r.length).sum(), n[n <= r.length].sum())
        assert r.tokens_kept + r.tokens_cut == n.sum()
    assert lengths.length_histogram(no_docs, RANKS).count() == 0


def test_overlap_with_short_and_long_items(spark, odd_docs, no_docs):
    r = random.Random(1)
    items = [(i, " ".join(r.choice("abcde") for _ in range(r.choice([5, 9, 10, 11, 30])))) for i in range(20)]
    items += [(None, "lone words"), (21, None), (22, "?!"), (3, items[3][1])]
    docs = [(i, " ".join(r.choice("abcde") for _ in range(r.choice([0, 5, 10, 200])))) for i in range(120)]
    docs += [(200 + i, "zz " + (t or "") + ". zz") for i, (_, t) in enumerate(items)] + [(None, None)]
    windows = defaultdict(set)
    for i, t in items:
        w = re.findall(r"[a-z0-9]+", t or "")
        for a in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[a : a + 10])].add(i)
    want = Counter()
    for i, t in docs:
        w, hit, found = re.findall(r"[a-z0-9]+", t or ""), set(), set()
        for k in {len(x) for x in windows}:
            for a in range(len(w) - k + 1):
                if own := windows.get(tuple(w[a : a + k])):
                    hit |= set(range(a, a + k))
                    found |= own - {None}
        want[(i, len(w), len(hit), tuple(sorted(map(str, found))))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert Counter((x.doc_id, x.n_words, x.n_hit, tuple(x["items"])) for x in got) == want
    assert decontaminate.contamination(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(no_docs, benchmark).count() == 0


def test_quality_counts_and_adaptive_verdict(spark, odd_docs, no_docs):
    def count(text):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(grams)
        repeated = {j for i, g in enumerate(grams) if often[g] > 1 for j in (i, i + 1, i + 2)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    got = quality.judge(odd_docs).collect()
    want = Counter((r.doc_id, *count(r.text)) for r in odd_docs.collect())
    assert Counter((r.doc_id, *(r[c] for c in quality.COUNTS)) for r in got) == want
    assert all(r.kept is not None and not (r.base_failed and r.kept) for r in got)
    assert quality.judge(no_docs).count() == 0
    rows = [(i, prose(i, 80), "en", "web") for i in range(60)] + [(99, prose(99, 80).replace(" ", "## "), "en", "web")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in judged.where("NOT kept").collect()] == [99]


def test_no_size_of_a_group_flips_its_thresholds(spark):
    rows = [("en", "web" if i % 3 else "small", 100, 400 + i % 50, i % 7, 10, 0, 0) for i in range(900)]
    names = "lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

    def limit(n):
        group = [("en", "forum", 100, 900 + i % 50, 0, 10, 0, 0) for i in range(n)]
        found = quality.thresholds(spark.createDataFrame(rows + group, names)).where("source = 'forum'")
        return found.select("fences.chars_per_word_to").first()[0]

    limits = [limit(n) for n in (1, 199, 200, 201, 5000)]
    assert limits == sorted(limits) and limits[3] - limits[1] < 0.1 and limits[4] - limits[0] > 2


def test_licenses_across_lines_and_longest_rule(spark, odd_docs, no_docs):
    s = licenses.SENTENCES
    rows = [
        (1, "Some code.\nReleased under the MIT License.\nMore."),
        (2, "no punctuation\nLicensed under the Apache License, Version 2.0."),
        (3, "\n".join([s["bsd-grant"].replace("with or", "with\nor"), s["bsd-source"], s["bsd-binary"], s["bsd-names"]])),
        (4, f"{s['mit-condition']} {s['mit-grant']}"),  # in the wrong order
        (5, None),
    ]
    got = licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "Apache-2.0"), (3, "BSD-3-Clause")]
    assert licenses.license_spans(odd_docs).count() == licenses.license_spans(no_docs).count() == 0


def test_common_licence_notices(spark):
    lgpl = (
        "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version.\n"
    )
    cases = {
        "This project is under the MIT License, see LICENSE.": "MIT",
        "// SPDX-License-Identifier: MPL-2.0\nint main() {}": "MPL-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        lgpl: "LGPL-2.1-or-later",
        "This program is free software: " + licenses.SENTENCES["gpl-3-notice,"]: "GPL-3.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": "MPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under CC0 1.0.": "CC0-1.0",
        "All code is available under the terms of the BSD 3-Clause License.": "BSD-3-Clause",
        "He works under the mit of a king": None,
        "MPL-2.0": None,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.license_spans(docs).collect()} == {i: x for i, x in enumerate(cases.values()) if x}
    many = spark.createDataFrame([(1, "Released under the MIT License. " * 20_000)], "doc_id long, text string")
    assert licenses.license_spans(many).count() == 20_000


def test_passages_exact_edited_and_cut(spark, odd_docs, no_docs):
    passage = prose(50, 70).split()
    edited = passage[:30] + ["other"] + passage[31:]
    rows = [(i, f"{prose(100 + i, 90)} {' '.join(p)} {prose(200 + i, 90)}") for i, p in enumerate([passage, passage, edited])]
    rows += [(8, prose(300, 250)), (9, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = passages.shared_passages(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert set(got) == {1, 2} and all(r.first_id == 0 and r.start <= 90 and r.stop >= 160 for r in got.values())
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[0] == rows[0][1] and left[8] == rows[3][1] and set(left) == {0, 1, 2, 8, 9, 10}
    assert prose(101, 80) in left[1] and " ".join(passage[:10]) not in left[1]
    assert 1 in {r.doc_id for r in passages.shared_passages(odd_docs).collect()} | {
        r.first_id for r in passages.shared_passages(odd_docs).collect()
    }
    assert passages.shared_passages(no_docs).count() == 0


def test_passages_whose_halves_stood_elsewhere_before(spark):
    """Each passage is whole in two texts, after two earlier texts that have one half each."""
    rows, passages_of = [], {}
    for i in range(100):
        passage = prose(5000 + i, 60).split()
        parts = [passage[:30], passage[30:], passage, passage]
        for j, p in enumerate(parts):
            n = 10 * i + j
            rows.append((n, f"{prose(10_000 + n, 70)} {' '.join(p)} {prose(20_000 + n, 70)}"))
        passages_of[10 * i + 3] = 10 * i + 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    results = []
    for parts in (1, 7):
        found = passages.shared_passages(docs.repartition(parts, F.xxhash64("doc_id")))
        results.append({tuple(r) for r in found.collect()})
    whole = {r[0]: r[4] for r in results[0] if r[2] <= 75 and r[3] >= 125}
    assert whole == passages_of and results[0] == results[1]


def test_passages_find_every_long_common_run(spark):
    """Texts cut from a few sources at random share runs with many others, in every overlap."""
    r, sources = random.Random(3), [prose(700 + i, 300).split() for i in range(4)]
    texts = []
    for i in range(40):
        text = []
        for source in r.choices(sources, k=3):
            a = r.randrange(220)
            text += source[a : a + r.randrange(20, 80)] + prose(800 + 7 * i + a, 15).split()
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [set() for _ in texts]
    for row in passages.shared_passages(docs).collect():
        got[row.doc_id] |= set(range(row.start, row.stop))
    seen, shared = set(), []
    for text, own in zip(texts, got):
        runs = {i: tuple(text[i : i + 55]) for i in range(len(text) - 54)}
        shared += [len(own & set(range(i, i + 55))) for i, run in runs.items() if run in seen]
        seen |= set(runs.values())
    assert len(shared) > 100 and min(shared) >= 35


def test_chain_follows_one_order_through_noise():
    a = np.array([0, 10, 20, 30, 15])
    b = np.array([100, 110, 120, 130, 5])
    assert passages.chains(a, b)[0] == (0, 30, 100, 130)


def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    """Made-up insults stand for toxic words."""
    r = random.Random(5)
    rows, labels = [], []
    for i in range(1500):
        toxic = r.random() < 0.2
        rows.append((i, prose(i, 60) + (" grumblewort snotface" if toxic else "")))
        if r.random() < 0.6:
            labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.toxicity(docs, labels).where("held_out").collect()
    assert len(got) > 400 and all(r.predicted == ("snotface" in rows[r.doc_id][1]) for r in got)
    scored = toxicity.toxicity(odd_docs, labels.limit(0)).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 and r.predicted == 0 for r in scored)
    assert toxicity.toxicity(no_docs, labels).count() == 0


def test_main_text_by_the_hosts_container(spark):
    """Made-up pages of one host; one has a sidebar longer than its article."""
    def page(text, side="short"):
        return (
            f"<html><body class='has-sidebar'><nav>menu</nav><div class='box-12'>{side}</div><div class='post'><h1>T&amp;t</h1>"
            f"<p>{text} <b>bo</b>ld<script>if (a<b) '</p>'</script></p><div class='comments'>first!</div></div><footer>f</footer>"
        )

    rows = [(i, f"http://a.example/{i}", page("word " * 30)) for i in range(5)]
    rows += [(5, "http://a.example/5", page("brief", "side " * 99)), (6, None, page("alone")), (7, "bad", None), (8, "http://b.example", "")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "T&t\n" + "word " * 30 + "bold" and got[5] == "T&t\nbrief bold"
    assert got[6] == "T&t\nalone bold" and got[7] == got[8] == ""


def test_main_text_keeps_whole_articles(spark):
    """Made-up pages with several sections, telling names, and broken tags."""
    pages_ = {
        "<body><article><section><p>" + "intro " * 20 + "</section><section><p>" + "body " * 60 + "</section></article>": ["intro", "body"],
        "<body><div class=post><div class=a>" + "intro " * 20 + "</div><div class=b>" + "body " * 60 + "</div></div>": ["intro", "body"],
        "<body><article><p>" + "text " * 40 + "<section id='related-work'>works</section><div class='share-prices'>rose</div>": ["text", "works", "rose"],
        "<article><p>" + "text " * 9 + "<ul class='comments'><li>first!</ul><p class='advert'>buy<p>end<div class='related-posts'>more</div>": ["text", "end"],
    }
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(pages_)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [[line.split()[0] for line in got[i].split("\n")] for i in range(len(rows))] == list(pages_.values())


def test_page_time_is_linear_in_broken_tags():
    begin = time.monotonic()
    for unit in ("<a ", "<", "<!", "<div ", "<div>", "<a \"", "</script ", "<script></script ", "<p class='", "<div></section>"):
        pages.Page(unit * (600_000 // len(unit))).best()
    assert time.monotonic() - begin < 60


def test_ids_equal_the_tokenizers_on_odd_strings():
    r = random.Random(2)
    parts = ["<|endoftext|>", "<|", "\x1c", "\x1f's", "\x85", " ", "  ", "word", "'s", "\n", "é", "12", "\u3000", "\xa0", "!"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(9))) for _ in range(5000)]
    plain = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert tokens.encoder(RANKS).encode(texts) == want
