"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from vendora.llm import adaptive_rules, boilerplate, leaks, licences, line_quality, repeats, sharding, simhash, suffix_tree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, hash int, at int, shard int, _host int"


def _docs(spark, texts):
    """Documents from texts by id, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(d, t, "en", "s", 0, "x", 1, 2, 3, 4) for d, t in texts], SCHEMA)


def _words(rng, n, names=400):
    return [f"w{rng.randrange(names)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, copies, near copies and shared passages."""
    rng = random.Random(3)
    rows = [None, "", " \n\t", "one", "same word " * 60, "same " * 200]
    base = _words(rng, 160)
    rows += [" ".join(base)] * 3 + [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (20, 70, 159)]
    passage = _words(rng, 55)
    rows += [" ".join(_words(rng, 30) + passage + _words(rng, 30)) for _ in range(4)]
    rows += ["\n".join(" ".join(_words(rng, 9)) for _ in range(12)) for _ in range(20)]
    rows.append(" ".join(_words(rng, 30_000)))
    return list(enumerate(rows))


def test_empty_table_gives_no_rows(spark):
    none = _docs(spark, [])
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert sharding.assign_shards(none, 4).count() == 0
    assert adaptive_rules.judge_documents(none).count() == 0
    assert suffix_tree.score_texts(none, F.lit(True)).count() == 0
    assert licences.with_licences(none).count() == 0
    assert leaks.with_leaks(none, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_repeats_equal_every_window_compared(spark, texts):
    split = {d: (t or "").split() for d, t in texts}
    first = {}
    for d, words in split.items():
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), d)
    got = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts), window=50).collect()}
    assert len(got) == len(texts)
    for d, words in split.items():
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < d for j in range(i, i + 50)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[d].n_words, got[d].n_removed, got[d].kept_text) == (len(words), len(gone), kept)
        assert got[d].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_near_duplicates_equal_all_pairs(spark, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    prints = {}
    for d, text in texts:
        words = (text or "").lower().split()
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if runs else 0
        assert got[d].fingerprint % 2**64 == prints[d]
    group = {d: d for d in prints}
    for _ in prints:  # enough rounds for any path
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {d: r.component_id for d, r in got.items()} == group


def test_tile_links_connect_what_is_close():
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 2**63, 40).astype(np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (40, 30)).astype(np.uint64)))
    a, b = simhash.tile_links(prints, prints, 4, same=True)
    assert len(a) == len(prints) - len(set(b.tolist())) and len(set(b.tolist())) == 40


def test_shards_are_even_and_keep_equal_texts_together(spark, texts):
    rows = sharding.assign_shards(_docs(spark, texts[:-1] * 2), shards=4).toPandas()
    assert len(rows) == 2 * (len(texts) - 1)
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])


def test_smallest_capacity_equals_trying_all_cuts():
    from itertools import combinations

    rng = random.Random(1)
    for _ in range(30):
        sizes = np.array([rng.randrange(1, 30) for _ in range(9)])
        best = min(
            max(sizes[a:b].sum() for a, b in zip((0, *cuts), (*cuts, 9))) for cuts in combinations(range(1, 9), 3)
        )
        assert sharding.smallest_capacity(sizes, 4) == best
        shard = sharding.contiguous_shards(sizes, 4)
        assert np.bincount(shard, sizes, 4).max() == best and (np.diff(shard) >= 0).all()


def test_measures_equal_counting_in_python(spark, texts):
    got = {r.doc_id: r for r in adaptive_rules.with_measures(_docs(spark, texts)).collect()}
    for d, text in texts:
        words = (text or "").split()
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert (got[d].n_words, got[d].word_chars, got[d].n_repeat_words, got[d].n_dup_lines) == expected


def _kept_by_source(spark, sizes, capitals):
    """Whether a text with so many capitals is kept in a source of few capitals and in one of many."""
    rng = random.Random(8)
    text = lambda n: " ".join(w.capitalize() if i < n else w for i, w in enumerate(_words(rng, 60, 10_000)))
    rows = [(text(i % most), source) for source, most in (("calm", 4), ("loud", 60)) for i in range(sizes[source])]
    rows += [(text(capitals), "calm"), (text(capitals), "loud")]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    judged = adaptive_rules.judge_documents(docs).where(F.col("doc_id") >= len(rows) - 2)
    return {r.source: r.kept for r in judged.collect()}


def test_sources_judge_the_same_text_by_their_own_limits(spark):
    assert _kept_by_source(spark, {"calm": 300, "loud": 300}, capitals=25) == {"calm": False, "loud": True}


def test_verdicts_equal_limits_from_sorted_values(spark):
    """Exact quantiles in plain Python; two copies of the table are judged like one."""
    rng = random.Random(12)
    rows = []
    for source, odd in (("plain", 0.0), ("marked", 0.3), ("shouting", 0.0), (None, 0.1)):
        for _ in range(rng.choice([40, 90])):
            words = [w.upper() if source == "shouting" and rng.random() < 0.5 else w for w in _words(rng, rng.randrange(45, 120), 3000)]
            words += ["###"] * (rng.randrange(1, 60) if rng.random() < odd else 0) + words[:3] * rng.randrange(3)
            rows.append((len(rows), "\n".join(" ".join(words[k : k + 9]) for k in range(0, len(words), 9)), rng.choice(["en", None]), source))
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, source string, _counted int, kept int")
    got = adaptive_rules.judge_documents(docs).toPandas().replace({np.nan: None})
    kept = dict(zip(got["doc_id"], ~got["base_failed"].astype(bool)))
    at = lambda values, q: sorted(values)[max(int(np.ceil(q * len(values))) - 1, 0)]
    for shares in (["symbol_share"], ["capital_share", "repeat_share", "dup_line_share"]):
        left = got[[kept[d] for d in got["doc_id"]]]
        for row in got.itertuples():
            lang = left[[x == row.lang for x in left["lang"]]]
            own = lang[[x == row.source for x in lang["source"]]]
            weight = len(own) / (len(own) + adaptive_rules.EVEN_SHARE * len(lang)) if len(lang) else 0
            for share in shares:
                quantile, times = adaptive_rules.SHARES[share]
                if kept[row.doc_id]:
                    median, upper = (weight * at(own[share], q) + (1 - weight) * at(lang[share], q) for q in (0.5, quantile))
                    kept[row.doc_id] = getattr(row, share) <= upper + times * (upper - median) + adaptive_rules.FLOOR
    assert {r.doc_id: r.kept for r in got.itertuples()} == kept and 0 < sum(kept.values()) < len(kept)
    twice = adaptive_rules.judge_documents(docs.union(docs)).select("doc_id", "kept").distinct().collect()
    assert {r.doc_id: r.kept for r in twice} == kept and len(twice) == len(kept)


def test_boilerplate_lines_go_by_site(spark):
    rows = [("a", i, f"menu\nmenu\n\nstory {i}") for i in range(10)] + [("b", 10, "menu\nalone"), (None, 11, None)]
    pages = spark.createDataFrame(rows, "host string, pages int, text string")
    kept = boilerplate.drop_boilerplate_lines(pages, F.col("host"), F.split("text", "\n"))
    got = {r.pages: r.kept_lines for r in kept.collect()}
    assert got == {i: ["", f"story {i}"] for i in range(10)} | {10: ["menu", "alone"], 11: None}


def test_boilerplate_removal_allows_its_own_names_as_columns(spark):
    pages = spark.createDataFrame([("a", "menu", "x", 1, 2)] * 4, "_site string, text string, site string, kept_lines int, count int")
    kept = boilerplate.drop_boilerplate_lines(pages, F.col("_site"), F.split("text", "\n"))
    assert kept.columns == ["_site", "text", "site", "count", "kept_lines"]
    assert [r.kept_lines for r in kept.collect()] == [[]] * 4


def test_copies_of_a_text_do_not_make_it_boilerplate(spark):
    texts = [f"menu\nstory {i}" for i in range(20)] + ["menu\nalpha beta\ngamma delta"] * 10
    cleaned = corpus_pipeline.drop_repeated_lines(spark, _docs(spark, list(enumerate(texts))), "")
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert got == {i: f"story {i}" for i in range(20)} | {i: "alpha beta\ngamma delta" for i in range(20, 30)}


def test_near_copies_keep_their_text_in_the_corpus(spark):
    """A third of a source are near copies of one text; the shared menu still goes."""
    rng = random.Random(9)
    base = [" ".join(_words(rng, 12)) for _ in range(30)]
    texts = ["menu of the site\n" + "\n".join(" ".join(_words(rng, 12)) for _ in range(8)) for _ in range(40)]
    for k in range(20):
        texts.append("menu of the site\n" + "\n".join([*base[:k], base[k] + " changed", *base[k + 1 :]]))
    cleaned = corpus_pipeline.drop_repeated_lines(spark, _docs(spark, list(enumerate(texts))), "")
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: t.partition("\n")[2] for i, t in enumerate(texts)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_corpus_pipeline_from_end_to_end(spark, tmp_path):
    rng = random.Random(10)
    good = lambda lines: "\n".join(" ".join(_words(rng, 12, 5000)).capitalize() + "." for _ in range(lines))
    bad = lambda: "\n".join(" ".join(w + "&&&" for w in _words(rng, 12)) for _ in range(5))
    item, near = good(4), good(30)
    texts = [good(rng.randrange(3, 12)) for _ in range(40)] + [bad() for _ in range(40)]
    texts += [near.replace(near.split()[k], "changed", 1) for k in range(0, 100, 10)] + [good(3) + "\n" + item, None, ""]
    _docs(spark, list(enumerate(texts))).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d, int(d < 40)) for d in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(40)) <= set(got) and not set(got) & set(range(40, 80)) and 90 not in got
    copies = [got[d].decoded_text for d in range(80, 90) if d in got]
    assert copies and all(len(text.split()) > 300 for text in copies)


def test_html_lines_go_on_behind_inline_tags(spark):
    html = '<ul><li>Click <a href="/x">here</a> to read <B>more</B> of <!-- x -->part 0</li><li><blockquote>Two</blockquote>three<br/>four</li></ul>'
    row = spark.createDataFrame([(html,), (None,)], "html string").select(boilerplate.html_lines(F.col("html"))).collect()
    assert [r[0] for r in row] == [["Click here to read more of part 0", "Two", "three", "four"], None]


def test_html_lines_leave_out_scripts(spark):
    html = '<p>One</p><p><b>two</b></p><script>var x = "<p>no</p>"</script><!-- no --><div> three\n</div>'
    row = spark.createDataFrame([(html, "HTTPS://www.Site.example:80/x")], "html string, url string")
    got = row.select(boilerplate.html_lines(F.col("html")), boilerplate.url_host(F.col("url"))).first()
    assert list(got) == [["One", "two", "three"], "site.example"]


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(2)
    emission, moves, first = rng.normal(size=(7, 2)), rng.normal(size=(2, 2)), np.array([0, 3, 3, 4, 7])
    good, counts = line_quality.marginals(emission, moves, first)
    expected, seen = np.zeros(7), np.zeros((2, 2))
    for a, b in zip(first, first[1:]):
        paths = [[n >> k & 1 for k in range(b - a)] for n in range(2 ** (b - a))] if b > a else []
        weight = [np.exp(sum(emission[a + k, y] for k, y in enumerate(p)) + sum(moves[x, y] for x, y in zip(p, p[1:]))) for p in paths]
        for p, w in zip(paths, np.array(weight) / max(sum(weight), 1e-9)):
            expected[a:b] += w * np.array(p)
            for x, y in zip(p, p[1:]):
                seen[x, y] += w
    assert np.allclose(good, expected) and np.allclose(counts, seen)


def test_quality_model_tells_unseen_texts_apart():
    rng = random.Random(4)
    good = lambda: "\n".join(" ".join(_words(rng, 12)).capitalize() + "." for _ in range(rng.randrange(1, 8)))
    bad = lambda: "\n".join(" ".join(w + "&&&" for w in _words(rng, 12)) for _ in range(rng.randrange(1, 8)))
    make = lambda n: ([good() for _ in range(n)] + [bad() for _ in range(n)], np.repeat([1, 0], n))
    seen, labels = make(60)
    model = line_quality.fit(*(lambda f, s, o: (f.astype(float), s, o))(*line_quality.line_features(pa.array(seen))), labels)
    unseen, truth = make(40)
    scores = model.scores(pa.array([*unseen, None, ""]))
    assert ((scores[:-2] >= 0.5) == truth).mean() > 0.97 and ((scores >= 0) & (scores <= 1)).all()


def test_language_model_adds_up_word_counts(spark, texts):
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {d: [*(t or "").lower().split(), "\n"] for d, t in texts}
    count = Counter(w for d, words in tokens.items() if d % 5 for w in words)
    total, kinds = sum(count.values()), len(count)
    for d, words in tokens.items():
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert np.isclose(got[d].base_score, base) and got[d].score < 0


def test_frequent_words_stay_apart_in_a_corpus_of_any_size(spark):
    """Four equally frequent words, of which two each follow each other."""
    rng = random.Random(5)
    for size in (60, 3000):
        rows = [(d, " ".join(rng.choice(["a c", "b d"]) for _ in range(20))) for d in range(2, size)]
        rows += [(0, "a c b d b d a c"), (1, "a d b c b c a d")]
        got = {r.doc_id: r for r in suffix_tree.score_texts(_docs(spark, rows), F.col("doc_id") > 1).collect()}
        assert got[0].score > got[1].score + 5 and abs(got[0].base_score - got[1].base_score) < 1e-6


def test_next_class_chances_add_up_to_one(spark):
    """The scores are those of a small tree in plain Python, whose chances add up to one after every context."""
    rng = random.Random(6)
    texts = []
    for _ in range(500):
        words = ["w0"]
        for _ in range(rng.randrange(40)):
            last = int(words[-1][1:]) + len(words[-2:][0])
            words.append(f"w{(last * 7 + rng.choice([0, 0, 0, 1, 2])) % 23 if rng.random() < 0.9 else rng.randrange(2000)}")
        texts.append(words[1:])
    follow = {}
    for words in texts[50:]:
        tokens = ["\n", *words, "\n"]
        for i in range(1, len(tokens)):
            for length in range(min(i, suffix_tree.DEPTH) + 1):
                follow.setdefault(tuple(tokens[i - length : i]), Counter())[tokens[i]] += 1
    seen = {context: sum(n.values()) for context, n in follow.items()}
    once = {context: sum(k == 1 for k in n.values()) for context, n in follow.items()}

    def keeps(context):
        gain = once[context] * np.log((once[context] + 1) / (seen[context] + 1))
        for word, n in follow[context].items():
            if n > 1:
                shorter = follow[context[1:]][word] / (seen[context[1:]] + 1)
                gain += n * np.log(n / (seen[context] + 1) / shorter) - 0.5 * np.log(seen[context])
        return gain > 0

    kept = {context for context in follow if context and seen[context] >= suffix_tree.LEAST_SEEN and keeps(context)}
    assert {len(context) for context in kept} == {1, 2}

    def chance(before, word):
        found = 1.0
        for context in [(), *(tuple(before[-n:]) for n in range(1, min(len(before), suffix_tree.DEPTH) + 1))]:
            if not context or context in kept:
                again = follow[context][word] if follow[context][word] > 1 else 0
                new = (once[context] + 1) * found if context or not again else 0
                found = (again + new) / (seen[context] + 1)
        return found

    known = [word for word, n in follow[()].items() if n > 1]
    for context in [*kept, ("\n",), ("w1", "never")]:
        assert np.isclose(sum(chance(context, word) for word in [*known, "never"]), 1)
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(_docs(spark, [(d, " ".join(t)) for d, t in enumerate(texts)]), F.col("doc_id") >= 50).collect()}
    for d, words in enumerate(texts):
        tokens = ["\n", *words, "\n"]
        assert np.isclose(got[d], sum(np.log10(chance(tokens[:i], tokens[i])) for i in range(1, len(tokens))))


def test_language_model_prefers_the_order_of_the_training_texts(spark):
    """Texts made up of frequent and rare words in turn, against the same words in random order."""
    rng = random.Random(8)
    pairs = [[w for _ in range(30) for w in (rng.choice("ab"), f"w{rng.randrange(300)}")] for _ in range(240)]
    rows = list(enumerate(" ".join(p) for p in pairs))
    rows += [(1000 + d, " ".join(rng.sample(p, len(p)))) for d, p in enumerate(pairs[:20])]
    learn = (F.col("doc_id") >= 20) & (F.col("doc_id") < 1000)
    got = {r.doc_id: r for r in suffix_tree.score_texts(_docs(spark, rows), learn).collect()}
    for d in range(20):
        assert got[d].score > got[1000 + d].score + 5 and abs(got[d].base_score - got[1000 + d].base_score) < 1e-6


def test_leaks_need_question_and_answer(spark):
    rng = random.Random(6)
    item = " ".join(_words(rng, 20)) + ". " + " ".join(_words(rng, 12)) + "."
    other = " ".join(_words(rng, 40)) + "."
    filler = lambda n: " ".join(_words(rng, n, 100_000))
    texts = [None, "", filler(500), f"{filler(300)} {item.upper()} {filler(90)}", f"{filler(40)} {item.split('. ')[0]}", f"{other} {item}"]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id int, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in leaks.with_leaks(_docs(spark, list(enumerate(texts))), benchmark).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["1"], 4: [], 5: ["1", "2"]}


@pytest.mark.parametrize("per_pass", [leaks.ITEMS_PER_PASS, 7])
def test_leaks_equal_bm25_over_all_pairs(spark, monkeypatch, per_pass):
    """The same items are found with the same scores in however many passes the benchmark is searched."""
    monkeypatch.setattr(leaks, "ITEMS_PER_PASS", per_pass)
    rng = random.Random(13)
    items = [" ".join(_words(rng, rng.randrange(8, 25), 300)) + ". " + " ".join(_words(rng, rng.randrange(3, 9), 300)) for _ in range(60)]
    texts = [None, "", "one"]
    for k in range(60):
        copied = items[k].split()
        for _ in range(rng.randrange(3)):
            copied[rng.randrange(len(copied))] = "other"
        texts.append(" ".join([*_words(rng, rng.randrange(90), 300), *copied, *_words(rng, rng.randrange(90), 300)]))
    plain = lambda text: text.replace(".", " ").lower().split()
    found = Counter(w for item in items for w in set(plain(item)))
    lengths = [len(plain(item)) for item in items]
    longest, mean = max(lengths), sum(lengths) / len(lengths)
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}
    expected = {}
    for d, text in enumerate(texts):
        words = plain(text or "")
        passages = [set(words[i : i + 2 * longest]) for i in range(0, len(words), longest)]
        for k, item in enumerate(items):
            count = Counter(plain(item))
            weight = lambda w: np.log(1 + (60 - found[w] + 0.5) / (found[w] + 0.5)) * count[w] * 2.2 / (count[w] + 1.2 * (0.25 + 0.75 * lengths[k] / mean))
            score = max((sum(weight(w) for w in count.keys() & p) for p in passages), default=0) / sum(map(weight, count))
            question, answer = map(plain, item.split(". "))
            parts = [question, answer] if min(len(question), len(answer)) >= 5 else [question + answer]
            overlap = min(len(shingles(p) & shingles(words)) / len(shingles(p)) for p in parts)
            if score >= 0.5 and overlap >= 0.6:
                expected[d, str(k)] = (round(score, 4), round(overlap, 4))
    docs = _docs(spark, list(enumerate(texts))).withColumnsRenamed({"shard": "_before", "at": "leaks"})
    benchmark = spark.createDataFrame(list(enumerate(items)) * 2, "item_id int, text string")
    rows = leaks.with_leaks(docs, benchmark, threshold=0.5, overlap=0.6).collect()
    assert {(r.doc_id, x.item_id): (round(x.score, 4), round(x.overlap, 4)) for r in rows for x in r.leaks} == expected
    assert len(expected) > 20


def test_leak_index_stays_small():
    """Posting lists of 5,000 items of 60 words, most of them rare."""
    rng = np.random.default_rng(1)
    items = [(k, " ".join(f"w{w}" for w in np.minimum(rng.zipf(1.2, 60), 200_000))) for k in range(5000)]
    terms, found = np.unique(np.concatenate([np.unique(leaks.item_terms(text)) for _, text in items]), return_counts=True)
    index = leaks.build_index(items, leaks.Statistics(5000, 60.0, 60, terms, found))
    arrays = [index.terms, index.table_row, index.table, index.first, index.blocks, index.bounds, *index.block_terms, *index.impacts]
    assert sum(a.nbytes for a in arrays) + sum(p.nbytes for parts in index.parts for p in parts) < 50e6


def test_licences_by_sentence_rules():
    named = lambda text: [x["licence"] for x in licences.declared_licences(text)]
    assert named("Some prose.\nReleased under the MIT License.") == ["MIT"]
    assert named("Licensed under CC BY-NC 4.0. More.\nLicensed under the Apache License, Version 2.0.") == ["CC-BY-NC-4.0", "Apache-2.0"]
    assert named("You may not have a license to fish.") == [] and named(None) == [] and named("") == []


GNU_HEADER = """This {0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2}General Public License as published by
the Free Software Foundation{3} either version {4} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {2}General Public License for more details.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""
ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
     This product includes software developed by the organization.
"""
NAMES = """
{}. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
AGPL = GNU_HEADER.format("program", ":", "Affero ", ",", 3)
UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software.
"""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""
ECLIPSE = """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/
"""
CC = "This work is licensed under a Creative Commons Attribution-{} International License."
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


@pytest.mark.parametrize(
    "text, licence, rule",
    [
        (MIT, "MIT", "mit-grant mit-condition as-is"),
        (ISC, "ISC", "isc-grant as-is"),
        (BSD.format(""), "BSD", "bsd-redistribution as-is"),
        (BSD.format(NAMES.format(3)), "BSD", "bsd-redistribution as-is"),
        (BSD.format(ADVERTISING + NAMES.format(4)), "BSD", "bsd-redistribution bsd-advertising as-is"),
        (GNU_HEADER.format("program", ":", "", ",", 3), "GPL-3.0-or-later", "gpl-free-software gpl-no-warranty"),
        (GNU_HEADER.format("program", ";", "", ";", 2), "GPL-2.0-or-later", "gpl-free-software gpl-no-warranty"),
        (GNU_HEADER.format("library", ";", "Lesser ", ";", 2.1), "LGPL", "lgpl-free-software"),
        (APACHE, "Apache-2.0", "apache-2-notice apache-2-comply"),
        (MPL, "MPL-2.0", "mpl-2-notice"),
        (AGPL, "AGPL-3.0-or-later", "agpl-free-software gpl-no-warranty"),
        (UNLICENSE, "Unlicense", "unlicense"),
        (ZLIB, "Zlib", "as-is zlib-grant"),
        (ECLIPSE, "EPL-2.0", "epl-notice"),
        ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache-2.0", "apache-2-title"),
        (CC.format("ShareAlike 4.0"), "CC-BY-SA-4.0", "cc-notice"),
        (CC.format("NonCommercial-NoDerivatives 4.0"), "CC-BY-NC-ND-4.0", "cc-notice"),
        ("MIT licensed.", "MIT", "mit-notice"),
        ("The code is released under the MIT License and the data under other terms.", "MIT", "mit-notice"),
        ("# SPDX-License-Identifier: MIT\nimport os\n", "MIT", "spdx"),
        ("/* A file.\n * SPDX-License-Identifier: GPL-2.0-only OR Apache-2.0 */\nint x;", "GPL-2.0-only OR Apache-2.0", "spdx"),
        ("Licensed under the GNU General Public License, version 3.0.", "GPL-3.0", "gpl-3-notice"),
        ("Licensed under the GNU General Public License, version 2.", "GPL-2.0", "gpl-2-notice"),
        ("Licensed under a Creative Commons BY-SA 4.0 International License.", "CC-BY-SA-4.0", "cc-notice"),
    ],
)
def test_licences_in_their_original_wording(text, licence, rule):
    for around in ("{}", "A title\n\n{}\n\nMore text follows."):
        assert [(x["licence"], x["rule"]) for x in licences.declared_licences(around.format(text))] == [(licence, rule)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    from vendora.llm.bpe import WordBpe, load_vocabulary

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, ours, rng = Tokenizer.from_file(path), WordBpe(load_vocabulary(path)), random.Random(8)
    texts = ["", " ", "aaaa aaaaaaa", "It's<|endoftext|>X", "ΟΔΥΣΣΕΥΣ", "a\x1cb", "x y", "é ½"]
    texts += ["".join(rng.choices("abcde 'sT́é<|>endoftext.,!1\n漢🙂", k=50)) for _ in range(500)]
    ids, first, decoded = ours.encode(texts)
    for k, code in enumerate(theirs.encode_batch(texts, add_special_tokens=False)):
        assert ids[first[k] : first[k + 1]].tolist() == code.ids
        assert decoded[k] == theirs.decode(code.ids, skip_special_tokens=False)
