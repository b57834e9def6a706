"""Corpus operators on small made-up rows, against direct computations."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditlens.llm import (components, exact_dedup, fingerprints, html_text, language_id, language_model, mixing,
                            ngram_join, packing, sharding, toxicity)
from creditlens.llm.common import stored

BLANK = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, size string, bucket string, part string"


def _texts() -> list[str | None]:
    """Random sentences (invented), near copies, exact copies, blanks, nulls and one long text."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 5))) for _ in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(3, 120))) + "." for _ in range(40)]
    for text in texts[:8]:
        own = text.split()
        own[draw.randrange(len(own))] = "CHANGED"
        texts.append("\n".join([" ".join(own[:20]), " ".join(own[20:])]))
    texts += [texts[0]] * 12 + [texts[1].replace(" ", "\t\n ")] + ["", None, " \n", "ab", "a b", "A  b", "!?"]
    return texts + [" ".join(draw.choices(words, k=6000))]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, ["en", "fr", None][i % 3], ["x", "y", "z", None][min(3, i % 7)], "s", "b", "p")
            for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(BLANK, lower) if w]


def test_exact_copies_keep_the_smallest_id(docs, rows, empty):
    plain = {i: re.sub(BLANK, " ", t or "") for i, t, *_ in rows}
    found = exact_dedup.mark_duplicates(docs, bucket_bytes=500).collect()
    assert len(found) == len(rows)
    for r in found:
        group = [i for i, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_directory_splits_until_buckets_fit():
    loads = np.array([9, 1, 1, 1, 0, 0, 2, 2])
    directory = exact_dedup.grow_directory(loads, 4)
    assert all(loads[directory == b].sum() <= 4 or (directory == b).sum() == 1 for b in set(directory))
    assert (np.diff(np.flatnonzero(directory == directory[-1])) == 1).all()


def test_full_slots_get_directories_of_their_own(spark):
    loads = np.array([100, 100, 1, 100, 100, 5000, 100, 100])
    directory = exact_dedup.grow_directory(loads, 60)
    first, bits = exact_dedup.own_directories(directory, loads, 60)
    assert (loads / 2.0 ** bits[np.arange(8)] <= 60).all() and bits.max() == 7
    taken = [n for f, b in zip(first, bits) for n in range(f, f + (1 << b))]
    assert sorted(taken) == list(range(len(taken)))
    keys = spark.range(2000).select(F.xxhash64("id").alias("key"))
    for r in keys.withColumn("bucket", exact_dedup._bucket(first, bits)).collect():
        binary = f"{r.key % 2**64:064b}"
        slot = int(binary[:3], 2)
        assert r.bucket == first[slot] + int("0" + binary[3:3 + bits[slot]], 2)


def test_a_deep_directory_finds_the_same_copies(docs, monkeypatch):
    shallow = exact_dedup.mark_duplicates(docs).collect()
    monkeypatch.setattr(exact_dedup, "DIRECTORY_BITS", 2)
    monkeypatch.setattr(exact_dedup, "MOST_TASKS", 5)
    assert sorted(exact_dedup.mark_duplicates(docs, bucket_bytes=300).collect()) == sorted(shallow)


def test_shards_are_even_and_keep_copies_together(docs, rows, empty):
    found = sharding.assign_shards(docs, 4).collect()
    by_text: dict = {}
    for r in found:
        text = rows[r.doc_id][1] or ""
        assert r["size"] == len(text.encode()) + 1
        by_text.setdefault(text, set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(empty).count() == 0


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(3)
    sizes = [draw.randint(1, 60) for _ in range(200)]
    bins: list[int] = []
    expected = {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(room, b) for b, room in enumerate(bins) if room >= sizes[i]]
        b = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append(100)
        bins[b] -= sizes[i]
        expected[i] = b
    assert sharding.best_fit_decreasing(sizes, 100) == [expected[i] for i in range(len(sizes))]


def test_fingerprints_follow_edits_and_ignore_order(spark, docs, rows, empty):
    found = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(docs, bucket_bytes=400).collect()}
    ids = sorted(found, reverse=True)
    assert len(ids) == len(rows)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, other = rows[i][1] or "", rows[after][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and (found[i].fingerprint == found[after].fingerprint) == (text == other)
    swapped = spark.createDataFrame([(1, "one\ntwo\nthree"), (2, "three\none\ntwo"), (3, "two"), (4, "three\none")],
                                    "doc_id long, text string")
    a, b, c, d = [r.fingerprint for r in fingerprints.fingerprint_with_edits(swapped).orderBy("doc_id").collect()]
    assert a == b
    both = spark.createDataFrame([(a, c, d)], "a array<long>, c array<long>, d array<long>").select(
        fingerprints.combine(F.col("c"), F.col("d")), fingerprints.remove(F.col("a"), F.col("c"))).first()
    assert both[0] == a and both[1] == d
    assert fingerprints.fingerprint_with_edits(empty).count() == 0


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (2, 50)])
def test_similarity_groups_equal_brute_force(docs, rows, empty, n, percent):
    sets, group = {}, {}
    for i, text, *_ in rows:
        words = _tokens(text)
        width = min(n, len(words))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()
        group[i] = i
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = ngram_join.near_duplicate_groups(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 100: 90}


def test_mix_meets_the_targets(docs, rows, empty):
    found = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    sizes, taken, target = {}, {}, {}
    for r in found:
        assert r["size"] == len(_tokens(rows[r.doc_id][1])) and 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    weight = dict(zip(["x", "y", "z", None], [5, 2, 1, 5]))
    expected, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:  # reshare what is above twice a source's size
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not over:
            break
        expected |= {s: 2 * sizes[s] for s in over}
        left, open_ = left - sum(2 * sizes[s] for s in over), open_ - over
    expected |= {s: weight[s] * level for s in open_}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in found} == {(r.doc_id, r.taken) for r in again}
    assert mixing.mix_sources(empty).count() == 0


def test_language_model_is_normalised():
    pairs = np.array([[5, 9, 1, 25], [12, 0, 2, 11], [0, 3, 6, 1]])   # the last column is the end of a text
    counts = np.append(pairs.sum(axis=1), 37)
    frequencies = np.array([0, 20, 8, 4, 2, 1, 1])
    tokens = int(counts.sum() + (np.arange(7) * frequencies).sum())
    model = language_model.build_model(tokens, 4 + int(frequencies.sum()), frequencies)
    rare = sum(n * model.single(np.array([r]))[0] for r, n in enumerate(frequencies) if r)
    single = model.single(counts)
    assert single.sum() + rare + model.unknown == pytest.approx(1)
    factors = np.array([1, 0.4, 0.6, 0.7, 0.8, 0.9, 1])
    few = np.stack([(pairs == r).sum(axis=1) for r in range(1, 6)])
    scale, backoff = language_model.context_weights(counts[:3], few, (pairs > 0) @ single, factors, model.unknown)
    given = pairs * factors[np.minimum(pairs, 6)] / counts[:3, None] * scale[:, None]
    unseen = (pairs == 0) @ single + rare + model.unknown
    assert given.sum(axis=1) + backoff * unseen == pytest.approx(np.ones(3))


def test_language_model_counts_pairs_of_rare_words(spark):
    """Invented words, most of them rare; every score equals a direct computation over all pairs."""
    draw = random.Random(5)
    texts = [" ".join(f"w{int(draw.paretovariate(0.5)) % 5000}" for _ in range(60)) for _ in range(250)]
    texts += [f"w1 rare{i} pair{i} w2" for i in range(60)] * 2
    found = language_model.score_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 5 != 0,
        chunk_bytes=20_000).collect()
    words, pairs = Counter(), Counter()
    for i, text in enumerate(texts):
        own = [*text.split(), None]
        words.update(own if i % 5 else [])
        pairs.update(itertools.pairwise(own) if i % 5 else [])

    def by_count(table):
        return np.array([0, *[sum(n == r for n in table.values()) for r in range(1, 7)]])

    model = language_model.build_model(sum(words.values()), len(words), by_count(words))
    single = {w: float(model.single(np.array([n]))[0]) for w, n in words.items()}
    factors = [*language_model.good_turing(by_count(pairs)), 1.0]
    given, covered = Counter(), Counter()
    for (a, b), n in pairs.items():
        given[a] += n * factors[min(n, 6)] / words[a]
        covered[a] += single[b]

    def chance(a, b):
        alone = single.get(b, model.unknown)
        if a not in words:
            return alone
        kept = min(given[a], 1 - 1 / (words[a] + 1))
        if (a, b) in pairs:
            return pairs[a, b] * factors[min(pairs[a, b], 6)] / words[a] * kept / given[a]
        return (1 - kept) / (1 - covered[a]) * alone

    for r in found:
        own = [*texts[r.doc_id].split(), None]
        first = math.log10(single.get(own[0], model.unknown))
        assert r.score == pytest.approx(first + sum(math.log10(chance(a, b)) for a, b in itertools.pairwise(own)))


def test_language_model_base_score(docs, rows, empty):
    found = language_model.score_documents(docs, F.col("doc_id") % 3 != 0, chunk_bytes=3000).collect()
    tokens = {i: [*_tokens(t), None] for i, t, *_ in rows}
    counts: dict = {}
    for i, own in tokens.items():
        for word in own if i % 3 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_documents(empty, F.lit(True)).count() == 0


def test_languages_are_told_apart(spark, docs, empty):
    """Two invented languages with different letters."""
    draw = random.Random(1)
    made = [(i, " ".join("".join(draw.choices("aeioust" if i % 2 else "krtzwun", k=4)) for _ in range(30)),
             "soft" if i % 2 else "hard") for i in range(80)]
    made += [(90, None, "soft"), (91, "123 !", "hard"), (92, "TSAO ISTE", None)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.filter("doc_id % 4 <> 2"), rows_per_language=20)
    found = {r.doc_id: r for r in language_id.predict_languages(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in made[:80])
    assert (found[90].lang_pred, found[91].lang_pred, found[92].lang_pred) == ("und", "und", "soft")
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.fit_languages(empty)
    assert {r.lang_pred for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_copies_do_not_crowd_out_a_language(spark):
    """Two invented languages; one text of the first has 30,000 copies."""
    draw = random.Random(6)
    made = [(" ".join("".join(draw.choices(("krtzwun", "aeioust")[i % 2], k=4)) for _ in range(30)),
             ("hard", "soft")[i % 2]) for i in range(80)]
    copies = spark.range(30_000).select(F.lit(made[1][0]).alias("text"), F.lit("soft").alias("lang"))
    model = language_id.fit_languages(spark.createDataFrame(made, "text string, lang string").union(copies), 20)
    assert language_id._predict([t for t, _ in made], model)[0] == [lang for _, lang in made]


def test_rare_letters_tell_languages_apart(spark):
    """Invented words: many scripts, and two languages that differ in one letter of a rare script."""
    draw = random.Random(8)
    alphabets = {f"script{k}": "".join(map(chr, range(0x4E00 + 40 * k, 0x4E28 + 40 * k))) for k in range(6)}
    alphabets |= {"ru": "абвгдеыыы", "uk": "абвгдеііі"}
    made = [(" ".join("".join(draw.choices(letters, k=4)) for _ in range(60 if lang[0] == "s" else 6)), lang)
            for lang, letters in alphabets.items() for _ in range(30)]
    model = language_id.fit_languages(spark.createDataFrame(made, "text string, lang string"))
    assert language_id._predict([t for t, _ in made], model)[0] == [lang for _, lang in made]


def test_texts_without_letters_have_no_language(spark):
    table = spark.createDataFrame([("some words", "en"), ("des mots", "fr")], "text string, lang string")
    found = language_id._predict(["\U0001F600 \U0001F680", "\U00010330"], language_id.fit_languages(table))[0]
    assert found[0] == "und" and found[1] != "und"


def test_marked_words_raise_toxicity(spark, empty):
    """The word ``grumblox`` stands for an insult; the texts are invented."""
    draw = random.Random(2)
    made = []
    for i in range(200):
        words = ["".join(draw.choices("abcdeinorst", k=5)) for _ in range(40)]
        if i % 4 == 0:
            words[draw.randrange(40)] = "grumblox"
        made.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(made + [(300, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.filter("doc_id % 5 <> 0"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    held = [i for i in range(0, 200, 5)]
    assert min(found[i] for i in held if i % 4 == 0) > max(found[i] for i in held if i % 4)
    assert found[300] < 0.5
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(table.limit(0))).count() == 0


def test_copies_do_not_crowd_out_toxic_texts(spark):
    """Invented texts; ``grumblox`` stands for an insult, and one toxic text has 30,000 copies."""
    draw = random.Random(4)
    made = [(" ".join(["".join(draw.choices("abcdeinorst", k=5)) for _ in range(30)] + ["grumblox"] * (i % 2)), i % 2)
            for i in range(120)]
    table = spark.createDataFrame(made, "text string, toxic int")
    copies = spark.range(30_000).select(F.lit("one hot text").alias("text"), F.lit(1).alias("toxic"))
    model = toxicity.fit_toxicity(table.union(copies), rows_per_class=50)
    insult, clean = toxicity.score_texts([made[1][0], made[0][0]], model)
    assert insult > 0.5 > clean


def test_article_text_without_furniture(spark):
    """Invented pages."""
    page = ('<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>'
            '<div class="ad">Buy</div><article><h1>Head</h1><p><b>First &amp; best<br><p>Two\n  words<!-- no --></p>'
            '<p>x</p><div class="comments"><p>Nice!</p></div></article><form>Name</form><footer>&copy; F</footer>')
    plain = "<div class='menu'>Menu</div><div><p>Body text that is long enough.</p></div><script>var a='</p>'</script>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, plain), (3, "u", None), (4, "u", "")],
                                  "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    wanted = {1: "Head First & best Two words x", 2: "Body text that is long enough.", 3: "", 4: ""}
    assert found == {i: (t, len(t)) for i, t in wanted.items()}


@pytest.mark.parametrize("page, wanted", [
    ('<div class="content-sidebar-wrap"><main><p>Long text.</p></main></div>', "Long text."),
    ('<div class="sidebar"><article><p>Long text.</p></article></div>', "Long text."),
    ('<form><nav>Home</nav><div><p>Long text of the page.</p></div><div class="share">Send</div></form>',
     "Long text of the page."),
    ('<article><p>One.</p><h2 id="related-work">Two</h2><h2 id="search">Three</h2><section id="search-algorithms">'
     '<p>Four.</p></section><div class="wide share">Send</div></article>', "One. Two Three Four."),
    ('<article><p>Long text.</p></article><div class="comments"><article class="comment">Me too</article></div>',
     "Long text."),
    ('<article><p>Text.</p><div class="comments"><p>Longer than the text itself.</p></div></article>', "Text."),
    ('<div><p>Text.</p></div><div class="comments"><p>Longer than the text itself.</p></div>', "Text."),
    ('<article><p>Long text.</p><section id="comments"><p>Me too, and more so.</p></section></article>', "Long text."),
    ('<main><p>Long text.</p><ol class="comment-list"><li>Me too, and more so</li></ol></main>', "Long text."),
    ('<main><p>Long text.</p></main><div id="disqus_thread"><p>Me too, and more so</p></div>', "Long text."),
    ('<div><p>Long text.</p></div><div class="sidebar-right"><p>Other pages of this kind</p></div>', "Long text."),
    ('<main><h1>Head</h1><p>A text that is long enough.</p><article>Me too</article><article>Not me</article></main>',
     "Head A text that is long enough."),
    ('<main><article><p>A text that is long enough.</p></article></main>', "A text that is long enough."),
    ('<article><header><h1>Head</h1><p>By A. Writer, today</p></header><p>Long text.</p></article>', "Head Long text."),
    ('<article><div class="post-header"><h1>Head</h1></div><p>Long text.</p></article>', "Head Long text."),
    ('<div class="notice"><p>All there is.</p></div>', "All there is."),
])
def test_named_parts_hide_no_article_text(page, wanted):
    """Invented pages."""
    assert html_text.main_text(f"<html><body>{page}</body></html>") == wanted


def test_short_lines_of_a_chosen_region_stay():
    """Invented blocks."""
    blocks = [c * n for c, n in zip("abcde", (30, 600, 600, 600, 40))]
    assert html_text.main_text("".join(f"<p>{b}</p>" for b in blocks)) == " ".join(blocks)


def test_pipeline_keeps_one_row_of_each_text(spark):
    """Invented texts: rows delivered twice, two texts under one id, and rows without an id."""
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(30)) for _ in range(6)]
    near = texts[5] + " more"
    made = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[1]), (None, texts[3]),
            (None, texts[4]), (4, texts[5]), (4, near)]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in made], "doc_id long, text string, lang string, source string")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("language_id", "exact_dedup", "ngram_jaccard_join"):
        docs = stored(stages[name](spark, docs, ""), name)
    kept = [r.text for r in docs.collect()]
    assert len(kept) == 6 and set(texts[:5]) < set(kept) and (texts[5] in kept) != (near in kept)
    mixed = {r.text for r in stages["source_mixing"](spark, docs, "").collect()}
    assert mixed == set(kept)


def test_packed_pieces_restore_every_document(docs, rows, empty):
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    cut = {(r.doc_id, r.start): r for r in packing.cut_documents(docs, path, 2, keep_ids=True).collect()}
    found = packing.pack_documents(docs, path).collect()
    assert {(r.doc_id, r.start, r.ids_crc32) for r in found} == {(*k, r.ids_crc32) for k, r in cut.items()}
    for i, text, *_ in rows:
        pieces = [cut[k] for k in sorted(k for k in cut if k[0] == i)]
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {r.sequence_id for r in found}:
        own = sorted((r.offset, r.length) for r in found if r.sequence_id == sequence)
        ends = list(itertools.accumulate(length for _, length in own))
        assert [0, *ends[:-1]] == [offset for offset, _ in own] and ends[-1] <= 4096
    assert packing.pack_documents(empty, path).count() == 0


def test_words_of_all_scripts_get_their_ids():
    """Invented words, also with letters that normal forms take apart."""
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder, draw = Tokenizer.from_file(path), packing.WordEncoder(path), random.Random(5)
    scripts = [(0x61, 0x7A), (0xC0, 0x24F), (0x370, 0x3FF), (0x400, 0x4FF), (0x5D0, 0x5EA), (0x620, 0x64A), (0x904, 0x95F),
               (0xE01, 0xE3A), (0x1E00, 0x1EFF), (0x3041, 0x30FE), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (0xFB00, 0xFB4F)]
    words = ["\u091c\u095c,", "\u0917\u095d."]
    for first, last in scripts * 60:
        word = "".join(chr(draw.randint(first, last)) for _ in range(draw.randint(1, 6)))
        words.append(word + draw.choice(["", ",", ".", "!?", "-", "1"]))
    for word in words:
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_pipeline_identifies_each_text_once(spark):
    docs = spark.createDataFrame([(i, "made up words of a text", "en", "x") for i in range(9)],
                                 "doc_id long, text string, lang string, source string")
    found = dict(corpus_pipeline.STAGES)["language_id"](spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == 9


def test_labels_meet_ids_before_texts(spark):
    """Invented texts; repeated rows, null labels and labels without a document."""
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(40)] + [(1, "text 1"), (50, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(50, 1), (60, 1), (31, None)], "doc_id long, toxic int")
    found = toxicity.labelled_texts(docs, labels, rows_per_class=5).collect()
    assert len(found) >= 10 and {r.toxic for r in found} == {0, 1} and len({(r.text, r.toxic) for r in found}) == 10


def test_long_toxic_texts_are_learned(spark):
    """Invented texts; ``grumblox`` stands for an insult that only occurs in very long texts."""
    made = [(("plain words here " + "grumblox " * (i % 2)) * 2000, i % 2) for i in range(40)]
    made = [(f"{i} {text}", toxic) for i, (text, toxic) in enumerate(made)]
    model = toxicity.fit_toxicity(spark.createDataFrame(made, "text string, toxic int"), rows_per_class=50)
    insult, clean = toxicity.score_texts([made[1][0], made[0][0]], model)
    assert insult > 0.5 > clean
