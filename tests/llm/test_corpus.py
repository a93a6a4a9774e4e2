"""The text operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat_format, decontamination, html_blocks, mixing, ngram_join, quality_ranking, quality_rules,
    repeated_passages, sharding, site_tree, textarrays, toxicity)
from ledgerline.session import ARROW_BATCH_BYTES, bound_arrow_batches
from tests.llm import plain

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd characters and empty rows."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "délta", "eps", "zeta.", "eta", "theta", "io", "kappa"]
    words += [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=120) for _ in range(6)]
    passage = " ".join(rng.choices(words, k=45))
    out = [" ".join(b) for b in base for _ in range(2)]
    for b in base:
        for changed in (1, 3, 12):
            copy = list(b)
            for _ in range(changed):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    out += [f"{' '.join(rng.choices(words, k=20))}\n{passage} {rng.choice(words)}" for _ in range(12)]
    out += [None, "", " \n\t", "one", "one two three", "one two three", "x" * 450, "ab " * 200,
            "line\nline\nother line\nline", "# $ % & * | < > #", "\u00a0\u2003é\x0bé"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b", "é", ""][i % 5], len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_contamination_equals_plain_search(spark, docs, texts):
    items = [(1, " ".join(texts[0].split()[5:40])), (2, "one two three"), (2, "one two three"), (3, None),
             (4, "..."), (5, texts[30]), (6, "not in any of the texts at all, for sure, never")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain.contamination(list(enumerate(texts)), items)
    for block_rows in (250_000, 20):
        found = decontamination.find_contamination(docs, benchmark, ["doc_id"], block_rows=block_rows)
        got = sorted((r.doc_id, r.matches.words, sum(s["last"] - s["first"] for s in r.matches.spans),
                      sorted(r.matches["items"])) for r in found.collect())
        assert got == want
        # One block of windows is held at a time, however many there are.
        assert found._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1
    clean = decontamination.clean_documents(docs.withColumn("matches", F.lit(1)), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, _, hit, _ in want if not hit}
    assert clean.columns == [*docs.columns, "matches"]
    assert decontamination.clean_documents(docs, benchmark.limit(0)).count() == len(texts)


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs, columns=["doc_id", "source"]).collect()
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        assert r.mix["size"] == len(plain.WORD.findall(texts[r.doc_id] or ""))
        assert 0 <= r.mix.repeats <= 3
        sizes[r.source] += r.mix["size"]
        taken[r.source] += r.mix["size"] * r.mix.repeats
        largest[r.source] = max(largest[r.source], r.mix["size"])
    want = plain.targets(dict(sizes))
    for r in rows:
        assert r.mix.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 + 1 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(
        docs.repartition(3), columns=["doc_id", "source"]).collect()))
    assert mixing.repeat_documents(docs).count() == sum(r.mix.repeats for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_share_out_what_caps_cut_off(spark):
    sizes = {"a": 10, "b": 0, "c": 1000, "é": 50, None: 400}
    rows = mixing.source_targets(spark.createDataFrame(
        list(sizes.items()), "source string, source_size long")).collect()
    want = plain.targets(sizes)
    assert {r.source: r.target for r in rows} == pytest.approx(want)


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.shard_documents(docs.withColumn("slot", F.lit("x")), 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r["slot"])
    assert sum(map(len, slots.values())) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(docs.limit(0), 7).count() == 0


def test_shard_places_need_no_python_workers(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    plan = sharding.shard_documents(docs, 7)._jdf.queryExecution().sparkPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_texts_reach_python_in_small_batches(spark):
    def measure(batch):
        return {"batch_bytes": pa.array([batch.nbytes] * batch.num_rows, pa.int64())}

    long_texts = spark.range(0, 2000, 1, 1).select("id", F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = textarrays.map_batches(long_texts, measure, ["id"], "batch_bytes long")
    row = sizes.agg(F.count("*").alias("rows"), F.max("batch_bytes").alias("largest")).first()
    assert row.rows == 2000
    assert row.largest < 1.1 * ARROW_BATCH_BYTES


def test_batch_size_of_the_session_stays(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1000000")
    bound_arrow_batches(other)
    assert other.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1000000"


def test_another_shard_moves_few_documents():
    counts = {cell: 5 for cell in range(0, sharding.CELLS, 16)}

    def owners(shards):
        return {(cell, rank): shard for cell, a, b, shard, _ in sharding.deal_cells(counts, shards)
                for rank in range(a, b)}

    before, after = owners(20), owners(21)
    assert sum(before[k] != after[k] for k in before) < len(before) / 2


def test_components_equal_comparing_all_pairs(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in ngram_join.near_duplicate_components(docs, ["doc_id"]).collect()}
    want = plain.components(list(enumerate(texts)))
    assert got == want
    kept = ngram_join.distinct_documents(docs.unionByName(docs.limit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        i for i, (_, component) in want.items() if i == component)
    assert ngram_join.near_duplicate_components(docs.limit(0), ["doc_id"]).count() == 0


def test_large_groups_are_compared_in_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 2)
    got = {r.doc_id: r.component_id
           for r in ngram_join.near_duplicate_components(docs, ["doc_id"]).collect()}
    assert got == {i: c for i, (_, c) in plain.components(list(enumerate(texts))).items()}


@pytest.mark.parametrize("length, per_block", [(200, 1000), (120, 2)])
def test_repeated_passages_equal_plain_search(docs, texts, monkeypatch, length, per_block):
    monkeypatch.setattr(repeated_passages, "STRETCHES_PER_BLOCK", per_block)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans)
           for r in repeated_passages.remove_repeats(docs, ["doc_id"], length).collect()}
    assert got == dict(enumerate(plain.remaining([(t or "").encode() for t in texts], length)))


def test_quality_counts_and_rules(docs, texts, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality_rules.train(docs, labels)
    for r in quality_rules.judge_quality(docs, model, ["doc_id"]).collect():
        want = plain.base_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose: every fifth text is full of symbols, every fourth holds a marked word."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    docs, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.randrange(15, 80))
        bad, toxic = i % 5 == 0, i % 4 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["nastyone", "nastytwo"])
        docs.append((i, " ".join(w + "%%%" * bad for w in text)))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def _held_out_accuracy(scored, labels, label, verdict):
    truth = labels.select("doc_id", F.col(label).alias("truth"))
    rows = (scored.join(truth, "doc_id").where("crc32(cast(doc_id as string)) % 5 = 0")
            .select("truth", verdict.cast("int").alias("v")).collect())
    return sum(r[0] == r[1] for r in rows) / len(rows)


def test_classifiers_are_right_on_held_out_rows(labelled):
    docs, labels = labelled
    rules = quality_rules.judge_quality(docs, quality_rules.train(docs, labels))
    assert _held_out_accuracy(rules, labels, "quality", F.col("kept")) > 0.97
    ranked = quality_ranking.rank_quality(docs, quality_ranking.train(docs, labels))
    assert _held_out_accuracy(ranked, labels, "quality", F.col("quality") >= 0.3) > 0.97
    toxic = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    assert _held_out_accuracy(toxic, labels, "toxic", F.col("toxicity") >= 0.5) > 0.9


def test_quality_ranking_learns_from_every_label(spark):
    # Made-up texts; the only bad one has the last place in the order of hashes.
    ids = spark.range(26_000).withColumnRenamed("id", "doc_id")
    bad = ids.where("crc32(cast(doc_id as string)) % 5 != 0").orderBy(F.xxhash64("doc_id").desc()).first()[0]
    docs = ids.withColumn("text", F.when(F.col("doc_id") == bad, "## %% ## %%").otherwise("some plain words"))
    labels = ids.withColumn("quality", (F.col("doc_id") != bad).cast("int"))
    model = quality_ranking.train(docs, labels)
    scores = quality_ranking.rank_quality(docs, model).groupBy((F.col("doc_id") == bad).alias("bad")).agg(
        F.min("quality"), F.max("quality"))
    found = {r[0]: r[1:] for r in scores.collect()}
    assert found[True][1] < quality_ranking.THRESHOLD <= found[False][0]


def test_every_labelled_row_meets_the_other_label(spark):
    rows = spark.createDataFrame([(i, int(i % 50 > 0), [float(i), 1.0]) for i in range(300)],
                                 "doc_id long, label int, features array<float>")
    sides = {r.label: r for r in rows.groupBy("label").agg(
        F.count("*").alias("n"), F.min("features").alias("features")).collect()}
    pairs = quality_ranking.preference_pairs(rows, sides, 3).collect()
    assert sorted(p.label for p in pairs) == [0.0] * 18 + [1.0] * 882
    assert all(p.difference[0] != 0 and p.difference[1] == 0 for p in pairs)


def test_chat_text_parses_back(spark):
    # Made-up turns, some of which imitate the template.
    turns = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"a\\b<\ </turn>"),
             (1, 1, "assistant", None), (1, None, None, "#"), (2, 600, "a: b###", "x\n\n### user: y"),
             (2, 3, "assistant", "plain C:\\dir <b>"), (None, 1, "assistant", "é\U0001F600")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(rows)
    got = {r.conv_id: (r.turns_sha256, r.loss_chars, r.loss_sha256)
           for r in chat_format.read_back(formatted).collect()}
    want = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (
            t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        want[conv].append((role or "", text or ""))
    for conv, parts in want.items():
        learned = "".join(t for r, t in parts if r == "assistant")
        assert got[conv] == (
            hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in parts).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest())
    plain_turn = formatted.where("conv_id = 2").first()["formatted"]
    assert "plain C:\\dir <b></turn>" in plain_turn


def test_main_text_keeps_only_the_article(spark):
    article = "<article><h1>Title {i}</h1><p>First &amp; <b>bold<br>line {i}.<p>Second  line</p></article>"
    page = ("<html><head><title>x</title><style>p{{}}</style></head><body class='has-sidebar'><nav><a>Menu</a></nav>"
            "<div class='cookie-notice'>We use cookies</div>" + article +
            "<section id='comments'><article><p>me too</p></article></section>"
            "<script>var a='<p>no</p>'</script><footer>&copy;</footer>")
    bare = "<body><div class='x'>Same on every page</div><div class='y'>Story number {i}</div></body>"
    rows = [(i, "http://a.example/1", page.format(i=i)) for i in range(3)]
    rows += [(100 + i, "http://B.example/1", bare.format(i=i)) for i in range(12)]
    rows += [(200, None, None), (201, "nonsense", ""), (202, "http://c.example", "plain < text"),
             (203, "http://c.example", "<p class=\"open>text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "blocks", F.lit("own"))
    got = {r.page_id: r.main_text for r in site_tree.extract_main_text(pages).collect()}
    assert got[1] == "Title 1\n\nFirst & bold line 1.\n\nSecond line"
    assert got[200] == got[201] == ""
    assert got[202] == "plain < text"
    assert len(got) == len(rows)
    assert got[105] == "Story number 5"


@pytest.mark.parametrize("page, want", [
    ("<article><h2 id='search-results'>A</h2><h3 id='sharing-data'>B</h3></article>", "A B"),
    ("<article><section id='discussion'><p>A</p></section><div class='related-work'>B</div></article>", "A B"),
    ("<article class='no-comments'>A</article>", "A"),
    ("<main class='has-comments'>A</main>", "A"),
    ("<div role='main' class='sidebar-left'>A</div>", "A"),
    ("<div><a title='Show hidden files'>A</a> <b data-x='a class=ad b'>B</b></div>", "A B"),
    ("<article>A<pre>x <i class='comment'># B</i></pre></article>", "A x # B"),
    ("<article>A<p hidden>x</p><div class='comments-area'>x</div><nav>x</nav></article>", "A"),
    ("<div class='ad'>x</div><div id=comments><article>x</article></div><p>A</p>", "A"),
])
def test_names_do_not_remove_parts_of_an_article(page, want):
    assert " ".join(b.text for b in html_blocks.text_blocks(page)) == want


def test_marked_teasers_do_not_replace_the_story(spark):
    page = "<div class='top'>Daily</div><div><p>Story {i}</p></div><article>Teaser {i}</article>"
    rows = [("http://a.example", page.format(i=i)) for i in range(10)]
    rows.append(("http://b.example", page.format(i=10)))
    pages = spark.createDataFrame(rows, "url string, html string")
    got = {r.main_text for r in site_tree.extract_main_text(pages, []).collect()}
    assert got == {f"Story {i}\n\nTeaser {i}" for i in range(10)} | {"Daily\n\nStory 10\n\nTeaser 10"}


@pytest.mark.parametrize("n_pages", [10, 1000])
def test_a_text_is_judged_by_its_share_of_pages(spark, n_pages):
    rows = [(i, "http://a.example", f"<div>Notice</div><div>Story {i}</div>"
             + "<div class='terms'>Free to copy</div>" * (i % 10 < 4)
             + f"<article><p>Part {i}</p>{'<p>Quote</p>' * (i % 10 < 8)}<p>Thanks</p></article>")
            for i in range(n_pages)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in site_tree.extract_main_text(pages).collect()}
    assert got == {i: "\n\n".join([f"Story {i}", *["Free to copy"] * (i % 10 < 4), f"Part {i}",
                                   *["Quote"] * (i % 10 < 8)]) for i in range(n_pages)}
