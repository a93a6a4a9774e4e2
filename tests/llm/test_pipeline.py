"""The corpus stages on small made-up rows: clashing column names, and what each stage decides."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import disclosure, quality_ranking, quality_rules, repeated_passages
from tests.llm import plain

# Names that the operators use themselves, and one with a dot.
CLASHING = ["target", "digits", "whole", "source_size", "_source", "mix", "_key", "_cell", "_parts", "_part",
            "_at", "_rank", "_text_key", "_id", "_stays", "key", "matches", "toxicity", "component", "n_shingles",
            "private", "label", "a.b", "a_b"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Tables of made-up prose: toxic texts, copies, near copies and a benchmark passage."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    docs, labels = [], []
    for i in range(400):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            text[rng.randrange(60)] = "nastyword"
        docs.append([i, " ".join(text), "en", rng.choice(["a", "b", None]), 0])
        labels.append((i, 1, int(i % 4 == 0)))
    docs[301][1] = docs[201][1]
    docs[302][1] = docs[202][1] + " changed"
    item = docs[203][1].split()[10:30]
    docs += [[900, None, None, None, None], [901, "", None, "a", 0]]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_clashing_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 40 OR doc_id > 800")
    docs = docs.withColumns({name: F.lit(i) for i, name in enumerate(CLASHING)})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, corpus)
        own = [c for c in out.columns if c not in ("shard", "slot")]
        assert own == docs.columns, name
        values = out.select(*[f"`{c}`" for c in CLASHING]).distinct().collect()
        assert [tuple(v) for v in values] == [tuple(range(len(CLASHING)))], name


def test_other_operators_accept_clashing_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(20)
    docs = docs.withColumns({name: F.lit(i) for i, name in enumerate(CLASHING)})
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    assert disclosure.sanitise(docs).count() == 20
    assert quality_rules.judge_quality(docs, quality_rules.train(docs, labels), ["doc_id"]).count() == 20
    assert quality_ranking.rank_quality(docs, quality_ranking.train(docs, labels), ["doc_id"]).count() == 20
    assert repeated_passages.remove_repeats(docs, ["doc_id"]).count() == 20


def test_pipeline_drops_what_each_stage_rejects(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    kept = {r.doc_id for r in rows}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    assert not any("nastyword" in (texts[i] or "") for i in kept)
    assert not kept & {301, 302, 203}
    # The mix may pass over clean documents, but takes each source's share of words.
    clean = {i for i, t in texts.items() if "nastyword" not in (t or "") and i not in (301, 302, 203)}
    assert kept <= clean
    sizes, taken = {}, {}
    sources = {r.doc_id: r.source for r in rows}
    for r in spark.read.parquet(f"{corpus}/documents.parquet").where(F.col("doc_id").isin(*clean)).collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(plain.WORD.findall(r.text or ""))
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + len(plain.WORD.findall(r.text or ""))
    for source, target in plain.targets(sizes).items():
        assert abs(taken[source] - target) <= 61
    assert set(sources.values()) <= set(sizes)
    slots = sorted((r.shard, r.slot) for r in rows)
    assert len(set(slots)) == len(rows)
