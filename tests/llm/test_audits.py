"""Personal data, source audit and vector codes against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import disclosure, source_audit, vector_codes
from tests.llm import plain

# Made-up texts with invented addresses and numbers, some of them invalid on purpose.
ODD_TEXTS = [
    None, "", " \n", "x+a@b.co_d@e.fr, a@b@c.dd", "1.2.3.4.5.6.7.256 0.0.00.0 300.1.1.1",
    "4111 1111-1111 1111 and 4111111111111112", "+1 (222) 333-4444 é\U0001F600 +12 3 +1 555",
    "see <email> a@b.c", "9" * 5000, "a." * 3000 + "@", "mail " + "a@b.cc " * 700,
]


def test_fixed_patterns_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumns(
        {name: F.lit(1) for name in ("private", "key", "known", "term", "found_ip", "a.b")})
    got = disclosure.sanitise(docs)
    assert got.columns == [*[c for c in docs.columns if c != "private"], "private"]
    for r in got.collect():
        assert [tuple(s) for s in r.private.spans] == plain.personal_values(ODD_TEXTS[r.doc_id])
        assert (r.private.text is None) == (r.text is None)
        assert plain.personal_values(r.private.text) == []


def test_terms_are_private_where_they_give_a_person_away(spark):
    rng = random.Random(4)
    words = [f"w{''.join(rng.choices('abcdefgh', k=4))}" for _ in range(300)]

    def text(*inside):
        return " ".join([*rng.choices(words, k=20), *inside, *rng.choices(words, k=20)])

    # An invented person: the name stands beside the address in ever new surroundings.
    texts = [text("Zelda", rng.choice(words), "zq.7@mail1.example.com") for _ in range(20)]
    texts += [text("Zelda")] + [text() for _ in range(200)]
    # One copied text says nothing about its words, however many copies there are.
    texts += [text("Copied", "solo@mail2.example.com")] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = disclosure.revealing_terms(docs)
    assert [r.term for r in terms.collect()] == ["zelda"]
    for r in disclosure.sanitise(docs, terms).collect():
        spans = [texts[r.doc_id][s.start:s.end] for s in r.private.spans if s.kind == "term"]
        assert spans == ["Zelda"] * (r.doc_id < 21)
        assert "Zelda" not in r.private.text and "@" not in r.private.text
    softer = disclosure.sanitise(docs.where("doc_id = 20"), terms, remove_at=1.1).first()
    assert softer.private.text == texts[20].replace("Zelda", "<name>")
    assert disclosure.sanitise(docs.limit(0)).count() == 0


def test_source_audit_equals_plain_sums(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdé" for b in ("x", "Yy", "ñ", "zz", " ")] + ["7", "--"]
    rows = [(" ".join(rng.choices(words[i % 7:], k=rng.randrange(30))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "é", "", None])) for i in range(90)]
    rows += [(None, "fr", "a"), ("only once", "fr", "b"), (None, None, None), *[rows[0]] * 3]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1))
    got = sorted(tuple(r) for r in source_audit.audit_sources(docs, reported_terms=5).collect())
    assert got == sorted(plain.source_audit(rows, reported=5))
    assert ("fr", "a", "pair", "b", 0, 1) in got
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_terms_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_BITS", 1)
    rows = [(t, "en", s) for t, s in [("a b c d e f g", "x"), ("a b b c", "y"), ("e f g", "z")] for _ in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(tuple(r) for r in source_audit.audit_sources(docs).collect()) == sorted(
        plain.source_audit(rows))


def test_large_counts_are_divided_exactly(spark):
    pairs = [(0, 1), (0, 3), (10 ** 15, 10 ** 15 + 7), (123456789012345, 987654321098765)]
    rows = spark.createDataFrame(pairs, "count long, total long").select(
        source_audit.share(F.col("count"), F.col("total"))).collect()
    assert [r[0] for r in rows] == [1 + 10 ** 9 * (c + 1) // t for c, t in pairs]


@pytest.mark.parametrize("width", [16, 48])
def test_vector_codes_equal_comparing_all_entries(spark, monkeypatch, width):
    monkeypatch.setattr(vector_codes, "SLICE_NUMBERS", 200)
    rng = random.Random(width)
    rows = [(i * 3, [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(width)], rng.choice([1, 2, None]))
            for i in range(150)]
    rows[4] = (rows[4][0], rows[5][1], 1)
    # Vectors that cannot be encoded are left out.
    bad = [(1, None, 1), (2, [None] * width, 1), (4, [float("nan")] * width, 2),
           (5, [float("-inf")] + [0.0] * (width - 1), 2)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int").withColumn(
        "code", F.lit("x"))
    coded, books = vector_codes.compress_vectors(table)
    want, entries = plain.vector_codes(rows)
    assert {r.vec_id: (bytes(r.code), r.error, r.label_error) for r in coded.collect()} == want
    assert books.entries.tolist() == entries
    text = ",".join(str(x) for book in entries for entry in book for x in entry)
    assert books.sha256() == hashlib.sha256(text.encode()).hexdigest()


def test_vectors_of_odd_lengths(spark):
    rows = [(1, [0.1] * 5, None), (1, [0.1] * 5, None), (2, [], 1), (3, [1.0], 1), (4, [1e30] * 5, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    coded, _ = vector_codes.compress_vectors(table)
    assert sorted(r.vec_id for r in coded.collect()) == [1, 1, 4]
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


def test_registered_forms_list_what_the_operators_find(spark, odd):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in disclosure.run_private_data(spark, odd).collect():
        found = plain.personal_values(docs[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(f[0] == kind for f in found) for kind in plain.PERSONAL]
        assert set(listed.split(",")) <= set(r.spans.split(","))
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    want, _ = plain.vector_codes([tuple(r) for r in vectors])
    got = vector_codes.run_vector_codes(spark, odd).collect()
    assert {r.vec_id: (bytes.fromhex(r.code), r.error, r.label_error) for r in got} == want
