r"""Find and sanitise personal data: fixed patterns, and terms that give a person away.

Patterns find email and IP addresses, card and phone numbers.  Each value found is an
entity to protect.  Other words can reveal an entity just as well, such as the name that
always stands beside an address.  How strongly a term reveals an entity is estimated from
the whole corpus, as the information that both share, relative to the entity's own:

    disclosure = pmi(entity; term) / -log p(entity)

It is 1 if the term occurs only near the entity, and 0 if it occurs there as often as
anywhere.  Terms above ``REMOVE_AT`` are taken out wherever they occur, and those above
``GENERALISE_AT`` are replaced by the kind of word they are.

A text that was copied a thousand times says no more about its words than one copy.  So a
term counts only if its neighbours vary: were all its neighbours near the entity equally
frequent, there would have to be at least ``LEAST_CONTEXTS`` different ones.  This number
is exact, since it needs only sums of squares.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .joins import broadcast_if_small

# Patterns of personal data.  What can't match otherwise is taken possessively, so that no
# text makes the search go back and forth.  An address starts where its run of characters
# does, or where the address before it ends.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that every match of a pattern has: texts without it are not searched.
TELLTALE = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)?(?:\.|$)){4}$"
TERM = r"[\p{L}\p{M}]+"
# A term that is not the label of a value already replaced.
UNLABELLED_TERM = rf"(?<![\p{{L}}\p{{M}}])(?!(?<=<)(?:{'|'.join(PATTERNS)})>){TERM}"

CONTEXT_TERMS = 8
LEAST_CONTEXTS = 3
GENERALISE_AT = 0.85
REMOVE_AT = 0.95

_SUM_BLOCK = 256


def running_sums(numbers: Column) -> Column:
    """Sums of an array's numbers up to each place.

    An array grows by being copied, so sums are taken in blocks, each from the sum of the
    blocks before it.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _SUM_BLOCK).cast("int")),
        lambda i: F.slice(numbers, i * _SUM_BLOCK + 1, F.lit(_SUM_BLOCK)))
    none = F.array().cast("array<int>")

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0), lambda a, b: a + b)

    def sums(block: Column, before: Column) -> Column:
        return F.aggregate(block, F.struct(before.alias("sum"), none.alias("sums")), lambda a, b: F.struct(
            (a["sum"] + b).alias("sum"), F.concat(a["sums"], F.array(a["sum"] + b)).alias("sums")))["sums"]

    totals = F.transform(blocks, total)
    return F.when(F.size(numbers) > 0, F.flatten(F.transform(
        blocks, lambda block, i: sums(block, total(F.slice(totals, F.lit(1), i)))))).otherwise(none)


def _matches(text: Column, pattern: str, telltale: str = "") -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.contains(telltale), found) if telltale else found


def _between(text: Column, pattern: str, found: Column) -> Column:
    """The pieces of a text before, between and after its matches; none without a match."""
    return F.when(F.size(found) > 0, F.split(text, pattern, -1))


def _located(found: Column, between: Column) -> Column:
    """Matches as ``(value, start, end)`` in characters, given the pieces between them."""
    found = F.coalesce(found, F.array().cast("array<string>"))
    steps = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda value, piece: F.length(value) + F.length(piece))
    return F.zip_with(found, running_sums(steps), lambda value, end: F.struct(
        value.alias("value"), (end - F.length(value)).alias("start"), end.alias("end")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a pattern is a possible value of its kind."""
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def search_values(texts: DataFrame) -> DataFrame:
    """Add ``found_<kind>`` and ``between_<kind>``: the matches of each pattern in ``text``.

    Each is a column of its own step, so that a text is searched once however often it is used.
    """
    found = texts.select("*", *[_matches(F.col("text"), p, TELLTALE[k]).alias(f"found_{k}")
                                for k, p in PATTERNS.items()])
    return found.select("*", *[_between(F.col("text"), p, F.col(f"found_{k}")).alias(f"between_{k}")
                               for k, p in PATTERNS.items()])


def _entities(searched: DataFrame) -> DataFrame:
    """``(entity, term, around)`` for each term near a value: its hash ``around`` is of its neighbours."""
    none = F.array().cast("array<string>")

    def near(kind: str) -> Column:
        found, between = F.col(f"found_{kind}"), F.col(f"between_{kind}")
        terms = F.transform(between, lambda piece: F.regexp_extract_all(F.lower(piece), F.lit(TERM), F.lit(0)))
        heads = F.transform(terms, lambda t: F.slice(t, 1, CONTEXT_TERMS))
        tails = F.transform(terms, lambda t: F.slice(
            t, F.greatest(F.size(t) - CONTEXT_TERMS, F.lit(0)) + 1, F.lit(CONTEXT_TERMS)))
        beside = F.zip_with(F.slice(tails, F.lit(1), F.size(found)), F.slice(heads, F.lit(2), F.size(found)),
                            lambda before, after: F.concat(before, after))
        entity = F.lower if kind == "email" else (lambda v: v) if kind == "ip" else _digits
        both = F.zip_with(found, beside, lambda value, terms: F.struct(
            F.concat(F.lit(f"{kind}:"), entity(value)).alias("entity"), terms.alias("terms"),
            is_valid(kind, value).alias("valid")))
        return F.when(F.size(found) > 0, F.filter(both, lambda e: e["valid"]))

    empty = F.array().cast("array<struct<entity:string,terms:array<string>,valid:boolean>>")
    entities = searched.select(F.explode(F.concat(*[F.coalesce(near(k), empty) for k in PATTERNS])).alias("e"))
    terms = F.col("terms")
    return (entities.select("e.entity", F.coalesce("e.terms", none).alias("terms"))
            .select("entity", F.explode(F.transform(terms, lambda term, i: F.struct(
                term.alias("term"), F.xxhash64(F.get(terms, i - 1), F.get(terms, i + 1)).alias("around")))).alias("t"))
            .select("entity", "t.*"))


def revealing_terms(texts: DataFrame, least_contexts: int = LEAST_CONTEXTS,
                    limit: float = GENERALISE_AT) -> DataFrame:
    """``(term, disclosure)`` of terms that reveal an entity of ``text`` by ``limit`` or more.

    Every word of every text counts.  A term's disclosure is the largest of all entities.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    texts = texts.select("text")
    near = (_entities(search_values(texts)).groupBy("entity", "term", "around").agg(F.count("*").alias("n"))
            .groupBy("entity", "term").agg(
                F.sum("n").alias("near"), F.sum(F.col("n").cast("decimal(18,0)") * F.col("n")).alias("squares"))
            .checkpoint())
    varied = near.where(F.col("near").cast("decimal(18,0)") * F.col("near")
                        >= F.col("squares") * least_contexts)
    candidates = varied.select("term").distinct().checkpoint()
    words = F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))
    anywhere = (texts.select(F.explode(words).alias("term")).join(broadcast_if_small(candidates), "term")
                .groupBy("term").agg(F.count("*").alias("anywhere")))
    around = near.groupBy("entity").agg(F.sum("near").alias("window"))
    total = texts.agg(F.sum(F.regexp_count("text", F.lit(TERM)))).first()[0] if candidates.count() else 0
    own = F.log(F.lit(float(total or 0)) / F.col("window"))
    shared = F.log(F.least(F.col("near") / F.col("anywhere"), F.lit(1.0)))
    return (varied.join(around, "entity").join(anywhere, "term").where(F.col("window") < (total or 0))
            .groupBy("term").agg(F.max(1 + shared / own).alias("disclosure"))
            .where(F.col("disclosure") >= limit).checkpoint())


def _rewrite(text: Column, pattern: str, replace: Callable[[Column], Column]) -> Column:
    """A text with every match of ``pattern`` replaced by ``replace(match)``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.flatten(F.zip_with(F.split(text, pattern, -1), found, lambda piece, value: F.array(
        piece, F.when(value.isNull(), "").otherwise(replace(value))))), "")


def sanitise(docs: DataFrame, terms: DataFrame | None = None, columns: Sequence[str] | None = None,
             remove_at: float = REMOVE_AT) -> DataFrame:
    """Documents with ``private``: ``spans`` of personal data and the sanitised ``text``.

    A span has ``kind``, ``start`` and ``end`` in characters, the end exclusive.  Kinds are
    those of ``PATTERNS``, and ``term`` for terms of ``terms`` (default: all that
    ``revealing_terms`` finds in ``docs``).  In the text, values become ``<kind>``, and terms
    ``<name>`` or ``<word>`` by their first letter, or nothing from ``remove_at`` on.

    ``columns`` names the document columns to keep (default all; one called ``private`` is
    replaced).  A null or empty text has no spans.  Repeated rows are treated alike, and an
    empty table gives an empty result.
    """
    columns = [c for c in (docs.columns if columns is None else columns) if c.lower() != "private"]
    terms = revealing_terms(docs) if terms is None else terms
    key = F.sha2("text", 256)
    words = F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))
    hits = (docs.select(key.alias("key"), F.explode(F.array_distinct(words)).alias("term"))
            .join(broadcast_if_small(terms), "term").groupBy("key")
            .agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("known")).checkpoint())

    own = [F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(columns)]
    searched = search_values(docs.select(*own, "text", key.alias("key"))).join(
        broadcast_if_small(hits, weight=F.size("known")), "key", "left")
    kinds = [*PATTERNS, "term"]
    searched = searched.withColumn("found_term", F.when(
        F.col("known").isNotNull(), F.regexp_extract_all("text", F.lit(TERM), F.lit(0))))
    searched = searched.withColumn("between_term", _between(F.col("text"), TERM, F.col("found_term")))

    def spans(place: int, kind: str) -> Column:
        def is_private(match: Column) -> Column:
            return (F.map_contains_key("known", F.lower(match["value"])) if kind == "term"
                    else is_valid(kind, match["value"]))

        located = F.filter(_located(F.col(f"found_{kind}"), F.col(f"between_{kind}")), is_private)
        return F.when(F.size(f"found_{kind}") > 0, F.transform(located, lambda m: F.struct(
            m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"))))

    none = F.array().cast("array<struct<start:int,place:int,end:int>>")
    names = F.array(*[F.lit(k) for k in kinds])
    ordered = F.transform(
        F.array_sort(F.concat(*[F.coalesce(spans(i, k), none) for i, k in enumerate(kinds)])),
        lambda s: F.struct(F.get(names, s["place"]).alias("kind"), s["start"], s["end"]))

    def without_term(word: Column) -> Column:
        disclosure = F.try_element_at("known", F.lower(word))
        return (F.when(disclosure.isNull(), word).when(disclosure >= remove_at, "")
                .when(word.rlike(r"^\p{Lu}"), "<name>").otherwise("<word>"))

    def without_values(text: Column, kind: str) -> Column:
        return F.when(F.size(f"found_{kind}") > 0, _rewrite(text, PATTERNS[kind], lambda value: F.when(
            is_valid(kind, value), f"<{kind}>").otherwise(value))).otherwise(text)

    text = reduce(without_values, PATTERNS, F.col("text"))
    text = F.when(F.col("known").isNotNull(), _rewrite(text, UNLABELLED_TERM, without_term)).otherwise(text)
    return searched.select(*[f"own_{i}" for i in range(len(columns))], F.struct(
        ordered.alias("spans"), text.alias("text"))).toDF(*columns, "private")


def run_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = sanitise(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    fixed = F.filter("private.spans", lambda s: s["kind"] != "term")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")

    return (found.select("doc_id", F.col("private.spans").alias("spans"), fixed.alias("fixed"))
            .select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
                    F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
                    listed(F.col("spans")).alias("spans")))
