"""Reading and validating fields of JSON messages with Spark's VARIANT type.

Messages are parsed once with ``try_parse_json``.  A path that is absent yields
a SQL null, while a JSON ``null`` yields a variant null, so "missing key" and
"null value" stay distinguishable - the validation rules depend on that.
Values are then read as text and checked with plain column expressions, all
JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# An optional minus sign followed by digits: the accepted spelling of a whole
# number, whether it arrives as a JSON integer or as text.
WHOLE_NUMBER = r"^-?[0-9]+\z"

# UUID text: 8-4-4-4-12 hexadecimal digits, any case.
UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Precision used when epoch seconds are converted to an instant (microseconds).
EPOCH_DECIMAL = "decimal(24,6)"

# Epoch seconds of the years 1 to 9999, the times that warehouse and reports can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def parse(text: Column) -> Column:
    """Parse JSON text to a variant; unreadable text becomes null.

    Of a repeated key the last value counts, which Spark leaves to a session setting.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def node(variant: Column, path: str) -> Column:
    """The variant at ``path`` ("$.a.b"); null when any key on the way is absent."""
    return F.try_variant_get(variant, path, "variant")


def leaves_type(paths: list[str]) -> str:
    """A struct type with a VARIANT leaf at each dotted path, e.g. "a.b" -> a.b.

    Casting a JSON object to it reads all the paths in one pass over the
    object: an absent key gives a SQL null leaf, a JSON null a variant null.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = None

    def render(node: dict) -> str:
        fields = [f"`{k}`: " + ("variant" if v is None else render(v)) for k, v in node.items()]
        return "struct<" + ", ".join(fields) + ">"
    return render(tree)


def leaves(variant: Column, root: str, paths: list[str]) -> Column:
    """The struct of :func:`leaves_type` read from the object at ``root``."""
    return F.try_variant_get(variant, root, leaves_type(paths))


def is_object(variant: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.try_variant_get(variant, "$", "map<string,variant>").isNotNull()


def as_text(value: Column) -> Column:
    """A variant leaf as text: strings unchanged, numbers in their JSON spelling.

    JSON null gives SQL null."""
    return F.try_variant_get(value, "$", "string")


def whole_text(value: Column) -> Column:
    """Text of a variant leaf for a whole number.

    Only JSON integers and text qualify.  Other numbers, such as 250.0, stay invalid even
    though Spark would write them without their fraction.
    """
    fraction = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT|BOOLEAN)")
    return F.when(fraction, F.lit("not whole")).otherwise(as_text(value))


def present(value: Column) -> Column:
    """True when the key exists (its value may be JSON null)."""
    return value.isNotNull()


def whole_number_ok(text: Column, sql_type: str) -> Column:
    """Null, or a whole number (JSON integer or digit text) that fits ``sql_type``."""
    return text.isNull() | (text.rlike(WHOLE_NUMBER) & text.try_cast(sql_type).isNotNull())


def whole_number(text: Column, sql_type: str) -> Column:
    """The whole number held by ``text`` as ``sql_type``; null when not valid."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(sql_type))


def numeric(text: Column) -> Column:
    """A JSON number or numeric text as a decimal of microsecond precision."""
    return text.try_cast(EPOCH_DECIMAL)


def epoch_ok(text: Column) -> Column:
    """Whether ``text`` holds epoch seconds of a time from year 1 to 9999."""
    return F.coalesce(numeric(text).between(FIRST_SECOND, LAST_SECOND), F.lit(False))


def epoch_to_timestamp(text: Column) -> Column:
    """Epoch seconds (possibly fractional, possibly text) to a timestamp; else null."""
    return F.timestamp_seconds(F.when(epoch_ok(text), numeric(text)))


def length_ok(text: Column, limit: int) -> Column:
    """Null, or at most ``limit`` characters."""
    return text.isNull() | (F.char_length(text) <= limit)


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The message of the first rule whose condition is false, else null.

    ``rules`` is a list of (condition that must hold, reason when it does not).
    A null condition counts as a failure.
    """
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason))
                        for ok, reason in rules])
