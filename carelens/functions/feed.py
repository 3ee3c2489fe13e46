"""Column builders that validate and type JSON feed messages.

Messages are parsed once into Spark's VARIANT type, which keeps each field's JSON
type: an integer token, a decimal number, text, or null. That makes the rules
exact without a Python parser: a number sent as text is text, and an integer field
accepts only integer tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.common import col

ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parsed(value: str | Column = "value") -> Column:
    """The message as VARIANT; NULL when the text is not one complete JSON value.

    The parser stops after the first value, so the text is parsed as the only element of an
    array, which shows what follows it. Only a text with a closing bracket could end that
    array itself; it must also parse as the field of an object.
    """
    text = col(value)
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}")))

    def only(found: Column) -> Column:
        alone = F.try_variant_get(found, "$[1]", "variant").isNull() & (~text.contains("]") | as_field.isNotNull())
        return F.when(alone, F.try_variant_get(found, "$[0]", "variant"))

    return F.element_at(F.transform(F.array(as_element), only), 1)


def is_object(value: str | Column = "value") -> Column:
    """True when the text is one complete JSON object."""
    v = col(value)
    return parsed(v).isNotNull() & v.rlike(r"^\s*\{")


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    """JSON type of a field: 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'STRING', 'VOID' for
    JSON null, ..., or NULL when the field is absent."""
    return F.schema_of_variant(field(v, name))


def is_present(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return t.isNotNull() & (t != "VOID")


def has_kind(v: Column, name: str, kind: str) -> Column:
    """True when the field holds a value of ``kind`` (see ``schemas.FEED_FIELDS``)."""
    t = json_type(v, name)
    if kind in ("int", "long"):
        return t.isin(*_INTEGRAL)
    if kind == "double":
        return t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if kind == "string":
        return t == "STRING"
    if kind == "datetime":
        return (t == "STRING") & iso_timestamp(F.try_variant_get(v, f"$.{name}", "string")).isNotNull()
    raise ValueError(f"unknown field kind {kind}")


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text without zone, read as UTC; NULL if it is not one."""
    return F.when(text.rlike(ISO_DATETIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def typed(v: Column, name: str, kind: str) -> Column:
    """The field as its Spark type, or NULL when absent, JSON null or of another type."""
    spark_type = {"int": "int", "long": "bigint", "double": "double", "string": "string"}.get(kind)
    if kind == "datetime":
        return F.when(has_kind(v, name, kind), iso_timestamp(F.try_variant_get(v, f"$.{name}", "string")))
    return F.when(has_kind(v, name, kind), F.try_variant_get(v, f"$.{name}", spark_type))


def reject_reason(value: str | Column = "value", v: Column | None = None) -> Column:
    """First failed rule of a message, or NULL when it is accepted:
    'null_value', 'not_json', 'bad_patient_id', 'bad_timestamp'.

    ``v`` is the message already parsed with :func:`parsed` (parse once per row and
    pass the column, since branches of a CASE are not shared between conditions).
    """
    text = col(value)
    v = parsed(text) if v is None else v
    return (F.when(text.isNull(), F.lit("null_value"))
            .when(~(v.isNotNull() & text.rlike(r"^\s*\{")), F.lit("not_json"))
            .when(~F.coalesce(has_kind(v, "patient_id", "long"), F.lit(False)), F.lit("bad_patient_id"))
            .when(~F.coalesce(has_kind(v, "timestamp", "datetime"), F.lit(False)), F.lit("bad_timestamp")))


def complies(value: Column, fields: list[tuple[str, str]], v: Column | None = None) -> Column:
    """A JSON object with patient_id and timestamp present and non-null, and every
    listed field that is present and non-null of its kind (``v``: the parsed message)."""
    v = parsed(value) if v is None else v
    ok = v.isNotNull() & value.rlike(r"^\s*\{") & is_present(v, "patient_id") & is_present(v, "timestamp")
    for name, kind in fields:
        ok = ok & (~is_present(v, name) | has_kind(v, name, kind))
    return F.coalesce(ok, F.lit(False))
