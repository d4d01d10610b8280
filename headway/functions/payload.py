"""Telemetry payload codec: UTF-8 JSON <-> the eight typed payload fields.

Decoding is Spark's ``from_json`` against a fixed schema in permissive mode:
unknown keys are ignored, a number sent for a text field keeps its text, and a
value that does not fit its field (a quoted or fractional number for an int,
an int beyond 32 bits, a non-number for a double) makes only that field NULL.
Unreadable payloads (truncated, not strict JSON, followed by more text, not an
object, empty or NULL) decode to eight NULLs and keep their row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.schemas import PAYLOAD, PAYLOAD_FIELDS

FAULT_FIELD = "_fault"
_PAYLOAD_WITH_FAULT = T.StructType(PAYLOAD.fields + [T.StructField(FAULT_FIELD, T.StringType())])
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": FAULT_FIELD,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes read as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _written_number(text: Column, name: str, value: Column) -> Column:
    """``value`` of a text field, or the number as the payload writes it where the parser has rewritten it."""
    number = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    written = F.regexp_extract(text, rf'"{name}"\s*:\s*({number})\s*[,}}]', 1)
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(same & ~text.rlike(rf'"{name}"\s*:\s*"'), written).otherwise(value)


def parse_payload(value: Column | str = "value") -> Column:
    """Struct of the eight payload fields, NULL for an unreadable payload.

    The text is parsed as the only element of an array, as the parser would
    otherwise ignore whatever follows the first object.  A bracket after the object could
    close that array early.  Such a text is whole only if one more element can follow it.
    """
    text = payload_text(value)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(PAYLOAD), _OPTIONS)
    followed = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(T.StringType()), _OPTIONS)
    whole = ~text.rlike(r"(?s)\}.*\]") | F.coalesce(F.size(followed) == 2, F.lit(False))

    def as_sent(e: Column) -> Column:
        # Only numbers with a fraction or an exponent are ever rewritten.
        rewritten = lambda name: F.coalesce(e[name].rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), F.lit(False))
        for name in ("vehicle_id", "route_id"):
            e = F.when(rewritten(name), e.withField(name, _written_number(text, name, e[name]))).otherwise(e)
        return e

    only = F.transform(F.array(elements), lambda e: F.when((F.size(e) == 1) & whole, F.get(e, F.lit(0))))
    return F.get(F.transform(only, as_sent), F.lit(0))


def payload_fault(value: Column | str = "value") -> Column:
    """The payload text if a field value does not fit its type, or the object is broken."""
    return F.from_json(payload_text(value), _PAYLOAD_WITH_FAULT, _OPTIONS)[FAULT_FIELD]


def encode_payload(fields: list[str] | None = None) -> Column:
    """UTF-8 JSON bytes of the payload fields, NULL fields written as JSON null."""
    names = fields or PAYLOAD_FIELDS
    body = F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})
    return body.cast("binary")
