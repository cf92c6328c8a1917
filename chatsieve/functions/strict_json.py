"""Strict parsing and serialization of JSON payloads.

``from_json`` alone is too permissive for validation: it coerces any value to a string and
ignores unknown fields and trailing input after the first object.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.evaluation import evaluate_once

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"

# The ``schema_of_variant`` results accepted for each declared type.
_COMPATIBLE_SCHEMAS = {
    "string": "'VOID', 'STRING'",
    "boolean": "'VOID', 'BOOLEAN'",
    "array<string>": "'VOID', 'ARRAY<VOID>', 'ARRAY<STRING>'",
}

# Extract the variant values of ``_text`` (null unless it is exactly one JSON object) and its keys.
# The text is parsed as an array element, so trailing input is a syntax error. If the text closes
# the array itself, the parser ignores anything appended, so it cannot yield both a one-element
# array and, with an element appended, a two-element array.
_JSON_INSPECTION_SQL = """struct(
    CASE WHEN json_array_length('[' || _text || ']') = 1 THEN try_element_at(
        from_json('[' || _text || ',null]', 'array<struct<{untyped_fields}>>',
                  map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')),
        -2) END,
    json_object_keys(_text))"""


@dataclass(frozen=True)
class FlatJsonSchema:
    """Schema of a flat JSON object: field names and types, in serialization order."""

    fields: Mapping[str, str]

    def write(self, *values: Column) -> Column:
        """Serialize one value per field to compact JSON, including nulls."""
        field_cols = (
            value.alias(name) for name, value in zip(self.fields, values, strict=True)
        )
        return F.to_json(F.struct(*field_cols), {"ignoreNullFields": "false"})

    def read_trusted(self, payload: Column) -> Column:
        """Parse a payload produced by ``write`` into a struct, without validation."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )
        return F.from_json(payload.cast("string"), schema)

    def read(self, df: DataFrame, payload: Column, error_col: str) -> DataFrame:
        """Parse and validate a payload, adding one column per field plus ``error_col``.

        A payload is ``malformed`` unless it is exactly one UTF-8 JSON object whose known fields
        are null or of the declared type. A well-formed payload with extra fields gets the error
        ``unknown_field``. Missing fields are null, and duplicate fields keep their last value.

        Most payloads round-trip through ``write`` unchanged, which validates them at a fraction
        of the cost. Only the rest go through full validation.
        """
        fast_path_cols = [f"_quick_{name}" for name in self.fields]
        text = payload.cast("string")
        untyped_fields = ", ".join(f"{name} variant" for name in self.fields)
        inspection = F.expr(_JSON_INSPECTION_SQL.format(untyped_fields=untyped_fields))
        return (
            df.select("*", evaluate_once(self.read_trusted(payload), *fast_path_cols))
            .select(
                "*",
                evaluate_once(
                    text != self.write(*map(F.col, fast_path_cols)), "_unusual"
                ),
            )
            .withColumn("_text", F.when(F.col("_unusual"), F.try_validate_utf8(text)))
            .select("*", evaluate_once(inspection, "_values", "_names"))
            .select(
                *df.columns,
                evaluate_once(
                    F.expr(self._fields_and_fault()), *self.fields, error_col
                ),
            )
        )

    def absent(self, df: DataFrame, error_col: str) -> DataFrame:
        """Add the output columns of ``read`` as typed nulls, for rows without this payload."""
        column_types = {**self.fields, error_col: "string"}
        return df.selectExpr(
            "*",
            *(f"CAST(NULL AS {column_types[name]}) AS {name}" for name in column_types),
        )

    def _fields_and_fault(self) -> str:
        values = ", ".join(
            f"if(_unusual, try_cast(_values.{name} AS {data_type}), _quick_{name})"
            for name, data_type in self.fields.items()
        )
        all_types_match = " AND ".join(
            f"coalesce(schema_of_variant(_values.{name}) IN ({_COMPATIBLE_SCHEMAS[data_type]}),"
            f" NOT array_contains(_names, '{name}'))"
            for name, data_type in self.fields.items()
        )
        known_fields = ", ".join(f"'{name}'" for name in self.fields)
        return f"""struct({values}, if(_unusual, CASE
            WHEN _values IS NULL OR NOT ({all_types_match}) THEN '{MALFORMED}'
            WHEN size(array_except(_names, array({known_fields}))) > 0 THEN '{UNKNOWN_FIELD}'
        END, NULL))"""
