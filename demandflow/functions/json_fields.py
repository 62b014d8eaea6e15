"""Strict JSON parsing.

Plain `from_json` ignores trailing content after the first value and cannot distinguish a field of
the wrong type from a missing one. Parsing a field as a variant preserves its JSON type, which lets
the accessors below reject type mismatches.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_object(json_col: str, fields: str) -> Column:
    """Parse `json_col` into a struct of the DDL `fields`; null unless it is exactly one object.

    To detect trailing content, the input is wrapped in an array and followed by a sentinel holding
    its hash. The sentinel is parsed as the second element only if nothing else follows the object.
    """
    checksum = f"xxhash64({json_col})"
    wrapped = f"""concat('[', {json_col}, ',{{"_seal":', string({checksum}), '}}]')"""
    parsed = f"from_json({wrapped}, 'array<struct<{fields}, _seal bigint>>', {_STRICT_JSON_OPTIONS})"
    validated = f"if(size(parsed) = 2 AND get(parsed, 1)._seal = {checksum}, get(parsed, 0), NULL)"
    return expr(f"transform(array({parsed}), parsed -> {validated})[0]")


def _cast_variant_if_type(variant: str, allowed_types: str, data_type: str) -> Column:
    actual_type = f"substring_index(schema_of_variant({variant}), '(', 1)"
    return expr(
        f"if({actual_type} IN ({allowed_types}), try_cast({variant} AS {data_type}), NULL)"
    )


def variant_to_string(variant: str) -> Column:
    """Extract a JSON string, returning null for any other variant type."""
    return _cast_variant_if_type(variant, "'STRING'", "string")


def variant_to_long(variant: str) -> Column:
    """Extract a 64-bit JSON integer (no decimal point or exponent), returning null otherwise."""
    return _cast_variant_if_type(variant, "'BIGINT'", "bigint")


def variant_to_double(variant: str) -> Column:
    """Extract any JSON number, returning null for numeric strings, booleans and other types."""
    return _cast_variant_if_type(variant, "'BIGINT', 'DECIMAL', 'DOUBLE'", "double")
