"""SQL expressions for parsing and coercing loosely typed JSON values.

Each ``value`` argument is a ``variant``, which distinguishes a JSON ``null`` from a missing key. A missing
key always yields SQL null.
"""

CORRUPT_RECORD_FIELD = "_misfit"


def parse_strict_json(text: str, schema: str) -> str:
    """Parse strict JSON into a struct, setting the extra ``CORRUPT_RECORD_FIELD`` if it does not match the schema."""
    options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
    return f"from_json({text}, '{schema}, {CORRUPT_RECORD_FIELD} string', map({options}, 'columnNameOfCorruptRecord', '{CORRUPT_RECORD_FIELD}'))"


def json_type(value: str) -> str:
    """Return a non-missing value's type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_names = "map('STRI', 'string', 'BOOL', 'boolean', 'VOID', 'null', 'ARRA', 'array', 'OBJE', 'object')"
    return f"coalesce({type_names}[left(schema_of_variant({value}), 4)], 'number')"


def coerce_to_string(value: str, document: str, path: str) -> str:
    """Return strings unchanged, other scalars as their JSON text, and arrays and objects as ``''``.

    A variant drops a zero fractional part (``1.0`` becomes ``1``), so numbers are re-extracted from ``path``
    in the raw JSON ``document``. They are normalized rather than returned verbatim:
    ``1.50`` becomes ``1.5``, ``1e3`` becomes ``1000.0`` and ``-0`` becomes ``0``.
    """
    return f"""CASE left(schema_of_variant({value}), 4)
        WHEN 'STRI' THEN cast({value} AS string)
        WHEN 'VOID' THEN 'null'
        WHEN 'ARRA' THEN ''
        WHEN 'OBJE' THEN ''
        ELSE if({value} IS NULL, NULL, get_json_object({document}, '{path}')) END"""


def coerce_to_int(value: str) -> str:
    """Truncate numbers and numeric strings toward zero; map ``true`` to 1 and any other value to 0."""
    truncated = f"try_cast(try_cast({value} AS decimal(38, 25)) AS int)"
    return (
        f"if({value} IS NULL, NULL, coalesce(try_cast({value} AS int), {truncated}, 0))"
    )


def string_or_null(value: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({value}) = 'STRING', cast({value} AS string), NULL)"
