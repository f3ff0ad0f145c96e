"""Parse raw batch file lines into the declared seven-column schema."""

from pyspark.sql import DataFrame

from rowmill.schema import FLOAT_COLUMNS, TEXT_COLUMNS

FIELD_TYPES = {
    "id": "int",
    **dict.fromkeys(FLOAT_COLUMNS, "float"),
    **dict.fromkeys(TEXT_COLUMNS, "string"),
}

# Spark's casts accept whitespace, suffixes and literals such as NaN, so validate the format first.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

HAS_INVALID_FLOAT = " OR ".join(
    f"{name} NOT RLIKE r'{DECIMAL_PATTERN}' OR abs(try_cast({name} AS float)) = float('inf')"
    for name in FLOAT_COLUMNS
)
VERDICT_SQL = f"""
    CASE WHEN fields IS DISTINCT FROM {len(FIELD_TYPES)} THEN 'field_count'
         WHEN id IS NULL THEN 'id_missing'
         WHEN id NOT RLIKE r'{INTEGER_PATTERN}' THEN 'id_malformed'
         WHEN try_cast(id AS int) IS NULL THEN 'id_overflow'
         WHEN {HAS_INVALID_FLOAT} THEN 'float_malformed'
         ELSE 'ok' END
"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each ``raw_line``, and the seven typed values where it is 'ok'.

    A line is split at every comma, without quoting or trimming, and an empty field is null.
    """
    raw_fields = (
        f"nullif(get(parts, {index}), '') AS {name}"
        for index, name in enumerate(FIELD_TYPES)
    )
    typed_fields = (
        f"if(verdict = 'ok', try_cast({name} AS {data_type}), NULL) AS {name}"
        for name, data_type in FIELD_TYPES.items()
    )
    # Exploding a one-element array keeps a later filter on the verdict from being pushed below the
    # split, where it would split the line again for every field.
    return (
        lines.selectExpr("*", "explode(array(split(raw_line, ','))) AS parts")
        .selectExpr(*lines.columns, "array_size(parts) AS fields", *raw_fields)
        .selectExpr("*", f"{VERDICT_SQL} AS verdict")
        .selectExpr(*lines.columns, "verdict", *typed_fields)
    )
