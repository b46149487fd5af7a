"""Quoting and escaping of identifiers, literals and types for column lookups and SQL statements."""

from pyspark.sql.types import ArrayType, DataType, StructType


def quote_name(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def type_to_sql(data_type: DataType) -> str:
    """Render a data type as SQL DDL, quoting struct field names."""
    if isinstance(data_type, StructType):
        fields = (
            f"{quote_name(field.name)}: {type_to_sql(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_to_sql(data_type.elementType)}>"
    return data_type.simpleString()
