"""Quoting and escaping for SQL identifiers and literals."""


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bytes | int | float) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bytes):
        return f"X'{value.hex()}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literals(*values: str | bytes | int | float) -> str:
    return ", ".join(map(literal, values))
