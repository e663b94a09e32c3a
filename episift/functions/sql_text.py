"""Helpers for quoting identifiers, escaping literals and building Spark SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

_MAX_CODEGEN_FIELDS = 12


def quoted(column: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def format_identifiers(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of SQL identifiers."""
    return ", ".join(map(quoted, columns))


def literal(value: str | int) -> str:
    """Format a string or integer as an SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def format_literals(values: Iterable[str | int]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def break_codegen_if_wide(expression: str, num_fields: int) -> str:
    """Wrap an expression in a no-op that disables whole-stage codegen for its projection if it is wide.

    With whole-stage codegen, dozens of rules in one method exceed the JVM's 8000-byte JIT limit and are
    interpreted, running three times slower. A lambda anywhere in a projection makes Spark compile it
    separately into many small methods, regardless of session configuration.
    """
    return (
        f"if(forall(array(true), always -> always), {expression}, NULL)"
        if num_fields > _MAX_CODEGEN_FIELDS
        else expression
    )


def build_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased expressions for ``selectExpr``, applying :func:`break_codegen_if_wide` to the first."""
    return [
        f"{expression if index else break_codegen_if_wide(expression, len(expressions))} AS {quoted(name)}"
        for index, (name, expression) in enumerate(expressions.items())
    ]


def build_balanced_sum(terms: Sequence[str]) -> str:
    """Build a sum as a balanced expression tree, because a long chain takes one analyser pass per term."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    return f"({build_balanced_sum(terms[: len(terms) // 2])} + {build_balanced_sum(terms[len(terms) // 2 :])})"
