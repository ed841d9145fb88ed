"""Declared constraints as SQL predicates that evaluate to true on a violation.

As in a database, a null passes every rule except ``not_null``.
"""

from __future__ import annotations

from tillbook.schemas import Field


def build_violation_predicates(field: Field) -> dict[str, str]:
    """Map each value-level rule of a typed column to the SQL predicate that detects a violation."""
    predicates = {}
    if field.required:
        predicates["not_null"] = f"{field.name} IS NULL"
    if field.max_length is not None:
        predicates["length"] = f"length({field.name}) > {field.max_length}"
    if field.accepted:
        predicates["accepted_values"] = (
            f"{field.name} NOT IN ({', '.join(map(repr, field.accepted))})"
        )
    if field.minimum is not None:
        predicates["range"] = f"{field.name} < {field.minimum}"
    return predicates
