"""Schema mapping from a source's field names to the wallet, action, amount and timestamp roles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

# Roles in resolution order, each with its fallback keywords.
FALLBACK_WORDS = {
    "user": ("wallet", "address", "account"),
    "action": ("type", "method", "function"),
    "amount": (),
    "timestamp": (),
}
ROLES = tuple(FALLBACK_WORDS)

# Default raw value for each role with no matching source field. A null timestamp becomes the run time.
ROLE_DEFAULTS = {
    "user": "unknown",
    "action": "unknown",
    "amount": "1",
    "timestamp": None,
}


def resolve_roles(
    field_names: Iterable[str], overrides: Mapping[str, str] | None = None
) -> dict[str, str | None]:
    """Map each role to a field name, or ``None``, skipping fields that are already assigned.

    ``overrides`` take precedence. Otherwise matching is case-insensitive and picks the first name equal
    to the role, else the first containing it, else the first containing one of its fallback keywords.
    """
    field_by_role: dict[str, str | None] = dict(overrides or {})
    lower_names = {name: name.lower() for name in field_names}
    for role, name in field_by_role.items():
        if role not in ROLES or name not in lower_names:
            raise ValueError(
                f"Cannot use field {name!r} as {role!r}: roles are {ROLES}, fields {list(lower_names)}"
            )

    for role, keywords in FALLBACK_WORDS.items():
        unassigned = [
            name for name in lower_names if name not in field_by_role.values()
        ]
        candidates = chain(
            (name for name in unassigned if lower_names[name] == role),
            (name for name in unassigned if role in lower_names[name]),
            (
                name
                for name in unassigned
                if any(keyword in lower_names[name] for keyword in keywords)
            ),
        )
        field_by_role.setdefault(role, next(candidates, None))
    return {role: field_by_role[role] for role in ROLES}
