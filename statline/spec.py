"""Declarative description of a raw dataset and the tables published from it.

A :class:`DatasetSpec` says which raw columns a feed must carry, what each becomes (published
name, type, whether it stays in place or moves to the end), which tokens mean "missing", which
names are excluded, and which tables are published. Operators read specs; none of them knows
about baseball.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_NON_ALNUM = re.compile(r"[^0-9a-z]+")


def header_key(name: str) -> str:
    """Canonical key of a raw header: lower case, runs of other characters as one ``_``.

    ``"At-bat"`` and ``"at_bat"`` share the key ``at_bat``; ``"Double (2B)"`` gives
    ``double_2b``; ``"stolen base "`` gives ``stolen_base``.
    """
    return _NON_ALNUM.sub("_", name.lower()).strip("_")


@dataclass(frozen=True)
class Field:
    """One raw column and what it becomes in the published tables."""

    source: str  # header key of the raw column (see header_key)
    name: str  # published column name
    kind: str  # "string", "int" or "double"
    moved: bool = False  # True: appended at the end; False: published at its raw position
    rate: bool = False  # a text NaN in this column makes the row incomplete
    sentinels: tuple[str, ...] = ()  # exact tokens that mean "not recorded" (become NULL)
    required: bool = True  # part of the master table and required in every raw feed

    @property
    def spark_type(self) -> str:
        return {"string": "string", "int": "int", "double": "double"}[self.kind]


@dataclass(frozen=True)
class DatasetSpec:
    """A raw feed and the tables published from it."""

    name: str  # feed name, e.g. "hitting"
    raw_file: str  # member name in delivered archives
    fields: tuple[Field, ...]  # in master-table order
    exclusions: dict[str, tuple[str, ...]] = field(default_factory=dict)  # header key -> values
    stale_columns: tuple[str, ...] = ()  # exact names dropped before conforming
    cleaned_table: str = ""  # CSV folder name of the cleaned table
    parquet_table: str = ""  # Parquet dataset name of the cleaned table
    master_table: str = ""
    query_table: str = ""
    query_columns: tuple[str, ...] = ()
    id_column: str = "id"

    @property
    def required(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.required)

    @property
    def master_columns(self) -> tuple[str, ...]:
        return (self.id_column,) + tuple(f.name for f in self.required)

    @property
    def rate_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.rate)

    @property
    def sentinel_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.sentinels)

    def by_source(self) -> dict[str, Field]:
        return {f.source: f for f in self.fields}

    def by_name(self) -> dict[str, Field]:
        return {f.name: f for f in self.fields}

    def field(self, name: str) -> Field:
        return self.by_name()[name]
