"""Declarative specs: which columns key a table and how each column is merged."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class DimensionSpec:
    """A versioned dimension.

    ``business_key`` identifies a member, ``type1`` columns are overwritten on
    every version of a member, ``type2`` columns open a new version when they
    change.  Other columns are copied from the row that opens a version.
    """

    name: str
    business_key: str
    surrogate_key: str
    type1: tuple[str, ...] = ()
    type2: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.type1 + self.type2 + self.carried


@dataclass(frozen=True)
class FactSpec:
    """A timespan fact: one row per interval that something spent in a state.

    ``entity`` columns tell what is tracked through time, and ``state`` columns
    what tells two intervals apart that it starts at the same moment.
    ``tie_break`` columns order such intervals before ``state`` does.
    """

    name: str
    entity: tuple[str, ...]
    state: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = ()
    start: str = "start_ts"

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.entity, self.start, *self.state)

    @property
    def order(self) -> tuple[str, ...]:
        return (*self.entity, self.start, *self.tie_break, *self.state)


@dataclass(frozen=True)
class WarehouseSpec:
    """A named source system: the landing tables it needs and the tables it fills.

    ``stages`` gives for each dimension and the fact a function that makes its
    rows from the landings; the fact tells what each entity held, in the column
    ``fact_value``, in full extracts.  A system whose tables need more than that
    brings ``merge`` instead, from its stored tables and new landings to its
    tables after them, and names what it stores besides in ``helpers``.

    With ``whole_landings`` only landings that every required table has are
    loaded, in ascending order.
    """

    name: str
    required_landings: tuple[str, ...]
    dimensions: tuple[DimensionSpec, ...] = ()
    fact: FactSpec | None = None
    fact_value: str | None = None
    stages: Mapping[str, Callable[[Tables], DataFrame]] = field(default_factory=dict)
    merge: Callable[[Tables, Tables], Tables] | None = None
    helpers: tuple[str, ...] = ("skipped",)
    whole_landings: bool = False

    @property
    def table_keys(self) -> dict[str, tuple[str, ...]]:
        """Key columns of each table that the system fills."""
        keys = {spec.name: (spec.business_key, "valid_from") for spec in self.dimensions}
        return keys | ({self.fact.name: self.fact.key} if self.fact else {})
