"""Per-run access to sources plus the owner timeline every job attributes with."""

from __future__ import annotations

import copy
import functools
import inspect
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import midnight
from ..operators.temporal import attribute_month_days, attribute_owners, candidate_lists, owner_candidates, owner_timeline
from ..sources.stored import MonthTable
from ..sources.tables import Tables, current_rows, live
from ..workspace import Workspace

GRAIN = ["report_date", "account_id", "sales_id", "am_id"]


class Sources(Tables):
    """Source tables of one folder, with an optional cut-off for rebuilding an earlier state.

    ``cut_tables`` names the tables the ``as_of_update`` cut applies to; by
    default it applies to all of them. ``settlement_window`` replaces the
    creation dates between which network settlements are considered.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of_update: str | None = None,
        cut_tables: Iterable[str] | None = None,
        settlement_window: tuple[str, str] | None = None,
    ):
        super().__init__(spark, root, as_of_update)
        self.cut_tables = None if cut_tables is None else set(cut_tables)
        self._uncut = Tables(spark, root) if as_of_update is not None else None
        self.settlement_window = settlement_window
        self._memo: dict = {}
        self._ownerless: dict = {}
        self._given: dict[str, DataFrame] = {}
        self._workspace: Workspace | None = None

    def memo(self, key, build: Callable[[], DataFrame], keep: bool = True, owned: bool = True) -> DataFrame:
        """Build a shared layer once per run; with ``keep``, write it and read it back.

        Written layers lie in this run's workspace in the cluster's shared
        folder and are removed when the application ends. Layers that are not
        ``owned`` do not depend on owners and serve every state of the assignments.
        """
        layers = self._memo if owned else self._ownerless
        if key not in layers:
            df = build()
            layers[key] = self.save(df, _layer_name(key)) if keep else df
        return layers[key]

    @property
    def workspace(self) -> Workspace:
        self._workspace = self._workspace or Workspace(self.spark)
        return self._workspace

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table of this run and return it as read back."""
        return self.workspace.save(df, name)

    def folder(self, name: str) -> str:
        """Where jobs that get no folder of the caller's store their tables: they last as long as the application."""
        return f"{self.workspace.folder}/stored/{name}"

    def month_table(self, name: str, day: str, month: str = "month") -> MonthTable:
        return MonthTable(self.spark, self.folder(name), day, month)

    def with_table(self, name: str, rows: DataFrame) -> Sources:
        """The same sources with other rows in one table, for computing a part of a layer.

        With other assignments, layers that do not depend on owners stay shared.
        """
        part = copy.copy(self)
        part._memo, part._given = {}, {**self._given, name: rows}
        if name != "assignments":
            part._ownerless = {}
        for derived in ("timeline", "accounts", "candidate_lists"):
            part.__dict__.pop(derived, None)
        return part

    def keep_live(self, name: str, columns: Sequence[str]) -> None:
        """Rank the versions of a table once, on the given columns, for a job that reads them many times."""
        self._ownerless[("live", name)] = self.save(self.live(name).select(*columns), f"live_{name}")

    def keep(self, layer: Callable[[Sources], DataFrame | tuple[DataFrame, ...]], owned: bool = True) -> None:
        """Write a shared layer, of one table or several, that is otherwise only planned, for a job that reads it more than once."""
        key = (layer.__module__, layer.__qualname__)
        df = layer(self)
        saved = tuple(self.save(part, _layer_name(key)) for part in df) if isinstance(df, tuple) else self.save(df, _layer_name(key))
        (self._memo if owned else self._ownerless)[key] = saved

    def raw(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self._uncut is not None and self.cut_tables is not None and name not in self.cut_tables:
            return self._uncut.raw(name)
        return super().raw(name)

    def current(self, name: str) -> DataFrame:
        return current_rows(self.raw(name))

    def live(self, name: str) -> DataFrame:
        """Current rows that are not soft-deleted.

        Versions are ranked anew for each reader, after Spark has cut the scan
        down to the columns that this reader uses; nothing is written.
        """
        if name in ("card_transactions", "settlements"):
            return self.memo(("live", name), lambda: live(self.current(name)), keep=False, owned=False)
        df = self.raw(name)
        return live(df) if "delete_time" in df.columns else df

    def records(self, table: str, record: str) -> DataFrame:
        """Live rows of one kind from a table that holds several."""
        return self.live(table).filter(F.col("record") == record)

    @cached_property
    def timeline(self) -> DataFrame:
        return owner_timeline(self.raw("assignments"))

    @cached_property
    def accounts(self) -> DataFrame:
        return self.raw("accounts")

    @cached_property
    def candidate_lists(self) -> DataFrame:
        """Own and top-level owner intervals per customer, in preference order."""
        return candidate_lists(owner_candidates(self.timeline, self.accounts))

    def attribute(
        self,
        facts: DataFrame,
        at: str | Column,
        account_col: str = "account_id",
        with_level: bool = False,
        owners: Sequence[str] = ("sales_id", "am_id"),
    ) -> DataFrame:
        return attribute_owners(facts, self.timeline, self.accounts, at, account_col, owners, with_level, self.candidate_lists)

    def attribute_at_midnight(self, facts: DataFrame) -> DataFrame:
        """Owners as of the first instant of each fact's report date."""
        return self.attribute(facts, midnight(F.col("report_date")))

    def attribute_month_days(self, rows: DataFrame) -> DataFrame:
        """A row for each day of a row's month, with the owners as of its first instant."""
        return attribute_month_days(rows, self.candidate_lists)


def _layer_name(key) -> str:
    return re.sub(r"[^A-Za-z0-9_]+", "_", "_".join(str(k) for k in (key if isinstance(key, tuple) else (key,))))[:80]


def shared_layer(fn=None, *, keep: bool = True, owned: bool = True):
    """Memoize a layer builder ``fn(src, *hashable_args)`` on its ``Sources``.

    ``keep=False`` only reuses the DataFrame within the run (Spark then reuses
    identical exchanges inside one plan); ``keep=True`` also writes the layer
    to the checkpoint folder, for deep layers that several jobs read.
    ``owned=False`` marks layers that do not depend on owner assignments.
    """

    def decorate(f):
        signature = inspect.signature(f)

        @functools.wraps(f)
        def wrapper(src: Sources, *args, **kwargs):
            given = signature.bind(src, *args, **kwargs)
            given.apply_defaults()
            try:
                key = (f.__module__, f.__qualname__, *list(given.arguments.values())[1:])
                hash(key)
            except TypeError:
                return f(src, *args, **kwargs)
            return src.memo(key, lambda: f(src, *args, **kwargs), keep, owned)

        return wrapper

    return decorate(fn) if fn is not None else decorate
