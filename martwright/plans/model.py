"""Models: a query and its materialization settings."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from martwright.catalog.commits import (
    RESERVED_SUFFIXES,
    recover_interrupted_write,
    write_and_swap,
)
from martwright.catalog.docs import Docs, persist_docs
from martwright.catalog.relations import TABLE, VIEW, Layout, Relation, Schema
from martwright.operators.checks import Check
from martwright.plans.incremental import Incremental
from martwright.plans.snapshots import Snapshot
from martwright.plans.tables import WriteReport, replace_view
from martwright.session import session_settings
from martwright.sources.statements import run_and_discard

logger = logging.getLogger(__name__)

Query = str | Callable[..., DataFrame]
Materialization = str | Incremental | Snapshot


@dataclass(frozen=True)
class Model:
    """A named query materialized as a table, view, incremental table or snapshot.

    SQL can use placeholders in braces: each entry of ``reads``, ``{this}`` for the model itself
    and ``{schema}`` for its schema. Other braces, as in JSON or regexes, are left unchanged.

    Attributes:
        query: SQL text, or a function that takes one DataFrame per entry of ``reads``.
        reads: The names of the upstream sources and models.
        materialized: ``"table"``, ``"view"`` (for SQL text only), an :class:`Incremental` or a
            :class:`Snapshot`. A full refresh preserves snapshots because their history cannot be
            rebuilt. Falls back to ``"table"`` if no group or project default is set.
        incremental_query: Used instead of ``query`` once the incremental table exists, so it can
            read that table. A function receives the table as its last argument.
        pre_hooks: SQL statements run in order before the query. A failure aborts the build.
        header: A SQL statement run immediately before the query to define objects it uses.
        post_hooks: SQL statements run in order after a successful write.
        docs: Descriptions persisted to the catalog on each build.
        checks: Data quality checks that :meth:`Project.test` runs on the built relation.
        settings: Spark configuration overrides applied during the build.
        alias: Overrides the relation name in the catalog. Other models still reference ``name``.
        schema: Overrides the run's schema. Here, ``{schema}`` expands to the run's schema name.
        catalog: Overrides the run's catalog (database).
        group: The project group to inherit defaults from.
    """

    name: str
    query: Query
    reads: Sequence[str] = ()
    materialized: Materialization | None = None
    incremental_query: Query | None = None
    pre_hooks: Sequence[str] = ()
    header: str | None = None
    post_hooks: Sequence[str] = ()
    docs: Docs = Docs()
    checks: Sequence[Check] = ()
    settings: Mapping[str, str] = field(default_factory=dict)
    alias: str | None = None
    schema: str | None = None
    catalog: str | None = None
    group: str | None = None

    def __post_init__(self) -> None:
        if (self.alias or self.name).lower().endswith(RESERVED_SUFFIXES):
            raise ValueError(f"{self.name} ends like the helper tables of a build")
        is_stateful = isinstance(self.materialized, (Incremental, Snapshot))
        if not is_stateful and self.materialized not in (None, TABLE, VIEW):
            raise ValueError(
                f"{self.name} cannot be materialized as {self.materialized!r}"
            )
        if self.materialized == VIEW and not isinstance(self.query, str):
            raise ValueError(f"{self.name} is a view, so its query must be SQL text")
        if self.incremental_query and not isinstance(
            self.materialized, Incremental | None
        ):
            raise ValueError(
                f"{self.name} has an incremental query but is not incremental"
            )
        if any(
            isinstance(items, str)
            for items in (self.reads, self.pre_hooks, self.post_hooks)
        ):
            raise ValueError(f"{self.name} must give reads and hooks as lists")

    def relation(self, schema: Schema) -> Relation:
        """Resolve the model's target relation, given the run's schema."""
        schema_name = (self.schema or "{schema}").replace("{schema}", schema.name)
        target_schema = replace(
            schema, name=schema_name, catalog=self.catalog or schema.catalog
        )
        return target_schema.relation(self.alias or self.name)

    def build(
        self,
        schema: Schema,
        relations: Mapping[str, Relation] | None = None,
        *,
        full_refresh: bool = False,
    ) -> WriteReport:
        """Build the model, resolving inputs from ``relations`` and falling back to ``schema``."""
        if self.materialized is None:
            table_model = replace(self, materialized=TABLE)
            return table_model.build(schema, relations, full_refresh=full_refresh)
        target = self.relation(schema)
        inputs = {
            name: (relations or {}).get(name, schema.relation(name))
            for name in self.reads
        }
        refs = {**inputs, "this": target, "schema": target.schema.create()}
        recover_interrupted_write(target)
        with session_settings(schema.spark, self.settings):
            for statement in filter(None, [*self.pre_hooks, self.header]):
                run_and_discard(schema.spark, _resolve_table_refs(statement, refs))
            report = self._write(target, refs, full_refresh)
            for statement in self.post_hooks:
                run_and_discard(schema.spark, _resolve_table_refs(statement, refs))
        logger.info("Built %s: %s", target, report)
        return report

    def _write(
        self, target: Relation, refs: Mapping, full_refresh: bool
    ) -> WriteReport:
        if self.materialized == VIEW:
            replace_view(target, _resolve_table_refs(self.query, refs), self.docs)
            return WriteReport("create view")

        df = self._rows(target, refs, full_refresh)
        if self.materialized == TABLE:
            layout = self.docs.applied_to(Layout.of(df))
            return WriteReport("create", write_and_swap(target, layout, df))

        if isinstance(self.materialized, Incremental):
            report = self.materialized.load(
                target, df, full_refresh=full_refresh, docs=self.docs
            )
        else:
            report = self.materialized.load(target, df)
        persist_docs(target, self.docs)
        return report

    def _rows(self, target: Relation, refs: Mapping, full_refresh: bool) -> DataFrame:
        query, input_names = self.query, self.reads
        if self.incremental_query and not full_refresh and target.kind() == TABLE:
            query, input_names = self.incremental_query, [*input_names, "this"]
        if isinstance(query, str):
            return target.spark.sql(_resolve_table_refs(query, refs))
        return query(*[refs[name].read() for name in input_names])


@dataclass(frozen=True)
class Defaults:
    """Default model settings for a group or project. See :class:`Model` for field descriptions."""

    materialized: Materialization | None = None
    schema: str | None = None
    catalog: str | None = None
    pre_hooks: Sequence[str] = ()
    post_hooks: Sequence[str] = ()
    settings: Mapping[str, str] = field(default_factory=dict)

    def fill(self, model: Model) -> Model:
        """Return a copy of the model with these defaults applied to its empty fields."""
        return replace(
            model, **{k: v for k, v in vars(self).items() if not getattr(model, k)}
        )


def _resolve_table_refs(sql: str, refs: Mapping[str, Relation | Schema]) -> str:
    return re.sub(r"\{(\w+)\}", lambda match: str(refs.get(match[1], match[0])), sql)
