"""Projects: the sources and models that are built, tested and documented together."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower

from martwright.catalog import information_schema
from martwright.catalog.commits import RESERVED_SUFFIXES
from martwright.catalog.listings import dictionary
from martwright.catalog.relations import Relation, Schema
from martwright.operators.checks import CHECK_RESULT_SCHEMA, run_checks
from martwright.plans.model import Defaults, Model
from martwright.plans.outcomes import (
    BUILT,
    FAILED,
    KEPT,
    SKIPPED,
    BuildAttempt,
    BuildOutcome,
)
from martwright.plans.tables import WriteReport
from martwright.session import report_frame
from martwright.sources.declared import Source

logger = logging.getLogger(__name__)


class Project:
    """A DAG of models and sources. Unknown references and cycles are rejected on construction.

    Unset model settings are inherited from the model's entry in ``groups``, then ``defaults``.
    """

    def __init__(
        self,
        sources: Sequence[Source],
        models: Sequence[Model],
        defaults: Defaults = Defaults(),
        groups: Mapping[str, Defaults] | None = None,
    ) -> None:
        _require_distinct([node.name for node in [*sources, *models]], "Declared")
        groups = {None: Defaults(), **(groups or {})}
        if unknown := sorted({model.group for model in models} - groups.keys()):
            raise ValueError(f"No such group: {', '.join(unknown)}")
        self.sources = {source.name: source for source in sources}
        self.models = {m.name: defaults.fill(groups[m.group].fill(m)) for m in models}
        self._order = list(
            TopologicalSorter({m.name: m.reads for m in models}).static_order()
        )
        if unknown := [
            n for n in self._order if n not in self.sources and n not in self.models
        ]:
            raise ValueError(f"Read but not declared: {', '.join(unknown)}")

    def relations(self, schema: Schema) -> dict[str, Relation]:
        """Map each model name to its target relation, given the run's schema."""
        relations = {
            name: model.relation(schema) for name, model in self.models.items()
        }
        _require_distinct(map(str, relations.values()), "Built")
        return relations

    def run(
        self,
        schema: Schema,
        data_dir: str,
        select: Iterable[str] | None = None,
        *,
        full_refresh: bool = False,
        upstream: bool = True,
    ) -> dict[str, WriteReport]:
        """Build all or selected models in dependency order. Safe to rerun.

        Missing schemas are created. Sources are registered in a separate read-only schema.
        ``upstream=False`` assumes the selection's upstream models are already built.
        """
        relations = self.relations(schema)
        return {
            model.name: self._build(model, schema, data_dir, relations, full_refresh)
            for model in self._selected(select, upstream)
        }

    def test(
        self, schema: Schema, data_dir: str, select: Iterable[str] | None = None
    ) -> DataFrame:
        """Run the declared checks on the built models and return one row per check."""

        def read(name: str) -> DataFrame:
            if name in self.sources:
                return self.sources[name].read(schema.spark, data_dir)
            return self.models[name].relation(schema).read()

        reports = [
            run_checks(read(m.name), m.checks, read).select(
                lit(m.name).alias("model"), "*"
            )
            for m in self._selected(select, upstream=False)
            if m.checks
        ]
        if not reports:
            return report_frame(
                schema.spark, [], f"model string, {CHECK_RESULT_SCHEMA}"
            )
        return reduce(DataFrame.unionByName, reports)

    def build(
        self,
        schema: Schema,
        data_dir: str,
        select: Iterable[str] | None = None,
        *,
        full_refresh: bool = False,
        retry: bool = False,
    ) -> DataFrame:
        """Build and test each model before its dependents, and return one row per model.

        A model is marked ``failed`` if its build raises or a check fails; committed writes are not
        rolled back. Only its downstream models are ``skipped``. With ``retry``, models completed
        in the previous attempt are marked ``kept`` and not rebuilt. Outcomes are persisted, so any
        session can retry.
        """
        models = self._selected(select, upstream=True)
        relations = self.relations(schema)
        attempt = BuildAttempt(schema)
        completed = attempt.finished_before() & self.models.keys() if retry else set()
        attempt.record(
            [
                BuildOutcome(name, KEPT, _try_count_rows(relations[name]))
                for name in sorted(completed)
            ]
        )
        failed_or_skipped: set[str] = set()
        for model in (model for model in models if model.name not in completed):
            if unmet_dependencies := sorted(
                failed_or_skipped.intersection(model.reads)
            ):
                status = SKIPPED
                reason = f"Needs {', '.join(unmet_dependencies)}"
            else:
                reason = self._failure(model, schema, data_dir, relations, full_refresh)
                status = FAILED if reason else BUILT
            if status != BUILT:
                failed_or_skipped.add(model.name)
            attempt.record(
                [
                    BuildOutcome(
                        model.name,
                        status,
                        _try_count_rows(relations[model.name]),
                        reason,
                    )
                ]
            )
        return attempt.outcomes()

    def docs(self, schema: Schema, select: Iterable[str] | None = None) -> DataFrame:
        """Generate a data dictionary for the schemas containing all or selected models.

        Metadata is read from the catalog. Temporary tables from incomplete writes are excluded.
        """
        model_schemas = {
            model.relation(schema).schema
            for model in self._selected(select, upstream=True)
        }
        schemas = list(model_schemas or [schema])
        is_temp_table = lower("table_name").rlike(f"({'|'.join(RESERVED_SUFFIXES)})$")
        tables_df = information_schema.tables(schema.spark, schemas).filter(
            ~is_temp_table
        )
        columns_df = information_schema.columns(schema.spark, schemas)
        return dictionary(tables_df, columns_df, [s.name for s in schemas])

    def _build(
        self,
        model: Model,
        schema: Schema,
        data_dir: str,
        relations: dict,
        full_refresh: bool,
    ) -> WriteReport:
        """Register the model's missing sources, add them to ``relations`` and build the model."""
        for name in set(model.reads) - relations.keys():
            relations[name] = self.sources[name].register(
                schema.for_sources(), data_dir
            )
        return model.build(schema, relations, full_refresh=full_refresh)

    def _failure(
        self,
        model: Model,
        schema: Schema,
        data_dir: str,
        relations: dict,
        full_refresh: bool,
    ) -> str | None:
        """Build and test a model. Return the failure reason, or ``None`` on success."""
        try:
            self._build(model, schema, data_dir, relations, full_refresh)
            failed_checks = (
                self.test(schema, data_dir, [model.name])
                .filter("failures > 0")
                .collect()
            )
        except Exception as error:
            logger.exception("Building %s failed", model.name)
            return f"{type(error).__name__}: {error}".partition("\n")[0]
        return (
            ", ".join(
                f"{check.check_name}({check.column_name})" for check in failed_checks
            )
            or None
        )

    def _selected(self, select: Iterable[str] | None, upstream: bool) -> list[Model]:
        selected_names = set(self.models if select is None else select)
        if unknown := sorted(selected_names - self.models.keys()):
            raise ValueError(f"No such model: {', '.join(unknown)}")
        ordered_models = [
            self.models[name] for name in self._order if name in self.models
        ]
        if upstream:
            for model in reversed(ordered_models):
                if model.name in selected_names:
                    selected_names.update(model.reads)
        return [model for model in ordered_models if model.name in selected_names]


def _require_distinct(names: Iterable[str], action: str) -> None:
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise ValueError(f"{action} more than once: {', '.join(duplicates)}")


def _try_count_rows(relation: Relation) -> int | None:
    """Return the row count, or ``None`` if the relation is missing or unreadable.

    Errors are only logged, so a view over a failed model does not abort the remaining builds.
    """
    try:
        return relation.read().count() if relation.exists() else None
    except Exception:
        logger.exception("Cannot count the rows of %s", relation)
        return None
