"""Build and maintain analytics tables on Apache Spark."""

from martwright.catalog.docs import Docs
from martwright.catalog.partitioning import bucket_of, date_of
from martwright.catalog.relations import Layout, Relation, Schema
from martwright.operators.checks import AcceptedValues, NotNull, Relationship, Unique
from martwright.plans.incremental import Incremental
from martwright.plans.model import Defaults, Model
from martwright.plans.project import Project
from martwright.plans.snapshots import Snapshot
from martwright.plans.tables import WriteReport
from martwright.sources.declared import Source

__all__ = [
    "AcceptedValues",
    "Defaults",
    "Docs",
    "Incremental",
    "Layout",
    "Model",
    "NotNull",
    "Project",
    "Relation",
    "Relationship",
    "Schema",
    "Snapshot",
    "Source",
    "Unique",
    "WriteReport",
    "bucket_of",
    "date_of",
]
