"""Migrate reporting marts from a legacy database to an event feed, and verify that the results are identical."""

from martshift.errors import BuildError, MartshiftError, SourceError
from martshift.operators.cutoff import Cutoff, CutoffSeries
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.legacy import LegacyWarehouse
from martshift.plans.marts import MARTS
from martshift.plans.order_rules import PromoRule
from martshift.plans.rules import Rules
from martshift.sources.folders import SourceFolder
from martshift.sources.workspace import Workspace

__all__ = [
    "MARTS",
    "BuildError",
    "Cutoff",
    "CutoffSeries",
    "FeedEvents",
    "FeedWarehouse",
    "LegacyWarehouse",
    "MartshiftError",
    "PromoRule",
    "Rules",
    "SourceError",
    "SourceFolder",
    "Workspace",
]
