"""Terrace loads JSON feeds in layers on Spark: files, raw, buffer, history and typed staging."""

import sys

from pyspark import cloudpickle

from terrace.functions import casts
from terrace.operators.mapping import from_document, from_element
from terrace.operators.rules import Rule, Suite
from terrace.plans.backfill import run_backfill
from terrace.plans.bootstrap import bootstrap
from terrace.plans.events import handle_event
from terrace.plans.feed import Feed
from terrace.plans.incremental import run_load
from terrace.plans.spec import FeedSpec, Versions
from terrace.sources.landing import LandingFolder
from terrace.sources.layout import Layout
from terrace.sources.warehouse import Warehouse
from terrace.streaming.capture import capture
from terrace.streaming.gated_load import gated_load
from terrace.streaming.ingest import Ingest

__version__ = "0.1.0"

__all__ = [
    "Feed",
    "FeedSpec",
    "Ingest",
    "LandingFolder",
    "Layout",
    "Rule",
    "Suite",
    "Versions",
    "Warehouse",
    "bootstrap",
    "capture",
    "casts",
    "from_document",
    "from_element",
    "gated_load",
    "handle_event",
    "run_backfill",
    "run_load",
]

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
