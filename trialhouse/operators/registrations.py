"""Studies registered more than once.

A study can hold several registry numbers. Its registrations then name the same lead
sponsor and share a secondary identifier, such as the sponsor's protocol number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.functions.lists import list_items
from trialhouse.functions.missing import MISSING_MARKERS
from trialhouse.operators.components import connected_components
from trialhouse.sources.storage import new_work_dir


def _named(item: Column) -> Column:
    """The item in lower case, NULL if it is a missing marker as written."""
    return F.when(~item.isin(*MISSING_MARKERS), F.lower(item))


def shared_identifiers(clean: DataFrame) -> DataFrame:
    """Distinct (nct_number, sponsor, identifier): what each trial could be recognized by."""
    rows = clean.where("nct_number is not null and other_ids is not null")
    sponsor = _named(F.element_at(list_items("sponsor_collaborators"), 1)).alias("sponsor")
    items = rows.select("nct_number", sponsor, F.explode(list_items("other_ids")).alias("item"))
    return items.select("nct_number", "sponsor", _named(F.col("item")).alias("identifier")).dropna().distinct()


def group_double_registrations(clean: DataFrame) -> DataFrame:
    """Groups of trials linked by a common lead sponsor and identifier, however long the chain of links.

    Every trial is linked to the smallest registry number with the same sponsor and identifier, so an
    identifier that very many trials share costs one link per trial, not one per pair. One row per
    trial in a group of two or more: nct_number, ``group_id`` (the smallest number in the group) and ``group_size``.
    """
    folder = new_work_dir(clean.sparkSession, "registrations")
    shared_identifiers(clean).write.parquet(folder)
    known = clean.sparkSession.read.parquet(folder)
    first = known.groupBy("sponsor", "identifier").agg(F.min("nct_number").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = known.join(first, ["sponsor", "identifier"]).selectExpr("first a", "nct_number b")
    groups = connected_components(links).selectExpr("node nct_number", "component group_id")
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("nct_number", "group_id", "group_size")
