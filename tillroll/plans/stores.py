"""One name for each store, however it was read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph import components
from tillroll.operators.intermediate import keep


def folded_name(name: Column) -> Column:
    """Without outer spaces and in upper case; null if nothing is left."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def one_edit_links(names: DataFrame) -> DataFrame:
    """Links ``A, B`` that connect all names one inserted, deleted or replaced character apart.

    ``names`` has distinct values in ``NAME``. Each name lists itself with every character replaced
    by a gap: names that share such a form differ in that character alone, and all of them are linked
    with the first. It also lists itself without every character, and is linked with the names that
    equal such a shorter form. So no two names are compared that are not linked.
    """
    at = F.sequence(F.lit(1), F.length("NAME"))
    parts = lambda i: (F.substring(F.col("NAME"), F.lit(1), i - 1), F.substring(F.col("NAME"), i + 1, F.length("NAME")))
    gaps = F.transform(at, lambda i: F.sha2(F.encode(F.concat_ws("\n", i.cast("string"), *parts(i)), "UTF-8"), 256))
    shorter = F.array_distinct(F.transform(at, lambda i: F.concat(*parts(i))))
    forms = names.select("NAME", F.explode(gaps).alias("FORM"))
    first = forms.groupBy("FORM").agg(F.min("NAME").alias("A"), F.max("NAME").alias("last")).where("A < last").drop("last")
    replaced = forms.join(first, "FORM").where("NAME != A").select("A", F.col("NAME").alias("B"))
    longer = names.select(F.col("NAME").alias("B"), F.explode(shorter).alias("A"))
    return replaced.unionByName(longer.join(names.select(F.col("NAME").alias("A")), "A").select("A", "B")).distinct()


def store_name_clusters(receipts: DataFrame) -> DataFrame:
    """Every spelling of a store's name with the name that its whole cluster goes by.

    Names that differ by one character once outer spaces and case are set aside belong together,
    directly or through others. ``CLUSTER_NAME`` is the one with the most receipts; ``NAMES`` and
    ``RECEIPTS`` count the cluster's different names and receipts. Missing and blank names have no row.
    """
    read = receipts.select("RECEIPT_ID", "STORE_NAME", folded_name(F.col("STORE_NAME")).alias("NAME")).where("NAME IS NOT NULL")
    read = keep(read.distinct(), "store-names")
    counts = keep(read.groupBy("NAME").agg(F.count_distinct("RECEIPT_ID").alias("HELD")), "folded-names")
    groups = components(one_edit_links(counts.select("NAME"))).toDF("NAME", "CLUSTER")
    members = keep(counts.join(groups, "NAME", "left").withColumn("CLUSTER", F.coalesce("CLUSTER", "NAME")), "clusters")

    best = F.min_by("NAME", F.struct(-F.col("HELD"), "NAME"))
    names = members.groupBy("CLUSTER").agg(best.alias("CLUSTER_NAME"), F.count("*").alias("NAMES"))
    in_cluster = read.join(members.select("NAME", "CLUSTER"), "NAME").groupBy("CLUSTER").agg(F.count_distinct("RECEIPT_ID").alias("RECEIPTS"))
    spellings = read.select("STORE_NAME", "NAME").distinct().join(members.select("NAME", "CLUSTER"), "NAME")
    return spellings.join(names.join(in_cluster, "CLUSTER"), "CLUSTER").select("STORE_NAME", "CLUSTER_NAME", "NAMES", "RECEIPTS")
