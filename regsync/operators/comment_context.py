"""What the registry was reacting to: the last comment before each audit entry of a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsync.functions.columns import utc_time


def audit_comment_context(records: DataFrame, comments: DataFrame) -> DataFrame:
    """Each audit entry with the latest comment on its record at or before its time.

    Entries and comments are put in one order per record, and each entry takes
    the last comment passed on the way.  So every row is sorted once, and no
    entry is joined to more than one comment, however many a record has.
    Entries without an earlier comment, or without a time, stay.
    """
    entries = (
        records.groupBy("registry_id")
        .agg(F.first("audit_logs").alias("audit_logs"))
        .select("registry_id", F.posexplode("audit_logs").alias("position", "entry"))
        .select("registry_id", utc_time("entry.audit_date").alias("at"), "position", "entry.type", "entry.status")
    )
    said = comments.select(
        "registry_id",
        utc_time("date_added").alias("at"),
        F.struct(
            F.col("seq").alias("comment_seq"),
            F.col("state").alias("comment_state"),
            utc_time("date_added").alias("comment_at"),
            F.get("comments", F.lit(0))["text"].alias("comment_text"),
        ).alias("comment"),
    ).where("at is not null")
    # At equal times comments come first, by seq; entries have none.
    order = Window.partitionBy("registry_id").orderBy("at", F.col("comment.comment_seq").asc_nulls_last())
    passed = F.last("comment", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = said.unionByName(entries, allowMissingColumns=True).withColumn("comment", F.when(F.col("at").isNotNull(), passed))
    return both.where("position is not null").select(
        "registry_id", "position", F.col("at").alias("audit_at"), "type", "status", "comment.*"
    )
