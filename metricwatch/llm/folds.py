"""A fixed split of documents into rows to learn from and held-out rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1
