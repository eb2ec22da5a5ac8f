"""Persist id sketches incrementally across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changefold.plans.estimates import build_id_sketches
from changefold.sinks.warehouse import Warehouse

ID_SKETCHES = "id_sketches"


def sketch_new_files(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Store id sketches for the files in ``landing`` that have none yet, and return all sketches.

    ``landing`` only needs to contain the new files. If it also contains old ones, their names are read,
    but a range filter on the new file names lets the scan of the id columns skip them.
    """
    txn = warehouse.draft()
    if ID_SKETCHES in txn:
        sketched_files_df = txn.read(ID_SKETCHES).select("source_file")
        landing = landing.join(sketched_files_df, "source_file", "left_anti")
        min_new_file, max_new_file = landing.agg(
            F.min("source_file"), F.max("source_file")
        ).first()
        landing = landing.where(col("source_file").between(min_new_file, max_new_file))
    txn.append(ID_SKETCHES, build_id_sketches(landing))
    txn.commit()
    return txn.read(ID_SKETCHES)
