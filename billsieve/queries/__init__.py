"""Predefined queries that each take a Spark session and a folder of input tables (see `sources.dataset`).

Queries never modify their input; any writes go to a scratch folder under `spark.checkpoint.dir`. The `*_sql`
modules provide equivalent DuckDB SQL, which the tests use as reference implementations.
"""

from datetime import date

from billsieve.sources.dataset import Dataset
from billsieve.sources.store import Store
from billsieve.storage import create_scratch_folder

# Default as-of dates: the snapshot date of the stored tables, and the last date covered by the inboxes.
STORED_AS_OF = date(2020, 2, 2)
INBOX_AS_OF = date(2020, 2, 16)


def create_scratch_store(dataset: Dataset) -> Store:
    """Create a scratch store seeded with the dataset's stored invoice lines and receipts."""
    root = create_scratch_folder(dataset.spark, "store")
    return Store.open(
        dataset.spark, root, dataset.path("invoice_lines"), dataset.path("po_receipts")
    )
