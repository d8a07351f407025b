"""tenantlake: multi-tenant JSON Lines ingestion and audit jobs on Apache Spark.

The package reads landing zones of tenant-tagged JSON Lines exports, classifies
and parses every line, loads records into append-only tables with lineage
columns, tracks sync cursors, and audits what writers and exporters claim
against what was stored. Everything runs as Spark DataFrame, SQL and
Structured Streaming jobs; the Spark driver only sees cursors, schemas and reports.
"""

import sys

from pyspark import cloudpickle

from tenantlake.session import configure_session, workspace_dir

# The few Python functions that run on executors (the row-generator table
# function, the late-file state function) are shipped by value, so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["configure_session", "workspace_dir"]
