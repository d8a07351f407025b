"""Generated tenant rows: seeded random batches, sequential batches and a Python generator source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tenantlake.functions import generate as G

# Rows per exploded chunk, so a large n never builds one huge array in one task.
CHUNK = 100_000


def _numbered(df: DataFrame, n) -> DataFrame:
    """Each input row repeated n times with ``_i`` = 0..n-1 (n a literal or a column)."""
    n_col = F.lit(n) if not isinstance(n, F.Column) else n
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(n_col / CHUNK) - 1, F.lit(0)))))
    if not isinstance(n, int) or n > CHUNK:
        chunks = chunks.repartition(*df.columns, "_chunk")
    lo = F.col("_chunk") * CHUNK
    hi = F.least(lo + CHUNK, n_col) - 1
    return (
        chunks.where(n_col > 0)
        .withColumn("_i", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))))
        .drop("_chunk")
    )


def _ts_literal(ts: dt.datetime | str | None) -> F.Column:
    if ts is None:
        return F.current_timestamp()
    return F.lit(ts).cast("timestamp")


def generate_tenant_rows(
    tenants: DataFrame, n: int = 10, source: str = "writer_A", seed=0, ts: dt.datetime | str | None = None
) -> DataFrame:
    """n seeded random rows per tenant: id, org_id, value, source, ts (one timestamp for the batch)."""
    base = _numbered(tenants.select("org_id"), n)
    org, i = F.col("org_id"), F.col("_i")
    return base.select(
        G.random_id(seed, org, i).alias("id"),
        org.alias("org_id"),
        G.uniform_value(seed, org, i).alias("value"),
        F.lit(source).alias("source"),
        G.iso_utc(_ts_literal(ts)).alias("ts"),
    )


def generate_sequential_rows(
    tenants: DataFrame, n: int = 10, seed=0, ts: dt.datetime | str | None = None
) -> DataFrame:
    """n rows per tenant with ids id_0..id_<n-1>, a seeded value and one timestamp; no source column."""
    base = _numbered(tenants.select("org_id"), n)
    org, i = F.col("org_id"), F.col("_i")
    return base.select(
        G.sequential_id(i).alias("id"),
        org.alias("org_id"),
        G.uniform_value(seed, org, i).alias("value"),
        G.iso_utc(_ts_literal(ts)).alias("ts"),
    )


@udtf(returnType="id string, org_id string, value double, source string")
class TenantRowGenerator:
    """A parameterised Python row generator: n seeded rows for one tenant and writer."""

    def eval(self, n: int, org_id: str, source: str, seed: str):
        for row in range(int(n or 0)):
            yield (
                G.python_random_id(seed, org_id, row),
                org_id,
                G.python_uniform_value(seed, org_id, row),
                source,
            )


def generator_source(arguments: DataFrame, ts: dt.datetime | str | None = None) -> DataFrame:
    """Run :class:`TenantRowGenerator` once per argument row (load_id, n, org_id, source).

    The generator is joined laterally to the spread-out argument rows, so each
    executor runs it for its own share of the arguments. The seed of a row is
    its load_id.
    """
    spark = arguments.sparkSession
    spark.udtf.register("tenant_row_generator", TenantRowGenerator)
    args = arguments.select("load_id", "n", "org_id", "source").repartition("load_id")
    view = f"generator_args_{id(args)}"
    args.createOrReplaceTempView(view)
    out = spark.sql(
        f"SELECT a.load_id, g.id, g.org_id, g.value, g.source FROM {view} a, "
        "LATERAL tenant_row_generator(a.n, a.org_id, a.source, a.load_id) g"
    )
    return out.withColumn("ts", G.iso_utc(_ts_literal(ts)))
