"""Data contracts: declared columns, keys and non-negative measures, checked before publishing.

`violations` computes every check in one aggregate over the product: unknown columns, NULL keys,
emptiness and negative values.  `gated_publish` materialises the product once in the shared
checkpoint folder, checks it, and writes it only when nothing fails, so a bad build leaves the
previous table in place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.operators.staging import materialize
from brasa.sources.lake import replace_table

log = logging.getLogger(__name__)

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}

VIOLATION_SCHEMA = "produto string, checagem string, coluna string, quantidade bigint"


@dataclass(frozen=True)
class Contract:
    """A product's declared shape: ordered (column, type) pairs, key columns and non-negative columns."""

    product: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> T.StructType:
        """The typed shape; only key columns are non-nullable.  Unknown type names become strings."""
        fields = []
        for name, type_name in self.columns:
            dtype = _TYPES.get(type_name)
            if dtype is None and type_name.startswith("decimal"):
                dtype = T._parse_datatype_string(type_name)
            fields.append(T.StructField(name, dtype or T.StringType(), name not in self.key))
        return T.StructType(fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, cast to the declared types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema().fields])


def violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per failing (produto, checagem, coluna); no rows means the product passes.

    checagem is 'coluna_extra' (quantidade 1), 'chave_nula' (NULL count), 'vazio' (coluna '',
    quantidade 0) or 'negativo' (rows below 0; NULL passes; absent columns are skipped).
    """
    declared = set(contract.names)
    checks = []
    for name in df.columns:
        if name not in declared:
            checks.append(F.struct(F.lit("coluna_extra"), F.lit(name), F.lit(1).cast("bigint"), F.lit(True)))
    n = F.count(F.lit(1))
    checks.append(F.struct(F.lit("vazio"), F.lit(""), F.lit(0).cast("bigint"), n == 0))
    for k in contract.key:
        if k in df.columns:
            q = F.count_if(F.col(k).isNull())
            checks.append(F.struct(F.lit("chave_nula"), F.lit(k), q, q > 0))
    for c in contract.non_negative:
        if c in df.columns:
            q = F.count_if(F.col(c) < 0)
            checks.append(F.struct(F.lit("negativo"), F.lit(c), q, q > 0))
    one_row = df.agg(F.array(*checks).alias("checks"))
    exploded = one_row.select(F.inline("checks")).toDF("checagem", "coluna", "quantidade", "falha")
    return exploded.filter("falha").select(
        F.lit(contract.product).alias("produto"), "checagem", "coluna", F.col("quantidade").cast("bigint")
    )


@dataclass
class PublishResult:
    product: str
    rows: int
    published: bool
    failures: list[tuple[str, str, int]] = field(default_factory=list)
    error: str | None = None


def gated_publish(df: DataFrame, contract: Contract, path: str, fmt: str = "parquet") -> PublishResult:
    """Check a product against its contract and replace the table at `path` only when it passes.

    The product is materialised first, so the checks and the write read the same complete version;
    readers see the old table until the new one exists in full.
    """
    staged = materialize(df)
    counts = staged.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    failed = [(r["checagem"], r["coluna"], r["quantidade"]) for r in violations(staged, contract).collect()]
    if failed:
        log.warning("contract %s failed: %s; previous table kept", contract.product, failed)
        return PublishResult(contract.product, counts, False, failed)
    replace_table(staged, path, fmt)
    return PublishResult(contract.product, counts, True)
