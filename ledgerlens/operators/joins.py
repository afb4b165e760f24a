"""Equi-joins between the fact tables and their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.settings import ISO3_CODES


def dimension_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension on the dimension's unique key, reading each side once.

    A key with very many rows is left to adaptive execution, which splits its
    partition among several tasks and repeats only the dimension's side.
    """
    return fact.join(dim, F.col(fact_key) == F.col(dim_key), how)


def nation_geography(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Nations with their region: ``n_nationkey, n_name, r_name``.

    Both tables are fixed-size geography (25 nations, 5 regions), so
    broadcasting them is bounded whatever the scale of the facts.
    """
    return (
        nations.select("n_nationkey", "n_name", "n_regionkey")
        .join(F.broadcast(regions.select("r_regionkey", "r_name")),
              F.col("n_regionkey") == F.col("r_regionkey"))
        .select("n_nationkey", "n_name", "r_name")
    )


def buyer_geography(buyers: DataFrame, nations: DataFrame, regions: DataFrame | None = None,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Buyers with their nation (and region): ``c_custkey, n_nationkey, n_name[, r_name]``.

    Buyers whose nation is missing or unknown are dropped (inner joins).
    """
    geo = (nation_geography(nations, regions) if regions is not None
           else nations.select("n_nationkey", "n_name"))
    return (
        buyers.select("c_custkey", "c_nationkey", *extra)
        .join(F.broadcast(geo), F.col("c_nationkey") == F.col("n_nationkey"))
        .drop("c_nationkey")
    )


def lookup_codes(df: DataFrame, key: str = "country", codes: dict[str, str] | None = None,
                 out: str = "country_code") -> DataFrame:
    """Add the ISO code of ``key`` by exact, case- and space-sensitive match; NULL if unknown.

    The map is a literal expression evaluated inside generated code, so the
    lookup costs no join and no shuffle.
    """
    mapping = codes or ISO3_CODES
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(out, F.try_element_at(literal, F.col(key)))


def unmapped_keys(df: DataFrame, key: str = "country", codes: dict[str, str] | None = None) -> DataFrame:
    """Distinct values of ``key`` that have no code in the map."""
    mapping = codes or ISO3_CODES
    return (
        df.select(key).where(F.col(key).isNotNull() & ~F.col(key).isin(list(mapping)))
        .distinct()
    )
