"""Copy tables between a relational database and Parquet over JDBC.

The database's JDBC driver must be on the classpath. Pass credentials in ``options``.
"""

from __future__ import annotations

from itertools import pairwise

from garimpo.sources import schemas
from garimpo.sources.files import Location
from garimpo.sources.store import StoreSnapshot

_ROOT_DIGITS = 8


def import_registry(
    url: str, data_folder: Location, num_partitions: int = 64, **options: str
) -> None:
    """Import establishments, companies and partners as Parquet. The targets must not exist yet.

    Each table is read in ``num_partitions`` CNPJ root ranges, one connection per range. Numeric
    columns are cast to string, except the municipality code, which the jobs accept as either type.
    """
    for table in (schemas.ESTABLISHMENTS, schemas.COMPANIES, schemas.PARTNERS):
        df = data_folder.spark.read.jdbc(
            url,
            table.name,
            predicates=_build_partition_predicates(num_partitions),
            properties=options,
        )
        select_exprs = (
            name if name == "municipio" else f"string({name}) AS {name}"
            for name in table.schema.names
        )
        df.selectExpr(*select_exprs).write.parquet(
            (data_folder / f"{table.name}.parquet").path
        )


def export_tables(snapshot: StoreSnapshot, url: str, **options: str) -> None:
    """Overwrite database tables of the same names, for dashboards that cannot read Parquet."""
    for name in snapshot.manifest:
        snapshot.read(name).write.jdbc(url, name, mode="overwrite", properties=options)


def _build_partition_predicates(num_partitions: int) -> list[str]:
    """Build range predicates such that each CNPJ root, in any format, matches exactly one."""
    bounds = [
        f"'{i * 10**_ROOT_DIGITS // num_partitions:0{_ROOT_DIGITS}d}'"
        for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = (
        f"cnpj_basico >= {low} AND cnpj_basico < {high}"
        for low, high in pairwise(bounds)
    )
    return [f"cnpj_basico < {bounds[0]}", *inner_ranges, f"cnpj_basico >= {bounds[-1]}"]
