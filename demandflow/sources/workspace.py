"""A workspace: a folder of tables and the catalog database that exposes them to SQL users."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from demandflow.errors import ConfigError
from demandflow.sources.tables import Table
from demandflow.storage import qualify_path, create_scratch_folder


class Workspace:
    """The output of a set of jobs, stored under `root` on shared storage."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "demandflow"
    ) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.database = _validate_name(database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty temporary workspace that is deleted when the application exits."""
        root = create_scratch_folder(spark)
        return cls(spark, root, root.rsplit("/", 1)[-1].replace("-", "_"))

    def folder(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        partition: str | None = None,
    ) -> Table:
        return Table(
            self.spark,
            self.folder("tables", _validate_name(name)),
            key,
            schema,
            partition,
        )

    def catalog_name(self, name: str) -> str:
        return f"{self.database}.{_validate_name(name)}"

    def ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} "
            f"LOCATION {_quote_sql_string(self.folder('catalog'))}"
        )

    def publish(self, table: Table, description: str) -> None:
        """Publish the current snapshot as the view `database.name`, recording its primary key."""
        self.ensure_database()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(table.name)} "
            f"COMMENT {_quote_sql_string(description)} "
            f"TBLPROPERTIES (primary_key = {_quote_sql_string(','.join(table.key))}) AS {table.as_sql()}"
        )

    def drop(self, table: Table) -> None:
        """Drop a table and its view, if they exist."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.catalog_name(table.name)}")
        table.drop()


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ConfigError(f"the name {name!r} may hold only letters, digits and '_'")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
