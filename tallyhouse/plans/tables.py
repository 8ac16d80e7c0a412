"""Resolve tables by name, reading them from the warehouse or deriving them from their inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import conflicting_keys, deduplicate_dropping_conflicts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import gold, models
from tallyhouse.plans.models import MODELS, Model
from tallyhouse.sources.raw import RAW_TABLES, read_raw
from tallyhouse.sources.warehouse import Warehouse

# A fixed default keeps ages and birth date validation reproducible across runs.
DEFAULT_AS_OF = date(2025, 1, 1)

_RAW_BY_NAME = {table.name: table for table in RAW_TABLES}


class Tables:
    """Access to the tables in a warehouse or in a data directory of raw Parquet tables.

    `tables[name]` returns a raw table or a model. Stored tables are read and the rest are derived from
    their inputs, so reports and audits work the same before and after the warehouse is built.
    """

    def __init__(self, spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF):
        self.warehouse = Warehouse(spark, location)
        self.as_of = as_of
        self._known: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = (
                self._raw(name) if name in _RAW_BY_NAME else self._model(MODELS[name])
            )
        return self._known[name]

    @property
    def sales(self) -> DataFrame:
        """The cleaned sales lines."""
        return self[models.SALES.name]

    def sales_in(self, first_year: int | None, last_year: int | None) -> DataFrame:
        """Filter cleaned sales by order year, inclusive. With no bounds, return all lines, even undated ones."""
        df, order_year = self.sales, F.year("order_date")
        df = df if first_year is None else df.filter(order_year >= first_year)
        return df if last_year is None else df.filter(order_year <= last_year)

    @property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return self[models.DIM_CUSTOMERS.name]

    @property
    def countries(self) -> DataFrame:
        """The customer dimension's `customer_id` and `country`, cheaper to derive than the full dimension."""
        if self.warehouse.table(models.DIM_CUSTOMERS.table).exists():
            return self.customers.select("customer_id", "country")
        return gold.customer_countries(
            self[models.CUSTOMERS.name], self[models.LOCATIONS.name]
        )

    @property
    def products(self) -> DataFrame:
        """The product dimension without its surrogate key, which would require a sort to derive."""
        if self.warehouse.table(models.DIM_PRODUCTS.table).exists():
            return self[models.DIM_PRODUCTS.name].drop("product_key")
        return gold.current_products(*self.inputs_of(models.DIM_PRODUCTS))

    @property
    def catalogue(self) -> DataFrame:
        """One current product per product number."""
        return gold.product_catalogue(self.products)

    @property
    def star(self) -> DataFrame:
        """Sales lines denormalized with customer, product and calendar attributes."""
        return gold.sales_star(self.sales, self.customers, self.catalogue)

    def inputs_of(self, model: Model) -> list[DataFrame]:
        return [self[name] for name in model.inputs]

    def conflicts_of(self, model: Model) -> DataFrame:
        """Return the raw rows a model excludes because rows with the same key conflict after cleaning.

        Rows keep their original source values, along with their shared `cleaned_key` and their `source_file`.
        """
        keys = conflicting_keys(
            model.apply(self.inputs_of(model), self.as_of), model.key
        ).toDF("cleaned_key")
        raw_rows = self._traced(model.inputs[0]).select(
            model.quarantines().alias("cleaned_key"), "*"
        )
        return lookup_join(raw_rows, keys, "cleaned_key", "semi")

    def _raw(self, name: str) -> DataFrame:
        return self._traced(name).drop("source_file")

    def _traced(self, name: str) -> DataFrame:
        table = _RAW_BY_NAME[name]
        bronze = self.warehouse.bronze(table)
        if bronze.exists():
            return bronze.read().select(*table.columns, "source_file")
        df = read_raw(self.warehouse.spark, self.warehouse.root, table)
        return df.withColumn("source_file", F.lit(None).cast("string"))

    def _model(self, model: Model) -> DataFrame:
        table = self.warehouse.table(model.table)
        if table.exists():
            return table.read()
        df = model.apply(self.inputs_of(model), self.as_of)
        return (
            deduplicate_dropping_conflicts(df, model.key) if model.quarantines else df
        )
