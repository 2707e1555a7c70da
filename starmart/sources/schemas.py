"""Schema definitions for the source warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import MONEY_TYPE

# Maps column names to Spark SQL types, in column order.
ColumnTypes = Mapping[str, str]

MEASURES = {
    "OrderQuantity": "int",
    "UnitPrice": MONEY_TYPE,
    "DiscountAmount": MONEY_TYPE,
    "ProductStandardCost": MONEY_TYPE,
    "TotalProductCost": MONEY_TYPE,
    "SalesAmount": MONEY_TYPE,
    "TaxAmt": MONEY_TYPE,
    "Freight": MONEY_TYPE,
}

_ORDER_LINE_COLUMNS = {
    "SalesTerritoryKey": "bigint",
    "SalesOrderNumber": "string",
    "SalesOrderLineNumber": "int",
    **MEASURES,
    "OrderDate": "timestamp_ntz",
    "ShipDate": "timestamp_ntz",
}

# The order line revision and ingestion time of a sales row. A full refresh needs neither.
INGESTION_COLUMNS = {"RevisionNumber": "int", "LoadedAt": "timestamp_ntz"}

SOURCE_TABLES: dict[str, ColumnTypes] = {
    "internet_sales": {
        "ProductKey": "bigint",
        "OrderDateKey": "bigint",
        "CustomerKey": "bigint",
        **_ORDER_LINE_COLUMNS,
    },
    "reseller_sales": {
        "ProductKey": "bigint",
        "OrderDateKey": "bigint",
        "ResellerKey": "bigint",
        "EmployeeKey": "bigint",
        **_ORDER_LINE_COLUMNS,
    },
    "product": {
        "ProductKey": "bigint",
        "ProductAlternateKey": "string",
        "EnglishProductName": "string",
        "StandardCost": MONEY_TYPE,
        "ListPrice": MONEY_TYPE,
        "DaysToManufacture": "int",
        "Color": "string",
        "Size": "string",
        "Weight": "double",
        "ProductLine": "string",
        "ModelName": "string",
        "EnglishDescription": "string",
        "Status": "string",
        "ProductSubcategoryKey": "bigint",
    },
    "subcategory": {
        "ProductSubcategoryKey": "bigint",
        "EnglishProductSubcategoryName": "string",
        "ProductCategoryKey": "bigint",
    },
    "category": {
        "ProductCategoryKey": "bigint",
        "EnglishProductCategoryName": "string",
    },
    "customer": {
        "CustomerKey": "bigint",
        "CustomerAlternateKey": "string",
        "FirstName": "string",
        "LastName": "string",
        "BirthDate": "date",
        "Gender": "string",
        "YearlyIncome": MONEY_TYPE,
        "TotalChildren": "int",
        "NumberChildrenAtHome": "int",
        "EnglishEducation": "string",
        "EnglishOccupation": "string",
        "HouseOwnerFlag": "string",
        "NumberCarsOwned": "int",
        "DateFirstPurchase": "date",
        "CommuteDistance": "string",
        "GeographyKey": "bigint",
    },
    "reseller": {
        "ResellerKey": "bigint",
        "ResellerAlternateKey": "string",
        "ResellerName": "string",
        "BusinessType": "string",
        "NumberEmployees": "int",
        "OrderFrequency": "string",
        "ProductLine": "string",
        "AddressLine1": "string",
        "GeographyKey": "bigint",
    },
    "geography": {
        "GeographyKey": "bigint",
        "City": "string",
        "StateProvinceName": "string",
        "EnglishCountryRegionName": "string",
        "PostalCode": "string",
        "SalesTerritoryKey": "bigint",
    },
    "territory": {
        "SalesTerritoryKey": "bigint",
        "SalesTerritoryAlternateKey": "bigint",
        "SalesTerritoryRegion": "string",
        "SalesTerritoryCountry": "string",
        "SalesTerritoryGroup": "string",
    },
    "date": {
        "DateKey": "bigint",
        "FullDateAlternateKey": "date",
        "DayNumberOfWeek": "int",
        "EnglishDayNameOfWeek": "string",
        "DayNumberOfMonth": "int",
        "DayNumberOfYear": "int",
        "WeekNumberOfYear": "int",
        "EnglishMonthName": "string",
        "MonthNumberOfYear": "int",
        "CalendarQuarter": "int",
        "CalendarYear": "int",
        "CalendarSemester": "int",
        "FiscalQuarter": "int",
        "FiscalYear": "int",
        "FiscalSemester": "int",
    },
    "promotion": {
        "PromotionKey": "bigint",
        "PromotionAlternateKey": "bigint",
        "EnglishPromotionName": "string",
        "EnglishPromotionType": "string",
        "EnglishPromotionCategory": "string",
        "DiscountPct": "double",
        "StartDate": "timestamp_ntz",
        "EndDate": "timestamp_ntz",
        "MinQty": "int",
        "MaxQty": "int",
    },
    "sales_target": {
        "TargetKey": "bigint",
        "Channel": "string",
        "EmployeeKey": "bigint",
        "CalendarYear": "int",
        "MonthNumberOfYear": "int",
        "TargetAmount": MONEY_TYPE,
    },
}

# Tables extracted during a refresh. Sales targets are only read by reports.
EXTRACTED_TABLES = tuple(table for table in SOURCE_TABLES if table != "sales_target")


class Source(Protocol):
    """Interface for reading tables from a source warehouse."""

    spark: SparkSession

    def read(self, table: str, extra_columns: ColumnTypes | None = None) -> DataFrame:
        """Read the columns declared for `table` in `SOURCE_TABLES`, followed by any `extra_columns`."""


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def get_declared_columns(
    table: str, extra_columns: ColumnTypes | None = None
) -> ColumnTypes:
    return {**SOURCE_TABLES[table], **(extra_columns or {})}


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def enforce_schema(df: DataFrame, columns: ColumnTypes, table: str) -> DataFrame:
    """Select and cast the declared columns, raising `MissingColumnsError` if any are missing.

    Source column names are matched case-insensitively, ignoring surrounding whitespace.
    """
    source_names = {name.strip().lower(): name for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in source_names]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST(`{source_names[name.lower()]}` AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )
