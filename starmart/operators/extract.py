"""Extract the eight raw tables from the source warehouse.

Extraction selects, renames and denormalises columns. All rows are kept except calendar days outside
the reporting years, and values are unchanged except that NaN is converted to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import INTERNET, RESELLER
from starmart.sources.schemas import Source

# The first and last year that the warehouse reports on.
REPORTING_YEARS = (2010, 2014)

_LOCATION_COLUMNS = (
    "City",
    "StateProvinceName AS State",
    "EnglishCountryRegionName AS Country",
    "PostalCode",
)


def internet_sales(source: Source) -> DataFrame:
    return source.read(INTERNET.source_table)


def reseller_sales(source: Source) -> DataFrame:
    return source.read(RESELLER.source_table)


def products(source: Source) -> DataFrame:
    """Extract products with their subcategory and category. Unmatched foreign keys become null."""
    product = source.read("product").withColumnRenamed(
        "ProductSubcategoryKey", "subcategory_link"
    )
    subcategory = source.read("subcategory").withColumnRenamed(
        "ProductCategoryKey", "category_link"
    )
    return (
        product.join(
            subcategory, F.expr("subcategory_link = ProductSubcategoryKey"), "left"
        )
        .join(
            source.read("category"),
            F.expr("category_link = ProductCategoryKey"),
            "left",
        )
        .selectExpr(
            "ProductKey",
            "ProductAlternateKey",
            "EnglishProductName AS ProductName",
            "StandardCost",
            "ListPrice",
            "DaysToManufacture",
            "Color",
            "Size",
            "nanvl(Weight, NULL) AS Weight",
            "ProductLine",
            "ModelName",
            "EnglishDescription AS ProductDescription",
            "Status",
            "ProductSubcategoryKey",
            "EnglishProductSubcategoryName AS SubcategoryName",
            "ProductCategoryKey",
            "EnglishProductCategoryName AS CategoryName",
        )
    )


def customers(source: Source) -> DataFrame:
    """Extract consumers with their location and its sales territory."""
    joined = source.read("customer").join(
        source.read("geography"), "GeographyKey", "left"
    )
    return joined.selectExpr(
        "CustomerKey",
        "CustomerAlternateKey",
        "FirstName",
        "LastName",
        "BirthDate",
        "Gender",
        "YearlyIncome",
        "TotalChildren",
        "NumberChildrenAtHome",
        "EnglishEducation AS Education",
        "EnglishOccupation AS Occupation",
        "HouseOwnerFlag",
        "NumberCarsOwned",
        "DateFirstPurchase",
        "CommuteDistance",
        *_LOCATION_COLUMNS,
        "SalesTerritoryKey",
    )


def resellers(source: Source) -> DataFrame:
    """Extract resellers with their location."""
    reseller = source.read("reseller")
    base_cols = [name for name in reseller.columns if name != "GeographyKey"]
    return reseller.join(source.read("geography"), "GeographyKey", "left").selectExpr(
        *base_cols, *_LOCATION_COLUMNS
    )


def territories(source: Source) -> DataFrame:
    return source.read("territory").withColumnsRenamed(
        {
            "SalesTerritoryRegion": "Region",
            "SalesTerritoryCountry": "Country",
            "SalesTerritoryGroup": "TerritoryGroup",
        }
    )


def calendar(source: Source, years: tuple[int, int] = REPORTING_YEARS) -> DataFrame:
    """Extract calendar days within the reporting years. Sales extracts are not filtered by this range."""
    days = source.read("date").filter(F.col("CalendarYear").between(*years))
    return days.withColumnsRenamed(
        {
            "FullDateAlternateKey": "FullDate",
            "EnglishDayNameOfWeek": "DayName",
            "WeekNumberOfYear": "WeekNumber",
            "EnglishMonthName": "MonthName",
            "MonthNumberOfYear": "MonthNumber",
            "CalendarQuarter": "Quarter",
            "CalendarYear": "Year",
            "CalendarSemester": "Semester",
        }
    )


def promotions(source: Source) -> DataFrame:
    promotion = source.read("promotion").withColumn(
        "DiscountPct", F.expr("nanvl(DiscountPct, NULL)")
    )
    return promotion.toDF(*(name.removeprefix("English") for name in promotion.columns))


EXTRACTS: dict[str, Callable[[Source], DataFrame]] = {
    INTERNET.raw_table: internet_sales,
    RESELLER.raw_table: reseller_sales,
    "dim_product": products,
    "dim_customer": customers,
    "dim_reseller": resellers,
    "dim_territory": territories,
    "dim_date": calendar,
    "dim_promotion": promotions,
}
