"""Raw-to-trusted cleaning: fill nulls, cast types and derive columns without dropping or merging rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.channels import INTERNET, RESELLER, Channel
from starmart.functions import dates, labels, money
from starmart.operators.ordered import union_with_row_numbers
from starmart.sources.schemas import MEASURES

# Default values for null strings. Empty and padded strings are not treated as missing.
PRODUCT_DEFAULTS = {
    "Color": "N/A",
    "Size": "N/A",
    "ProductLine": "N/A",
    "Status": "Current",
    "SubcategoryName": "Sem Subcategoria",
    "CategoryName": "Sem Categoria",
}
LOCATION_DEFAULTS = {
    "City": "Desconhecida",
    "State": "Desconhecido",
    "Country": "Desconhecido",
}
RESELLER_DEFAULTS = {"BusinessType": "Outros", **LOCATION_DEFAULTS}


def clean_lines(lines: DataFrame) -> DataFrame:
    """Fill nulls, parse dates and derive metrics for batch or streaming order lines with a `Canal` column.

    Null measures are set to 0 before metrics are derived, so a sale without a cost has a 100% margin.
    `OrderDateKey` is the source of truth for the order date and overwrites the recorded timestamp.
    """
    filled = lines.withColumns(
        {
            **{measure: F.expr(f"coalesce({measure}, 0)") for measure in MEASURES},
            "OrderDate": dates.date_from_key("OrderDateKey"),
            "ShipDate": dates.try_parse_timestamp("ShipDate"),
        }
    )
    derived_cols = {
        "Lucro": money.profit("SalesAmount", "TotalProductCost"),
        "Margem_Pct": money.margin_pct("SalesAmount", "TotalProductCost"),
        "Ticket_Medio": money.revenue_per_unit("SalesAmount", "OrderQuantity"),
        "Receita_Liquida": money.net_revenue("SalesAmount", "TaxAmt", "Freight"),
        "Canal": F.col("Canal"),
        **dates.date_parts("OrderDate"),
    }
    base_cols = [
        name
        for name in lines.columns
        if name not in (*derived_cols, "DueDateKey", "ShipDateKey")
    ]
    return filled.withColumns(derived_cols).selectExpr(*base_cols, *derived_cols)


def clean_sales(raw: DataFrame, channel: Channel) -> DataFrame:
    """Clean one channel's raw order lines, keeping its channel-specific buyer columns."""
    return clean_lines(raw.withColumn("Canal", F.lit(channel.name)))


def align_channel_schema(raw: DataFrame, channel: Channel) -> DataFrame:
    """Project a channel's order lines onto the schema shared by both channels.

    Consumer and reseller keys overlap, so a buyer is identified by the composite key (`Canal`, `ClienteKey`).
    """
    shared_cols = [
        name
        for name in raw.columns
        if name not in (channel.buyer_column, "EmployeeKey")
    ]
    return raw.selectExpr(
        *shared_cols,
        f"'{channel.name}' AS Canal",
        f"{channel.buyer_column} AS ClienteKey",
    )


def union_channels(internet: DataFrame, reseller: DataFrame) -> DataFrame:
    """Union the raw order lines of both channels. Supports batch and streaming input."""
    return align_channel_schema(internet, INTERNET).unionByName(
        align_channel_schema(reseller, RESELLER)
    )


def union_channels_with_keys(
    internet: DataFrame,
    reseller: DataFrame,
    first_key: int = 1,
    whole_files: bool = False,
) -> DataFrame:
    """Union the channels with a gapless `VendaKey`, Internet first. See `union_with_row_numbers` for `whole_files`."""
    aligned_dfs = [
        align_channel_schema(internet, INTERNET),
        align_channel_schema(reseller, RESELLER),
    ]
    return union_with_row_numbers(aligned_dfs, "VendaKey", first_key, whole_files)


def build_unified_fact(keyed_lines: DataFrame) -> DataFrame:
    """Build the trusted sales fact table from the output of `union_channels_with_keys`."""
    return clean_lines(keyed_lines).selectExpr("* EXCEPT (ClienteKey)", "ClienteKey")


def clean_product(raw: DataFrame) -> DataFrame:
    """Fill missing labels and add the potential margin at list price."""
    return raw.fillna(PRODUCT_DEFAULTS).withColumns(
        {
            "ModelName": F.coalesce("ModelName", "ProductName"),
            "Margem_Potencial_Pct": money.margin_pct("ListPrice", "StandardCost"),
        }
    )


def clean_customer(raw: DataFrame) -> DataFrame:
    """Fill missing location fields, parse dates, and add the full name and income band."""
    return raw.fillna(LOCATION_DEFAULTS).withColumns(
        {
            **{
                name: dates.try_parse_timestamp(name)
                for name in ("BirthDate", "DateFirstPurchase")
            },
            "NomeCompleto": labels.full_name("FirstName", "LastName"),
            "FaixaRenda": labels.income_band("YearlyIncome"),
        }
    )


def clean_reseller(raw: DataFrame) -> DataFrame:
    """Fill missing business type and location fields with defaults."""
    return raw.fillna(RESELLER_DEFAULTS)


def clean_territory(raw: DataFrame) -> DataFrame:
    """Trim whitespace from column names, leaving values unchanged."""
    return raw.toDF(*map(str.strip, raw.columns))


def clean_date(raw: DataFrame) -> DataFrame:
    """Parse `FullDate`. Derive period labels and the Q4 flag from the stored year, month and quarter, not the date."""
    return raw.withColumns(
        {
            "FullDate": dates.try_parse_timestamp("FullDate"),
            "AnoMes": dates.year_month_label("Year", "MonthNumber"),
            "AnoTrimestre": dates.year_quarter_label("Year", "Quarter"),
            "Flag_Q4": dates.q4_flag("Quarter"),
        }
    )


def clean_promotion(raw: DataFrame) -> DataFrame:
    """Parse dates and fill missing quantity limits with 0."""
    return raw.withColumns(
        {
            **{
                name: dates.try_parse_timestamp(name)
                for name in ("StartDate", "EndDate")
            },
            **{
                name: F.expr(f"int(coalesce({name}, 0))")
                for name in ("MinQty", "MaxQty")
            },
        }
    )


DIMENSION_CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_product": clean_product,
    "dim_customer": clean_customer,
    "dim_reseller": clean_reseller,
    "dim_territory": clean_territory,
    "dim_date": clean_date,
    "dim_promotion": clean_promotion,
}
