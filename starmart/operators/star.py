"""The star schema: one sales fact table and six dimensions, with the names that dashboards use."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.channels import CHANNELS, INTERNET, RESELLER
from starmart.operators.tables import create_literal_table

FACT_TABLE = "fato_vendas"
CHANNEL_DIMENSION = "dim_canal"


class DimensionLayout(NamedTuple):
    """A dimension's trusted source table and output column expressions."""

    trusted_table: str
    columns: tuple[str, ...]

    def build(self, trusted: DataFrame) -> DataFrame:
        return trusted.selectExpr(*self.columns)


DIMENSIONS = {
    "dim_tempo": DimensionLayout(
        "dim_date",
        (
            "DateKey AS TempoKey",
            "FullDate AS Data",
            "DayNumberOfMonth AS DiaMes",
            "DayName AS NomeDia",
            "WeekNumber AS Semana",
            "MonthName AS NomeMes",
            "MonthNumber AS Mes",
            "Quarter AS Trimestre",
            "Semester AS Semestre",
            "Year AS Ano",
            "AnoMes",
            "AnoTrimestre",
            "Flag_Q4",
        ),
    ),
    "dim_produto": DimensionLayout(
        "dim_product",
        (
            "ProductKey AS ProdutoKey",
            "ProductName AS NomeProduto",
            "ModelName AS Modelo",
            "ProductLine AS LinhaProduto",
            "Color AS Cor",
            "Size AS Tamanho",
            "StandardCost AS CustoPadrao",
            "ListPrice AS PrecoLista",
            "SubcategoryName AS Subcategoria",
            "CategoryName AS Categoria",
            "Status AS StatusProduto",
            "Margem_Potencial_Pct AS MargemPotencial_Pct",
        ),
    ),
    "dim_cliente": DimensionLayout(
        "dim_customer",
        (
            "CustomerKey AS ClienteKey",
            "NomeCompleto AS NomeCliente",
            "Gender AS Genero",
            "BirthDate AS DataNascimento",
            "Education AS Escolaridade",
            "Occupation AS Ocupacao",
            "YearlyIncome AS RendaAnual",
            "FaixaRenda",
            "NumberCarsOwned AS QtdCarros",
            "HouseOwnerFlag AS ProprietarioImovel",
            "City AS Cidade",
            "State AS Estado",
            "Country AS Pais",
            "PostalCode AS CEP",
            "SalesTerritoryKey AS TerritorioKey",
            "DateFirstPurchase AS DataPrimeiraCompra",
        ),
    ),
    "dim_revendedor": DimensionLayout(
        "dim_reseller",
        (
            "ResellerKey AS RevendedorKey",
            "ResellerName AS NomeRevendedor",
            "BusinessType AS TipoNegocio",
            "NumberEmployees AS QtdFuncionarios",
            "ProductLine AS LinhaProduto",
            "City AS Cidade",
            "State AS Estado",
            "Country AS Pais",
            "PostalCode AS CEP",
        ),
    ),
    "dim_territorio": DimensionLayout(
        "dim_territory",
        (
            "SalesTerritoryKey AS TerritorioKey",
            "Region AS Regiao",
            "Country AS Pais",
            "TerritoryGroup AS GrupoTerritorio",
        ),
    ),
}

# Each channel's sales model, description and margin profile, as displayed in dashboards.
CHANNEL_ATTRIBUTES = {
    "Internet": (
        "B2C",
        "Venda direta ao consumidor via canal digital",
        "Alta margem / Menor volume",
    ),
    "Reseller": (
        "B2B",
        "Venda por revendedor autorizado (atacado/distribuição)",
        "Baixa margem / Alto volume",
    ),
}

_CHANNEL_KEY_CASES = " ".join(
    f"WHEN '{channel.name}' THEN {channel.key}L" for channel in CHANNELS
)

# Maps each fact column after `VendaKey` to its source column or expression in the trusted layer.
FACT_COLUMNS = {
    "TempoKey": "OrderDateKey",
    "ProdutoKey": "ProductKey",
    "ClienteKey": "ClienteKey",
    "TerritorioKey": "SalesTerritoryKey",
    "CanalKey": f"CASE Canal {_CHANNEL_KEY_CASES} END",
    "NumeroPedido": "SalesOrderNumber",
    "LinhaPedido": "SalesOrderLineNumber",
    "Quantidade": "OrderQuantity",
    "PrecoUnitario": "UnitPrice",
    "Desconto": "DiscountAmount",
    "CustoPadrao": "ProductStandardCost",
    "CustoTotal": "TotalProductCost",
    "Receita": "SalesAmount",
    "Imposto": "TaxAmt",
    "Frete": "Freight",
    "Lucro": "Lucro",
    "Margem_Pct": "Margem_Pct",
    "TicketMedio": "Ticket_Medio",
    "ReceitaLiquida": "Receita_Liquida",
    "Canal": "Canal",
    "Ano": "Ano",
    "Mes": "Mes",
    "Trimestre": "Trimestre",
    "DataPedido": "OrderDate",
    "DataEnvio": "date(ShipDate)",
}


def build_channel_dimension(spark: SparkSession) -> DataFrame:
    string_cols = dict.fromkeys(
        ["Canal", "ModeloVenda", "Descricao", "Margem_Perfil"], "string"
    )
    rows = [
        (channel.key, channel.name, *CHANNEL_ATTRIBUTES[channel.name])
        for channel in CHANNELS
    ]
    return create_literal_table(spark, {"CanalKey": "bigint", **string_cols}, rows)


def build_sales_fact(trusted: DataFrame) -> DataFrame:
    """Project cleaned order lines onto the fact table schema, with `VendaKey` first if present.

    The channel key is an expression rather than a join, so Spark can prune it when it is unused.
    Unknown channels get a null key.
    """
    surrogate_key = ["VendaKey"] if "VendaKey" in trusted.columns else []
    return trusted.selectExpr(
        *surrogate_key, *(f"{expr} AS {name}" for name, expr in FACT_COLUMNS.items())
    )


def build_buyer_dimension(customers: DataFrame, resellers: DataFrame) -> DataFrame:
    """Union consumers and resellers into one dimension that joins to the fact table on (`CanalKey`, `ClienteKey`).

    `buyer_type` is a consumer's income band or a reseller's business type.
    """
    consumer_buyers = customers.selectExpr(
        f"{INTERNET.key}L", "ClienteKey", "FaixaRenda", "Cidade", "Pais"
    )
    reseller_buyers = resellers.selectExpr(
        f"{RESELLER.key}L", "RevendedorKey", "TipoNegocio", "Cidade", "Pais"
    )
    return consumer_buyers.union(reseller_buyers).toDF(
        "CanalKey", "ClienteKey", "buyer_type", "buyer_city", "buyer_country"
    )


def restore_fact_schema(published_fact: DataFrame) -> DataFrame:
    """Restore the published fact table's column order and cast date strings to dates, as the reports expect."""
    columns = (
        f"date({name}) AS {name}" if name.startswith("Data") else name
        for name in FACT_COLUMNS
    )
    return published_fact.selectExpr("VendaKey", *columns)
