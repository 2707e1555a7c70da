WITH quarters AS (
    SELECT Canal, Categoria, Ano, Trimestre, sum(SalesAmount) AS revenue
    FROM lines LEFT JOIN products USING (ProductKey) WHERE Ano IS NOT NULL GROUP BY ALL
),
complete AS (
    SELECT *, revenue::DOUBLE / (sum(revenue) OVER one_year)::DOUBLE AS share, max(revenue) OVER one_year AS best
    FROM quarters WHERE revenue > 0
    WINDOW one_year AS (PARTITION BY Canal, Categoria, Ano)
    QUALIFY count(*) OVER one_year = 4
)
SELECT Canal, Categoria, Trimestre, count(*)::INT AS year_count, avg(4 * share) AS season_index,
    (count(*) FILTER (revenue = best))::INT AS peak_years
FROM complete GROUP BY ALL
